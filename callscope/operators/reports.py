"""Reports over the curated tables.

Reports read the rounded curated tables, never the call log, so their inputs
are small (one row per day and model, per account, or per use case and model)
and every report is a single small aggregation. The weighting differs by
report on purpose: the leaderboard and heatmap give each day equal weight,
the trends weight days by their calls, and the correlation pairs daily means.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions.calendar import month_label, month_start
from callscope.functions.numeric import (
    exact_mean,
    exact_sum,
    numpy_round,
    pct_change,
    pearson,
    weighted_mean,
)
from callscope.operators.marts import (
    CUSTOMER_USAGE_SQL,
    DAILY_MODEL_METRICS_SQL,
    USECASE_PERFORMANCE_SQL,
)

# Decimal places of the curated columns the reports aggregate.
DAILY_SCALES = {"avg_latency_ms": 3, "avg_csat": 3, "total_cost_usd": 3, "error_rate_pct": 2}
USECASE_CSAT_SCALE = 4


def model_leaderboard(daily: DataFrame) -> DataFrame:
    """Per model: total calls and cost, and day-weighted mean latency, CSAT and
    error rate, all rounded to three decimals, best CSAT first."""
    agg = daily.groupBy("model").agg(
        F.sum("total_calls").cast("long").alias("total_calls"),
        exact_mean("avg_latency_ms", 3).alias("avg_latency_ms"),
        exact_mean("avg_csat", 3).alias("avg_csat"),
        exact_sum("total_cost_usd", 3).alias("total_cost_usd"),
        exact_mean("error_rate_pct", 2).alias("avg_error_rate_pct"),
    )
    rounded = agg.select(
        "model",
        "total_calls",
        *[
            numpy_round(c, 3).alias(c)
            for c in ["avg_latency_ms", "avg_csat", "total_cost_usd", "avg_error_rate_pct"]
        ],
    )
    return rounded.orderBy(F.desc_nulls_last("avg_csat"), F.asc("model"))


def _weighted_csat(daily: DataFrame, *keys) -> DataFrame:
    return daily.groupBy(*keys).agg(
        weighted_mean("avg_csat", "total_calls", DAILY_SCALES["avg_csat"]).alias(
            "weighted_csat"
        )
    )


def csat_trend(daily: DataFrame) -> DataFrame:
    """Call-weighted CSAT per calendar month (``yyyy-MM``), months ascending."""
    return _weighted_csat(daily, month_label("date").alias("month")).orderBy("month")


def csat_trend_lift(trend: DataFrame) -> DataFrame:
    """Percent change of the monthly weighted CSAT from the earliest month to the latest.

    One row; a single month gives 0 and no months give nulls.
    """
    rated = trend.where(F.col("weighted_csat").isNotNull())
    return rated.agg(
        F.min_by("weighted_csat", "month").alias("first_csat"),
        F.max_by("weighted_csat", "month").alias("last_csat"),
    ).select(
        "first_csat",
        "last_csat",
        (F.try_divide(F.col("last_csat") - F.col("first_csat"), F.col("first_csat")) * 100.0).alias(
            "lift_pct"
        ),
    )


def latency_csat_correlation(daily: DataFrame) -> DataFrame:
    """Per model, Pearson r of daily mean latency against daily mean CSAT.

    Null for fewer than two days or a constant series; sorted ascending with
    nulls last.
    """
    corr = daily.groupBy("model").agg(
        numpy_round(pearson("avg_latency_ms", "avg_csat"), 4).alias(
            "pearson_corr_latency_csat"
        )
    )
    return corr.orderBy(F.asc_nulls_last("pearson_corr_latency_csat"), F.asc("model"))


def top_customers(usage: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` accounts with the highest rounded spend; ties to the smaller id.

    Planned as a map-side top-k (``TakeOrderedAndProject``), not a full sort.
    """
    return usage.orderBy(F.desc("total_spend_usd"), F.asc("customer_id")).limit(n).select(
        "customer_id",
        "company",
        "industry",
        "plan",
        "total_calls",
        "total_spend_usd",
        "avg_csat",
        "favourite_model",
    )


def usecase_weighted_csat(usecase: DataFrame) -> DataFrame:
    """Call-weighted mean of the rounded use-case CSAT per use case, unrounded."""
    return usecase.groupBy("use_case").agg(
        weighted_mean("avg_csat", "calls", USECASE_CSAT_SCALE).alias("weighted_csat")
    )


def csat_by_usecase(usecase: DataFrame) -> DataFrame:
    """Call-weighted CSAT per use case, three decimals, best first."""
    return (
        usecase_weighted_csat(usecase)
        .select("use_case", numpy_round("weighted_csat", 3).alias("weighted_csat"))
        .orderBy(F.desc_nulls_last("weighted_csat"), F.asc("use_case"))
    )


def usecase_csat_chart(usecase: DataFrame) -> DataFrame:
    """The dashboard's use-case chart: unrounded weighted CSAT, ascending."""
    return usecase_weighted_csat(usecase).orderBy(
        F.asc_nulls_last("weighted_csat"), F.asc("use_case")
    )


def error_rate_heatmap(daily: DataFrame, months=range(1, 13)) -> DataFrame:
    """Model-by-month grid of the mean daily error rate, years merged.

    One conditional mean per month in a single aggregation; a month without
    days shows 0. The ``months`` argument fixes the columns, so the schema
    does not depend on the data.
    """
    m = F.month("date")
    cells = []
    for k in months:
        rate = F.when(m == k, F.col("error_rate_pct"))
        cells.append(
            F.coalesce(numpy_round(exact_mean(rate, 2), 2), F.lit(0.0)).alias(f"m{k:02d}")
        )
    return daily.groupBy("model").agg(*cells)


def csat_trend_by_model(daily: DataFrame) -> DataFrame:
    """Call-weighted CSAT per month (first day) and model, unrounded."""
    return _weighted_csat(daily, month_start("date").alias("month"), "model")


def daily_volume(daily: DataFrame) -> DataFrame:
    """Calls per day across all models."""
    return daily.groupBy("date").agg(F.sum("total_calls").cast("long").alias("total_calls"))


# DuckDB SQL stating each report. Each reads the curated table built by the SQL of its mart.
def _over(mart_sql: str, body: str, name: str = "daily") -> str:
    return f"WITH {name} AS ({mart_sql})\n{body}"


MODEL_LEADERBOARD_BODY = """
SELECT model, sum(total_calls)::BIGINT AS total_calls,
       round_even(sum(round(avg_latency_ms * 1e3)::BIGINT)::DOUBLE / count(avg_latency_ms) / 1e3 * 1e3, 0) / 1e3
         AS avg_latency_ms,
       round_even(sum(round(avg_csat * 1e3)::BIGINT)::DOUBLE / count(avg_csat) / 1e3 * 1e3, 0) / 1e3
         AS avg_csat,
       round_even(coalesce(sum(round(total_cost_usd * 1e3)::BIGINT)::DOUBLE / 1e3, 0) * 1e3, 0) / 1e3
         AS total_cost_usd,
       round_even(sum(round(error_rate_pct * 1e2)::BIGINT)::DOUBLE / count(error_rate_pct) / 1e2 * 1e3, 0) / 1e3
         AS avg_error_rate_pct
FROM daily GROUP BY model
ORDER BY avg_csat DESC NULLS LAST, model
"""

CSAT_TREND_BODY = """
SELECT strftime(date, '%Y-%m') AS month,
       sum(CASE WHEN avg_csat IS NOT NULL THEN round(avg_csat * 1e3)::BIGINT * total_calls END)::DOUBLE
         / sum(CASE WHEN avg_csat IS NOT NULL THEN total_calls END)::DOUBLE / 1e3 AS weighted_csat
FROM daily GROUP BY 1 ORDER BY 1
"""

CSAT_TREND_LIFT_BODY = """
SELECT arg_min(weighted_csat, month) AS first_csat, arg_max(weighted_csat, month) AS last_csat,
       (arg_max(weighted_csat, month) - arg_min(weighted_csat, month))
         / arg_min(weighted_csat, month) * 100.0 AS lift_pct
FROM trend WHERE weighted_csat IS NOT NULL
"""

LATENCY_CSAT_CORRELATION_BODY = """
SELECT model,
       round_even(CASE WHEN regr_sxx(avg_csat, avg_latency_ms) * regr_syy(avg_csat, avg_latency_ms) > 0
                  THEN regr_sxy(avg_csat, avg_latency_ms)
                       / sqrt(regr_sxx(avg_csat, avg_latency_ms) * regr_syy(avg_csat, avg_latency_ms)) END
                  * 1e4, 0) / 1e4 AS pearson_corr_latency_csat
FROM daily GROUP BY model
ORDER BY pearson_corr_latency_csat ASC NULLS LAST, model
"""

TOP_CUSTOMERS_BODY = """
SELECT customer_id, company, industry, plan, total_calls, total_spend_usd, avg_csat, favourite_model
FROM usage ORDER BY total_spend_usd DESC, customer_id LIMIT 20
"""

CSAT_BY_USECASE_BODY = """
SELECT use_case,
       round_even(sum(CASE WHEN avg_csat IS NOT NULL THEN round(avg_csat * 1e4)::BIGINT * calls END)::DOUBLE
         / sum(CASE WHEN avg_csat IS NOT NULL THEN calls END)::DOUBLE / 1e4 * 1e3, 0) / 1e3 AS weighted_csat
FROM usecase GROUP BY use_case
ORDER BY weighted_csat DESC NULLS LAST, use_case
"""

ERROR_RATE_HEATMAP_BODY = "SELECT model, {cells} FROM daily GROUP BY model".format(
    cells=", ".join(
        "coalesce(round_even(sum(CASE WHEN month(date) = {k} THEN round(error_rate_pct * 1e2)::BIGINT END)::DOUBLE"
        " / count(CASE WHEN month(date) = {k} THEN error_rate_pct END) / 1e2 * 1e2, 0) / 1e2, 0.0) AS m{k:02d}".format(k=k)
        for k in range(1, 13)
    )
)

CSAT_TREND_BY_MODEL_BODY = """
SELECT date_trunc('month', date)::DATE AS month, model,
       sum(CASE WHEN avg_csat IS NOT NULL THEN round(avg_csat * 1e3)::BIGINT * total_calls END)::DOUBLE
         / sum(CASE WHEN avg_csat IS NOT NULL THEN total_calls END)::DOUBLE / 1e3 AS weighted_csat
FROM daily GROUP BY 1, 2
"""

DAILY_VOLUME_BODY = "SELECT date, sum(total_calls)::BIGINT AS total_calls FROM daily GROUP BY date"


MODEL_LEADERBOARD_SQL = _over(DAILY_MODEL_METRICS_SQL, MODEL_LEADERBOARD_BODY)
CSAT_TREND_SQL = _over(DAILY_MODEL_METRICS_SQL, CSAT_TREND_BODY)
CSAT_TREND_LIFT_SQL = f"WITH daily AS ({DAILY_MODEL_METRICS_SQL}), trend AS ({CSAT_TREND_BODY})\n{CSAT_TREND_LIFT_BODY}"
LATENCY_CSAT_CORRELATION_SQL = _over(DAILY_MODEL_METRICS_SQL, LATENCY_CSAT_CORRELATION_BODY)
TOP_CUSTOMERS_SQL = _over(CUSTOMER_USAGE_SQL, TOP_CUSTOMERS_BODY, "usage")
CSAT_BY_USECASE_SQL = _over(USECASE_PERFORMANCE_SQL, CSAT_BY_USECASE_BODY, "usecase")
ERROR_RATE_HEATMAP_SQL = _over(DAILY_MODEL_METRICS_SQL, ERROR_RATE_HEATMAP_BODY)
CSAT_TREND_BY_MODEL_SQL = _over(DAILY_MODEL_METRICS_SQL, CSAT_TREND_BY_MODEL_BODY)
DAILY_VOLUME_SQL = _over(DAILY_MODEL_METRICS_SQL, DAILY_VOLUME_BODY)


# Release monitoring ----------------------------------------------------------------

# A day is flagged when its p95 latency is this much above the trailing mean
# (percent) or its CSAT this much below it (points).
P95_REGRESSION_PCT = 20.0
CSAT_REGRESSION_POINTS = 0.2


def model_regressions(
    daily: DataFrame,
    days: int = 7,
    p95_pct: float = P95_REGRESSION_PCT,
    csat_points: float = CSAT_REGRESSION_POINTS,
) -> DataFrame:
    """Per model and day: p95 latency and CSAT against their means over the
    previous ``days`` calendar days, and whether the day regressed.

    Days without a trailing day of data have null trailing values and are not
    flagged. The window runs over one row per model and day.
    """
    w = Window.partitionBy("model").orderBy(F.unix_date("date")).rangeBetween(-days, -1)
    trailing = daily.select(
        "model",
        "date",
        "p95_latency_ms",
        F.avg("p95_latency_ms").over(w).alias("trailing_p95_ms"),
        "avg_csat",
        F.avg("avg_csat").over(w).alias("trailing_csat"),
    )
    p95_change = pct_change("p95_latency_ms", "trailing_p95_ms")
    csat_change = F.col("avg_csat") - F.col("trailing_csat")
    flagged = F.coalesce(p95_change > p95_pct, F.lit(False)) | F.coalesce(
        csat_change < -csat_points, F.lit(False)
    )
    return trailing.select(
        "model",
        "date",
        "p95_latency_ms",
        "trailing_p95_ms",
        p95_change.alias("p95_change_pct"),
        "avg_csat",
        "trailing_csat",
        csat_change.alias("csat_change"),
        flagged.alias("regressed"),
    )


MODEL_REGRESSIONS_SQL = _over(
    DAILY_MODEL_METRICS_SQL,
    """
SELECT model, date, p95_latency_ms, trailing_p95_ms,
       CASE WHEN trailing_p95_ms <> 0 THEN (p95_latency_ms - trailing_p95_ms) / trailing_p95_ms * 100.0 END
         AS p95_change_pct,
       avg_csat, trailing_csat, avg_csat - trailing_csat AS csat_change,
       coalesce((p95_latency_ms - trailing_p95_ms) / nullif(trailing_p95_ms, 0) * 100.0 > 20.0, false)
         OR coalesce(avg_csat - trailing_csat < -0.2, false) AS regressed
FROM (
  SELECT *, avg(p95_latency_ms) OVER w AS trailing_p95_ms, avg(avg_csat) OVER w AS trailing_csat
  FROM daily
  WINDOW w AS (PARTITION BY model ORDER BY date RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING))
""",
)
