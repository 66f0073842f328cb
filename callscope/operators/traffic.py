"""Traffic and model-mix reports straight from the call log.

Each report is one aggregation with Spark's partial (map-side) aggregation;
shares and rolling windows are then computed over the aggregated rows, which
are bounded by models x days (or hours, buckets, scores), never by calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions.buckets import cost_bucket, latency_tier
from callscope.functions.calendar import call_date, month_start
from callscope.functions.numeric import (
    COST_SCALE,
    LATENCY_SCALE,
    exact_mean,
    exact_sum,
    integer_mean,
    unit_sum,
)
from callscope.operators.marts import DAILY_MODEL_METRICS_SQL

CSAT_SCORES = (1, 2, 3, 4, 5)


def _with_model(calls: DataFrame) -> DataFrame:
    return calls.where(F.col("model").isNotNull())


def _with_model_and_time(calls: DataFrame) -> DataFrame:
    return calls.where(F.col("model").isNotNull() & F.col("timestamp").isNotNull())


def _share(part: str, whole_by: str) -> F.Column:
    return F.col(part) / F.sum(part).over(Window.partitionBy(whole_by)) * F.lit(100.0)


def hourly_traffic(calls: DataFrame) -> DataFrame:
    """Calls, failures and mean latency per model and hour of day, all days merged."""
    return (
        _with_model_and_time(calls)
        .groupBy("model", F.hour("timestamp").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.count_if(F.col("is_success") == 0).alias("failed_calls"),
            exact_mean("latency_ms", LATENCY_SCALE).alias("avg_latency_ms"),
        )
    )


def cost_bucket_mix(calls: DataFrame) -> DataFrame:
    """Calls, spend and share of the model's calls per model and cost bucket."""
    agg = (
        _with_model(calls)
        .groupBy("model", cost_bucket("cost_usd").alias("cost_bucket"))
        .agg(
            F.count(F.lit(1)).alias("calls"),
            exact_sum("cost_usd", COST_SCALE).alias("spend_usd"),
        )
    )
    return agg.withColumn("share_pct", _share("calls", "model"))


def latency_tier_mix(calls: DataFrame) -> DataFrame:
    """Calls, mean CSAT and share of the model's calls per model and latency tier."""
    agg = (
        _with_model(calls)
        .groupBy("model", latency_tier("latency_ms").alias("latency_tier"))
        .agg(
            F.count(F.lit(1)).alias("calls"),
            integer_mean("csat_score").alias("avg_csat"),
        )
    )
    return agg.withColumn("share_pct", _share("calls", "model"))


def token_efficiency_by_use_case(calls: DataFrame) -> DataFrame:
    """Mean output share of tokens (calls with tokens only) and mean tokens
    per use case and model."""
    efficiency = F.try_divide(
        F.col("output_tokens").cast("double"), F.col("total_tokens").cast("double")
    )
    return (
        calls.where(F.col("use_case").isNotNull() & F.col("model").isNotNull())
        .groupBy("use_case", "model")
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.avg(efficiency).alias("avg_token_efficiency"),
            integer_mean("total_tokens").alias("avg_total_tokens"),
        )
    )


def latency_percentiles_by_use_case(calls: DataFrame) -> DataFrame:
    """Exact median, 95th and 99th percentile latency per use case and model.

    The three percentiles share one aggregation buffer per group.
    """
    agg = (
        calls.where(
            F.col("use_case").isNotNull()
            & F.col("model").isNotNull()
            & F.col("latency_ms").isNotNull()
        )
        .groupBy("use_case", "model")
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.percentile("latency_ms", [0.5, 0.95, 0.99]).alias("p"),
        )
    )
    return agg.select(
        "use_case",
        "model",
        "calls",
        F.col("p")[0].alias("p50_ms"),
        F.col("p")[1].alias("p95_ms"),
        F.col("p")[2].alias("p99_ms"),
    )


def model_share_by_month(calls: DataFrame) -> DataFrame:
    """Each model's share of the month's calls and spend."""
    agg = (
        _with_model_and_time(calls)
        .groupBy(month_start(call_date("timestamp")).alias("month"), "model")
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.coalesce(unit_sum("cost_usd", COST_SCALE), F.lit(0)).alias("units"),
        )
    )
    month = Window.partitionBy("month")
    return agg.select(
        "month",
        "model",
        "calls",
        (F.col("calls") / F.sum("calls").over(month) * F.lit(100.0)).alias("call_share_pct"),
        (F.col("units").cast("double") / F.lit(float(10**COST_SCALE))).alias("spend_usd"),
        (
            F.try_divide(F.col("units").cast("double"), F.sum("units").over(month).cast("double"))
            * F.lit(100.0)
        ).alias("spend_share_pct"),
    )


def volume_anomalies(daily_volume: DataFrame, window_days: int = 28, z_limit: float = 3.0) -> DataFrame:
    """Days whose total calls depart by more than ``z_limit`` population standard
    deviations from the preceding ``window_days`` days (missing days count 0).

    Gaps are filled from each day to the next with zero-call days, and the
    single ordered window runs over one row per calendar day: its size is
    bounded by the span of days, not by the number of calls.
    """
    ordered = Window.orderBy("date")
    nxt = F.lead("date").over(ordered)
    gap_days = F.sequence(F.date_add("date", 1), F.date_sub("next", 1))
    filled = (
        daily_volume.select("date", F.col("total_calls").cast("long").alias("calls"), nxt.alias("next"))
        .select(
            F.explode(
                F.concat(
                    F.array(F.struct("date", "calls")),
                    F.when(
                        F.datediff("next", "date") > 1,
                        F.transform(gap_days, lambda d: F.struct(d.alias("date"), F.lit(0).cast("long").alias("calls"))),
                    ).otherwise(F.array().cast("array<struct<date:date,calls:bigint>>")),
                )
            ).alias("d")
        )
        .select("d.date", "d.calls")
    )
    w = Window.orderBy("date").rowsBetween(-window_days, -1)
    stats = filled.select(
        "date",
        "calls",
        F.count(F.lit(1)).over(w).alias("n"),
        F.avg("calls").over(w).alias("trailing_mean"),
        F.stddev_pop("calls").over(w).alias("trailing_sd"),
    ).where(F.col("n") == window_days)
    scored = stats.withColumn(
        "z", F.try_divide(F.col("calls") - F.col("trailing_mean"), F.col("trailing_sd"))
    )
    return scored.where(F.abs("z") > z_limit).select(
        "date", "calls", "trailing_mean", "trailing_sd", "z"
    )


def top_use_cases_per_model(calls: DataFrame) -> DataFrame:
    """Use cases ranked by calls within each model (competition ranking)."""
    counts = (
        calls.where(F.col("model").isNotNull() & F.col("use_case").isNotNull())
        .groupBy("model", "use_case")
        .agg(F.count(F.lit(1)).alias("calls"))
    )
    w = Window.partitionBy("model").orderBy(F.desc("calls"))
    return counts.withColumn("rank", F.rank().over(w).cast("int"))


def slowest_calls(calls: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` slowest distinct calls; equal latency goes to the smaller id.

    Copies are dropped by id, a shuffle spread over all tasks. Sorting with a
    limit then keeps at most ``k`` rows per task, for any ``k``.
    """
    order = [F.desc("latency_ms"), F.asc("log_id")]
    top = (
        calls.where(F.col("latency_ms").isNotNull())
        .select("log_id", "latency_ms", "customer_id", "model", "use_case", "error_type")
        .dropDuplicates(["log_id"])
        .orderBy(*order)
        .limit(k)
    )
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(
        "rank", "log_id", "latency_ms", "customer_id", "model", "use_case", "error_type"
    )


def csat_histogram(calls: DataFrame) -> DataFrame:
    """Ratings of each score 1-5 per model, with the share of the model's rated
    calls; every score appears for every model with ratings."""
    rated = calls.where(F.col("model").isNotNull() & F.col("csat_score").isNotNull())
    counts = rated.groupBy("model", "csat_score").agg(F.count(F.lit(1)).alias("ratings"))
    # One row per model: its score counts (a handful of scores) and total.
    per_model = counts.groupBy("model").agg(
        F.map_from_entries(F.collect_list(F.struct("csat_score", "ratings"))).alias("by_score"),
        F.sum("ratings").alias("rated"),
    )
    scores = F.array(*[F.lit(s).cast("long") for s in CSAT_SCORES])
    grid = per_model.select("model", "by_score", "rated", F.explode(scores).alias("csat_score"))
    ratings = F.coalesce(F.element_at("by_score", F.col("csat_score")), F.lit(0)).cast("long")
    return grid.select(
        "model",
        "csat_score",
        ratings.alias("ratings"),
        (ratings / F.col("rated") * F.lit(100.0)).alias("share_pct"),
    )


def error_type_breakdown(calls: DataFrame) -> DataFrame:
    """Failures per model and error type, with each type's share of the model's
    calls and of its failed calls (``is_success`` 0), and the failures' mean
    latency."""
    agg = (
        _with_model(calls)
        .groupBy("model", "error_type")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("is_success") == 0).alias("failed"),
            exact_mean("latency_ms", LATENCY_SCALE).alias("avg_latency_ms"),
        )
    )
    model = Window.partitionBy("model")
    shares = agg.select(
        "model",
        "error_type",
        "n",
        "avg_latency_ms",
        F.sum("n").over(model).alias("model_calls"),
        F.sum("failed").over(model).alias("model_failures"),
    ).where(F.col("error_type").isNotNull())
    return shares.select(
        "model",
        "error_type",
        F.col("n").alias("failures"),
        (F.col("n") / F.col("model_calls") * F.lit(100.0)).alias("pct_of_calls"),
        (F.try_divide("n", "model_failures") * F.lit(100.0)).alias("pct_of_failures"),
        "avg_latency_ms",
    )


def csat_rolling_7d_model(calls: DataFrame, days: int = 7) -> DataFrame:
    """Per model and day with calls: calls, mean CSAT and error rate over that
    day and the previous ``days - 1`` calendar days."""
    daily = (
        _with_model_and_time(calls)
        .groupBy("model", call_date("timestamp").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.count_if(F.col("is_success") == 0).alias("failed"),
            F.sum("csat_score").alias("csat_sum"),
            F.count("csat_score").alias("rated"),
        )
    )
    w = Window.partitionBy("model").orderBy(F.unix_date("date")).rangeBetween(-(days - 1), 0)
    rolled = daily.select(
        "model",
        "date",
        F.sum("calls").over(w).cast("long").alias("calls_7d"),
        F.sum("failed").over(w).alias("failed_7d"),
        F.sum("csat_sum").over(w).alias("csat_sum_7d"),
        F.sum("rated").over(w).alias("rated_7d"),
    )
    return rolled.select(
        "model",
        "date",
        "calls_7d",
        F.try_divide(F.col("csat_sum_7d").cast("double"), F.col("rated_7d").cast("double")).alias(
            "csat_7d"
        ),
        (F.col("failed_7d") / F.col("calls_7d") * F.lit(100.0)).alias("error_rate_7d_pct"),
    )


def missing_model_days(calls: DataFrame) -> DataFrame:
    """Days without calls of a model between its first and last day of traffic.

    Each model's active days (at most one per calendar day) are gathered
    into one row and compared with its full span, in a single pass.
    """
    days = (
        _with_model_and_time(calls)
        .groupBy("model")
        .agg(F.collect_set(call_date("timestamp")).alias("active"))
    )
    span = days.select(
        "model", "active", F.explode(F.sequence(F.array_min("active"), F.array_max("active"))).alias("date")
    )
    return span.where(~F.array_contains("active", F.col("date"))).select("model", "date")


HOURLY_TRAFFIC_SQL = """
SELECT model, CAST(hour("timestamp") AS INTEGER) AS hour, count(*)::BIGINT AS calls,
       count(*) FILTER (WHERE is_success = 0)::BIGINT AS failed_calls,
       sum(round(latency_ms * 10)::BIGINT)::DOUBLE / count(latency_ms) / 10.0 AS avg_latency_ms
FROM inference_logs WHERE model IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY 1, 2
"""

COST_BUCKET_MIX_SQL = """
WITH a AS (
  SELECT model,
         CASE WHEN cost_usd <= 0.001 THEN 'micro' WHEN cost_usd <= 0.01 THEN 'low'
              WHEN cost_usd <= 0.1 THEN 'medium' WHEN cost_usd IS NOT NULL THEN 'high' END AS cost_bucket,
         count(*) AS calls, coalesce(sum(round(cost_usd * 1e6)::BIGINT)::DOUBLE / 1e6, 0) AS spend_usd
  FROM inference_logs WHERE model IS NOT NULL GROUP BY 1, 2)
SELECT model, cost_bucket, calls::BIGINT AS calls, spend_usd,
       calls::DOUBLE / sum(calls) OVER (PARTITION BY model) * 100.0 AS share_pct
FROM a
"""

LATENCY_TIER_MIX_SQL = """
WITH a AS (
  SELECT model,
         CASE WHEN latency_ms <= 300 THEN 'fast' WHEN latency_ms <= 1000 THEN 'normal'
              WHEN latency_ms <= 3000 THEN 'slow' WHEN latency_ms IS NOT NULL THEN 'timeout' END AS latency_tier,
         count(*) AS calls, sum(csat_score)::DOUBLE / count(csat_score) AS avg_csat
  FROM inference_logs WHERE model IS NOT NULL GROUP BY 1, 2)
SELECT model, latency_tier, calls::BIGINT AS calls, avg_csat,
       calls::DOUBLE / sum(calls) OVER (PARTITION BY model) * 100.0 AS share_pct
FROM a
"""

TOKEN_EFFICIENCY_BY_USE_CASE_SQL = """
SELECT use_case, model, count(*)::BIGINT AS calls,
       avg(CASE WHEN total_tokens <> 0 THEN output_tokens::DOUBLE / total_tokens END) AS avg_token_efficiency,
       sum(total_tokens)::DOUBLE / count(total_tokens) AS avg_total_tokens
FROM inference_logs WHERE use_case IS NOT NULL AND model IS NOT NULL GROUP BY 1, 2
"""

LATENCY_PERCENTILES_BY_USE_CASE_SQL = """
SELECT use_case, model, count(*)::BIGINT AS calls,
       quantile_cont(latency_ms, 0.5) AS p50_ms, quantile_cont(latency_ms, 0.95) AS p95_ms,
       quantile_cont(latency_ms, 0.99) AS p99_ms
FROM inference_logs WHERE use_case IS NOT NULL AND model IS NOT NULL AND latency_ms IS NOT NULL
GROUP BY 1, 2
"""

MODEL_SHARE_BY_MONTH_SQL = """
WITH a AS (
  SELECT date_trunc('month', CAST("timestamp" AS DATE))::DATE AS month, model, count(*) AS calls,
         coalesce(sum(round(cost_usd * 1e6)::BIGINT), 0) AS units
  FROM inference_logs WHERE model IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY 1, 2)
SELECT month, model, calls::BIGINT AS calls,
       calls::DOUBLE / sum(calls) OVER (PARTITION BY month) * 100.0 AS call_share_pct,
       units::DOUBLE / 1e6 AS spend_usd,
       CASE WHEN sum(units) OVER (PARTITION BY month) <> 0
            THEN units::DOUBLE / (sum(units) OVER (PARTITION BY month))::DOUBLE * 100.0 END AS spend_share_pct
FROM a
"""

TOP_USE_CASES_PER_MODEL_SQL = """
SELECT model, use_case, count(*)::BIGINT AS calls,
       CAST(rank() OVER (PARTITION BY model ORDER BY count(*) DESC) AS INTEGER) AS rank
FROM inference_logs WHERE model IS NOT NULL AND use_case IS NOT NULL GROUP BY 1, 2
"""

SLOWEST_CALLS_SQL = """
WITH d AS (
  SELECT DISTINCT log_id, latency_ms, customer_id, model, use_case, error_type
  FROM inference_logs WHERE latency_ms IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY latency_ms DESC, log_id) AS INTEGER) AS rank,
       log_id, latency_ms, customer_id, model, use_case, error_type
FROM d ORDER BY latency_ms DESC, log_id LIMIT 100
"""

CSAT_HISTOGRAM_SQL = """
WITH r AS (SELECT model, csat_score FROM inference_logs WHERE model IS NOT NULL AND csat_score IS NOT NULL),
m AS (SELECT model, count(*) AS rated FROM r GROUP BY model),
g AS (SELECT model, rated, unnest([1, 2, 3, 4, 5])::BIGINT AS csat_score FROM m),
c AS (SELECT model, csat_score, count(*) AS ratings FROM r GROUP BY 1, 2)
SELECT g.model, g.csat_score, coalesce(c.ratings, 0)::BIGINT AS ratings,
       coalesce(c.ratings, 0)::DOUBLE / g.rated * 100.0 AS share_pct
FROM g LEFT JOIN c USING (model, csat_score)
"""

ERROR_TYPE_BREAKDOWN_SQL = """
WITH a AS (
  SELECT model, error_type, count(*) AS n, count(*) FILTER (WHERE is_success = 0) AS failed,
         sum(round(latency_ms * 10)::BIGINT)::DOUBLE / count(latency_ms) / 10.0 AS avg_latency_ms
  FROM inference_logs WHERE model IS NOT NULL GROUP BY 1, 2),
s AS (
  SELECT *, sum(n) OVER (PARTITION BY model) AS model_calls,
         sum(failed) OVER (PARTITION BY model) AS model_failures
  FROM a)
SELECT model, error_type, n::BIGINT AS failures, n::DOUBLE / model_calls * 100.0 AS pct_of_calls,
       n::DOUBLE / model_failures * 100.0 AS pct_of_failures, avg_latency_ms
FROM s WHERE error_type IS NOT NULL
"""

CSAT_ROLLING_7D_MODEL_SQL = """
WITH d AS (
  SELECT model, CAST("timestamp" AS DATE) AS date, count(*) AS calls,
         count(*) FILTER (WHERE is_success = 0) AS failed, sum(csat_score) AS csat_sum,
         count(csat_score) AS rated
  FROM inference_logs WHERE model IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY 1, 2)
SELECT model, date, (sum(calls) OVER w)::BIGINT AS calls_7d,
       (sum(csat_sum) OVER w)::DOUBLE / (sum(rated) OVER w) AS csat_7d,
       (sum(failed) OVER w)::DOUBLE / (sum(calls) OVER w) * 100.0 AS error_rate_7d_pct
FROM d
WINDOW w AS (PARTITION BY model ORDER BY date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
"""

MISSING_MODEL_DAYS_SQL = """
WITH d AS (
  SELECT DISTINCT model, CAST("timestamp" AS DATE) AS date FROM inference_logs
  WHERE model IS NOT NULL AND "timestamp" IS NOT NULL),
s AS (SELECT model, min(date) AS lo, max(date) AS hi FROM d GROUP BY model),
g AS (SELECT model, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM s)
SELECT model, date FROM g EXCEPT SELECT model, date FROM d
"""

VOLUME_ANOMALIES_BODY = """
v AS (SELECT date, sum(total_calls) AS calls FROM daily GROUP BY date),
span AS (SELECT min(date) AS lo, max(date) AS hi FROM v),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM span),
s AS (SELECT d.date, coalesce(v.calls, 0) AS calls FROM days d LEFT JOIN v USING (date)),
w AS (SELECT date, calls, count(*) OVER t AS n, avg(calls) OVER t AS trailing_mean,
             stddev_pop(calls) OVER t AS trailing_sd
      FROM s WINDOW t AS (ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT date, calls::BIGINT AS calls, trailing_mean, trailing_sd, (calls - trailing_mean) / trailing_sd AS z
FROM w WHERE n = 28 AND trailing_sd <> 0 AND abs((calls - trailing_mean) / trailing_sd) > 3
"""

VOLUME_ANOMALIES_SQL = f"WITH daily AS ({DAILY_MODEL_METRICS_SQL}),\n{VOLUME_ANOMALIES_BODY}"


def cost_per_successful_call(calls: DataFrame) -> DataFrame:
    """Unit economics per model and month: spend per successful call and per
    thousand tokens (failed calls are billed too, so failures raise the cost
    of each success)."""
    agg = (
        _with_model_and_time(calls)
        .groupBy(month_start(call_date("timestamp")).alias("month"), "model")
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.sum("is_success").cast("long").alias("successful_calls"),
            F.sum("total_tokens").cast("long").alias("tokens"),
            exact_sum("cost_usd", COST_SCALE).alias("spend_usd"),
        )
    )
    return agg.select(
        "month",
        "model",
        "calls",
        "successful_calls",
        "tokens",
        "spend_usd",
        F.try_divide(F.col("spend_usd"), F.col("successful_calls").cast("double")).alias("cost_per_success_usd"),
        (F.try_divide(F.col("spend_usd"), F.col("tokens").cast("double")) * F.lit(1000.0)).alias(
            "cost_per_1k_tokens_usd"
        ),
    )


COST_PER_SUCCESSFUL_CALL_SQL = """
WITH a AS (
  SELECT date_trunc('month', CAST("timestamp" AS DATE))::DATE AS month, model, count(*)::BIGINT AS calls,
         sum(is_success)::BIGINT AS successful_calls, sum(total_tokens)::BIGINT AS tokens,
         coalesce(sum(round(cost_usd * 1e6)::BIGINT)::DOUBLE / 1e6, 0) AS spend_usd
  FROM inference_logs WHERE model IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY 1, 2)
SELECT *, CASE WHEN successful_calls <> 0 THEN spend_usd / successful_calls END AS cost_per_success_usd,
       CASE WHEN tokens <> 0 THEN spend_usd / tokens * 1000.0 END AS cost_per_1k_tokens_usd
FROM a
"""
