"""The curated tables: daily model metrics, customer usage, use-case performance
and published experiments, plus the weekly and customer-day variants.

Each mart is one aggregation over the call log. Spark aggregates partially
inside every map task before the shuffle, so a hot key (one account, one
model-day) reaches the reducers as one partial row per task instead of its raw
rows. The exact 95th percentile keeps one counter per distinct latency in a
group; latency carries one decimal, which bounds that map whatever the row
count. ``approx_p95_latency_daily`` covers data without that bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions.calendar import call_date, week_start
from callscope.functions.numeric import (
    COST_SCALE,
    LATENCY_SCALE,
    exact_mean,
    exact_sum,
    integer_mean,
    numpy_round,
    unit_sum,
)
from callscope.sources.schemas import CUSTOMER_PROFILES, MODEL_EXPERIMENTS
from callscope.sources.tables import conform

PROFILE_COLUMNS = [f.name for f in CUSTOMER_PROFILES.fields]


def _model_metrics(calls: DataFrame, key: Column, key_name: str) -> DataFrame:
    """Volume, tokens, latency, p95, cost, CSAT and error rate per key and model."""
    valid = calls.where(F.col("timestamp").isNotNull() & F.col("model").isNotNull())
    agg = valid.groupBy(key.alias(key_name), "model").agg(
        F.count(F.lit(1)).alias("total_calls"),
        F.sum("is_success").cast("long").alias("success_calls"),
        F.sum("total_tokens").cast("long").alias("total_tokens"),
        exact_mean("latency_ms", LATENCY_SCALE).alias("avg_latency_ms"),
        F.percentile("latency_ms", 0.95).alias("p95_latency_ms"),
        exact_sum("cost_usd", COST_SCALE).alias("total_cost_usd"),
        integer_mean("csat_score").alias("avg_csat"),
    )
    return round_model_metrics(agg, key_name)


def round_model_metrics(agg: DataFrame, key_name: str) -> DataFrame:
    """Round the unrounded per-key, per-model measures and add the error rate."""
    failed_share = (F.col("total_calls") - F.col("success_calls")) / F.col("total_calls")
    return agg.select(
        key_name,
        "model",
        "total_calls",
        "success_calls",
        "total_tokens",
        numpy_round("avg_latency_ms", 3).alias("avg_latency_ms"),
        numpy_round("p95_latency_ms", 3).alias("p95_latency_ms"),
        numpy_round("total_cost_usd", 3).alias("total_cost_usd"),
        numpy_round("avg_csat", 3).alias("avg_csat"),
        numpy_round(failed_share * F.lit(100.0), 2).alias("error_rate_pct"),
    )


def daily_model_metrics(calls: DataFrame) -> DataFrame:
    """The ``fact_daily_model_metrics`` table: one row per calendar date and model.

    Every row counts, repeated deliveries included. Calls without a timestamp
    or model are left out. Means and the percentile skip missing values.
    """
    return _model_metrics(calls, call_date("timestamp"), "date")


def weekly_model_report(calls: DataFrame) -> DataFrame:
    """The daily measures per ISO week (starting Monday) and model.

    Computed from the calls, not from daily rows, because daily percentiles
    and rounded means cannot be merged.
    """
    return _model_metrics(calls, week_start(call_date("timestamp")), "week_start")


def usage_aggregates(calls: DataFrame) -> DataFrame:
    """Per-customer usage: the aggregate half of ``customer_usage``.

    Calls are first reduced to one row per account, model and use case, from
    which totals and most frequent values follow.
    """
    parts = (
        calls.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "model", "use_case")
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.sum("total_tokens").alias("tokens"),
            unit_sum("cost_usd", COST_SCALE).alias("cost_units"),
            F.sum("csat_score").alias("csat_sum"),
            F.count("csat_score").alias("csat_n"),
            F.sum("is_success").alias("success"),
        )
        .repartition("customer_id")
    )
    for value in ("model", "use_case"):
        parts = parts.withColumn(f"{value}_calls", F.sum("calls").over(Window.partitionBy("customer_id", value)))

    def most_frequent(value: str) -> Column:
        """Ties go to the smallest string."""
        return F.min(F.when(F.col(value).isNotNull(), F.struct(-F.col(f"{value}_calls"), F.col(value)))).getField(value)

    return parts.groupBy("customer_id").agg(
        F.sum("calls").alias("total_calls"),
        F.sum("tokens").cast("long").alias("total_tokens"),
        (F.coalesce(F.sum("cost_units"), F.lit(0)).cast("double") / F.lit(float(10**COST_SCALE))).alias("spend"),
        F.try_divide(F.sum("csat_sum").cast("double"), F.sum("csat_n").cast("double")).alias("csat"),
        F.try_divide(F.sum("success").cast("double"), F.sum("calls").cast("double")).alias("success_share"),
        most_frequent("model").alias("favourite_model"),
        most_frequent("use_case").alias("top_use_case"),
    )


def distinct_profiles(profiles: DataFrame) -> DataFrame:
    """One row per account: repeated profile rows are identical copies.

    Deduplicating on the account id shuffles the profiles by that id, which
    is the partitioning the joins to per-account usage need, so they add no
    further exchange.
    """
    return profiles.dropDuplicates(["customer_id"])


def customer_usage(calls: DataFrame, profiles: DataFrame) -> DataFrame:
    """The ``dim_customer_usage`` table: every profiled account with its usage.

    Calls are aggregated per account before the join, so the join sees one
    row per account. Calls from accounts without a profile drop out; profiles
    without calls get zero totals and null means. Spend is rounded to three
    decimals and then to two; the favourite model and top use case are the
    most frequent non-null values, ties going to the smallest string.
    """
    return finish_customer_usage(distinct_profiles(profiles), usage_aggregates(calls))


def finish_customer_usage(profiles: DataFrame, usage: DataFrame) -> DataFrame:
    """Join unrounded per-account usage to the profiles and round it.

    ``usage`` has ``customer_id, total_calls, total_tokens, spend, csat,
    success_share, favourite_model, top_use_case``.
    """
    joined = profiles.join(usage, "customer_id", "left")
    return joined.select(
        *PROFILE_COLUMNS,
        F.coalesce("total_calls", F.lit(0)).cast("long").alias("total_calls"),
        F.coalesce("total_tokens", F.lit(0)).cast("long").alias("total_tokens"),
        F.coalesce(
            numpy_round(numpy_round("spend", 3), 2), F.lit(0.0)
        ).alias("total_spend_usd"),
        numpy_round("csat", 3).alias("avg_csat"),
        numpy_round((F.lit(1.0) - F.col("success_share")) * F.lit(100.0), 3).alias(
            "error_rate"
        ),
        "favourite_model",
        "top_use_case",
    )


def usecase_performance(calls: DataFrame) -> DataFrame:
    """The ``fact_usecase_performance`` table: counts and means per use case and model."""
    agg = (
        calls.where(F.col("use_case").isNotNull() & F.col("model").isNotNull())
        .groupBy("use_case", "model")
        .agg(
            F.count(F.lit(1)).alias("calls"),
            integer_mean("input_tokens").alias("avg_input_tokens"),
            integer_mean("output_tokens").alias("avg_output_tokens"),
            exact_mean("latency_ms", LATENCY_SCALE).alias("avg_latency_ms"),
            exact_mean("cost_usd", COST_SCALE).alias("avg_cost_usd"),
            integer_mean("csat_score").alias("avg_csat"),
            integer_mean("is_success").alias("success_rate"),
        )
    )
    means = [
        "avg_input_tokens",
        "avg_output_tokens",
        "avg_latency_ms",
        "avg_cost_usd",
        "avg_csat",
        "success_rate",
    ]
    return agg.select(
        "use_case", "model", "calls", *[numpy_round(m, 4).alias(m) for m in means]
    )


def publish_experiments(experiments: DataFrame) -> DataFrame:
    """The ``dim_model_experiments`` table: the A/B records with declared types.

    ``significant`` is the experimenter's recorded verdict and is passed
    through, never recomputed from the p-value.
    """
    return conform(experiments, MODEL_EXPERIMENTS)


def customer_daily_usage(calls: DataFrame) -> DataFrame:
    """Per account and calendar date: calls, failures, ratings, tokens and spend.

    A reusable daily customer table; accounts need no profile.
    """
    return (
        calls.where(F.col("customer_id").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy("customer_id", call_date("timestamp").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.count_if(F.col("is_success") == 0).alias("failed_calls"),
            F.count("csat_score").alias("rated_calls"),
            F.coalesce(F.sum("csat_score"), F.lit(0)).cast("long").alias("csat_sum"),
            F.sum("total_tokens").cast("long").alias("tokens"),
            exact_sum("cost_usd", COST_SCALE).alias("spend_usd"),
        )
    )


_MODEL_METRICS_SQL = """
SELECT {key} AS {key_name}, model,
       count(*)::BIGINT AS total_calls,
       sum(is_success)::BIGINT AS success_calls,
       sum(total_tokens)::BIGINT AS total_tokens,
       round_even(sum(round(latency_ms * 10)::BIGINT)::DOUBLE / count(latency_ms) / 10.0 * 1e3, 0) / 1e3
         AS avg_latency_ms,
       round_even(quantile_cont(latency_ms, 0.95) * 1e3, 0) / 1e3 AS p95_latency_ms,
       round_even(coalesce(sum(round(cost_usd * 1e6)::BIGINT)::DOUBLE / 1e6, 0) * 1e3, 0) / 1e3
         AS total_cost_usd,
       round_even(sum(csat_score)::DOUBLE / count(csat_score) * 1e3, 0) / 1e3 AS avg_csat,
       round_even((count(*) - sum(is_success))::DOUBLE / count(*) * 100.0 * 1e2, 0) / 1e2
         AS error_rate_pct
FROM inference_logs
WHERE "timestamp" IS NOT NULL AND model IS NOT NULL
GROUP BY 1, 2
"""

DAILY_MODEL_METRICS_SQL = _MODEL_METRICS_SQL.format(
    key='CAST("timestamp" AS DATE)', key_name="date"
)

WEEKLY_MODEL_REPORT_SQL = _MODEL_METRICS_SQL.format(
    key="CAST(date_trunc('week', CAST(\"timestamp\" AS DATE)) AS DATE)", key_name="week_start"
)

CUSTOMER_USAGE_SQL = """
WITH p AS (SELECT DISTINCT * FROM customer_profiles),
u AS (
  SELECT customer_id, count(*) AS n, sum(total_tokens) AS tokens,
         coalesce(sum(round(cost_usd * 1e6)::BIGINT)::DOUBLE / 1e6, 0) AS spend,
         sum(csat_score)::DOUBLE / count(csat_score) AS csat,
         sum(is_success)::DOUBLE / count(*) AS success_share
  FROM inference_logs WHERE customer_id IS NOT NULL GROUP BY customer_id),
fm AS (
  SELECT customer_id, model AS favourite_model FROM (
    SELECT customer_id, model, row_number() OVER (
      PARTITION BY customer_id ORDER BY count(*) DESC, model) AS rn
    FROM inference_logs WHERE customer_id IS NOT NULL AND model IS NOT NULL
    GROUP BY customer_id, model) WHERE rn = 1),
fu AS (
  SELECT customer_id, use_case AS top_use_case FROM (
    SELECT customer_id, use_case, row_number() OVER (
      PARTITION BY customer_id ORDER BY count(*) DESC, use_case) AS rn
    FROM inference_logs WHERE customer_id IS NOT NULL AND use_case IS NOT NULL
    GROUP BY customer_id, use_case) WHERE rn = 1)
SELECT p.customer_id, p.company, p.industry, p.plan, p.signup_date, p.region,
       p.monthly_budget_usd, p.is_churned,
       coalesce(u.n, 0)::BIGINT AS total_calls,
       coalesce(u.tokens, 0)::BIGINT AS total_tokens,
       coalesce(round_even(round_even(u.spend * 1e3, 0) / 1e3 * 1e2, 0) / 1e2, 0.0)
         AS total_spend_usd,
       round_even(u.csat * 1e3, 0) / 1e3 AS avg_csat,
       round_even((1.0 - u.success_share) * 100.0 * 1e3, 0) / 1e3 AS error_rate,
       fm.favourite_model, fu.top_use_case
FROM p LEFT JOIN u USING (customer_id)
LEFT JOIN fm USING (customer_id) LEFT JOIN fu USING (customer_id)
"""

USECASE_PERFORMANCE_SQL = """
SELECT use_case, model, count(*)::BIGINT AS calls,
       round_even(sum(input_tokens)::DOUBLE / count(*) * 1e4, 0) / 1e4 AS avg_input_tokens,
       round_even(sum(output_tokens)::DOUBLE / count(*) * 1e4, 0) / 1e4 AS avg_output_tokens,
       round_even(sum(round(latency_ms * 10)::BIGINT)::DOUBLE / count(latency_ms) / 10.0 * 1e4, 0) / 1e4
         AS avg_latency_ms,
       round_even(sum(round(cost_usd * 1e6)::BIGINT)::DOUBLE / count(cost_usd) / 1e6 * 1e4, 0) / 1e4
         AS avg_cost_usd,
       round_even(sum(csat_score)::DOUBLE / count(csat_score) * 1e4, 0) / 1e4 AS avg_csat,
       round_even(sum(is_success)::DOUBLE / count(*) * 1e4, 0) / 1e4 AS success_rate
FROM inference_logs
WHERE use_case IS NOT NULL AND model IS NOT NULL
GROUP BY use_case, model
"""

PUBLISH_EXPERIMENTS_SQL = "SELECT * FROM model_experiments"

CUSTOMER_DAILY_USAGE_SQL = """
SELECT customer_id, CAST("timestamp" AS DATE) AS date,
       count(*)::BIGINT AS calls,
       count(*) FILTER (WHERE is_success = 0)::BIGINT AS failed_calls,
       count(csat_score)::BIGINT AS rated_calls,
       coalesce(sum(csat_score), 0)::BIGINT AS csat_sum,
       sum(total_tokens)::BIGINT AS tokens,
       coalesce(sum(round(cost_usd * 1e6)::BIGINT)::DOUBLE / 1e6, 0) AS spend_usd
FROM inference_logs
WHERE customer_id IS NOT NULL AND "timestamp" IS NOT NULL
GROUP BY 1, 2
"""
