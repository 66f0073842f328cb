"""Data quality: repeated deliveries, validation rules, quality counts, orphan
and duplicate profiles, billing checks and arrival delays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.functions.calendar import call_date, month_start
from callscope.functions.joins import bounded_broadcast
from callscope.functions.numeric import COST_SCALE, exact_sum, scaled_units
from callscope.operators.enrich import rate_card_cost
from callscope.sources.schemas import CUSTOMER_PROFILES, INFERENCE_LOGS

CALL_COLUMNS = [f.name for f in INFERENCE_LOGS.fields]
PROFILE_COLUMNS = [f.name for f in CUSTOMER_PROFILES.fields]

MICROS_PER_SECOND = 1_000_000
HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400


def arrival_delay_micros() -> F.Column:
    """``received_at - timestamp`` in microseconds, independent of any zone."""
    delay = F.col("received_at").cast("timestamp_ntz") - F.col("timestamp").cast("timestamp_ntz")
    return (delay.cast("interval second").cast("decimal(18,6)") * 1_000_000).cast("long")


def dedupe_calls(calls: DataFrame) -> DataFrame:
    """One row per call id with the number of delivered copies.

    Copies of a call are identical rows, so grouping by every column yields
    one row per call id. Grouping on whole rows keeps the aggregation
    hash-based, and copies delivered to the same task are merged before the
    shuffle.
    """
    return calls.groupBy(*CALL_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


# Validation rules in the order they are checked; a call gets the first that fails.
VALIDATION_RULES = (
    "null_timestamp",
    "null_customer",
    "null_model",
    "unknown_model",
    "null_use_case",
    "null_latency",
    "token_mismatch",
    "negative_value",
    "bad_csat",
    "flag_mismatch",
)


def _known_models(rates: DataFrame) -> DataFrame:
    return bounded_broadcast(
        rates.select("model", F.lit(True).alias("known_model")).dropDuplicates(["model"])
    )


def flag_calls(calls: DataFrame, rates: DataFrame) -> DataFrame:
    """Every call with ``reason``: the first validation rule it breaks, or null."""
    c = F.col
    checks = {
        "null_timestamp": c("timestamp").isNull(),
        "null_customer": c("customer_id").isNull(),
        "null_model": c("model").isNull(),
        "unknown_model": c("known_model").isNull(),
        "null_use_case": c("use_case").isNull(),
        "null_latency": c("latency_ms").isNull(),
        "token_mismatch": c("total_tokens") != c("input_tokens") + c("output_tokens"),
        "negative_value": (c("input_tokens") < 0)
        | (c("output_tokens") < 0)
        | (c("total_tokens") < 0)
        | (c("latency_ms") < 0)
        | (c("cost_usd") < 0),
        "bad_csat": c("csat_score").isNotNull() & ~c("csat_score").between(1, 5),
        "flag_mismatch": c("is_success") != F.when(c("error_type").isNull(), 1).otherwise(0),
    }
    reason = None
    for rule in VALIDATION_RULES:
        test = F.coalesce(checks[rule], F.lit(False))
        reason = F.when(test, rule) if reason is None else reason.when(test, rule)
    joined = calls.join(_known_models(rates), "model", "left")
    return joined.select(*CALL_COLUMNS, reason.alias("reason"))


def validate_calls(calls: DataFrame, rates: DataFrame) -> DataFrame:
    """Call id, arrival time and broken rule (null when the call is fit)."""
    return flag_calls(calls, rates).select("log_id", "received_at", "reason")


def write_validated(flagged: DataFrame, out_dir: str) -> dict[str, str]:
    """Write fit calls to the clean table and the rest, with their reason, to the
    quarantine, in one pass over the calls.

    The two tables are the ``status=clean`` and ``status=quarantine``
    partitions of ``out_dir``; each replaces its earlier version.
    """
    status = F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
    (
        flagged.withColumn("status", status)
        .write.mode("overwrite")
        .partitionBy("status")
        .parquet(out_dir)
    )
    return {"clean": f"{out_dir}/status=clean", "quarantine": f"{out_dir}/status=quarantine"}


def log_quality_report(calls: DataFrame, rates: DataFrame) -> DataFrame:
    """Quality counts of the call log, one row per check.

    Row-level checks are one global aggregation; distinct call ids need a
    shuffle of the id column alone.
    """
    c = F.col
    delay = arrival_delay_micros()
    per_row = {
        "rows": F.count(F.lit(1)),
        "null_timestamp": F.count_if(c("timestamp").isNull()),
        "null_customer_id": F.count_if(c("customer_id").isNull()),
        "null_model": F.count_if(c("model").isNull()),
        "null_use_case": F.count_if(c("use_case").isNull()),
        "null_latency_ms": F.count_if(c("latency_ms").isNull()),
        "null_cost_usd": F.count_if(c("cost_usd").isNull()),
        "null_csat_score": F.count_if(c("csat_score").isNull()),
        "unknown_model": F.count_if(c("model").isNotNull() & c("known_model").isNull()),
        "zero_output_tokens": F.count_if(c("output_tokens") == 0),
        "failed_calls": F.count_if(c("is_success") == 0),
        "late_1h": F.count_if(delay > HOUR_SECONDS * MICROS_PER_SECOND),
        "late_1d": F.count_if(delay > DAY_SECONDS * MICROS_PER_SECOND),
    }
    row_checks = calls.join(_known_models(rates), "model", "left").agg(
        *[expr.alias(name) for name, expr in per_row.items()]
    )
    id_checks = (
        calls.groupBy("log_id")
        .agg(F.count(F.lit(1)).alias("copies"))
        .agg(
            F.count(F.lit(1)).alias("distinct_log_ids"),
            (F.sum("copies") - F.count(F.lit(1))).alias("repeated_rows"),
        )
    )

    def unpivot(df: DataFrame) -> DataFrame:
        return df.unpivot([], df.columns, "check_name", "row_count").select(
            "check_name", F.col("row_count").cast("long").alias("row_count")
        )

    return unpivot(row_checks).unionByName(unpivot(id_checks))


def profile_duplicates(profiles: DataFrame) -> DataFrame:
    """Account ids exported more than once, with copies and distinct versions
    (all eight columns compared, nulls equal to nulls, text exactly)."""
    versions = profiles.groupBy(*PROFILE_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_id = versions.groupBy("customer_id").agg(
        F.sum("n").cast("long").alias("copies"),
        F.count(F.lit(1)).alias("distinct_versions"),
    )
    return per_id.where(F.col("copies") > 1)


def billing_reconciliation(calls: DataFrame, rates: DataFrame) -> DataFrame:
    """Per month and model: billed cost against the rate-card price of the same
    calls, and how many calls disagree at six decimals."""
    card = bounded_broadcast(rates.select("model", "cost_per_1k_usd").dropDuplicates(["model"]))
    priced = (
        calls.where(F.col("model").isNotNull() & F.col("timestamp").isNotNull())
        .join(card, "model", "left")
        .withColumn("expected", rate_card_cost(F.col("cost_per_1k_usd"), F.col("total_tokens")))
    )
    billed_units = scaled_units("cost_usd", COST_SCALE)
    expected_units = scaled_units("expected", COST_SCALE)
    agrees = billed_units.isNotNull() & expected_units.isNotNull() & (billed_units == expected_units)
    agg = priced.groupBy(month_start(call_date("timestamp")).alias("month"), "model").agg(
        F.count(F.lit(1)).alias("calls"),
        exact_sum("cost_usd", COST_SCALE).alias("billed_usd"),
        exact_sum("expected", COST_SCALE).alias("expected_usd"),
        F.count_if(~F.coalesce(agrees, F.lit(False))).alias("mismatched_calls"),
    )
    return agg.withColumn("difference_usd", F.col("billed_usd") - F.col("expected_usd"))


def late_arrivals(calls: DataFrame) -> DataFrame:
    """Per call date: calls, calls over an hour and over a day late, the largest
    delay in whole seconds and the last arrival."""
    delay = arrival_delay_micros()
    return (
        calls.where(F.col("timestamp").isNotNull())
        .groupBy(call_date("timestamp").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.count_if(delay > HOUR_SECONDS * MICROS_PER_SECOND).alias("late_1h"),
            F.count_if(delay > DAY_SECONDS * MICROS_PER_SECOND).alias("late_1d"),
            F.floor(F.max(delay) / F.lit(MICROS_PER_SECOND)).cast("long").alias("max_delay_s"),
            F.max("received_at").alias("last_arrival"),
        )
    )


DEDUPE_CALLS_SQL = """
SELECT log_id, any_value("timestamp") AS "timestamp", any_value(customer_id) AS customer_id,
       any_value(model) AS model, any_value(use_case) AS use_case, any_value(input_tokens) AS input_tokens,
       any_value(output_tokens) AS output_tokens, any_value(total_tokens) AS total_tokens,
       any_value(latency_ms) AS latency_ms, any_value(cost_usd) AS cost_usd,
       any_value(error_type) AS error_type, any_value(csat_score) AS csat_score,
       any_value(is_success) AS is_success, any_value(received_at) AS received_at,
       count(*)::BIGINT AS copies
FROM inference_logs GROUP BY log_id
"""

VALIDATE_CALLS_SQL = """
SELECT l.log_id, l.received_at,
  CASE WHEN l."timestamp" IS NULL THEN 'null_timestamp'
       WHEN l.customer_id IS NULL THEN 'null_customer'
       WHEN l.model IS NULL THEN 'null_model'
       WHEN l.model NOT IN (SELECT model FROM model_rates) THEN 'unknown_model'
       WHEN l.use_case IS NULL THEN 'null_use_case'
       WHEN l.latency_ms IS NULL THEN 'null_latency'
       WHEN l.total_tokens <> l.input_tokens + l.output_tokens THEN 'token_mismatch'
       WHEN l.input_tokens < 0 OR l.output_tokens < 0 OR l.total_tokens < 0 OR l.latency_ms < 0
            OR coalesce(l.cost_usd < 0, false) THEN 'negative_value'
       WHEN l.csat_score IS NOT NULL AND (l.csat_score < 1 OR l.csat_score > 5) THEN 'bad_csat'
       WHEN l.is_success <> CASE WHEN l.error_type IS NULL THEN 1 ELSE 0 END THEN 'flag_mismatch'
  END AS reason
FROM inference_logs l
"""

LOG_QUALITY_REPORT_SQL = """
WITH l AS (SELECT *, date_diff('microsecond', "timestamp", received_at) AS delay FROM inference_logs),
v AS (
  SELECT count(*) AS "rows", count(DISTINCT log_id) AS distinct_log_ids,
         count(*) - count(DISTINCT log_id) AS repeated_rows,
         count(*) FILTER (WHERE "timestamp" IS NULL) AS null_timestamp,
         count(*) FILTER (WHERE customer_id IS NULL) AS null_customer_id,
         count(*) FILTER (WHERE model IS NULL) AS null_model,
         count(*) FILTER (WHERE use_case IS NULL) AS null_use_case,
         count(*) FILTER (WHERE latency_ms IS NULL) AS null_latency_ms,
         count(*) FILTER (WHERE cost_usd IS NULL) AS null_cost_usd,
         count(*) FILTER (WHERE csat_score IS NULL) AS null_csat_score,
         count(*) FILTER (WHERE model IS NOT NULL AND model NOT IN (SELECT model FROM model_rates))
           AS unknown_model,
         count(*) FILTER (WHERE output_tokens = 0) AS zero_output_tokens,
         count(*) FILTER (WHERE is_success = 0) AS failed_calls,
         count(*) FILTER (WHERE delay > 3600000000) AS late_1h,
         count(*) FILTER (WHERE delay > 86400000000) AS late_1d
  FROM l)
SELECT check_name, row_count::BIGINT AS row_count FROM v UNPIVOT (row_count FOR check_name IN (COLUMNS(*)))
"""

PROFILE_DUPLICATES_SQL = """
SELECT customer_id, count(*)::BIGINT AS copies,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_profiles q WHERE q.customer_id = p.customer_id))::BIGINT
         AS distinct_versions
FROM customer_profiles p GROUP BY customer_id HAVING count(*) > 1
"""

BILLING_RECONCILIATION_SQL = """
WITH j AS (
  SELECT l.*, round_even(r.cost_per_1k_usd * l.total_tokens / 1000.0 * 1e6, 0) / 1e6 AS expected
  FROM inference_logs l LEFT JOIN model_rates r ON l.model = r.model
  WHERE l.model IS NOT NULL AND l."timestamp" IS NOT NULL)
SELECT date_trunc('month', CAST("timestamp" AS DATE))::DATE AS month, model, count(*)::BIGINT AS calls,
       coalesce(sum(round(cost_usd * 1e6)::BIGINT)::DOUBLE / 1e6, 0) AS billed_usd,
       coalesce(sum(round(expected * 1e6)::BIGINT)::DOUBLE / 1e6, 0) AS expected_usd,
       count(*) FILTER (WHERE NOT coalesce(round(cost_usd * 1e6) = round(expected * 1e6), false))::BIGINT
         AS mismatched_calls,
       coalesce(sum(round(cost_usd * 1e6)::BIGINT)::DOUBLE / 1e6, 0)
         - coalesce(sum(round(expected * 1e6)::BIGINT)::DOUBLE / 1e6, 0) AS difference_usd
FROM j GROUP BY 1, 2
"""

LATE_ARRIVALS_SQL = """
WITH l AS (SELECT *, date_diff('microsecond', "timestamp", received_at) AS delay
           FROM inference_logs WHERE "timestamp" IS NOT NULL)
SELECT CAST("timestamp" AS DATE) AS date, count(*)::BIGINT AS calls,
       count(*) FILTER (WHERE delay > 3600000000)::BIGINT AS late_1h,
       count(*) FILTER (WHERE delay > 86400000000)::BIGINT AS late_1d,
       CAST(floor(max(delay) / 1000000.0) AS BIGINT) AS max_delay_s,
       max(received_at) AS last_arrival
FROM l GROUP BY 1
"""
