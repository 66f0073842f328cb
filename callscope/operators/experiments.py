"""A/B experiment analytics over the experiment records and the call log.

Experiment windows are range conditions on dates. Rather than joining every
call to every overlapping experiment of its model, calls are first reduced to
one row per model and day, and each experiment is expanded to its
``duration_days`` days; the range join becomes an equi-join on (model, date)
against a table bounded by models x days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.functions.calendar import call_date
from callscope.functions.numeric import COST_SCALE, LATENCY_SCALE, pct_change, unit_sum

def _change_pct() -> F.Column:
    return pct_change("treatment_value", "baseline_value")


def experiment_effects(experiments: DataFrame) -> DataFrame:
    """Finished experiments (treatment recorded): end date, relative change and
    the recorded significance verdict."""
    finished = experiments.where(F.col("treatment_value").isNotNull())
    return finished.select(
        "experiment_id",
        "model",
        "variant",
        "metric",
        "start_date",
        F.date_add("start_date", F.col("duration_days").cast("int")).alias("end_date"),
        _change_pct().alias("change_pct"),
        "p_value",
        "significant",
    )


def experiment_summary(experiments: DataFrame) -> DataFrame:
    """Per model, metric and variant: experiments, still running, significant,
    and the mean relative change of those with one."""
    return experiments.groupBy("model", "metric", "variant").agg(
        F.count(F.lit(1)).alias("experiments"),
        F.count_if(F.col("treatment_value").isNull()).alias("running"),
        F.count_if(F.col("significant") == 1).alias("significant"),
        F.avg(_change_pct()).alias("avg_change_pct"),
    )


def experiment_days(experiments: DataFrame, *columns: str) -> DataFrame:
    """One row per experiment and calendar day of its run (start through
    start + duration - 1)."""
    last = F.date_add("start_date", F.col("duration_days").cast("int") - 1)
    days = F.when(last >= F.col("start_date"), F.sequence("start_date", last)).otherwise(
        F.array().cast("array<date>")
    )
    return experiments.select(*columns, F.explode(days).alias("date"))


def model_day_totals(calls: DataFrame) -> DataFrame:
    """Additive per-model, per-day call totals (sums and counts, no means)."""
    return (
        calls.where(F.col("model").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy("model", call_date("timestamp").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("calls"),
            unit_sum("latency_ms", LATENCY_SCALE).alias("latency_units"),
            F.count("latency_ms").alias("latency_n"),
            F.sum("csat_score").alias("csat_sum"),
            F.count("csat_score").alias("csat_n"),
            unit_sum("cost_usd", COST_SCALE).alias("cost_units"),
            F.count_if(F.col("is_success") == 0).alias("failed"),
        )
    )


def experiment_observed_metrics(experiments: DataFrame, calls: DataFrame) -> DataFrame:
    """Observed calls, latency, CSAT, cost and error rate of each experiment's
    model during its run."""
    # The totals hold one row per model and day. Their size is known only after
    # the aggregation runs, so the join is left to adaptive execution, which
    # broadcasts them from the measured shuffle size when they are small.
    totals = model_day_totals(calls)
    per_experiment = (
        experiment_days(experiments, "experiment_id", "model")
        .join(totals, ["model", "date"])
        .groupBy("experiment_id")
        .agg(
            F.sum("calls").alias("calls"),
            F.sum("latency_units").alias("latency_units"),
            F.sum("latency_n").alias("latency_n"),
            F.sum("csat_sum").alias("csat_sum"),
            F.sum("csat_n").alias("csat_n"),
            F.sum("cost_units").alias("cost_units"),
            F.sum("failed").alias("failed"),
        )
    )
    joined = experiments.select("experiment_id", "model").join(
        per_experiment, "experiment_id", "left"
    )
    return joined.select(
        "experiment_id",
        "model",
        F.coalesce("calls", F.lit(0)).cast("long").alias("calls"),
        (
            F.try_divide(F.col("latency_units").cast("double"), F.col("latency_n").cast("double"))
            / F.lit(float(10**LATENCY_SCALE))
        ).alias("avg_latency_ms"),
        F.try_divide(F.col("csat_sum").cast("double"), F.col("csat_n").cast("double")).alias("avg_csat"),
        (F.coalesce("cost_units", F.lit(0)).cast("double") / F.lit(float(10**COST_SCALE))).alias("cost_usd"),
        (F.try_divide(F.col("failed").cast("double"), F.col("calls").cast("double")) * 100.0).alias(
            "error_rate_pct"
        ),
    )


def active_experiments_daily(experiments: DataFrame) -> DataFrame:
    """Per day and model: experiments running and the distinct metrics they test."""
    return (
        experiment_days(experiments, "model", "metric")
        .groupBy("date", "model")
        .agg(
            F.count(F.lit(1)).alias("experiments"),
            F.count_distinct("metric").alias("metrics"),
        )
    )


def latest_significant_experiment(experiments: DataFrame) -> DataFrame:
    """Per model and metric, the latest-started experiment recorded as significant
    (ties to the largest experiment id)."""
    cols = ["experiment_id", "variant", "start_date", "baseline_value", "treatment_value", "p_value"]
    latest = (
        experiments.where(F.col("significant") == 1)
        .groupBy("model", "metric")
        .agg(F.max_by(F.struct(*cols), F.struct("start_date", "experiment_id")).alias("e"))
    )
    return latest.select("model", "metric", *[F.col(f"e.{c}").alias(c) for c in cols])


EXPERIMENT_EFFECTS_SQL = """
SELECT experiment_id, model, variant, metric, start_date,
       CAST(start_date + CAST(duration_days AS INTEGER) AS DATE) AS end_date,
       CASE WHEN baseline_value <> 0 THEN (treatment_value - baseline_value) / baseline_value * 100.0 END
         AS change_pct,
       p_value, significant
FROM model_experiments WHERE treatment_value IS NOT NULL
"""

EXPERIMENT_SUMMARY_SQL = """
SELECT model, metric, variant, count(*)::BIGINT AS experiments,
       count(*) FILTER (WHERE treatment_value IS NULL)::BIGINT AS running,
       count(*) FILTER (WHERE significant = 1)::BIGINT AS significant,
       avg(CASE WHEN baseline_value <> 0 THEN (treatment_value - baseline_value) / baseline_value * 100.0 END)
         AS avg_change_pct
FROM model_experiments GROUP BY 1, 2, 3
"""

EXPERIMENT_OBSERVED_METRICS_SQL = """
SELECT e.experiment_id, e.model, count(l.log_id)::BIGINT AS calls,
       sum(round(l.latency_ms * 10)::BIGINT)::DOUBLE / count(l.latency_ms) / 10.0 AS avg_latency_ms,
       sum(l.csat_score)::DOUBLE / count(l.csat_score) AS avg_csat,
       coalesce(sum(round(l.cost_usd * 1e6)::BIGINT)::DOUBLE / 1e6, 0) AS cost_usd,
       CASE WHEN count(l.log_id) > 0
            THEN count(l.log_id) FILTER (WHERE l.is_success = 0)::DOUBLE / count(l.log_id) * 100.0 END
         AS error_rate_pct
FROM model_experiments e LEFT JOIN inference_logs l
  ON l.model = e.model AND l."timestamp" IS NOT NULL
 AND CAST(l."timestamp" AS DATE) >= e.start_date
 AND CAST(l."timestamp" AS DATE) <= e.start_date + CAST(e.duration_days AS INTEGER) - 1
GROUP BY e.experiment_id, e.model
"""

ACTIVE_EXPERIMENTS_DAILY_SQL = """
WITH d AS (
  SELECT model, metric,
         CAST(unnest(generate_series(start_date, start_date + CAST(duration_days AS INTEGER) - 1, INTERVAL 1 DAY))
              AS DATE) AS date
  FROM model_experiments WHERE duration_days >= 1)
SELECT date, model, count(*)::BIGINT AS experiments, count(DISTINCT metric)::BIGINT AS metrics
FROM d GROUP BY 1, 2
"""

LATEST_SIGNIFICANT_EXPERIMENT_SQL = """
SELECT model, metric, experiment_id, variant, start_date, baseline_value, treatment_value, p_value
FROM (SELECT *, row_number() OVER (PARTITION BY model, metric ORDER BY start_date DESC, experiment_id DESC) AS rn
      FROM model_experiments WHERE significant = 1)
WHERE rn = 1
"""
