"""One job per query: read the tables under a source folder and return its result.

Every job takes ``(spark, source_dir)``; ``source_dir`` holds one Parquet
table per input (``inference_logs.parquet``, ``customer_profiles.parquet``,
``model_experiments.parquet``, ``model_rates.parquet``, ``csv_drops.parquet``).
Jobs are lazy: they return a DataFrame and Spark plans the whole chain at the
first action. Reports are computed from the curated tables derived here from
the same inputs; ``pipeline`` writes those tables once for a reporting run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from callscope.operators import (
    accounts,
    activity,
    approx,
    customers,
    effects,
    enrich,
    experiments,
    interventions,
    learning,
    levels,
    marts,
    quality,
    reports,
    traffic,
)
from callscope.plans import billing, daily_load, pipeline
from callscope.session import job_dir, new_run_id
from callscope.sources import landing, schemas
from callscope.sources.files import read_parquet_or_empty
from callscope.sources.tables import Sources


# Curated tables ------------------------------------------------------------


def enrich_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    return enrich.enrich_logs(Sources(spark, source_dir).calls)


def price_calls(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return enrich.price_calls(src.calls, src.rates)


def daily_model_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.daily_model_metrics(Sources(spark, source_dir).calls)


def weekly_model_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.weekly_model_report(Sources(spark, source_dir).calls)


def customer_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return marts.customer_usage(src.calls, src.profiles)


def usecase_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.usecase_performance(Sources(spark, source_dir).calls)


def publish_experiments(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.publish_experiments(Sources(spark, source_dir).experiments)


def customer_daily_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.customer_daily_usage(Sources(spark, source_dir).calls)


# Reports over the curated tables -------------------------------------------


def _daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_model_metrics(spark, source_dir)


def model_leaderboard(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.model_leaderboard(_daily(spark, source_dir))


def csat_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.csat_trend(_daily(spark, source_dir))


def csat_trend_lift(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.csat_trend_lift(reports.csat_trend(_daily(spark, source_dir)))


def latency_csat_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.latency_csat_correlation(_daily(spark, source_dir))


def top_customers(spark: SparkSession, source_dir: str, n: int = 20) -> DataFrame:
    return reports.top_customers(customer_usage(spark, source_dir), n)


def csat_by_usecase(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.csat_by_usecase(usecase_performance(spark, source_dir))


def error_rate_heatmap(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.error_rate_heatmap(_daily(spark, source_dir))


def csat_trend_by_model(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.csat_trend_by_model(_daily(spark, source_dir))


def daily_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.daily_volume(_daily(spark, source_dir))


# What-if scoring and interventions -----------------------------------------


def csat_whatif(spark: SparkSession, source_dir: str) -> DataFrame:
    return interventions.csat_whatif(customer_usage(spark, source_dir))


def csat_whatif_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return interventions.csat_whatif_summary(csat_whatif(spark, source_dir))


def csat_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return interventions.csat_distribution(csat_whatif(spark, source_dir))


def outreach_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    return interventions.outreach_flags(Sources(spark, source_dir).calls)


def routing_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return interventions.routing_candidates(src.calls, src.rates)


def fallback_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    return interventions.fallback_impact(Sources(spark, source_dir).calls)


# Customer analytics ---------------------------------------------------------


def monthly_customer_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.monthly_customer_spend(Sources(spark, source_dir).calls)


def budget_overruns(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return customers.budget_overruns(src.calls, src.profiles)


def plan_usage_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.plan_usage_summary(customer_usage(spark, source_dir))


def segment_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.segment_rollup(customer_usage(spark, source_dir))


def churn_usage_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.churn_usage_comparison(customer_usage(spark, source_dir))


def signup_cohort_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return customers.signup_cohort_activity(src.calls, src.profiles)


def monthly_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.monthly_active_customers(Sources(spark, source_dir).calls)


def customer_model_switches(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.customer_model_switches(Sources(spark, source_dir).calls)


def top_customers_per_industry(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    return customers.top_customers_per_industry(customer_usage(spark, source_dir), k)


def latency_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return customers.latency_by_region(src.calls, src.profiles)


def orphan_calls(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return customers.orphan_calls(src.calls, src.profiles)


# Traffic and model mix -------------------------------------------------------


def hourly_traffic(spark: SparkSession, source_dir: str) -> DataFrame:
    return traffic.hourly_traffic(Sources(spark, source_dir).calls)


def cost_bucket_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return traffic.cost_bucket_mix(Sources(spark, source_dir).calls)


def latency_tier_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return traffic.latency_tier_mix(Sources(spark, source_dir).calls)


def token_efficiency_by_use_case(spark: SparkSession, source_dir: str) -> DataFrame:
    return traffic.token_efficiency_by_use_case(Sources(spark, source_dir).calls)


def latency_percentiles_by_use_case(spark: SparkSession, source_dir: str) -> DataFrame:
    return traffic.latency_percentiles_by_use_case(Sources(spark, source_dir).calls)


def model_share_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return traffic.model_share_by_month(Sources(spark, source_dir).calls)


def volume_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    return traffic.volume_anomalies(daily_volume(spark, source_dir))


def top_use_cases_per_model(spark: SparkSession, source_dir: str) -> DataFrame:
    return traffic.top_use_cases_per_model(Sources(spark, source_dir).calls)


def slowest_calls(spark: SparkSession, source_dir: str, k: int = 100) -> DataFrame:
    return traffic.slowest_calls(Sources(spark, source_dir).calls, k)


def csat_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return traffic.csat_histogram(Sources(spark, source_dir).calls)


def error_type_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    return traffic.error_type_breakdown(Sources(spark, source_dir).calls)


def csat_rolling_7d_model(spark: SparkSession, source_dir: str) -> DataFrame:
    return traffic.csat_rolling_7d_model(Sources(spark, source_dir).calls)


def missing_model_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return traffic.missing_model_days(Sources(spark, source_dir).calls)


# Experiments -------------------------------------------------------------------


def experiment_effects(spark: SparkSession, source_dir: str) -> DataFrame:
    return experiments.experiment_effects(Sources(spark, source_dir).experiments)


def experiment_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return experiments.experiment_summary(Sources(spark, source_dir).experiments)


def experiment_observed_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return experiments.experiment_observed_metrics(src.experiments, src.calls)


def active_experiments_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return experiments.active_experiments_daily(Sources(spark, source_dir).experiments)


def latest_significant_experiment(spark: SparkSession, source_dir: str) -> DataFrame:
    return experiments.latest_significant_experiment(Sources(spark, source_dir).experiments)


# Data quality ---------------------------------------------------------------------


def dedupe_calls(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.dedupe_calls(Sources(spark, source_dir).calls)


def log_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return quality.log_quality_report(src.calls, src.rates)


def profile_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.profile_duplicates(Sources(spark, source_dir).profiles)


def billing_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return quality.billing_reconciliation(src.calls, src.rates)


def late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.late_arrivals(Sources(spark, source_dir).calls)


# Jobs that write their outputs ----------------------------------------------------
#
# Each run writes to a folder of its own inside the shared folder
# (``spark.checkpoint.dir``) and returns its result read back from there, so
# the result of an earlier run stays readable.


def _out(spark: SparkSession, job: str) -> str:
    return job_dir(spark, job, new_run_id())


def _landed_schema(schema: T.StructType) -> T.StructType:
    """Typed columns of landed rows: file, line number, then the table's columns."""
    return T.StructType(
        [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
        + list(schema.fields)
    )


def validate_calls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write fit calls to the clean table and the rest to the quarantine, then
    return every call's id, arrival time and broken rule (null when fit)."""
    src = Sources(spark, source_dir)
    out = _out(spark, "validated_calls")
    quality.write_validated(quality.flag_calls(src.calls, src.rates), out)
    return spark.read.parquet(out).select("log_id", "received_at", "reason")


def ingest_call_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse the landed call CSV lines, write typed calls and the quarantine,
    and return the typed calls."""
    out = _out(spark, "landed_calls")
    landing.write_parsed(landing.parse_call_lines(Sources(spark, source_dir).csv_drops), out)
    return read_parquet_or_empty(spark, f"{out}/status=valid", _landed_schema(schemas.CALL_CSV))


def ingest_profile_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse the landed profile CSV lines, write typed profiles and the
    quarantine, and return the typed profiles."""
    out = _out(spark, "landed_profiles")
    landing.write_parsed(landing.parse_profile_lines(Sources(spark, source_dir).csv_drops), out)
    return read_parquet_or_empty(spark, f"{out}/status=valid", _landed_schema(schemas.CUSTOMER_PROFILES))


def curate_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    return pipeline.curate_warehouse_job(spark, source_dir)


def analysis_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    return pipeline.analysis_reports_job(spark, source_dir)


def dashboard_datasets(spark: SparkSession, source_dir: str) -> DataFrame:
    return pipeline.dashboard_datasets_job(spark, source_dir)


# Approximate aggregates -------------------------------------------------------------


def approx_p95_latency_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_p95_latency_daily(Sources(spark, source_dir).calls)


def approx_distinct_customers_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_distinct_customers_daily(Sources(spark, source_dir).calls)


def approx_heavy_hitters(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_heavy_hitters(Sources(spark, source_dir).calls)


# Learned models -----------------------------------------------------------------------


def churn_model(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return learning.churn_model(marts.customer_usage(src.calls, src.profiles), src.calls)


def csat_model(spark: SparkSession, source_dir: str) -> DataFrame:
    return learning.csat_model(Sources(spark, source_dir).calls)


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return learning.customer_segments(marts.customer_usage(src.calls, src.profiles), src.calls)


def volume_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return learning.volume_forecast(Sources(spark, source_dir).calls)


# Monitoring and unit economics -------------------------------------------------------


def model_regressions(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.model_regressions(_daily(spark, source_dir))


def cost_per_successful_call(spark: SparkSession, source_dir: str) -> DataFrame:
    return traffic.cost_per_successful_call(Sources(spark, source_dir).calls)


# Sessions, retries and changes ---------------------------------------------------------


def customer_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.customer_sessions(Sources(spark, source_dir).calls)


def peak_concurrency(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.peak_concurrency(Sources(spark, source_dir).calls)


def csat_change_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.csat_change_drivers(Sources(spark, source_dir).calls)


def fallback_recovery(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.fallback_recovery(Sources(spark, source_dir).attempts)


def plan_change_effects(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return activity.plan_change_effects(src.profile_exports, src.calls)


def customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the versions of every profile as a table and return it."""
    out = _out(spark, "customer_history")
    activity.customer_history(Sources(spark, source_dir).profile_exports).write.parquet(out)
    return spark.read.parquet(out)


# Accounts over time ----------------------------------------------------------------------


def customer_health_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return accounts.customer_health_scores(src.calls, src.profiles)


def churn_survival(spark: SparkSession, source_dir: str) -> DataFrame:
    return accounts.churn_survival(Sources(spark, source_dir).profile_exports)


def plan_at_call(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return accounts.plan_at_call(src.calls, src.profile_exports)


# Effects and lasting shifts ----------------------------------------------------------------


def experiment_confidence(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return effects.experiment_confidence(src.experiments, src.calls)


def routing_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return effects.routing_effect(src.calls, src.rates)


def retry_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    return effects.retry_paths(Sources(spark, source_dir).attempts)


def latency_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store a latency summary per date and model, and derive all periods from the stored ones."""
    out = _out(spark, "latency_summaries")
    levels.latency_summaries(Sources(spark, source_dir).calls).write.parquet(out)
    return levels.latency_rollup(spark.read.parquet(out))


def model_change_points(spark: SparkSession, source_dir: str) -> DataFrame:
    return levels.model_change_points(_daily(spark, source_dir))


# Loads and invoices ----------------------------------------------------------------------


def load_landed_calls(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return daily_load.load_landed_calls(spark, src.csv_drops, src.calls, _out(spark, "daily_load"))


def monthly_invoices(spark: SparkSession, source_dir: str) -> DataFrame:
    return billing.issue_invoices(spark, Sources(spark, source_dir).calls, _out(spark, "invoices"))
