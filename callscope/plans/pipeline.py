"""The batch runs: curate the warehouse, write the reports, build the dashboard.

``curate_warehouse`` reads the three inputs and replaces the four curated
tables. ``analysis_reports`` and ``dashboard_datasets`` read only those
curated (rounded) tables, which are small, so the reports never rescan the
call log. Every run returns one row per output with the rows written.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.operators import interventions, marts, reports
from callscope.session import job_dir
from callscope.sources import schemas
from callscope.sources.files import read_calls_csv, read_experiments_csv, read_parquet, read_profiles_csv, write_csv, write_parquet
from callscope.sources.tables import Sources

CURATED = (
    "fact_daily_model_metrics",
    "dim_customer_usage",
    "fact_usecase_performance",
    "dim_model_experiments",
)


def _counts(spark: SparkSession, rows: list[tuple[str, int]], name_col: str) -> DataFrame:
    return spark.createDataFrame(rows, f"{name_col} string, row_count bigint")


def curate_warehouse(spark: SparkSession, source_dir: str, output_root: str) -> DataFrame:
    """Build and replace the four curated tables under ``output_root``.

    Returns ``(table_name, row_count)`` per table. Each table is written with
    overwrite semantics, so a rerun replaces it and a reader afterwards never
    sees old and new rows together.
    """
    src = Sources(spark, source_dir)
    return write_curated(src.calls, src.profiles, src.experiments, output_root)


def curate_csv_files(spark: SparkSession, calls: str, profiles: str, experiments: str, output_root: str) -> DataFrame:
    """``curate_warehouse`` over CSV files with a header; the call log has no ``received_at``.

    Also returns ``total_calls``, the calls that each table accounts for (null
    for the experiments), to compare with the files. The calls are parsed once
    and kept as Parquet for the tables built from them.
    """
    parsed = f"{output_root}/parsed_calls"
    write_parquet(read_calls_csv(spark, calls, with_arrival=False), parsed)
    received = write_curated(read_parquet(spark, parsed), read_profiles_csv(spark, profiles), read_experiments_csv(spark, experiments), output_root)
    counted = {"fact_daily_model_metrics": "total_calls", "dim_customer_usage": "total_calls", "fact_usecase_performance": "calls"}
    totals = [read_parquet(spark, f"{output_root}/{name}").agg(F.lit(name).alias("table_name"), F.coalesce(F.sum(column), F.lit(0)).alias("total_calls")) for name, column in counted.items()]
    return received.join(reduce(DataFrame.union, totals), "table_name", "left")


def write_curated(calls: DataFrame, profiles: DataFrame, experiments: DataFrame, output_root: str) -> DataFrame:
    """Write the four curated tables and count their rows."""
    tables = {
        "fact_daily_model_metrics": marts.daily_model_metrics(calls),
        "dim_customer_usage": marts.customer_usage(calls, profiles),
        "fact_usecase_performance": marts.usecase_performance(calls),
        "dim_model_experiments": marts.publish_experiments(experiments),
    }
    rows = [(name, write_parquet(df, f"{output_root}/{name}")) for name, df in tables.items()]
    return _counts(calls.sparkSession, rows, "table_name")


@dataclass
class Curated:
    """The curated tables under one root, read back with their declared types."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        return read_parquet(self.spark, f"{self.root}/{name}", schemas.CURATED_TABLES[name])

    @property
    def daily(self) -> DataFrame:
        return self.table("fact_daily_model_metrics")

    @property
    def usage(self) -> DataFrame:
        return self.table("dim_customer_usage")

    @property
    def usecase(self) -> DataFrame:
        return self.table("fact_usecase_performance")


@dataclass
class ReportRun:
    """What a reporting run wrote (``counts``) and the reports it only returns."""

    counts: DataFrame
    printed: dict[str, list] = field(default_factory=dict)


def analysis_reports(spark: SparkSession, curated_root: str, output_root: str) -> ReportRun:
    """Write the report CSVs and the what-if table from the curated tables.

    Written: ``model_leaderboard``, ``csat_trend``, ``csat_by_usecase`` and
    ``error_rate_heatmap`` as single CSV files with a header (these reports
    are bounded by models, months and use cases), and
    ``csat_intervention_simulation`` as a Parquet table (one row per
    account). Also computed and returned but not written: the trend lift,
    the latency/CSAT correlation, the top spenders and the what-if summary.
    """
    cur = Curated(spark, curated_root)
    daily, usage, usecase = cur.daily, cur.usage, cur.usecase
    trend = reports.csat_trend(daily)
    whatif = interventions.csat_whatif(usage)
    written = [
        ("model_leaderboard", write_csv(reports.model_leaderboard(daily), f"{output_root}/model_leaderboard", True)),
        ("csat_trend", write_csv(trend, f"{output_root}/csat_trend", True)),
        ("csat_by_usecase", write_csv(reports.csat_by_usecase(usecase), f"{output_root}/csat_by_usecase", True)),
        ("error_rate_heatmap", write_csv(reports.error_rate_heatmap(daily), f"{output_root}/error_rate_heatmap", True)),
        ("csat_intervention_simulation", write_parquet(whatif, f"{output_root}/csat_intervention_simulation")),
    ]
    printed = {
        "csat_trend_lift": reports.csat_trend_lift(trend).collect(),
        "latency_csat_correlation": reports.latency_csat_correlation(daily).collect(),
        "top_customers": reports.top_customers(usage).collect(),
        "csat_whatif_summary": interventions.csat_whatif_summary(
            read_parquet(spark, f"{output_root}/csat_intervention_simulation")
        ).collect(),
    }
    return ReportRun(_counts(spark, written, "output_name"), printed)


def dashboard_datasets(spark: SparkSession, curated_root: str, output_root: str) -> DataFrame:
    """Write the five chart data sets of the dashboard as Parquet tables."""
    cur = Curated(spark, curated_root)
    daily, usage, usecase = cur.daily, cur.usage, cur.usecase
    sets = {
        "leaderboard": reports.model_leaderboard(daily),
        "csat_by_month_model": reports.csat_trend_by_model(daily),
        "usecase_csat": reports.usecase_csat_chart(usecase),
        "csat_distribution": interventions.csat_distribution(interventions.csat_whatif(usage)),
        "daily_volume": reports.daily_volume(daily),
    }
    rows = [(name, write_parquet(df, f"{output_root}/{name}")) for name, df in sets.items()]
    return _counts(spark, rows, "dataset")


def run_dir(spark: SparkSession, job: str, source_dir: str) -> str:
    """A stable output folder per job and source under the shared folder."""
    key = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:10]
    return job_dir(spark, job, key)


def curate_warehouse_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """ETL run over ``source_dir`` into the shared folder; row counts per table."""
    return curate_warehouse(spark, source_dir, run_dir(spark, "warehouse", source_dir))


def analysis_reports_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curate ``source_dir``, then run the reports over the curated tables."""
    curated = run_dir(spark, "warehouse", source_dir)
    curate_warehouse(spark, source_dir, curated)
    return analysis_reports(spark, curated, run_dir(spark, "reports", source_dir)).counts


def dashboard_datasets_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curate ``source_dir``, then write the dashboard data sets."""
    curated = run_dir(spark, "warehouse", source_dir)
    curate_warehouse(spark, source_dir, curated)
    return dashboard_datasets(spark, curated, run_dir(spark, "dashboard", source_dir))


def _count(sql: str) -> str:
    return f"(SELECT count(*) FROM ({sql}))::BIGINT"


CURATE_WAREHOUSE_SQL = f"""
SELECT 'fact_daily_model_metrics' AS table_name, {_count(marts.DAILY_MODEL_METRICS_SQL)} AS row_count
UNION ALL SELECT 'dim_customer_usage', {_count(marts.CUSTOMER_USAGE_SQL)}
UNION ALL SELECT 'fact_usecase_performance', {_count(marts.USECASE_PERFORMANCE_SQL)}
UNION ALL SELECT 'dim_model_experiments', {_count(marts.PUBLISH_EXPERIMENTS_SQL)}
"""

ANALYSIS_REPORTS_SQL = f"""
SELECT 'model_leaderboard' AS output_name, {_count(reports.MODEL_LEADERBOARD_SQL)} AS row_count
UNION ALL SELECT 'csat_trend', {_count(reports.CSAT_TREND_SQL)}
UNION ALL SELECT 'csat_by_usecase', {_count(reports.CSAT_BY_USECASE_SQL)}
UNION ALL SELECT 'error_rate_heatmap', {_count(reports.ERROR_RATE_HEATMAP_SQL)}
UNION ALL SELECT 'csat_intervention_simulation', {_count(interventions.CSAT_WHATIF_SQL)}
"""

DASHBOARD_DATASETS_SQL = f"""
SELECT 'leaderboard' AS dataset, {_count(reports.MODEL_LEADERBOARD_SQL)} AS row_count
UNION ALL SELECT 'csat_by_month_model', {_count(reports.CSAT_TREND_BY_MODEL_SQL)}
UNION ALL SELECT 'usecase_csat', {_count(reports.CSAT_BY_USECASE_SQL)}
UNION ALL SELECT 'csat_distribution', {_count(interventions.CSAT_DISTRIBUTION_SQL)}
UNION ALL SELECT 'daily_volume', {_count(reports.DAILY_VOLUME_SQL)}
"""
