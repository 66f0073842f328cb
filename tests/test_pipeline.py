"""The writing runs: curated tables, reports, dashboard data sets and validation."""

from __future__ import annotations

import glob
import os
import tempfile

import pandas as pd
import pytest

from callscope.sources.tables import Sources
from callscope.sources.files import write_csv
from callscope.operators import quality
from callscope.plans import jobs, pipeline
from tests.conftest import assert_same_rows, data_dir


@pytest.fixture(scope="module")
def warehouse(spark):
    root = tempfile.mkdtemp(prefix="callscope-test-")
    counts = pipeline.curate_warehouse(spark, data_dir("sf0.01"), f"{root}/curated")
    return root, {r.table_name: r.row_count for r in counts.collect()}


def test_curated_tables_hold_the_mart_rows(spark, warehouse):
    root, counts = warehouse
    src = data_dir("sf0.01")
    expected = {
        "fact_daily_model_metrics": jobs.daily_model_metrics(spark, src),
        "dim_customer_usage": jobs.customer_usage(spark, src),
        "fact_usecase_performance": jobs.usecase_performance(spark, src),
        "dim_model_experiments": jobs.publish_experiments(spark, src),
    }
    assert set(counts) == set(expected)
    cur = pipeline.Curated(spark, f"{root}/curated")
    for name, df in expected.items():
        back = cur.table(name)
        assert back.columns == df.columns
        assert counts[name] == back.count() == df.count()
        assert_same_rows([tuple(r) for r in back.collect()], [tuple(r) for r in df.collect()])


def test_rerun_replaces_tables(spark, warehouse):
    root, counts = warehouse
    again = pipeline.curate_warehouse(spark, data_dir("sf0.01"), f"{root}/curated")
    assert {r.table_name: r.row_count for r in again.collect()} == counts
    assert pipeline.Curated(spark, f"{root}/curated").daily.count() == counts["fact_daily_model_metrics"]


def test_reports_write_csv_and_whatif(spark, warehouse):
    root, _ = warehouse
    run = pipeline.analysis_reports(spark, f"{root}/curated", f"{root}/reports")
    counts = {r.output_name: r.row_count for r in run.counts.collect()}
    assert set(counts) == {
        "model_leaderboard", "csat_trend", "csat_by_usecase", "error_rate_heatmap",
        "csat_intervention_simulation",
    }
    for name in ["model_leaderboard", "csat_trend", "csat_by_usecase", "error_rate_heatmap"]:
        files = glob.glob(os.path.join(root, "reports", name, "part-*.csv"))
        assert len(files) == 1
        frame = pd.read_csv(files[0], keep_default_na=False)
        assert len(frame) == counts[name]
    leader = pd.read_csv(glob.glob(os.path.join(root, "reports", "model_leaderboard", "part-*.csv"))[0])
    assert list(leader.columns) == [
        "model", "total_calls", "avg_latency_ms", "avg_csat", "total_cost_usd", "avg_error_rate_pct",
    ]
    assert list(leader["avg_csat"]) == sorted(leader["avg_csat"], reverse=True)
    assert len(run.printed["csat_trend_lift"]) == 1
    assert len(run.printed["top_customers"]) == min(20, counts["csat_intervention_simulation"])


def test_dashboard_counts(spark, warehouse):
    root, counts = warehouse
    out = pipeline.dashboard_datasets(spark, f"{root}/curated", f"{root}/dashboard")
    got = {r.dataset: r.row_count for r in out.collect()}
    assert got["csat_distribution"] == 100
    assert got["daily_volume"] == spark.read.parquet(f"{root}/dashboard/daily_volume").count()
    assert set(got) == {"leaderboard", "csat_by_month_model", "usecase_csat", "csat_distribution", "daily_volume"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_validation_split(spark, duck_by_dir, folder):
    root = data_dir(folder)
    got = jobs.validate_calls(spark, root)
    expected = duck_by_dir(root).execute(quality.VALIDATE_CALLS_SQL).fetchall()
    assert_same_rows([tuple(r) for r in got.collect()], expected)


@pytest.mark.parametrize(
    "job,sql",
    [
        (jobs.curate_warehouse, pipeline.CURATE_WAREHOUSE_SQL),
        (jobs.analysis_reports, pipeline.ANALYSIS_REPORTS_SQL),
        (jobs.dashboard_datasets, pipeline.DASHBOARD_DATASETS_SQL),
    ],
    ids=["curate_warehouse", "analysis_reports", "dashboard_datasets"],
)
def test_run_counts_match_duckdb(spark, duck_by_dir, job, sql):
    root = data_dir("odd")
    got = job(spark, root)
    expected = duck_by_dir(root).execute(sql)
    assert got.columns == [d[0] for d in expected.description]
    assert_same_rows([tuple(r) for r in got.collect()], expected.fetchall())


def test_csv_files_give_the_same_curated_tables(spark, tmp_path):
    root = data_dir("sf0.001")
    src = Sources(spark, root)
    for name, df in (("calls", src.calls.drop("received_at")), ("profiles", src.profiles), ("experiments", src.experiments)):
        write_csv(df, f"{tmp_path}/{name}")
    pipeline.curate_csv_files(spark, *(f"{tmp_path}/{n}" for n in ("calls", "profiles", "experiments")), f"{tmp_path}/from_csv")
    pipeline.curate_warehouse(spark, root, f"{tmp_path}/from_tables")
    for name in pipeline.CURATED:
        one, other = (spark.read.parquet(f"{tmp_path}/{way}/{name}") for way in ("from_csv", "from_tables"))
        assert one.count() and one.exceptAll(other).count() == other.exceptAll(one).count() == 0, name
