"""Invariants across queries, partitionings and time zones, a skewed input,
and the shape of the physical plans."""

from __future__ import annotations

import re

import duckdb
import pytest
from pyspark.sql import functions as F

from callscope.functions.partitions import deal_out
from callscope.operators import marts, traffic
from callscope.plans import jobs
from callscope.sources.tables import Sources
from tests.conftest import data_dir


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_call_totals_agree_across_reports(spark):
    root = data_dir("sf0.01")
    daily = jobs.daily_model_metrics(spark, root)
    total = daily.agg(F.sum("total_calls")).first()[0]
    assert jobs.daily_volume(spark, root).agg(F.sum("total_calls")).first()[0] == total
    assert jobs.model_leaderboard(spark, root).agg(F.sum("total_calls")).first()[0] == total
    assert jobs.hourly_traffic(spark, root).agg(F.sum("calls")).first()[0] == total


def test_results_do_not_depend_on_partitioning(spark):
    src = Sources(spark, data_dir("odd"))
    one, many = src.calls.coalesce(1), src.calls.repartition(13)
    for op in (marts.daily_model_metrics, marts.usecase_performance, traffic.model_share_by_month):
        assert rows(op(one)) == rows(op(many))
    assert rows(marts.customer_usage(one, src.profiles)) == rows(marts.customer_usage(many, src.profiles))


def test_results_do_not_depend_on_the_session_time_zone(spark):
    root = data_dir("odd")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = [rows(jobs.daily_model_metrics(spark, root)), rows(jobs.late_arrivals(spark, root))]
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        la = [rows(jobs.daily_model_metrics(spark, root)), rows(jobs.late_arrivals(spark, root))]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == la


def plan_of(df, run=True):
    if run:
        df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_metrics_shuffle_once_without_python(spark):
    plan = plan_of(jobs.daily_model_metrics(spark, data_dir("sf0.01")), run=False)
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1
    assert "PushedFilters: [IsNotNull(timestamp), IsNotNull(model)]" in plan


def test_top_k_plans(spark):
    root = data_dir("sf0.01")
    assert "TakeOrderedAndProject" in plan_of(jobs.top_customers(spark, root), run=False)
    for k in (100, 5000):
        plan = plan_of(traffic.slowest_calls(Sources(spark, root).calls, k), run=False)
        assert f"TakeOrderedAndProject(limit={k}" in plan
    assert "WindowGroupLimit" in plan_of(jobs.top_customers_per_industry(spark, root), run=False)


def test_model_switches_split_hot_accounts(spark):
    plan = plan_of(jobs.customer_model_switches(spark, data_dir("sf0.01")), run=False)
    # First by account and minute run, then by account over the run summaries.
    assert re.search(r"Exchange hashpartitioning\(customer_id#\d+L, run#\d+, \d+\)", plan)
    assert re.search(r"Exchange hashpartitioning\(customer_id#\d+L, \d+\)", plan)
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 2


PYTHON_ALLOWED = {"approx_heavy_hitters", "volume_forecast"}
BATCH = [
    "enrich_logs", "price_calls", "daily_model_metrics", "customer_usage", "usecase_performance",
    "model_leaderboard", "csat_distribution", "routing_candidates", "monthly_active_customers",
    "customer_model_switches", "latency_by_region", "signup_cohort_activity", "volume_anomalies",
    "csat_histogram", "missing_model_days", "experiment_observed_metrics", "billing_reconciliation",
    "slowest_calls", "dedupe_calls", "top_customers_per_industry",
]


@pytest.mark.parametrize("name", BATCH)
def test_call_log_read_once_and_no_python(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, data_dir("sf0.01")))
    assert len(re.findall(r"FileScan parquet [^\n]*inference_logs", plan)) == 1
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|MapInPandas|FlatMapGroupsInPandas", plan)


def test_pricing_broadcasts_the_rate_card(spark):
    plan = plan_of(jobs.price_calls(spark, data_dir("sf0.01")), run=False)
    assert "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning" not in plan


def test_concurrency_moves_calls_once(spark):
    plan = plan_of(jobs.peak_concurrency(spark, data_dir("sf0.001")), run=False)
    keys = re.findall(r"hashpartitioning\(([^)]*)\)", plan)
    assert len(keys) == 2 and not any("log_id" in k for k in keys)


def test_tasks_grow_with_rows(spark):
    df = spark.range(1000).withColumn("k", F.col("id") % 100)
    dealt = deal_out(df, 1000, "k", rows_per_task=50)
    assert dealt.rdd.getNumPartitions() == 20
    parts = dealt.select("k", F.spark_partition_id().alias("part")).distinct()
    assert parts.count() == 100 and dealt.count() == 1000


def test_experiments_do_not_each_go_through_the_accounts(spark):
    plan = plan_of(jobs.experiment_confidence(spark, data_dir("sf0.001")), run=False)
    grouped = re.findall(r"hashpartitioning\(([^)]*)\)", plan)
    assert any("customer_id" in k for k in grouped) and not any("customer_id" in k and "experiment_id" in k for k in grouped)
