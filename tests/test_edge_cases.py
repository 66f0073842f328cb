"""Hand-worked cases that pin the semantics of the operators."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from callscope.functions import buckets, numeric
from callscope.operators import enrich, marts, reports, traffic
from tests import helpers as h

D = dt.date
T = dt.datetime


def one_col(spark, values, type_name="double"):
    return spark.createDataFrame([(v,) for v in values], f"x {type_name}")


def test_rounding_is_half_even_on_the_binary_value(spark):
    got = one_col(spark, [0.125, 1.015, 0.545, 4.345]).select(numeric.numpy_round("x", 2)).collect()
    assert [r[0] for r in got] == [0.12, 1.01, 0.55, 4.34]


def test_iso_week_and_calendar_fields(spark):
    df = h.calls(spark, {"timestamp": T(2024, 12, 30, 23, 5, 0)}, {"timestamp": None})
    rows = enrich.enrich_logs(df).orderBy(F.col("timestamp").asc_nulls_last()).collect()
    assert (rows[0].date, rows[0].hour, rows[0].week, rows[0].month) == (D(2024, 12, 30), 23, 1, 12)
    assert (rows[1].date, rows[1].hour, rows[1].week, rows[1].month) == (None, None, None, None)


def test_bucket_edges_are_right_closed(spark):
    cost = one_col(spark, [0.001, 0.001001, 0.01, 0.1, 0.100001, None])
    assert [r[0] for r in cost.select(buckets.cost_bucket("x")).collect()] == [
        "micro", "low", "low", "medium", "high", None,
    ]
    lat = one_col(spark, [300.0, 300.1, 1000.0, 3000.0, 3000.1])
    assert [r[0] for r in lat.select(buckets.latency_tier("x")).collect()] == [
        "fast", "normal", "normal", "slow", "timeout",
    ]


def test_token_efficiency(spark):
    df = h.calls(spark, {"output_tokens": 1, "total_tokens": 3}, {"input_tokens": 0, "output_tokens": 0, "total_tokens": 0})
    got = [r.token_efficiency for r in enrich.enrich_logs(df).orderBy("log_id").collect()]
    assert got == [0.3333, None]


def test_p95_interpolates_linearly(spark):
    df = h.calls(spark, *[{"latency_ms": v} for v in (100.0, 200.0, 300.0, 400.0)])
    assert marts.daily_model_metrics(df).first().p95_latency_ms == 385.0


def test_null_keys_leave_the_marts_but_count_for_customers(spark):
    df = h.calls(spark, {"model": None}, {"model": "m1"})
    assert marts.daily_model_metrics(df).first().total_calls == 1
    assert marts.usecase_performance(df).first().calls == 1
    usage = marts.customer_usage(df, h.profiles(spark, {})).first()
    assert usage.total_calls == 2 and usage.favourite_model == "m1"


def test_most_frequent_ties_go_to_the_smallest_value(spark):
    df = h.calls(spark, *[{"model": m} for m in ["b", "a", "c", "c", "a", "b"]])
    assert marts.customer_usage(df, h.profiles(spark, {})).first().favourite_model == "a"


def test_customer_usage_rounding_and_missing_usage(spark):
    calls = h.calls(
        spark,
        *[{"customer_id": 1, "cost_usd": 0.0149 if i == 0 else 0.0, "is_success": 0 if i < 2 else 1,
           "error_type": "timeout" if i < 2 else None} for i in range(40)],
        {"customer_id": 99},
    )
    prof = h.profiles(spark, {"customer_id": 1}, {"customer_id": 2}, {"customer_id": 2})
    rows = {r.customer_id: r for r in marts.customer_usage(calls, prof).collect()}
    assert set(rows) == {1, 2}
    assert rows[1].total_spend_usd == 0.02 and rows[1].error_rate == 5.0
    none = rows[2]
    assert (none.total_calls, none.total_tokens, none.total_spend_usd) == (0, 0, 0.0)
    assert (none.avg_csat, none.error_rate, none.favourite_model, none.top_use_case) == (None, None, None, None)


def test_leaderboard_weights_days_and_trend_weights_calls(spark):
    daily = h.daily(spark, (D(2024, 1, 1), "m", 1, 100.0, 5.0, 0.0), (D(2024, 1, 2), "m", 3, 100.0, 3.0, 0.0))
    assert reports.model_leaderboard(daily).first().avg_csat == 4.0
    assert reports.csat_trend(daily).first().weighted_csat == 3.5


def test_trend_lift_from_first_to_last_month(spark):
    trend = spark.createDataFrame([("2024-01", 4.0), ("2024-02", 1.0), ("2024-03", 5.0)], "month string, weighted_csat double")
    assert reports.csat_trend_lift(trend).first().lift_pct == 25.0
    single = spark.createDataFrame([("2024-01", 4.0)], "month string, weighted_csat double")
    assert reports.csat_trend_lift(single).first().lift_pct == 0.0
    empty = spark.createDataFrame([], "month string, weighted_csat double")
    assert tuple(reports.csat_trend_lift(empty).first()) == (None, None, None)


def test_constant_or_single_day_correlation_is_null_and_last(spark):
    daily = h.daily(
        spark,
        (D(2024, 1, 1), "a", 1, 100.0, 4.0, 0.0), (D(2024, 1, 2), "a", 1, 200.0, 4.0, 0.0),
        (D(2024, 1, 1), "b", 1, 100.0, 3.0, 0.0),
        (D(2024, 1, 1), "c", 1, 100.0, 3.0, 0.0), (D(2024, 1, 2), "c", 1, 200.0, 4.0, 0.0),
    )
    rows = reports.latency_csat_correlation(daily).collect()
    assert [(r.model, r.pearson_corr_latency_csat) for r in rows] == [("c", 1.0), ("a", None), ("b", None)]


def test_top_customers_tie_goes_to_smaller_id(spark):
    usage = spark.createDataFrame(
        [(7, 5.0), (3, 5.0)], "customer_id long, total_spend_usd double"
    ).select(
        "customer_id", F.lit("x").alias("company"), F.lit("i").alias("industry"), F.lit("p").alias("plan"),
        F.lit(1).cast("long").alias("total_calls"), "total_spend_usd", F.lit(4.0).alias("avg_csat"),
        F.lit("m").alias("favourite_model"),
    )
    assert [r.customer_id for r in reports.top_customers(usage, 1).collect()] == [3]


def test_heatmap_merges_years_and_fills_zero(spark):
    daily = h.daily(
        spark, (D(2024, 1, 5), "a", 1, 1.0, 4.0, 2.0), (D(2025, 1, 5), "a", 1, 1.0, 4.0, 4.0),
        (D(2024, 2, 5), "b", 1, 1.0, 4.0, 1.0),
    )
    rows = {r.model: r for r in reports.error_rate_heatmap(daily).collect()}
    assert rows["a"].m01 == 3.0 and rows["a"].m02 == 0.0 and rows["b"].m02 == 1.0


def test_pricing_bills_failed_calls_and_keeps_unknown_models(spark):
    rates = spark.createDataFrame([("m1", 0.03)], "model string, cost_per_1k_usd double")
    df = h.calls(
        spark,
        {"model": "m1", "input_tokens": 400, "output_tokens": 100, "error_type": "timeout"},
        {"model": "M1 "},
        {"model": None},
    )
    rows = enrich.price_calls(df, rates).orderBy("log_id").collect()
    assert (rows[0].total_tokens, rows[0].cost_usd, rows[0].is_success) == (500, 0.015, 0)
    assert rows[1].cost_usd is None and rows[2].cost_usd is None and len(rows) == 3


def test_volume_anomalies_fill_gaps_and_flag_spikes(spark):
    start = D(2024, 1, 1)
    rows = [(start + dt.timedelta(days=i), 100 + (i % 2)) for i in range(30)]
    rows[10] = (rows[10][0], None)  # a day without calls: counts as 0
    rows.append((start + dt.timedelta(days=30), 1000))
    volume = spark.createDataFrame(
        [(d, n) for d, n in rows if n is not None], "date date, total_calls long"
    )
    got = {r.date: r for r in traffic.volume_anomalies(volume).collect()}
    spike = start + dt.timedelta(days=30)
    assert set(got) == {spike}
    window = [0 if i == 10 else 100 + (i % 2) for i in range(2, 30)]
    assert got[spike].trailing_mean == pytest.approx(sum(window) / 28)
    flat = spark.createDataFrame([(start + dt.timedelta(days=i), 50) for i in range(40)], "date date, total_calls long")
    assert traffic.volume_anomalies(flat).count() == 0
