"""Reports whose results are worked out by hand; all calls are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from callscope.operators import marts, reports
from tests import helpers as h

D = dt.date


def test_weekly_report_over_the_turn_of_the_year(spark):
    calls = h.calls(
        spark,
        {"timestamp": dt.datetime(2024, 12, 29, 23), "latency_ms": 900.0},
        {"timestamp": dt.datetime(2024, 12, 30), "latency_ms": 100.0, "csat_score": 5, "cost_usd": 0.5},
        {"timestamp": dt.datetime(2025, 1, 2), "latency_ms": 200.0, "csat_score": None, "cost_usd": None, "is_success": 0, "error_type": "timeout"},
        {"timestamp": dt.datetime(2025, 1, 5, 23, 59), "latency_ms": 600.0, "csat_score": 2, "cost_usd": 0.25},
        {"timestamp": dt.datetime(2025, 1, 6), "latency_ms": 900.0},
    )
    rows = {r.week_start: tuple(r)[1:] for r in marts.weekly_model_report(calls).collect()}
    assert set(rows) == {D(2024, 12, 23), D(2024, 12, 30), D(2025, 1, 6)}
    # p95 of 100, 200, 600 lies 0.9 of the way from the second to the third.
    assert rows[D(2024, 12, 30)] == ("m1", 3, 2, 45, 300.0, 560.0, 0.75, 3.5, 33.33)


def test_csat_by_usecase_weighs_by_calls(spark):
    rows = [("chat", "a", 1, 5.0), ("chat", "b", 3, 4.0), ("qa", "a", 10, 4.5), ("qa", "b", 7, None), ("idle", "a", 2, None)]
    usecase = spark.createDataFrame(rows, "use_case string, model string, calls long, avg_csat double")
    assert [tuple(r) for r in reports.csat_by_usecase(usecase).collect()] == [("qa", 4.5), ("chat", 4.25), ("idle", None)]


def test_monthly_csat_per_model_and_daily_volume(spark):
    daily = h.daily(
        spark,
        (D(2024, 1, 1), "a", 10, 100.0, 4.0, 0.0), (D(2024, 1, 31), "a", 30, 100.0, 3.0, 0.0), (D(2024, 2, 1), "a", 5, 100.0, 2.5, 0.0),
        (D(2024, 1, 1), "b", 7, 100.0, None, 0.0), (D(2025, 1, 1), "a", 1, 100.0, 1.0, 0.0),
    )
    got = {(r.month, r.model): r.weighted_csat for r in reports.csat_trend_by_model(daily).collect()}
    assert got == {(D(2024, 1, 1), "a"): 3.25, (D(2024, 2, 1), "a"): 2.5, (D(2024, 1, 1), "b"): None, (D(2025, 1, 1), "a"): 1.0}
    volume = {r.date: r.total_calls for r in reports.daily_volume(daily).collect()}
    assert volume == {D(2024, 1, 1): 17, D(2024, 1, 31): 30, D(2024, 2, 1): 5, D(2025, 1, 1): 1}
