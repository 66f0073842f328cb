"""Streams that stop, are read and go on; all calls and profiles are made up for the tests."""

from __future__ import annotations

import datetime as dt

from callscope.operators.activity import customer_history, extend_history, peak_concurrency
from callscope.sources import schemas
from tests.helpers import PROFILE_DEFAULTS, calls, profiles

NOON = dt.datetime(2024, 3, 1, 12)


def test_history_grows_export_by_export(spark):
    plans = {1: ["a", "a", "b", "a"], 2: [None, "a", None, "a"]}
    rows = [
        dict(PROFILE_DEFAULTS, customer_id=c, plan=p, region=None, export_date=dt.date(2024, 1, 1 + 7 * week))
        for c, each in plans.items() for week, p in enumerate(each) if p
    ]
    exports = spark.createDataFrame([tuple(r[f.name] for f in schemas.PROFILE_EXPORTS.fields) for r in rows], schemas.PROFILE_EXPORTS)
    whole = customer_history(exports)
    assert sorted((r.customer_id, r.plan, r.valid_from.day, r.valid_to and r.valid_to.day) for r in whole.collect()) == [
        (1, "a", 1, 15), (1, "a", 22, None), (1, "b", 15, 22), (2, "a", 8, None)]
    grown = customer_history(exports.where("export_date < '2024-01-08'"))
    for day in (8, 15, 22):
        grown = extend_history(grown, exports.where(f"export_date = '2024-01-{day:02d}'"))
    assert sorted(map(str, grown.collect())) == sorted(map(str, whole.collect()))


def test_a_call_past_midnight_is_in_flight_on_both_dates(spark):
    late = dt.datetime(2024, 3, 1, 23, 59, 59)
    got = peak_concurrency(calls(
        spark, {"timestamp": NOON, "latency_ms": 1500.0}, {"timestamp": NOON + dt.timedelta(seconds=1), "latency_ms": 200.0},
        {"timestamp": late, "latency_ms": 5000.0}))
    assert sorted((r.date.day, r.peak_calls, r.peak_at) for r in got.collect()) == [
        (1, 2, NOON + dt.timedelta(seconds=1)), (2, 1, dt.datetime(2024, 3, 2))]
