"""Loads and invoices that run again; all lines and calls are made up for the tests."""

from __future__ import annotations

import datetime as dt

from callscope.plans import billing, daily_load
from callscope.sources import landing, schemas
from callscope.sources.files import read_profiles_csv, write_csv
from tests import helpers as h

D, T = dt.date, dt.datetime


def drops(spark, *lines: str, file: str = "a.csv"):
    header = landing.header_of(schemas.CALL_CSV)
    return spark.createDataFrame([(landing.CALL_PREFIX + file, i, line) for i, line in enumerate([header, *lines], 1)], schemas.CSV_DROPS)


def line(log_id: str, day: int, latency: float = 100.0) -> str:
    return f"{log_id},2024-03-{day:02d} 10:00:00,1,m1,chat,10,5,15,{latency},0.001,,4,1"


def test_loading_twice_changes_nothing(spark, tmp_path):
    root = str(tmp_path)
    history = h.calls(spark, {"log_id": "old", "timestamp": T(2024, 3, 1)}, {"log_id": "old", "timestamp": T(2024, 3, 1)}, {"log_id": "kept", "timestamp": T(2024, 3, 9)})
    first = drops(spark, line("old", 2), line("new", 1, 400.0), line("new", 3), line("also", 2), "broken,line")

    def load(lines):
        return {r.date.day: (r.total_calls, r.avg_latency_ms) for r in daily_load.load_landed_calls(spark, lines, history, root).collect()}

    assert load(first) == {1: (3, 466.667), 2: (1, 100.0)}
    assert load(first) == {}
    assert load(drops(spark, line("late", 2, 300.0), file="b.csv")) == {2: (2, 200.0)}
    stored = spark.read.parquet(f"{root}/daily_model_metrics").collect()
    assert sorted((r.date.day, r.total_calls) for r in stored) == [(1, 3), (2, 2)]
    assert daily_load.added_calls(spark, root).count() == 3
    bad = spark.read.parquet(f"{root}/landed/*/status=quarantine").select("line_no", "line", "reason").distinct().collect()
    assert [tuple(r) for r in bad] == [(6, "broken,line", "wrong_field_count")]


def test_issued_invoices_stay(spark, tmp_path):
    table = str(tmp_path / "invoices")
    january = [{"log_id": "a", "timestamp": T(2024, 1, 5), "cost_usd": 1.0}] * 2
    late = {"log_id": "b", "timestamp": T(2024, 1, 31, 23), "received_at": T(2024, 2, 1), "cost_usd": None}
    march = {"log_id": "c", "timestamp": T(2024, 3, 1), "cost_usd": 2.5, "model": None}
    everything = h.calls(spark, *january, late, march, {"log_id": "d", "customer_id": None})
    expected = {(D(2024, 1, 1), 1, "m1", 1, 0, 0, 1.0), (D(2024, 2, 1), 1, "m1", 1, 1, 1, 0.0), (D(2024, 3, 1), 1, None, 1, 0, 0, 2.5)}
    assert {tuple(r) for r in billing.issue_invoices(spark, everything, str(tmp_path / "once")).collect()} == expected
    for month in (1, 1, 2, 3, 3):
        got = billing.issue_invoices(spark, everything, table, D(2024, month, 1))
        assert {tuple(r) for r in got.collect()} == {r for r in expected if r[0].month <= month}
    # A call that is delivered for an issued month afterwards changes nothing.
    more = everything.union(h.calls(spark, {"log_id": "e", "timestamp": T(2024, 1, 7)}))
    assert {tuple(r) for r in billing.issue_invoices(spark, more, table).collect()} == expected


def test_any_text_survives_csv(spark, tmp_path):
    texts = ["a,b", 'q"x"', "line\nbreak", "win\r\nbreak", "cr\ronly", "  pad  ", "back\\", 'end\\"', "", None, "NA", "\\N", "naïve", "#c", '"', "\n", ",", '""']
    frame = h.profiles(spark, *[{"customer_id": i, "company": t, "region": t, "monthly_budget_usd": 0.1 + i * 1e-7} for i, t in enumerate(texts)])
    assert write_csv(frame.repartition(3), str(tmp_path / "p")) == len(texts)
    back = read_profiles_csv(spark, str(tmp_path / "p")).orderBy("customer_id").collect()
    assert back == frame.orderBy("customer_id").collect()
