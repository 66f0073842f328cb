"""Accounts over time, latency sketches and change points; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import math
from collections import defaultdict

import numpy as np
import pytest

from callscope.operators import accounts, levels
from callscope.sources import schemas
from tests import helpers as h

D, T = dt.date, dt.datetime


def exports(spark, *rows: dict):
    full = [dict(h.PROFILE_DEFAULTS, **r) for r in rows]
    return spark.createDataFrame([tuple(r[f.name] for f in schemas.PROFILE_EXPORTS.fields) for r in full], schemas.PROFILE_EXPORTS)


def test_health_score_never_falls_when_a_measure_improves(spark):
    grid = list(itertools.product([-100.0, 0.0, 250.0], [1.0, 3.0, 5.0], [0.0, 40.0, 100.0], [0.0, 80.0, 900.0]))
    df = spark.createDataFrame(grid, "usage_change_pct double, avg_csat double, error_rate_pct double, budget_used_pct double")
    scores = {tuple(r)[:4]: r.health_score for r in df.withColumn("health_score", accounts.health_score()).collect()}
    assert all(0 <= s <= 100 for s in scores.values())
    for a, b in itertools.permutations(scores, 2):
        better = [a[0] - b[0], a[1] - b[1], b[2] - a[2], b[3] - a[3]]
        if min(better) >= 0:
            assert scores[a] > scores[b]


def test_silent_months_have_a_score(spark):
    calls = h.calls(spark, {"timestamp": T(2024, 1, 5), "cost_usd": 50.0}, {"timestamp": T(2024, 1, 6)}, {"timestamp": T(2024, 3, 1), "customer_id": 9})
    rows = {r.month.month: r for r in accounts.customer_health_scores(calls, h.profiles(spark, {}, {}, {"customer_id": 2})).collect()}
    assert set(rows) == {1, 2, 3}
    assert (rows[1].calls, rows[1].usage_change_pct, rows[1].budget_used_pct) == (2, None, pytest.approx(50.001))
    assert (rows[2].calls, rows[2].usage_change_pct, rows[2].avg_csat, rows[2].error_rate_pct, rows[2].budget_used_pct) == (0, -100.0, None, None, 0.0)
    assert rows[3].usage_change_pct is None and rows[3].health_score < rows[1].health_score


def test_survival_by_hand(spark):
    day = lambda n: D(2024, 1, 1) + dt.timedelta(days=n)
    # Signup is day 0. Accounts: watched from and to, churned at the end or not.
    watched = {1: (0, 10, 1), 2: (0, 20, 0), 3: (10, 20, 1), 4: (0, 10, 0), 5: (5, 5, 1)}
    rows = [{"customer_id": c, "signup_date": day(0), "export_date": day(at), "is_churned": gone if at == to else 0} for c, (since, to, gone) in watched.items() for at in {since, to}]
    rows.append({"customer_id": 1, "signup_date": day(0), "export_date": day(30), "is_churned": 0})
    got = [tuple(r) for r in accounts.churn_survival(exports(spark, *rows, rows[0])).orderBy("age_days").collect()]
    # At 10 days, 1, 2 and 4 are at risk (3 only enters); at 20 days, 2 and 3.
    assert got == [("starter", 10, 3, 1, pytest.approx(2 / 3)), ("starter", 20, 2, 1, pytest.approx(1 / 3))]


def test_calls_take_the_plan_of_their_day(spark):
    seen = exports(
        spark, {"export_date": D(2024, 1, 8), "plan": "starter"}, {"export_date": D(2024, 1, 15), "plan": "growth", "region": None}, {"export_date": D(2024, 1, 15), "plan": "growth", "region": None},
    )
    at = {"a": T(2024, 1, 7, 23), "b": T(2024, 1, 8), "c": T(2024, 1, 14, 23, 59), "d": T(2024, 6, 1), "e": None}
    calls = h.calls(spark, *[{"log_id": i, "timestamp": t} for i, t in at.items()], {"log_id": "b", "timestamp": at["b"]}, {"log_id": "f", "customer_id": None}, {"log_id": "g", "customer_id": 7})
    got = sorted((r.log_id, r.plan, r.region) for r in accounts.plan_at_call(calls, seen).collect())
    assert got == [("a", None, None), ("b", "starter", "EU"), ("c", "starter", "EU"), ("d", "growth", None), ("e", None, None), ("f", None, None), ("g", None, None)]


def test_sketches_merge_and_stay_within_their_error(spark):
    rng = np.random.default_rng(2)
    days = [D(2024, 1, 30) + dt.timedelta(days=i) for i in range(5)]
    rows = [(T.combine(day, dt.time(1)), "m1", float(x)) for day in days for x in np.round(rng.lognormal(6, 1, 8000), 1)]
    calls = spark.createDataFrame(rows, "timestamp timestamp_ntz, model string, latency_ms double")
    later = calls.where("latency_ms > 900")
    stored = levels.add_calls(levels.latency_summaries(calls.where("latency_ms <= 900")), later)
    by_period = defaultdict(list)
    for t, _, x in rows:
        by_period["day", t.date()].append(x)
        by_period["week", t.date() - dt.timedelta(days=t.weekday())].append(x)
        by_period["month", t.date().replace(day=1)].append(x)
    got = levels.latency_rollup(stored).collect()
    assert {(r.period, r.period_start) for r in got} == set(by_period)
    for r in got:
        x = np.array(by_period[r.period, r.period_start])
        assert r.calls == len(x)
        for q, value in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            assert value in x and (x < value).mean() <= q + 0.005 and (x <= value).mean() >= q - 0.005


def plain_stretches(values):
    """The best cut among all cuts."""
    n = len(values)
    v = sum((b - a) ** 2 for a, b in zip(values, values[1:])) / (2 * (n - 1))
    cuts = [c for k in range(n // 7) for c in itertools.combinations(range(7, n - 6), k) if all(b - a >= 7 for a, b in zip((0, *c), (*c, n)))]
    cost = {c: sum(sum((x - np.mean(values[a:b])) ** 2 for x in values[a:b]) for a, b in zip((0, *c), (*c, n))) + 3 * v * math.log(n) * (len(c) + 1) for c in cuts}
    return [0, *min(cuts, key=lambda c: (round(cost[c], 6), len(c), c))]


def test_change_points_are_the_best_cut(spark):
    rng = np.random.default_rng(4)
    for shift in (0, 1, 3, 8):
        values = rng.normal(size=30) + np.repeat([0, shift, 0], 10)
        assert levels.steady_stretches(values) == levels.steady_stretches(values * 7 + 3) == plain_stretches(values.tolist())
    assert levels.steady_stretches(np.full(40, 0.1)) == [0] and levels.steady_stretches(np.arange(13.0)) == [0]
    days = [(D(2024, 1, 1) + dt.timedelta(days=2 * i), "a", 10, 1.0, None, 1.0 if i < 10 else 9.0) for i in range(20)]
    got = [tuple(r)[1:] for r in levels.model_change_points(h.daily(spark, *days)).where("metric = 'error_rate_pct'").orderBy("start_date").collect()]
    assert got == [("error_rate_pct", D(2024, 1, 1), D(2024, 1, 19), 10, 1.0, None), ("error_rate_pct", D(2024, 1, 21), D(2024, 2, 8), 10, 9.0, 1.0)]
