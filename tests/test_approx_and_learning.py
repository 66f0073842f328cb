"""Approximate aggregates against exact answers; learned models against their
quality bars on held-out or out-of-fold data."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from callscope.operators import approx, marts
from callscope.sources.tables import Sources
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def calls_pdf(duck_by_dir):
    con = duck_by_dir(data_dir("sf0.01"))
    return con.execute("SELECT * FROM inference_logs").df()


def test_p95_rank_error_within_one_percent(spark, calls_pdf):
    got = approx.approx_p95_latency_daily(Sources(spark, data_dir("sf0.01")).calls).toPandas()
    df = calls_pdf.dropna(subset=["timestamp", "model", "latency_ms"]).copy()
    df["date"] = df["timestamp"].dt.date
    groups = {k: np.sort(g["latency_ms"].to_numpy()) for k, g in df.groupby(["date", "model"])}
    assert len(got) == len(groups)
    for row in got.itertuples():
        values = groups[(row.date, row.model)]
        n = len(values)
        assert row.calls == n
        assert row.p95_latency_ms in set(values)
        below = np.searchsorted(values, row.p95_latency_ms, side="left")
        upto = np.searchsorted(values, row.p95_latency_ms, side="right")
        target = 0.95 * n
        assert below - 0.01 * n <= target <= upto + 0.01 * n


def test_distinct_customers_close_to_exact(spark, calls_pdf):
    got = approx.approx_distinct_customers_daily(Sources(spark, data_dir("sf0.01")).calls).toPandas()
    df = calls_pdf.dropna(subset=["timestamp", "model", "customer_id"]).copy()
    df["date"] = df["timestamp"].dt.date
    exact = df.groupby(["date", "model"])["customer_id"].nunique()
    merged = got.set_index(["date", "model"])["distinct_customers"].align(exact, join="outer")
    est, true = merged
    assert est.notna().all() and true.notna().all()
    within = (np.abs(est - true) <= 0.05 * true).mean()
    assert within >= 0.95


@pytest.mark.parametrize("capacity", [None, 50])
def test_heavy_hitters_bounds(spark, calls_pdf, capacity):
    calls = Sources(spark, data_dir("sf0.01")).calls.repartition(7)
    got = approx.approx_heavy_hitters(calls, capacity=capacity).toPandas()
    ids = calls_pdf["customer_id"].dropna()
    n = len(ids)
    exact = ids.value_counts()
    reported = dict(zip(got["customer_id"], got["estimated_calls"]))
    error = n / ((capacity or 1000) + 1)
    for cid, est in reported.items():
        assert exact[cid] - error <= est <= exact[cid]
    if capacity is None:
        assert set(exact[exact > 0.01 * n].index) <= set(reported)
        assert not any(exact[c] < 0.005 * n for c in reported)
        assert all(abs(reported[c] - exact[c]) <= 0.005 * n for c in reported)


def test_heavy_hitters_of_a_small_share(spark, calls_pdf):
    exact = calls_pdf["customer_id"].dropna().value_counts()
    got = {r.customer_id for r in approx.approx_heavy_hitters(Sources(spark, data_dir("sf0.01")).calls, share=0.001).collect()}
    assert set(exact[exact > 0.001 * exact.sum()].index) <= got
    assert not got & set(exact[exact < 0.0005 * exact.sum()].index)


def _auc(labels, scores):
    """Area under the ROC curve from the rank-sum statistic (ties averaged)."""
    ranks = pd.Series(scores).rank().to_numpy()
    pos = labels == 1
    n_pos, n_neg = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)
