"""Shared fixtures: one local Spark session and DuckDB views over the tables."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from callscope.session import local_session

TABLES = ["inference_logs", "customer_profiles", "model_experiments", "model_rates", "csv_drops", "profile_exports", "call_attempts"]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, app="callscope-tests")
    yield session


@pytest.fixture(scope="session")
def duck_by_dir():
    conns = {}

    def get(folder: str):
        if folder not in conns:
            con = duckdb.connect()
            for t in TABLES:
                path = os.path.join(folder, f"{t}.parquet")
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
            conns[folder] = con
        return conns[folder]

    return get


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    return v


def _same(a, b, rel=1e-9, abs_tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(spark_rows, duck_rows, ordered=False, rel=1e-9):
    """Compare result rows, floats with a relative tolerance."""
    left = [tuple(_norm(v) for v in r) for r in spark_rows]
    right = [tuple(_norm(v) for v in r) for r in duck_rows]
    assert len(left) == len(right), f"row counts differ: {len(left)} vs {len(right)}"
    if not ordered:
        left = sorted(left, key=_key)
        right = sorted(right, key=_key)
    for i, (a, b) in enumerate(zip(left, right)):
        assert len(a) == len(b), f"row {i}: widths differ"
        for j, (x, y) in enumerate(zip(a, b)):
            assert _same(x, y, rel=rel), f"row {i} col {j}: {x!r} != {y!r}\n{a}\n{b}"
