"""Numeric helpers against NumPy and exact decimal arithmetic on random values."""

from __future__ import annotations

from decimal import Decimal

import numpy as np
from pyspark.sql import functions as F

from callscope.functions import numeric
from callscope.functions.joins import bounded_broadcast


def test_rounding_matches_numpy(spark):
    rng = np.random.default_rng(11)
    values = np.concatenate([
        rng.uniform(-1000, 1000, 3000),
        np.round(rng.uniform(0, 10, 2000), 3) + 0.0005,  # values sitting on a rounding tie
        np.array([0.125, 1.015, 0.545, 4.345, 2.5, -2.5, 0.0]),
    ])
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    for digits in (0, 2, 3, 4):
        got = [r[0] for r in df.select(numeric.numpy_round("x", digits)).collect()]
        assert got == [float(v) for v in np.round(values, digits)]


def test_exact_sum_is_independent_of_order_and_partitioning(spark):
    rng = np.random.default_rng(5)
    costs = np.round(rng.exponential(0.01, 20000), 6)
    expected = float(sum(Decimal(str(c)) for c in costs))
    df = spark.createDataFrame([(float(c),) for c in costs], "c double")
    for parts in (1, 7, 31):
        got = df.repartition(parts).agg(numeric.exact_sum("c", 6)).first()[0]
        assert got == expected


def test_sums_keep_finer_decimals_than_the_unit(spark):
    df = spark.createDataFrame([(4e-7, 12.34)] * 10_000 + [(None, None)], "cost double, latency double")
    row = df.agg(numeric.exact_sum("cost", 6), numeric.exact_mean("cost", 6), numeric.exact_mean("latency", 1), numeric.weighted_mean("latency", F.lit(3), 1)).first()
    assert [round(v, 12) for v in row] == [0.004, 4e-7, 12.34, 12.34]


def test_weighted_mean_and_pearson(spark):
    df = spark.createDataFrame(
        [(4.5, 2, 1.0, 2.0), (3.25, 6, 2.0, 4.1), (None, 9, 3.0, 6.2), (5.0, None, 4.0, 7.9)],
        "v double, w long, x double, y double",
    )
    row = df.agg(
        numeric.weighted_mean("v", "w", 3).alias("wm"),
        numeric.pearson("x", "y").alias("r"),
    ).first()
    assert row.wm == (4.5 * 2 + 3.25 * 6) / 8
    assert abs(row.r - np.corrcoef([1, 2, 3, 4], [2.0, 4.1, 6.2, 7.9])[0, 1]) < 1e-12
    const = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0)], "x double, y double")
    assert const.agg(numeric.pearson("x", "y")).first()[0] is None
    assert spark.createDataFrame([(1.0, 0.0)], "a double, b double").select(
        numeric.pct_change("a", "b")
    ).first()[0] is None


def test_bounded_broadcast_checks_the_size(spark):
    big = spark.range(1000).withColumnRenamed("id", "k")
    small = spark.range(10).withColumnRenamed("id", "k")
    within = big.join(bounded_broadcast(small, max_rows=10), "k")
    beyond = big.join(bounded_broadcast(small, max_rows=9), "k")
    assert "ResolvedHint (strategy=broadcast)" in within._jdf.queryExecution().analyzed().toString()
    assert "ResolvedHint" not in beyond._jdf.queryExecution().analyzed().toString()
    assert within.count() == beyond.count() == 10
