"""Approximate aggregates for data too large or too varied to hold exactly.

Each runs in one pass with bounded memory per group: a quantile sketch for
the 95th percentile, HyperLogLog++ for distinct accounts, and Misra-Gries
counter summaries for the heaviest accounts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.functions.calendar import call_date
from callscope.session import ensure_checkpoint_dir

# Relative rank error of the percentile sketch is 1 / accuracy.
PERCENTILE_ACCURACY = 1_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_p95_latency_daily(calls: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate 95th-percentile latency per day and model (a value of the
    group, rank error at most 1 / accuracy of the group's rows)."""
    return (
        calls.where(
            F.col("timestamp").isNotNull()
            & F.col("model").isNotNull()
            & F.col("latency_ms").isNotNull()
        )
        .groupBy(call_date("timestamp").alias("date"), "model")
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.percentile_approx("latency_ms", 0.95, accuracy).alias("p95_latency_ms"),
        )
    )


def approx_distinct_customers_daily(calls: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct calling accounts per day and model (HyperLogLog++)."""
    return (
        calls.where(
            F.col("timestamp").isNotNull()
            & F.col("model").isNotNull()
            & F.col("customer_id").isNotNull()
        )
        .groupBy(call_date("timestamp").alias("date"), "model")
        .agg(F.approx_count_distinct("customer_id", rsd).alias("distinct_customers"))
    )


def _misra_gries(capacity: int):
    """Per-task Misra-Gries summary over Arrow batches of account ids.

    Each batch is counted exactly (vectorised) and merged into the running
    counters; when more than ``capacity`` remain, the (capacity+1)-th largest
    count is subtracted from all and non-positive counters are dropped. The
    task emits its counters and, in a row with a null id, its row count.
    """

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        rows = 0
        for batch in batches:
            ids = batch["customer_id"].dropna()
            rows += len(ids)
            counters = counters.add(ids.value_counts(), fill_value=0)
            if len(counters) > capacity:
                cut = counters.nlargest(capacity + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        yield pd.DataFrame(
            {
                "customer_id": pd.array(list(counters.index) + [None], dtype="Int64"),
                "count": pd.array(list(counters.values) + [rows], dtype="int64"),
            }
        )

    return summarise


def approx_heavy_hitters(
    calls: DataFrame,
    share: float = 0.01,
    capacity: int | None = None,
) -> DataFrame:
    """Accounts with more than ``share`` of all calls, found in one pass.

    Per-task counter summaries are summed per account by Spark; a sum never
    overcounts and undercounts by at most N / (capacity + 1). Accounts whose
    estimate reaches ``0.75 * share * N`` are reported: with the default
    capacity (error at most a tenth of ``share``) that includes every account
    above ``share`` and excludes every account below ``share / 2``.
    """
    capacity = capacity or math.ceil(10 / share)
    # The summaries (at most capacity + 1 rows per task) are checkpointed to
    # the shared folder: the total is read from them and the report is built
    # from them without a second pass over the calls.
    ensure_checkpoint_dir(calls.sparkSession)
    summaries = (
        calls.select("customer_id")
        .mapInPandas(_misra_gries(capacity), "customer_id long, count long")
        .checkpoint(eager=True)
    )
    total = summaries.where(F.col("customer_id").isNull()).agg(F.sum("count")).first()[0] or 0
    threshold = 0.75 * share * total
    return (
        summaries.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.sum("count").cast("long").alias("estimated_calls"))
        .where(F.col("estimated_calls") >= F.lit(threshold))
    )
