"""Error-rate alerts over ten-minute windows of the call stream.

A call belongs to the aligned ten-minute window of its ``timestamp`` and
counts only if it arrived (``received_at``) at most one hour after the window
ended; later calls are dropped. The stream arrives in ``received_at`` order, so
a window is final once a call made over an hour after its end has been seen.
Spark's watermark tells when that is; the window then leaves the state store,
and is emitted, once, if its error rate is above the limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW = "10 minutes"
GRACE = "1 hour"
# Longer than the grace, so that no call in time finds its window closed.
WATERMARK = "61 minutes"
ERROR_LIMIT_PCT = 5.0
ALERTS = "model string, window_start timestamp_ntz, calls bigint, failed_calls bigint, error_rate_pct double"


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _with_instants(calls: DataFrame) -> DataFrame:
    """Zone-less times as instants, which watermarks need; the session's zone plays no part."""
    instant = lambda c: F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch(), F.col(c)))
    return calls.select("model", "is_success", instant("timestamp").alias("made"), instant("received_at").alias("received"))


def _alerts(calls: DataFrame) -> DataFrame:
    window = F.window("made", WINDOW)
    in_time = F.col("received") <= window.end + F.expr(f"INTERVAL {GRACE}")
    counts = calls.where(F.col("model").isNotNull() & F.col("made").isNotNull()).where(in_time).groupBy("model", window.alias("window")).agg(
        F.count(F.lit(1)).alias("calls"), F.count_if(F.col("is_success") == 0).alias("failed_calls")
    )
    start = F.timestamp_add("MICROSECOND", F.unix_micros("window.start"), _epoch())
    rate = F.col("failed_calls") / F.col("calls") * F.lit(100.0)
    return counts.select("model", start.alias("window_start"), "calls", "failed_calls", rate.alias("error_rate_pct")).where(F.col("error_rate_pct") > ERROR_LIMIT_PCT)


def error_alerts(calls: DataFrame) -> DataFrame:
    """Windows per model whose error rate is above the limit, of a whole call table."""
    return _alerts(_with_instants(calls))


def streaming_error_alerts(stream: DataFrame, root: str, available_now: bool = True):
    """Append each alert once to ``<root>/alerts``, when its window is final.

    The last windows stay open until a later call with a model arrives.
    """
    alerts = _alerts(_with_instants(stream).withWatermark("made", WATERMARK))
    writer = alerts.writeStream.format("parquet").outputMode("append").option("path", f"{root}/alerts").option("checkpointLocation", f"{root}/_checkpoint")
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The alerts emitted so far."""
    return spark.read.schema(ALERTS).parquet(f"{root}/alerts")


STREAMING_ERROR_ALERTS_SQL = """
WITH c AS (
  SELECT model, is_success, received_at,
         time_bucket(INTERVAL 10 MINUTE, "timestamp") AS window_start
  FROM inference_logs WHERE model IS NOT NULL AND "timestamp" IS NOT NULL),
w AS (
  SELECT model, window_start, count(*)::BIGINT AS calls,
         count(*) FILTER (WHERE is_success = 0)::BIGINT AS failed_calls
  FROM c WHERE received_at <= window_start + INTERVAL 70 MINUTE GROUP BY 1, 2)
SELECT model, window_start, calls, failed_calls, failed_calls::DOUBLE / calls * 100.0 AS error_rate_pct
FROM w WHERE failed_calls::DOUBLE / calls * 100.0 > 5.0
"""
