"""Land streamed calls once each into a date-partitioned call store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from callscope.functions.calendar import call_date
from callscope.sources import schemas
from callscope.sources.files import path_exists
from callscope.streaming.source import run_sink

STORE_COLUMNS = [f.name for f in schemas.INFERENCE_LOGS.fields] + ["call_date"]
STORE_SCHEMA = T.StructType(list(schemas.INFERENCE_LOGS.fields) + [T.StructField("call_date", T.DateType())])
# Folder name Spark gives the partition of calls without a timestamp.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def new_calls(batch: DataFrame, store: DataFrame | None) -> DataFrame:
    """Calls of a batch not yet in the store, one row per call id.

    Copies of a call share its timestamp, so only the store partitions of the
    batch's call dates can hold them; ``store`` is already restricted to those.
    """
    once = batch.dropDuplicates(["log_id"]).withColumn("call_date", call_date("timestamp"))
    if store is not None:
        once = once.join(store.select("log_id"), "log_id", "left_anti")
    return once.select(*STORE_COLUMNS)


def append_call_store(spark: SparkSession, stream: DataFrame, store_path: str, checkpoint: str,
                      available_now: bool = True):
    """Append each streamed call to ``store_path`` (partitioned by ``call_date``)
    exactly once, across redeliveries, batches and restarts.

    Rows are never altered. A replayed batch finds its calls already stored
    and appends nothing.
    """

    def stored_ids(dates: list) -> DataFrame | None:
        """Call ids already stored under the given call dates; only their
        folders are listed and read."""
        folders = []
        for d in dates:
            name = NULL_PARTITION if d is None else str(d)
            folder = f"{store_path}/call_date={name}"
            if path_exists(spark, folder):
                folders.append(folder)
        if not folders:
            return None
        return spark.read.schema(STORE_SCHEMA).option("basePath", store_path).parquet(*folders)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        dates = [r[0] for r in batch.select(call_date("timestamp")).distinct().collect()]
        new_calls(batch, stored_ids(dates)).write.mode("append").partitionBy("call_date").parquet(store_path)
        batch.unpersist()

    return run_sink(stream, handle, checkpoint, available_now)


def read_call_store(spark: SparkSession, store_path: str) -> DataFrame:
    return spark.read.parquet(store_path).select(*STORE_COLUMNS)


APPEND_CALL_STORE_SQL = """
SELECT DISTINCT *, CAST("timestamp" AS DATE) AS call_date FROM inference_logs
"""
