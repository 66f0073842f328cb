"""The daily load: landed call files join the stored history, and the days they touch are measured anew."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callscope.functions.calendar import call_date
from callscope.operators import marts
from callscope.session import new_run_id
from callscope.sources import landing, schemas
from callscope.sources.files import read_parquet_or_empty
from callscope.sources.tables import conform


def _with(columns: str) -> T.StructType:
    """The columns of a landed call, and some more."""
    return T.StructType(schemas.CALL_CSV.fields + T.StructType.fromDDL(columns).fields)


def added_calls(spark: SparkSession, root: str) -> DataFrame:
    """Calls that earlier loads added, with the date of each."""
    return read_parquet_or_empty(spark, f"{root}/calls", _with("call_date date"))


def load_landed_calls(spark: SparkSession, drops: DataFrame, history: DataFrame, root: str) -> DataFrame:
    """Load landed call files and return the renewed daily metrics.

    ``drops`` holds the lines of the files, ``history`` the calls stored before
    the first load; it is read and never changed. Under ``root`` are

    * ``landed/<load>``: the lines of each load, valid ones with their columns,
      bad ones with file, line number, text and reason;
    * ``calls``: all calls that loads have added, by date;
    * ``daily_model_metrics``: the metrics of every date that a load touched.

    A valid line is a new call if its ``log_id`` is not stored yet and stands on
    no earlier line. Metrics are replaced before the calls are added: a load
    that was cut short finds the same new calls when it runs again, and a
    finished one finds none, so it changes nothing.
    """
    parts = landing.write_parsed(landing.parse_call_lines(drops), f"{root}/landed/{new_run_id()}")
    valid = read_parquet_or_empty(spark, parts["valid"], _with("file_name string, line_no long"))
    added = added_calls(spark, root)
    stored = history.select("log_id").union(added.select("log_id"))
    first = Window.partitionBy("log_id").orderBy("file_name", "line_no")
    new = valid.join(stored, "log_id", "left_anti").withColumn("place", F.row_number().over(first)).where("place = 1")
    staged = f"{root}/staged/{new_run_id()}"
    new.select(*schemas.CALL_CSV.names, call_date("timestamp").alias("call_date")).write.parquet(staged)
    new = spark.read.parquet(staged)

    dates = new.select("call_date").distinct()
    calls = conform(history, schemas.CALL_CSV).withColumn("call_date", call_date("timestamp")).unionByName(added.select(*schemas.CALL_CSV.names, "call_date")).unionByName(new)
    metrics = marts.daily_model_metrics(calls.join(F.broadcast(dates), "call_date", "left_semi"))
    table = f"{root}/daily_model_metrics"
    metrics.repartition("date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(table)
    new.repartition("call_date").write.mode("append").partitionBy("call_date").parquet(f"{root}/calls")
    renewed = conform(read_parquet_or_empty(spark, table, schemas.FACT_DAILY_MODEL_METRICS), schemas.FACT_DAILY_MODEL_METRICS)
    return renewed.join(F.broadcast(dates.withColumnRenamed("call_date", "date")), "date", "left_semi")


LOAD_LANDED_CALLS_SQL = f"""
WITH landed AS ({landing.INGEST_CALL_CSV_SQL}),
fresh AS (
  SELECT * FROM landed WHERE log_id NOT IN (SELECT log_id FROM inference_logs)
  QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY file_name, line_no) = 1),
joined AS (SELECT * EXCLUDE (received_at) FROM inference_logs UNION ALL SELECT * EXCLUDE (file_name, line_no) FROM fresh),
metrics AS ({marts.DAILY_MODEL_METRICS_SQL.replace("FROM inference_logs", "FROM joined")})
SELECT * FROM metrics WHERE date IN (SELECT "timestamp"::DATE FROM fresh)
"""
