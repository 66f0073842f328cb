"""CSV and Parquet sources and sinks.

Sinks replace their target and return the number of rows written. For
Parquet the count comes from the written files' footers (row-group
metadata), so it costs no second pass over the data; CSV sinks hold bounded
reports and are counted by reading them back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callscope.sources import schemas
from callscope.sources.tables import conform

# Timestamps in CSV: whole seconds, with an optional six-digit fraction so
# arrival times keep their microseconds through a round trip.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"

# CSV options shared by the readers and writers: a header line, double-quoted
# fields with doubled quotes inside, and spaces kept. An empty field is null and
# a quoted empty one is an empty text.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# What a quoted empty field reads as at first: Spark takes an empty text for a
# null. Two code points that are no characters, so no text consists of them.
EMPTY_MARK = "\uffff\ufffe"
# A CSV file whose fields may hold line breaks is read by one task, so larger tables are written as more files.
ROWS_PER_FILE = 500_000


def read_csv(spark: SparkSession, path: str, schema: T.StructType, line_breaks: bool = True) -> DataFrame:
    """Read CSV files with a header against a declared schema (no inference).

    Fields may hold line breaks, so each file is read by one task; with
    ``line_breaks`` false, large files are split.
    """
    options = CSV_OPTIONS | {"emptyValue": EMPTY_MARK, "mode": "FAILFAST"} | ({"multiLine": "true", "lineSep": "\n"} if line_breaks else {})
    df = conform(spark.read.options(**options).schema(schema).csv(path), schema)
    texts = {f.name: F.when(F.col(f.name) == EMPTY_MARK, "").otherwise(F.col(f.name)) for f in schema if isinstance(f.dataType, T.StringType)}
    return df.withColumns(texts)


def read_calls_csv(spark: SparkSession, path: str, with_arrival: bool = True) -> DataFrame:
    """Call-log CSV, with ``received_at`` as exported from the call store or without it as first logged."""
    return read_csv(spark, path, schemas.INFERENCE_LOGS if with_arrival else schemas.CALL_CSV)


def read_profiles_csv(spark: SparkSession, path: str) -> DataFrame:
    """Customer-profile CSV; ``NA`` in ``region`` is North America, not a null."""
    return read_csv(spark, path, schemas.CUSTOMER_PROFILES)


def read_experiments_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, schemas.MODEL_EXPERIMENTS)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    df = spark.read.parquet(path)
    return conform(df, schema) if schema is not None else df


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> int:
    """Replace the Parquet table at ``path``; returns the rows written."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path).count()


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> int:
    """Replace the CSV output at ``path`` (header line, quoted as needed).

    Each file has at most ``ROWS_PER_FILE`` rows, however many a task writes.
    ``single_file`` gathers the rows into one file; use it only for reports
    whose size is bounded (a few rows per model, month or use case).
    """
    out = df.coalesce(1) if single_file else df
    most = 0 if single_file else ROWS_PER_FILE
    out.write.mode("overwrite").options(**CSV_OPTIONS, maxRecordsPerFile=most).csv(path)
    return df.sparkSession.read.options(**CSV_OPTIONS, multiLine="true", lineSep="\n").csv(path).count()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def read_parquet_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The Parquet table at ``path``, or an empty table of ``schema`` when a
    partitioned write produced no folder there."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return read_parquet(spark, path, schema)
