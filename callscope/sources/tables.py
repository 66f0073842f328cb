"""Scans of the Parquet tables, typed to the declared schemas."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callscope.sources import schemas


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, cast to their declared types.

    A NaN in a double column becomes null: missing values are null
    everywhere downstream and no result ever carries NaN.
    """
    cols = []
    for field in schema.fields:
        c = F.col(field.name).cast(field.dataType)
        if isinstance(field.dataType, T.DoubleType):
            c = F.when(~F.isnan(c), c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, root: str, name: str, schema: T.StructType | None = None
) -> DataFrame:
    """Read ``<root>/<name>.parquet`` and conform it to its declared schema."""
    schema = schema or schemas.INPUT_TABLES.get(name) or schemas.CURATED_TABLES[name]
    return conform(spark.read.parquet(table_path(root, name)), schema)


class Sources:
    """The input tables under one folder, each read lazily once."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @cached_property
    def calls(self) -> DataFrame:
        return read_table(self.spark, self.root, "inference_logs")

    @cached_property
    def profiles(self) -> DataFrame:
        return read_table(self.spark, self.root, "customer_profiles")

    @cached_property
    def experiments(self) -> DataFrame:
        return read_table(self.spark, self.root, "model_experiments")

    @cached_property
    def rates(self) -> DataFrame:
        return read_table(self.spark, self.root, "model_rates")

    @cached_property
    def csv_drops(self) -> DataFrame:
        return read_table(self.spark, self.root, "csv_drops")

    @cached_property
    def profile_exports(self) -> DataFrame:
        return read_table(self.spark, self.root, "profile_exports")

    @cached_property
    def attempts(self) -> DataFrame:
        return read_table(self.spark, self.root, "call_attempts")
