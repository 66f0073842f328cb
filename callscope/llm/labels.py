"""Bounded samples of labelled documents, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """Up to ``rows`` documents of each value of ``label``: doc_id, text, label, weight.

    The same documents are taken on every run (by a hash of their ids).
    ``weight`` is the number of labelled documents that a row stands for.
    Rows without a label are left out. The sampled ids are few enough to be
    sent to every task, so the documents are read once and never shuffled.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where("doc_id is not null and label is not null").dropDuplicates(["doc_id"])
    totals = known.groupBy("label").agg((F.count("*") / F.least(F.count("*"), F.lit(rows))).alias("weight"))
    # Thinned out to little more than the rows wanted, before those of a label come together.
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40))
    thin = known.join(F.broadcast(totals), "label").withColumn("place", place).where(F.col("place") * F.col("weight") <= 1.5 * (1 << 40))
    order = Window.partitionBy("label").orderBy("place", "doc_id")
    sample = thin.withColumn("place", F.row_number().over(order)).where(F.col("place") <= rows).drop("place")
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(sample), "doc_id")
