"""Prepare a training corpus: filter, deduplicate, decontaminate and encode documents.

Each stage takes (spark, docs, source_dir) and returns what it kept, with the
columns of ``docs``; the last returns the encoded documents. Between stages the
documents are written to the cluster's shared folder, so a lost executor costs
no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.llm import decontamination, merge_dropout, near_dedup, quality, suffix_dedup
from callscope.session import job_dir, new_run_id


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality model, fitted on the rated ones, finds good."""
    return quality.keep_good(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without the strings that earlier ones hold; those left empty go."""
    return suffix_dedup.drop_repeats(docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.drop_leaks(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents as pieces of the vocabulary in TOKENIZER_DIR."""
    return merge_dropout.encode(docs, merge_dropout.load_vocabulary())


STAGES = [
    ("quality", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("benchmark leaks", drop_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents of ``source_dir``."""
    folder = job_dir(spark, "corpus", new_run_id())
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
