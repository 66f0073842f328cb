"""Jobs over a folder of tables: each takes (spark, source_dir) and returns its result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.llm import decontamination, fingerprints, language_model, licenses, merge_dropout, near_dedup, quality, substring_dedup, suffix_dedup, toxicity


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A document's fold, the same in every table."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def quality_grades(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected quality grade of every document, and whether it is good enough to keep."""
    docs = _table(spark, source_dir, "documents")
    model = quality.fit_quality(docs, _table(spark, source_dir, "labels"))
    return quality.grade_documents(docs, model).withColumn("kept", F.col("good_probability") >= 0.5)


def toxic_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document with its offending sentences, learned on two of three folds."""
    docs = _table(spark, source_dir, "documents")
    model = toxicity.fit_toxicity(docs, _table(spark, source_dir, "labels").where(_fold(3) != 1))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", (_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "sentences")


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint of every document, and of the document with half its text replaced."""
    return fingerprints.half_replaced(_table(spark, source_dir, "documents"))


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents grouped by a similarity of 0.8 or more over their two-word shingles."""
    return near_dedup.near_components(_table(spark, source_dir, "documents"), words=2)


def license_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """License labels of every document, with the places of plainly named licenses."""
    return licenses.scan_licenses(_table(spark, source_dir, "documents"))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark items found in documents, copied or edited, with the passage that holds them."""
    return decontamination.find_leaks(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document as vocabulary pieces, segmented with merge-dropout."""
    return merge_dropout.encode(_table(spark, source_dir, "documents"), merge_dropout.load_vocabulary())


def repeated_strings(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many bytes of every document also occur earlier, in strings of 100, and a digest of the rest."""
    cut = suffix_dedup.cut_repeats(_table(spark, source_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document stand in passages of an earlier one, and a digest of the rest."""
    cut = substring_dedup.cut_repeated_passages(_table(spark, source_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def text_probabilities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log-probability of every document under a byte model learned on six of seven folds."""
    scored = language_model.score_texts(_table(spark, source_dir, "documents"), _fold(7) != 2)
    return scored.select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")
