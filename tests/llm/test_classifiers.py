"""Quality grades and toxicity on held-out rows, and on odd ones."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from callscope.llm import jobs, quality, toxicity
from tests.conftest import data_dir

ODD = [(1, None, "x"), (2, "", "x"), (3, " \n", "x"), (4, "Short.", None), (4, "Short.", None), (5, "long text " * 20_000, "x")]


def test_thresholds_and_weights_recover_grades():
    rng = np.random.default_rng(5)
    x = rng.normal(size=(3000, 6)).astype(np.float32)
    score = x @ np.array([2, -1, 0, 0, 1, 0])
    y = np.digitize(score + rng.logistic(size=3000) * 0.3, [-1.5, 0, 2])
    model = quality.fit_ordinal(x[:2000], y[:2000], np.ones(2000))
    assert (np.diff(model.thresholds) > 0).all()
    assert (np.digitize(x[2000:] @ model.weights, model.thresholds) == y[2000:]).mean() > 0.75


def test_quality_on_held_out_documents(spark):
    docs = spark.read.parquet(data_dir("sf0.1") + "/documents.parquet")
    labels = spark.read.parquet(data_dir("sf0.1") + "/labels.parquet")
    model = quality.fit_quality(docs, labels.where("doc_id % 3 != 0"))
    held = quality.grade_documents(docs, model).join(labels.where("doc_id % 3 = 0"), "doc_id")
    right = held.select(F.avg(((F.col("good_probability") >= 0.5) == (F.col("quality") == 1)).cast("int"))).first()[0]
    assert right > 0.97


def plain_grade(text: str, model: quality.QualityModel) -> tuple[float, float]:
    """Expected grade and chance of the second grade or better, from sequences and words counted one by one."""
    data, words = text.encode(), re.findall(r"[^\x20\x09-\x0D]+", text)
    if not words:
        return float(model.grades[0]), 0.0
    counts = Counter(data[i:i + 3] for i in range(len(data) - 2))
    total = sum(n * model.weights[quality._buckets(np.frombuffer(c, np.uint8))[0]] for c, n in counts.items()) / max(len(data) - 2, 1)
    total += model.weights[-1] * sum(a == b for a, b in zip(words, words[1:])) / len(words)
    reach = [1 / (1 + math.exp(cut - total)) for cut in model.thresholds]
    chances = [a - b for a, b in zip([1, *reach], [*reach, 0])]
    return sum(g * c for g, c in zip(model.grades.tolist(), chances)), reach[0]


def test_grades_equal_plain_ones(spark):
    rng = np.random.default_rng(8)
    model = quality.QualityModel(np.array([0, 1, 3]), np.array([-0.4, 0.7]), rng.normal(size=quality.BUCKETS + 1) * 3)
    texts = ["", " \t", "a", "ab", "the the cat", "Été été 猫", "no no no no", "one\x0btwo  two\n", "many words and more " * 10_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    got = quality.grade_documents(docs, model).collect()
    assert len(got) == len(texts)
    for row in got:
        assert (row.expected_grade, row.good_probability) == pytest.approx(plain_grade(texts[row.doc_id], model), abs=1e-5)


def test_toxicity_on_the_held_out_fold(spark):
    labels = spark.read.parquet(data_dir("sf0.1") + "/labels.parquet")
    scored = jobs.toxic_documents(spark, data_dir("sf0.1")).join(labels, "doc_id").where("held_out")
    counts = {(r.toxic, r.predicted): r["count"] for r in scored.groupBy("toxic", "predicted").count().collect()}
    assert counts[1, 1] > 0.85 * (counts[1, 1] + counts.get((1, 0), 0))
    assert counts.get((0, 1), 0) < 0.01 * counts[0, 0]


def test_offending_sentences_are_found(spark):
    """The texts and the insult in them are made up for the test."""
    rows = [(i, f"A calm line{i % 7}. {'You utter blockhead' if i % 4 == 0 else 'You nice person'}. The end", int(i % 4 == 0)) for i in range(200)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    model = toxicity.fit_toxicity(docs, spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, toxic int"))
    for row in toxicity.score_toxicity(docs, model).collect():
        assert row.sentences == (["You utter blockhead"] if row.doc_id % 4 == 0 else [])


def test_long_toxic_documents_teach_the_model(spark):
    """All toxic texts are long; the texts and the insult in them are made up for the test."""
    calm = "We had tea and went home. " * 1500
    rows = [(i, calm + ("You utter blockhead! " if i % 4 == 0 else "") + calm, int(i % 4 == 0)) for i in range(80)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(1000, "Oh you blockhead.")], "doc_id long, text string")
    model = toxicity.fit_toxicity(docs, spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, toxic int"))
    for row in toxicity.score_toxicity(docs, model).collect():
        assert (row.score >= 0.7) == (row.doc_id % 4 == 0)


def plain_noisy_or(text: str, model: toxicity.ToxicityModel) -> float:
    """The score of a text, sentence by sentence and word by word."""
    weights, clean = dict(zip(model.features.tolist(), model.weights)), 1.0
    for sentence in re.split(r"[.!?\n]", text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", sentence)
        if words:
            found = {int(h) for w in words for h in toxicity.sentences(pa.array([w])).features.ravel()}
            clean *= 1 - 1 / (1 + np.exp(-model.bias - sum(weights.get(h, 0) for h in found)))
    return 1 - clean


def test_scores_equal_plain_ones(spark):
    docs = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet")
    model = toxicity.fit_toxicity(docs, spark.read.parquet(data_dir("sf0.01") + "/labels.parquet"))
    assert len(model.features)
    some = docs.where("doc_id % 10 = 0").cache()
    got = {r.doc_id: r.score for r in toxicity.score_toxicity(some, model).collect()}
    for row in some.collect():
        assert got[row.doc_id] == pytest.approx(plain_noisy_or(row.text or "", model), abs=1e-9)


@pytest.mark.parametrize("labelled", [True, False])
def test_odd_rows(spark, labelled):
    docs = spark.createDataFrame(ODD, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(4, 1, 0), (5, 0, 1), (2, None, None), (None, 1, 1)] if labelled else [], "doc_id long, quality int, toxic int")
    graded = quality.grade_documents(docs, quality.fit_quality(docs, labels)).collect()
    assert len(graded) == len(ODD)
    if labelled:
        assert {r.good_probability for r in graded if r.doc_id in (1, 2, 3)} == {0}
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()
    assert len(scored) == len(ODD) and {r.score for r in scored if r.doc_id in (1, 2, 3)} == {0}
    assert quality.keep_good(docs, labels).columns == docs.columns
    none = docs.limit(0)
    assert quality.keep_good(none, labels).count() == 0
    assert toxicity.score_toxicity(none, toxicity.fit_toxicity(none, labels)).count() == 0
