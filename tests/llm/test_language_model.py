"""The language model against a plain recursive one, and on held-out documents."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from callscope.llm import jobs, language_model as lm
from tests.conftest import data_dir

ROWS = [(1, "the cat sat on the mat", 1), (2, "The cat\tsat", 1), (3, "a cat on the mat, zebra", 0), (4, None, 0), (5, "", 1), (6, "été", 1), (6, "été", 1)]


def plain_scores(rows):
    """Context-tree weighting by recursion over dictionaries."""
    counts = defaultdict(lambda: [0, 0])
    children = defaultdict(set)

    def steps(text):
        x = bytes(lm.DEPTH) + (text or "").encode() + b"\xff"
        for i in range(lm.DEPTH, len(x)):
            for b in range(8):
                yield [x[i - d:i] for d in range(lm.DEPTH + 1)], (1 << (7 - b)) + (x[i] >> (b + 1)), x[i] >> b & 1

    for _, text, train in rows:
        for contexts, node, bit in steps(text) if train else ():
            for d, c in enumerate(contexts):
                counts[c, node][bit] += 1
                if d:
                    children[contexts[d - 1], node].add(c)

    def own(c, node):
        a, b = counts[c, node]
        return math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)

    def weighted(c, node):
        if len(c) == lm.DEPTH:
            return own(c, node)
        return math.log(0.5 * math.exp(own(c, node)) + 0.5 * math.exp(sum(weighted(k, node) for k in children[c, node])))

    def chance(contexts, node, d=0):
        a, b = counts[contexts[d], node]
        here = (b + 0.5) / (a + b + 1)
        if d == lm.DEPTH or not sum(counts[contexts[d + 1], node]):
            return here
        share = 0.5 * math.exp(own(contexts[d], node) - weighted(contexts[d], node))
        return share * here + (1 - share) * chance(contexts, node, d + 1)

    return [sum(math.log10(p if bit else 1 - p) for contexts, node, bit in steps(text) for p in [chance(contexts, node)]) for _, text, _ in rows]


@pytest.mark.parametrize("held", [lm.HELD, 60])
def test_scores_equal_the_plain_model(spark, held):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, score int").repartition(3)
    got = {r.doc_id: r for r in lm.score_texts(docs, F.col("score") == 1, held).collect()}
    tokens = [("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or "")).split() + [None] for _, t, _ in ROWS]
    seen = Counter(w for t, r in zip(tokens, ROWS) if r[2] for w in t)
    for (i, _, _), words, score in zip(ROWS, tokens, plain_scores(ROWS)):
        base = sum(math.log10((seen[w] + 1) / (seen.total() + len(seen) + 1)) for w in words)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(words), sum(w in seen for w in words), seen.total())
        assert got[i].base_score == pytest.approx(base) and got[i].score == pytest.approx(score, rel=1e-6)


def test_contexts_help_on_held_out_documents(spark):
    """Well below the entropy of single bytes."""
    scored = jobs.text_probabilities(spark, data_dir("sf0.01")).where("held_out")
    size = Counter(b for r in spark.read.parquet(data_dir("sf0.01") + "/documents.parquet").collect() for b in (r.text or "").encode())
    single = -sum(n / size.total() * math.log2(n / size.total()) for n in size.values())
    assert scored.agg(F.avg("bits_per_byte")).first()[0] < 0.6 * single


def test_no_documents(spark):
    assert lm.score_texts(spark.createDataFrame([], "doc_id long, text string"), F.lit(True)).collect() == []


def test_a_byte_six_places_back_counts(spark):
    """Made-up texts whose last byte depends on their first alone."""
    texts = [("A-----1", True), ("B-----2", True)] * 50 + [("A-----1", False), ("A-----2", False)]
    docs = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "doc_id long, text string, known boolean")
    right, wrong = (r.score for r in lm.score_texts(docs, F.col("known")).orderBy("doc_id").collect()[-2:])
    assert right > wrong + 1
