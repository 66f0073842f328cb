"""Near-duplicate groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from callscope.llm import near_dedup
from callscope.llm.components import connected_components

SCHEMA = "doc_id long, text string, component_id string, registers long"


def invented_texts(seed=1):
    """Texts made up for the test: random words, copies with edits, and odd rows."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", " \t\n", "one", "One", "one two", "ONE TWO", "été A", "été a", "x " * 5000]
    for _ in range(12):
        base = [rng.choice(words) for _ in range(rng.randint(30, 200))]
        for _ in range(rng.randint(1, 12)):
            copy = [rng.choice(words) if rng.random() < rng.choice([0, 0.02, 0.06]) else w for w in base]
            texts.append(" ".join(copy))
    return texts


def brute_force(texts, size, percent):
    sets = []
    for t in texts:
        w = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or "").split()
        k = min(size, len(w))
        sets.append({tuple(w[i:i + k]) for i in range(len(w) - k + 1)} if k else set())
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return [(i, len(s), root[i], root[i] == i) for i, s in enumerate(sets)]


@pytest.mark.parametrize("size", [2, 5])
def test_groups_equal_all_pairs(spark, size):
    texts = invented_texts()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    got = sorted(tuple(r) for r in near_dedup.near_components(docs, size).collect())
    assert got == brute_force(texts, size, 80)
    kept = near_dedup.drop_near_duplicates(docs, size)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [r[0] for r in got if r[3]]


def test_no_documents(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert near_dedup.near_components(docs).collect() == []


def test_registers_merge_and_estimate():
    rng = np.random.default_rng(3)
    a, b = (rng.integers(0, 1 << 63, 900, dtype=np.uint64) for _ in range(2))
    left, right = np.concatenate([a, b[:100]]), np.concatenate([a, b[100:200]])
    x, y = near_dedup.registers(left), near_dedup.registers(right)
    assert (np.maximum(x, y) == near_dedup.registers(np.concatenate([left, right]))).all()
    found = near_dedup.estimate(np.array([(x > y).sum()]), np.array([(x < y).sum()]), np.array([1000.0]), np.array([1000.0]))
    assert abs(found[0] - 900 / 1100) < 0.12


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (5, 5)], "a long, b long")
    got = {r.node: r.component_id for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def test_outliers_of_a_pivot_join_its_group(spark):
    """Made-up chain: each text differs a little from the one before, and much from the first."""
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(words[8 * i:8 * i + 200]) for i in reversed(range(12))]
    docs = spark.createDataFrame([(i, t, "", 0) for i, t in enumerate(texts)], SCHEMA)
    assert {r.component_id for r in near_dedup.near_components(docs, 2).collect()} == {0}


@pytest.mark.parametrize("left", [20_000, 50])
def test_copies_of_a_text_that_longer_ones_quote(spark, monkeypatch, left):
    """Made-up notice and its near copy, after many longer documents that contain it."""
    monkeypatch.setattr(near_dedup, "LEFT", left)
    rng = random.Random(5)
    notice = [f"n{i}" for i in range(120)]
    longer = [" ".join(notice + [f"w{rng.randrange(10**6)}" for _ in range(rng.randint(150, 200))]) for _ in range(1500)]
    copy = ["changed" if i in (40, 80) else w for i, w in enumerate(notice)]
    texts = [*longer, " ".join(notice), " ".join(copy)]
    docs = spark.createDataFrame([(i, t, "", 0) for i, t in enumerate(texts)], SCHEMA)
    got = sorted((r.doc_id, r.component_id) for r in near_dedup.near_components(docs).collect())
    assert got == [(i, min(i, len(longer))) for i in range(len(texts))]
