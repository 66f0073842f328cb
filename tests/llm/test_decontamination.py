"""Leaked test items, exact and edited, among unrelated documents."""

from __future__ import annotations

import random

import numpy as np

from callscope.llm import decontamination as dc
from tests.conftest import data_dir


def smith_waterman(a, b):
    """Plain cell-by-cell alignment score."""
    row, best = [0] * (len(b) + 1), 0
    for x in a:
        new = [0]
        for j, y in enumerate(b):
            new.append(max(0, row[j] + (dc.MATCH if x == y else dc.MISMATCH), row[j + 1] + dc.GAP, new[j] + dc.GAP))
        row, best = new, max(best, *new)
    return best


def test_alignment_equals_the_plain_one():
    rng = np.random.default_rng(2)
    for _ in range(30):
        item, passages = rng.integers(1, 5, rng.integers(1, 12)).astype(np.uint64), rng.integers(1, 5, (4, 20)).astype(np.uint64)
        assert dc.align(passages, item)[0].tolist() == [smith_waterman(item, p) for p in passages]


def test_copies_are_found_and_clean_documents_left(spark):
    """Items and documents are random words made up for the test."""
    rng = random.Random(4)
    word = lambda: rng.choice(["the", "of", "and", "in"]) if rng.random() < 0.5 else f"w{rng.randrange(30_000)}"
    items = [[word() for _ in range(rng.randint(25, 50))] for _ in range(20)] + [["Hi"], ["Two", "words-here"]]
    rows, leaked = [], set()
    for i in range(300):
        text = [word() for _ in range(rng.randint(0, 300))]
        if i % 5 == 0:
            k = rng.randrange(20)
            copy = [w for w in (rng.choice([w, w, w, w, w, w, w, word()]) for w in items[k]) if rng.random() > 0.05]
            at = rng.randint(0, len(text))
            text[at:at] = copy
            leaked.add((i, k))
        rows.append((i, " ".join(text).capitalize(), "x"))
    rows += [(1000, None, "x"), (1001, "", "x"), (1002, "say hi: TWO words here!", "x"), (1002, "say hi: TWO words here!", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id string").repartition(4)
    bench = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(items)] + [(90, None), (91, "")], "item_id long, text string")
    found = dc.find_leaks(docs, bench).collect()
    assert {(r.doc_id, r.item_id) for r in found} == leaked | {(1002, 20), (1002, 21)}
    assert {r.passage for r in found if r.doc_id == 1002} == {"hi", "TWO words here"}
    clean = dc.drop_leaks(docs, bench)
    assert clean.columns == docs.columns and clean.count() == 300 - len(leaked) + 2


def test_edited_copies_of_everyday_words_are_found(spark):
    """Items of common words only, each copied with one word changed; all made up for the test."""
    rng = random.Random(8)
    common = [f"c{i}" for i in range(40)]
    items = [[rng.choice(common) for _ in range(30)] for _ in range(30)]
    rows = [(1000 + i, " ".join(rng.choice(common) for _ in range(400))) for i in range(200)]
    for k, item in enumerate(items):
        changed = rng.randrange(30)
        rows.append((k, " ".join([rng.choice(common) for _ in range(50)] + item[:changed] + ["other"] + item[changed + 1:])))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = dc.find_leaks(docs, spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(items)], "item_id long, text string"), 0.8)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(k, k) for k in range(30)}


def test_exact_copies_in_the_tables(spark):
    docs = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet")
    bench = spark.read.parquet(data_dir("sf0.01") + "/benchmark.parquet")
    found = {(r.doc_id, r.item_id) for r in dc.find_leaks(docs, bench).collect()}
    items = bench.collect()
    exact = {(d.doc_id, b.item_id) for d in docs.collect() for b in items if b.text in (d.text or "")}
    assert exact and exact <= found
    assert dc.find_leaks(docs, bench.limit(0)).count() == dc.find_leaks(docs.limit(0), bench).count() == 0
