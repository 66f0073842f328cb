"""Repeated byte strings and word passages against searches over all windows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from callscope.llm import passages, substring_dedup, suffix_dedup


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(1, 4), max_size=60))
def test_suffix_array_and_prefixes(symbols):
    s = np.array([*symbols, 0], np.uint8)
    order = suffix_dedup.suffix_array(s)
    assert order.tolist() == sorted(range(len(s)), key=lambda i: s[i:].tolist())
    text = s.tolist()
    common = suffix_dedup.common_prefixes(s, order, 20)
    for a, b in zip(order, order[1:]):
        n = 0
        while text[a + n] == text[b + n]:
            n += 1
        assert common[b] == min(n, 20)


def invented_texts(seed):
    """Texts made up for the test: shared passages in random surroundings, copies, loops and odd rows."""
    rng = random.Random(seed)
    word = lambda: rng.choice(["ab", "é", "Cde", "fgh", "漢", "i", "jklm"]) + rng.choice("xyz") * rng.randint(0, 3)
    text = lambda n: rng.choice(" \n").join(word() for _ in range(n))
    shared = [text(rng.randint(20, 90)) for _ in range(5)]
    out = [None, "", " ", "ab " * 200, text(30)]
    for _ in range(40):
        parts = [text(rng.randint(0, 60)), rng.choice(shared), text(rng.randint(0, 40)), rng.choice(shared)[rng.randint(0, 40):]]
        out.append(" ".join(parts[:rng.randint(1, 4)]))
    return out + out[-6:]


def repeats(rows, window, within):
    """For every row, which symbols a window covers that also starts earlier."""
    first = {}
    for i, x in rows:
        for p in range(len(x) - window + 1):
            w = tuple(x[p:p + window])
            first[w] = min(first.get(w, (i, p)), (i, p))
    out = []
    for i, x in rows:
        gone = np.zeros(len(x), bool)
        for p in range(len(x) - window + 1):
            at = first[tuple(x[p:p + window])]
            if at[0] < i or within and at < (i, p):
                gone[p:p + window] = True
        out.append(gone)
    return out


SCHEMA = "doc_id long, text string, n_words string"


@pytest.mark.parametrize("seed,shard", [(1, 300_000), (2, 500), (3, 1)])
def test_repeated_bytes(spark, monkeypatch, seed, shard):
    monkeypatch.setattr(passages, "SHARD", shard)
    texts = [(t or "").encode() for t in invented_texts(seed)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(invented_texts(seed))], SCHEMA).repartition(4)
    got = {r.doc_id: r for r in suffix_dedup.cut_repeats(docs, 100).collect()}
    assert len(got) == len(texts)
    for (i, t), gone in zip(enumerate(texts), repeats(list(enumerate(texts)), 100, True)):
        runs = int(np.count_nonzero(np.diff(np.append(0, gone.astype(int))) == 1))
        kept = bytes(b for b, g in zip(t, gone) if not g)
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans, bytes(got[i].text)) == (len(t), gone.sum(), runs, kept), i


@pytest.mark.parametrize("seed,shard", [(1, 300_000), (2, 1)])
def test_repeated_words(spark, monkeypatch, seed, shard):
    monkeypatch.setattr(passages, "SHARD", shard)
    texts = [(t or "").encode().split() for t in invented_texts(seed)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(invented_texts(seed))], SCHEMA).repartition(4)
    got = {r.doc_id: r for r in substring_dedup.cut_repeated_passages(docs, 50).collect()}
    for (i, t), gone in zip(enumerate(texts), repeats(list(enumerate(texts)), 50, False)):
        kept = b" ".join(w for w, g in zip(t, gone) if not g).decode()
        assert (got[i].n_words, got[i].n_removed, got[i].text) == (len(t), gone.sum(), kept), i


def test_odd_rows(spark):
    """A repeated row and rows without an id, made up for the test."""
    long = " ".join(f"w{i}" for i in range(80))
    docs = spark.createDataFrame([(1, long, None), (1, long, None), (None, long + " end", "x"), (2, long, "x")], SCHEMA)
    words = substring_dedup.cut_repeated_passages(docs).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in words) == [(0, 0), (1, 80), (1, 80), (2, 80)]
    kept = suffix_dedup.drop_repeats(docs)
    assert kept.columns == docs.columns and [r.text for r in kept.collect()] == [long + " end"]
    assert suffix_dedup.cut_repeats(docs.limit(0)).count() == substring_dedup.cut_repeated_passages(docs.limit(0)).count() == 0


def test_any_column_name(spark):
    passage = "The same passage stands in all of these texts, and it is a good deal longer than one hundred bytes in all. "
    docs = spark.createDataFrame([(i, passage + str(i), i, "w", i + 5, 7, "x") for i in range(3)], "doc_id long, text string, id int, windows string, known int, n_removed int, rest string")
    kept = {tuple(r) for r in suffix_dedup.drop_repeats(docs).collect()}
    assert kept == {(0, passage + "0", 0, "w", 5, 7, "x"), (1, "1", 1, "w", 6, 7, "x"), (2, "2", 2, "w", 7, 7, "x")}
    cut = suffix_dedup.cut_repeats(docs)
    assert {(r.id, r.windows, r.known, r.rest) for r in cut.collect()} == {(i, "w", i + 5, "x") for i in range(3)}
