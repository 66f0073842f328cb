"""Fingerprints of documents and of their edited texts."""

from __future__ import annotations

import hashlib

from callscope.llm import fingerprints

ROWS = [(7, "Ωne two three four five six seven"), (3, None), (9, "a b c d e f g h i j"), (-2, "A b c d e f g h i j"), (8, ""), (5, "x y")] + [(100 + i, f"text number {i} " * 30) for i in range(50)]


def test_half_replaced_by_the_next_text(spark):
    docs = spark.createDataFrame([(*r, "x") for r in ROWS], "doc_id long, text string, part string").repartition(5)
    got = {r.doc_id: r for r in fingerprints.half_replaced(docs).collect()}
    ordered = sorted(((i, t or "") for i, t in ROWS), reverse=True)
    assert len(got) == len(ROWS)
    for (i, text), (j, following) in zip(ordered, ordered[1:] + ordered[:1]):
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        row = got[i]
        assert row.n_chars == len(text) and row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (row.near_next == 1) == (row.fingerprint == got[j].fingerprint)
        assert (row.near_edited == 1) == (row.fingerprint == row.edited_fingerprint)
    assert got[9].fingerprint == got[-2].fingerprint and got[3].fingerprint == got[8].fingerprint
    alone = {r.doc_id: r.fingerprint for r in fingerprints.fingerprints(docs).collect()}
    assert alone == {i: r.fingerprint for i, r in got.items()}


def test_one_and_no_document(spark):
    one = spark.createDataFrame([(1, "abcd")], "doc_id long, text string")
    row = fingerprints.half_replaced(one).first()
    assert row.edited_sha256 == hashlib.sha256(b"abab").hexdigest() and row.near_next == 1
    assert fingerprints.half_replaced(one.limit(0)).collect() == []


def test_similar_documents_are_verified(spark):
    base = [f"w{i}" for i in range(300)]
    rows = [(1, " ".join(base)), (2, " ".join(base[:150] + ["new"] + base[150:])), (3, " ".join(base[:150])), (4, None)]
    got = {r.doc_id: r.component_id for r in fingerprints.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: 1, 2: 1, 3: 3, 4: 4}
