"""Piece encoding: standard pieces without dropout, and exact round trips with it."""

from __future__ import annotations

import os
from collections import Counter

import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from callscope.llm import merge_dropout as md
from tests.conftest import data_dir

VOCABULARY = md.load_vocabulary()
ODD = [None, "", " ", "  two  spaces ", "line\nbreaks\t", "▁literal ▁▁ mark", "é漢字😀\x00", "word " * 20_000, "a" * 3000]


def test_without_dropout_pieces_are_the_standard_ones(spark):
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = spark.read.parquet(data_dir("sf0.001") + "/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()}
    for row in md.encode(docs, VOCABULARY, dropout=0).collect():
        assert list(row.pieces) == model.encode(texts[row.doc_id]), row.doc_id


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet=st.characters(exclude_categories=["Cs"])), st.sampled_from([0.0, 0.1, 0.5, 1.0]))
def test_round_trip(text, dropout):
    import numpy as np

    ids = np.frombuffer(md.encode_text(text, md.Segments(VOCABULARY, dropout, 3)), np.int32)
    assert md.decode_ids(ids, VOCABULARY) == text


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from("theaingo é漢😀▁"), min_size=1), min_size=1), st.sampled_from([0.0, 0.1, 0.5, 1.0]))
def test_chunks_merge_together_as_they_do_alone(chunks, dropout):
    segments = md.Segments(VOCABULARY, dropout, 3)
    assert segments.merge_together(chunks) == [segments.piece_ids(segments.merge(c)) for c in chunks]


def test_seeds_vary_pieces_and_runs_repeat(spark):
    docs = spark.createDataFrame([(i, t, [1]) for i, t in enumerate(ODD)] + [(None, "no id", None)], "doc_id long, text string, pieces array<int>")
    runs = [{r.doc_id: r.pieces for r in md.encode(docs, VOCABULARY, 0.3, seed).collect()} for seed in (1, 1, 2)]
    assert runs[0] == runs[1] != runs[2]
    encoded = md.encode(docs, VOCABULARY, 0.3)
    assert encoded.where("not lossless").count() == 0
    assert {r.doc_id: r.text for r in md.decode(encoded, VOCABULARY).collect()} == {**{i: t or "" for i, t in enumerate(ODD)}, None: "no id"}
    assert md.encode(docs.limit(0), VOCABULARY).collect() == []


def test_each_occurrence_of_a_word_is_cut_on_its_own(spark):
    """Made-up text of one word. The standard form is left if no merge is skipped, and by some other ways."""
    docs = spark.createDataFrame([(1, " ".join(["international"] * 4000))], "doc_id long, text string")
    pieces = md.encode(docs, VOCABULARY, 0.1).first().pieces
    text = [VOCABULARY.content[VOCABULARY.bounds[i]:VOCABULARY.bounds[i + 1]].tobytes().decode() for i in pieces]
    words = Counter("|".join(text).replace("| ", "\n ").split("\n"))
    assert words.total() == 4000 and len(words) > 20
    assert 0.9 ** len("international") < words[" international"] / 4000 < 0.9
