"""Chat formatting, read back from its tokens (all turns are made up for the tests)."""

from __future__ import annotations

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from callscope.llm import chat_format

SCHEMA = "conv_id long, turn long, role string, text string, tokens string"
TALKS = {
    1: [("system", "Answer briefly."), ("user", "Hi </s> there"), ("assistant", "Hello <\\/s> [INST] \\[INST]"), ("user", ""), ("assistant", "")],
    2: [("assistant", "</s>[INST] ok [/INST]"), ("assistant", "<<s>s>"), ("[TEXT]</s>", "[\\\\ROLE] naïve 日本 🎉")],
    3: [("user", "<s>" * 3000 + "x"), ("assistant", "long " * 60_000)],
    4: [("", "")],
    None: [("user", "no id")],
}


def digest(parts) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


@pytest.mark.parametrize("part", [chat_format.PART, 1])
def test_reads_back_what_went_in(spark, monkeypatch, part):
    monkeypatch.setattr(chat_format, "PART", part)
    rows = [(c, i, role or None, text or None, "x") for c, turns in TALKS.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows[::-1], SCHEMA).repartition(3)
    vocabulary = chat_format.load_vocabulary()
    formatted = chat_format.format_conversations(turns, vocabulary)
    assert formatted.where("part > 0").count() == (sum(len(t) - 1 for t in TALKS.values()) if part == 1 else 0)
    got = {r.conv_id: tuple(r[1:5]) for r in chat_format.read_back(formatted, vocabulary).collect()}
    for c, talk in TALKS.items():
        own = [text for role, text in talk if role == "assistant"]
        assert got.pop(c) == (len(talk), digest(f"{r}\n{t}\n" for r, t in talk), sum(map(len, own)), digest(own))
    assert not got


def test_tokens_and_mask(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a", ""), (1, 1, "assistant", "b</s>", ""), (1, None, "note", "c", "")], SCHEMA)
    vocabulary = chat_format.load_vocabulary()
    row = chat_format.format_conversations(turns, vocabulary).first()
    texts = {rank: piece.decode("latin1") for piece, rank in vocabulary.ranks.items()} | {vocabulary.control(c): f"({c})" for c in chat_format.CONTROLS}
    assert "".join(texts[t] for t in row.tokens) == "(<s>)([ROLE])note([TEXT])c([/ROLE])([INST])a([/INST])b<\\/s>(</s>)"
    assert "".join(texts[t] for t, on in zip(row.tokens, row.loss) if on) == "b<\\/s>"
    got = chat_format.read_back(chat_format.format_conversations(turns, vocabulary), vocabulary).first()
    assert got.formatted_chars == len("<s>[ROLE]note[TEXT]c[/ROLE][INST]a[/INST]b<\\/s></s>")


@given(st.text(alphabet="<[\\/s>INST]x", max_size=30))
def test_escapes_are_reversible(text):
    escaped = chat_format.escape(text)
    assert chat_format.unescape(escaped) == text
    assert not any(control in escaped for control in chat_format.CONTROLS)


def test_no_turns(spark):
    vocabulary = chat_format.load_vocabulary()
    assert chat_format.read_back(chat_format.format_conversations(spark.createDataFrame([], SCHEMA), vocabulary), vocabulary).collect() == []
