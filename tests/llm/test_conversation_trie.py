"""The trie of conversations against one built by hand (all turns are made up for the tests)."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from callscope.llm import conversation_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> dict:
    nodes = defaultdict(list)
    for c, turns in conversations.items():
        for n in range(len(turns) + 1):
            nodes[tuple(turns[:n])].append(c)
    out = {}
    for s, members in nodes.items():
        below = [t for t in nodes if t[:len(s)] == s]
        children = [t for t in below if len(t) == len(s) + 1]
        leaves = [t for t in below if not any(u[:-1] == t for u in nodes if u)]
        saved = sum((len(nodes[t]) - 1) * len(t[-1][1].split()) for t in below if t)
        ends = ",".join(str(c) for c in sorted(members) if len(conversations[c]) == len(s))
        out[min(members), len(s)] = (min(nodes[s[:-1]]) if s else None, len(members), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest())
    return out


@pytest.mark.parametrize("span", [trie.SPAN, 2])
def test_equals_a_plain_trie(spark, monkeypatch, span):
    monkeypatch.setattr(trie, "SPAN", span)
    random.seed(3)
    pick = [("user", "hello there"), ("assistant", "hello there"), ("user", ""), ("system", "be \t brief")]
    talks = {c: [random.choice(pick[:2 + c % 3]) for _ in range(random.choice([1, 2, 3, 7]))] for c in range(-5, 60)}
    talks[100] = [pick[0]] * 9
    talks[101] = []
    rows = [(c, 10 * i, role or None, text or None, "x") for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    random.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in [*talks, 100]], "conv_id long")
    got = trie.conversation_trie(spark.createDataFrame(rows, SCHEMA).repartition(5), ids)
    assert {(r[0], r[1]): tuple(r[2:]) for r in got.collect()} == plain_trie(talks)


def test_null_turns_come_first_and_nulls_are_empty(spark):
    rows = [(1, 0, "user", "b", ""), (1, None, None, "a", ""), (2, 5, "", "a", ""), (2, 6, "user", "b", ""), (None, 1, "user", "a", "")]
    got = trie.conversation_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.conv_id, r.depth, r.n_convs) for r in got} == {(1, 0, 2), (1, 1, 2), (1, 2, 2)}


def test_no_conversations(spark):
    assert trie.conversation_trie(spark.createDataFrame([], SCHEMA)).collect() == []
