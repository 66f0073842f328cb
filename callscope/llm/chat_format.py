r"""Conversations as token sequences for training a chat model.

The template, as text:

    <s>[INST]a user's text[/INST]an assistant's text</s>[ROLE]another role[TEXT]its text[/ROLE]

Control strings are single reserved ids, spliced in between texts that were
encoded on their own, so no text can run into its neighbour's tokens or produce
a control id. A control string that occurs inside a text is escaped with a
backslash after its first character (``<\/s>``), and one that is escaped
already gets one more, so texts come back unchanged.

The loss mask covers exactly the tokens of assistants' texts. Every such text
adds 1 where it begins and -1 where it ends; the running sum is the mask.

A conversation is one row, or several parts of about ``PART`` tokens if it is
longer, so that no conversation has to fit in memory. Turns are read in order
of ``turn`` (null first), those that share one in order of a hash. A null role
or text counts as an empty one.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, USER, USER_END, ASSISTANT_END, ROLE, TEXT, ROLE_END = CONTROLS = ("<s>", "[INST]", "[/INST]", "</s>", "[ROLE]", "[TEXT]", "[/ROLE]")
# A control string with any number of backslashes after its first character.
CONTROL = re.compile(r"(<|\[)(\\*)(/?s>|/?INST\]|/?ROLE\]|TEXT\])")
# How the vocabulary's merges were told to split text.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PART = 1_000_000
# Characters of a text that are encoded at a time.
PIECE = 100_000


class Vocabulary(NamedTuple):
    """Byte-level merges by rank; control ids follow the last rank."""

    ranks: dict[bytes, int]

    def control(self, name: str) -> int:
        return max(self.ranks.values()) + 1 + CONTROLS.index(name)


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a file of byte sequences (base64) with their ranks.

    Without a path, ``byte_bpe_multi_50k.tiktoken`` in the folder TOKENIZER_DIR is read.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as lines:
        return Vocabulary({base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)})


def escape(text: str) -> str:
    return CONTROL.sub(r"\1\\\2\3", text) if "<" in text or "[" in text else text


def unescape(text: str) -> str:
    return CONTROL.sub(lambda m: m[1] + m[2][1:] + m[3], text) if "\\" in text else text


class _Encoder:
    """Turns as token ids, with where assistants' texts begin and end."""

    def __init__(self, vocabulary: Vocabulary):
        self.encoding = tiktoken.Encoding("chat", pat_str=SPLIT, mergeable_ranks=vocabulary.ranks, special_tokens={})
        self.ids = {name: vocabulary.control(name) for name in CONTROLS}

    def text(self, text: str) -> list[int]:
        text = escape(text)
        pieces = (text[i:i + PIECE] for i in range(0, len(text), PIECE))
        return list(chain.from_iterable(map(self.encoding.encode_ordinary, pieces)))

    def turn(self, role: str, text: str) -> tuple[list[int], tuple[int, int] | None]:
        """Token ids of a turn, and the span under the loss."""
        own = self.text(text)
        if role == "assistant":
            return [*own, self.ids[ASSISTANT_END]], (0, len(own))
        if role == "user":
            return [self.ids[USER], *own, self.ids[USER_END]], None
        return [self.ids[ROLE], *self.text(role), self.ids[TEXT], *own, self.ids[ROLE_END]], None


def format_conversations(turns: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Each conversation's tokens and loss mask: conv_id, part (from 0), tokens, loss.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. A
    part ends with a whole turn. Parts of a conversation follow each other.
    """
    held = turns.sparkSession.sparkContext.broadcast(vocabulary)

    def row(conv: int | None, part: int, tokens: list[list[int]], marks: list[tuple[int, int]]) -> pa.RecordBatch:
        ids = np.fromiter(chain.from_iterable(tokens), np.int32)
        edges = np.zeros(len(ids) + 1, np.int8)
        for begin, end in marks:
            edges[begin] += 1
            edges[end] -= 1
        loss = np.cumsum(edges[:-1], dtype=np.int8).astype(bool)
        ends = pa.array([0, len(ids)], pa.int32())
        return pa.record_batch({"conv_id": pa.array([conv], pa.int64()), "part": pa.array([part], pa.int32()), "tokens": pa.ListArray.from_arrays(ends, pa.array(ids)), "loss": pa.ListArray.from_arrays(ends, pa.array(loss))})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, conv, part, begun, done, n = _Encoder(held.value), None, 0, False, [], 0
        tokens, marks, size = [], [], 0
        for batch in batches:
            for c, role, text in zip(*(batch[name].to_pylist() for name in ("conv_id", "role", "text"))):
                if begun and (c != conv or size >= PART):
                    done.append(row(conv, part, tokens, marks))
                    n += size
                    part = part + 1 if c == conv else 0
                    tokens, marks, size = [], [], 0
                if not begun or c != conv:
                    tokens, size = [[encoder.ids[START]]], 1
                conv, begun = c, True
                ids, span = encoder.turn(role, text)
                if span:
                    marks.append((size + span[0], size + span[1]))
                tokens.append(ids)
                size += len(ids)
                if n >= PART:
                    yield _joined(done)
                    done, n = [], 0
        if begun:
            yield _joined([*done, row(conv, part, tokens, marks)])

    role, text = (F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
    ordered = turns.select("conv_id", "turn", role, text).repartition("conv_id").sortWithinPartitions("conv_id", "turn", F.xxhash64("role", "text"))
    return ordered.select(F.col("conv_id").cast("long").alias("conv_id"), "role", "text").mapInArrow(run, "conv_id long, part int, tokens array<int>, loss array<boolean>")


def _joined(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
    return pa.Table.from_batches(rows).combine_chunks().to_batches()[0]


class _Reader:
    """Digests of one conversation, read back from its tokens."""

    def __init__(self, pieces: np.ndarray, lengths: np.ndarray, first_control: int):
        self.pieces, self.lengths, self.first_control = pieces, lengths, first_control
        self.n_turns = self.loss_chars = self.formatted_chars = 0
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, tokens: np.ndarray, loss: np.ndarray) -> None:
        """Read whole turns."""
        control = np.flatnonzero(tokens >= self.first_control)
        names = [CONTROLS[i] for i in tokens[control] - self.first_control]
        data = b"".join(self.pieces[tokens].tolist())
        at = np.append(0, np.cumsum(self.lengths[tokens]))
        self.formatted_chars += len(data.decode())
        role, begin = "assistant", 0
        for name, i in zip(names, control.tolist()):
            if name in (USER, ROLE):
                role = "user"
            elif name == TEXT:
                role = unescape(data[at[begin]:at[i]].decode())
            elif name != START:
                text = unescape(data[at[begin]:at[i]].decode())
                self.n_turns += 1
                self.turns.update(f"{role}\n{text}\n".encode())
                role = "assistant"
            begin = i + 1
        edges = np.flatnonzero(np.diff(np.concatenate([[False], loss, [False]]).astype(np.int8))).tolist()
        for a, b in zip(edges[::2], edges[1::2]):
            text = unescape(data[at[a]:at[b]].decode())
            self.loss_chars += len(text)
            self.loss.update(text.encode())

    def row(self) -> tuple:
        return self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.formatted_chars


def read_back(formatted: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """What training sees of each conversation, decoded from its tokens.

    ``formatted`` is the result of ``format_conversations``, or that result
    stored and ordered again by conv_id and part within its partitions, with a
    conversation's parts in one of them.

    Returns conv_id, n_turns, turns_sha256 (of role, line end, text and line
    end of each turn), loss_chars and loss_sha256 (of all texts under the loss
    mask) and formatted_chars (the length of the template's text).
    """
    held = formatted.sparkSession.sparkContext.broadcast(vocabulary)
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_control = held.value.control(CONTROLS[0])
        pieces = np.full(first_control + len(CONTROLS), b"", object)
        for piece, rank in held.value.ranks.items():
            pieces[rank] = piece
        pieces[first_control:] = [name.encode() for name in CONTROLS]
        lengths = np.array([len(p) for p in pieces])
        conv, reader = None, None
        for batch in batches:
            done = []
            for i, c in enumerate(batch["conv_id"].to_pylist()):
                if reader is None or c != conv:
                    if reader is not None:
                        done.append((conv, *reader.row()))
                    conv, reader = c, _Reader(pieces, lengths, first_control)
                reader.add(*(batch[name][i].values.to_numpy(zero_copy_only=False) for name in ("tokens", "loss")))
            if done:
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*done), kinds)], names)
        if reader is not None:
            yield pa.record_batch([pa.array([c], k) for c, k in zip((conv, *reader.row()), kinds)], names)

    return formatted.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
