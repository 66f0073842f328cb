"""Probability of texts under a language model of bytes: context-tree weighting.

A byte is eight yes-or-no decisions, and each is predicted from the bytes
before it. For every decision, a tree holds how often either way was taken
after each context of up to ``DEPTH`` bytes. Each node's own estimate
(Krichevsky-Trofimov) is mixed with its longer contexts', by how well either
explains the counts, so all depths have a say without choosing one. A context
never met in training adds nothing to its shorter one.

The counts cover every training text whole. Sequences of ``DEPTH`` + 1 bytes are
dealt to tasks by the ``NEAR`` bytes before the last one, so each task has whole
subtrees and weighs them on its own. Only the few shortest contexts are put
together from all tasks. The result is a log-probability for each sequence met
in any document. Scoring a text looks up its sequences in that table, which
every task holds in blocks of at most ``HELD`` rows, one after another.

An end mark follows each text, so probabilities of all texts sum to one. Null
texts count as empty.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.llm.text import U64, each_batch, split_words, utf8
from callscope.session import ensure_checkpoint_dir

DEPTH = 6
# Bytes of context that decide which task weighs a sequence, and how many sequences it weighs at a time.
NEAR, TOGETHER = 2, 300_000
# Rows of a lookup table, 16 bytes each, that every task may hold.
HELD = 8_000_000
# Stands for the end of a text among words, and in bytes, where UTF-8 has no 255.
END_WORD = U64(0x656E64)
END_BYTE = b"\xff"

Keys = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def byte_sequences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with the ``DEPTH`` before it, as one number, and where texts begin and end.

    Zeros stand before a text's beginning.
    """
    codes, offsets = utf8(texts, END_BYTE)
    x = codes.astype(U64)
    out = x.copy()
    for k in range(1, DEPTH + 1):
        out[k:] |= x[:-k] << U64(8 * k)
    for k in range(DEPTH):
        at = offsets[:-1] + k
        at = at[at < offsets[1:]]
        out[at] &= U64((1 << 8 * (k + 1)) - 1)
    return out, offsets


def word_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-case words of each text, then its end."""
    words = split_words(*utf8(texts), lower=True)
    return np.insert(words.hashes, words.offsets[1:], END_WORD), words.offsets + np.arange(len(words.offsets))


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Add up counts of equal keys."""
    keys, counts = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def count_keys(texts: DataFrame, keys: Keys) -> DataFrame:
    """How often each key occurs in training texts (0 if only in others): key, n.

    ``texts`` has text and train. Every task adds up its own counts, so a key
    has a row for each task that met it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                piece = batch.slice(at, 500)
                for train in (True, False):
                    found, n = np.unique(keys(piece["text"].filter(pc.equal(piece["train"], train)))[0], return_counts=True)
                    parts.append((found, n * train))
                    size += len(found)
                if size > 4_000_000:
                    parts = [_merged(parts)]
                    size = len(parts[0][0])
                if size > 3_000_000:
                    yield pa.record_batch({"key": parts[0][0].view(np.int64), "n": parts[0][1]})
                    parts, size = [], 0
        if parts:
            found, n = _merged(parts)
            yield pa.record_batch({"key": found.view(np.int64), "n": n})

    return texts.select("text", "train").mapInArrow(run, "key long, n long")


def _log_gamma(z: np.ndarray) -> np.ndarray:
    """Stirling's series, shifted to where it is exact to 12 digits."""
    far, product = z + 8, z.copy()
    for k in range(1, 8):
        product *= z + k
    return (far - 0.5) * np.log(far) - far + 0.5 * math.log(2 * math.pi) + 1 / (12 * far) - 1 / (360 * far**3) + 1 / (1260 * far**5) - np.log(product)


class Level(NamedTuple):
    """Nodes of one depth: whether they were met, the chance of a 1, and the share that their own estimate has."""

    met: np.ndarray
    chance: np.ndarray
    share: np.ndarray


def _weigh(zeros: np.ndarray, ones: np.ndarray, longer: np.ndarray | None) -> tuple[Level, np.ndarray]:
    """A depth's nodes, and the log-probability of their counts mixed with that of longer contexts."""
    total = zeros + ones
    own = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(total + 1.0) - math.log(math.pi)
    share, weighted = np.ones(len(own)), own
    if longer is not None:
        share, weighted = 1 / (1 + np.exp(np.minimum(longer - own, 700))), np.logaddexp(own, longer) - math.log(2)
    return Level(total > 0, (ones + 0.5) / (total + 1), share), weighted


def _descend(settled: np.ndarray, still_open: np.ndarray, last: np.ndarray, level: Level) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What is settled, the share still open, and the last estimate met, after one more byte of context."""
    met, chance, share = level
    return np.where(met, settled + still_open * share * chance, settled), np.where(met, still_open * (1 - share), still_open), np.where(met, chance, last)


def _groups(tags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal tags begins, and the run of each tag."""
    new = np.append(True, tags[1:] != tags[:-1])
    return np.flatnonzero(new), np.cumsum(new) - 1


def _contexts(keys: np.ndarray) -> np.ndarray:
    """The bytes before the last one as a number, the nearest first."""
    return (keys.byteswap() << U64(8)) >> U64(8 * (8 - DEPTH))


def weigh_subtrees(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
    """Weigh all contexts of ``NEAR`` bytes and more.

    Returns, for the eight decisions of each key, the chance of a 1 given that
    at least ``NEAR`` bytes of context are used (NaN if they were never met in
    training); and the nodes one byte shorter: tag (node, then context), zeros,
    ones, and the log-probability of the longer contexts.
    """
    byte, places = (keys & U64(255)).astype(np.int64)[:, None], np.arange(8)
    nodes, bits = (1 << places) | (byte >> (8 - places)), byte >> (7 - places) & 1
    tags = (nodes.astype(U64) << U64(8 * DEPTH) | _contexts(keys)[:, None]).ravel()
    order = np.argsort(tags)
    tags = tags[order]
    first, run = _groups(tags)
    leaf = np.empty(len(order), np.int64)
    leaf[order] = run
    times = np.repeat(n, 8)[order]
    ones = np.add.reduceat(times * bits.ravel()[order], first)
    zeros = np.add.reduceat(times, first) - ones
    tags, longer, levels, links = tags[first], None, [], []
    for _ in range(DEPTH, NEAR - 1, -1):
        level, weighted = _weigh(zeros, ones, longer)
        tags = tags >> U64(8)
        first, link = _groups(tags)
        levels.append(level)
        links.append(link)
        zeros, ones, longer, tags = np.add.reduceat(zeros, first), np.add.reduceat(ones, first), np.add.reduceat(weighted, first), tags[first]
    state = np.zeros(len(levels[-1].met)), np.ones(len(levels[-1].met)), np.full(len(levels[-1].met), np.nan)
    for level, link in zip(levels[::-1], [None, *links[-2::-1]]):
        state = _descend(*(state if link is None else (x[link] for x in state)), level)
    settled, still_open, last = state
    return (settled + still_open * last)[leaf].reshape(-1, 8), (tags, zeros, ones, longer)


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Weigh a task's sequences, a number of whole subtrees at a time. Rows without chances are nodes."""
    parts = [(b["key"].to_numpy().view(U64), b["n"].to_numpy()) for b in batches if b.num_rows]
    if not parts:
        return
    keys, n = _merged(parts)
    order = np.argsort(_contexts(keys))
    keys, n = keys[order], n[order]
    first, _ = _groups(_contexts(keys) >> U64(8 * (DEPTH - NEAR)))
    ends = np.append(first[1:], len(keys))
    begin = 0
    while begin < len(keys):
        end = int(ends[min(np.searchsorted(ends, begin + TOGETHER), len(ends) - 1)])
        chances, nodes = weigh_subtrees(keys[begin:end], n[begin:end])
        rows = pa.FixedSizeBinaryArray.from_buffers(pa.binary(32), end - begin, [None, pa.py_buffer(chances.astype(np.float32).tobytes())]).cast(pa.binary())
        none = lambda size, kind: pa.nulls(size, kind)
        yield pa.record_batch({"key": keys[begin:end].view(np.int64), "zeros": none(end - begin, pa.int64()), "ones": none(end - begin, pa.int64()), "longer": none(end - begin, pa.float64()), "chances": rows})
        yield pa.record_batch({"key": nodes[0].view(np.int64), "zeros": nodes[1], "ones": nodes[2], "longer": nodes[3], "chances": none(len(nodes[0]), pa.binary())})
        begin = end


def weigh_contexts(sequences: DataFrame) -> DataFrame:
    """The log10 probability of the last byte of each sequence, given those before: key, value.

    ``sequences`` has key and n, which add up over rows with the same key.
    """
    near = F.shiftright("key", 8).bitwiseAND((1 << 8 * NEAR) - 1)
    weighed = sequences.repartition(near).mapInArrow(_subtrees, "key long, zeros long, ones long, longer double, chances binary").checkpoint()
    # At most 255 nodes for each of 256 bytes.
    nodes = weighed.where("chances is null").groupBy("key").agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("longer").alias("longer")).orderBy("key").toArrow()
    tags, zeros, ones, longer = (nodes[c].to_numpy() for c in ("key", "zeros", "ones", "longer"))
    shortest = np.zeros((3, 1 << 16))
    if len(tags):
        level, weighted = _weigh(zeros, ones, longer)
        first, link = _groups(tags >> 8)
        root, _ = _weigh(np.add.reduceat(zeros, first), np.add.reduceat(ones, first), np.add.reduceat(weighted, first))
        state = _descend(np.zeros(len(first)), np.ones(len(first)), np.full(len(first), 0.5), root)
        shortest[:, tags] = _descend(*(x[link] for x in state), level)
    held = sequences.sparkSession.sparkContext.broadcast(shortest)

    def finish(batch: pa.RecordBatch) -> pa.RecordBatch:
        keys, places = batch["key"].to_numpy().view(U64), np.arange(8)
        byte = (keys & U64(255)).astype(np.int64)[:, None]
        tags = ((1 << places) | (byte >> (8 - places))) << 8 | (keys >> U64(8) & U64(255)).astype(np.int64)[:, None]
        settled, still_open, last = held.value[:, tags]
        chances = np.frombuffer(b"".join(batch["chances"].to_pylist()), np.float32).reshape(-1, 8).astype(float)
        one = settled + still_open * np.where(np.isnan(chances), last, chances)
        return pa.record_batch({"key": batch["key"], "value": np.log10(np.where(byte >> (7 - places) & 1, one, 1 - one)).sum(axis=1)})

    return weighed.where("chances is not null").select("key", "chances").mapInArrow(each_batch(finish), "key long, value double")


def sum_values(texts: DataFrame, tables: dict[str, tuple[DataFrame, Keys]], held: int = HELD) -> DataFrame:
    """Add up each table's values over all keys of each text.

    Returns the columns of ``texts`` but text, and for each table NAME, NAME_n
    (number of keys) and NAME_met (how many of them are in the table). Tables
    of more than ``held`` rows are looked up in blocks.
    """
    context = texts.sparkSession.sparkContext
    tables = {name: (table.select("key", F.col("value").cast("double")).checkpoint(), keys) for name, (table, keys) in tables.items()}
    # An odd number, as the remainder then depends on all bytes of a key.
    blocks = max(-(-table.count() // held) for table, _ in tables.values()) | 1
    if blocks == 1:
        return _sum_held(texts, {name: (context.broadcast(_sorted(table)), keys) for name, (table, keys) in tables.items()})
    rest = [c for c in texts.columns if c != "text"]
    named, parts = texts.withColumn("content", F.xxhash64("text")), []
    for b in range(blocks):
        shared = {name: (context.broadcast(_sorted(table.where(F.pmod("key", F.lit(blocks)) == b))), keys) for name, (table, keys) in tables.items()}
        parts.append(_sum_held(named, shared).checkpoint())
        for block, _ in shared.values():
            block.destroy()
    # Equal rows stand together here and are told apart again by their number.
    sums = [F.sum(f"{name}{of}").alias(f"{name}{of}") for name in tables for of in ("", "_n", "_met")]
    added = reduce(DataFrame.union, parts).groupBy(*rest, "content").agg(*sums, (F.count("*") / blocks).cast("int").alias("copies"))
    columns = [(F.col(f"{name}{of}") / F.col("copies") / (blocks if of == "_n" else 1)).cast("double" if not of else "long").alias(f"{name}{of}") for name in tables for of in ("", "_n", "_met")]
    return added.select(*rest, *columns, F.explode(F.array_repeat(F.lit(0), F.col("copies"))).alias("copy")).drop("copy")


def _sorted(table: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Keys in ascending order and their values, with a last row that no key reaches."""
    rows = table.toArrow()
    key, value = rows["key"].to_numpy().view(U64), rows["value"].to_numpy()
    order = np.argsort(key)
    return np.append(key[order], ~U64(0)), np.append(value[order], 0.0)


def _sum_held(texts: DataFrame, tables: dict) -> DataFrame:
    rest = [f for f in texts.schema if f.name != "text"]

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        out = {f.name: batch[f.name] for f in rest}
        for name, (shared, keys) in tables.items():
            known, values = shared.value
            parts = []
            for at in range(0, batch.num_rows, 500):
                found, offsets = keys(batch["text"].slice(at, 500))
                # Looking up each key once, in order, is faster than jumping through the table.
                single, again = np.unique(found, return_inverse=True)
                place = np.searchsorted(known[:-1], single)
                met = known[place] == single
                value = np.where(met, values[place], 0)[again]
                parts.append((np.diff(np.append(0, np.cumsum(value))[offsets]), np.diff(offsets), np.diff(np.append(0, np.cumsum(met[again]))[offsets])))
            total, n, n_met = (np.concatenate(p) for p in zip(*parts))
            out |= {name: total, f"{name}_n": n.astype(np.int64), f"{name}_met": n_met.astype(np.int64)}
        return pa.record_batch(out)

    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in rest] + [f"{name} double, {name}_n long, {name}_met long" for name in tables]
    return texts.mapInArrow(each_batch(work), ", ".join(kinds))


def score_texts(docs: DataFrame, train: Column, held: int = HELD) -> DataFrame:
    """Score every text with a model learned from the rows where ``train`` holds.

    Returns doc_id, train, score (log10 probability of the text) and
    bits_per_byte; and, to compare with, what counting words gives: n_tokens,
    n_known, train_tokens and base_score (add-one estimates, ends of texts
    included).
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select("doc_id", F.coalesce(train, F.lit(False)).alias("train"), F.coalesce("text", F.lit("")).alias("text"))
    model = weigh_contexts(count_keys(texts, byte_sequences))
    words = count_keys(texts, word_tokens).groupBy("key").agg(F.sum("n").alias("n")).where("n > 0").checkpoint()
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    logs = words.select("key", F.log10(F.col("n") + 1).alias("value"))
    summed = sum_values(texts, {"bytes": (model, byte_sequences), "words": (logs, word_tokens)}, held)
    return summed.select(
        "doc_id", "train", F.col("words_n").alias("n_tokens"), F.col("words_met").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("words") - F.col("words_n") * math.log10(total + distinct + 1)).alias("base_score"),
        F.col("bytes").alias("score"), (-F.col("bytes") * math.log2(10) / F.col("bytes_n")).alias("bits_per_byte"),
    )
