"""Windows of text that also occur earlier, found without moving the texts.

A document is a row of symbols, bytes or words, and a window is a fixed number
of consecutive ones. Consecutive windows that share their minimiser, the
smallest hash among the short runs of symbols in them, form one span. Equal
windows have equal minimisers, so only spans with the same minimiser need to be
compared:

1. Each task sends a few numbers per span: minimiser, hash of its content and
   place. Copies of a span within a batch are settled at once, so a passage
   shared by very many documents sends one row per batch.
2. Copies of a whole span are repeats of the first one. Only where spans with
   one minimiser differ does their content travel, once for each variant, to
   the minimiser's bucket.
3. There the caller's method finds the windows that repeat. Spans of a crowded
   minimiser are split again by a second one, from another order of hashes, on
   which equal windows agree as well; so their buckets part into small ones.

Documents with a null id count as one document with the smallest id. Rows that
share an id are taken for the same document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscope.llm.text import BLOCK, U64, each_batch, mix, powers

NO_ID = -(1 << 63)
PLACE = U64(BLOCK.bit_length())  # low bits that hold a position within a block
# Symbols compared at a time in one task; a bucket larger than this is compared alone.
SHARD = 300_000
# Two orders of hashes, each of which makes a minimiser.
FIRST, SECOND = U64(0xD6E8FEB86659FD93), U64(0xA0761D6478BD642F)


class Method(NamedTuple):
    """How to read symbols, and how to find repeated windows among the spans of some buckets.

    ``split`` gives an array of symbols for each text. ``repeated`` gets the
    symbols of spans joined in order of bucket, document and place, the first
    symbol and the number of windows of each, and tells for every symbol
    whether a window that starts there repeats an earlier one; it also gets the
    document of each span. With ``within``, repeats inside a document count.
    """

    window: int
    minimiser: int
    split: Callable[[pa.Array], list[np.ndarray]]
    symbol: type
    repeated: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray]
    within: bool


def spans(symbols: np.ndarray, window: int, size: int, hashing: np.uint64 = FIRST) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Spans of a document: first window, number of windows, minimiser and hash of the content."""
    n, width, found = len(symbols) - window + 1, window - size + 1, []
    for at in range(0, n, BLOCK):
        x = symbols[at:min(at + BLOCK, n) + window - 1].astype(U64) + U64(1)
        up, down = powers(len(x) + 1)
        sums = np.zeros(len(x) + 1, U64)
        np.cumsum(x * up[:len(x)], out=sums[1:])
        low = (sums[size:] - sums[:-size]) * down[:len(x) - size + 1]
        low ^= low >> U64(32)
        low *= hashing
        low >>= PLACE
        low <<= PLACE
        # The position makes the leftmost of equal hashes the smallest.
        low += np.arange(len(low), dtype=U64)
        step = 1
        while step * 2 <= width:
            low = np.minimum(low[:-step], low[step:])
            step *= 2
        if width > step:
            low = np.minimum(low[:step - width], low[width - step:])
        first = np.append(0, np.flatnonzero(low[1:] != low[:-1]) + 1)
        count = np.diff(np.append(first, len(low)))
        content = mix((sums[first + count + window - 1] - sums[first]) * down[first] + count.astype(U64))
        found.append((first + at, count, low[first] >> PLACE, content))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2 + (np.zeros(0, U64),) * 2


def _ids(batch: pa.RecordBatch) -> np.ndarray:
    return batch["id"].to_numpy(zero_copy_only=False)


def _all_spans(texts: DataFrame, method: Method) -> DataFrame:
    """Spans of all documents. ``settled`` ones repeat a span of the same batch, and get a bucket of their own."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        parts = [spans(s, method.window, method.minimiser) for s in method.split(batch["text"])]
        doc = np.repeat(_ids(batch), [len(p[0]) for p in parts])
        start, n, key, content = (np.concatenate(x) for x in zip(*parts))
        order = np.lexsort((start, doc, content)) if method.within else np.lexsort((doc, content))
        c, d, s = content[order], doc[order], start[order]
        new = np.append(True, c[1:] != c[:-1])[:len(c)]
        head = np.flatnonzero(new)[np.cumsum(new) - 1] if len(c) else np.zeros(0, int)
        settled = np.zeros(len(c), bool)
        settled[order] = (d != d[head]) | ((s != s[head]) if method.within else False)
        # Neighbours that are settled travel as one.
        joined = np.append(False, settled[1:] & settled[:-1] & (doc[1:] == doc[:-1]) & (start[1:] == start[:-1] + n[:-1]))[:len(n)]
        first = np.flatnonzero(~joined)
        n = np.add.reduceat(n, first) if len(n) else n
        doc, start, key, content, settled = (x[first] for x in (doc, start, key, content, settled))
        key = np.where(settled, mix(doc.view(U64) * U64(31) + start.astype(U64)) >> PLACE, key)
        return pa.record_batch({"id": doc, "start": start.astype(np.int64), "n": n.astype(np.int32), "bucket": key.view(np.int64), "content": content.view(np.int64), "settled": settled})

    return texts.mapInArrow(each_batch(work), "id long, start long, n int, bucket long, content long, settled boolean")


def _compared(pieces: DataFrame, method: Method) -> DataFrame:
    """Repeated windows among spans whose minimisers agree but whose contents differ."""

    def compare(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows)
        content = [np.frombuffer(b, method.symbol) for b in table["symbols"].to_pylist()]
        first = np.append(0, np.cumsum([len(c) for c in content]))[:-1]
        ids, start, n = (table[c].to_numpy() for c in ("id", "start", "n"))
        again = method.repeated(np.concatenate(content), first, n, ids)
        edges = np.flatnonzero(np.diff(np.concatenate([[0], again.astype(np.int8), [0]])))
        low, high = edges[::2], edges[1::2]
        span = np.searchsorted(first, low, side="right") - 1
        return pa.record_batch({"id": ids[span], "start": start[span] + low - first[span], "n": (high - low).astype(np.int32)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size, last = [], 0, None
        for batch in batches:
            buckets = batch["bucket"].to_numpy()
            cuts = [0, *(np.flatnonzero(buckets[1:] != buckets[:-1]) + 1), batch.num_rows]
            sizes = np.append(0, np.cumsum(pa.compute.binary_length(batch["symbols"]).to_numpy())) // np.dtype(method.symbol).itemsize
            begin = 0
            for a, b in zip(cuts, cuts[1:]):
                if size + sizes[a] - sizes[begin] >= SHARD and buckets[a] != last:
                    yield compare([*waiting, batch.slice(begin, a - begin)])
                    waiting, size, begin = [], 0, a
                last = buckets[a]
            waiting.append(batch.slice(begin))
            size += int(sizes[-1] - sizes[begin])
        if size:
            yield compare(waiting)

    ordered = pieces.repartition("bucket").sortWithinPartitions("bucket", "id", "start")
    return ordered.mapInArrow(run, "id long, start long, n int")


def repeated_windows(texts: DataFrame, method: Method) -> DataFrame:
    """Documents with windows that also start earlier: id and windows, an array of (start, n).

    ``texts`` has id and text, without nulls.
    """
    place = ["id", "start"] if method.within else ["id"]
    copy = F.rank().over(Window.partitionBy("bucket", "content").orderBy(*place)) > 1
    whole = Window.partitionBy("bucket")
    marked = (
        _all_spans(texts, method).repartition("bucket")
        .withColumn("repeat", copy | F.col("settled"))
        .withColumn("differs", F.min("content").over(whole) != F.max("content").over(whole))
        .withColumn("crowded", F.sum("n").over(whole) + F.count("n").over(whole) * method.window > SHARD)
        .where("(repeat or differs) and id is not null")
    )
    by_doc = marked.groupBy("id").agg(F.collect_list(F.struct("start", "n", "bucket", "repeat", "crowded")).alias("spans"))

    def pieces_of(symbols: np.ndarray, span: dict) -> Iterator[tuple[int, int, int, bytes]]:
        """Start, number of windows, bucket and symbols of a span, or of its parts if it is crowded."""
        start, n, bucket = span["start"], span["n"], span["bucket"]
        parts = [(0, n, bucket)]
        if span["crowded"]:
            first, count, key, _ = spans(symbols[start:start + n + method.window - 1], method.window, method.minimiser, SECOND)
            own = mix(key * U64(31) + np.int64(bucket).view(U64)) >> PLACE
            parts = zip(first.tolist(), count.tolist(), own.tolist())
        for at, count, key in parts:
            yield start + at, count, key, symbols[start + at:start + at + count + method.window - 1].astype(method.symbol).tobytes()

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = [(i, *piece) for i, x, found in zip(_ids(batch).tolist(), method.split(batch["text"]), batch["spans"].to_pylist()) for span in found for piece in pieces_of(x, span)]
        i, start, n, bucket, symbols = zip(*rows) if rows else ((),) * 5
        return pa.record_batch({"id": pa.array(i, pa.int64()), "start": pa.array(start, pa.int64()), "n": pa.array(n, pa.int32()), "bucket": pa.array(bucket, pa.int64()), "symbols": pa.array(symbols, pa.binary())})

    open_spans = by_doc.select("id", F.filter("spans", lambda s: ~s["repeat"]).alias("spans")).where(F.size("spans") > 0)
    pieces = texts.join(open_spans, "id").mapInArrow(each_batch(cut), "id long, start long, n int, bucket long, symbols binary")
    found = _compared(pieces.distinct(), method).groupBy("id").agg(F.collect_list(F.struct("start", "n")).alias("more"))
    copies = by_doc.select("id", F.transform(F.filter("spans", lambda s: s["repeat"]), lambda s: F.struct(s["start"], s["n"])).alias("windows"))
    none = F.array().cast("array<struct<start:bigint,n:int>>")
    return copies.join(found, "id", "full").select("id", F.concat(F.coalesce("windows", none), F.coalesce("more", none)).alias("windows"))


def covered(n: int, windows: list[dict] | None, window: int) -> np.ndarray:
    """Which of ``n`` symbols the given windows cover."""
    depth = np.zeros(n + 1, np.int32)
    if windows:
        at = np.array([(w["start"], w["start"] + w["n"] + window - 1) for w in windows]).clip(0, n)
        np.add.at(depth, at[:, 0], 1)
        np.add.at(depth, at[:, 1], -1)
    return np.cumsum(depth)[:n] > 0


def with_ids(docs: DataFrame, *rest: str) -> DataFrame:
    """id and text, with nulls replaced, and other columns as they are."""
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), F.coalesce("text", F.lit("")).alias("text"), *rest)


def own_id(docs: DataFrame) -> Column:
    """The doc_id that an id stands for."""
    return F.nullif(F.col("id"), F.lit(NO_ID)).cast(docs.schema["doc_id"].dataType).alias("doc_id")
