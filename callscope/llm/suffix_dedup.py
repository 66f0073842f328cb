"""Repeated strings of 100 bytes, by suffix arrays.

``passages`` brings together the spans of text that may hold equal strings. A
shard of such spans becomes one string, whose suffix array is built by induced
sorting: suffixes are classed as smaller or larger than the next one, the
substrings between leftmost smaller ones are sorted and named, pairs of names
recursively where they repeat, and the order of all others follows from theirs
in two linear passes.
The common prefix of each suffix with its neighbour, computed in text order,
then shows which strings of 100 bytes repeat.

Texts are UTF-8 bytes; null ones are empty. Matches never cross documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callscope.llm.passages import Method, covered, own_id, repeated_windows, with_ids
from callscope.llm.text import U64, each_batch, utf8

WINDOW = 100
MINIMISER = 24


def _smaller(s: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next; the last one is."""
    change = np.append(np.flatnonzero(s[1:] != s[:-1]), len(s) - 1)
    following = change[np.searchsorted(change, np.arange(len(s)))]
    return (following == len(s) - 1) | (s[following] < s[np.minimum(following + 1, len(s) - 1)])


def _places(symbols: np.ndarray, free: np.ndarray, step: int) -> np.ndarray:
    """The next free places of each symbol's bucket, in turn; ``free`` moves on by ``step`` for each."""
    by_symbol = np.argsort(symbols, kind="stable")
    counts = np.bincount(symbols, minlength=len(free))
    turn = np.empty(len(symbols), np.int64)
    turn[by_symbol] = np.arange(len(symbols)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = free[symbols] + step * turn
    free += step * counts
    return at


def _induce(s: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """Order all suffixes from the given order of the leftmost smaller ones.

    Two passes over the buckets of first symbols, upwards for the larger
    suffixes and downwards for the smaller ones. Each suffix that is in place
    puts the one before it in place, a whole bucket at a time.
    """
    sizes = np.bincount(s, minlength=256)
    ends = np.cumsum(sizes)
    order, used = np.zeros(len(s), np.int64), np.flatnonzero(sizes).tolist()

    def put(known: np.ndarray, kind: bool, free: np.ndarray, step: int) -> None:
        before = known[known > 0] - 1
        before = before[smaller[before] == kind]
        if len(before):
            order[_places(s[before], free, step)] = before

    parts = np.split(leftmost[np.argsort(s[leftmost], kind="stable")], np.cumsum(np.bincount(s[leftmost], minlength=256))[:-1])
    free = ends - sizes
    for c in used:
        seen = ends[c] - sizes[c]
        while seen < free[c]:
            seen, known = free[c], order[seen:free[c]]
            put(known, False, free, 1)
        put(parts[c], False, free, 1)
    larger_end, free = free.copy(), ends - 1
    order[0] = len(s) - 1
    free[0] = -1
    for c in reversed(used):
        seen = ends[c] - 1
        while seen > free[c]:
            seen, known = free[c], order[free[c] + 1:seen + 1][::-1]
            put(known, True, free, -1)
        put(order[ends[c] - sizes[c]:larger_end[c]][::-1], True, free, -1)
    return order


class Prefixes:
    """Compares suffixes of a string of bytes, eight at a time."""

    def __init__(self, s: np.ndarray, most: int):
        padded = np.append(s, np.zeros(most + 16, np.uint8)).astype(U64)
        self.eight = padded[:-7].copy()
        for k in range(1, 8):
            self.eight = self.eight << U64(8) | padded[k:len(padded) - 7 + k]

    def common(self, a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
        """Length of the common prefix of each pair of suffixes, up to ``most``."""
        out, left = np.full(len(a), most), np.arange(len(a))
        for k in range(0, most, 8):
            differ = self.eight[a[left] + k] ^ self.eight[b[left] + k]
            ended = differ != 0
            out[left[ended]] = k + sum((differ[ended] < U64(1 << bits)).astype(np.int64) for bits in range(8, 64, 8))
            left = left[~ended]
            if not len(left):
                break
        return np.minimum(out, most)


def suffix_array(s: np.ndarray) -> np.ndarray:
    """Starts of the suffixes of ``s``, bytes of which only the last is 0, in order."""
    if len(s) < 2:
        return np.zeros(len(s), np.int64)
    smaller = _smaller(s)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    order = _induce(s, smaller, leftmost)
    number = np.full(len(s), -1)
    number[leftmost] = np.arange(len(leftmost))
    order = order[number[order] >= 0]
    # Name the substrings from one leftmost smaller suffix to the next by their order.
    length = np.append(np.diff(leftmost), 0) + 1
    mine = length[number[order]]
    longest = int(length.max())
    same = (mine[1:] == mine[:-1]) & (Prefixes(s, longest).common(order[1:], order[:-1], longest) >= mine[1:])
    names = np.empty(len(leftmost), np.int64)
    names[number[order]] = np.cumsum(np.append(True, ~same))
    # Where names repeat, pairs of them get names, then pairs of those, until all differ.
    reach = 1
    while names.max() < len(names):
        pairs = names * (len(names) + 1) + np.append(names[reach:], np.zeros(min(reach, len(names)), np.int64))
        names = np.unique(pairs, return_inverse=True)[1] + 1
        reach *= 2
    return _induce(s, smaller, leftmost[np.argsort(names)])


def common_prefixes(s: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """For each suffix, in text order, how many bytes it shares with the one before it in ``order``, up to ``most``."""
    out = np.zeros(len(s), np.int64)
    out[order[1:]] = Prefixes(s, most).common(order[1:], order[:-1], most)
    return out


def suffix_repeats(window: int, symbols: np.ndarray, first: np.ndarray, n: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Windows that also start earlier, from the suffix array of all spans."""
    own = np.repeat(first, n) + np.arange(n.sum()) - np.repeat(np.append(0, np.cumsum(n)[:-1]), n)
    # UTF-8 has no byte above 244: 255 parts the spans, and 0 ends the string.
    s = np.zeros(len(symbols) + len(first) + 1, np.uint8)
    shift = np.arange(len(first))
    length = np.diff(np.append(first, len(symbols)))
    at = np.arange(len(symbols)) + np.repeat(shift, length)
    s[at] = symbols + 1
    s[first + length + shift] = 255
    order = suffix_array(s)
    common = common_prefixes(s, order, window)
    starts = np.full(len(s), -1)
    starts[at[own]] = own
    # Neighbours with long enough common prefixes form a group; its first window in the text stays.
    group = np.cumsum(common[order] < window)
    start = starts[order]
    group, start = group[start >= 0], start[start >= 0]
    new = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    again = np.zeros(len(symbols), bool)
    again[start] = True
    again[np.minimum.reduceat(start, new)] = False
    return again


def _bytes(texts: pa.Array) -> list[np.ndarray]:
    codes, offsets = utf8(texts)
    return [codes[a:b] for a, b in zip(offsets, offsets[1:])]


def cut_repeats(docs: DataFrame, window: int = WINDOW, minimiser: int = MINIMISER) -> DataFrame:
    """Remove every byte of a string of ``window`` bytes that also starts earlier.

    Earlier is in a document with a smaller id, or before in the same one.
    Returns the columns of ``docs`` with the bytes left as ``text`` (binary),
    and n_bytes, n_removed and n_spans (removed runs), which replace columns
    of these names.
    """
    method = Method(window, minimiser, _bytes, np.uint8, lambda *spans: suffix_repeats(window, *spans), within=True)
    rest = [c for c in docs.columns if c not in ("doc_id", "text", "n_bytes", "n_removed", "n_spans")]
    # In one column, so that no name can clash with those used here.
    texts = with_ids(docs, (F.struct(*[F.col(f"`{c}`") for c in rest]) if rest else F.lit(0)).alias("rest"))
    found = repeated_windows(texts.select("id", "text"), method).withColumnRenamed("id", "known")

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        total, gone, runs, kept = [], [], [], []
        for text, windows in zip(_bytes(batch["text"]), batch["windows"].to_pylist()):
            out = covered(len(text), windows, window)
            total.append(len(text))
            gone.append(int(out.sum()))
            runs.append(int((out[1:] & ~out[:-1]).sum() + out[:1].sum()))
            kept.append(text[~out].tobytes())
        new = {"text": pa.array(kept, pa.binary()), "n_bytes": pa.array(total, pa.int64()), "n_removed": pa.array(gone, pa.int64()), "n_spans": pa.array(runs, pa.int64())}
        return pa.record_batch({"id": batch["id"], "rest": batch["rest"]} | new)

    joined = texts.join(found, texts.id == found.known, "left").select("id", "rest", "text", "windows")
    kept = T.StructType([texts.schema["id"], texts.schema["rest"]]).add("text", "binary").add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long")
    return joined.mapInArrow(each_batch(work), kept).select(own_id(docs), *[F.col("rest")[c].alias(c) for c in rest], "text", "n_bytes", "n_removed", "n_spans")


def drop_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents without repeated strings; those left without text go.

    Bytes of characters that a removed string cut in two are dropped as well.
    """
    rest = [c for c in docs.columns if c not in ("doc_id", "text")]
    packed = docs.select("doc_id", "text", F.struct(F.lit(0).alias("doc_id"), *[F.col(f"`{c}`") for c in rest]).alias("own"))
    whole = F.col("text").cast("string")
    text = F.when(F.col("n_removed") == 0, whole).otherwise(F.replace(F.make_valid_utf8(whole), F.lit("\ufffd"), F.lit("")))
    kept = cut_repeats(packed, window).withColumn("text", text).where("trim(text) != ''")
    return kept.select([c if c in ("doc_id", "text") else F.col("own")[c].alias(c) for c in docs.columns])
