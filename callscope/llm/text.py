"""Whole texts as NumPy arrays: bytes, words and their hashes, for use inside tasks.

All functions work on one Arrow batch of documents at a time and visit every
byte of it. A missing text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

U64 = np.uint64
# Bytes or symbols hashed at a time, so that temporary arrays stay in the CPU's caches.
BLOCK = 1 << 17
BASE = U64(0x9E3779B97F4A7C15)
BASE_INVERSE = U64(pow(int(BASE), -1, 1 << 64))

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
# Words are separated by space and the control characters tab to carriage return.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# All of ASCII but letters and digits.
IS_MARK = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])


class Words(NamedTuple):
    """The words of a batch: byte ranges, 64-bit hashes, and the first word of each document."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


def utf8(column: pa.Array | pa.ChunkedArray, tail: bytes = b"") -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and where each text begins and ends.

    ``tail`` is appended to every text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if tail:
        column = pa.compute.binary_join_element_wise(column, pa.scalar(tail, pa.large_binary()), pa.scalar(b"", pa.large_binary()))
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(bounds):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    codes = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return codes[bounds[0]:bounds[-1]], bounds - bounds[0]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes evenly."""
    h = h ^ (h >> U64(32))
    h *= U64(0xD6E8FEB86659FD93)
    h ^= h >> U64(29)
    h *= U64(0xD6E8FEB86659FD93)
    h ^= h >> U64(32)
    return h


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, U64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the hash base and of its inverse."""
    size = max(BLOCK * 2, 1 << (n - 1).bit_length()) if n else BLOCK * 2
    return _powers(int(BASE), size), _powers(int(BASE_INVERSE), size)


def range_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the ranges ``codes[start:end]``; equal contents have equal hashes.

    Starts and ends must both ascend. Prefix sums of symbol times power make
    each range's hash a difference of two sums, shifted to position 0.
    """
    out = np.empty(len(starts), U64)
    i = 0
    while i < len(starts):
        a = int(starts[i])
        j = max(int(np.searchsorted(ends, a + BLOCK, side="right")), i + 1)
        b = int(ends[j - 1])
        up, down = powers(b - a + 1)
        sums = np.zeros(b - a + 1, U64)
        np.cumsum((codes[a:b].astype(U64) + U64(1)) * up[:b - a], out=sums[1:])
        s, e = starts[i:j] - a, ends[i:j] - a
        out[i:j] = (sums[e] - sums[s]) * down[s] + (e - s).astype(U64)
        i = j
    return mix(out)


def split_words(codes: np.ndarray, offsets: np.ndarray, lower: bool = False, between: np.ndarray = IS_SPACE) -> Words:
    """All words of all texts, in order; with ``lower``, A-Z are hashed as a-z.

    ``between`` marks the bytes that separate words.
    """
    inside = np.zeros(len(codes) + 2, bool)
    inside[1:-1] = ~between[codes]
    begins = inside[1:] & ~inside[:-1]
    stops = inside[:-1] & ~inside[1:]
    # A text's end also ends its last word, even where the next text goes on without a space.
    cuts = offsets[1:-1]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    begins[cuts] = stops[cuts] = True
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    hashes = range_hashes(LOWER[codes] if lower else codes, starts, ends)
    return Words(starts, ends, hashes, np.searchsorted(starts, offsets))


def shingles(words: Words, doc: int, size: int) -> np.ndarray:
    """Hashes of one document's runs of ``size`` words, repeats included.

    A document with fewer words has one run of all of them; without words, none.
    """
    h = words.hashes[words.offsets[doc]:words.offsets[doc + 1]]
    size = min(size, len(h))
    if not size:
        return h
    n = len(h) - size + 1
    out = h[:n].copy()
    for k in range(1, size):
        out = out * BASE + h[k:k + n]
    return mix(out + U64(size))


def each_batch(work: Callable[[pa.RecordBatch], pa.RecordBatch | None]):
    """A function for ``mapInArrow`` that applies ``work`` to every batch that has rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and (out := work(batch)) is not None:
                yield out

    return run


def id_and_text(docs: DataFrame) -> DataFrame:
    """Only the columns that the operators read; a missing text is an empty one."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
