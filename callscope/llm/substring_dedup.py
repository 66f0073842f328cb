"""Passages of 50 words that an earlier document already has, by super-k-mers.

Windows of 50 consecutive words that share a minimiser travel to its bucket as
one packed string of word hashes, where sorting their windows shows which occur
in more than one document (see ``passages``). Words are parted by spaces and
control characters and compared as they are. Null and empty texts have none.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from callscope.llm.passages import Method, covered, own_id, repeated_windows, with_ids
from callscope.llm.text import U64, each_batch, mix, powers, split_words, utf8

WINDOW = 50


def _word_hashes(texts: pa.Array) -> list[np.ndarray]:
    words = split_words(*utf8(texts))
    return [words.hashes[a:b] for a, b in zip(words.offsets, words.offsets[1:])]


def sorted_repeats(window: int, symbols: np.ndarray, first: np.ndarray, n: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Windows that also occur in a document with a smaller id, by sorting all windows of packed strings."""
    up, down = powers(len(symbols) + 1)
    sums = np.append(U64(0), np.cumsum((symbols + U64(1)) * up[:len(symbols)]))
    at = np.repeat(first - np.append(0, np.cumsum(n)[:-1]), n) + np.arange(n.sum())
    doc = np.repeat(ids, n)
    content = mix((sums[at + window] - sums[at]) * down[at])
    order = np.lexsort((doc, content))
    new = np.append(True, content[order][1:] != content[order][:-1])
    head = np.flatnonzero(new)[np.cumsum(new) - 1]
    again = np.zeros(len(symbols), bool)
    again[at[order]] = doc[order] != doc[order][head]
    return again


def _method(window: int) -> Method:
    return Method(window, max(window // 6, 1), _word_hashes, U64, lambda *spans: sorted_repeats(window, *spans), within=False)


def cut_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove the words of windows that also start in a document with a smaller id.

    Returns doc_id, n_words, n_removed and text: the words left, joined by one space.
    """
    texts = with_ids(docs)
    found = repeated_windows(texts, _method(window)).withColumnRenamed("id", "known")

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        codes, offsets = utf8(batch["text"])
        words = split_words(codes, offsets)
        total, gone, kept = [], [], []
        for i, windows in enumerate(batch["windows"].to_pylist()):
            own = codes[offsets[i]:offsets[i + 1]].tobytes().split()
            out = covered(int(words.offsets[i + 1] - words.offsets[i]), windows, window)
            total.append(len(out))
            gone.append(int(out.sum()))
            kept.append(b" ".join(w for w, o in zip(own, out.tolist()) if not o) if gone[-1] else b" ".join(own))
        return pa.record_batch({"id": batch["id"], "n_words": pa.array(total, pa.int64()), "n_removed": pa.array(gone, pa.int64()), "text": pa.array(kept, pa.binary()).cast(pa.string())})

    joined = texts.join(found, texts.id == found.known, "left").select("id", "text", "windows")
    return joined.mapInArrow(each_batch(work), "id long, n_words long, n_removed long, text string").select(own_id(docs), "n_words", "n_removed", "text")
