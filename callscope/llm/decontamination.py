"""Test items that leaked into documents, word for word, edited or paraphrased.

1. Seeds are runs of three words of a test item that chance hardly ever brings
   together: the product of the words' frequencies over all documents is at
   most ``RARE``. Of everyday words, the rarest run in each of ``SPREAD``
   stretches of the item is kept as well, so that an edit leaves others.
2. Every place where a document has a seed suggests a passage around it.
3. Smith-Waterman alignment compares the passage with the whole item, word by
   word, with gaps. The similarity is the best local score over that of a
   perfect copy.

Test items are taken in blocks of bounded size, each sent to all tasks, so any
number of items can be checked. Words are lower-case letters and digits. Empty
and null texts, of items or documents, match nothing. Repeated rows are found
each on their own, and other columns are ignored.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.llm.text import BASE, IS_MARK, U64, Words, each_batch, id_and_text, mix, split_words, utf8

SEED = 3
RARE = 1e-8
MATCH, MISMATCH, GAP = 2, -1, -1
SPREAD = 8
# Test items sent to the tasks at a time, on average, and their bytes.
ITEMS, ITEM_BYTES = 20_000, 50_000_000


def _words(texts: pa.Array) -> Words:
    return split_words(*utf8(texts), lower=True, between=IS_MARK)


def _runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each word on."""
    n = max(len(hashes) - size + 1, 0)
    out = hashes[:n].copy()
    for k in range(1, size):
        out = out * BASE + hashes[k:k + n]
    return mix(out + U64(size))


def word_shares(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """How often each word (ascending hashes) occurs among all words of all documents."""
    held = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches):
        total, seen = 0, np.zeros(len(held.value), np.int64)
        for batch in batches:
            hashes = _words(batch["text"]).hashes
            place = np.minimum(np.searchsorted(held.value, hashes), len(held.value) - 1)
            seen += np.bincount(place[held.value[place] == hashes], minlength=len(seen))
            total += len(hashes)
        used = np.flatnonzero(seen)
        yield pa.record_batch({"place": np.append(used, -1), "n": np.append(seen[used], total)})

    counts = id_and_text(docs).mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    n = np.zeros(len(vocabulary) + 1)
    n[counts["place"].to_numpy()] = counts["n"].to_numpy()
    return n[:-1] / max(n[-1], 1)


class Seeds:
    """Rare word runs of a block of items: ascending hashes with item and position, by run length."""

    def __init__(self, items: Words, vocabulary: np.ndarray, shares: np.ndarray):
        self.words = [items.hashes[a:b] for a, b in zip(items.offsets, items.offsets[1:])]
        found: dict[int, list] = {}
        for i, words in enumerate(self.words):
            size = min(SEED, len(words))
            if not size:
                continue
            own = np.log10(np.maximum(shares[np.searchsorted(vocabulary, words)], 1e-12))
            chance = np.convolve(own, np.ones(size), "valid")
            rarest = [part[0] + chance[part].argmin() for part in np.array_split(np.arange(len(chance)), SPREAD) if len(part)]
            at = np.union1d(np.flatnonzero(chance <= np.log10(RARE)), rarest)
            found.setdefault(size, []).append((_runs(words, size)[at], np.full(len(at), i), at))
        self.by_size = {}
        for size, parts in found.items():
            keys, item, at = (np.concatenate(x) for x in zip(*parts))
            order = np.argsort(keys, kind="stable")
            self.by_size[size] = keys[order], item[order], at[order]

    def places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Items and the words where each would start, for every seed met."""
        items, starts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for size, (keys, item, at) in self.by_size.items():
            runs = _runs(hashes, size)
            near = np.flatnonzero(keys[np.minimum(np.searchsorted(keys, runs), len(keys) - 1)] == runs)
            low, high = np.searchsorted(keys, runs[near]), np.searchsorted(keys, runs[near], side="right")
            n = high - low
            pick = np.repeat(low - np.append(0, np.cumsum(n)[:-1]), n) + np.arange(n.sum())
            items.append(item[pick])
            starts.append(np.repeat(near, n) - at[pick])
        return np.concatenate(items), np.concatenate(starts)


def align(passages: np.ndarray, item: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment score of an item with each passage (a row), and the word after its end."""
    slide = np.arange(passages.shape[1] + 1, dtype=np.int32) * -GAP
    row = np.zeros((len(passages), passages.shape[1] + 1), np.int32)
    best, end = np.zeros(len(passages), np.int32), np.zeros(len(passages), np.int64)
    for word in item:
        score = np.maximum(row + GAP, 0)
        np.maximum(score[:, 1:], row[:, :-1] + np.where(passages == word, MATCH, MISMATCH), out=score[:, 1:])
        # Gaps in the item: the best cell to the left, less the gap's length.
        row = (np.maximum.accumulate(score + slide, axis=1) - slide).astype(np.int32)
        at = row.argmax(axis=1)
        top = row[np.arange(len(row)), at]
        end = np.where(top > best, at, end)
        best = np.maximum(best, top)
    return best, end


def _leaks(words: Words, seeds: Seeds, doc: int, threshold: float) -> list[tuple[int, float, int, int]]:
    """Items found in one document: (item, similarity, first word, word after the last)."""
    own = words.hashes[words.offsets[doc]:words.offsets[doc + 1]]
    items, starts = seeds.places(own)
    out = []
    for item in np.unique(items):
        target = seeds.words[item]
        n = len(target)
        # Seeds of one copy suggest starts close to each other; each passage has room for edits on both sides.
        starts_here = np.unique(starts[items == item] // max(n // 2, 1)) * max(n // 2, 1)
        at = (starts_here - n // 2)[:, None] + np.arange(2 * n + n // 2 + 1)
        inside = (at >= 0) & (at < len(own))
        best, where = 0, None
        for s in range(0, len(at), 256):
            passages = np.where(inside[s:s + 256], own[np.clip(at[s:s + 256], 0, len(own) - 1)], U64(0))
            score, end = align(passages, target)
            if score.max() > best:
                k = int(score.argmax())
                best, where = int(score[k]), (passages[k, :end[k]], int(at[s + k, 0] + end[k]))
        if best >= threshold * MATCH * n:
            _, length = align(where[0][None, ::-1], target[::-1])
            out.append((int(item), best / (MATCH * n), max(where[1] - int(length[0]), 0), where[1]))
    return out


def find_leaks(docs: DataFrame, items: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Pairs of a document and a test item that it holds.

    ``items`` has item_id and text. Returns doc_id, item_id, similarity (from
    ``threshold`` to 1) and passage, the text of the best aligned words.
    """
    count, size = items.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    blocks = max(-(-count // ITEMS), -(-size // ITEM_BYTES), 1)
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    return reduce(DataFrame.unionAll, [_find_block(docs, items.where(part == b), threshold) for b in range(blocks)])


def _find_block(docs: DataFrame, items: DataFrame, threshold: float) -> DataFrame:
    kinds = docs.schema["doc_id"].dataType.simpleString(), items.schema["item_id"].dataType.simpleString()
    table = items.select("item_id", "text").toArrow()
    words = _words(table["text"])
    vocabulary = np.unique(words.hashes)
    shares = word_shares(docs, vocabulary) if len(vocabulary) else np.zeros(0)
    held = docs.sparkSession.sparkContext.broadcast((Seeds(words, vocabulary, shares), table["item_id"].combine_chunks()))

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        seeds, item_ids = held.value
        found = _words(batch["text"])
        codes, _ = utf8(batch["text"])
        # Documents with a seed; runs over the end of a document are looked at again within it.
        hit = np.zeros(len(found.hashes) + 1, bool)
        for size, (keys, _, _) in seeds.by_size.items():
            runs = _runs(found.hashes, size)
            hit[:len(runs)] |= keys[np.minimum(np.searchsorted(keys, runs), len(keys) - 1)] == runs
        rows = []
        for doc in np.unique(np.searchsorted(found.offsets, np.flatnonzero(hit), side="right") - 1):
            base = found.offsets[doc]
            for item, similarity, first, end in _leaks(found, seeds, doc, threshold):
                passage = codes[found.starts[base + first]:found.ends[base + end - 1]].tobytes().decode()
                rows.append((doc, item, similarity, passage))
        doc, item, similarity, passage = zip(*rows) if rows else ((), (), (), ())
        return pa.record_batch({
            "doc_id": batch["doc_id"].take(pa.array(doc, pa.int64())), "item_id": item_ids.take(pa.array(item, pa.int64())),
            "similarity": pa.array(similarity, pa.float64()), "passage": pa.array(passage, pa.string()),
        })

    return id_and_text(docs).mapInArrow(each_batch(work), f"doc_id {kinds[0]}, item_id {kinds[1]}, similarity double, passage string")


def drop_leaks(docs: DataFrame, items: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents that hold no test item, with all their columns."""
    return docs.join(find_leaks(docs, items, threshold).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
