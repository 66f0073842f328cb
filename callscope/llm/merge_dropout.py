"""SentencePiece encoding with merge-dropout, and decoding without loss.

A BPE vocabulary builds pieces by merging neighbours, best merge first. With
dropout, each candidate merge is skipped with a given chance when its turn on
the agenda comes, so a word is cut in several ways and a model trained on the
pieces sees more of its parts. A hash of seed, document, the word's place in it
and the merge's place in the word decides, not a random generator: a lost task
that runs again writes the same pieces, and another seed gives another
segmentation. Every occurrence of a word is cut on its own; only its merges
without dropout are remembered, and stand if none of them is skipped. Without dropout the pieces
are the vocabulary's standard ones.

Spaces belong to the piece after them, and characters without a piece become
bytes, so decoding always gives back the text. Null texts count as empty, and
an empty text has no pieces.
"""

from __future__ import annotations

import os
import re
from heapq import heapify, heappop, heappush
from itertools import chain
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from callscope.llm.text import each_batch, id_and_text, mix

# Merges never reach over the end of a word: spaces, then anything but spaces.
CHUNK = re.compile(r" *[^ ]+| +")
# Chunks whose merges without dropout a worker process remembers.
REMEMBERED = 300_000
# Longest chunk that is merged together with others, and how many are at a time.
SHORT, TOGETHER = 64, 20_000
# Ranks of two neighbours that do not merge, and of the last piece of a chunk.
APART, LAST = 1 << 30, (1 << 30) + 1


class Vocabulary(NamedTuple):
    """Pieces (spaces as spaces) and what they merge to.

    ids and ranks are those of each piece, byte_ids those of the 256 bytes, and
    content the bytes of all ids in a row, cut at bounds. chars has the id of
    each code point, or one past the last id. Two ids in a row, as one number in
    pairs, merge to the id in merged with the rank in pair_ranks.
    """

    ids: dict[str, int]
    ranks: dict[str, int]
    byte_ids: np.ndarray
    content: np.ndarray
    bounds: np.ndarray
    chars: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray
    pair_ranks: np.ndarray


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a SentencePiece BPE model with byte pieces.

    Without a path, ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR is read.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    ids, scores, byte_ids, content = {}, {}, np.zeros(256, np.int32), []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            byte_ids[int(piece[3:-1], 16)] = i
            content.append(bytes([int(piece[3:-1], 16)]))
        elif model.is_control(i) or model.is_unknown(i):
            content.append(b"")
        else:
            piece = piece.replace("▁", " ")
            ids[piece], scores[piece] = i, model.get_score(i)
            content.append(piece.encode())
    order = sorted(set(scores.values()), reverse=True)
    place = {s: n for n, s in enumerate(order)}
    ranks = {p: place[s] for p, s in scores.items() if len(p) > 1}
    chars = np.full(0x110000, len(content), np.int32)
    for piece, i in ids.items():
        if len(piece) == 1:
            chars[ord(piece)] = i
    halves = ((ids.get(p[:cut]), ids.get(p[cut:]), ids[p], rank) for p, rank in ranks.items() for cut in range(1, len(p)))
    pairs = np.array(sorted((a * (len(content) + 1) + b, i, rank) for a, b, i, rank in halves if a is not None and b is not None), np.int64)
    bounds = np.cumsum([0, *map(len, content)])
    return Vocabulary(ids, ranks, byte_ids, np.frombuffer(b"".join(content), np.uint8), bounds, chars, *pairs.reshape(-1, 3).T.copy())


class Segments(dict):
    """Cuts chunks of text into pieces.

    Holds the number of each known chunk. By number, ``pieces`` has its piece
    ids without dropout, as bytes, and ``marks``, cut at ``bounds``, the merges
    that lead to them.
    """

    def __init__(self, vocabulary: Vocabulary, dropout: float, key: int):
        super().__init__()
        self.vocabulary, self.skip, self.key = vocabulary, int(dropout * 2**32), key
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.pieces, self.marks, self.bounds = [], np.zeros(0, np.uint64), np.zeros(1, np.int64)

    def learn(self, chunks: set[str]) -> None:
        """Work out the merges without dropout of chunks that are not known yet."""
        if len(self) >= REMEMBERED:
            self.forget()
        new, marks, counts = list(chunks.difference(self)), [self.marks], []
        for i in range(0, len(new), TOGETHER):
            part, merges = new[i:i + TOGETHER], [(np.zeros(0, np.int64), np.zeros(0, np.uint64))]
            self.update(zip(part, range(len(self.pieces), len(self.pieces) + len(part))))
            self.pieces += self.merge_together(part, merges=merges)
            owners, found = (np.concatenate(x) for x in zip(*merges))
            marks.append(found[np.argsort(owners, kind="stable")])
            counts.append(np.bincount(owners, minlength=len(part)))
        if new:
            self.marks = np.concatenate(marks)
            self.bounds = np.append(self.bounds, self.bounds[-1] + np.cumsum(np.concatenate(counts)))

    def skipped(self, keys: np.ndarray, marks: np.ndarray) -> np.ndarray:
        """Whether dropout skips merges, given the keys of their chunks."""
        return ((keys ^ marks) * np.uint64(0xC2B2AE35) >> np.uint64(7) & np.uint64(0xFFFFFFFF)) < self.skip

    def cut(self, chunks: list[str], keys: np.ndarray) -> list[bytes]:
        """Piece ids of each chunk, with dropout by its own key."""
        self.learn({c for c in chunks if len(c) <= SHORT})
        number = np.fromiter((self.get(c, -1) for c in chunks), np.int64, len(chunks))
        out = [self.pieces[n] if n >= 0 else b"" for n in number.tolist()]
        for i in np.flatnonzero(number < 0).tolist():
            out[i] = self.piece_ids(self.merge(chunks[i], int(keys[i])))
        if self.skip:
            begins = self.bounds[number]
            sizes = np.where(number < 0, 0, self.bounds[np.minimum(number + 1, len(self.bounds) - 1)] - begins)
            owners = np.repeat(np.arange(len(chunks)), sizes)
            marks = self.marks[np.arange(len(owners)) + np.repeat(begins - (np.cumsum(sizes) - sizes), sizes)]
            again = np.unique(owners[self.skipped(keys[owners], marks)])
            for at in range(0, len(again), TOGETHER):
                part = again[at:at + TOGETHER]
                for i, pieces in zip(part.tolist(), self.merge_together([chunks[i] for i in part.tolist()], keys[part])):
                    out[i] = pieces
        return out

    def piece_ids(self, pieces: list[str]) -> bytes:
        """Ids of pieces; a character without one becomes its bytes."""
        out = []
        for piece in pieces:
            known = self.vocabulary.ids.get(piece)
            out += self.vocabulary.byte_ids[list(piece.encode())].tolist() if known is None else [known]
        return np.array(out, np.int32).tobytes()

    def find_merges(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranks and ids of what neighbouring pieces merge to."""
        v = self.vocabulary
        wanted = left.astype(np.int64) * len(v.bounds) + right
        at = np.minimum(np.searchsorted(v.pairs, wanted), len(v.pairs) - 1)
        return np.where(v.pairs[at] == wanted, v.pair_ranks[at], APART), v.merged[at]

    def merge_together(self, chunks: list[str], keys: np.ndarray | None = None, merges: list | None = None) -> list[bytes]:
        """What ``merge`` finds, as piece ids, for many chunks at once.

        Every turn takes the best candidate of each chunk from its agenda. If
        ``merges`` is given, none is skipped, and each turn's are added to it:
        the places of their chunks and their marks.
        """
        v = self.vocabulary
        codes = np.frombuffer("".join(chunks).encode("utf-32-le"), np.uint32)
        sizes = np.fromiter(map(len, chunks), np.int64, len(chunks))
        keys = np.zeros(len(chunks), np.uint64) if keys is None else keys
        owners = np.arange(len(chunks))
        firsts = np.cumsum(sizes) - sizes
        # pieces: the id of the piece that starts at each character, -1 if none does.
        pieces = v.chars[codes]
        # Pieces of unfinished chunks: where they start and end, and their merges with the next piece.
        starts, counts, origins = np.arange(len(codes)), sizes, firsts
        ends = starts + 1
        ranks, merged = self.find_merges(pieces, np.append(pieces[1:], 0))
        ranks[firsts + sizes - 1] = LAST
        while len(starts):
            best = np.minimum.reduceat((ranks << 32) + np.arange(len(ranks)), np.cumsum(counts) - counts)
            open_ = best >> 32 < APART
            keep = np.repeat(open_, counts)
            at = best[open_] & 0xFFFFFFFF
            keys, owners, origins, counts = keys[open_], owners[open_], origins[open_], counts[open_]
            mark = (starts[at] - origins).astype(np.uint64) * np.uint64(0x9E3779B1) + (ends[at + 1] - origins).astype(np.uint64) * np.uint64(0x85EBCA6B)
            if merges is None:
                taken = ~self.skipped(keys, mark)
            else:
                taken = np.ones(len(at), bool)
                merges.append((owners, mark))
            ranks[at[~taken]] = APART
            at = at[taken]
            pieces[starts[at]], pieces[starts[at + 1]] = merged[at], -1
            ends[at], ranks[at] = ends[at + 1], ranks[at + 1]
            keep[at + 1] = False
            counts = counts - taken
            at = np.cumsum(keep)[at] - 1
            starts, ends, ranks, merged = starts[keep], ends[keep], ranks[keep], merged[keep]
            # The new piece may merge with the one after it, and the one before with it.
            renew = np.concatenate([at, at - 1])
            renew = renew[ranks[renew] != LAST]
            ranks[renew], merged[renew] = self.find_merges(pieces[starts[renew]], pieces[starts[renew + 1]])
        unknown = pieces == len(v.bounds) - 1
        widths = np.where(unknown, 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF), pieces >= 0)
        out = np.repeat(pieces, widths)
        out[np.repeat(unknown, widths)] = v.byte_ids[np.frombuffer(codes[unknown].tobytes().decode("utf-32-le").encode(), np.uint8)]
        cuts = np.append(0, np.cumsum(np.add.reduceat(widths, firsts)) * 4).tolist()
        data = out.tobytes()
        return [data[a:b] for a, b in zip(cuts, cuts[1:])]

    def merge(self, chunk: str, key: int = 0) -> list[str]:
        """Merge characters to pieces, best rank first and leftmost of equals."""
        ranks, skip, n = self.vocabulary.ranks, self.skip, len(chunk)
        # ends[i]: where the piece that starts at i ends; 0 if none starts there. before[i]: start of the piece that ends at i.
        ends, before = list(range(1, n + 1)), list(range(-1, n))
        agenda = [(ranks[p], i, i + 1, i + 2) for i in range(n - 1) if (p := chunk[i:i + 2]) in ranks]
        heapify(agenda)
        while agenda:
            _, start, middle, end = heappop(agenda)
            if ends[start] != middle or ends[middle] != end:
                continue
            if skip and ((key ^ (start * 0x9E3779B1 + end * 0x85EBCA6B)) * 0xC2B2AE35 >> 7 & 0xFFFFFFFF) < skip:
                continue
            ends[start], ends[middle], before[end] = end, 0, start
            if end < n and (p := chunk[start:ends[end]]) in ranks:
                heappush(agenda, (ranks[p], start, end, ends[end]))
            if start and (p := chunk[before[start]:end]) in ranks:
                heappush(agenda, (ranks[p], before[start], start, end))
        return [chunk[i:e] for i, e in enumerate(ends) if e]


# What a worker process remembers from one task to the next; only the last encoding's.
_worker: dict[tuple, Segments] = {}


def _remembered(vocabulary: Vocabulary, dropout: float, seed: int) -> Segments:
    """The known chunks, kept for later tasks of the same job."""
    key = id(vocabulary), dropout, seed
    if key not in _worker:
        _worker.clear()
        _worker[key] = Segments(vocabulary, dropout, crc32(b"%d" % seed))
    return _worker[key]


def encode_text(text: str, segments: Segments, name: str = "") -> bytes:
    """Piece ids of a text as 32-bit integers; a space goes before its first word."""
    return encode_texts([text], segments, [name])[0]


def encode_texts(texts: list[str], segments: Segments, names: list[str]) -> list[bytes]:
    """Piece ids of each text, with dropout by its name and the place of each chunk."""
    chunks = [CHUNK.findall(" " + text) if text else [] for text in texts]
    sizes = np.array([len(c) for c in chunks], np.int64)
    bounds = np.append(0, np.cumsum(sizes))
    own = np.array([crc32(name.encode(), segments.key) for name in names], np.uint64) << np.uint64(32)
    places = np.arange(bounds[-1]) - np.repeat(bounds[:-1], sizes)
    keys = mix(np.repeat(own, sizes) + places.astype(np.uint64)) & np.uint64(0xFFFFFFFF)
    pieces = segments.cut(list(chain.from_iterable(chunks)), keys)
    return [b"".join(pieces[a:b]) for a, b in zip(bounds.tolist(), bounds[1:].tolist())]


def decode_ids(ids: np.ndarray, vocabulary: Vocabulary) -> str:
    """The text that the pieces stand for."""
    begins = vocabulary.bounds[ids]
    sizes = vocabulary.bounds[ids + 1] - begins
    shifts = begins - (np.cumsum(sizes) - sizes)
    places = np.arange(sizes.sum()) + np.repeat(shifts, sizes)
    return vocabulary.content[places].tobytes()[1:].decode()


def encode(docs: DataFrame, vocabulary: Vocabulary, dropout: float = 0.1, seed: int = 0) -> DataFrame:
    """doc_id, pieces (ids) and lossless (whether decoding them gave the text back)."""
    held = docs.sparkSession.sparkContext.broadcast(vocabulary)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches):
        known = _remembered(held.value, dropout, seed)

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = batch["text"].to_pylist()
            parts = encode_texts(texts, known, [str(doc_id) for doc_id in batch["doc_id"]])
            same = [decode_ids(np.frombuffer(p, np.int32), held.value) == t for p, t in zip(parts, texts)]
            offsets = np.append(0, np.cumsum([len(p) // 4 for p in parts])).astype(np.int32)
            pieces = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(parts), np.int32)))
            return pa.record_batch({"doc_id": batch["doc_id"], "pieces": pieces, "lossless": pa.array(same, pa.bool_())})

        for batch in batches:
            for start in range(0, batch.num_rows, 250):
                yield work(batch.slice(start, 250))

    return id_and_text(docs).mapInArrow(run, f"doc_id {kind}, pieces array<int>, lossless boolean")


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """doc_id and the text of its pieces."""
    held = encoded.sparkSession.sparkContext.broadcast(vocabulary)
    kind = encoded.schema["doc_id"].dataType.simpleString()

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [decode_ids(np.array(p.as_py() or [], np.int32), held.value) for p in batch["pieces"]]
        return pa.record_batch({"doc_id": batch["doc_id"], "text": pa.array(texts, pa.string())})

    return encoded.select("doc_id", "pieces").mapInArrow(each_batch(work), f"doc_id {kind}, text string")
