"""MinHash fingerprints of documents.

A fingerprint holds, for each of ``HASHES`` universal hash functions, the low
16 bits of the smallest hash over the document's five-word shingles. The share
of equal positions estimates the Jaccard similarity of two documents, so equal
texts have equal fingerprints and edited ones similar fingerprints. A text
without words has the fingerprint of an empty set, which is like itself only.
Null texts count as empty; other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.llm import near_dedup
from callscope.llm.text import U64, each_batch, id_and_text, shingles, split_words, utf8
from callscope.session import ensure_checkpoint_dir

HASHES = 112
BAND = 4
WORDS = 5

_RNG = np.random.default_rng(11)
FACTORS = _RNG.integers(0, 1 << 63, HASHES, dtype=U64) * U64(2) + U64(1)
SHIFTS = _RNG.integers(0, 1 << 63, HASHES, dtype=U64)


def signature(values: np.ndarray) -> np.ndarray:
    """MinHash signature of a set of shingle hashes."""
    return (near_dedup.minima(values, FACTORS, SHIFTS) >> U64(20)).astype(">u2")


def signatures(texts: pa.Array, words: int = WORDS) -> np.ndarray:
    """One signature per text, as rows."""
    found = split_words(*utf8(texts), lower=True)
    return np.array([signature(shingles(found, i, words)) for i in range(len(texts))], ">u2").reshape(-1, HASHES)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal positions of two lists of signatures."""
    return (a == b).mean(axis=1)


def _hex(rows: np.ndarray) -> pa.Array:
    return pa.array([r.tobytes().hex() for r in rows], pa.string())


def fingerprints(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """doc_id and the fingerprint of its whole text, in hexadecimal."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch({"doc_id": batch["doc_id"].cast(pa.int64()), "fingerprint": _hex(signatures(batch["text"], words))})

    return id_and_text(docs).mapInArrow(each_batch(work), "doc_id long, fingerprint string")


def similar_documents(docs: DataFrame, words: int = WORDS, percent: int = 80) -> DataFrame:
    """Groups of documents that share a band of their signatures and whose
    Jaccard similarity, verified on the full sets, reaches ``percent`` / 100.

    Columns as in ``near_dedup.near_components``.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    bands = F.array(*[F.xxhash64(F.lit(i), F.substring("registers", 2 * i + 1, 2 * BAND)) for i in range(0, HASHES, BAND)])
    sketch = near_dedup.sketches(docs, words, signature).checkpoint()
    return near_dedup.linked_groups(docs, sketch, bands, words, percent, lambda pairs: pairs.select("pivot", "doc_id"))


HALVED = "doc_id long, n_chars long, edited_sha256 string, own binary, edited binary, near_edited double, near_next double"


def _half_replaced(ids: list[int], texts: list[str], following: list[str]) -> pa.RecordBatch:
    edited = [t[:len(t) - len(t) // 2] + n[:len(t) // 2] for t, n in zip(texts, following)]
    own, new, other = (signatures(pa.array(x, pa.large_string())) for x in (texts, edited, following))
    return pa.record_batch({
        "doc_id": pa.array(ids, pa.int64()),
        "n_chars": pa.array([len(t) for t in texts], pa.int64()),
        "edited_sha256": pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
        "own": pa.array([x.tobytes() for x in own], pa.binary()),
        "edited": pa.array([x.tobytes() for x in new], pa.binary()),
        "near_edited": likeness(own, new),
        "near_next": likeness(own, other),
    })


def half_replaced(docs: DataFrame) -> DataFrame:
    """How fingerprints react when half a text changes.

    The last half of each text (rounded down, in code points) is replaced by
    the beginning of the next document, in descending order of doc_id; the last
    document takes the first one's. Returns both fingerprints, the edited
    text's SHA-256, and how like the document's own fingerprint is to that of
    its edited text and of the next document. Equal ids follow each other in
    order of their texts.

    The documents are dealt to tasks by id, so that Spark samples ids and no
    texts to place them, and sorted within these. Only the two texts where one
    task's documents end and the next task's begin are joined afterwards.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, part, first = [], [], TaskContext.get().partitionId(), None
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                piece = batch.slice(start, 1000)
                ids += piece["doc_id"].to_pylist()
                texts += piece["text"].to_pylist()
                first = texts[0] if first is None else first
                if len(texts) > 1:
                    yield _edge(_half_replaced(ids[:-1], texts[:-1], texts[1:]))
                ids, texts = ids[-1:], texts[-1:]
        if ids:
            nulls = {f.name: pa.nulls(1, f.type) for f in _half_replaced([], [], []).schema} | {"doc_id": pa.array(ids, pa.int64())}
            yield pa.record_batch(nulls | {"part": pa.array([part], pa.int32()), "first": pa.array([first]), "last": pa.array(texts)})

    ordered = id_and_text(docs).repartitionByRange(parts, F.desc("doc_id")).sortWithinPartitions(F.desc("doc_id"), F.desc("text"))
    found = ordered.mapInArrow(walk, f"{HALVED}, part int, first string, last string").checkpoint()
    # One row for each task.
    edges = found.where("part is not null").select("part", "doc_id", "first", "last").toArrow().sort_by("part").to_pydict()
    done = found.where("part is null").drop("part", "first", "last")
    if edges["doc_id"]:
        joined = _half_replaced(edges["doc_id"], edges["last"], edges["first"][1:] + edges["first"][:1])
        done = done.union(spark.createDataFrame(pa.Table.from_batches([joined]), HALVED))
    text = lambda c: F.lower(F.hex(c))
    return done.select("doc_id", "n_chars", "edited_sha256", text("own").alias("fingerprint"), text("edited").alias("edited_fingerprint"), "near_edited", "near_next")


def _edge(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Add the columns that only a task's last document fills."""
    n = batch.num_rows
    return pa.record_batch({**{k: batch[k] for k in batch.schema.names}, "part": pa.nulls(n, pa.int32()), "first": pa.nulls(n, pa.string()), "last": pa.nulls(n, pa.string())})
