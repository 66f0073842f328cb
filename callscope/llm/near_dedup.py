"""Near-duplicate documents by SetSketch registers.

A document is the set of its word shingles. Each of ``REGISTERS`` hash
functions turns the set into one register: the smallest of exponentially
distributed hash values, on an exponential scale and cut off at both ends.
Registers of a union are the larger ones of the parts, and two sets agree in a
register with a probability close to their Jaccard similarity.

1. Documents with equal sets collapse to their smallest id, so a group of
   copies of any size costs one row from here on.
2. Bands of registers name buckets. Every document is paired with the smallest
   document of each of its buckets, its pivots: a bucket of n documents gives
   n - 1 pairs, not all pairs.
3. Pairs whose registers make a similarity near the threshold very unlikely
   are dropped (joint maximum likelihood over larger, smaller and equal ones).
   Documents of a bucket that its pivot does not stand for get further pivots
   among themselves, until none is left. This finds copies of a short text that
   shares its buckets with longer documents quoting it.
4. The remaining pairs are compared on the full sets. Documents that differ
   too much from a pivot are compared exactly with the others of that pivot,
   from their differences to it.
5. Links are joined into components.

Documents without words have an empty set and are linked with nothing. A null
text counts as an empty one. Other columns of the input are ignored.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.llm.components import connected_components
from callscope.llm.text import U64, each_batch, id_and_text, mix, shingles, split_words, utf8
from callscope.session import ensure_checkpoint_dir

REGISTERS = 112
BAND = 4  # registers in a band; a register takes two bytes
SCALE = 1.005  # base of the exponential scale
RATE = 20.0
TOP = 65_534
# Pairs of documents linked to a pivot that one task compares with its outliers.
SPLIT = 20_000
# Documents left in a bucket that one task finds pivots for; more are dealt out first.
LEFT = 20_000

_RNG = np.random.default_rng(7)
FACTORS = _RNG.integers(0, 1 << 63, REGISTERS, dtype=U64) * U64(2) + U64(1)
SHIFTS = _RNG.integers(0, 1 << 63, REGISTERS, dtype=U64)


def minima(values: np.ndarray, factors: np.ndarray = FACTORS, shifts: np.ndarray = SHIFTS) -> np.ndarray:
    """The smallest value of each hash function over a set of 64-bit hashes."""
    low = np.full(len(factors), ~U64(0))
    for i in range(0, len(values), 2048):
        np.minimum(low, (factors[:, None] * values[None, i:i + 2048] + shifts[:, None]).min(axis=1), out=low)
    return low


def registers(values: np.ndarray) -> np.ndarray:
    """SetSketch registers of a non-empty set of hashes."""
    share = (minima(values).astype(float) + 1) / 2.0**64
    exponential = -np.log1p(-np.minimum(share, 1 - 2.0**-53)) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(SCALE)), 0, TOP).astype(">u2")


def _chance(x: np.ndarray) -> np.ndarray:
    return -np.log1p(-x * (SCALE - 1) / SCALE) / np.log(SCALE)


def estimate(larger: np.ndarray, smaller: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity, given in how many registers the first set
    is larger or smaller than the second, and both set sizes."""
    grid = np.linspace(0, 1, 101)[None, :]
    share = (n_a / (n_a + n_b))[:, None]
    most = np.minimum(share, 1 - share) / np.maximum(share, 1 - share)
    up = _chance(np.clip(share - (1 - share) * grid, 1e-12, 1))
    down = _chance(np.clip(1 - share - share * grid, 1e-12, 1))
    same = np.clip(1 - up - down, 1e-12, 1)
    fit = larger[:, None] * np.log(up) + smaller[:, None] * np.log(down) + (REGISTERS - larger - smaller)[:, None] * np.log(same)
    return grid[0][np.argmax(np.where(grid <= most + 0.01, fit, -np.inf), axis=1)]


SKETCH = "doc_id long, n_shingles long, set_a long, set_b long, registers binary"


def sketches(docs: DataFrame, words: int, registers: Callable[[np.ndarray], np.ndarray] = registers) -> DataFrame:
    """Set size, an order-free 128-bit hash of the set and its registers, per document."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = split_words(*utf8(batch["text"]), lower=True)
        n, ids, regs = [], np.zeros((batch.num_rows, 2), U64), []
        for i in range(batch.num_rows):
            s = np.unique(shingles(found, i, words))
            n.append(len(s))
            regs.append(registers(s).tobytes() if len(s) else None)
            ids[i] = s.sum(dtype=U64), mix(s ^ U64(0x5851F42D4C957F2D)).sum(dtype=U64)
        ids = ids.view(np.int64)
        return pa.record_batch({"doc_id": batch["doc_id"].cast(pa.int64()), "n_shingles": pa.array(n, pa.int64()), "set_a": ids[:, 0], "set_b": ids[:, 1], "registers": pa.array(regs, pa.binary())})

    return id_and_text(docs).mapInArrow(each_batch(work), SKETCH)


def _likely(pairs: DataFrame, percent: int) -> DataFrame:
    """Judge pairs by their registers.

    ``worth`` tells whether they allow a similarity that matters. ``buckets``
    are those in which the document still needs other pivots: none if it is so
    close to this one that whatever it is linked with is worth comparing too.
    """

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        a, b = (np.frombuffer(b"".join(batch[c].to_pylist()), ">u2").reshape(-1, REGISTERS) for c in ("regs_a", "regs_b"))
        n_a, n_b = (batch[c].to_numpy(zero_copy_only=False).astype(float) for c in ("n_a", "n_b"))
        alike = estimate((a > b).sum(1), (a < b).sum(1), n_a, n_b)
        buckets = pa.compute.if_else(pa.array(alike >= _close(percent)), pa.scalar(None, batch["buckets"].type), batch["buckets"])
        return pa.record_batch({"pivot": batch["pivot"], "doc_id": batch["doc_id"], "n_shingles": batch["n_b"], "worth": pa.array(alike >= _far(percent)), "buckets": buckets})

    return pairs.mapInArrow(each_batch(work), "pivot long, doc_id long, n_shingles long, worth boolean, buckets array<long>")


def _far(percent: int) -> float:
    """Estimated similarity below which a pair is not compared."""
    return percent / 100 - 0.3


def _close(percent: int) -> float:
    """Estimated similarity from which a pivot stands for a document."""
    return (1 + percent / 100) / 2


def _pivot_pairs(single: DataFrame, buckets: DataFrame) -> DataFrame:
    """Each document with the smallest one of each of its buckets, and sizes and registers of both."""
    pivots = buckets.groupBy("band").agg(F.min("doc_id").alias("pivot"), F.count("*").alias("size")).where("size > 1")
    pairs = buckets.join(pivots, "band").where("pivot != doc_id").groupBy("pivot", "doc_id").agg(F.collect_list("band").alias("buckets"))
    side = lambda name, s: single.select(F.col("doc_id").alias(name), F.col("n_shingles").alias(f"n_{s}"), F.col("registers").alias(f"regs_{s}"))
    return pairs.join(side("doc_id", "b"), "doc_id").join(side("pivot", "a"), "pivot")


def _further_pairs(table: pa.Table, percent: int) -> pa.Table:
    """Pairs worth comparing among the documents left in a bucket.

    The smallest document left is the next pivot, until none is left. Two
    documents that already have a pivot in common are compared through it;
    those with ``worth`` have the bucket's first pivot in common.
    """
    table = table.sort_by("doc_id")
    ids = table["doc_id"].to_numpy()
    regs = np.frombuffer(b"".join(table["registers"].to_pylist()), np.uint16).reshape(-1, REGISTERS)
    first = np.flatnonzero(table["worth"].to_numpy())
    groups: dict[int, list[np.ndarray]] = {i: [first] for i in first.tolist()}
    left, pivots, others = np.arange(len(ids)), [], []
    while len(left) > 1:
        pivot, left = int(left[0]), left[1:]
        alike = (regs[left] == regs[pivot]).sum(1) / REGISTERS
        near = left[alike >= _far(percent)]
        new = near
        if pivot in groups and len(near):
            new = np.setdiff1d(near, np.concatenate(groups[pivot]), True)
        if len(new):
            pivots.append(np.full(len(new), ids[pivot]))
            others.append(ids[new])
            for i in new.tolist():
                groups.setdefault(i, []).append(new)
        if len(new) == len(near):
            left = left[alike < _close(percent)]
    none = np.zeros(0, np.int64)
    return pa.table({"pivot": np.concatenate([none, *pivots]), "doc_id": np.concatenate([none, *others])})


def _all_pairs_worth(single: DataFrame, judged: DataFrame, percent: int) -> DataFrame:
    """Pairs worth comparing with the first pivots, as judged, and with all further ones."""
    found = judged.where("worth").select("pivot", "doc_id")
    # Sets whose sizes differ too much cannot be linked: a bucket is parted into overlapping ranges of sizes.
    step = F.floor(F.log(F.col("n_shingles")) / np.log(100 / percent) + 1e-9)
    ranges = F.explode(F.array(step, step + 1)).alias("range")
    left = judged.select("doc_id", "worth", "n_shingles", F.explode("buckets").alias("band")).select("doc_id", "worth", "band", ranges).select("doc_id", "worth", F.xxhash64("band", "range").alias("band"))
    shift = 0
    while True:
        # Where all have the first pivot in common, they are compared through it.
        sizes = left.groupBy("band").agg(F.count("*").alias("size"), F.count_if(~F.col("worth")).alias("apart")).where("size > 1 and apart > 0")
        left = left.join(sizes.drop("apart"), "band").join(single.select("doc_id", "registers"), "doc_id").checkpoint()
        few = left.where(F.col("size") <= LEFT).select("band", "doc_id", "worth", "registers")
        found = found.union(few.groupBy("band").applyInArrow(lambda t: _further_pairs(t, percent), "pivot long, doc_id long"))
        many = left.where(F.col("size") > LEFT)
        if many.isEmpty():
            return found.distinct()
        # Large buckets are dealt out by other bands, and each part has a pivot of its own.
        shift = (shift + 1) % BAND
        parts = F.array(*[F.xxhash64("band", F.lit(i), F.substring("registers", 2 * i + 1, 2 * BAND)) for i in range(shift, REGISTERS, BAND)])
        judged = _likely(_pivot_pairs(single, many.select("doc_id", F.explode(parts).alias("band"))), percent).checkpoint()
        found = found.union(judged.where("worth").select("pivot", "doc_id"))
        left = judged.select("doc_id", "worth", F.explode("buckets").alias("band"))


def _differences(pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """Compare each document with its pivot on the full sets.

    ``linked`` tells whether they are similar enough; ``removed`` and ``added``
    are the shingles that only the pivot or only the document has.
    """

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        sides = [split_words(*utf8(batch[c]), lower=True) for c in ("text_a", "text_b")]
        linked, n_pivot, removed, added = [], [], [], []
        for i in range(batch.num_rows):
            a, b = (np.unique(shingles(s, i, words)) for s in sides)
            out, new = np.setdiff1d(a, b, True), np.setdiff1d(b, a, True)
            common = len(a) - len(out)
            linked.append(100 * common >= percent * (common + len(out) + len(new)))
            n_pivot.append(len(a))
            removed.append(out.tobytes())
            added.append(new.tobytes())
        return pa.record_batch({"pivot": batch["pivot"], "doc_id": batch["doc_id"], "linked": pa.array(linked), "n_pivot": pa.array(n_pivot, pa.int64()), "removed": pa.array(removed, pa.binary()), "added": pa.array(added, pa.binary())})

    return pairs.mapInArrow(each_batch(work), "pivot long, doc_id long, linked boolean, n_pivot long, removed binary, added binary")


def _outlier_links(key, table: pa.Table, percent: int) -> pa.Table:
    """Links of a pivot's outliers with its other documents, from their differences to the pivot."""
    # Documents linked with the pivot come first, so that one of them begins their group.
    table = table.sort_by([("linked", "descending"), ("doc_id", "ascending")])
    ids, linked = table["doc_id"].to_numpy(), table["linked"].to_numpy()
    n_pivot = table["n_pivot"][0].as_py()
    sets = {}
    for name in ("removed", "added"):
        parts = [np.frombuffer(x, U64) for x in table[name].to_pylist()]
        sizes = np.array([len(x) for x in parts])
        sets[name] = parts, np.concatenate(parts), np.append(0, np.cumsum(sizes)), sizes
    size = n_pivot - sets["removed"][3] + sets["added"][3]

    def common(name: str, i: int) -> np.ndarray:
        parts, flat, bounds, _ = sets[name]
        own = parts[i]
        hit = np.zeros(len(flat) + 1, np.int64)
        if len(own):
            hit[1:] = own[np.minimum(np.searchsorted(own, flat), len(own) - 1)] == flat
        total = np.cumsum(hit)
        return total[bounds[1:]] - total[bounds[:-1]]

    # Documents linked with the pivot are one group already; outliers join groups as they are compared.
    group = np.where(linked, 0, np.arange(1, len(ids) + 1))
    for i in np.flatnonzero(~linked):
        both = n_pivot - (sets["removed"][3][i] + sets["removed"][3] - common("removed", i)) + common("added", i)
        near = np.unique(group[100 * both >= percent * (size + size[i] - both)])
        if len(near) > 1:
            group[np.isin(group, near)] = near[0]
    # A group's links lead from its first document to each outlier in it.
    _, first, place = np.unique(group, return_index=True, return_inverse=True)
    new = ~linked & (first[place] != np.arange(len(ids)))
    return pa.table({"a": ids[first[place]][new], "b": ids[new]})


def linked_groups(docs: DataFrame, sketch: DataFrame, bands: Column, words: int, percent: int, likely: Callable[[DataFrame], DataFrame], further: Callable[[DataFrame, DataFrame], DataFrame] | None = None) -> DataFrame:
    """Group documents that share a band and whose full shingle sets are similar.

    ``sketch`` has a row per document (columns of ``SKETCH``, already cut from
    its lineage) and ``bands`` is an array of its bucket names. ``likely``
    drops pairs (pivot, doc_id, with n_ and regs_ of both) not worth comparing.
    ``further``, if given, makes the pairs to compare from the distinct
    documents and what ``likely`` returned.
    """
    same = sketch.where("n_shingles > 0").groupBy("set_a", "set_b", "n_shingles").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    copies = sketch.join(same.where("copies > 1"), ["set_a", "set_b", "n_shingles"]).select(F.col("first").alias("a"), F.col("doc_id").alias("b")).where("a != b")
    single = sketch.join(same.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    buckets = single.select("doc_id", F.explode(bands).alias("band"))
    worth = likely(_pivot_pairs(single, buckets)).checkpoint()
    if further:
        worth = further(single, worth).checkpoint()
    texts = id_and_text(docs)
    compared = _differences(
        worth.join(texts.select("doc_id", F.col("text").alias("text_b")), "doc_id").join(texts.select(F.col("doc_id").alias("pivot"), F.col("text").alias("text_a")), "pivot"),
        words, percent,
    ).checkpoint()
    # Outliers meet every part of a large group; the documents linked with the pivot are dealt out over the parts.
    sizes = compared.groupBy("pivot").agg((F.count_if("linked") / SPLIT).cast("int").alias("last"), F.count_if(~F.col("linked")).alias("outliers"))
    parts = F.when(F.col("linked"), F.array(F.pmod(F.xxhash64("doc_id"), F.col("last") + 1).cast("int"))).otherwise(F.sequence(F.lit(0), "last"))
    split = compared.join(sizes.where("outliers > 0"), "pivot").withColumn("part", F.explode(parts)).drop("last", "outliers")
    outliers = split.groupBy("pivot", "part").applyInArrow(lambda key, t: _outlier_links(key, t, percent), "a long, b long")
    links = copies.union(compared.where("linked").select("pivot", "doc_id")).union(outliers)
    return (
        sketch.select("doc_id", "n_shingles")
        .join(connected_components(links).withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .withColumn("component_id", F.coalesce("component_id", "doc_id"))
        .withColumn("kept", F.col("component_id") == F.col("doc_id"))
    )


def near_components(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Every document with its group of near-duplicates.

    Links documents whose sets of ``words``-word shingles have a Jaccard
    similarity of at least ``percent`` / 100. Returns doc_id, n_shingles,
    component_id (the smallest id reachable over links, itself included) and
    kept (whether the document is that one).
    """
    ensure_checkpoint_dir(docs.sparkSession)
    bands = F.array(*[F.xxhash64(F.lit(i), F.substring("registers", 2 * i + 1, 2 * BAND)) for i in range(0, REGISTERS, BAND)])
    return linked_groups(docs, sketches(docs, words).checkpoint(), bands, words, percent, lambda pairs: _likely(pairs, percent), lambda single, judged: _all_pairs_worth(single, judged, percent))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents without their near-duplicates: one of each group stays, with all its columns."""
    gone = near_components(docs, words, percent).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)
