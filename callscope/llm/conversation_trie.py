"""The prefix trie of conversations: which beginnings they share, and how often.

A node is a distinct sequence of first turns, from the empty one (the root) to
whole conversations. Its members are the conversations that begin with it.

1. Every turn gets the key of the sequence up to it: 128 bits, the exclusive or
   of hashes of all turns so far, each with its place.
2. Equal whole conversations collapse into one sequence with their number and
   the list of their ids. Only the smallest id stands for them from here on.
3. Sequences that begin another one are not leaves; an anti-join finds the rest.
4. Sums over the turns of the remaining sequences give all nodes.

A node belongs to its smallest member, so each saving is booked once, on that
member's turns, and a sum from the last turn back collects whole subtrees.

Turns are read in order of ``turn`` (null first), those that share one in order
of a hash. A null role or text counts as an empty one. Texts are hashed where
they are read and never move. A long conversation is worked on in spans of
``SPAN`` turns, in several tasks. The list of equal conversations is digested
by one task in a single pass over their sorted ids, as SHA-256 cannot be split.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscope.session import ensure_checkpoint_dir

SPAN = 1000
NODE = ["depth", "key_a", "key_b"]
WORD = r"[^\x20\x09-\x0D]+"


def _running(turns: DataFrame, span: Column, order: str | Column, totals: dict[str, tuple]) -> DataFrame:
    """Add totals over each conversation up to every turn, by spans and by ``order`` within them.

    ``totals`` has, by name, what to aggregate a column with, the column, and
    what joins the total of earlier spans with that of the turn's own.
    """
    spanned = turns.withColumn("span", span)
    earlier = Window.partitionBy("conv_id").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    whole = spanned.groupBy("conv_id", "span").agg(*[total(column).alias(name) for name, (total, column, _) in totals.items()])
    before = whole.select("conv_id", "span", F.lag("span").over(Window.partitionBy("conv_id").orderBy("span")).isNotNull().alias("later"), *[_over_spans(name, totals[name][2]).over(earlier).alias(f"before_{name}") for name in totals]).where("later").drop("later")
    within = Window.partitionBy("conv_id", "span").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    joined = spanned.select("*", *[total(column).over(within).alias(f"own_{name}") for name, (total, column, _) in totals.items()]).join(before, ["conv_id", "span"], "left")
    out = {name: join(F.coalesce(f"own_{name}", F.lit(0)), F.coalesce(f"before_{name}", F.lit(0))) for name, (_, _, join) in totals.items()}
    return joined.select(*turns.columns, *[c.cast("long").alias(name) for name, c in out.items()])


def _over_spans(name: str, join) -> Column:
    return F.bit_xor(name) if join is _xor else F.sum(name)


def _xor(a: Column, b: Column) -> Column:
    return a.bitwiseXOR(b)


def _add(a: Column, b: Column) -> Column:
    return a + b


def _keyed_turns(turns: DataFrame) -> DataFrame:
    """Each turn's depth, the key of the sequence up to it, the key before it, and the words of its text."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    hashed = turns.select("conv_id", "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words")).checkpoint()
    span = F.coalesce(F.floor(F.col("turn") / SPAN), F.lit(-(1 << 62)))
    placed = _running(hashed, span, F.struct("turn", "a", "b"), {"depth": (F.count, F.lit(1), _add)})
    placed = placed.select("conv_id", "depth", "words", F.xxhash64("depth", "a").alias("a"), F.xxhash64("depth", "b").alias("b"))
    keyed = _running(placed, F.floor((F.col("depth") - 1) / SPAN), F.col("depth"), {"key_a": (F.bit_xor, F.col("a"), _xor), "key_b": (F.bit_xor, F.col("b"), _xor)})
    return keyed.select("conv_id", *NODE, _xor(F.col("key_a"), F.col("a")).alias("up_a"), _xor(F.col("key_b"), F.col("b")).alias("up_b"), "words")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each run of rows with the same key: its smallest id, their number and the digest of all ids."""
    names, open_key = [*NODE, "conv_id", "members", "ends_sha256"], None
    first = members = digest = None
    for batch in batches:
        keys = np.stack([batch[c].to_numpy() for c in NODE], axis=1)
        ids = batch["conv_id"].cast(pa.string()).to_pylist()
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(ids)]
        done = []
        for a, b in zip(cuts, cuts[1:]):
            key = tuple(keys[a].tolist())
            if key == open_key:
                digest.update(b",")
            else:
                if open_key is not None:
                    done.append((*open_key, first, members, digest.hexdigest()))
                open_key, first, members, digest = key, int(ids[a]), 0, hashlib.sha256()
            digest.update(",".join(ids[a:b]).encode())
            members += b - a
        if done:
            yield pa.record_batch([pa.array(c) for c in zip(*done)], names)
    if open_key is not None:
        yield pa.record_batch([pa.array([c]) for c in (*open_key, first, members, digest.hexdigest())], names)


def collapse(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Distinct whole sequences: node, smallest conv_id, number of members and digest of their ids."""
    last = turns.groupBy("conv_id").agg(F.max(F.struct(*NODE)).alias("end")).select("conv_id", "end.*")
    silent = conversations.join(last, "conv_id", "left_anti").select("conv_id", *[F.lit(0).cast("long").alias(c) for c in NODE])
    ordered = last.unionByName(silent).repartition(*NODE).sortWithinPartitions(*NODE, "conv_id")
    return ordered.select(*NODE, "conv_id").mapInArrow(_digests, "depth long, key_a long, key_b long, conv_id long, members long, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All nodes of the trie of conversations.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.
    ``conversations`` may name all conv_ids, as one without turns has no row in
    ``turns``; it ends at the root. No conversations give no nodes.

    Returns per node: conv_id, its smallest member; depth, its number of turns;
    parent_conv_id, the parent's conv_id (null for the root); n_convs, its
    members; n_children; n_leaves, the nodes without children in its subtree,
    itself included; saved_tokens, the words that storing each node of the
    subtree once saves; and ends_sha256, the SHA-256 of the ids of members
    that end here, in ascending order with commas between them.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    turns = turns.where("conv_id is not null").withColumn("conv_id", F.col("conv_id").cast("long"))
    everyone = (turns if conversations is None else conversations).select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null").distinct()
    keyed = _keyed_turns(turns).checkpoint()
    sequences = collapse(keyed, everyone).checkpoint()

    standing = sequences.select("conv_id", "members", F.col("depth").alias("length"), "ends_sha256")
    root = standing.select("conv_id", *[F.lit(0).cast("long").alias(c) for c in (*NODE, "up_a", "up_b", "words")], "members", "length", "ends_sha256")
    paths = keyed.join(standing, "conv_id").unionByName(root)
    begun = paths.where("depth < length").select(*NODE).distinct()
    leaves = sequences.join(begun, NODE, "left_anti").select("conv_id", F.lit(1).alias("leaf"))

    nodes = paths.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.sum("members").alias("n_convs"), F.max("words").alias("words"))
    booked = nodes.select("conv_id", "depth", ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    booked = paths.join(booked, ["conv_id", "depth"], "left").join(leaves, "conv_id", "left").checkpoint()
    back = -F.col("depth")
    summed = _running(booked, F.floor(back / SPAN), back, {"saved_tokens": (F.sum, F.col("saved"), _add)})
    nodes = summed.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.max("up_a").alias("up_a"), F.max("up_b").alias("up_b"), F.sum("members").alias("n_convs"), F.coalesce(F.sum("leaf"), F.lit(0)).alias("n_leaves"),
        F.sum("saved_tokens").alias("saved_tokens"), F.max(F.when(F.col("depth") == F.col("length"), F.col("ends_sha256"))).alias("ends_sha256"),
    ).checkpoint()
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("up_a").alias("key_a"), F.col("up_b").alias("key_b")).agg(F.count("*").alias("n_children"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("key_a").alias("up_a"), F.col("key_b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(children, NODE, "left").join(parents, ["depth", "up_a", "up_b"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
