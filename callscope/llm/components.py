"""Connected components of a links table, found with joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.session import ensure_checkpoint_dir


def _nearest(links: DataFrame) -> DataFrame:
    """Each node with the smallest node among itself and its neighbours."""
    return links.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Every linked node and the smallest node reachable from it: (node, component_id).

    Alternates two steps until nothing changes: every node hands its larger,
    then its smaller neighbours to the smallest node it sees. Paths shorten by
    a constant factor each time, so the number of passes grows with the
    logarithm of the longest path, whatever the component sizes.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a != b").distinct().checkpoint()
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_nearest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = _nearest(large)
        small = large.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = small.union(low.where("a != low").select("a", F.col("low").alias("b"))).distinct().checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component_id"))
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component_id")).distinct()
    return nodes.union(roots)
