"""Connected components of a link table, as Spark joins.

Links are contracted by alternating steps: first every node passes the smallest
neighbour that it knows to its larger neighbours, then to its smaller ones,
until each component is a star around its smallest node. A hot node costs a
partial minimum per task and a join that Spark can split; links never meet in
one task or on the driver. Each round is written to the checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.batches import pinned


def large_star(links: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the smallest node it knows."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return both.where("b > a").join(lowest, "a").select(F.col("low").alias("a"), "b").where("a != b").distinct()


def small_star(links: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    lowest = links.groupBy("b").agg(F.min("a").alias("low"))
    joined = links.join(lowest, "b")
    moved = joined.select(F.col("low").alias("a"), F.col("a").alias("b")).where("a != b")
    return moved.union(lowest.select(F.col("low").alias("a"), "b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); component is its smallest node.

    Links of a node to itself and repeated links change nothing; a node
    without another partner is not listed. No links give an empty table.
    """
    ordered = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a != b")
    current = pinned(ordered.distinct())
    while True:
        # Every node below exactly one other, and none both above and below: stars.
        counts = current.agg(F.count("b").alias("links"), F.count_distinct("b").alias("members")).first()
        if counts.links == counts.members and current.join(current.select(F.col("b").alias("a")), "a", "left_semi").isEmpty():
            break
        current = pinned(small_star(large_star(current)))
    tops = current.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    return current.select(F.col("b").alias("node"), F.col("a").alias("component")).union(tops)


def verified_components(members: DataFrame, alike: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(node, component) over the links that ``alike`` confirms between ids that meet.

    ``members`` has id, key and meets: an id meets the ids whose key is its
    ``meets``, and they meet it. ``alike`` gets pairs (a, b) and returns those that
    are links. First the smallest id of each key meets all its partners, which is
    all that a group of copies needs. Where partners are still in different
    components, more and more ids meet all of theirs, until every two are
    compared or in one component.
    """
    named = members.select(F.col("id").alias("node"), F.col("id").alias("component")).where("false")
    left, heads = members.select("key", "meets", "id", F.col("id").alias("component")), 0
    while True:
        sizes = left.groupBy("key").agg(F.min("id").alias("first"), F.count("*").alias("size"), F.min("component").alias("low"), F.max("component").alias("high"))
        partners = sizes.select(F.col("key").alias("meets"), "low", "high")
        # The same ids lead wherever they can, so that few different pairs arise.
        drawn = F.pmod(F.xxhash64("id"), F.lit(1 << 20)) * F.col("size") < F.lit(heads << 20)
        apart = left.join(partners, "meets").where("component != low OR component != high").drop("low", "high")
        marked = apart.join(sizes.select("key", "first", "size"), "key").withColumn("head", (F.col("id") == F.col("first")) | drawn)
        marked = pinned(marked.select("key", "meets", "id", "component", "head"))
        if marked.isEmpty():
            return named
        leading = marked.where("head").select(F.col("meets").alias("key"), F.col("id").alias("a"), F.col("component").alias("component_a"))
        pairs = leading.join(marked, "key").where("component != component_a AND (NOT head OR a < id)")
        pairs = pairs.select(F.least("a", "id").alias("a"), F.greatest("a", "id").alias("b")).distinct()
        # A component's star of links stands for all links found in it so far.
        named = components(named.select(F.col("component").alias("a"), F.col("node").alias("b")).union(alike(pairs)))
        rest = marked.where("NOT head").select("id", "key", "meets").join(named.withColumnRenamed("node", "id"), "id", "left")
        left, heads = rest.select("key", "meets", "id", F.coalesce("component", "id").alias("component")), 8 * max(heads, 1)
