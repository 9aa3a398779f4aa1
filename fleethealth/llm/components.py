"""Connected components of a graph whose edges are rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (smallest node reachable) for every node of ``links(a, b)``.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller ones. Chains shrink by
    half or more each time. Nodes with a great many neighbours are never
    gathered: only their minimum is, and joins on it can be split.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    before = None
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        joined = large.join(least, "u")
        small = joined.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v")).union(least.select("u", "m"))
        edges = stored(small.distinct(), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(edges.select("v", "v").distinct())
        before = now


def merged_components(parts: DataFrame, links: DataFrame) -> DataFrame:
    """``parts(node, component)`` after joining the components that ``links(a, b)`` connect.

    Both ends of a link must be in ``parts``. Only links between components are
    followed, so the work depends on how many of those there are.
    """
    for end in "ab":
        links = links.join(parts.select(F.col("node").alias(end), F.col("component").alias(f"part_{end}")), end)
    between = stored(links.where("part_a <> part_b").select(F.col("part_a").alias("a"), F.col("part_b").alias("b")).distinct(), "between")
    if between.isEmpty():
        return parts
    new = connected_components(between).select(F.col("node").alias("component"), F.col("component").alias("joined"))
    return stored(parts.join(new, "component", "left").select("node", F.coalesce("joined", "component").alias("component")), "parts")
