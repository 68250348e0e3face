"""Connected components of a link table, without gathering any component in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.sources.tables import checkpoint_root


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node``, ``root``: the smallest node that each linked node reaches, other than itself.

    Links are undirected; loops, nulls and repeated links are ignored. Nodes that are the
    smallest of their component, or have no links, have no row. An empty table gives no rows.

    Rounds of large-star and small-star steps (Kiveris et al., 2014) hand neighbours on to the
    smallest one until only stars are left. Every step is an aggregation and a join on one node,
    so a node with very many links is reduced before the shuffle or split by the skew join.
    """
    checkpoint_root(links.sparkSession)
    stars = (
        links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("node") != F.col("root")))
        .distinct()
        .checkpoint()
    )
    before = None
    while (now := _digest(stars)) != before:
        before = now
        both = stars.union(stars.select("root", "node"))
        low = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("low"))
        large = (
            both.join(low, "node").where("root > node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        ).distinct()
        low = large.groupBy("node").agg(F.min("root").alias("low"))
        passed_on = large.join(low, "node").where("root != low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        stars = passed_on.union(low).distinct().checkpoint()
    return stars


def _digest(links: DataFrame) -> tuple:
    """Changes whenever the set of links does."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())
