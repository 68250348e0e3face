"""First copy per key in arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Keep, per key, the row that sorts first by ``order`` (all ascending).

    Implemented as one aggregation: the minimum of a struct that leads with the order
    columns. Partial aggregation runs before the shuffle, so repeated copies of a key
    are reduced map-side and no single key's copies are gathered in one place.
    ``order`` must identify a row within its key, otherwise the winner among ties is any.
    """
    payload = [c for c in df.columns if c not in keys]
    ordered = order + [c for c in payload if c not in order]
    best = F.min(F.struct(*[F.col(c) for c in ordered])).alias("_first")
    reduced = df.groupBy(*keys).agg(best)
    return reduced.select(*keys, *[F.col("_first")[c].alias(c) for c in payload])


def last_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Keep, per key, the row that sorts last by ``order`` (all ascending)."""
    payload = [c for c in df.columns if c not in keys]
    ordered = order + [c for c in payload if c not in order]
    best = F.max(F.struct(*[F.col(c) for c in ordered])).alias("_last")
    reduced = df.groupBy(*keys).agg(best)
    return reduced.select(*keys, *[F.col("_last")[c].alias(c) for c in payload])
