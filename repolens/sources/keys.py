"""The stored keys of a repository table, in folders by a hash of their id.

A small micro-batch has few ids, and the repository table has very many. Kept by a hash of the id,
only the folders of the micro-batch's own ids are read to find out which rows are new.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.schema import STORED_KEY
from repolens.sources.tables import LOAD, kept_in_loads, loads_of, partition_values, read_loads, read_table


class StoredKeys:
    """Keys of the rows of ``table`` and of the read-only tables ``also_stored``.

    ``folder`` holds them and can be built again at any time: ``catch_up`` adds the loads of the table
    that it lacks, whoever appended them. Keys that a broken run has added already are added again,
    which changes no answer. Another number of ``buckets`` starts an index of its own. A table that isn't
    kept in loads can't be indexed; its keys are read from the table itself.
    """

    def __init__(self, spark: SparkSession, folder: str, table: str, also_stored: tuple[str, ...] = (), buckets: int = 64):
        self.spark, self.table, self.also_stored, self.buckets = spark, table, tuple(also_stored), buckets
        self.keys, self.known = f"{folder}/by-{buckets}/keys", f"{folder}/by-{buckets}/known"

    def bucket(self, key: str | Column = "id") -> Column:
        """The folder number of an id."""
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")

    def catch_up(self, but: str | None = None) -> None:
        """Add the keys of all loads that are not in the index yet, except those of the load ``but``."""
        known = set(partition_values(self.spark, self.known, LOAD))
        # Read-only tables count as one load each, numbered by their place.
        others = {f"also-{i}": t for i, t in enumerate(self.also_stored) if f"also-{i}" not in known}
        missing = loads_of(self.spark, self.table) - known - {but}
        parts = [read_table(self.spark, t, STORED_KEY).withColumn(LOAD, F.lit(name)) for name, t in others.items()]
        if missing:
            parts.append(read_loads(self.spark, self.table, missing, [*STORED_KEY, LOAD]))
        if not parts:
            return
        rows = parts[0]
        for part in parts[1:]:
            rows = rows.unionByName(part)
        rows = rows.withColumn("bucket", self.bucket())
        rows.repartition("bucket").write.mode("append").partitionBy("bucket").parquet(self.keys)
        names = self.spark.createDataFrame([(n, 1) for n in sorted(missing | set(others))], f"{LOAD} STRING, loads INT")
        names.coalesce(1).write.mode("append").partitionBy(LOAD).parquet(self.known)

    def among(self, buckets: Iterable[int], but: str | None = None) -> DataFrame | None:
        """Stored keys with ids of the given folders, except those of the load ``but``; None if none were ever stored."""
        whole = None if kept_in_loads(self.spark, self.table) else read_table(self.spark, self.table, STORED_KEY)
        if not partition_values(self.spark, self.keys, "bucket"):
            return whole
        schema = f"id BIGINT, owner STRING, {LOAD} STRING, bucket INT"
        keys = self.spark.read.schema(schema).parquet(self.keys).where(F.col("bucket").isin(sorted(buckets)))
        keys = (keys if but is None else keys.where(F.col(LOAD) != but)).select(*STORED_KEY)
        return keys if whole is None else keys.unionByName(whole)
