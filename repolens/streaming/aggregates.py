"""Running aggregates over the listing topic.

``RunningTotals`` keeps per-key totals of the rows an ingest inserts: each micro-batch
aggregates its own rows, adds the previous totals of the keys it touched and writes the
updated keys to a change log (``<sink>/changes/batch_id=N``, overwritten on retry). Every
so many micro-batches it also writes the full current totals as a snapshot
(``<sink>/snapshots/upto=N``), so reading the current table takes the newest snapshot and
only the changes after it, however long the stream has run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.operators.dedupe import last_per_key
from repolens.sources.tables import partition_values, table_exists


def latest_totals(
    spark: SparkSession,
    sink: str,
    keys: list[str],
    before: int | None = None,
    only: DataFrame | None = None,
) -> DataFrame | None:
    """Current totals of a sink: the latest value per key (None if nothing was written).

    ``before`` limits the sink to earlier micro-batches; ``only`` limits it to the keys it
    holds before anything is shuffled. The newest snapshot below ``before`` is the base;
    only change sets after it are read.
    """
    snapshots = [int(v) for v in partition_values(spark, f"{sink}/snapshots", "upto")]
    snapshots = [v for v in snapshots if before is None or v < before]
    base = max(snapshots) if snapshots else None
    parts = []
    if base is not None:
        parts.append(spark.read.parquet(f"{sink}/snapshots/upto={base}").withColumn("batch_id", F.lit(base)))
    if table_exists(spark, f"{sink}/changes"):
        changes = spark.read.parquet(f"{sink}/changes")
        if before is not None:
            changes = changes.where(F.col("batch_id") < before)
        if base is not None:
            changes = changes.where(F.col("batch_id") > base)
        parts.append(changes.withColumn("batch_id", F.col("batch_id").cast("int")))
    if not parts:
        return None
    log = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    if only is not None:
        log = log.join(only.select(*keys), keys, "left_semi")
    value_cols = [c for c in log.columns if c not in keys and c != "batch_id"]
    return last_per_key(log, keys, ["batch_id"]).select(*keys, *value_cols)


def write_changes(changes: DataFrame, sink: str, batch_id: int) -> None:
    """Write one micro-batch's changed rows to the sink's change log."""
    changes.write.mode("overwrite").parquet(f"{sink}/changes/batch_id={batch_id}")


def write_snapshot(spark: SparkSession, sink: str, keys: list[str], batch_id: int) -> None:
    """Write the current totals up to ``batch_id`` as a snapshot of the sink."""
    current = latest_totals(spark, sink, keys, before=batch_id + 1)
    if current is not None:
        current.write.mode("overwrite").parquet(f"{sink}/snapshots/upto={batch_id}")


class RunningTotals:
    """Listener for the ingest: upsert per-key counts and sums of the inserted rows.

    ``counts`` names count columns (number of rows); ``sums`` maps an output column to
    the input column summed over non-null values (null while every value is null).
    A snapshot of all totals is written after every ``snapshot_every``-th micro-batch.
    """

    def __init__(
        self,
        sink: str,
        keys: list[str],
        counts: list[str] = (),
        sums: dict | None = None,
        snapshot_every: int = 100,
    ):
        self.sink = sink
        self.keys = list(keys)
        self.counts = list(counts)
        self.sums = dict(sums or {})
        self.snapshot_every = snapshot_every

    def __call__(self, rows: DataFrame, batch_id: int) -> None:
        spark = rows.sparkSession
        aggs = [F.count(F.lit(1)).alias(c) for c in self.counts]
        aggs += [F.sum(F.col(src).cast("bigint")).alias(out) for out, src in self.sums.items()]
        delta = rows.groupBy(*self.keys).agg(*aggs)
        previous = latest_totals(spark, self.sink, self.keys, before=batch_id, only=delta)
        if previous is None:
            updated = delta
        else:
            old = previous.select(*self.keys, *[F.col(c).alias(f"_old_{c}") for c in self.counts + list(self.sums)])
            joined = delta.join(old, self.keys, "left")
            values = {c: F.col(c) + F.coalesce(F.col(f"_old_{c}"), F.lit(0)) for c in self.counts}
            for c in self.sums:
                prior = F.col(f"_old_{c}")
                values[c] = F.when(F.col(c).isNull(), prior).when(prior.isNull(), F.col(c)).otherwise(F.col(c) + prior)
            updated = joined.select(*self.keys, *[values[c].alias(c) for c in self.counts + list(self.sums)])
        write_changes(updated, self.sink, batch_id)
        if (batch_id + 1) % self.snapshot_every == 0:
            write_snapshot(spark, self.sink, self.keys, batch_id)


def hourly_volume(messages: DataFrame, lateness: str = "49 hours") -> DataFrame:
    """Messages and payload bytes per one-hour window of producer time.

    The watermark trails the newest timestamp by ``lateness``, so messages up to that
    late still land in their own window; older state is dropped.
    """
    return (
        messages.withWatermark("timestamp", lateness)
        .groupBy(F.window("timestamp", "1 hour").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.sum(F.coalesce(F.octet_length("value"), F.lit(0)).cast("bigint")).alias("bytes"),
        )
        .select(F.col("w.start").alias("window_start"), "messages", "bytes")
    )


class UpsertChanges:
    """``foreachBatch`` handler for an update-mode aggregate: log the changed rows.

    ``keys`` identify a row of the result; a snapshot of the current rows is written after
    every ``snapshot_every``-th micro-batch.
    """

    def __init__(self, sink: str, keys: list[str], snapshot_every: int = 100):
        self.sink = sink
        self.keys = list(keys)
        self.snapshot_every = snapshot_every

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        write_changes(batch, self.sink, batch_id)
        if (batch_id + 1) % self.snapshot_every == 0:
            write_snapshot(batch.sparkSession, self.sink, self.keys, batch_id)


def start_hourly_volume(messages: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None):
    """Stream hourly message volume into a change log; returns the ``StreamingQuery``."""
    writer = (
        hourly_volume(messages)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(UpsertChanges(sink, ["window_start"]))
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def start_first_seen(first_copies: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None):
    """Write each id's first delivered copy to a folder per micro-batch (exactly once per id)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    writer = first_copies.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def _stream_sql() -> tuple[str, str, str]:
    from repolens.operators.joins import NEW_ROWS_ONLY_SQL

    hourly = """
SELECT date_trunc('hour', "timestamp" AT TIME ZONE 'UTC') AS window_start, count(*) AS messages,
       CAST(sum(coalesce(octet_length(value), 0)) AS BIGINT) AS bytes
FROM repo_messages GROUP BY 1
"""
    languages = f"SELECT language, count(*) AS count FROM ({NEW_ROWS_ONLY_SQL}) GROUP BY language"
    owners = (
        f"SELECT owner, count(*) AS repos, CAST(sum(stargazersCount) AS BIGINT) AS stars "
        f"FROM ({NEW_ROWS_ONLY_SQL}) GROUP BY owner"
    )
    return hourly, languages, owners


# DuckDB reference SQL for the final state of the streaming aggregates.
HOURLY_MESSAGE_VOLUME_SQL, STREAM_LANGUAGE_COUNTS_SQL, STREAM_OWNER_TOTALS_SQL = _stream_sql()
