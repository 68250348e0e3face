"""Streaming ingest of the listing topic into the repository table.

Plan per micro-batch: parse and explode the messages, derive owners, fill defaults and
drop incomplete records, keep the first copy of each id (a keyed stateful operator whose
state survives in the checkpoint, so an id claimed in an earlier micro-batch or an
earlier run is never admitted again), drop bad sizes, rename, then in ``foreachBatch``
anti-join against the stored ``(id, owner)`` keys and append what is new.

Within a micro-batch the copies of an id are ordered by (timestamp, partition, offset,
pos), so a run that sees the whole topic in one micro-batch gives exactly the batch
result. Across micro-batches the earlier micro-batch wins.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from repolens.operators.clean import finish_records, prepare_records
from repolens.operators.joins import new_rows_only
from repolens.operators.parse import parse_messages
from repolens.schema import ARRIVAL_ORDER, STORED_KEY
from repolens.sources.keys import StoredKeys
from repolens.sources.tables import append_load, checkpoint_root, loads_of, read_loads


def first_copy_stream(prepared: DataFrame) -> DataFrame:
    """First copy per id of a stream, for output mode ``update``.

    The state of an id is its earliest copy, and the first and last time of the micro-batches that
    brought it. An id is new if both are the time of the present micro-batch; the clock may step back.
    A restarted micro-batch has its old time.
    """
    now, others = F.current_timestamp(), [c for c in prepared.columns if c not in ("id", *ARRIVAL_ORDER)]
    first = prepared.withColumn("_batch", now).groupBy("id").agg(
        F.min(F.struct(*ARRIVAL_ORDER, *others)).alias("_first"), F.min("_batch").alias("_from"), F.max("_batch").alias("_to")
    )
    first = first.where((F.col("_from") == now) & (F.col("_to") == now))
    return first.select(*[F.col("id") if c == "id" else F.col(f"_first.{c}") for c in prepared.columns])


def stream_first_copies(messages: DataFrame) -> DataFrame:
    """First copy of each id from a message stream, before the size check."""
    return first_copy_stream(prepare_records(parse_messages(messages)))


def stream_clean(messages: DataFrame) -> DataFrame:
    """Repository rows from a message stream: the streaming form of the batch cleaning."""
    return finish_records(stream_first_copies(messages))


class AppendNewRows:
    """``foreachBatch`` handler: append the micro-batch's rows whose key is not stored.

    Stored keys are those of ``table`` and of the read-only ``also_stored`` tables. They are looked up
    in an index beside the table (``keys``), of which only the parts of the micro-batch's ids are read.

    Each micro-batch is a load of its own. One that broke off, even half way through its append, is
    safe to run again: its own load doesn't count as stored, so the same rows are new as in the first
    try, and only those that its load lacks are appended. Counters, the log of inserted rows and the
    outputs of ``listeners`` are written per batch id, so the second try replaces them. Listeners are
    called with ``(inserted_rows, batch_id)`` just before the append, on the checkpointed rows.
    ``append(rows, table, load)`` does the append.
    """

    def __init__(
        self,
        table: str,
        counters: str | None = None,
        inserted_log: str | None = None,
        listeners: tuple[Callable[[DataFrame, int], None], ...] = (),
        also_stored: tuple[str, ...] = (),
        keys: str | None = None,
        append: Callable[[DataFrame, str, str], None] = append_load,
    ):
        self.table = table
        self.counters = counters
        self.inserted_log = inserted_log
        self.listeners = tuple(listeners)
        self.also_stored = tuple(also_stored)
        self.keys = keys
        self.append = append

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        root = checkpoint_root(spark)
        # The id of a streaming query stays the same when it is restarted from its checkpoint.
        load = f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"
        keys = StoredKeys(spark, self.keys or (f"{self.table}_keys" if "/" in self.table else f"{root}/{self.table}_keys"), self.table, self.also_stored)
        # Rows are counted while they are checkpointed.
        seen, added = Observation(), Observation()
        rows = batch.observe(seen, F.count(F.lit(1)).alias("rows"), F.collect_set(keys.bucket()).alias("buckets")).checkpoint()
        received, inserted = seen.get["rows"], 0
        if received:
            keys.catch_up(but=load)
            stored = keys.among(seen.get["buckets"], but=load)
            if stored is not None:
                # Only keys of ids in this micro-batch matter; its few ids can be broadcast.
                stored = stored.join(rows.select("id").distinct(), "id", "left_semi")
            new = new_rows_only(rows, stored).observe(added, F.count(F.lit(1)).alias("rows")).checkpoint()
            inserted = added.get["rows"]
        if self.counters:
            counts = spark.createDataFrame([(received, inserted)], "rows_received BIGINT, rows_inserted BIGINT")
            counts.write.mode("overwrite").parquet(f"{self.counters}/batch_id={batch_id}")
        if inserted:
            if self.inserted_log:
                new.write.mode("overwrite").parquet(f"{self.inserted_log}/batch_id={batch_id}")
            for listener in self.listeners:
                listener(new, batch_id)
            if load in loads_of(spark, self.table):
                # Checkpointed, because the append changes the table it was compared with.
                new = new_rows_only(new, read_loads(spark, self.table, [load], STORED_KEY)).checkpoint()
            self.append(new, self.table, load)


def start_ingest(
    messages: DataFrame,
    table: str,
    checkpoint: str,
    counters: str | None = None,
    inserted_log: str | None = None,
    listeners=(),
    trigger: dict | None = None,
    also_stored: tuple[str, ...] = (),
    append: Callable[[DataFrame, str, str], None] = append_load,
):
    """Start the streaming ingest; returns the ``StreamingQuery``.

    ``checkpoint`` keeps offsets and the claimed-id state; restarting with the same
    folder resumes where the last run stopped. ``trigger`` is passed to
    ``DataStreamWriter.trigger`` (default: micro-batches as data arrives). The
    checkpoint fixes the number of state partitions to the ``spark.sql.shuffle.partitions`` of the
    first run: set it for the number of ids to come. ``also_stored`` names read-only tables whose keys
    count as stored, for a repository table kept as a base snapshot plus ``table``. ``append`` is as in
    ``AppendNewRows``.
    """
    writer = (
        stream_clean(messages)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(AppendNewRows(table, counters, inserted_log, tuple(listeners), tuple(also_stored), append=append))
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def read_batch_log(spark, path: str) -> DataFrame:
    """Read a per-batch log folder (``batch_id=N`` sub-folders) with its batch ids."""
    return spark.read.parquet(path).withColumn("batch_id", F.col("batch_id").cast("bigint"))
