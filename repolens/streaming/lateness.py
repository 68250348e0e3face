"""Streaming ingest that waits for late copies, so that it ends as a batch over all messages would.

The plain streaming ingest admits the first copy that a micro-batch brings. Here a new id is held
until some message is ``HOLD`` newer than its earliest copy. No copy is later than that, so the one
with the earliest producer time wins, however the topic is cut into micro-batches.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.functions.payloads import parse_payload
from repolens.functions.text import decode_value
from repolens.operators.clean import _first_copies_sql, fill_defaults, finish_records, with_owner
from repolens.operators.dedupe import first_per_key
from repolens.operators.parse import explode_records, parsed_records_sql
from repolens.schema import ARRIVAL_ORDER, PAYLOAD_SCHEMA, RAW_FIELDS, RAW_RECORD_SCHEMA
from repolens.sources.tables import partition_values
from repolens.streaming.ingest import AppendNewRows

#: No message is older than one at a lower offset by more than this.
HOLD = timedelta(hours=48)


def changed_winners(messages: DataFrame) -> DataFrame:
    """Ids whose earliest copy came with this micro-batch, for output mode ``update``.

    One more row without an id has the topic's newest timestamp in ``newest``. The state of an id is
    its earliest copy with the time of the micro-batch that brought it.
    """
    now = F.current_timestamp()
    # An empty record after those of each message, good or bad, carries the message's time.
    found = F.coalesce(parse_payload(decode_value("value")), F.array().cast(PAYLOAD_SCHEMA))
    found = F.concat(found, F.array(F.lit(None).cast(RAW_RECORD_SCHEMA)))
    records = explode_records(messages.select("partition", "offset", "timestamp", found.alias("_records")), "_records", "_record")
    records = records.select(*ARRIVAL_ORDER, *[F.col("_record")[f].alias(f) for f in RAW_FIELDS])
    known = F.when(F.col("html_url").isNotNull(), F.col("id"))
    records = fill_defaults(with_owner(records)).withColumns({"id": known, "_batch": now})
    others = [c for c in records.columns if c not in ("id", "_batch", *ARRIVAL_ORDER)]
    first = records.groupBy("id").agg(
        F.min(F.struct(*ARRIVAL_ORDER, "_batch", *others)).alias("_first"), F.max("timestamp").alias("newest")
    )
    first = first.where(F.col("id").isNull() | (F.col("_first._batch") == now))
    return first.select("id", "newest", *[F.col(f"_first.{c}") for c in (*ARRIVAL_ORDER, *others)])


class AppendAfterHold:
    """``foreachBatch`` handler: hold winners in the folder ``held`` and append those that are due.

    Each micro-batch writes all that is still held to a folder of its own. A retry adds the same rows
    once more, which the next read takes as one; rows that it has already appended are found stored.
    """

    def __init__(self, table: str, held: str, hold: timedelta = HOLD, also_stored: tuple[str, ...] = ()):
        self.held, self.hold = held, hold // timedelta(microseconds=1)
        self.append = AppendNewRows(table, also_stored=also_stored)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.checkpoint()
        newest = rows.where("id IS NULL").agg(F.max(F.unix_micros("newest"))).first()[0]
        winners = rows.where("id IS NOT NULL").drop("newest")
        before = [int(n) for n in partition_values(spark, self.held, "batch_id") if int(n) < batch_id]
        if before:
            winners = winners.unionByName(spark.read.schema(winners.schema).parquet(f"{self.held}/batch_id={max(before)}"))
        winners = first_per_key(winners, ["id"], ARRIVAL_ORDER).checkpoint()
        due = F.coalesce(F.unix_micros("timestamp") <= F.lit(newest).cast("long") - self.hold, F.lit(False))
        self.append(finish_records(winners.where(due)), batch_id)
        winners.where(~due).write.mode("append").parquet(f"{self.held}/batch_id={batch_id}")


def start_ingest_with_lateness(
    messages: DataFrame,
    table: str,
    checkpoint: str,
    hold: timedelta = HOLD,
    trigger: dict | None = None,
    also_stored: tuple[str, ...] = (),
):
    """Start the ingest; returns the ``StreamingQuery``.

    ``checkpoint`` also keeps the ids that are held; a restart with the same folder resumes. Ids with
    a copy that is later than ``hold`` may be stored as an earlier arrival had them. Winners that are
    still held when the stream stops aren't in ``table``. The other arguments are those of
    ``start_ingest``.
    """
    writer = (
        changed_winners(messages)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(AppendAfterHold(table, f"{checkpoint}/held", hold, tuple(also_stored)))
    )
    return (writer.trigger(**trigger) if trigger else writer).start()


_TOPIC = parsed_records_sql("repo_updates", ['"partition"', '"offset"', '"timestamp"'], "decode(value)")

# DuckDB reference SQL over repo_updates and repo_catalog: a batch over all messages, less what is held.
INGEST_WITH_LATENESS_SQL = f"""
SELECT id, name, created_at AS createdAt, updated_at AS updatedAt, size, pushed_at AS pushedAt, html_url AS htmlUrl,
       stargazers_count AS stargazersCount, language, forks, open_issues AS openIssues, watchers, owner
FROM ({_first_copies_sql(_TOPIC)}) r
WHERE size >= 0 AND "timestamp" <= (SELECT max("timestamp") FROM repo_updates) - INTERVAL 48 HOURS
  AND NOT EXISTS (SELECT 1 FROM repo_catalog c WHERE c.id = r.id AND c.owner = r.owner)
"""
