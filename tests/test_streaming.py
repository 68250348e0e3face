"""Streaming ingest scenarios: redelivery, bad first copies, owner changes, restarts."""

from __future__ import annotations

import os

import pytest

from messages import message_rows, record, write_delivery
from repolens.sources.tables import table_exists
from repolens.sources.topic import read_message_stream
from repolens.streaming.ingest import read_batch_log, start_ingest


def _run(spark, topic, table, checkpoint, counters=None):
    stream = read_message_stream(spark, f"{topic}/*/*.parquet", options={"maxFilesPerTrigger": "1"})
    query = start_ingest(stream, table, checkpoint, counters=counters, trigger={"availableNow": True})
    query.awaitTermination()


def _table(spark, table):
    if not table_exists(spark, table):
        return None
    return sorted((r.id, r.owner, r.size) for r in spark.read.parquet(table).collect())


def _deliver_and_run(spark, tmp, batches, checkpoint="ckpt"):
    topic, table = f"{tmp}/topic", f"{tmp}/table"
    offset = 0
    for i, payloads in enumerate(batches):
        write_delivery(spark, topic, f"d{i}", message_rows(payloads, start_offset=offset))
        offset += len(payloads)
    _run(spark, topic, table, f"{tmp}/{checkpoint}")
    return _table(spark, table)


def test_redelivery_keeps_first_copy(spark, tmp_folder):
    assert _deliver_and_run(spark, tmp_folder, [[[record(1, size=5)]], [[record(1, size=9)]]]) == [(1, "a", 5)]


def test_invalid_first_copy_claims_its_id(spark, tmp_folder):
    batches = [[[record(1, size=-1), record(2, size=5)]], [[record(1, size=9)]]]
    assert _deliver_and_run(spark, tmp_folder, batches) == [(2, "a", 5)]


def test_incomplete_first_copy_claims_nothing(spark, tmp_folder):
    batches = [[[record(1, url=False)]], [[record(1, size=9)]]]
    assert _deliver_and_run(spark, tmp_folder, batches) == [(1, "a", 9)]


def test_owner_change_within_a_run(spark, tmp_folder):
    batches = [[[record(1, owner="a")]], [[record(1, owner="b")]]]
    assert _deliver_and_run(spark, tmp_folder, batches) == [(1, "a", 5)]


def test_earliest_copy_wins_within_a_micro_batch(spark, tmp_folder):
    topic, table = f"{tmp_folder}/topic", f"{tmp_folder}/table"
    # Offset 0 carries the later timestamp: arrival order is by producer time first.
    rows = message_rows([[record(1, size=7)], [record(1, size=3)]], minutes=[10, 5])
    write_delivery(spark, topic, "d0", rows)
    _run(spark, topic, table, f"{tmp_folder}/ckpt")
    assert _table(spark, table) == [(1, "a", 3)]


def test_owner_change_with_fresh_state_stores_both(spark, tmp_folder):
    topic, table = f"{tmp_folder}/topic", f"{tmp_folder}/table"
    write_delivery(spark, topic, "d0", message_rows([[record(1, owner="a")]]))
    _run(spark, topic, table, f"{tmp_folder}/ckpt-1")
    other = f"{tmp_folder}/topic2"
    write_delivery(spark, other, "d0", message_rows([[record(1, owner="b")]]))
    _run(spark, other, table, f"{tmp_folder}/ckpt-2")
    assert _table(spark, table) == [(1, "a", 5), (1, "b", 5)]


def test_replay_with_fresh_state_inserts_nothing_twice(spark, tmp_folder):
    topic, table = f"{tmp_folder}/topic", f"{tmp_folder}/table"
    write_delivery(spark, topic, "d0", message_rows([[record(1)]]))
    _run(spark, topic, table, f"{tmp_folder}/ckpt-1")
    _run(spark, topic, table, f"{tmp_folder}/ckpt-2")
    assert _table(spark, table) == [(1, "a", 5)]


def test_restart_from_checkpoint_resumes(spark, tmp_folder):
    topic, table = f"{tmp_folder}/topic", f"{tmp_folder}/table"
    write_delivery(spark, topic, "d0", message_rows([[record(1, owner="a")]]))
    _run(spark, topic, table, f"{tmp_folder}/ckpt")
    write_delivery(spark, topic, "d1", message_rows([[record(1, owner="b"), record(2, size=1)]], start_offset=1))
    _run(spark, topic, table, f"{tmp_folder}/ckpt")
    assert _table(spark, table) == [(1, "a", 5), (2, "a", 1)]


def test_empty_batch_does_not_create_the_table(spark, tmp_folder):
    table = f"{tmp_folder}/table"
    assert _deliver_and_run(spark, tmp_folder, [["[]"]]) is None
    assert not os.path.exists(table)


def test_counters_per_micro_batch(spark, tmp_folder):
    topic, table, counters = f"{tmp_folder}/topic", f"{tmp_folder}/table", f"{tmp_folder}/counters"
    write_delivery(spark, topic, "d0", message_rows([[record(1), record(2)]]))
    write_delivery(spark, topic, "d1", message_rows([[record(2), record(3)]], start_offset=1))
    _run(spark, topic, table, f"{tmp_folder}/ckpt", counters)
    got = sorted((r.batch_id, r.rows_received, r.rows_inserted) for r in read_batch_log(spark, counters).collect())
    assert got == [(0, 2, 2), (1, 1, 1)]



def test_hourly_volume_keeps_late_messages(spark, tmp_folder):
    from repolens.streaming.aggregates import latest_totals, start_hourly_volume

    topic = f"{tmp_folder}/topic"
    write_delivery(spark, topic, "d0", message_rows(["[]", "[]"], minutes=[3000, 3010]))
    # A message stamped 47 hours before the newest one arrives in a later micro-batch.
    write_delivery(spark, topic, "d1", message_rows(["[1]"], start_offset=2, minutes=[3000 - 47 * 60]))
    stream = read_message_stream(spark, f"{topic}/*/*.parquet", options={"maxFilesPerTrigger": "1"})
    start_hourly_volume(stream, f"{tmp_folder}/volume", f"{tmp_folder}/ckpt", trigger={"availableNow": True}).awaitTermination()
    got = sorted((r.messages, r.bytes) for r in latest_totals(spark, f"{tmp_folder}/volume", ["window_start"]).collect())
    assert got == [(1, 3), (2, 4)]


@pytest.mark.parametrize("snapshot_every", [1, 2, 100])
def test_running_totals_accumulate_over_micro_batches(spark, tmp_folder, snapshot_every):
    from repolens.streaming.aggregates import RunningTotals, latest_totals

    topic, table = f"{tmp_folder}/topic", f"{tmp_folder}/table"
    write_delivery(spark, topic, "d0", message_rows([[record(1, owner="a", stars=3), record(2, owner="b", stars=None)]]))
    write_delivery(spark, topic, "d1", message_rows([[record(3, owner="a", stars=4), record(1, owner="a")]], start_offset=1))
    write_delivery(spark, topic, "d2", message_rows([[record(4, owner="b", stars=5)]], start_offset=2))
    totals = RunningTotals(
        f"{tmp_folder}/owners", ["owner"], counts=["repos"], sums={"stars": "stargazersCount"}, snapshot_every=snapshot_every
    )
    stream = read_message_stream(spark, f"{topic}/*/*.parquet", options={"maxFilesPerTrigger": "1"})
    start_ingest(stream, table, f"{tmp_folder}/ckpt", listeners=(totals,), trigger={"availableNow": True}).awaitTermination()
    got = sorted(tuple(r) for r in latest_totals(spark, f"{tmp_folder}/owners", ["owner"]).collect())
    assert got == [("a", 2, 7), ("b", 2, 5)]


def test_a_retried_batch_keeps_its_counters_and_adds_nothing(spark, tmp_folder, small_dir):
    from repolens.jobs import run_clean_repository_records
    from repolens.streaming.ingest import AppendNewRows

    rows = run_clean_repository_records(spark, small_dir).limit(50).checkpoint()
    handler = AppendNewRows(f"{tmp_folder}/table", f"{tmp_folder}/counters")
    for _ in range(2):
        handler(rows, 0)
    assert spark.read.parquet(f"{tmp_folder}/counters/batch_id=0").first()["rows_inserted"] == 50
    assert spark.read.parquet(f"{tmp_folder}/table").count() == 50


def test_an_invalid_message_does_not_stop_the_ingest(spark):
    from repolens.operators.parse import parse_messages

    # Made up: the first message is not valid UTF-8.
    good = b'[{"id": 1, "name": "a", "html_url": "https://h.example/o/a"}]'
    rows = [(0, i, None, 0, "t", None, bytearray(v)) for i, v in enumerate((b"[\xff\xfe", good, b"[{'id': 2}]"))]
    messages = spark.createDataFrame(rows, "partition int, offset long, timestamp timestamp, timestampType int, topic string, key binary, value binary")
    assert [r["id"] for r in parse_messages(messages).collect()] == [1]


def _run_with_lateness(spark, topic, table, checkpoint):
    from repolens.streaming.lateness import start_ingest_with_lateness

    stream = read_message_stream(spark, f"{topic}/*/*.parquet", options={"maxFilesPerTrigger": "1"})
    start_ingest_with_lateness(stream, table, checkpoint, trigger={"availableNow": True}).awaitTermination()


def test_a_late_copy_with_an_earlier_time_wins(spark, tmp_folder):
    topic, table, hours = f"{tmp_folder}/topic", f"{tmp_folder}/table", 60
    # Made-up deliveries: the copy of id 1 that was produced first arrives last, in a run of its own.
    write_delivery(spark, topic, "d0", message_rows([[record(1, owner="b", size=9), record(2)]], minutes=[47 * hours]))
    _run_with_lateness(spark, topic, table, f"{tmp_folder}/ckpt")
    assert _table(spark, table) is None
    write_delivery(spark, topic, "d1", message_rows([[record(1, owner="a", size=7)]], start_offset=1, minutes=[0]))
    # Bad payloads tell the time as well; exactly 48 hours after the winner of id 1, it is due.
    write_delivery(spark, topic, "d2", message_rows(["[bad"], start_offset=2, minutes=[48 * hours]))
    _run_with_lateness(spark, topic, table, f"{tmp_folder}/ckpt")
    assert _table(spark, table) == [(1, "a", 7)]
    # A later copy changes nothing, and what was held is stored in time.
    write_delivery(spark, topic, "d3", message_rows([[record(1, owner="c")]], start_offset=3, minutes=[95 * hours]))
    _run_with_lateness(spark, topic, table, f"{tmp_folder}/ckpt")
    assert _table(spark, table) == [(1, "a", 7), (2, "a", 5)]


def test_a_retried_batch_holds_and_appends_the_same_rows(spark, tmp_folder):
    from repolens.operators.parse import parse_messages
    from repolens.operators.clean import prepare_records
    from repolens.schema import MESSAGE_SCHEMA
    from repolens.streaming.lateness import AppendAfterHold
    from pyspark.sql import functions as F

    def batch(ids, minute):
        messages = spark.createDataFrame(message_rows([[record(i) for i in ids]], minutes=[minute]), MESSAGE_SCHEMA)
        rows = prepare_records(parse_messages(messages)).withColumn("newest", F.col("timestamp"))
        clock = messages.select(F.lit(None).cast("long").alias("id"), F.col("timestamp").alias("newest"))
        return rows.unionByName(clock, allowMissingColumns=True)

    handler = AppendAfterHold(f"{tmp_folder}/table", f"{tmp_folder}/held")
    for number, rows in [(0, batch([1, 2], 0)), (0, batch([1, 2], 0)), (1, batch([3], 3000)), (1, batch([3], 3000))]:
        handler(rows, number)
    assert _table(spark, f"{tmp_folder}/table") == [(1, "a", 5), (2, "a", 5)]
