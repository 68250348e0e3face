"""The repository table in loads: retries, pruned look-ups of keys, and refreshes from appended rows."""

from __future__ import annotations

import json
import os
import re

import pytest
from pyspark.sql import functions as F

from messages import message_rows, record, write_delivery
from repolens.plans import refresh, reports
from repolens.schema import REPOSITORY_COLUMNS, REPOSITORY_SCHEMA
from repolens.sources.keys import StoredKeys
from repolens.sources.tables import append_load, loads_of, read_loads, read_table, write_clustered
from repolens.sources.topic import read_message_stream
from repolens.streaming.aggregates import RunningTotals, latest_totals
from repolens.streaming.ingest import read_batch_log, start_ingest
from repolens.streaming.restarts import breaking_append, run_until_read


def _rows(spark, ids, owner="a", stars=1):
    """Invented stored rows."""
    values = [(i, f"r{i}", "2020-01-01", None, 1, None, f"https://codehub.example/{owner}/r{i}", stars, "Go", 1, 0, 1, owner) for i in ids]
    return spark.createDataFrame(values, REPOSITORY_SCHEMA)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_an_append_that_breaks_half_way_is_completed(spark, tmp_folder):
    topic, table = f"{tmp_folder}/topic", f"{tmp_folder}/table"
    # Made-up deliveries: the first micro-batch has one new row, so the second is the one that breaks.
    deliveries = [[record(1)], [record(i, owner="b") for i in range(2, 9)], [record(3, owner="c"), record(9)]]
    for i, records in enumerate(deliveries):
        write_delivery(spark, topic, f"d{i}", message_rows([records], start_offset=i))
    owners = RunningTotals(f"{tmp_folder}/owners", ["owner"], counts=["repos"])
    append = breaking_append()

    def start():
        stream = read_message_stream(spark, f"{topic}/*/*.parquet", options={"maxFilesPerTrigger": "1"})
        return start_ingest(
            stream, table, f"{tmp_folder}/ckpt", f"{tmp_folder}/counters", listeners=(owners,), trigger={"availableNow": True}, append=append
        )

    assert run_until_read(start) == 1
    stored = sorted((r.id, r.owner) for r in spark.read.parquet(table).collect())
    assert stored == [(1, "a"), *[(i, "b") for i in range(2, 9)], (9, "a")]
    assert sorted(tuple(r) for r in latest_totals(spark, f"{tmp_folder}/owners", ["owner"]).collect()) == [("a", 2), ("b", 7)]
    counters = sorted((r.batch_id, r.rows_inserted) for r in read_batch_log(spark, f"{tmp_folder}/counters").collect())
    assert counters == [(0, 1), (1, 7), (2, 1)]


def test_an_id_is_stored_once_when_the_clock_steps_back(spark, tmp_folder):
    topic, table, checkpoint = f"{tmp_folder}/topic", f"{tmp_folder}/table", f"{tmp_folder}/ckpt"
    write_delivery(spark, topic, "d0", message_rows([[record(1, owner="a")]]))

    def fail(rows, table, load):
        raise RuntimeError("made up: stops the first micro-batch before it is done")

    def run(**options):
        stream = read_message_stream(spark, f"{topic}/*/*.parquet")
        start_ingest(stream, table, checkpoint, trigger={"availableNow": True}, **options).awaitTermination()

    with pytest.raises(Exception, match="made up"):
        run(append=fail)
    # The first micro-batch gets a time one hour ahead of all later ones.
    log = f"{checkpoint}/offsets/0"
    with open(log) as file:
        lines = file.read().split("\n")
    times = json.loads(lines[1])
    times["batchTimestampMs"] += 3_600_000
    with open(log, "w") as file:
        file.write("\n".join([lines[0], json.dumps(times), *lines[2:]]))
    os.remove(f"{checkpoint}/offsets/.0.crc")
    run()
    write_delivery(spark, topic, "d1", message_rows([[record(1, owner="b"), record(2, owner="b")]], start_offset=1))
    run()
    assert sorted((r.id, r.owner) for r in spark.read.parquet(table).collect()) == [(1, "a"), (2, "b")]


def test_only_the_key_folders_of_the_given_ids_are_read(spark, tmp_folder):
    table, base = f"{tmp_folder}/table", f"{tmp_folder}/base"
    _rows(spark, range(0, 500)).write.parquet(base)
    append_load(_rows(spark, range(500, 900)), table, "one")
    keys = StoredKeys(spark, f"{tmp_folder}/keys", table, (base,), buckets=16)
    keys.catch_up()
    append_load(_rows(spark, [900], owner="b"), table, "two")
    keys.catch_up()
    ids = spark.createDataFrame([(7,), (900,)], "id long")
    buckets = [r[0] for r in ids.select(keys.bucket()).distinct().collect()]
    found = keys.among(buckets)
    plan = _plan(found)
    assert re.search(r"PartitionFilters: \[.*bucket", plan)
    assert len(found.inputFiles()) > len(buckets) and found.count() < 901 * 4 / 16
    assert sorted(tuple(r) for r in found.join(ids, "id").collect()) == [(7, "a"), (900, "b")]
    assert keys.among(buckets, but="two").where("id = 900").count() == 0
    # Nothing is indexed twice.
    files = set(keys.among(range(16)).inputFiles())
    keys.catch_up()
    assert set(keys.among(range(16)).inputFiles()) == files and keys.among(range(16)).count() == 901


def test_a_refresh_reads_appended_rows_only_and_equals_a_full_one(spark, tmp_folder):
    table, state = f"{tmp_folder}/table", f"{tmp_folder}/state"
    loads = [_rows(spark, range(5), stars=3), _rows(spark, range(5, 9), owner="b", stars=None), _rows(spark, [1, 20], owner="b", stars=9)]
    for number, rows in enumerate(loads):
        append_load(rows, table, f"load-{number}")
        reports_in = lambda name: f"{tmp_folder}/{number}/{name}"
        assert refresh.refresh_from_appended(spark, table, state, reports_in) == number + 1
        full = read_table(spark, table, REPOSITORY_COLUMNS)
        for name, report in reports.REPORTS.items():
            expected = report(full)
            found = spark.read.parquet(reports_in(name)).select(*expected.columns)
            assert sorted(map(tuple, found.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str), name
    assert refresh.refresh_from_appended(spark, table, state, reports_in) == 3
    added = read_loads(spark, table, ["load-2"])
    assert "PartitionFilters: [isnotnull(load" in _plan(added) and added.count() == 2
    assert loads_of(spark, table) == {"load-0", "load-1", "load-2"}


def test_a_table_without_loads_keeps_its_layout(spark, tmp_folder):
    topic, table = f"{tmp_folder}/topic", f"{tmp_folder}/table"
    _rows(spark, [1, 2]).write.parquet(table)
    write_delivery(spark, topic, "d0", message_rows([[record(1), record(3)]]))
    for run in range(2):
        stream = read_message_stream(spark, f"{topic}/*/*.parquet")
        start_ingest(stream, table, f"{tmp_folder}/ckpt-{run}", trigger={"availableNow": True}).awaitTermination()
    assert sorted(r["id"] for r in spark.read.parquet(table).collect()) == [1, 2, 3] and not loads_of(spark, table)


def test_catalog_tables_are_kept_in_loads_too(spark, tmp_folder):
    name = f"repositories_{os.path.basename(tmp_folder).replace('-', '_')}"
    append_load(_rows(spark, [1, 2]), name, "one")
    append_load(_rows(spark, [3]).select(*reversed(REPOSITORY_COLUMNS)), name, "two")
    assert loads_of(spark, name) == {"one", "two"}
    assert [r["id"] for r in read_loads(spark, name, ["two"], ["id"]).collect()] == [3]


def _rows_scanned(df) -> int:
    """Rows that the file scan of ``df`` read, after row groups were skipped."""
    df.collect()
    node = df._jdf.queryExecution().executedPlan()
    while node.children().size():
        node = node.children().head()
    return node.metrics().get("numOutputRows").get().value()


def test_a_look_up_in_a_clustered_table_skips_most_rows(spark, tmp_folder):
    owners = spark.range(200_000).select((F.col("id") * 7919 % 1_000_003).alias("id"), F.concat(F.lit("o"), F.col("id") % 300).alias("owner"))
    write_clustered(owners, f"{tmp_folder}/clustered", group_bytes=64 << 10)
    table = spark.read.parquet(f"{tmp_folder}/clustered")
    for condition, rows in (("owner = 'o17'", 667), (f"id = {7919 * 1234 % 1_000_003}", 1)):
        found = table.where(condition)
        assert found.count() == rows
        assert _rows_scanned(table.where(condition)) < 200_000 / 4
