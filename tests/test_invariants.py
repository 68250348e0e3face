"""Laws that tie the queries together, and accuracy of the approximate queries."""

from __future__ import annotations

import math
import os
from collections import Counter

from pyspark.sql import functions as F

import bruteforce as bf
from row_checks import assert_same_rows
from repolens import jobs
from repolens.functions.urls import owner_from_url
from repolens.plans import ingest, reports
from repolens.sources.tables import load


def test_counts_sum_to_table_size(spark, small_dir):
    n = load(spark, small_dir, "repo_catalog").count()
    assert sum(r["count"] for r in jobs.run_lang_repo_count(spark, small_dir).collect()) == n
    assert sum(r["count"] for r in jobs.run_repo_count_by_year(spark, small_dir).collect()) == n
    rollup = jobs.run_language_year_rollup(spark, small_dir).collect()
    assert [r["count"] for r in rollup if r["level"] == 2] == [n]


def test_yearly_summary_adds_up_to_yearly_totals(spark, odd_dir):
    summary = jobs.run_repo_yearly_summary(spark, odd_dir).groupBy("year").sum("totalForks", "totalOpenIssues")
    by_year = jobs.run_forks_open_issues_by_year(spark, odd_dir)
    assert_same_rows(summary.collect(), by_year.collect())


def test_drop_counts_account_for_every_record(spark, odd_dir):
    stages = {r.stage: r.records for r in jobs.run_ingest_drop_counts(spark, odd_dir).collect()}
    assert stages["parsed"] == sum(v for k, v in stages.items() if k != "parsed")
    assert stages["inserted"] == jobs.run_new_rows_only(spark, odd_dir).count()
    assert stages["parsed"] == jobs.run_parse_messages(spark, odd_dir).count()


def test_language_shares_sum_to_one(spark, odd_dir):
    for row in jobs.run_language_mix_per_owner(spark, odd_dir).groupBy("owner").sum("share").collect():
        assert math.isclose(row[1], 1.0, rel_tol=1e-9)


def test_batch_ingest_is_idempotent(spark, odd_dir, tmp_folder):
    table = f"{tmp_folder}/repositories"
    load(spark, odd_dir, "repo_catalog").write.parquet(table)
    messages = load(spark, odd_dir, "repo_messages")
    first = ingest.ingest_messages(messages, table)
    assert_same_rows(first.collect(), jobs.run_new_rows_only(spark, odd_dir).collect())
    assert ingest.ingest_messages(messages, table).count() == 0
    assert spark.read.parquet(table).count() == load(spark, odd_dir, "repo_catalog").count() + first.count()


def test_ingest_into_absent_table_creates_it_only_when_rows_exist(spark, small_dir, tmp_folder):
    messages = load(spark, small_dir, "repo_messages")
    assert ingest.ingest_messages(messages.limit(0), f"{tmp_folder}/empty").count() == 0
    assert not os.path.exists(f"{tmp_folder}/empty")
    created = ingest.ingest_messages(messages, f"{tmp_folder}/fresh")
    assert created.count() == jobs.run_clean_repository_records(spark, small_dir).count()


def test_stream_and_batch_ingest_agree(spark, small_dir):
    assert_same_rows(
        jobs.run_stream_ingest_repositories(spark, small_dir).collect(),
        jobs.run_batch_ingest_repositories(spark, small_dir).collect(),
    )


def test_stream_first_seen_equals_batch_first_copies(spark, small_dir):
    assert_same_rows(
        jobs.run_stream_first_seen_ids(spark, small_dir).collect(),
        jobs.run_first_copy_per_id(spark, small_dir).collect(),
    )


def test_running_totals_equal_batch_totals(spark, small_dir):
    new = jobs.run_new_rows_only(spark, small_dir)
    assert_same_rows(jobs.run_stream_language_counts(spark, small_dir).collect(), reports.lang_repo_count(new).collect())
    owner_totals = new.groupBy("owner").agg(F.count(F.lit(1)), F.sum("stargazersCount"))
    assert_same_rows(jobs.run_stream_owner_totals(spark, small_dir).collect(), owner_totals.collect())


def test_hourly_volume_counts_every_message(spark, small_dir):
    rows = bf.read_rows(f"{small_dir}/repo_messages.parquet")
    expected = {}
    for m in rows:
        hour = m["timestamp"].replace(minute=0, second=0, microsecond=0)
        count, size = expected.get(hour, (0, 0))
        expected[hour] = (count + 1, size + (len(m["value"]) if m["value"] is not None else 0))
    got = {r.window_start: (r.messages, r.bytes) for r in jobs.run_hourly_message_volume(spark, small_dir).collect()}
    assert {k.replace(tzinfo=None) if k.tzinfo else k: v for k, v in got.items()} == {
        k.replace(tzinfo=None): v for k, v in expected.items()
    }


def test_compact_and_dedupe_round_trip(spark, odd_dir):
    stored = load(spark, odd_dir, "repo_catalog")
    compacted = jobs.run_compact_catalog(spark, odd_dir)
    assert compacted.exceptAll(stored).count() == 0 and stored.exceptAll(compacted).count() == 0
    assert compacted.schema == stored.schema
    assert len([f for f in compacted.inputFiles() if f.endswith(".parquet")]) == 1
    deduped = jobs.run_dedupe_catalog(spark, odd_dir)
    assert deduped.count() == stored.distinct().count()
    assert deduped.exceptAll(stored.distinct()).count() == 0


def test_upsert_keeps_one_row_per_key(spark, odd_dir):
    merged = jobs.run_upsert_latest_metrics(spark, odd_dir)
    assert merged.count() == merged.select("id", "owner").distinct().count()
    stored_keys = load(spark, odd_dir, "repo_catalog").select("id", "owner").distinct()
    assert stored_keys.exceptAll(merged.select("id", "owner")).count() == 0


def test_distinct_ids_per_owner_are_exact(spark, small_dir):
    owner = F.coalesce(owner_from_url("html_url"), F.lit("unknown"))
    delivered = jobs._records(spark, small_dir).where("id IS NOT NULL").select("id", owner.alias("owner")).collect()
    pairs = {(r["id"], r["owner"]) for r in [*delivered, *load(spark, small_dir, "repo_catalog").select("id", "owner").collect()]}
    truth = Counter(owner for _, owner in pairs)
    assert {r.owner: r.approxIds for r in jobs.run_approx_distinct_ids_per_owner(spark, small_dir).collect()} == truth


def test_approx_quartiles_within_rank_tolerance(spark, small_dir):
    values = {}
    for r in bf.read_rows(f"{small_dir}/repo_catalog.parquet"):
        if r["stargazersCount"] is not None:
            values.setdefault(r["language"], []).append(r["stargazersCount"])
    for row in jobs.run_approx_star_quantiles_per_language(spark, small_dir).collect():
        vals = sorted(values[row.language])
        n = len(vals)
        assert row.n == n
        for q, got in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks, "value must be present"
            assert min(abs(k - q * n) for k in ranks) <= max(1.0, 0.01 * n)


def test_refresh_writes_each_report_whole(spark, odd_dir, tmp_folder):
    repos = load(spark, odd_dir, "repo_catalog")
    counts = {r.table_name: r.row_count for r in reports.refresh_reports(repos, lambda n: f"{tmp_folder}/{n}").collect()}
    assert set(counts) == set(reports.REPORTS)
    for name, report in reports.REPORTS.items():
        written = spark.read.parquet(f"{tmp_folder}/{name}")
        expected = report(repos)
        assert written.columns == expected.columns
        assert_same_rows(written.collect(), expected.collect())
        assert counts[name] == expected.count()


def test_ingest_against_a_read_only_base_snapshot(spark, small_dir, tmp_folder):
    base = f"{small_dir}/repo_catalog.parquet"
    table = f"{tmp_folder}/appended"
    messages = load(spark, small_dir, "repo_messages")
    first = ingest.ingest_messages(messages, table, (base,))
    assert_same_rows(first.collect(), jobs.run_new_rows_only(spark, small_dir).collect())
    assert ingest.ingest_messages(messages, table, (base,)).count() == 0
    assert spark.read.parquet(table).count() == first.count()


def test_ingest_into_a_catalog_table(spark, small_dir, tmp_folder):
    name = f"repos_{os.path.basename(tmp_folder).replace('-', '_')}"
    load(spark, small_dir, "repo_catalog").write.option("path", f"{tmp_folder}/repos").saveAsTable(name)
    messages = load(spark, small_dir, "repo_messages")
    first = ingest.ingest_messages(messages, name).count()
    assert first == jobs.run_new_rows_only(spark, small_dir).count()
    assert ingest.ingest_messages(messages, name).count() == 0
    assert spark.table(name).count() == load(spark, small_dir, "repo_catalog").count() + first


def test_compaction_merges_small_files(spark, odd_dir, tmp_folder):
    from repolens.sources.tables import register_table

    stored = load(spark, odd_dir, "repo_catalog")
    stored.repartition(20).write.parquet(f"{tmp_folder}/v0")
    name = f"many_{os.path.basename(tmp_folder).replace('-', '_')}"
    register_table(spark, name, f"{tmp_folder}/v0")
    before = [f for f in spark.table(name).inputFiles() if f.endswith(".parquet")]
    compacted = ingest.compact_table(spark, name, f"{tmp_folder}/v0", f"{tmp_folder}/v1")
    after = [f for f in compacted.inputFiles() if f.endswith(".parquet")]
    assert len(before) == 20 and len(after) == 1
    assert compacted.exceptAll(stored).count() == 0 and stored.exceptAll(compacted).count() == 0
    assert spark.read.parquet(f"{tmp_folder}/v0").count() == stored.count()


def test_a_large_table_is_compacted_by_several_tasks(spark, tmp_folder):
    from repolens.sources.tables import register_table

    # An empty file that claims 300 MB stands for a large table's size.
    os.makedirs(f"{tmp_folder}/large")
    with open(f"{tmp_folder}/large/part", "wb") as f:
        f.truncate(300 << 20)
    name = f"large_{os.path.basename(tmp_folder).replace('-', '_')}"
    spark.range(100).write.parquet(f"{tmp_folder}/v0")
    register_table(spark, name, f"{tmp_folder}/v0")
    compacted = ingest.compact_table(spark, name, f"{tmp_folder}/large", f"{tmp_folder}/v1")
    assert sorted(r["id"] for r in compacted.collect()) == list(range(100))
    assert len([f for f in compacted.inputFiles() if f.endswith(".parquet")]) == 3
