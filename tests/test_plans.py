"""Physical plan shapes: native expressions, pruned scans, limits before shuffles."""

from __future__ import annotations

from repolens import jobs
from repolens.plans import reports
from repolens.sources.tables import load


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scans(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if "FileScan parquet" in line]


def test_cleaning_runs_without_python_and_parses_once(spark, small_dir):
    plan = _plan(jobs.run_clean_repository_records(spark, small_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert plan.count("from_json(") == 1


def test_reports_read_only_the_columns_they_use(spark, small_dir):
    catalog = load(spark, small_dir, "repo_catalog")
    for report, columns in [
        (reports.lang_repo_count, "struct<language:string>"),
        (reports.org_avg_stats, "struct<stargazersCount:int,forks:int,owner:string>"),
        (reports.repo_count_by_year, "struct<createdAt:string>"),
    ]:
        (scan,) = _scans(_plan(report(catalog)))
        assert f"ReadSchema: {columns}" in scan


def test_anti_join_reads_only_the_stored_keys(spark, small_dir):
    scans = _scans(_plan(jobs.run_new_rows_only(spark, small_dir)))
    catalog = [s for s in scans if "repo_catalog" in s]
    assert catalog and all("ReadSchema: struct<id:bigint,owner:string>" in s for s in catalog)


def test_top_rows_are_limited_before_the_shuffle(spark, small_dir):
    plan = _plan(jobs.run_top_starred_per_language(spark, small_dir))
    exchange = plan.index("Exchange hashpartitioning(language")
    assert "WindowGroupLimit" in plan[exchange:], "a partial group limit must feed the shuffle"
    trending = _plan(jobs.run_trending_repositories(spark, small_dir))
    assert "TakeOrderedAndProject" in trending


def test_reports_aggregate_before_the_shuffle(spark, small_dir):
    plan = _plan(reports.repo_yearly_summary(load(spark, small_dir, "repo_catalog")))
    assert "partial_sum" in plan


def test_owner_is_not_parsed_inside_filters(spark, small_dir):
    plan = _plan(jobs.run_clean_repository_records(spark, small_dir))
    filters = [line for line in plan.splitlines() if "Filter" in line]
    assert filters and not any("regexp_extract" in line for line in filters)


def test_streaming_first_copies_run_without_python(spark, small_dir):
    from repolens.streaming.ingest import stream_clean

    plan = stream_clean(jobs._topic_stream(spark, small_dir))._jdf.queryExecution().analyzed().toString()
    assert "Aggregate" in plan and "Python" not in plan and "TransformWithState" not in plan


def test_payloads_are_parsed_once_by_merges_and_counts(spark, small_dir):
    from repolens.operators.parse import parse_messages
    from repolens.plans import ingest
    from repolens.sources.tables import load_messages

    stored, records = load(spark, small_dir, "repo_catalog"), parse_messages(load_messages(spark, small_dir))
    for df in (ingest.upsert_latest_metrics(stored, records), ingest.ingest_drop_counts(records, stored)):
        assert _plan(df).split("== Initial Plan ==")[0].count("from_json(") == 1


def test_lateness_state_is_a_native_aggregation(spark, small_dir):
    from repolens.streaming.lateness import changed_winners

    plan = changed_winners(jobs._topic_stream(spark, small_dir))._jdf.queryExecution().analyzed().toString()
    assert "Aggregate" in plan and "Python" not in plan
