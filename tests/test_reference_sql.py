"""Each exact query against its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from row_checks import assert_same_rows, duck_rows
from repolens import jobs
from repolens.functions import urls
from repolens.operators import clean, joins, parse, records
from repolens.plans import analytics, audits, history, ingest, listing_pass, refresh, reports, sync
from repolens.sources import fetch, orgs
from repolens.streaming import aggregates, lateness, restarts

CASES = [
    (jobs.run_lang_repo_count, reports.LANG_REPO_COUNT_SQL),
    (jobs.run_org_avg_stats, reports.ORG_AVG_STATS_SQL),
    (jobs.run_repo_count_by_year, reports.REPO_COUNT_BY_YEAR_SQL),
    (jobs.run_max_stars_per_lang, reports.MAX_STARS_PER_LANG_SQL),
    (jobs.run_forks_open_issues_by_year, reports.FORKS_OPEN_ISSUES_BY_YEAR_SQL),
    (jobs.run_repo_yearly_summary, reports.REPO_YEARLY_SUMMARY_SQL),
    (jobs.run_star_histogram, analytics.STAR_HISTOGRAM_SQL),
    (jobs.run_median_stars_per_language, analytics.MEDIAN_STARS_PER_LANGUAGE_SQL),
    (jobs.run_distinct_languages_per_owner, analytics.DISTINCT_LANGUAGES_PER_OWNER_SQL),
    (jobs.run_repos_by_last_push_year, analytics.REPOS_BY_LAST_PUSH_YEAR_SQL),
    (jobs.run_cumulative_repos_by_year, analytics.CUMULATIVE_REPOS_BY_YEAR_SQL),
    (jobs.run_owner_engagement_ratios, analytics.OWNER_ENGAGEMENT_RATIOS_SQL),
    (jobs.run_name_collisions_case_insensitive, analytics.NAME_COLLISIONS_CASE_INSENSITIVE_SQL),
    (jobs.run_top_starred_per_language, analytics.TOP_STARRED_PER_LANGUAGE_SQL),
    (jobs.run_top_owners_by_stars, analytics.TOP_OWNERS_BY_STARS_SQL),
    (jobs.run_language_mix_per_owner, analytics.LANGUAGE_MIX_PER_OWNER_SQL),
    (jobs.run_language_year_rollup, analytics.LANGUAGE_YEAR_ROLLUP_SQL),
    (jobs.run_year_prefix_audit, audits.YEAR_PREFIX_AUDIT_SQL),
    (jobs.run_catalog_duplicate_rows, audits.CATALOG_DUPLICATE_ROWS_SQL),
    (jobs.run_ids_with_several_owners, audits.IDS_WITH_SEVERAL_OWNERS_SQL),
    (jobs.run_fetch_outcomes_by_org, audits.FETCH_OUTCOMES_BY_ORG_SQL),
    (jobs.run_orgs_without_payload, audits.ORGS_WITHOUT_PAYLOAD_SQL),
    (jobs.run_usable_payloads, fetch.USABLE_PAYLOADS_SQL),
    (jobs.run_read_org_list, orgs.READ_ORG_LIST_SQL),
    (jobs.run_owner_from_url, urls.OWNER_FROM_URL_SQL),
    (jobs.run_owner_from_url_lenient, urls.OWNER_FROM_URL_LENIENT_SQL),
    (jobs.run_owner_rule_disagreements, urls.OWNER_RULE_DISAGREEMENTS_SQL),
    (jobs.run_stale_repositories_by_owner, analytics.STALE_REPOSITORIES_BY_OWNER_SQL),
    (jobs.run_language_share_by_year, analytics.LANGUAGE_SHARE_BY_YEAR_SQL),
    (jobs.run_late_messages, audits.LATE_MESSAGES_SQL),
    (jobs.run_parse_messages, parse.PARSE_MESSAGES_SQL),
    (jobs.run_clean_repository_records, clean.CLEAN_RECORDS_SQL),
    (jobs.run_first_copy_per_id, clean.FIRST_COPY_PER_ID_SQL),
    (jobs.run_messages_to_language_counts, clean.MESSAGES_TO_LANGUAGE_COUNTS_SQL),
    (jobs.run_new_rows_only, joins.NEW_ROWS_ONLY_SQL),
    (jobs.run_batch_ingest_repositories, joins.NEW_ROWS_ONLY_SQL),
    (jobs.run_redelivered_ids, analytics.REDELIVERED_IDS_SQL),
    (jobs.run_star_delta_since_catalog, analytics.STAR_DELTA_SINCE_CATALOG_SQL),
    (jobs.run_trending_repositories, analytics.TRENDING_REPOSITORIES_SQL),
    (jobs.run_quarantine_bad_messages, audits.QUARANTINE_BAD_MESSAGES_SQL),
    (jobs.run_payload_field_inventory, audits.PAYLOAD_FIELD_INVENTORY_SQL),
    (jobs.run_requested_org_mismatch, audits.REQUESTED_ORG_MISMATCH_SQL),
    (jobs.run_ingest_drop_counts, ingest.INGEST_DROP_COUNTS_SQL),
    (jobs.run_collect_and_publish, ingest.COLLECT_AND_PUBLISH_SQL),
    (jobs.run_refresh_reports, ingest.REFRESH_REPORTS_SQL),
    (jobs.run_compact_catalog, ingest.COMPACT_CATALOG_SQL),
    (jobs.run_dedupe_catalog, ingest.DEDUPE_CATALOG_SQL),
    (jobs.run_upsert_latest_metrics, ingest.UPSERT_LATEST_METRICS_SQL),
    (jobs.run_publish_and_ingest, ingest.PUBLISH_AND_INGEST_SQL),
    (jobs.run_hourly_message_volume, aggregates.HOURLY_MESSAGE_VOLUME_SQL),
    (jobs.run_ingest_restart_from_checkpoint, restarts.INGEST_RESTART_FROM_CHECKPOINT_SQL),
    (jobs.run_ingest_replay_fresh_state, restarts.INGEST_REPLAY_FRESH_STATE_SQL),
    (jobs.run_stream_ingest_with_lateness, lateness.INGEST_WITH_LATENESS_SQL),
    (jobs.run_listing_pass_to_reports, ingest.LISTING_PASS_TO_REPORTS_SQL),
    (jobs.run_repository_history, history.REPOSITORY_HISTORY_SQL),
    (jobs.run_vanished_repositories, history.VANISHED_REPOSITORIES_SQL),
    (jobs.run_ingest_retry_after_failed_append, restarts.INGEST_RETRY_AFTER_FAILED_APPEND_SQL),
    (jobs.run_ingest_both_topics, ingest.INGEST_BOTH_TOPICS_SQL),
    (jobs.run_refresh_reports_after_ingest, refresh.REFRESH_AFTER_INGEST_SQL),
    (jobs.run_resume_listing_pass, listing_pass.RESUME_LISTING_PASS_SQL),
    (jobs.run_values_lost_in_parsing, audits.VALUES_LOST_IN_PARSING_SQL),
    (jobs.run_former_address_redirects, history.FORMER_ADDRESS_REDIRECTS_SQL),
    (jobs.run_weekly_owner_stars, history.WEEKLY_OWNER_STARS_SQL),
    (jobs.run_sync_repository_table, sync.SYNC_REPOSITORY_TABLE_SQL),
    (jobs.run_normalize_records, records.NORMALIZE_RECORDS_SQL),
    (jobs.run_export_records, records.EXPORT_RECORDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__[4:] for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, job, sql, folder):
    data_dir = request.getfixturevalue(folder)
    actual = job(spark, data_dir).collect()
    assert_same_rows(actual, duck_rows(sql, data_dir))



def test_late_messages_across_small_blocks(spark):
    from messages import message_rows

    from repolens.schema import MESSAGE_SCHEMA

    # Made-up producer minutes per offset, out of order within and across blocks of 3.
    minutes = {0: [5, 9, 7, 8, 20, 3, 21, 22, 19, 30], 1: [1, 2, 3, 0, 4]}
    rows = []
    for partition, times in minutes.items():
        rows += message_rows(["[]"] * len(times), partition=partition, minutes=times)
    df = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    got = sorted((r.partition, r.offset, r.lateSeconds) for r in audits.late_messages(df, block=3).collect())
    expected = []
    for partition, times in minutes.items():
        for offset, minute in enumerate(times):
            before = max(times[:offset], default=None)
            if before is not None and minute < before:
                expected.append((partition, offset, (before - minute) * 60.0))
    assert got == sorted(expected) and got
