"""Runnable jobs: each takes a session and the folder holding the input tables.

The folder holds one Parquet file per table (``<name>.parquet``): ``org_lines``,
``fetch_responses``, ``repo_messages``, ``repo_updates``, ``repo_catalog`` and ``repo_nodes``. Jobs that
write tables write under a fresh folder of the session's checkpoint directory and return
a DataFrame of what they wrote or computed. Ingest jobs treat ``repo_catalog`` as the
read-only base of the repository table and append new rows to a folder beside it, so
the stored rows aren't copied. Only jobs that return or report on the whole table start it with
a copy of the stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.functions.urls import owner_from_url, owner_from_url_lenient
from repolens.operators.clean import clean_records, prepare_records
from repolens.operators.dedupe import first_per_key
from repolens.operators.joins import new_rows_only
from repolens.operators.parse import parse_messages
from repolens.operators.records import export_records, normalize_records
from repolens.plans import analytics, audits, history, ingest, models, refresh, reports, sync
from repolens.plans.listing_pass import ListingPass, each_answer_once, header
from repolens.schema import ARRIVAL_ORDER, MESSAGE_SCHEMA, REPOSITORY_COLUMNS, REPOSITORY_SCHEMA
from repolens.sources.fetch import FIRST_PAGE_QUERY, RECORDED, fetch_payloads, replay, usable_payloads, with_recorded_answers
from repolens.sources.orgs import org_list_from_lines
from repolens.sources.tables import (
    append_load,
    load,
    load_messages,
    overwrite_table,
    read_table,
    register_table,
    spread,
    swap_table_location,
    table_exists,
    workspace,
)
from repolens.sources.topic import assign_offsets, publish_payloads, read_message_stream, read_messages
from repolens.streaming.aggregates import RunningTotals, latest_totals, start_first_seen, start_hourly_volume
from repolens.streaming.ingest import read_batch_log, start_ingest, stream_first_copies
from repolens.streaming.lateness import start_ingest_with_lateness
from repolens.streaming.restarts import (
    breaking_append,
    halves_by_offset,
    halves_by_partition,
    ingest_in_two_runs,
    run_until_read,
)

# Name and partition count of the listing topic that published messages go to.
TOPIC_NAME = "repo-listings"
TOPIC_PARTITIONS = 4
#: Listing endpoint of an organization.
LISTING_URL = "https://codehub.example/orgs/%s/repos?" + FIRST_PAGE_QUERY


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "repo_catalog")


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_messages(load_messages(spark, data_dir))


# ---- parsing and cleaning -------------------------------------------------------------


def run_parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records of every message: partition, offset, pos and the twelve fields."""
    return _records(spark, data_dir).drop("timestamp")


def run_clean_repository_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repository-table rows from all messages, one per surviving id."""
    return clean_records(_records(spark, data_dir))


def run_first_copy_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earliest-arriving copy of every id, before the size check."""
    prepared = prepare_records(_records(spark, data_dir)).select(
        "id", *ARRIVAL_ORDER, "owner", "size", "stargazers_count"
    )
    first = first_per_key(prepared, ["id"], ARRIVAL_ORDER)
    return first.select("id", "partition", "offset", "pos", "owner", "size", "stargazers_count")


def run_new_rows_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows whose (id, owner) is not stored yet."""
    return new_rows_only(clean_records(_records(spark, data_dir)), _catalog(spark, data_dir))


def run_messages_to_language_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repositories per language straight from the messages, without a stored table."""
    return reports.lang_repo_count(clean_records(_records(spark, data_dir)))


# ---- reports ----------------------------------------------------------------------------


def _replaced(spark: SparkSession, name: str, report: DataFrame) -> DataFrame:
    """Write the report table ``name`` in the job's folder and return what it now holds."""
    table = f"{workspace(spark, 'reports')}/{name}"
    overwrite_table(report, table)
    return spark.read.parquet(table)


def run_lang_repo_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return _replaced(spark, "lang_repo_count", reports.lang_repo_count(_catalog(spark, data_dir)))


def run_org_avg_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return _replaced(spark, "org_avg_stats", reports.org_avg_stats(_catalog(spark, data_dir)))


def run_repo_count_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return _replaced(spark, "repo_count_by_year", reports.repo_count_by_year(_catalog(spark, data_dir)))


def run_max_stars_per_lang(spark: SparkSession, data_dir: str) -> DataFrame:
    return _replaced(spark, "max_stars_per_lang", reports.max_stars_per_lang(_catalog(spark, data_dir)))


def run_forks_open_issues_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return _replaced(spark, "forks_open_issues_by_year", reports.forks_open_issues_by_year(_catalog(spark, data_dir)))


def run_repo_yearly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _replaced(spark, "repo_yearly_summary", reports.repo_yearly_summary(_catalog(spark, data_dir)))


def run_refresh_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the six report tables under a fresh folder; return their row counts."""
    base = workspace(spark, "reports")
    return reports.refresh_reports(_catalog(spark, data_dir), lambda name: f"{base}/{name}")


# ---- organization list, requests, URLs and records --------------------------------------


def run_read_org_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return org_list_from_lines(load(spark, data_dir, "org_lines"))


def run_usable_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return usable_payloads(load(spark, data_dir, "fetch_responses")).select("request_id", "org", "body")


def run_owner_from_url(spark: SparkSession, data_dir: str) -> DataFrame:
    repos = _catalog(spark, data_dir)
    return repos.select("id", "htmlUrl", owner_from_url("htmlUrl").alias("owner"))


def run_owner_from_url_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    repos = _catalog(spark, data_dir)
    return repos.select("id", "htmlUrl", owner_from_url_lenient("htmlUrl").alias("owner"))


def run_normalize_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_records(load(spark, data_dir, "repo_nodes"))


def run_export_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_records(normalize_records(load(spark, data_dir, "repo_nodes")))


# ---- analytics ----------------------------------------------------------------------------


def run_star_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.star_histogram(_catalog(spark, data_dir))


def run_median_stars_per_language(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.median_stars_per_language(_catalog(spark, data_dir))


def run_distinct_languages_per_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.distinct_languages_per_owner(_catalog(spark, data_dir))


def run_repos_by_last_push_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.repos_by_last_push_year(_catalog(spark, data_dir))


def run_cumulative_repos_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.cumulative_repos_by_year(_catalog(spark, data_dir))


def run_owner_engagement_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.owner_engagement_ratios(_catalog(spark, data_dir))


def run_star_delta_since_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.star_delta_since_catalog(_catalog(spark, data_dir), _records(spark, data_dir))


def run_trending_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    deltas = analytics.star_delta_since_catalog(_catalog(spark, data_dir), _records(spark, data_dir))
    return analytics.trending_repositories(deltas)


def run_name_collisions_case_insensitive(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.name_collisions_case_insensitive(_catalog(spark, data_dir))


def run_redelivered_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.redelivered_ids(parse_messages(load_messages(spark, data_dir)))


def run_top_starred_per_language(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_starred_per_language(_catalog(spark, data_dir))


def run_top_owners_by_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_owners_by_stars(_catalog(spark, data_dir))


def run_language_mix_per_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.language_mix_per_owner(_catalog(spark, data_dir))


def run_language_year_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.language_year_rollup(_catalog(spark, data_dir))


def run_approx_distinct_ids_per_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_distinct_ids_per_owner(_catalog(spark, data_dir), _records(spark, data_dir))


def run_approx_star_quantiles_per_language(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_star_quantiles_per_language(_catalog(spark, data_dir))


def run_stale_repositories_by_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per owner, repositories not pushed for two years before the table's newest push."""
    return analytics.stale_repositories_by_owner(_catalog(spark, data_dir))


def run_language_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each language among repositories created each year."""
    return analytics.language_share_by_year(_catalog(spark, data_dir))


# ---- audits -----------------------------------------------------------------------------


def run_owner_rule_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.owner_rule_disagreements(_catalog(spark, data_dir))


def run_requested_org_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.requested_org_mismatch(spread(load(spark, data_dir, "fetch_responses")))


def run_year_prefix_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.year_prefix_audit(_catalog(spark, data_dir))


def run_catalog_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.catalog_duplicate_rows(_catalog(spark, data_dir))


def run_ids_with_several_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.ids_with_several_owners(_catalog(spark, data_dir))


def run_orgs_without_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    orgs = org_list_from_lines(load(spark, data_dir, "org_lines"))
    return audits.orgs_without_payload(orgs, load(spark, data_dir, "fetch_responses"))


def run_fetch_outcomes_by_org(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.fetch_outcomes_by_org(load(spark, data_dir, "fetch_responses"))


def run_payload_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.payload_field_inventory(load_messages(spark, data_dir))


def run_late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages produced earlier than a message at a lower offset of their partition."""
    return audits.late_messages(load_messages(spark, data_dir))


def run_values_lost_in_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered values that the fixed schema can't hold, and whether they cost the record."""
    return audits.values_lost_in_parsing(load_messages(spark, data_dir))


def run_quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dead-letter messages to a table and return them."""
    bad = audits.quarantine_bad_messages(load_messages(spark, data_dir))
    table = f"{workspace(spark, 'dead-letters')}/bad_messages"
    overwrite_table(bad, table)
    return spark.read.parquet(table)


# ---- ingest and table maintenance ------------------------------------------------------------


def _catalog_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/repo_catalog.parquet"


def run_batch_ingest_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every stored message once as a batch; return the appended rows."""
    table = f"{workspace(spark, 'batch-ingest')}/repositories"
    return ingest.ingest_messages(load_messages(spark, data_dir), table, (_catalog_path(data_dir),))


def run_upsert_latest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the newest copies into the stored rows; write and return the merged table."""
    merged = ingest.upsert_latest_metrics(_catalog(spark, data_dir), _records(spark, data_dir))
    table = f"{workspace(spark, 'upsert')}/repositories"
    overwrite_table(merged, table)
    return spark.read.parquet(table)


def run_ingest_drop_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    records = parse_messages(load_messages(spark, data_dir))
    return ingest.ingest_drop_counts(records, _catalog(spark, data_dir))


def run_collect_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the usable recorded responses to a file-backed topic; return the messages."""
    orgs = org_list_from_lines(load(spark, data_dir, "org_lines"))
    messages = ingest.collect_and_publish(orgs, load(spark, data_dir, "fetch_responses"))
    topic = f"{workspace(spark, 'publish')}/topic"
    placed = assign_offsets(
        messages, spark.createDataFrame([], "partition INT, offset BIGINT"), "request_id", ["request_id"],
        "requested_at", TOPIC_NAME, TOPIC_PARTITIONS,
    )
    publish_payloads(placed, topic)
    return messages.select("request_id", "org", "key", "value")


def _publish_and_ingest(spark: SparkSession, data_dir: str, responses: DataFrame, base: str) -> DataFrame:
    """Publish ``responses`` after the existing messages, ingest the whole topic and return the new rows."""
    existing = load_messages(spark, data_dir)
    messages = ingest.collect_and_publish(org_list_from_lines(load(spark, data_dir, "org_lines")), responses)
    placed = assign_offsets(messages, existing, "request_id", ["request_id"], "requested_at", TOPIC_NAME, TOPIC_PARTITIONS)
    publish_payloads(placed, f"{base}/topic")
    topic = existing.unionByName(read_messages(spark, f"{base}/topic"))
    return ingest.ingest_messages(spread(topic), f"{base}/repositories", (_catalog_path(data_dir),))


def run_publish_and_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the recorded pass after the existing messages, then ingest the whole topic."""
    return _publish_and_ingest(spark, data_dir, load(spark, data_dir, "fetch_responses"), workspace(spark, "publish-ingest"))


def run_listing_pass_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole way: request every organization, publish, ingest, and refresh the six reports.

    Requests are answered as in the recorded pass. Returns every value of the refreshed reports.
    """
    base = workspace(spark, "listing-pass")
    times = load(spark, data_dir, "fetch_responses").select("request_id", "requested_at")
    # Checkpointed, so that no request is repeated.
    responses = run_fetch_payloads(spark, data_dir).withColumnRenamed("line_no", "request_id").checkpoint().join(times, "request_id")
    new = _publish_and_ingest(spark, data_dir, responses, base)
    table_for = lambda name: f"{base}/reports/{name}"
    reports.refresh_reports(_catalog(spark, data_dir).unionByName(new), table_for)
    return reports.report_values(spark, table_for)


def run_refresh_reports_after_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic, refresh the six reports from the appended rows alone, and return the values that changed."""
    base = workspace(spark, "refresh-appended")
    table = f"{base}/repositories"
    append_load(_catalog(spark, data_dir), table, "stored before")
    values = []
    for reports_folder in (f"{base}/reports-before", f"{base}/reports-after"):
        table_for = lambda name: f"{reports_folder}/{name}"
        if values:
            ingest.ingest_messages(load_messages(spark, data_dir), table)
        refresh.refresh_from_appended(spark, table, f"{base}/state", table_for)
        values.append(reports.report_values(spark, table_for))
    return refresh.changed_values(*values)


def run_compact_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the stored table into few large files behind an atomic location switch."""
    base = workspace(spark, "compact")
    location = _catalog_path(data_dir)
    name = f"repositories_{base.rsplit('-', 1)[-1]}"
    register_table(spark, name, location)
    return ingest.compact_table(spark, name, location, f"{base}/v1")


def run_dedupe_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the stored table by its distinct rows behind an atomic location switch."""
    base = workspace(spark, "dedupe")
    name = f"repositories_{base.rsplit('-', 1)[-1]}"
    register_table(spark, name, _catalog_path(data_dir))
    return ingest.dedupe_table(spark, name, f"{base}/v1")


def run_fetch_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests for every listed line, answered from the recorded listing pass."""
    orgs = org_list_from_lines(load(spark, data_dir, "org_lines"))
    asked = with_recorded_answers(orgs, load(spark, data_dir, "fetch_responses"))
    return fetch_payloads(asked, replay, LISTING_URL, inputs=RECORDED)


def run_resume_listing_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break a listing pass off after half of its requests, resume it, and read each published answer once."""
    base = workspace(spark, "resume-pass")
    orgs = with_recorded_answers(org_list_from_lines(load(spark, data_dir, "org_lines")), load(spark, data_dir, "fetch_responses"))

    def listing_pass(run: int) -> ListingPass:
        return ListingPass("recorded", orgs, f"{base}/progress", f"{base}/topic", replay, LISTING_URL, RECORDED, run)

    half = orgs.count() // 2
    first = listing_pass(1)
    first.request_next(half)
    first.publish(note=False)  # The first run ends here, before it notes what it published.
    listing_pass(2).finish()
    answers = each_answer_once(read_messages(spark, f"{base}/topic", headers=True))
    return answers.select("request_id", header("org").alias("org"), "value", header("run").cast("int").alias("run"))


# ---- streaming ----------------------------------------------------------------------------


def _topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    # A glob, because a file stream source lists folders and the topic is one file.
    return read_message_stream(spark, f"{data_dir.rstrip('/')}/repo_messages.parque[t]")


def _run_stream_ingest(spark: SparkSession, data_dir: str, listeners=lambda base: ()) -> tuple[str, str]:
    base = workspace(spark, "stream-ingest")
    table = f"{base}/repositories"
    query = start_ingest(
        _topic_stream(spark, data_dir),
        table,
        checkpoint=f"{base}/checkpoint",
        counters=f"{base}/counters",
        listeners=listeners(base),
        trigger={"availableNow": True},
        also_stored=(_catalog_path(data_dir),),
    )
    query.awaitTermination()
    return base, table


def _appended(spark: SparkSession, table: str) -> DataFrame:
    """The rows a run appended: the whole folder new rows go to (the base is separate)."""
    if not table_exists(spark, table):
        return spark.createDataFrame([], REPOSITORY_SCHEMA)
    return spark.read.parquet(table).select(*REPOSITORY_COLUMNS)


def _totals_or_empty(spark: SparkSession, sink: str, keys: list[str], schema: str) -> DataFrame:
    """Current totals of a change-log sink, or no rows when nothing was ever written."""
    totals = latest_totals(spark, sink, keys)
    columns = [c.split(" ")[0] for c in schema.split(", ")]
    return spark.createDataFrame([], schema) if totals is None else totals.select(*columns)


def run_stream_ingest_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic from its earliest offset into the table; return the appended rows."""
    _, table = _run_stream_ingest(spark, data_dir)
    return _appended(spark, table)


def run_ingest_batch_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows received and inserted per micro-batch of the streaming ingest."""
    base, _ = _run_stream_ingest(spark, data_dir)
    return read_batch_log(spark, f"{base}/counters").select("batch_id", "rows_received", "rows_inserted")


def run_stream_language_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running counts per language of newly ingested rows, kept in a sink table."""
    base, _ = _run_stream_ingest(
        spark, data_dir, lambda b: (RunningTotals(f"{b}/language_counts", ["language"], counts=["count"]),)
    )
    return _totals_or_empty(spark, f"{base}/language_counts", ["language"], "language STRING, count BIGINT")


def run_stream_owner_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-owner new-row counts and star sums, upserted into a sink table."""
    base, _ = _run_stream_ingest(
        spark,
        data_dir,
        lambda b: (RunningTotals(f"{b}/owner_totals", ["owner"], counts=["repos"], sums={"stars": "stargazersCount"}),),
    )
    return _totals_or_empty(spark, f"{base}/owner_totals", ["owner"], "owner STRING, repos BIGINT, stars BIGINT")


def run_hourly_message_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and bytes per hour of producer time over the streamed topic."""
    base = workspace(spark, "hourly-volume")
    query = start_hourly_volume(
        _topic_stream(spark, data_dir), f"{base}/volume", f"{base}/checkpoint", trigger={"availableNow": True}
    )
    query.awaitTermination()
    return _totals_or_empty(
        spark, f"{base}/volume", ["window_start"], "window_start TIMESTAMP, messages BIGINT, bytes BIGINT"
    )


def run_stream_first_seen_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each id's first delivery from the streamed topic, written once to a sink."""
    base = workspace(spark, "first-seen")
    first = stream_first_copies(_topic_stream(spark, data_dir)).select(
        "id", "partition", "offset", "pos", "owner", "size", "stargazers_count"
    )
    query = start_first_seen(first, f"{base}/first_seen", f"{base}/checkpoint", trigger={"availableNow": True})
    query.awaitTermination()
    return spark.read.parquet(f"{base}/first_seen").drop("batch_id")


def _run_twice(spark: SparkSession, data_dir: str, name: str, checkpoint: str) -> DataFrame:
    """Ingest half of the topic, then all of it; ``checkpoint`` can differ by ``{run}``."""
    base = workspace(spark, name)

    def start(stream: DataFrame, run: int):
        folder = f"{base}/{checkpoint.format(run=run)}"
        stored = (_catalog_path(data_dir),)
        return start_ingest(stream, f"{base}/repositories", folder, trigger={"availableNow": True}, also_stored=stored)

    ingest_in_two_runs(halves_by_partition(load_messages(spark, data_dir)), f"{base}/topic", start)
    return _appended(spark, f"{base}/repositories")


def run_ingest_restart_from_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest half of the topic, stop, and resume from the checkpoint; the rows of both runs."""
    return _run_twice(spark, data_dir, "restart", "checkpoint")


def run_ingest_replay_fresh_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest half of the topic, then all of it from the start with no state; the rows of both runs."""
    return _run_twice(spark, data_dir, "replay", "checkpoint-{run}").select("id", "owner", "size", "stargazersCount", "htmlUrl")


def run_ingest_retry_after_failed_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break an append half way, restart the ingest, and set the running totals against the rows stored."""
    base = workspace(spark, "failed-append")
    table, totals = f"{base}/repositories", {"language": f"{base}/language_counts", "owner": f"{base}/owner_totals"}
    listeners = [RunningTotals(sink, [key], counts=["repos"]) for key, sink in totals.items()]
    append = breaking_append()

    def start():
        stream, stored = _topic_stream(spark, data_dir), (_catalog_path(data_dir),)
        return start_ingest(
            stream, table, f"{base}/checkpoint", listeners=listeners, trigger={"availableNow": True}, also_stored=stored, append=append
        )

    run_until_read(start)
    parts = []
    for key, sink in totals.items():
        running = _totals_or_empty(spark, sink, [key], f"{key} STRING, repos BIGINT")
        stored = _appended(spark, table).groupBy(key).agg(F.count(F.lit(1)).alias("stored"))
        parts.append(running.join(stored, key, "full").select(F.lit(key).alias("total"), F.col(key).alias("name"), "repos", "stored"))
    return parts[0].unionByName(parts[1])


def run_ingest_both_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the listings and then the updates into one table that holds the stored rows already; the whole table."""
    table = f"{workspace(spark, 'both-topics')}/repositories"
    append_load(_catalog(spark, data_dir), table, "stored before")
    for messages in (load_messages(spark, data_dir), _updates(spark, data_dir)):
        ingest.ingest_messages(messages, table)
    return read_table(spark, table, REPOSITORY_COLUMNS)


def run_stream_ingest_with_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic of updates, holding new ids for late copies, with a stop and restart half way."""
    base = workspace(spark, "lateness")

    def start(stream: DataFrame, run: int):
        return start_ingest_with_lateness(
            stream, f"{base}/repositories", f"{base}/checkpoint", trigger={"availableNow": True}, also_stored=(_catalog_path(data_dir),)
        )

    ingest_in_two_runs(halves_by_offset(_updates(spark, data_dir)), f"{base}/topic", start)
    return _appended(spark, f"{base}/repositories")


# ---- history ------------------------------------------------------------------------------


def _updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(load(spark, data_dir, "repo_updates", MESSAGE_SCHEMA))


def run_repository_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every past state of the repositories in the topic of updates, and when it held."""
    return history.repository_history(parse_messages(_updates(spark, data_dir)))


def run_vanished_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored repositories that are gone from their owner's newest listing."""
    return history.vanished_repositories(_catalog(spark, data_dir), load(spark, data_dir, "fetch_responses"))


def run_former_address_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each abandoned repository address leads now."""
    return history.former_address_redirects(_catalog(spark, data_dir), load_messages(spark, data_dir), _updates(spark, data_dir))


def run_weekly_owner_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repositories, stars and growth of each owner, week by week."""
    return history.weekly_owner_stars(load_messages(spark, data_dir), _updates(spark, data_dir))


def run_sync_repository_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the stored table by one that is up to date with all sources."""
    base = workspace(spark, "sync")
    name = f"repositories_{base.rsplit('-', 1)[-1]}"
    stored = register_table(spark, name, _catalog_path(data_dir))
    responses = load(spark, data_dir, "fetch_responses")
    current = sync.synchronized(stored, load_messages(spark, data_dir), _updates(spark, data_dir), responses)
    return swap_table_location(spark, name, current, f"{base}/v1")


# ---- models -------------------------------------------------------------------------------


def run_repo_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity profiles of the stored repositories (k-means on log counts)."""
    return models.repo_profile_clusters(_catalog(spark, data_dir))


def run_unknown_language_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted languages for repositories stored as 'unknown', learned from topics and readme lines."""
    return models.unknown_language_inference(_catalog(spark, data_dir), load(spark, data_dir, "repo_readmes"))


def run_star_count_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted star counts for every stored repository."""
    return models.star_count_regression(_catalog(spark, data_dir))
