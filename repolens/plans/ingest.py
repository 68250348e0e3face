"""Batch forms of the ingest and maintenance of the repository table.

The repository table is insert-only: an ingest appends the cleaned rows whose
``(id, owner)`` is not stored yet, and writes nothing when no row is new.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.operators.clean import (
    clean_records,
    fill_defaults,
    keep_valid_size,
    prepare_records,
    rename_columns,
    with_owner,
)
from repolens.operators.joins import new_rows_only
from repolens.operators.parse import parse_messages
from repolens.schema import ARRIVAL_ORDER, REPOSITORY_COLUMNS, STORED_KEY
from repolens.sources.fetch import usable_payloads
from repolens.sources.tables import (
    append_load,
    checkpoint_root,
    path_bytes,
    read_table,
    swap_table_location,
    table_exists,
)
from repolens.sources.topic import payload_messages


def stored_keys(spark: SparkSession, table: str, also_stored: tuple[str, ...] = ()) -> DataFrame | None:
    """The ``(id, owner)`` keys already stored, or None when nothing is stored yet.

    Keys come from ``table`` when it exists and from every table in ``also_stored``: a
    repository table may be a read-only base snapshot plus the folder new rows go to.
    """
    sources = [t for t in (table, *also_stored) if table_exists(spark, t)]
    if not sources:
        return None
    for name in sources:
        if "/" not in name:
            # A catalog table may have grown since this session listed its files.
            spark.catalog.refreshTable(name)
    keys = read_table(spark, sources[0], STORED_KEY)
    for other in sources[1:]:
        keys = keys.unionByName(read_table(spark, other, STORED_KEY))
    return keys


def ingest_messages(messages: DataFrame, table: str, also_stored: tuple[str, ...] = ()) -> DataFrame:
    """Clean every message, append rows not yet stored to ``table``; return them.

    A row is stored when its ``(id, owner)`` is in ``table`` or in any of ``also_stored``
    (read-only snapshots that are part of the same repository table). The new rows are
    checkpointed before the append, so the returned DataFrame keeps what was appended
    instead of being recomputed against the grown table. An empty result leaves the
    table alone (an absent table is not created).
    """
    spark = messages.sparkSession
    checkpoint_root(spark)
    rows = clean_records(parse_messages(messages))
    new = new_rows_only(rows, stored_keys(spark, table, tuple(also_stored))).checkpoint()
    if new.count():
        append_load(new, table, f"batch-{uuid.uuid4().hex}")
    return new


def upsert_latest_metrics(stored: DataFrame, records: DataFrame) -> DataFrame:
    """The table after merging the newest copy of each ``(id, owner)`` into it.

    A stored pair with a delivered copy of non-negative size takes all values of the last one, a new
    pair is inserted, and other stored rows stay. Of differing stored rows of a pair the smallest
    (columns compared in table order, nulls first) stays, so reruns agree. One aggregation sees
    stored and delivered rows together, so payloads are parsed once.
    """
    others = [c for c in REPOSITORY_COLUMNS if c not in STORED_KEY]
    delivered = rename_columns(keep_valid_size(prepare_records(records)))
    delivered = delivered.select(*STORED_KEY, F.struct(*ARRIVAL_ORDER, *others).alias("_copy"))
    rows = delivered.unionByName(stored.select(*STORED_KEY, F.struct(*others).alias("_row")), allowMissingColumns=True)
    merged = rows.groupBy(*STORED_KEY).agg(F.max("_copy").alias("_copy"), F.min("_row").alias("_row"))
    newest = lambda c: F.when(F.col("_copy").isNotNull(), F.col(f"_copy.{c}")).otherwise(F.col(f"_row.{c}")).alias(c)
    return merged.select(*[F.col(c) if c in STORED_KEY else newest(c) for c in REPOSITORY_COLUMNS])


def ingest_drop_counts(records: DataFrame, stored: DataFrame) -> DataFrame:
    """How many parsed records each ingest step removes, and how many remain.

    Stages: parsed, missing_required, duplicate_id, bad_size, already_stored, inserted.
    One aggregation by id carries all records, complete records and the first complete copy, which
    is looked up among the stored keys. So payloads are parsed once.
    """
    complete = F.col("id").isNotNull() & F.col("html_url").isNotNull()
    per_id = fill_defaults(with_owner(records)).groupBy("id").agg(
        F.count(F.lit(1)).alias("parsed"),
        F.count(F.when(complete, 1)).alias("complete"),
        F.min(F.when(complete, F.struct(*ARRIVAL_ORDER, "size", "owner"))).alias("first"),
    )
    per_id = per_id.withColumn("owner", F.col("first.owner"))
    keys = stored.select(*STORED_KEY).distinct().withColumn("_stored", F.lit(True))
    good = F.coalesce(F.col("first.size") >= 0, F.lit(False))
    known = F.col("_stored").isNotNull()
    sums = per_id.join(keys, STORED_KEY, "left").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("parsed", "complete")],
        F.count("first").alias("ids"),
        F.count(F.when(good & known, 1)).alias("already_stored"),
        F.count(F.when(good & ~known, 1)).alias("inserted"),
    )
    counts = {
        "parsed": F.col("parsed"),
        "missing_required": F.col("parsed") - F.col("complete"),
        "duplicate_id": F.col("complete") - F.col("ids"),
        "bad_size": F.col("ids") - F.col("already_stored") - F.col("inserted"),
        "already_stored": F.col("already_stored"),
        "inserted": F.col("inserted"),
    }
    stages = F.array(*[F.struct(F.lit(k).alias("stage"), v.cast("bigint").alias("records")) for k, v in counts.items()])
    return sums.select(F.inline(stages))


def collect_and_publish(orgs: DataFrame, responses: DataFrame) -> DataFrame:
    """Messages for the listed organizations' usable responses, in list order.

    ``orgs`` is the stripped list (``line_no, org``); ``responses`` the recorded pass,
    whose ``request_id`` is the line requested. Each usable body becomes one message with
    a null key and the body's UTF-8 bytes as value; a failing organization only skips
    itself, and a repeated line publishes again.
    """
    usable = usable_payloads(responses).select(F.col("request_id").alias("line_no"), "body", "requested_at")
    published = orgs.join(usable, "line_no", "inner")
    messages = payload_messages(published)
    return messages.select(
        F.col("line_no").alias("request_id"), "org", "key", "value", "requested_at"
    ).orderBy("request_id")


def compaction_files(spark: SparkSession, location: str, target_bytes: int) -> int:
    """How many files of about ``target_bytes`` hold the data at ``location``."""
    return max(1, math.ceil(path_bytes(spark, location) / target_bytes))


def compact_table(spark: SparkSession, name: str, location: str, new_location: str, target_bytes: int = 128 << 20) -> DataFrame:
    """Rewrite catalog table ``name`` into few large files and switch to them atomically.

    One task writes each file and gets its rows uncompressed, several times ``target_bytes``. Files
    beyond the size of a Parquet row group or a read split, 128 MB each, would not be read faster.
    """
    files = compaction_files(spark, location, target_bytes)
    return swap_table_location(spark, name, spark.table(name), new_location, files)


def dedupe_table(spark: SparkSession, name: str, new_location: str) -> DataFrame:
    """Replace catalog table ``name`` by its distinct rows (nulls compare equal)."""
    return swap_table_location(spark, name, spark.table(name).distinct(), new_location)


def _ingest_sql() -> tuple[str, str, str, str, str]:
    from repolens.operators.clean import CLEAN_RECORDS_SQL, FIRST_COPIES_SQL, PREPARED_RECORDS_SQL
    from repolens.operators.joins import NEW_ROWS_ONLY_SQL
    from repolens.operators.parse import PARSED_RECORDS_SQL
    from repolens.plans import reports
    from repolens.sources.orgs import READ_ORG_LIST_SQL

    def n(sql: str) -> str:
        return f"(SELECT count(*) FROM ({sql}))"

    firsts = FIRST_COPIES_SQL
    drops = f"""
SELECT 'parsed' AS stage, CAST({n(PARSED_RECORDS_SQL)} AS BIGINT) AS records
UNION ALL SELECT 'missing_required', {n(PARSED_RECORDS_SQL)} - {n(PREPARED_RECORDS_SQL)}
UNION ALL SELECT 'duplicate_id', {n(PREPARED_RECORDS_SQL)} - {n(firsts)}
UNION ALL SELECT 'bad_size', {n(firsts)} - {n(CLEAN_RECORDS_SQL)}
UNION ALL SELECT 'already_stored', {n(CLEAN_RECORDS_SQL)} - {n(NEW_ROWS_ONLY_SQL)}
UNION ALL SELECT 'inserted', {n(NEW_ROWS_ONLY_SQL)}
"""
    publish = f"""
SELECT o.line_no AS request_id, o.org, CAST(NULL AS BLOB) AS key, encode(f.body) AS value
FROM ({READ_ORG_LIST_SQL}) o JOIN fetch_responses f ON f.request_id = o.line_no
WHERE f.status = 200 AND length(f.body) > 0
"""
    refresh = "\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({getattr(reports, name.upper() + '_SQL')})"
        for name in reports.REPORTS
    )
    compact = "SELECT * FROM repo_catalog"
    dedupe = "SELECT DISTINCT * FROM repo_catalog"
    return drops, publish, refresh, compact, dedupe


def _merge_sql() -> tuple[str, str]:
    from repolens.functions.urls import strict_owner_sql
    from repolens.operators.clean import _clean_records_sql
    from repolens.operators.parse import PARSED_RECORDS_SQL, parsed_records_sql
    from repolens.sources.orgs import READ_ORG_LIST_SQL

    columns = ", ".join(REPOSITORY_COLUMNS)
    others = ", ".join(f"{c} ASC NULLS FIRST" for c in REPOSITORY_COLUMNS if c not in STORED_KEY)
    latest = f"""
SELECT id, coalesce(name, 'unknown') AS name, created_at AS createdAt, updated_at AS updatedAt, size,
       pushed_at AS pushedAt, html_url AS htmlUrl, stargazers_count AS stargazersCount,
       coalesce(language, 'unknown') AS language, forks, open_issues AS openIssues, watchers, owner
FROM (
  SELECT *, row_number() OVER (PARTITION BY id, owner
                               ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC, pos DESC) AS rn
  FROM (SELECT *, coalesce({strict_owner_sql('html_url')}, 'unknown') AS owner FROM ({PARSED_RECORDS_SQL}))
  WHERE id IS NOT NULL AND html_url IS NOT NULL AND size >= 0)
WHERE rn = 1
"""
    upsert = f"""
WITH latest AS ({latest}),
current AS (
  SELECT {columns} FROM (
    SELECT *, row_number() OVER (PARTITION BY id, owner ORDER BY {others}) AS rn FROM repo_catalog)
  WHERE rn = 1)
SELECT {columns} FROM current c
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.id = c.id AND l.owner = c.owner)
UNION ALL SELECT {columns} FROM latest
"""
    published = f"""(
  SELECT CAST(o.line_no % 4 AS INTEGER) AS "partition", o.line_no AS "offset",
         f.requested_at AS "timestamp", f.body
  FROM ({READ_ORG_LIST_SQL}) o JOIN fetch_responses f ON f.request_id = o.line_no
  WHERE f.status = 200 AND length(f.body) > 0)"""
    keys = ['"partition"', '"offset"', '"timestamp"']
    topic = (
        f"SELECT * FROM ({parsed_records_sql('repo_messages', keys, 'decode(value)')}) "
        f"UNION ALL SELECT * FROM ({parsed_records_sql(published, keys, 'body')})"
    )
    publish_and_ingest = f"""
SELECT r.* FROM ({_clean_records_sql(topic)}) r
WHERE NOT EXISTS (SELECT 1 FROM repo_catalog c WHERE c.id = r.id AND c.owner = r.owner)
"""
    return upsert, publish_and_ingest


# DuckDB reference SQL for the merge of newest copies and for publishing then ingesting.
UPSERT_LATEST_METRICS_SQL, PUBLISH_AND_INGEST_SQL = _merge_sql()


def _listing_pass_sql() -> str:
    from repolens.plans import reports

    parts = []
    for name, (_, columns) in reports.REPORT_COLUMNS.items():
        sql = getattr(reports, f"{name.upper()}_SQL").replace("FROM repo_catalog", "FROM grown")
        groups = ", ".join(g if g in columns else f"NULL AS {g}" for g in reports.GROUPS)
        parts += [
            f"SELECT '{name}' AS report, {groups}, '{c}' AS measure, CAST({c} AS DOUBLE) AS value FROM ({sql})"
            for c in columns
            if c not in reports.GROUPS
        ]
    columns = ", ".join(REPOSITORY_COLUMNS)
    grown = f"SELECT {columns} FROM repo_catalog UNION ALL SELECT {columns} FROM ({PUBLISH_AND_INGEST_SQL})"
    return f"WITH grown AS MATERIALIZED ({grown}) " + " UNION ALL ".join(parts)


# DuckDB reference SQL for a whole pass, from requests to reports.
LISTING_PASS_TO_REPORTS_SQL = _listing_pass_sql()


# DuckDB reference SQL for the ingest accounting, publishing and table maintenance.
(
    INGEST_DROP_COUNTS_SQL,
    COLLECT_AND_PUBLISH_SQL,
    REFRESH_REPORTS_SQL,
    COMPACT_CATALOG_SQL,
    DEDUPE_CATALOG_SQL,
) = _ingest_sql()


def _both_topics_sql() -> str:
    from repolens.operators.clean import _clean_records_sql
    from repolens.operators.joins import NEW_ROWS_ONLY_SQL
    from repolens.operators.parse import parsed_records_sql

    columns = ", ".join(REPOSITORY_COLUMNS)
    updates = parsed_records_sql("repo_updates", ['"partition"', '"offset"', '"timestamp"'], "decode(value)")
    return f"""
WITH grown AS MATERIALIZED (SELECT {columns} FROM repo_catalog UNION ALL SELECT {columns} FROM ({NEW_ROWS_ONLY_SQL}))
SELECT {columns} FROM grown
UNION ALL SELECT {columns} FROM ({_clean_records_sql(updates)}) r
WHERE NOT EXISTS (SELECT 1 FROM grown g WHERE g.id = r.id AND g.owner = r.owner)
"""


# DuckDB reference SQL: the table after an ingest of repo_messages and then of repo_updates.
INGEST_BOTH_TOPICS_SQL = _both_topics_sql()
