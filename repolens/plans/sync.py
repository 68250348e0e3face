"""Bring the repository table up to date from all sources.

The insert-only ingest keeps old counts, former owners and deleted repositories. Here the latest copy
of each repository replaces whatever is stored of it, and repositories that are gone from their
owner's newest listing are removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.operators.clean import _prepared_records_sql, keep_valid_size, prepare_records, rename_columns
from repolens.operators.parse import parse_messages, parsed_records_sql
from repolens.plans.history import _USABLE, PAGE, listings_of, newest_listings
from repolens.schema import REPOSITORY_COLUMNS
from repolens.sources.fetch import usable_payloads
from repolens.sources.tables import checkpoint_root


def latest_copies(messages: DataFrame, updates: DataFrame, responses: DataFrame) -> DataFrame:
    """The latest copy of each repository over both topics and the listing responses, and its time ``copied``.

    Copies with the same time are ordered by source, in the order of the arguments, and then by
    partition, offset or request, and place in the payload. Copies without a valid size don't count.
    """
    bodies = usable_payloads(responses).select(
        F.lit(0).alias("partition"), F.col("request_id").alias("offset"), F.col("requested_at").alias("timestamp"),
        F.encode("body", "UTF-8").alias("value"),
    )
    parts = []
    for number, source in enumerate((messages, updates, bodies)):
        order = [F.col("timestamp").alias("copied"), F.lit(number).alias("source"), "partition", "offset", "pos"]
        copies = rename_columns(keep_valid_size(prepare_records(parse_messages(source))))
        parts.append(copies.select("id", F.struct(*order, *[c for c in REPOSITORY_COLUMNS if c != "id"]).alias("_copy")))
    newest = parts[0].unionByName(parts[1]).unionByName(parts[2]).groupBy("id").agg(F.max("_copy").alias("_copy"))
    return newest.select(*[F.col("id") if c == "id" else F.col(f"_copy.{c}") for c in REPOSITORY_COLUMNS], "_copy.copied")


def synchronized(stored: DataFrame, messages: DataFrame, updates: DataFrame, responses: DataFrame) -> DataFrame:
    """The repository table after all copies have been taken over.

    A repository with a copy has one row, that of its latest copy; of others the distinct stored rows
    stay. A row is removed if its owner's newest complete listing lacks its id and was requested after
    the copy's time. Doing it again changes nothing.
    """
    checkpoint_root(stored.sparkSession)
    latest = latest_copies(messages, updates, responses).checkpoint()
    kept = stored.select(*REPOSITORY_COLUMNS).distinct().join(latest.select("id"), "id", "left_anti")
    rows = latest.unionByName(kept, allowMissingColumns=True)
    # An organization's listing has fewer ids than a page holds, so its row is small.
    listings = newest_listings(listings_of(responses)).select(F.col("org").alias("_org"), F.col("ids").alias("_ids"), "request.requested_at")
    later = F.col("copied").isNull() | (F.col("requested_at") > F.col("copied"))
    gone = F.coalesce(later & ~F.array_contains("_ids", F.col("id")), F.lit(False))
    return rows.join(listings, F.lower("owner") == F.col("_org"), "left").where(~gone).select(*REPOSITORY_COLUMNS)


def _sync_sql() -> str:
    keys = ['"partition"', '"offset"', '"timestamp"']
    bodies = f"(SELECT 0 AS \"partition\", request_id AS \"offset\", requested_at AS \"timestamp\", body FROM {_USABLE})"
    sources = [("repo_messages", "decode(value)"), ("repo_updates", "decode(value)"), (bodies, "body")]
    copies = " UNION ALL ".join(
        f"SELECT {number} AS source, * FROM ({_prepared_records_sql(parsed_records_sql(table, keys, text))})"
        for number, (table, text) in enumerate(sources)
    )
    names = ", ".join(REPOSITORY_COLUMNS)
    return f"""
WITH latest AS MATERIALIZED (
  SELECT id, name, created_at AS createdAt, updated_at AS updatedAt, size, pushed_at AS pushedAt, html_url AS htmlUrl,
         stargazers_count AS stargazersCount, language, forks, open_issues AS openIssues, watchers, owner, "timestamp" AS copied
  FROM ({copies}) WHERE size >= 0
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY "timestamp" DESC, source DESC, "partition" DESC, "offset" DESC, pos DESC) = 1
), records AS MATERIALIZED ({parsed_records_sql(_USABLE, ['request_id', 'org', 'requested_at'], 'body')}
), listings AS (
  SELECT request_id, lower(org) AS org, requested_at FROM records GROUP BY request_id, org, requested_at HAVING count(*) < {PAGE} AND count(id) = count(*)
  QUALIFY row_number() OVER (PARTITION BY lower(org) ORDER BY requested_at DESC, request_id DESC) = 1
), rows AS (
  SELECT * FROM latest
  UNION ALL SELECT DISTINCT {names}, CAST(NULL AS TIMESTAMPTZ) FROM repo_catalog WHERE id NOT IN (SELECT id FROM latest)
)
SELECT {names} FROM rows r WHERE NOT EXISTS (
  SELECT 1 FROM listings l WHERE l.org = lower(r.owner) AND (r.copied IS NULL OR l.requested_at > r.copied)
    AND NOT EXISTS (SELECT 1 FROM records x WHERE x.request_id = l.request_id AND x.id = r.id))
"""


# DuckDB reference SQL over repo_catalog, repo_messages, repo_updates and fetch_responses.
SYNC_REPOSITORY_TABLE_SQL = _sync_sql()
