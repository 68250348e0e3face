"""What the insert-only repository table loses: past states, and repositories that are gone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repolens.functions.payloads import parse_payload
from repolens.operators.clean import (
    _prepared_records_sql,
    cast_columns,
    keep_valid_size,
    prepare_records,
    rename_columns,
)
from repolens.operators.parse import parse_messages, parsed_records_sql
from repolens.schema import ARRIVAL_ORDER, DEFAULT_TEXT, REPOSITORY_COLUMNS
from repolens.sources.fetch import usable_payloads
from repolens.sources.tables import checkpoint_root

#: Records on a full page; a listing of so many may have been cut.
PAGE = 100


def _changes(copies: DataFrame, keys: list[str | Column], state: Column) -> DataFrame:
    """Copies whose ``state`` differs from that of the copy before, per ``keys`` in arrival order."""
    before = F.lag(state).over(Window.partitionBy(*keys).orderBy(*ARRIVAL_ORDER))
    return copies.withColumn("_same", state.eqNullSafe(before)).where("NOT _same").drop("_same")


def repository_history(records: DataFrame) -> DataFrame:
    """One row per version of each repository, from parsed records with their arrival columns.

    A copy opens a version if any column but ``updatedAt`` differs from the copy before. Versions
    count from 1; ``validTo`` is null for the last. Records without id, page URL or valid size are
    left out.

    Changes are first sought within each day, so that an id that is sent very often is split;
    only what is left of its days meets in one task.
    """
    copies = rename_columns(keep_valid_size(cast_columns(prepare_records(records))))
    state = F.struct(*[c for c in REPOSITORY_COLUMNS if c not in ("id", "updatedAt")])
    daily = _changes(copies, ["id", F.to_date("timestamp")], state)
    versions = Window.partitionBy("id").orderBy(*ARRIVAL_ORDER)
    return _changes(daily, ["id"], state).select(
        "id",
        F.row_number().over(versions).alias("version"),
        F.col("timestamp").alias("validFrom"),
        F.lead("timestamp").over(versions).alias("validTo"),
        *[c for c in REPOSITORY_COLUMNS if c != "id"],
    )


def newest_listings(listings: DataFrame) -> DataFrame:
    """Per organization (``org``) the ``ids`` and the ``request`` of its newest complete listing."""
    complete = listings.where(F.size("ids").between(1, PAGE - 1) & ~F.exists("ids", lambda i: i.isNull()))
    return complete.groupBy("org").agg(F.max_by("ids", "request").alias("ids"), F.max("request").alias("request"))


def listings_of(responses: DataFrame) -> DataFrame:
    """The usable responses as the ``ids`` that each ``request`` lists, under its ``org`` in lower case."""
    ids = F.transform(parse_payload("body"), lambda r: r["id"])
    return usable_payloads(responses).select(
        F.lower("org").alias("org"), F.struct("requested_at", "request_id").alias("request"), ids.alias("ids")
    )


def vanished_repositories(stored: DataFrame, responses: DataFrame) -> DataFrame:
    """Stored ``(id, owner)`` pairs that the owner's newest complete listing no longer holds.

    A listing is complete if it isn't a full page and all its records have an id. Names compare by
    their lower-case text. ``listedUnder`` names all organizations whose listings, complete or not,
    have the id. Owners without a complete listing give no rows, nor do stored rows without an id.
    """
    checkpoint_root(stored.sparkSession)
    listings = listings_of(responses).checkpoint()
    newest = newest_listings(listings)
    pairs = stored.select("id", "owner").distinct()
    gone = pairs.join(newest, F.lower("owner") == F.col("org")).where(~F.array_contains("ids", F.col("id"))).select("id", "owner")
    listed = listings.select("org", F.explode("ids").alias("id")).distinct().groupBy("id")
    under = listed.agg(F.sort_array(F.collect_list("org")).alias("listedUnder"))
    return gone.join(under, "id", "left").select(
        "id", "owner", F.coalesce("listedUnder", F.array().cast("array<string>")).alias("listedUnder")
    )


def _sightings(messages: DataFrame, updates: DataFrame) -> DataFrame:
    """Complete records of both topics with the struct ``_at``, which sorts them by time."""
    parts = []
    for number, topic in enumerate((messages, updates)):
        at = F.struct("timestamp", F.lit(number).alias("topic"), "partition", "offset", "pos").alias("_at")
        parts.append(prepare_records(parse_messages(topic)).select("id", "owner", "name", "stargazers_count", at))
    return parts[0].unionByName(parts[1])


def former_address_redirects(stored: DataFrame, messages: DataFrame, updates: DataFrame) -> DataFrame:
    """Former addresses (``owner``, ``name``) with the repository that was there last and its address now.

    A delivered repository is where it was last seen in the two topics; one that is only stored is at
    all its stored addresses. An address where some repository is now has no row. Addresses with an
    empty or unknown part don't count. Sightings are reduced to one for each id and address first.
    """
    address = F.struct("owner", "name")
    never = F.lit(None).cast(_sightings(messages, updates).schema["_at"].dataType)
    seen = _sightings(messages, updates).drop("stargazers_count").unionByName(stored.select("id", "owner", "name", never.alias("_at")))
    for part in ("owner", "name"):
        seen = seen.where(~F.col(part).isin("", DEFAULT_TEXT))
    places = seen.where("id IS NOT NULL").groupBy("id", "owner", "name").agg(F.max("_at").alias("_at"))
    newest = places.groupBy("id").agg(F.max(F.when(F.col("_at").isNotNull(), F.struct("_at", address.alias("now")))).alias("_last"))
    moved = places.join(newest, "id").withColumn("_now", F.coalesce("_last.now", address))
    ends = F.struct("_at", "id", F.col("_now.owner").alias("currentOwner"), F.col("_now.name").alias("currentName"))
    former = moved.groupBy("owner", "name").agg(F.max(ends).alias("_to"), F.bool_or(F.col("_now") == address).alias("_taken"))
    return former.where("NOT _taken").select("owner", "name", "_to.id", "_to.currentOwner", "_to.currentName")


#: A Monday; weeks are counted from it, whatever the session's time zone.
_MONDAY = 4 * 86_400


def weekly_owner_stars(messages: DataFrame, updates: DataFrame) -> DataFrame:
    """Repositories, stars and growth of each owner at the end of each week, over both topics.

    A repository keeps its owner and stars until a newer copy comes. ``gained`` counts only stars of
    repositories that were known the week before, so new and transferred ones don't look like growth.

    Only changes are followed: a repository gives a row for each week in which it was delivered, and
    running sums per owner fill the weeks between. No repository is repeated for weeks without a copy.
    """
    week = F.floor((F.unix_seconds("_at.timestamp") - _MONDAY) / (7 * 86_400)).cast("int")
    copies = _sightings(messages, updates).where("stargazers_count IS NOT NULL").withColumn("week", week)
    newest = copies.groupBy("id", "week").agg(F.max(F.struct("_at", "owner", F.col("stargazers_count").cast("long").alias("stars"))).alias("now"))
    states = newest.withColumn("before", F.lag("now").over(Window.partitionBy("id").orderBy("week")))
    gain = F.when(F.col("before").isNotNull(), F.col("now.stars") - F.col("before.stars")).otherwise(0)
    change = lambda side, sign, gained: F.struct(
        F.col(f"{side}.owner").alias("owner"), F.lit(sign).alias("repos"), (F.col(f"{side}.stars") * sign).alias("stars"), gained.alias("gained")
    )
    changes = states.select("week", F.explode(F.array(change("now", 1, gain), change("before", -1, F.lit(0).cast("long")))).alias("_c"))
    weekly = changes.where("_c.owner IS NOT NULL").groupBy("week", "_c.owner").agg(
        *[F.sum(f"_c.{c}").cast("long").alias(c) for c in ("repos", "stars", "gained")]
    )
    so_far = Window.partitionBy("owner").orderBy("week")
    last = newest.agg(F.max("week").alias("last"))
    lasting = weekly.withColumns({c: F.sum(c).over(so_far) for c in ("repos", "stars")}).withColumn("next", F.lead("week").over(so_far))
    every = lasting.where("repos > 0").join(F.broadcast(last)).withColumn(
        "_week", F.explode(F.sequence("week", F.coalesce(F.col("next") - 1, "last")))
    )
    return every.select(
        F.date_add(F.lit("1970-01-05").cast("date"), F.col("_week") * 7).alias("weekStart"), "owner", "repos", "stars",
        F.when(F.col("_week") == F.col("week"), F.col("gained")).otherwise(0).alias("gained"),
    )


_KEYS = ['"partition"', '"offset"', '"timestamp"']
_STATE = (
    "row(name, created_at, size, pushed_at, html_url, stargazers_count, language, forks, open_issues, watchers, owner)"
)

# DuckDB reference SQL over repo_updates.
REPOSITORY_HISTORY_SQL = f"""
WITH copies AS (
  SELECT * FROM ({_prepared_records_sql(parsed_records_sql('repo_updates', _KEYS, 'decode(value)'))}) WHERE size >= 0
), marked AS (
  SELECT *, {_STATE} IS DISTINCT FROM
    lag({_STATE}) OVER (PARTITION BY id ORDER BY "timestamp", "partition", "offset", pos) AS opens
  FROM copies
)
SELECT id, CAST(row_number() OVER w AS INTEGER) AS version, "timestamp" AT TIME ZONE 'UTC' AS validFrom,
       lead("timestamp" AT TIME ZONE 'UTC') OVER w AS validTo,
       name, created_at AS createdAt, updated_at AS updatedAt, size, pushed_at AS pushedAt, html_url AS htmlUrl,
       stargazers_count AS stargazersCount, language, forks, open_issues AS openIssues, watchers, owner
FROM marked WHERE opens
WINDOW w AS (PARTITION BY id ORDER BY "timestamp", "partition", "offset", pos)
"""

_USABLE = "(SELECT * FROM fetch_responses WHERE status = 200 AND length(body) > 0)"

# DuckDB reference SQL over repo_catalog and fetch_responses.
VANISHED_REPOSITORIES_SQL = f"""
WITH records AS ({parsed_records_sql(_USABLE, ['request_id', 'org', 'requested_at'], 'body')}
), listings AS (
  SELECT request_id, lower(org) AS org, row_number() OVER (PARTITION BY lower(org) ORDER BY max(requested_at) DESC, request_id DESC) AS nth
  FROM records GROUP BY request_id, org HAVING count(*) < {PAGE} AND count(id) = count(*)
), gone AS (
  SELECT DISTINCT c.id, c.owner FROM repo_catalog c JOIN listings l ON lower(c.owner) = l.org AND l.nth = 1
  WHERE NOT EXISTS (SELECT 1 FROM records r WHERE r.request_id = l.request_id AND r.id = c.id)
), pairs AS (SELECT DISTINCT id, lower(org) AS org FROM records)
SELECT g.id, g.owner, coalesce(list(p.org ORDER BY p.org) FILTER (p.org IS NOT NULL), []) AS listedUnder
FROM gone g LEFT JOIN pairs p ON p.id = g.id GROUP BY g.id, g.owner
"""

_SIGHTINGS = " UNION ALL ".join(
    f"""SELECT id, owner, name, stargazers_count, row("timestamp", {number}, "partition", "offset", pos) AS moment, "timestamp" AS time
FROM ({_prepared_records_sql(parsed_records_sql(topic, _KEYS, 'decode(value)'))})"""
    for number, topic in enumerate(("repo_messages", "repo_updates"))
)

# DuckDB reference SQL over repo_catalog, repo_messages and repo_updates.
FORMER_ADDRESS_REDIRECTS_SQL = f"""
WITH delivered AS MATERIALIZED (
  SELECT * FROM ({_SIGHTINGS}) WHERE owner NOT IN ('', 'unknown') AND name NOT IN ('', 'unknown')
), latest AS (
  SELECT id, owner, name FROM delivered QUALIFY row_number() OVER (PARTITION BY id ORDER BY moment DESC) = 1
), kept AS (
  SELECT DISTINCT id, owner, name FROM repo_catalog WHERE owner NOT IN ('', 'unknown') AND name NOT IN ('', 'unknown')
), now AS (
  SELECT * FROM latest UNION ALL SELECT * FROM kept WHERE id NOT IN (SELECT id FROM latest)
), seen AS (
  SELECT id, owner, name, moment, 1 AS later FROM delivered UNION ALL SELECT id, owner, name, NULL, 0 FROM kept
), last AS (
  SELECT * FROM seen s WHERE NOT EXISTS (SELECT 1 FROM now n WHERE n.owner = s.owner AND n.name = s.name)
  QUALIFY row_number() OVER (PARTITION BY owner, name ORDER BY later DESC, moment DESC, id DESC) = 1
)
SELECT l.owner, l.name, l.id, n.owner AS currentOwner, n.name AS currentName FROM last l JOIN now n USING (id)
"""

# DuckDB reference SQL over repo_messages and repo_updates: every id in every week, one by one.
WEEKLY_OWNER_STARS_SQL = f"""
WITH copies AS MATERIALIZED (
  SELECT *, CAST(date_trunc('week', time AT TIME ZONE 'UTC') AS DATE) AS week FROM ({_SIGHTINGS}) WHERE stargazers_count IS NOT NULL
), weeks AS (
  SELECT CAST(unnest(generate_series(min(week), max(week), INTERVAL 7 DAY)) AS DATE) AS weekStart FROM copies
), states AS MATERIALIZED (
  SELECT weekStart, id, arg_max(owner, moment) AS owner, arg_max(stargazers_count, moment) AS stars
  FROM weeks JOIN copies ON week <= weekStart GROUP BY weekStart, id
)
SELECT s.weekStart, s.owner, count(*) AS repos, CAST(sum(s.stars) AS BIGINT) AS stars,
       CAST(coalesce(sum(s.stars - b.stars), 0) AS BIGINT) AS gained
FROM states s LEFT JOIN states b ON b.id = s.id AND b.weekStart = s.weekStart - 7 GROUP BY 1, 2
"""
