"""Analytic reports over the repository table and the delivered records.

Reports that ask for "distinct rows" first remove rows a retried write stored twice.
Rankings use a row-number window filtered to the top ranks, which Spark evaluates with
a partial per-group limit before the shuffle, so a language or owner holding a third of
all rows sends only its top candidates across the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repolens.functions.text import year_prefix
from repolens.functions.urls import owner_from_url
from repolens.operators.dedupe import last_per_key
from repolens.schema import ARRIVAL_ORDER, DEFAULT_TEXT


def star_histogram(repos: DataFrame) -> DataFrame:
    """Distinct rows per power-of-ten star bucket: -1 null or negative, 0 zero, k digits."""
    stars = F.col("stargazersCount")
    bucket = (
        F.when(stars.isNull() | (stars < 0), F.lit(-1))
        .when(stars == 0, F.lit(0))
        .otherwise(F.length(stars.cast("string")))
    )
    return repos.distinct().groupBy(bucket.cast("int").alias("bucket")).agg(F.count(F.lit(1)).alias("repos"))


def median_stars_per_language(repos: DataFrame) -> DataFrame:
    """Exact median of non-null stars per language over distinct rows.

    Values are first counted per (language, stars), so a language's work is bounded by
    its number of distinct star values, not its number of rows. The middle ranks are
    then found from running counts.
    """
    values = repos.distinct().where(F.col("stargazersCount").isNotNull())
    counted = values.groupBy("language", F.col("stargazersCount").alias("stars")).agg(F.count(F.lit(1)).alias("c"))
    by_lang = Window.partitionBy("language")
    running = Window.partitionBy("language").orderBy("stars").rowsBetween(Window.unboundedPreceding, 0)
    ranked = counted.withColumn("n", F.sum("c").over(by_lang)).withColumn("upto", F.sum("c").over(running))
    # 1-based ranks of the two middle values (equal for an odd count).
    lo = F.floor((F.col("n") + 1) / 2)
    hi = F.floor(F.col("n") / 2) + 1
    first_rank = F.col("upto") - F.col("c") + 1
    covers_lo = (first_rank <= lo) & (F.col("upto") >= lo)
    covers_hi = (first_rank <= hi) & (F.col("upto") >= hi)
    picked = ranked.where(covers_lo | covers_hi)
    return picked.groupBy("language").agg(
        F.first("n").alias("n"),
        ((F.max(F.when(covers_lo, F.col("stars"))).cast("double") + F.max(F.when(covers_hi, F.col("stars")))) / 2.0).alias(
            "medianStars"
        ),
    )


def distinct_languages_per_owner(repos: DataFrame) -> DataFrame:
    """Distinct known languages and distinct ids per owner."""
    known = F.when(~F.col("language").isin(DEFAULT_TEXT, ""), F.col("language"))
    return repos.groupBy("owner").agg(
        F.count_distinct(known).alias("languages"),
        F.count_distinct("id").alias("repos"),
    )


def repos_by_last_push_year(repos: DataFrame) -> DataFrame:
    """Rows and stars per year of last push (first four characters of pushedAt)."""
    return repos.groupBy(year_prefix("pushedAt").alias("pushYear")).agg(
        F.count(F.lit(1)).alias("repos"),
        F.sum(F.col("stargazersCount").cast("bigint")).alias("stars"),
    )


def cumulative_repos_by_year(repos: DataFrame) -> DataFrame:
    """Per owner and creation year: rows created that year and the running total."""
    per_year = (
        repos.withColumn("year", year_prefix("createdAt"))
        .where(F.col("year").isNotNull())
        .groupBy("owner", "year")
        .agg(F.count(F.lit(1)).alias("created"))
    )
    upto = Window.partitionBy("owner").orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    return per_year.withColumn("cumulative", F.sum("created").over(upto))


def owner_engagement_ratios(repos: DataFrame) -> DataFrame:
    """Per owner over distinct rows: forks per star and open issues per repository."""
    totals = repos.distinct().groupBy("owner").agg(
        F.count(F.lit(1)).alias("repos"),
        F.coalesce(F.sum(F.col("stargazersCount").cast("bigint")), F.lit(0)).alias("stars"),
        F.coalesce(F.sum(F.col("forks").cast("bigint")), F.lit(0)).alias("forks"),
        F.coalesce(F.sum(F.col("openIssues").cast("bigint")), F.lit(0)).alias("issues"),
    )
    return totals.withColumns(
        {
            "forksPerStar": F.when(F.col("stars") != 0, F.col("forks") / F.col("stars")),
            "issuesPerRepo": F.col("issues") / F.col("repos"),
        }
    )


def newest_star_copies(records: DataFrame) -> DataFrame:
    """Per (id, owner) the last delivered star count in arrival order.

    Records need an id and a star count; the owner is the strict URL owner, 'unknown'
    when there is none.
    """
    usable = records.where(F.col("id").isNotNull() & F.col("stargazers_count").isNotNull()).select(
        "id",
        F.coalesce(owner_from_url("html_url"), F.lit(DEFAULT_TEXT)).alias("owner"),
        *ARRIVAL_ORDER,
        F.col("stargazers_count").alias("newStars"),
    )
    return last_per_key(usable, ["id", "owner"], ARRIVAL_ORDER).select("id", "owner", "newStars")


def star_delta_since_catalog(repos: DataFrame, records: DataFrame) -> DataFrame:
    """Stars gained (or lost) between the stored row and the newest delivered copy."""
    stored = (
        repos.where(F.col("stargazersCount").isNotNull())
        .groupBy("id", "owner")
        .agg(F.max("stargazersCount").alias("storedStars"))
    )
    joined = stored.join(newest_star_copies(records), ["id", "owner"], "inner")
    return joined.select(
        "id",
        "owner",
        "storedStars",
        "newStars",
        (F.col("newStars").cast("bigint") - F.col("storedStars").cast("bigint")).alias("delta"),
    )


def trending_repositories(deltas: DataFrame, top: int = 25) -> DataFrame:
    """The ``top`` largest positive star gains, ranked by delta, then id, then owner."""
    order = [F.col("delta").desc(), F.col("id").asc(), F.col("owner").asc()]
    best = deltas.where(F.col("delta") > 0).orderBy(*order).limit(top)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(F.col("rank").cast("int"), "id", "owner", "delta")


def name_collisions_case_insensitive(repos: DataFrame) -> DataFrame:
    """Per owner, names that collide when lower-cased and are held by several ids."""
    named = repos.where(~F.col("name").isin(DEFAULT_TEXT, "")).select(
        "owner", F.lower("name").alias("nameKey"), "id", "name"
    )
    groups = named.groupBy("owner", "nameKey").agg(
        F.count_distinct("id").alias("ids"),
        F.sort_array(F.collect_set("name")).alias("names"),
    )
    return groups.where(F.col("ids") >= 2)


def redelivered_ids(records: DataFrame) -> DataFrame:
    """Ids delivered more than once: copies, distinct owners and first and last arrival."""
    owner = F.coalesce(owner_from_url("html_url"), F.lit(DEFAULT_TEXT))
    per_id = (
        records.where(F.col("id").isNotNull())
        .select("id", "timestamp", owner.alias("owner"))
        .groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("owner").alias("owners"),
            F.min("timestamp").alias("firstSeen"),
            F.max("timestamp").alias("lastSeen"),
        )
    )
    return per_id.where(F.col("copies") > 1)


def top_starred_per_language(repos: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` most-starred distinct rows of each language.

    Ranked by stars descending, then id, then owner. Identical rows are found without
    de-duplicating the whole table: a dense rank over an ordering that ends with every
    column gives identical rows the same rank, so keeping dense ranks up to ``top``
    (limited per language before the shuffle) keeps exactly the candidate rows and their
    copies; only those few are de-duplicated and numbered.
    """
    rows = repos.where(F.col("stargazersCount").isNotNull())
    primary = [F.col("stargazersCount").desc(), F.col("id").asc(), F.col("owner").asc()]
    rest = [F.col(c).asc() for c in rows.columns if c not in ("stargazersCount", "id", "owner", "language")]
    by_lang = Window.partitionBy("language")
    candidates = rows.withColumn("_dr", F.dense_rank().over(by_lang.orderBy(*primary, *rest))).where(
        F.col("_dr") <= top
    )
    distinct_rows = candidates.drop("_dr").distinct()
    ranked = distinct_rows.withColumn("rank", F.row_number().over(by_lang.orderBy(*primary, *rest)))
    return ranked.select("language", F.col("rank").cast("int"), "id", "owner", "name", "stargazersCount")


def top_owners_by_stars(repos: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` owners (except 'unknown') by total stars over distinct rows."""
    totals = (
        repos.distinct()
        .where(F.col("owner") != DEFAULT_TEXT)
        .groupBy("owner")
        .agg(
            F.coalesce(F.sum(F.col("stargazersCount").cast("bigint")), F.lit(0)).alias("totalStars"),
            F.count_distinct("id").alias("repos"),
        )
    )
    order = [F.col("totalStars").desc(), F.col("owner").asc()]
    best = totals.orderBy(*order).limit(top)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(F.col("rank").cast("int"), "owner", "totalStars", "repos")


def language_mix_per_owner(repos: DataFrame) -> DataFrame:
    """Share of each language among an owner's distinct (id, language) pairs."""
    per_lang = (
        repos.select("id", "owner", "language")
        .distinct()
        .groupBy("owner", "language")
        .agg(F.count(F.lit(1)).alias("repos"))
    )
    owner_total = F.sum("repos").over(Window.partitionBy("owner"))
    return per_lang.withColumn("share", F.col("repos") / owner_total)


def language_year_rollup(repos: DataFrame) -> DataFrame:
    """Counts per (year, language), per year (level 1) and overall (level 2)."""
    rolled = repos.rollup(year_prefix("createdAt").alias("year"), F.col("language")).agg(
        F.count(F.lit(1)).alias("count"), F.grouping_id().alias("_gid")
    )
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2)
    return rolled.select("year", "language", level.cast("int").alias("level"), "count")


def approx_distinct_ids_per_owner(repos: DataFrame, records: DataFrame) -> DataFrame:
    """Distinct ids per owner over stored rows and delivered records.

    The distinct pairs are spread over tasks by owner and id, so a hot owner is counted by many
    tasks, and the counts are exact: an estimate would save no shuffle here.
    """
    delivered = records.where(F.col("id").isNotNull()).select(
        "id", F.coalesce(owner_from_url("html_url"), F.lit(DEFAULT_TEXT)).alias("owner")
    )
    pairs = repos.select("id", "owner").unionByName(delivered).distinct()
    return pairs.groupBy("owner").agg(F.count("id").alias("approxIds"))


def approx_star_quantiles_per_language(repos: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of non-null stars per language; n is exact.

    ``percentile_approx`` keeps a bounded sketch per group (relative rank error about
    1/accuracy), so a language holding a third of all rows costs no more memory.
    """
    values = repos.where(F.col("stargazersCount").isNotNull())
    q = F.percentile_approx("stargazersCount", [0.25, 0.5, 0.75], accuracy)
    agg = values.groupBy("language").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(
        "language",
        "n",
        F.col("_q")[0].cast("int").alias("q25"),
        F.col("_q")[1].cast("int").alias("q50"),
        F.col("_q")[2].cast("int").alias("q75"),
    )



def stale_repositories_by_owner(repos: DataFrame, years: int = 2) -> DataFrame:
    """Per owner: distinct repositories and those not pushed for ``years`` or more.

    The clock is the table's own: the newest four-digit push year of any row that isn't in
    the future, found by one global aggregate. A repository is stale when its newest push year is at most that
    year minus ``years``; rows without a readable push year are counted but never stale.
    """
    year = F.when(F.col("pushedAt").rlike("^[0-9]{4}"), F.substring("pushedAt", 1, 4).cast("int"))
    dated = repos.select("id", "owner", year.alias("pushYear"))
    newest = dated.where(F.col("pushYear") <= F.year(F.current_date())).agg(F.max("pushYear")).first()[0]
    per_repo = dated.groupBy("owner", "id").agg(F.max("pushYear").alias("lastPush"))
    stale = F.col("lastPush") <= F.lit(newest - years if newest is not None else None)
    out = per_repo.groupBy("owner").agg(
        F.count(F.lit(1)).alias("repos"),
        F.count(F.when(stale, 1)).alias("stale"),
    )
    return out.withColumn("staleShare", F.col("stale") / F.col("repos"))


def language_share_by_year(repos: DataFrame) -> DataFrame:
    """Share of each language among the distinct repositories created in a year.

    Only rows whose creation time starts with four digits have a year. Counts are of
    distinct (id, owner) per year and language; shares of a year sum to 1.
    """
    dated = repos.where(F.col("createdAt").rlike("^[0-9]{4}")).select(
        year_prefix("createdAt").alias("year"), "language", "id", "owner"
    )
    counts = dated.distinct().groupBy("year", "language").agg(F.count(F.lit(1)).alias("repos"))
    return counts.withColumn("share", F.col("repos") / F.sum("repos").over(Window.partitionBy("year")))


# Reference SQL for the exact reports above, over a table named repo_catalog.
STAR_HISTOGRAM_SQL = """
SELECT CAST(CASE WHEN stargazersCount IS NULL OR stargazersCount < 0 THEN -1
                 WHEN stargazersCount = 0 THEN 0
                 ELSE length(CAST(stargazersCount AS VARCHAR)) END AS INT) AS bucket,
       count(*) AS repos
FROM (SELECT DISTINCT * FROM repo_catalog) GROUP BY 1
"""

MEDIAN_STARS_PER_LANGUAGE_SQL = """
SELECT language, count(*) AS n, CAST(quantile_cont(stargazersCount, 0.5) AS DOUBLE) AS medianStars
FROM (SELECT DISTINCT * FROM repo_catalog) WHERE stargazersCount IS NOT NULL GROUP BY language
"""

DISTINCT_LANGUAGES_PER_OWNER_SQL = """
SELECT owner,
       count(DISTINCT CASE WHEN language NOT IN ('unknown', '') THEN language END) AS languages,
       count(DISTINCT id) AS repos
FROM repo_catalog GROUP BY owner
"""

REPOS_BY_LAST_PUSH_YEAR_SQL = """
SELECT substring(pushedAt, 1, 4) AS pushYear, count(*) AS repos, CAST(sum(stargazersCount) AS BIGINT) AS stars
FROM repo_catalog GROUP BY 1
"""

CUMULATIVE_REPOS_BY_YEAR_SQL = """
SELECT owner, year, created,
       CAST(sum(created) OVER (PARTITION BY owner ORDER BY year
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative
FROM (SELECT owner, substring(createdAt, 1, 4) AS year, count(*) AS created
      FROM repo_catalog WHERE createdAt IS NOT NULL GROUP BY 1, 2)
"""

OWNER_ENGAGEMENT_RATIOS_SQL = """
SELECT owner, repos, stars, forks, issues,
       CASE WHEN stars <> 0 THEN CAST(forks AS DOUBLE) / stars END AS forksPerStar,
       CAST(issues AS DOUBLE) / repos AS issuesPerRepo
FROM (SELECT owner, count(*) AS repos,
             CAST(coalesce(sum(stargazersCount), 0) AS BIGINT) AS stars,
             CAST(coalesce(sum(forks), 0) AS BIGINT) AS forks,
             CAST(coalesce(sum(openIssues), 0) AS BIGINT) AS issues
      FROM (SELECT DISTINCT * FROM repo_catalog) GROUP BY owner)
"""

NAME_COLLISIONS_CASE_INSENSITIVE_SQL = """
SELECT owner, lower(name) AS nameKey, count(DISTINCT id) AS ids, list_sort(list(DISTINCT name)) AS names
FROM repo_catalog WHERE name NOT IN ('unknown', '')
GROUP BY 1, 2 HAVING count(DISTINCT id) >= 2
"""

TOP_STARRED_PER_LANGUAGE_SQL = """
SELECT language, CAST(rank AS INT) AS rank, id, owner, name, stargazersCount FROM (
  SELECT *, row_number() OVER (PARTITION BY language
                               ORDER BY stargazersCount DESC, id ASC, owner ASC) AS rank
  FROM (SELECT DISTINCT * FROM repo_catalog) WHERE stargazersCount IS NOT NULL)
WHERE rank <= 10
"""

TOP_OWNERS_BY_STARS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY totalStars DESC, owner ASC) AS INT) AS rank, owner, totalStars, repos
FROM (SELECT owner, CAST(coalesce(sum(stargazersCount), 0) AS BIGINT) AS totalStars, count(DISTINCT id) AS repos
      FROM (SELECT DISTINCT * FROM repo_catalog) WHERE owner <> 'unknown' GROUP BY owner)
ORDER BY totalStars DESC, owner ASC LIMIT 20
"""

LANGUAGE_MIX_PER_OWNER_SQL = """
SELECT owner, language, repos, CAST(repos AS DOUBLE) / sum(repos) OVER (PARTITION BY owner) AS share
FROM (SELECT owner, language, count(*) AS repos
      FROM (SELECT DISTINCT id, owner, language FROM repo_catalog) GROUP BY owner, language)
"""

LANGUAGE_YEAR_ROLLUP_SQL = """
SELECT year, language,
       CAST(CASE GROUPING(year, language) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INT) AS level,
       count(*) AS count
FROM (SELECT substring(createdAt, 1, 4) AS year, language FROM repo_catalog)
GROUP BY ROLLUP (year, language)
"""


def _message_analytics_sql() -> tuple[str, str, str]:
    from repolens.functions.urls import strict_owner_sql
    from repolens.operators.parse import PARSED_RECORDS_SQL

    owner = f"coalesce({strict_owner_sql('html_url')}, 'unknown')"
    redelivered = f"""
SELECT id, count(*) AS copies, count(DISTINCT {owner}) AS owners,
       min("timestamp") AT TIME ZONE 'UTC' AS firstSeen, max("timestamp") AT TIME ZONE 'UTC' AS lastSeen
FROM ({PARSED_RECORDS_SQL}) WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
"""
    delta = f"""
WITH copies AS (
  SELECT id, {owner} AS owner, stargazers_count, "timestamp", "partition", "offset", pos
  FROM ({PARSED_RECORDS_SQL}) WHERE id IS NOT NULL AND stargazers_count IS NOT NULL
), newest AS (
  SELECT id, owner, stargazers_count AS newStars FROM (
    SELECT *, row_number() OVER (PARTITION BY id, owner
                                 ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC, pos DESC) AS rn
    FROM copies) WHERE rn = 1
), stored AS (
  SELECT id, owner, max(stargazersCount) AS storedStars FROM repo_catalog
  WHERE stargazersCount IS NOT NULL GROUP BY id, owner
)
SELECT s.id, s.owner, s.storedStars, n.newStars, CAST(n.newStars AS BIGINT) - s.storedStars AS delta
FROM stored s JOIN newest n ON s.id = n.id AND s.owner = n.owner
"""
    trending = f"""
SELECT CAST(row_number() OVER (ORDER BY delta DESC, id ASC, owner ASC) AS INT) AS rank, id, owner, delta
FROM ({delta}) WHERE delta > 0 ORDER BY delta DESC, id ASC, owner ASC LIMIT 25
"""
    return redelivered, delta, trending


# DuckDB reference SQL for the analytics over delivered records.
REDELIVERED_IDS_SQL, STAR_DELTA_SINCE_CATALOG_SQL, TRENDING_REPOSITORIES_SQL = _message_analytics_sql()

STALE_REPOSITORIES_BY_OWNER_SQL = """
WITH dated AS (
  SELECT id, owner, CASE WHEN regexp_matches(pushedAt, '^[0-9]{4}') THEN CAST(substring(pushedAt, 1, 4) AS INT) END AS pushYear
  FROM repo_catalog
), per_repo AS (SELECT owner, id, max(pushYear) AS lastPush FROM dated GROUP BY owner, id)
SELECT owner, count(*) AS repos,
       count(*) FILTER (WHERE lastPush <= (SELECT max(pushYear) FROM dated) - 2) AS stale,
       CAST(count(*) FILTER (WHERE lastPush <= (SELECT max(pushYear) FROM dated) - 2) AS DOUBLE) / count(*) AS staleShare
FROM per_repo GROUP BY owner
"""

LANGUAGE_SHARE_BY_YEAR_SQL = """
SELECT year, language, repos, CAST(repos AS DOUBLE) / sum(repos) OVER (PARTITION BY year) AS share
FROM (SELECT year, language, count(*) AS repos FROM (
        SELECT DISTINCT substring(createdAt, 1, 4) AS year, language, id, owner FROM repo_catalog
        WHERE regexp_matches(createdAt, '^[0-9]{4}'))
      GROUP BY year, language)
"""
