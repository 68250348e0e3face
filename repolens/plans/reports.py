"""The six grouped reports over the repository table, and their refresh.

Every report is one aggregation; Spark aggregates partially before the shuffle, so a
hot group such as one very large owner or the 'unknown' language costs no more than
any other. Aggregates follow SQL null rules: counts count rows, sums, averages and
maxima skip nulls and are null for an all-null group. ``year`` is the unvalidated first
four characters of ``createdAt``; a null ``createdAt`` forms its own group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.functions.text import year_prefix
from repolens.sources.tables import checkpoint_root, overwrite_table, read_table


def lang_repo_count(repos: DataFrame) -> DataFrame:
    """Repositories per language."""
    return repos.groupBy("language").agg(F.count(F.lit(1)).alias("count"))


def org_avg_stats(repos: DataFrame) -> DataFrame:
    """Mean stars and mean forks per owner, unrounded."""
    return repos.groupBy("owner").agg(
        F.avg("stargazersCount").alias("avgStars"),
        F.avg("forks").alias("avgForks"),
    )


def repo_count_by_year(repos: DataFrame) -> DataFrame:
    """Repositories per creation year."""
    return repos.groupBy(year_prefix("createdAt").alias("year")).agg(F.count(F.lit(1)).alias("count"))


def max_stars_per_lang(repos: DataFrame) -> DataFrame:
    """Highest star count per language: the value, not the repository."""
    return repos.groupBy("language").agg(F.max("stargazersCount").alias("maxStars"))


def forks_open_issues_by_year(repos: DataFrame) -> DataFrame:
    """Total forks and open issues per creation year."""
    return repos.groupBy(year_prefix("createdAt").alias("year")).agg(
        F.sum(F.col("forks").cast("bigint")).alias("totalForks"),
        F.sum(F.col("openIssues").cast("bigint")).alias("totalOpenIssues"),
    )


def repo_yearly_summary(repos: DataFrame) -> DataFrame:
    """Stars, watchers, forks and open issues per creation year and owner."""
    return repos.groupBy(year_prefix("createdAt").alias("year"), F.col("owner")).agg(
        F.sum(F.col("stargazersCount").cast("bigint")).alias("totalStars"),
        F.sum(F.col("watchers").cast("bigint")).alias("totalWatchers"),
        F.sum(F.col("forks").cast("bigint")).alias("totalForks"),
        F.sum(F.col("openIssues").cast("bigint")).alias("totalOpenIssues"),
    )


# Report table name to the function computing it, in refresh order.
REPORTS = {
    "lang_repo_count": lang_repo_count,
    "org_avg_stats": org_avg_stats,
    "repo_count_by_year": repo_count_by_year,
    "max_stars_per_lang": max_stars_per_lang,
    "forks_open_issues_by_year": forks_open_issues_by_year,
    "repo_yearly_summary": repo_yearly_summary,
}


def all_report_groups(repos: DataFrame) -> DataFrame:
    """Every report's groups in one aggregation over grouping sets.

    Grouping sets (language), (owner), (year) and (year, owner) carry all the aggregates
    the six reports need, so the table is scanned once and shuffled once; partial
    aggregation runs before the shuffle. ``_set`` names the grouping set of each row,
    which tells a null year apart from a grouping that has no year.
    """
    columns = repos.select(
        "language",
        "owner",
        year_prefix("createdAt").alias("year"),
        "stargazersCount",
        "forks",
        "openIssues",
        "watchers",
    )
    grouped = columns.groupingSets(
        [["language"], ["owner"], ["year"], ["year", "owner"]], "language", "owner", "year"
    ).agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("stargazersCount").alias("avgStars"),
        F.avg("forks").alias("avgForks"),
        F.max("stargazersCount").alias("maxStars"),
        F.sum(F.col("stargazersCount").cast("bigint")).alias("totalStars"),
        F.sum(F.col("watchers").cast("bigint")).alias("totalWatchers"),
        F.sum(F.col("forks").cast("bigint")).alias("totalForks"),
        F.sum(F.col("openIssues").cast("bigint")).alias("totalOpenIssues"),
        F.grouping_id("language", "owner", "year").alias("_set"),
    )
    return grouped


# grouping_id bits are (language, owner, year), a set bit meaning "not grouped".
_BY_LANGUAGE, _BY_OWNER, _BY_YEAR, _BY_YEAR_OWNER = 0b011, 0b101, 0b110, 0b100

# Report name to (grouping set, output columns) over all_report_groups.
REPORT_COLUMNS = {
    "lang_repo_count": (_BY_LANGUAGE, ["language", "count"]),
    "org_avg_stats": (_BY_OWNER, ["owner", "avgStars", "avgForks"]),
    "repo_count_by_year": (_BY_YEAR, ["year", "count"]),
    "max_stars_per_lang": (_BY_LANGUAGE, ["language", "maxStars"]),
    "forks_open_issues_by_year": (_BY_YEAR, ["year", "totalForks", "totalOpenIssues"]),
    "repo_yearly_summary": (_BY_YEAR_OWNER, ["year", "owner", "totalStars", "totalWatchers", "totalForks", "totalOpenIssues"]),
}


def refresh_reports(repos: DataFrame, table_for) -> DataFrame:
    """Replace each report table and return ``table_name, row_count``.

    ``table_for(name)`` gives the table (catalog name or path) to write a report to.
    The repository table is read once: the grouping-set aggregation is checkpointed
    (it holds one row per group, far fewer than the table's rows) and every report is a
    slice of it. Row counts come from the same checkpointed groups.
    """
    spark = repos.sparkSession
    checkpoint_root(spark)
    groups = all_report_groups(repos).checkpoint()
    for name, (grouping, columns) in REPORT_COLUMNS.items():
        overwrite_table(groups.where(F.col("_set") == grouping).select(*columns), table_for(name))
    names = spark.createDataFrame([(n, g) for n, (g, _) in REPORT_COLUMNS.items()], "table_name STRING, _set INT")
    sizes = groups.groupBy("_set").agg(F.count(F.lit(1)).alias("row_count"))
    return names.join(sizes, "_set", "left").select(
        "table_name", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")
    )


#: Columns that a report can be grouped by.
GROUPS = ("year", "owner", "language")


def report_values(spark: SparkSession, table_for) -> DataFrame:
    """All values of the stored report tables, one row each: report, group, ``measure`` and ``value``.

    Group columns that a report lacks are null. ``table_for`` is as in ``refresh_reports``.
    """
    parts = []
    for name, (_, columns) in REPORT_COLUMNS.items():
        groups = [(F.col(g) if g in columns else F.lit(None).cast("string")).alias(g) for g in GROUPS]
        values = [F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in columns if c not in GROUPS]
        parts.append(read_table(spark, table_for(name)).select(F.lit(name).alias("report"), *groups, F.inline(F.array(*values))))
    return reduce(DataFrame.unionByName, parts)


# Reference SQL for the six reports over a table named repo_catalog.
LANG_REPO_COUNT_SQL = "SELECT language, count(*) AS count FROM repo_catalog GROUP BY language"
ORG_AVG_STATS_SQL = (
    "SELECT owner, avg(stargazersCount) AS avgStars, avg(forks) AS avgForks FROM repo_catalog GROUP BY owner"
)
REPO_COUNT_BY_YEAR_SQL = (
    "SELECT substring(createdAt, 1, 4) AS year, count(*) AS count FROM repo_catalog GROUP BY 1"
)
MAX_STARS_PER_LANG_SQL = "SELECT language, max(stargazersCount) AS maxStars FROM repo_catalog GROUP BY language"
FORKS_OPEN_ISSUES_BY_YEAR_SQL = (
    "SELECT substring(createdAt, 1, 4) AS year, CAST(sum(forks) AS BIGINT) AS totalForks, "
    "CAST(sum(openIssues) AS BIGINT) AS totalOpenIssues FROM repo_catalog GROUP BY 1"
)
REPO_YEARLY_SUMMARY_SQL = (
    "SELECT substring(createdAt, 1, 4) AS year, owner, CAST(sum(stargazersCount) AS BIGINT) AS totalStars, "
    "CAST(sum(watchers) AS BIGINT) AS totalWatchers, CAST(sum(forks) AS BIGINT) AS totalForks, "
    "CAST(sum(openIssues) AS BIGINT) AS totalOpenIssues FROM repo_catalog GROUP BY 1, 2"
)
