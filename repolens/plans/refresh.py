"""Refresh of the report tables from appended rows alone.

What the reports need is kept as sums, counts and maxima of each group. These can be merged: a refresh
aggregates only the loads that the repository table gained since the last one, adds them to the kept
groups, and writes the report tables from the result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.functions.text import year_prefix
from repolens.plans.reports import GROUPS, REPORT_COLUMNS
from repolens.sources.tables import LOAD, loads_of, overwrite_table, partition_values, read_loads

_GROUP = ["language", "owner", "year", "_set"]
#: Kept column and what it is summed from. Counts of values that aren't null give the averages.
_SUMS = {
    "totalStars": "stargazersCount", "totalForks": "forks", "totalWatchers": "watchers", "totalOpenIssues": "openIssues",
}
_COUNTS = {"count": "*", "withStars": "stargazersCount", "withForks": "forks"}


def mergeable_groups(repos: DataFrame) -> DataFrame:
    """The groups of all six reports with sums, counts and maxima that can be merged; one scan and one shuffle."""
    rows = repos.select("language", "owner", year_prefix("createdAt").alias("year"), *_SUMS.values())
    sets = [["language"], ["owner"], ["year"], ["year", "owner"]]
    return rows.groupingSets(sets, "language", "owner", "year").agg(
        *[F.count(column).alias(name) for name, column in _COUNTS.items()],
        *[F.sum(F.col(column).cast("bigint")).alias(name) for name, column in _SUMS.items()],
        F.max("stargazersCount").alias("maxStars"),
        F.grouping_id("language", "owner", "year").alias("_set"),
    )


def merged(groups: DataFrame) -> DataFrame:
    """Groups that occur more than once, as one."""
    return groups.groupBy(*_GROUP).agg(*[F.sum(c).alias(c) for c in (*_COUNTS, *_SUMS)], F.max("maxStars").alias("maxStars"))


class ReportState:
    """The groups of the reports and the loads that they cover, in versions under ``folder``.

    A version counts once its list of loads is written, which is the last step. A refresh that broke
    off before leaves the version before in force, and the next one covers the same loads again.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.groups, self.covered = spark, f"{folder}/groups", f"{folder}/covered"

    def latest(self) -> tuple[int, DataFrame | None, set[str]]:
        """Number, groups and loads of the newest version; 0 and nothing before the first."""
        version = max((int(v) for v in partition_values(self.spark, self.covered, "version")), default=0)
        if not version:
            return 0, None, set()
        rows = self.spark.read.parquet(f"{self.covered}/version={version}").collect()
        return version, self.spark.read.parquet(f"{self.groups}/{rows[0]['groups']}"), {r[LOAD] for r in rows}

    def extend(self, table: str) -> tuple[int, DataFrame | None]:
        """Add the loads of ``table`` that aren't covered yet; the new version and its groups."""
        version, groups, covered = self.latest()
        new = loads_of(self.spark, table) - covered
        if not new:
            return version, groups
        added = mergeable_groups(read_loads(self.spark, table, new))
        name = uuid.uuid4().hex
        merged(added if groups is None else groups.unionByName(added)).write.parquet(f"{self.groups}/{name}")
        rows = self.spark.createDataFrame([(name, load) for load in sorted(covered | new)], f"groups STRING, {LOAD} STRING")
        rows.coalesce(1).write.parquet(f"{self.covered}/version={version + 1}")
        return version + 1, self.spark.read.parquet(f"{self.groups}/{name}")


def report_of(groups: DataFrame, name: str) -> DataFrame:
    """One of the six reports from its groups."""
    grouping, columns = REPORT_COLUMNS[name]
    values = groups.where(F.col("_set") == grouping).withColumns(
        {"avgStars": F.try_divide("totalStars", "withStars"), "avgForks": F.try_divide("totalForks", "withForks")}
    )
    return values.select(*columns)


def refresh_from_appended(spark: SparkSession, table: str, state: str, table_for) -> int:
    """Bring the report tables up to date with a repository table that is kept in loads; returns the version.

    Only loads that the ``state`` folder doesn't cover are read, all of them the first time. ``table_for``
    is as in ``refresh_reports``. A table without loads leaves the reports alone.
    """
    version, groups = ReportState(spark, state).extend(table)
    if groups is not None:
        for name in REPORT_COLUMNS:
            overwrite_table(report_of(groups, name), table_for(name))
    return version


def changed_values(before: DataFrame, after: DataFrame) -> DataFrame:
    """Values of ``report_values`` that are new or differ, with their values ``before`` and ``after``."""
    keys = ["report", *GROUPS, "measure"]
    old = before.select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("value").alias("before"))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    both = after.withColumnRenamed("value", "after").join(old, same, "left")
    return both.where(F.col("_report").isNull() | ~F.col("before").eqNullSafe(F.col("after"))).select(*keys, "before", "after")


def _changes_sql() -> str:
    from repolens.plans.ingest import LISTING_PASS_TO_REPORTS_SQL, PUBLISH_AND_INGEST_SQL
    from repolens.operators.joins import NEW_ROWS_ONLY_SQL

    after = LISTING_PASS_TO_REPORTS_SQL.replace(PUBLISH_AND_INGEST_SQL, NEW_ROWS_ONLY_SQL)
    before = after.replace("FROM grown", "FROM repo_catalog")
    same = " AND ".join(f"a.{k} IS NOT DISTINCT FROM b.{k}" for k in ("report", *GROUPS, "measure"))
    return f"""
SELECT a.report, a.year, a.owner, a.language, a.measure, b.value AS before, a.value AS after
FROM ({after}) a LEFT JOIN ({before}) b ON {same}
WHERE b.report IS NULL OR a.value IS DISTINCT FROM b.value
"""


# DuckDB reference SQL over repo_catalog and repo_messages: report values that an ingest changes.
REFRESH_AFTER_INGEST_SQL = _changes_sql()
