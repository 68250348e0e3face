"""The organization list: one organization name per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.functions.text import strip_whitespace


def org_list_from_lines(lines: DataFrame, line_col: str = "line", line_no_col: str = "line_no") -> DataFrame:
    """Strip white space from each line and drop blank ones; case and repeats stay.

    Returns ``line_no BIGINT, org STRING``, one row per kept line.
    """
    stripped = lines.select(
        F.col(line_no_col).cast("bigint").alias("line_no"),
        strip_whitespace(F.col(line_col)).alias("org"),
    )
    return stripped.where(F.col("org").isNotNull() & (F.length("org") > 0))


def read_org_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a plain-text organization list file into ``line_no, org``.

    A missing file raises. ``line_no`` is the 1-based position of the line: the lines are
    numbered with ``zipWithIndex``, which counts each split's lines in one small job and
    then numbers every split in parallel.
    """
    numbered = spark.read.text(path).rdd.zipWithIndex().map(lambda pair: (pair[0][0], pair[1] + 1))
    lines = spark.createDataFrame(numbered, "line STRING, line_no BIGINT")
    return org_list_from_lines(lines)


# Reference SQL over a table named org_lines (white space as Unicode defines it).
_SPACE_CLASS = r"[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
READ_ORG_LIST_SQL = f"""
SELECT line_no, org FROM (
  SELECT line_no, regexp_replace(line, '^{_SPACE_CLASS}+|{_SPACE_CLASS}+$', '', 'g') AS org FROM org_lines)
WHERE length(org) > 0
"""

