"""Runs of the streaming ingest that stop part way and start again over a topic that has grown.

The topic is delivered in two parts, each in its own folder of a file-backed topic. The second run
finds the first part as it was and the new one beside it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.sources.tables import append_load
from repolens.sources.topic import read_message_stream


def halves_by_partition(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Messages below the median offset of their partition, and the others."""
    medians = messages.groupBy("partition").agg(F.median("offset").alias("_median"))
    marked = messages.join(medians, "partition").withColumn("_early", F.col("offset") < F.col("_median"))
    marked = marked.select(*messages.columns, "_early")
    return marked.where("_early").drop("_early"), marked.where("NOT _early").drop("_early")


def halves_by_offset(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Messages below and above one offset, half way between the first and the last of all partitions."""
    first, last = messages.agg(F.min("offset"), F.max("offset")).first()
    early = F.col("offset") < ((first or 0) + (last or 0) + 1) // 2
    return messages.where(early), messages.where(~early)


def ingest_in_two_runs(halves: tuple[DataFrame, DataFrame], topic: str, start: Callable) -> None:
    """Deliver the first half to the folder ``topic`` and ingest it, then do the same with the second.

    ``start(stream, run)`` starts the query of run 0 or 1 over the whole topic. It ends when it has
    read what is there.
    """
    spark = halves[0].sparkSession
    for run, half in enumerate(halves):
        half.write.parquet(f"{topic}/part-{run}")
        start(read_message_stream(spark, f"{topic}/*/*.parquet"), run).awaitTermination()


class BrokenAppend(RuntimeError):
    """An append that was made to fail when part of its rows were written."""


def breaking_append() -> Callable[[DataFrame, str, str], None]:
    """An append for ``start_ingest`` that breaks off once: the first time it gets two rows or more, it writes half of them."""
    broken = False

    def append(rows: DataFrame, table: str, load: str) -> None:
        nonlocal broken
        count = 0 if broken else rows.count()
        if count < 2:
            append_load(rows, table, load)
            return
        broken = True
        append_load(rows.orderBy("id", "owner").limit(count // 2), table, load)
        raise BrokenAppend(f"{count // 2} of {count} rows written")

    return append


def run_until_read(start: Callable) -> int:
    """Start a query, and start it again whenever a broken append has ended it; return how often it broke."""
    breaks = 0
    while True:
        try:
            start().awaitTermination()
            return breaks
        except StreamingQueryException as error:
            if BrokenAppend.__name__ not in str(error):
                raise
            breaks += 1


def _scenario_sql() -> tuple[str, str]:
    from repolens.operators.clean import _clean_records_sql
    from repolens.operators.joins import NEW_ROWS_ONLY_SQL
    from repolens.operators.parse import parsed_records_sql

    keys = ['"partition"', '"offset"', '"timestamp"']
    early = (
        "(SELECT * FROM repo_messages m WHERE m.\"offset\" < "
        "(SELECT median(x.\"offset\") FROM repo_messages x WHERE x.\"partition\" = m.\"partition\"))"
    )
    first_run = f"""
SELECT r.* FROM ({_clean_records_sql(parsed_records_sql(early, keys, 'decode(value)'))}) r
WHERE NOT EXISTS (SELECT 1 FROM repo_catalog c WHERE c.id = r.id AND c.owner = r.owner)
"""
    second_run = f"""
SELECT r.* FROM ({_clean_records_sql(parsed_records_sql('repo_messages', keys, 'decode(value)'))}) r
WHERE NOT EXISTS (SELECT 1 FROM repo_catalog c WHERE c.id = r.id AND c.owner = r.owner)
  AND NOT EXISTS (SELECT 1 FROM ({first_run}) f WHERE f.id = r.id AND f.owner = r.owner)
"""
    replay = f"""
SELECT id, owner, size, stargazersCount, htmlUrl FROM ({first_run})
UNION ALL SELECT id, owner, size, stargazersCount, htmlUrl FROM ({second_run})
"""
    return NEW_ROWS_ONLY_SQL, replay


# DuckDB reference SQL: a restart from the checkpoint ends as one uninterrupted run; a
# replay with fresh state appends the first run's rows plus what the full run adds.
INGEST_RESTART_FROM_CHECKPOINT_SQL, INGEST_REPLAY_FRESH_STATE_SQL = _scenario_sql()

_NEW = f"(SELECT * FROM ({INGEST_RESTART_FROM_CHECKPOINT_SQL}))"

# DuckDB reference SQL: running totals and stored rows after an append that broke off, as if it hadn't.
INGEST_RETRY_AFTER_FAILED_APPEND_SQL = f"""
WITH added AS MATERIALIZED {_NEW}
SELECT 'language' AS total, language AS name, count(*) AS repos, count(*) AS stored FROM added GROUP BY language
UNION ALL SELECT 'owner', owner, count(*), count(*) FROM added GROUP BY owner
"""
