"""Cleaning steps that turn raw records into repository-table rows.

The order matters and is kept by ``clean_records``: owner, defaults, drop incomplete,
first copy per id, casts, valid size, renames. Defaults are filled before the drop, so
only a null ``id`` or ``html_url`` removes a record; the size check runs after the
de-duplication, so a first copy with a bad size claims its id and is then discarded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.functions.urls import owner_from_url
from repolens.schema import (
    ARRIVAL_ORDER,
    CAST_TYPES,
    FILL_DEFAULTS,
    RAW_FIELDS,
    RENAMES,
    REPOSITORY_COLUMNS,
    REQUIRED_FIELDS,
)
from repolens.operators.dedupe import first_per_key


def with_owner(records: DataFrame, url_col: str = "html_url") -> DataFrame:
    """Add ``owner`` from the record's URL with the strict rule."""
    return records.withColumn("owner", owner_from_url(url_col))


def fill_defaults(df: DataFrame, defaults: dict | None = None) -> DataFrame:
    """Null text becomes its default ('unknown'); empty strings stay."""
    return df.na.fill(defaults or FILL_DEFAULTS)


def drop_incomplete(df: DataFrame, required=None) -> DataFrame:
    """Drop records with a null in any required field."""
    return df.na.drop(subset=list(required or REQUIRED_FIELDS))


def cast_columns(df: DataFrame, types: dict | None = None) -> DataFrame:
    """Cast to the declared types with ``try_cast``: a value that does not fit is null."""
    types = types or CAST_TYPES
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items() if c in df.columns})


def keep_valid_size(df: DataFrame, size_col: str = "size") -> DataFrame:
    """Keep size >= 0; zero stays, negative and null go."""
    return df.where(F.col(size_col) >= 0)


def rename_columns(df: DataFrame, mapping: dict | None = None) -> DataFrame:
    """Rename raw JSON names to the table's camelCase names."""
    return df.withColumnsRenamed(mapping or RENAMES)


def prepare_records(records: DataFrame) -> DataFrame:
    """Owner, defaults and required fields: the steps that run before de-duplication.

    After the defaults, ``name`` and ``owner`` can no longer be null, so of the required
    fields only ``id`` and ``html_url`` can remove a record. Testing just those two keeps
    the owner expression out of the filter: the optimizer evaluates the filter first and
    the URL parsing once, for kept records only.
    """
    filled = fill_defaults(with_owner(records))
    still_nullable = [c for c in REQUIRED_FIELDS if c not in FILL_DEFAULTS]
    return drop_incomplete(filled, still_nullable)


def finish_records(first_copies: DataFrame) -> DataFrame:
    """Casts, size check and renames after de-duplication, in table column order."""
    typed = cast_columns(first_copies.select(*RAW_FIELDS, "owner"))
    return rename_columns(keep_valid_size(typed)).select(*REPOSITORY_COLUMNS)


def clean_records(records: DataFrame, order=None) -> DataFrame:
    """Raw records (with arrival columns) to repository rows, one per surviving id."""
    first = first_per_key(prepare_records(records), ["id"], list(order or ARRIVAL_ORDER))
    return finish_records(first)


def _prepared_records_sql(parsed_sql: str) -> str:
    """DuckDB: owner, defaults and required fields over parsed records (with timestamp)."""
    from repolens.functions.urls import strict_owner_sql

    return f"""
SELECT "partition", "offset", "timestamp", pos, id,
       coalesce(name, 'unknown') AS name, created_at, updated_at, size, pushed_at, html_url,
       stargazers_count, coalesce(language, 'unknown') AS language, forks, open_issues, watchers,
       coalesce({strict_owner_sql('html_url')}, 'unknown') AS owner
FROM ({parsed_sql})
WHERE id IS NOT NULL AND html_url IS NOT NULL
"""


def _first_copies_sql(parsed_sql: str) -> str:
    return f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY "timestamp", "partition", "offset", pos) AS _rn
  FROM ({_prepared_records_sql(parsed_sql)}))
WHERE _rn = 1
"""


def _clean_records_sql(parsed_sql: str) -> str:
    return f"""
SELECT id, name, created_at AS createdAt, updated_at AS updatedAt, size, pushed_at AS pushedAt,
       html_url AS htmlUrl, stargazers_count AS stargazersCount, language, forks,
       open_issues AS openIssues, watchers, owner
FROM ({_first_copies_sql(parsed_sql)})
WHERE size >= 0
"""


def _reference_sql():
    from repolens.operators.parse import PARSED_RECORDS_SQL

    return (
        _prepared_records_sql(PARSED_RECORDS_SQL),
        _first_copies_sql(PARSED_RECORDS_SQL),
        _clean_records_sql(PARSED_RECORDS_SQL),
    )


# DuckDB reference SQL over repo_messages: cleaned rows and first copies per id.
PREPARED_RECORDS_SQL, FIRST_COPIES_SQL, CLEAN_RECORDS_SQL = _reference_sql()
FIRST_COPY_PER_ID_SQL = (
    'SELECT id, "partition", "offset", pos, owner, size, stargazers_count FROM (' + FIRST_COPIES_SQL + ")"
)
MESSAGES_TO_LANGUAGE_COUNTS_SQL = (
    "SELECT language, count(*) AS count FROM (" + CLEAN_RECORDS_SQL + ") GROUP BY language"
)
