"""Anti join of new rows against the stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from repolens.schema import STORED_KEY


def new_rows_only(rows: DataFrame, stored: DataFrame | None, keys=None) -> DataFrame:
    """Drop rows whose key (default ``id, owner``) is already stored; keep column order.

    ``stored`` is None when the table does not exist yet, and then every row is new.
    Only the key columns of the stored table are read. The join strategy is left to
    the optimizer: with adaptive execution a small stored side is broadcast at run time,
    a large one is joined by shuffle on the key.
    """
    keys = list(keys or STORED_KEY)
    if stored is None:
        return rows
    return rows.join(stored.select(*keys), keys, "left_anti").select(*rows.columns)


def _new_rows_only_sql() -> str:
    from repolens.operators.clean import CLEAN_RECORDS_SQL

    return f"""
SELECT r.* FROM ({CLEAN_RECORDS_SQL}) r
WHERE NOT EXISTS (SELECT 1 FROM repo_catalog c WHERE c.id = r.id AND c.owner = r.owner)
"""


# DuckDB reference: cleaned rows of repo_messages whose (id, owner) is not in repo_catalog.
NEW_ROWS_ONLY_SQL = _new_rows_only_sql()
