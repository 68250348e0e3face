"""Messages to raw repository records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.functions.payloads import parse_payload
from repolens.functions.text import decode_value


def parse_messages(messages: DataFrame, keep=("partition", "offset", "timestamp")) -> DataFrame:
    """Decode each message value as UTF-8, parse it as a JSON array and explode it.

    One row per array element with ``pos`` (0-based element position) and the twelve
    declared fields; a null element gives an all-null record. Bad payloads give no rows.
    Columns: ``keep`` columns of the message, ``pos``, then the raw fields.
    """
    keep = list(keep)
    parsed = messages.select(*keep, parse_payload(decode_value("value")).alias("_records"))
    return flatten_struct(explode_records(parsed, "_records", "_record"), "_record")


def explode_records(df: DataFrame, array_col: str, out_col: str = "record") -> DataFrame:
    """One row per array element with its 0-based ``pos``; a null or empty array gives none.

    Uses the outer generator plus a filter on ``pos``: with the plain generator the
    optimizer adds a non-empty-array filter below the projection, which would evaluate
    the array expression (a JSON parse) twice.
    """
    others = [c for c in df.columns if c != array_col]
    exploded = df.select(*others, F.posexplode_outer(array_col).alias("pos", out_col))
    return exploded.where(F.col("pos").isNotNull())


def flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    """Promote the fields of a struct column to top-level columns."""
    others = [c for c in df.columns if c != struct_col]
    return df.select(*others, f"{struct_col}.*")


def _duck_text(field: str) -> str:
    """A text field: strings as they are, other JSON values as their JSON text."""
    return (
        f"CASE json_type(e, '$.{field}') WHEN 'VARCHAR' THEN json_extract_string(e, '$.{field}') "
        f"WHEN 'NULL' THEN NULL ELSE CAST(json_extract(e, '$.{field}') AS VARCHAR) END"
    )


def _duck_integer(field: str, sql_type: str) -> str:
    """An integer field: JSON integers in range; quoted, fractional or too large gives null."""
    return (
        f"CASE WHEN json_type(e, '$.{field}') IN ('BIGINT', 'UBIGINT', 'HUGEINT') "
        f"THEN TRY_CAST(json_extract_string(e, '$.{field}') AS {sql_type}) END"
    )


_DUCK_FIELDS = {
    "id": _duck_integer("id", "BIGINT"),
    "name": _duck_text("name"),
    "created_at": _duck_text("created_at"),
    "updated_at": _duck_text("updated_at"),
    "size": _duck_integer("size", "INTEGER"),
    "pushed_at": _duck_text("pushed_at"),
    "html_url": _duck_text("html_url"),
    "stargazers_count": _duck_integer("stargazers_count", "INTEGER"),
    "language": _duck_text("language"),
    "forks": _duck_integer("forks", "INTEGER"),
    "open_issues": _duck_integer("open_issues", "INTEGER"),
    "watchers": _duck_integer("watchers", "INTEGER"),
}

def parsed_records_sql(source: str, keys: list[str], text: str) -> str:
    """DuckDB: explode the payload text of ``source`` rows into typed records.

    A payload is read only when it is valid JSON; a lone object counts as a one-element
    array; an array holding anything but objects and nulls yields nothing. ``keys`` are
    kept beside ``pos`` and the twelve fields.
    """
    kept = ", ".join(keys)
    fields = ",\n       ".join(f"{expr} AS {name}" for name, expr in _DUCK_FIELDS.items())
    return f"""
WITH docs AS (
  SELECT {kept}, CASE WHEN json_valid({text}) THEN CAST({text} AS JSON) END AS doc FROM {source}
), arrays AS (
  SELECT {kept}, CASE json_type(doc) WHEN 'ARRAY' THEN json_extract(doc, '$[*]')
                                     WHEN 'OBJECT' THEN [doc] END AS elems
  FROM docs
), usable AS (
  SELECT * FROM arrays
  WHERE elems IS NOT NULL AND len(elems) > 0
    AND list_bool_and(list_transform(elems, lambda x: json_type(x) IN ('OBJECT', 'NULL')))
), elements AS (
  SELECT {kept}, unnest(elems) AS e, CAST(generate_subscripts(elems, 1) - 1 AS INTEGER) AS pos FROM usable
)
SELECT {kept}, pos, {fields}
FROM elements
"""


# DuckDB reference for parse_messages; the record form keeps the message timestamp.
PARSED_RECORDS_SQL = parsed_records_sql("repo_messages", ['"partition"', '"offset"', '"timestamp"'], "decode(value)")
PARSE_MESSAGES_SQL = (
    'SELECT "partition", "offset", pos, ' + ", ".join(_DUCK_FIELDS) + f" FROM ({PARSED_RECORDS_SQL})"
)
