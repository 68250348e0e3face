"""The record model: one JSON object per line, normalized and exported.

A normalized record keeps every field as received (no defaults, filters or
de-duplication), holds ``id`` as text ('None' when missing or null) and takes its owner
from the lenient rule. The export keeps null fields as JSON null.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repolens.functions.payloads import parse_object
from repolens.functions.urls import owner_from_url_lenient
from repolens.schema import NORMALIZED_FIELDS, RAW_FIELDS, RAW_RECORD_SCHEMA

# Same fields as a listing record, with id read as its JSON text.
_TEXT_ID_SCHEMA = T.StructType(
    [T.StructField("id", T.StringType()) if f.name == "id" else f for f in RAW_RECORD_SCHEMA.fields]
)


# Ids that are the same text in JSON and in the record model.
_WHOLE_NUMBER = r"^-?(0|[1-9][0-9]*)$"


def _written_id(node: str | None) -> str | None:
    """The id of a JSON object as Python writes it; null if Python can't read the object."""
    if node is None:
        return None
    try:
        return str(json.loads(node).get("id")).encode("utf-8", "replace").decode()
    except ValueError:
        return None


def normalize_records(nodes: DataFrame, node_col: str = "node", keep=("line_no",)) -> DataFrame:
    """One normalized record per line holding a JSON object; other lines give no row.

    Ids are texts as Python writes the value: ``True``, ``1.1``, ``{'a': None}``. Only lines whose
    id is no whole number are handed to Python for that.
    """
    keep = list(keep)

    @F.pandas_udf("string")
    def written(lines: pd.Series) -> pd.Series:
        return lines.map(_written_id)

    parsed = nodes.select(*keep, F.col(node_col).alias("_node"), parse_object(node_col, _TEXT_ID_SCHEMA).alias("_r"))
    parsed = parsed.where(F.col("_r").isNotNull())
    fields = {f: F.col("_r")[f] for f in RAW_FIELDS}
    other = F.when(~F.col("_r")["id"].rlike(_WHOLE_NUMBER), F.col("_node"))
    fields["id"] = F.coalesce(written(other), F.col("_r")["id"], F.lit("None"))
    fields["owner"] = owner_from_url_lenient(F.col("_r")["html_url"])
    return parsed.select(*keep, *[fields[f].alias(f) for f in NORMALIZED_FIELDS])


def export_records(records: DataFrame, keep=("line_no",)) -> DataFrame:
    """Each normalized record as one JSON object text, null fields included."""
    keep = list(keep)
    record = F.to_json(F.struct(*[F.col(f) for f in NORMALIZED_FIELDS]), {"ignoreNullFields": "false"})
    return records.select(*keep, record.alias("record"))


def _normalize_sql() -> str:
    from repolens.functions.urls import lenient_owner_sql
    from repolens.operators.parse import _DUCK_FIELDS

    fields = dict(_DUCK_FIELDS)
    fields["id"] = (
        "CASE json_type(e, '$.id') WHEN 'VARCHAR' THEN json_extract_string(e, '$.id') "
        "WHEN 'NULL' THEN 'None' WHEN 'BOOLEAN' THEN if(json_extract_string(e, '$.id') = 'true', 'True', 'False') ELSE coalesce(CAST(json_extract(e, '$.id') AS VARCHAR), 'None') END"
    )
    inner = ", ".join(f"{expr} AS {name}" for name, expr in fields.items())
    names = ", ".join(f for f in NORMALIZED_FIELDS if f != "owner")
    return f"""
SELECT line_no, {names}, {lenient_owner_sql('html_url')} AS owner FROM (
  SELECT line_no, {inner} FROM (
    SELECT line_no, CAST(node AS JSON) AS e FROM repo_nodes
    WHERE json_valid(node) AND json_type(CAST(node AS JSON)) = 'OBJECT'))
"""


# DuckDB reference SQL for normalize_records over repo_nodes.
NORMALIZE_RECORDS_SQL = _normalize_sql()


def _export_sql() -> str:
    pairs = ", ".join(f"'{f}', {f}" for f in NORMALIZED_FIELDS)
    return f"SELECT line_no, CAST(json_object({pairs}) AS VARCHAR) AS record FROM ({NORMALIZE_RECORDS_SQL})"


# DuckDB reference SQL for export_records: one JSON object per record, nulls kept.
EXPORT_RECORDS_SQL = _export_sql()
