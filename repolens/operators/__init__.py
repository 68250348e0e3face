"""DataFrame -> DataFrame transforms shared by batch and streaming jobs."""

from repolens.operators.clean import (
    cast_columns,
    clean_records,
    drop_incomplete,
    fill_defaults,
    finish_records,
    keep_valid_size,
    prepare_records,
    rename_columns,
    with_owner,
)
from repolens.operators.dedupe import first_per_key, last_per_key
from repolens.operators.joins import new_rows_only
from repolens.operators.parse import explode_records, flatten_struct, parse_messages
from repolens.operators.records import export_records, normalize_records

__all__ = [
    "cast_columns",
    "clean_records",
    "drop_incomplete",
    "explode_records",
    "export_records",
    "fill_defaults",
    "finish_records",
    "first_per_key",
    "flatten_struct",
    "keep_valid_size",
    "last_per_key",
    "new_rows_only",
    "normalize_records",
    "parse_messages",
    "prepare_records",
    "rename_columns",
    "with_owner",
]
