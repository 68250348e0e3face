"""Column expressions used by the operators."""

from repolens.functions.payloads import parse_object, parse_payload
from repolens.functions.text import creation_year, decode_value, has_year_prefix, strip_whitespace, year_prefix
from repolens.functions.urls import owner_from_url, owner_from_url_lenient, url_path

__all__ = [
    "creation_year",
    "decode_value",
    "has_year_prefix",
    "owner_from_url",
    "owner_from_url_lenient",
    "parse_object",
    "parse_payload",
    "strip_whitespace",
    "url_path",
    "year_prefix",
]
