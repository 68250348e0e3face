"""Text helpers: white-space stripping, year prefixes, message decoding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space, including the separators \x1c-\x1f.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(text) -> Column:
    """Remove all leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(_col(text), _EDGE_SPACE, "")


def year_prefix(timestamp_text) -> Column:
    """First four characters of an ISO-8601 text, unvalidated; null stays null."""
    return F.substring(_col(timestamp_text), 1, 4)


def creation_year(created_at="createdAt") -> Column:
    """Creation year of a repository: the first four characters of its creation time."""
    return year_prefix(created_at)


def decode_value(value) -> Column:
    """Message bytes read as UTF-8 text; invalid bytes never raise an error."""
    return _col(value).cast("string")


def has_year_prefix(text) -> Column:
    """True when the text starts with four ASCII digits."""
    return F.coalesce(_col(text).rlike(r"^[0-9]{4}"), F.lit(False))
