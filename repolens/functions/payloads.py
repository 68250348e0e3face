"""Listing payloads: a JSON array of repository objects read with a fixed schema."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repolens.schema import RAW_RECORD_SCHEMA

# Text in single quotes is not JSON.
_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}
_LONE_OBJECT = r"^\s*\{"


def parse_elements(text, element: T.DataType) -> Column:
    """Parse payload text into an array of elements of one type; a lone object is an array of one.

    The parser stops where a value ends and would miss what follows. So the text is read as the first
    of two arrays. The second holds a hash of the text, which no text can hold itself: the two arrays
    are found like that only if the text is one whole value.
    """
    text = F.col(text) if isinstance(text, str) else text
    end, lone = F.xxhash64(text).cast("string"), text.rlike(_LONE_OBJECT)
    record = isinstance(element, T.StructType)
    last = F.concat(F.lit('{"id":'), end, F.lit("}")) if record else end
    array = F.when(lone, F.concat(F.lit("["), text, F.lit("]"))).otherwise(text)
    framed = F.concat(F.lit("["), array, F.lit(",["), last, F.lit("]]"))
    # As an array element the parsed value can be used several times without being parsed again.
    parsed = F.array(F.from_json(framed, T.ArrayType(T.ArrayType(element)), _OPTIONS))

    def whole(p: Column) -> Column:
        found = F.get(F.get(p, 1), 0)
        ended = (found["id"] if record else found).cast("string") == end
        return (F.size(p) == 2) & ended & (~lone | (F.size(F.get(p, 0)) == 1))

    return F.get(F.transform(parsed, lambda p: F.when(whole(p), F.get(p, 0))), 0)


def parse_payload(text) -> Column:
    """Parse payload text into array<struct> with the declared twelve-field schema.

    A lone object is read as a one-element array; null, empty, non-JSON and truncated text, text
    with anything behind the value, and arrays holding a non-object element, give null (no
    records). A field whose value does not fit its type is null while the rest of the record survives.
    """
    return parse_elements(text, RAW_RECORD_SCHEMA)


def parse_object(text, record: T.StructType = RAW_RECORD_SCHEMA) -> Column:
    """Parse text that is one JSON object, by default with the declared schema; all else gives null."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(_LONE_OBJECT), F.get(parse_elements(text, record), 0))
