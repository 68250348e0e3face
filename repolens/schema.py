"""Schemas, defaults and column names of the repository data model."""

from pyspark.sql import types as T

# The twelve fields read from each repository object of a listing payload, in payload order.
RAW_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("updated_at", T.StringType()),
        T.StructField("size", T.IntegerType()),
        T.StructField("pushed_at", T.StringType()),
        T.StructField("html_url", T.StringType()),
        T.StructField("stargazers_count", T.IntegerType()),
        T.StructField("language", T.StringType()),
        T.StructField("forks", T.IntegerType()),
        T.StructField("open_issues", T.IntegerType()),
        T.StructField("watchers", T.IntegerType()),
    ]
)

# A listing payload: a JSON array of repository objects.
PAYLOAD_SCHEMA = T.ArrayType(RAW_RECORD_SCHEMA)

RAW_FIELDS = [f.name for f in RAW_RECORD_SCHEMA.fields]

# Message-bus layout of the listing topic (the columns a Kafka source yields).
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
        T.StructField("topic", T.StringType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

# The headers that a message can have besides; a topic's files may lack the column.
HEADERS_TYPE = T.ArrayType(T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())]))

# Position of a record in the topic: message coordinates plus element position.
ARRIVAL_ORDER = ["timestamp", "partition", "offset", "pos"]

# Nulls in these columns become the text 'unknown' during cleaning.
DEFAULT_TEXT = "unknown"
FILL_DEFAULTS = {"name": DEFAULT_TEXT, "language": DEFAULT_TEXT, "owner": DEFAULT_TEXT}

# A record missing any of these is dropped (after the defaults are filled).
REQUIRED_FIELDS = ["id", "name", "html_url", "owner"]

# Raw JSON names to repository-table column names.
RENAMES = {
    "created_at": "createdAt",
    "updated_at": "updatedAt",
    "pushed_at": "pushedAt",
    "html_url": "htmlUrl",
    "stargazers_count": "stargazersCount",
    "open_issues": "openIssues",
}

# Declared types of the cleaned record; casting is a no-op for parsed input.
CAST_TYPES = {
    "id": "bigint",
    "size": "int",
    "stargazers_count": "int",
    "forks": "int",
    "open_issues": "int",
    "watchers": "int",
}

REPOSITORY_COLUMNS = [RENAMES.get(f, f) for f in RAW_FIELDS] + ["owner"]

REPOSITORY_SCHEMA = T.StructType(
    [T.StructField(RENAMES.get(f.name, f.name), f.dataType) for f in RAW_RECORD_SCHEMA.fields]
    + [T.StructField("owner", T.StringType())]
)

# The key the stored table is checked against before an append.
STORED_KEY = ["id", "owner"]

# Normalized record (record model): name first, id as text, then the other fields and owner.
NORMALIZED_FIELDS = ["name", "id"] + [f for f in RAW_FIELDS if f not in ("id", "name")] + ["owner"]
