"""Data-quality audits of the list, the requests, the topic and the stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repolens.functions.payloads import parse_elements, parse_payload
from repolens.functions.text import decode_value, has_year_prefix
from repolens.functions.urls import owner_from_url, owner_from_url_lenient
from repolens.operators.parse import explode_records
from repolens.schema import RAW_FIELDS, REPOSITORY_COLUMNS
from repolens.sources.fetch import fetch_outcome, usable_payloads
from repolens.sources.orgs import READ_ORG_LIST_SQL


def owner_rule_disagreements(repos: DataFrame) -> DataFrame:
    """Distinct stored URLs on which the strict and lenient owner rules differ."""
    urls = repos.select("htmlUrl").distinct()
    both = urls.select(
        "htmlUrl",
        owner_from_url("htmlUrl").alias("strictOwner"),
        owner_from_url_lenient("htmlUrl").alias("lenientOwner"),
    )
    return both.where(~F.col("strictOwner").eqNullSafe(F.col("lenientOwner")))


def requested_org_mismatch(responses: DataFrame) -> DataFrame:
    """Records of usable responses whose URL owner is not the requested organization.

    Owner and organization are compared case-insensitively; a record without an owner
    is a mismatch too.
    """
    bodies = usable_payloads(responses).select("request_id", "org", parse_payload("body").alias("_records"))
    records = bodies.select("request_id", "org", F.posexplode_outer("_records").alias("pos", "_r")).where(
        F.col("pos").isNotNull() & F.col("_r.id").isNotNull()
    )
    owned = records.select(
        "request_id", F.col("pos").cast("int"), "org", F.col("_r.id").alias("id"), owner_from_url("_r.html_url").alias("owner")
    )
    return owned.where(F.col("owner").isNull() | (F.lower("owner") != F.lower("org")))


def year_prefix_audit(repos: DataFrame) -> DataFrame:
    """Distinct createdAt values (null included) not starting with four ASCII digits."""
    return (
        repos.where(~has_year_prefix("createdAt"))
        .groupBy("createdAt")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def catalog_duplicate_rows(repos: DataFrame) -> DataFrame:
    """Full rows stored more than once, with their number of copies."""
    copies = repos.groupBy(*REPOSITORY_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return copies.where(F.col("copies") > 1).select("id", "owner", "copies")


def ids_with_several_owners(repos: DataFrame) -> DataFrame:
    """Ids stored under two or more distinct owners, with the sorted owners.

    Pairs are made distinct first, so an id's list holds each owner once however many
    rows repeat it.
    """
    pairs = repos.select("id", "owner").distinct()
    per_id = pairs.groupBy("id").agg(F.count(F.lit(1)).alias("_n"), F.sort_array(F.collect_list("owner")).alias("owners"))
    return per_id.where(F.col("_n") >= 2).select("id", "owners")


def orgs_without_payload(orgs: DataFrame, responses: DataFrame) -> DataFrame:
    """Listed organizations none of whose lines has a usable recorded response."""
    usable = usable_payloads(responses).select(F.col("request_id").alias("line_no"), F.lit(1).alias("_ok"))
    lines = orgs.join(usable, "line_no", "left")
    per_org = lines.groupBy("org").agg(F.count(F.lit(1)).alias("lines"), F.max("_ok").alias("_any"))
    return per_org.where(F.col("_any").isNull()).select("org", "lines")


def fetch_outcomes_by_org(responses: DataFrame) -> DataFrame:
    """Requests per organization and outcome of the listing pass."""
    return fetch_outcome(responses).groupBy("org", "outcome").agg(F.count(F.lit(1)).alias("requests"))


# The twelve declared fields, for marking schema drift.
DECLARED_FIELDS = list(RAW_FIELDS)


def payload_field_inventory(messages: DataFrame) -> DataFrame:
    """Per top-level field name, how many delivered objects carry it."""
    payload = decode_value("value")
    # Variants tell an object from a text that looks like one. They refuse objects that repeat a
    # field name; only such payloads, and broken ones, are read once more as plain texts.
    variants = F.transform(parse_elements(payload, T.VariantType()), lambda e: F.to_json(e))
    as_text = F.coalesce(variants, parse_elements(payload, T.StringType()))
    # Outer generators plus null filters: with the plain ones the optimizer adds a
    # non-empty filter that evaluates the JSON parse (and the key extraction) twice.
    elements = messages.select(F.explode_outer(as_text).alias("_e")).where(F.col("_e").isNotNull())
    keys = elements.select(F.explode_outer(F.array_distinct(F.json_object_keys("_e"))).alias("field"))
    counts = keys.where(F.col("field").isNotNull()).groupBy("field").agg(F.count(F.lit(1)).alias("objects"))
    return counts.withColumn("declared", F.col("field").isin(DECLARED_FIELDS))


def values_lost_in_parsing(messages: DataFrame) -> DataFrame:
    """Delivered values that the fixed schema turns into nulls, one row for each element and field.

    A value is lost if it doesn't fit the type of its field, or if the field's name is written in
    another letter case. ``recordLost`` tells whether the record lacks an id, page URL or size, so that
    an ingest can't store it. Only elements with a lost value are read field by field.
    """
    payload = decode_value("value")
    both = F.arrays_zip(parse_payload(payload).alias("record"), parse_elements(payload, T.StringType()).alias("text"))
    keys = ["partition", "offset"]
    elements = explode_records(messages.select(*keys, both.alias("_both")), "_both", "_element").select(
        *keys, "pos", F.col("_element.record").alias("record"), F.col("_element.text").alias("text")
    )
    missing = F.array_compact(F.array(*[F.when(F.col("record")[f].isNull(), F.lit(f)) for f in RAW_FIELDS]))
    declared = F.array(*[F.lit(f) for f in RAW_FIELDS])
    # Only ASCII letters count as the same in another case.
    plain = lambda name: F.translate(name, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    gone = lambda name: F.array_contains(declared, plain(name)) & (
        F.array_contains(missing, name) | ~F.array_contains(declared, name)
    )
    lost = F.filter(F.json_object_keys("text"), gone)
    values = F.from_json("text", T.MapType(T.StringType(), T.VariantType()))
    named = elements.where(F.size(lost) > 0).select(
        *keys, "pos", "record", F.map_filter(values, lambda name, _: gone(name)).alias("values")
    )
    found = named.select(*keys, "pos", "record", F.explode("values").alias("field", "_value")).where(~F.is_variant_null("_value"))
    kind = F.schema_of_variant("_value")
    names = {"STRING": "text", "BOOLEAN": "boolean", "ARRAY": "array", "OBJECT": "object"}
    kinds = F.coalesce(*[F.when(kind.startswith(k), F.lit(v)) for k, v in names.items()], F.lit("number"))
    needed = [F.col("record")[f].isNull() for f in ("id", "html_url", "size")]
    return found.select(
        *keys, "pos", "field", kinds.alias("type"), F.try_variant_get("_value", "$", "string").alias("value"),
        (needed[0] | needed[1] | needed[2]).alias("recordLost"),
    )


def quarantine_bad_messages(messages: DataFrame) -> DataFrame:
    """Messages whose payload yields no record with an id: the dead letters."""
    records = parse_payload(decode_value("value"))
    has_id = F.coalesce(F.exists(records, lambda r: r["id"].isNotNull()), F.lit(False))
    bad = messages.where(~has_id)
    return bad.select(
        "partition",
        "offset",
        "timestamp",
        F.coalesce(F.octet_length("value"), F.lit(0)).cast("bigint").alias("bytes"),
        decode_value("value").alias("payload"),
    )



def late_messages(messages: DataFrame, block: int = 100_000) -> DataFrame:
    """Messages whose producer time is earlier than that of a lower offset in their partition.

    ``previousMax`` is the newest timestamp among the partition's lower offsets and
    ``lateSeconds`` how far the message trails it. The running maximum is computed in two
    levels so that no topic partition is sorted in one task: offsets are cut into blocks
    of ``block``, each block's maximum is aggregated, a prefix maximum runs over the few
    block rows of a partition, and the maximum within a block runs per block.
    """
    keyed = messages.select("partition", "offset", "timestamp").withColumn(
        "_block", F.floor(F.col("offset") / block)
    )
    per_block = keyed.groupBy("partition", "_block").agg(F.max("timestamp").alias("_block_max"))
    earlier_blocks = Window.partitionBy("partition").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_block.select("partition", "_block", F.max("_block_max").over(earlier_blocks).alias("_before"))
    within = Window.partitionBy("partition", "_block").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    inside = keyed.withColumn("_inside", F.max("timestamp").over(within))
    joined = inside.join(prefix, ["partition", "_block"], "left")
    previous = F.greatest("_before", "_inside")
    late = joined.withColumn("previousMax", previous).where(F.col("timestamp") < F.col("previousMax"))
    return late.select(
        "partition",
        "offset",
        "timestamp",
        "previousMax",
        (F.unix_micros("previousMax") - F.unix_micros("timestamp")).cast("double").alias("_us"),
    ).select("partition", "offset", "timestamp", "previousMax", (F.col("_us") / 1e6).alias("lateSeconds"))


# Reference SQL for the catalog and request audits, over tables of the same names.
YEAR_PREFIX_AUDIT_SQL = """
SELECT createdAt, count(*) AS rows FROM repo_catalog
WHERE NOT coalesce(regexp_matches(createdAt, '^[0-9]{4}'), false)
GROUP BY createdAt
"""

CATALOG_DUPLICATE_ROWS_SQL = """
SELECT id, owner, count(*) AS copies FROM repo_catalog
GROUP BY id, name, createdAt, updatedAt, size, pushedAt, htmlUrl, stargazersCount,
         language, forks, openIssues, watchers, owner
HAVING count(*) > 1
"""

IDS_WITH_SEVERAL_OWNERS_SQL = """
SELECT id, list_sort(list(DISTINCT owner)) AS owners FROM repo_catalog
GROUP BY id HAVING count(DISTINCT owner) >= 2
"""

FETCH_OUTCOMES_BY_ORG_SQL = """
SELECT org,
       CASE WHEN status = 200 AND length(body) > 0 THEN 'published'
            WHEN status IS NULL THEN 'failed'
            WHEN status = 200 THEN 'empty'
            ELSE 'status_' || CAST(status AS VARCHAR) END AS outcome,
       count(*) AS requests
FROM fetch_responses GROUP BY 1, 2
"""

ORGS_WITHOUT_PAYLOAD_SQL = f"""
WITH orgs AS ({READ_ORG_LIST_SQL}),
usable AS (SELECT request_id FROM fetch_responses WHERE status = 200 AND length(body) > 0)
SELECT org, count(*) AS lines FROM orgs
GROUP BY org
HAVING count(*) FILTER (WHERE line_no IN (SELECT request_id FROM usable)) = 0
"""


def _message_audits_sql() -> tuple[str, str, str]:
    from repolens.functions.urls import strict_owner_sql
    from repolens.operators.parse import PARSED_RECORDS_SQL, parsed_records_sql

    quarantine = f"""
SELECT m."partition", m."offset", m."timestamp" AT TIME ZONE 'UTC' AS "timestamp",
       CAST(coalesce(octet_length(m.value), 0) AS BIGINT) AS bytes, decode(m.value) AS payload
FROM repo_messages m
WHERE NOT EXISTS (SELECT 1 FROM ({PARSED_RECORDS_SQL}) p
                  WHERE p."partition" = m."partition" AND p."offset" = m."offset" AND p.id IS NOT NULL)
"""
    declared = ", ".join(f"'{f}'" for f in DECLARED_FIELDS)
    inventory = f"""
WITH docs AS (
  SELECT CASE WHEN json_valid(decode(value)) THEN CAST(decode(value) AS JSON) END AS doc FROM repo_messages
), elems AS (
  SELECT unnest(CASE json_type(doc) WHEN 'ARRAY' THEN json_extract(doc, '$[*]')
                                    WHEN 'OBJECT' THEN [doc] END) AS e FROM docs
), fields AS (
  SELECT unnest(list_distinct(json_keys(e))) AS field FROM elems WHERE json_type(e) = 'OBJECT'
)
SELECT field, count(*) AS objects, field IN ({declared}) AS declared FROM fields GROUP BY field
"""
    usable = "(SELECT request_id, org, body FROM fetch_responses WHERE status = 200 AND length(body) > 0)"
    records = parsed_records_sql(usable, ["request_id", "org"], "body")
    mismatch = f"""
SELECT request_id, pos, org, id, owner FROM (
  SELECT request_id, pos, org, id, {strict_owner_sql('html_url')} AS owner FROM ({records}) WHERE id IS NOT NULL)
WHERE owner IS NULL OR lower(owner) <> lower(org)
"""
    return quarantine, inventory, mismatch


# DuckDB reference SQL for the topic and request audits.
QUARANTINE_BAD_MESSAGES_SQL, PAYLOAD_FIELD_INVENTORY_SQL, REQUESTED_ORG_MISMATCH_SQL = _message_audits_sql()

LATE_MESSAGES_SQL = """
SELECT "partition", "offset", "timestamp" AT TIME ZONE 'UTC' AS "timestamp",
       previousMax AT TIME ZONE 'UTC' AS previousMax,
       (epoch_us(previousMax) - epoch_us("timestamp")) / 1e6 AS lateSeconds
FROM (SELECT "partition", "offset", "timestamp",
             max("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset"
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previousMax
      FROM repo_messages)
WHERE "timestamp" < previousMax
"""


def _lost_values_sql() -> str:
    from repolens.operators.parse import PARSED_RECORDS_SQL

    declared = ", ".join(f"'{f}'" for f in DECLARED_FIELDS)
    nulls = " ".join(f"WHEN '{f}' THEN {f} IS NULL" for f in DECLARED_FIELDS)
    records = PARSED_RECORDS_SQL.replace(", pos, ", ", pos, e, ", 1)
    value = "json_extract(e, '$.\"' || field || '\"')"
    return f"""
SELECT "partition", "offset", pos, field,
       CASE WHEN json_type({value}) = 'VARCHAR' THEN 'text' WHEN json_type({value}) IN ('ARRAY', 'OBJECT', 'BOOLEAN')
            THEN lower(json_type({value})) ELSE 'number' END AS type,
       json_extract_string({value}, '$') AS value, id IS NULL OR html_url IS NULL OR size IS NULL AS recordLost
FROM (SELECT *, unnest(json_keys(e)) AS field FROM ({records}) WHERE json_type(e) = 'OBJECT')
WHERE lower(field) IN ({declared}) AND json_type({value}) <> 'NULL' AND CASE field {nulls} ELSE true END
"""


# DuckDB reference SQL over repo_messages: delivered values that the schema can't hold.
VALUES_LOST_IN_PARSING_SQL = _lost_values_sql()
