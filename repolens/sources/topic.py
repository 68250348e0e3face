"""The listing topic: reading messages as a batch or a stream, and publishing payloads.

Messages have the message-bus layout of ``MESSAGE_SCHEMA``. A topic is either a Kafka
topic (``format="kafka"`` plus connection options) or a folder of Parquet files in the
same layout, which is what offline runs and tests use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from repolens.schema import HEADERS_TYPE, MESSAGE_SCHEMA


def _schema(headers: bool) -> StructType:
    return StructType([*MESSAGE_SCHEMA.fields, StructField("headers", HEADERS_TYPE)]) if headers else MESSAGE_SCHEMA


def read_message_stream(
    spark: SparkSession,
    source: str,
    format: str = "parquet",
    options: dict | None = None,
    headers: bool = False,
) -> DataFrame:
    """Subscribe to the topic from its earliest offset.

    ``format="kafka"``: ``source`` is the topic name and ``options`` must hold
    ``kafka.bootstrap.servers``. Otherwise ``source`` is a folder (or glob) of files
    with the message layout, read with the declared schema. ``headers`` adds the messages' headers.
    """
    options = dict(options or {})
    if format == "kafka":
        return (
            spark.readStream.format("kafka")
            .option("subscribe", source)
            .option("startingOffsets", "earliest")
            .option("includeHeaders", str(headers).lower())
            .options(**options)
            .load()
        )
    return spark.readStream.format(format).schema(_schema(headers)).options(**options).load(source)


def read_messages(
    spark: SparkSession, source: str, format: str = "parquet", options: dict | None = None, headers: bool = False
) -> DataFrame:
    """Read every message of the topic once, as a batch; ``headers`` adds the messages' headers."""
    options = dict(options or {})
    if format == "kafka":
        return (
            spark.read.format("kafka")
            .option("subscribe", source)
            .option("startingOffsets", "earliest")
            .option("endingOffsets", "latest")
            .option("includeHeaders", str(headers).lower())
            .options(**options)
            .load()
        )
    return spark.read.format(format).schema(_schema(headers)).options(**options).load(source)


def payload_messages(bodies: DataFrame, body_col: str = "body") -> DataFrame:
    """Each body verbatim as one message value (UTF-8 bytes) with a null key."""
    return bodies.withColumn("key", F.lit(None).cast("binary")).withColumn(
        "value", F.encode(F.col(body_col), "UTF-8")
    )


def publish_payloads(
    messages: DataFrame,
    sink: str,
    format: str = "parquet",
    options: dict | None = None,
) -> None:
    """Write messages (``key``, ``value``, ``headers`` if there are any) to a Kafka topic or append them to a file topic."""
    options, headers = dict(options or {}), [c for c in messages.columns if c == "headers"]
    if format == "kafka":
        messages.select("key", "value", *headers).write.format("kafka").option("topic", sink).options(**options).save()
        return
    messages.select(*MESSAGE_SCHEMA.fieldNames(), *headers).write.mode("append").format(format).options(**options).save(sink)


def assign_offsets(
    messages: DataFrame,
    existing: DataFrame,
    id_col: str,
    order_cols: list[str],
    timestamp_col: str,
    topic: str,
    partitions: int,
) -> DataFrame:
    """Give new messages topic coordinates after those already in ``existing``.

    A message goes to partition ``id_col mod partitions`` and takes the next offsets of
    that partition in ``order_cols`` order, as a producer appends them. ``id_col`` must
    identify a message. Only the key columns are numbered (a window per topic partition);
    the numbers are joined back on ``id_col``, so no task sorts message bodies. Only the
    per-partition end offsets of ``existing`` are read.
    """
    ends = existing.groupBy("partition").agg((F.max("offset") + 1).alias("next_offset"))
    placed = messages.withColumn("partition", F.pmod(F.col(id_col), F.lit(partitions)).cast("int"))
    keys = placed.select(id_col, "partition", *[c for c in order_cols if c != id_col])
    rank = F.row_number().over(Window.partitionBy("partition").orderBy(*order_cols)) - 1
    numbered = keys.withColumn("_rank", rank).join(ends, "partition", "left").select(
        id_col, (F.coalesce("next_offset", F.lit(0)) + F.col("_rank")).cast("bigint").alias("offset")
    )
    joined = placed.join(numbered, id_col, "inner")
    return joined.select(
        "partition",
        "offset",
        F.col(timestamp_col).cast("timestamp").alias("timestamp"),
        F.lit(0).alias("timestampType"),
        F.lit(topic).alias("topic"),
        F.col("key"),
        F.col("value"),
        *[F.col(c) for c in messages.columns if c == "headers"],
    )
