"""One listing pass: organization list to published messages."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.sources.fetch import fetch_payloads, http_get, usable_payloads
from repolens.sources.orgs import read_org_list
from repolens.sources.tables import checkpoint_root, table_exists
from repolens.sources.topic import assign_offsets, payload_messages, publish_payloads, read_messages


def collect_and_publish_pass(
    spark: SparkSession,
    org_list_path: str,
    sink: str,
    url_template: str,
    fetch: Callable[[str], tuple[int, str]] = http_get,
    concurrency: int = 8,
    sink_format: str = "kafka",
    sink_options: dict | None = None,
    topic: str = "repo-listings",
    partitions: int = 4,
) -> DataFrame:
    """Read the list, request each organization's first page, publish usable bodies.

    Requests run in ``concurrency`` tasks. The responses are checkpointed before anything
    is published, so a retried publishing task never repeats a request. A failed request
    only skips its organization. Returns the fetch results (one row per listed line).
    ``sink_format="kafka"`` writes to the topic named ``sink`` (``sink_options`` holds the
    broker settings). A file topic (``"parquet"``) gets the message layout: messages go
    round-robin over ``partitions`` after the topic's current end offsets, in list order,
    stamped with the publishing time.
    """
    checkpoint_root(spark)
    orgs = read_org_list(spark, org_list_path)
    responses = fetch_payloads(orgs, fetch, url_template, concurrency).checkpoint()
    messages = payload_messages(usable_payloads(responses))
    if sink_format != "kafka":
        existing = (
            read_messages(spark, sink)
            if table_exists(spark, sink)
            else spark.createDataFrame([], "partition INT, offset BIGINT")
        )
        messages = assign_offsets(
            messages.withColumn("published_at", F.current_timestamp()),
            existing,
            "line_no",
            ["line_no"],
            "published_at",
            topic,
            partitions,
        )
    publish_payloads(messages, sink, format=sink_format, options=sink_options)
    return responses
