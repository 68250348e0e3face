"""A listing pass that can break off and go on with the next request.

A pass works in steps. Each step makes the next requests of the list and stores their answers, then
publishes the usable ones, then notes that it has done so. A pass that broke off publishes what isn't
noted, perhaps for a second time, and goes on behind the last stored answer. Every message names its
request in its headers, so that readers can drop the second copy.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repolens.sources.fetch import fetch_payloads, usable_payloads
from repolens.sources.orgs import READ_ORG_LIST_SQL
from repolens.sources.tables import checkpoint_root, partition_values, table_exists
from repolens.sources.topic import assign_offsets, payload_messages, publish_payloads, read_messages


class ListingPass:
    """The pass ``name`` over the list ``orgs`` (``line_no``, ``org``), with its progress in ``folder``.

    ``fetch``, ``url_template`` and ``inputs`` are those of ``fetch_payloads``; ``orgs`` has the columns
    that ``inputs`` names. Answers are published to the file-backed topic ``sink``. ``run`` marks the
    messages of requests made from now on.
    """

    def __init__(
        self, name: str, orgs: DataFrame, folder: str, sink: str, fetch: Callable, url_template: str,
        inputs: tuple[str, ...] = ("url",), run: int = 1, topic: str = "repo-listings", partitions: int = 4,
    ):
        self.spark, self.name, self.orgs, self.sink, self.run = orgs.sparkSession, name, orgs, sink, run
        self.fetch, self.url_template, self.inputs = fetch, url_template, inputs
        self.topic, self.partitions = topic, partitions
        self.answers, self.published = f"{folder}/answers", f"{folder}/published"
        self.complete = {self.answers: set(), self.published: set()}  # steps found whole, which are not looked at again
        checkpoint_root(self.spark)

    def _steps(self, folder: str) -> set[int]:
        new = {int(step) for step in partition_values(self.spark, folder, "step")} - self.complete[folder]
        self.complete[folder] |= {step for step in new if table_exists(self.spark, f"{folder}/step={step}")}
        return set(self.complete[folder])

    def request_next(self, count: int) -> int:
        """Make the next ``count`` requests, in list order, and store their answers; returns how many were left to make.

        Only requests whose answers were never stored are made again after a break.
        """
        steps = self._steps(self.answers)
        waiting = self.orgs
        if steps:
            last = self.spark.read.parquet(f"{self.answers}/step={max(steps)}").agg(F.max("line_no")).first()[0]
            waiting = waiting.where(F.col("line_no") > last)
        # Only line numbers are sorted: what else a request needs may be large, and a sorted limit ends in one task.
        end = waiting.select("line_no").orderBy("line_no").limit(count).agg(F.max("line_no")).first()[0]
        asked = waiting.where((F.col("line_no") <= end) | (F.lit(False) if steps else F.col("line_no").isNull()))
        # Checkpointed, so that the answers are written in as few files as there are tasks, once each.
        done = fetch_payloads(asked, self.fetch, self.url_template, inputs=self.inputs).withColumn("run", F.lit(self.run)).checkpoint()
        made = done.count()
        if made:
            done.write.parquet(f"{self.answers}/step={max(steps, default=0) + 1}")
        return made

    def publish(self, note: bool = True) -> None:
        """Publish the usable answers of all steps that aren't noted as published, and note them unless told not to."""
        for step in sorted(self._steps(self.answers) - self._steps(self.published)):
            answers = self.spark.read.parquet(f"{self.answers}/step={step}")
            named = {"pass": F.lit(self.name), "request_id": F.col("line_no"), "org": F.col("org"), "run": F.col("run")}
            headers = F.array(*[F.struct(F.lit(k).alias("key"), F.encode(v.cast("string"), "UTF-8").alias("value")) for k, v in named.items()])
            messages = payload_messages(usable_payloads(answers)).withColumns({"headers": headers, "published_at": F.current_timestamp()})
            known = read_messages(self.spark, self.sink) if table_exists(self.spark, self.sink) else None
            ends = self.spark.createDataFrame([], "partition INT, offset BIGINT") if known is None else known
            placed = assign_offsets(messages, ends, "line_no", ["line_no"], "published_at", self.topic, self.partitions)
            publish_payloads(placed, self.sink)
            if note:
                self.spark.range(1).write.parquet(f"{self.published}/step={step}")

    def finish(self, count: int = 1000) -> None:
        """Publish what is open and make all requests that are left, ``count`` in each step."""
        self.publish()
        while self.request_next(count):
            self.publish()


def header(name: str) -> Column:
    """The text of a message's header; null if it has none of that name."""
    found = F.filter("headers", lambda h: h["key"] == name)
    return F.decode(F.get(found, 0)["value"], "UTF-8")


def each_answer_once(messages: DataFrame, repeats_within: str = "1 day") -> DataFrame:
    """Messages with the columns ``pass`` and ``request_id`` of their headers, without those that repeat a request.

    In a stream a repeat is found if its time is no more than ``repeats_within`` later. Messages that
    name no request are left out.
    """
    keys = ["pass", "request_id"]
    named = messages.withColumns({"pass": header("pass"), "request_id": header("request_id").cast("bigint")}).where("request_id IS NOT NULL")
    if messages.isStreaming:
        return named.withWatermark("timestamp", repeats_within).dropDuplicatesWithinWatermark(keys)
    return named.dropDuplicates(keys)


# DuckDB reference SQL over org_lines and fetch_responses: each usable answer, and the half of the list it belongs to.
RESUME_LISTING_PASS_SQL = f"""
WITH requests AS (
  SELECT line_no, row_number() OVER (ORDER BY line_no) AS nth, count(*) OVER () AS n FROM ({READ_ORG_LIST_SQL}))
SELECT f.request_id, f.org, encode(f.body) AS value, CAST(CASE WHEN nth <= n // 2 THEN 1 ELSE 2 END AS INTEGER) AS run
FROM requests JOIN fetch_responses f ON f.request_id = line_no WHERE f.status = 200 AND length(f.body) > 0
"""
