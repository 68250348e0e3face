"""Listing requests: one first-page request per listed organization.

Requests run inside Spark tasks, one by one; the number of partitions bounds how many run at
once. A failure becomes a row (``status`` null, ``error`` set) and never stops the other
organizations.
"""

from __future__ import annotations

import sys

from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Query string of a listing request: the first page, with up to 1000 repositories.
FIRST_PAGE_QUERY = "per_page=1000&page=1"

# Functions of this module run inside Python workers; pickling them by value lets
# executors run them without the package installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ANSWER_SCHEMA = "status INT, body STRING, error STRING"


def http_get(url: str) -> tuple[int, str]:
    """Plain HTTP GET returning ``(status, text)``; raises on transport errors."""
    import urllib.error
    import urllib.request

    try:
        with urllib.request.urlopen(url, timeout=60) as response:
            return response.status, response.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")


def request_urls(orgs: DataFrame, url_template: str) -> DataFrame:
    """Add the request URL of each organization.

    ``url_template`` is a ``%s`` format for the organization name, normally the listing
    endpoint followed by ``?`` and ``FIRST_PAGE_QUERY``.
    """
    return orgs.withColumn("url", F.format_string(url_template, F.col("org")))


def fetch_payloads(
    orgs: DataFrame,
    fetch: Callable[..., tuple[int, str]],
    url_template: str,
    partitions: int = 8,
    inputs: tuple[str, ...] = ("url",),
) -> DataFrame:
    """Request every organization's first page; one result row per input row.

    ``fetch`` maps a URL to ``(status, body)`` (``http_get`` for plain HTTP) and runs on
    executors; ``url_template`` is as in ``request_urls``. ``inputs`` names the columns whose
    values ``fetch`` gets instead of the URL, such as those of ``with_recorded_answers``.
    Persist or write the result before reusing it: a retried task repeats its requests.
    """
    requests = request_urls(orgs, url_template).select(*dict.fromkeys(["line_no", "org", "url", *inputs]))

    def answer(*values):
        try:
            status, body = fetch(*values)
            return None if status is None else int(status), body, None
        except Exception as exc:
            return None, None, f"{type(exc).__name__}: {exc}"

    # Bodies are large: without Arrow a worker holds a hundred of them at a time, not ten thousand.
    # The answer counts as random, so that Spark never makes a request twice for one row.
    answered = F.udf(answer, ANSWER_SCHEMA, useArrow=False).asNondeterministic()(*inputs)
    columns = [F.col("line_no").cast("bigint").alias("line_no"), "org", "url"]
    return requests.repartition(partitions).select(*columns, answered.alias("answer")).select("line_no", "org", "url", "answer.*")


#: Columns that hold the answer of an earlier pass.
RECORDED = ("recorded_status", "recorded_body", "recorded_error")


def with_recorded_answers(orgs: DataFrame, responses: DataFrame) -> DataFrame:
    """``orgs`` with what each line's request was answered in a recorded pass, in the columns ``RECORDED``.

    ``responses`` has ``request_id`` (the line requested), ``status``, ``body`` and ``error``. Every
    task gets only the answers to its own requests.
    """
    columns = [F.col(name.removeprefix("recorded_")).alias(name) for name in RECORDED]
    return orgs.join(responses.select(F.col("request_id").alias("line_no"), *columns), "line_no", "left")


def replay(status: int | None, body: str | None, error: str | None) -> tuple[int, str | None]:
    """A fetcher that answers as recorded; a request that failed or has no answer fails."""
    if status is None:
        raise ConnectionError(error or "no recorded response")
    return status, body


def usable_payloads(responses: DataFrame) -> DataFrame:
    """Responses that can be published: status exactly 200 and a non-empty body."""
    return responses.where((F.col("status") == 200) & F.col("body").isNotNull() & (F.length("body") > 0))


def fetch_outcome(responses: DataFrame) -> DataFrame:
    """Label each response: published, failed, empty or status_<code>."""
    outcome = (
        F.when((F.col("status") == 200) & (F.length("body") > 0), F.lit("published"))
        .when(F.col("status").isNull(), F.lit("failed"))
        .when(F.col("status") == 200, F.lit("empty"))
        .otherwise(F.concat(F.lit("status_"), F.col("status").cast("string")))
    )
    return responses.withColumn("outcome", outcome)


# Reference SQL over a table named fetch_responses.
USABLE_PAYLOADS_SQL = """
SELECT request_id, org, body FROM fetch_responses WHERE status = 200 AND length(body) > 0
"""
