"""Past states of repositories, and repositories that are gone."""

from __future__ import annotations

import datetime as dt
import json

from messages import message_rows, record
from repolens.operators.parse import parse_messages
from repolens.plans.history import repository_history, vanished_repositories
from repolens.schema import MESSAGE_SCHEMA


def test_versions_across_days(spark):
    day = 24 * 60
    # Made-up copies in arrival order by time: repeats, a late copy, a state that returns, a bad size.
    stars = [(0, 1), (5, 1), (2 * day, 1), (3 * day, 2), (3 * day + 1, 2), (day, 7), (4 * day, 1)]
    payloads = [[record(1, stars=s)] for _, s in stars] + [[record(1, size=-1, stars=50)]]
    rows = message_rows(payloads, minutes=[m for m, _ in stars] + [5 * day])
    found = repository_history(parse_messages(spark.createDataFrame(rows, MESSAGE_SCHEMA))).orderBy("version").collect()
    assert [r["stargazersCount"] for r in found] == [1, 7, 1, 2, 1]
    assert [r["version"] for r in found] == [1, 2, 3, 4, 5]
    assert [r["validTo"] for r in found] == [r["validFrom"] for r in found[1:]] + [None]


def test_gone_repositories_need_a_complete_listing(spark):
    # Made-up listings. Organization c's is a full page, and a's newer one holds a record without id.
    listings = [("A", [{"id": 1}, {"id": 5}]), ("a", [{"id": 9}, {}]), ("b", [{"id": 2}]), ("c", [{"id": i} for i in range(100, 200)])]
    responses = spark.createDataFrame(
        [(i, org, 200, json.dumps(body), dt.datetime(2027, 1, 6, 0, i)) for i, (org, body) in enumerate(listings)],
        "request_id long, org string, status int, body string, requested_at timestamp",
    )
    stored = spark.createDataFrame([(1, "a"), (2, "a"), (2, "a"), (3, "a"), (3, "b"), (9, "c"), (4, "d")], "id long, owner string")
    got = {(r["id"], r["owner"]): r["listedUnder"] for r in vanished_repositories(stored, responses).collect()}
    assert got == {(2, "a"): ["b"], (3, "a"): [], (3, "b"): []}
