"""Record model, organization list, listing requests and publishing."""

from __future__ import annotations

import json
import os
import uuid

import pytest

import bruteforce as bf
from row_checks import assert_same_rows
from repolens import jobs
from repolens.operators.parse import parse_messages
from repolens.operators.records import normalize_records
from repolens.plans.audits import payload_field_inventory
from repolens.plans.ingest import collect_and_publish
from repolens.schema import MESSAGE_SCHEMA, NORMALIZED_FIELDS
from repolens.sources.fetch import fetch_payloads, usable_payloads
from repolens.sources.orgs import org_list_from_lines, read_org_list


def _expected_normalized(data_dir):
    out = []
    for row in bf.read_rows(f"{data_dir}/repo_nodes.parquet"):
        try:
            obj = json.loads(row["node"])
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue
        rec = bf.typed_record(obj)
        raw_id = obj.get("id")
        rec["id"] = str(raw_id)
        rec["owner"] = bf.lenient_owner(rec["html_url"])
        out.append(tuple([row["line_no"]] + [rec[f] for f in NORMALIZED_FIELDS]))
    return out


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_normalize_records(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(jobs.run_normalize_records(spark, data_dir).collect(), _expected_normalized(data_dir))


def test_record_ids_are_written_as_python_does(spark):
    # Made-up lines with every kind of id, and lines that are no object.
    ids = ["7", '"x"', "true", "false", "null", "1.10", "1E2", "1e16", "0.00001", "99999999999999999999", '"\\ud800"', '{"b":[null,true],"a":"q"}']
    texts = ["7", "x", "True", "False", "None", "1.1", "100.0", "1e+16", "1e-05", "99999999999999999999", "?", "{'b': [None, True], 'a': 'q'}"]
    lines = [f'{{"id":{i}}}' for i in ids] + ["{'id':1}", '{"id":1} x', "[]", "", None, "null"]
    nodes = spark.createDataFrame(list(enumerate(lines)), "line_no long, node string")
    assert {r.line_no: r.id for r in normalize_records(nodes).collect()} == dict(enumerate(texts))


def test_field_inventory_counts_objects_only(spark):
    # Made-up payloads: a lone object, a text that looks like an object, a number, a repeated name.
    payloads = ['{"a":1}', '["{\\"t\\":1}",{"a":1,"id":2}]', '[3,{"a":1}]', '[{"a":1,"a":2}]', '[{"a":1}', None]
    table = spark.createDataFrame([(bytearray(p.encode()) if p else None,) for p in payloads], "value binary")
    assert {tuple(r) for r in payload_field_inventory(table).collect()} == {("a", 4, False), ("id", 1, True)}


def test_export_keeps_nulls_and_owner(spark, small_dir):
    normalized = {r[0]: r[1:] for r in _expected_normalized(small_dir)}
    exported = jobs.run_export_records(spark, small_dir).collect()
    assert len(exported) == len(normalized)
    for line_no, text in exported:
        obj = json.loads(text)
        assert list(obj) == NORMALIZED_FIELDS
        assert tuple(obj[f] for f in NORMALIZED_FIELDS) == normalized[line_no]
        assert isinstance(obj["id"], str)


def test_org_list_strips_unicode_space_and_keeps_repeats(spark):
    # Made-up list lines with assorted white space.
    lines = [(1, "  google\t"), (2, " Netflix "), (3, "   "), (4, ""), (5, "google"), (6, "Google\r"), (7, "a b")]
    got = org_list_from_lines(spark.createDataFrame(lines, "line_no BIGINT, line STRING")).collect()
    assert sorted(map(tuple, got)) == [(1, "google"), (2, "Netflix"), (5, "google"), (6, "Google"), (7, "a b")]


def test_org_list_file(spark, tmp_folder):
    path = f"{tmp_folder}/orgs.txt"
    with open(path, "w") as f:
        f.write("google\n\n  apache \njenkinsci")
    assert [tuple(r) for r in read_org_list(spark, path).orderBy("line_no").collect()] == [
        (1, "google"),
        (3, "apache"),
        (4, "jenkinsci"),
    ]


def test_fetch_turns_failures_into_rows(spark):
    def fake_fetch(url):
        if "boom" in url:
            raise ConnectionError("made-up failure")
        if "gone" in url:
            return 404, '{"message":"Not Found"}'
        return 200, '[{"id": 1}]'

    orgs = spark.createDataFrame([(1, "ok"), (2, "gone"), (3, "boom")], "line_no BIGINT, org STRING")
    got = {r.org: r for r in fetch_payloads(orgs, fake_fetch, "https://h.example/orgs/%s/repos", 2).collect()}
    assert got["ok"].status == 200 and got["ok"].url == "https://h.example/orgs/ok/repos"
    assert got["gone"].status == 404
    assert got["boom"].status is None and "made-up failure" in got["boom"].error
    assert [r.org for r in usable_payloads(fetch_payloads(orgs, fake_fetch, "%s", 2)).collect()] == ["ok"]


def test_no_request_is_repeated_when_answers_are_filtered(spark, tmp_folder):
    def fake_fetch(url):
        with open(f"{tmp_folder}/{uuid.uuid4().hex}", "w") as f:
            f.write(url)
        return 200, url

    orgs = spark.createDataFrame([(i, f"o{i}") for i in range(5)], "line_no BIGINT, org STRING")
    assert len(usable_payloads(fetch_payloads(orgs, fake_fetch, "%s", 2)).where("body > 'o1'").collect()) == 3
    assert len(os.listdir(tmp_folder)) == 5


def test_collect_and_publish_matches_list_and_responses(spark, small_dir):
    lines = {r["line_no"]: r["line"].strip() for r in bf.read_rows(f"{small_dir}/org_lines.parquet")}
    expected = []
    for r in bf.read_rows(f"{small_dir}/fetch_responses.parquet"):
        org = lines.get(r["request_id"])
        if org and r["status"] == 200 and r["body"]:
            expected.append((r["request_id"], org, None, r["body"].encode("utf-8")))
    got = jobs.run_collect_and_publish(spark, small_dir).collect()
    assert_same_rows(got, expected)


def test_published_messages_parse_like_the_topic(spark, small_dir):
    orgs = org_list_from_lines(spark.read.parquet(f"{small_dir}/org_lines.parquet"))
    messages = collect_and_publish(orgs, spark.read.parquet(f"{small_dir}/fetch_responses.parquet"))
    assert messages.where("key IS NOT NULL").count() == 0
    assert parse_messages(messages.withColumnRenamed("request_id", "offset"), keep=("offset",)).count() > 0


PAYLOADS = [
    ('[{"id":1,"name":"a","size":3},{"id":2}]', [(0, 1, "a", 3), (1, 2, None, None)]),
    ('{"id":5,"name":{"x":1},"size":"7"}', [(0, 5, '{"x":1}', None)]),
    ('[1,{"id":3}]', []),
    ('[null,{"id":4,"size":1.5}]', [(0, None, None, None), (1, 4, None, None)]),
    ('[{"id":6},{"id":7', []),
    ("", []),
    (None, []),
    ("[]", []),
    ('{"message":"x"}', [(0, None, None, None)]),
    ('[{"id":99999999999999999999,"size":3000000000,"name":12}]', [(0, None, "12", None)]),
    ('[{"ID":8,"Name":"q"}]', [(0, None, None, None)]),
    ("plain text error", []),
    ('[{"id":1}] and more', []),
    ('[{"id":1}]]', []),
    ('{"id":1},{"id":2}', []),
    ("[{'id':1}]", []),
    (' \n{"id":1} ', [(0, 1, None, None)]),
]


@pytest.mark.parametrize("payload,expected", PAYLOADS)
def test_payload_parsing_rules(spark, payload, expected):
    # Made-up payloads covering malformed and mistyped input.
    value = None if payload is None else bytearray(payload.encode("utf-8"))
    df = spark.createDataFrame([(0, 0, None, 0, "t", None, value)], MESSAGE_SCHEMA)
    got = [(r.pos, r.id, r.name, r.size) for r in parse_messages(df).orderBy("pos").collect()]
    assert got == expected


def test_listing_pass_publishes_usable_bodies_to_a_file_topic(spark, tmp_folder):
    from repolens.plans.producer import collect_and_publish_pass
    from repolens.sources.topic import read_messages

    with open(f"{tmp_folder}/orgs.txt", "w") as f:
        f.write("alpha\n\n beta\ngamma\nalpha")

    def fake_fetch(url):
        # Made-up answers: beta fails, gamma has an empty page, alpha has one repository.
        if "beta" in url:
            return 500, "server error"
        if "gamma" in url:
            return 200, "[]"
        return 200, '[{"id": 7, "html_url": "https://h.example/alpha/x", "size": 1}]'

    topic = f"{tmp_folder}/topic"
    responses = collect_and_publish_pass(spark, f"{tmp_folder}/orgs.txt", topic, "%s", fake_fetch, 2, "parquet")
    assert responses.count() == 4
    messages = read_messages(spark, topic)
    assert messages.count() == 3
    assert messages.select("partition", "offset").distinct().count() == 3
    assert messages.where("key IS NOT NULL").count() == 0
    assert parse_messages(messages).where("id = 7").count() == 2


def test_recorded_answers_are_given_to_their_own_requests(spark):
    from repolens.sources.fetch import RECORDED, replay, with_recorded_answers

    # Made-up list and answers: one good, one failed, one never recorded.
    orgs = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "line_no long, org string")
    recorded = spark.createDataFrame(
        [(1, 200, "[]", None), (2, None, None, "timed out")], "request_id long, status int, body string, error string"
    )
    got = fetch_payloads(with_recorded_answers(orgs, recorded), replay, "https://h.example/%s", 2, RECORDED)
    # Arrow would hand ten thousand large bodies to a worker at once.
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" in plan and "Arrow" not in plan and "Pandas" not in plan
    rows = {r["org"]: (r["status"], r["body"], r["error"]) for r in got.collect()}
    assert rows == {
        "a": (200, "[]", None),
        "b": (None, None, "ConnectionError: timed out"),
        "c": (None, None, "ConnectionError: no recorded response"),
    }


def test_text_after_a_json_value_is_refused(spark):
    from repolens.functions.payloads import parse_object, parse_payload

    # Made up: valid JSON values with something behind them, and values that are whole.
    bad = [
        '[{"id":1}],"many":[{"id":7}]', '[{"id":1}],"a":2', '{"id":1},"z":{}', '[{"id":1}],[{"id":7}]', '[{"id":1}],[{"id":7}]] x',
        '[{"id":1}] x', '{"id":1},{"id":2}', '{"id":1}],[{"id":2}', '[{"id":1}],"end":0} x', '{"id":1}]', "[{'id':1}]", '[{"id":1},5]', "5", "", None,
    ]
    good = ['[{"id":1}]', ' {"id":1}\n', '[{"id":1, "topics":["a"],"x":{"id":5}} ] ']
    rows = spark.createDataFrame([(t,) for t in bad + good], "t string")
    found = rows.select(parse_payload("t").alias("many"), parse_object("t").alias("one")).collect()
    assert [r["many"] for r in found[: len(bad)]] == [None] * len(bad) and [r["one"] for r in found[: len(bad)]] == [None] * len(bad)
    assert [[e["id"] for e in r["many"]] for r in found[len(bad) :]] == [[1]] * 3
    assert [r["one"] and r["one"]["id"] for r in found[len(bad) :]] == [None, 1, None]
