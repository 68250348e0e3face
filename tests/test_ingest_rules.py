"""Parsing, cleaning, first copies and the anti join against the plain-Python model."""

from __future__ import annotations

import pytest

import bruteforce as bf
from row_checks import assert_same_rows
from repolens import jobs
from repolens.schema import REPOSITORY_COLUMNS

FOLDERS = ["small_dir", "odd_dir"]


def _messages(data_dir):
    rows = bf.read_rows(f"{data_dir}/repo_messages.parquet")
    unique = {}
    for m in rows:
        unique.setdefault((m["partition"], m["offset"]), m)
    return list(unique.values())


@pytest.mark.parametrize("folder", FOLDERS)
def test_parse_messages(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = [
        tuple([r["partition"], r["offset"], r["pos"]] + [r[f] for f in bf.FIELDS])
        for r in bf.parse_messages(_messages(data_dir))
    ]
    actual = jobs.run_parse_messages(spark, data_dir).collect()
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_clean_records(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = [tuple(r[c] for c in REPOSITORY_COLUMNS) for r in bf.clean(bf.parse_messages(_messages(data_dir)))]
    actual = jobs.run_clean_repository_records(spark, data_dir).collect()
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_first_copy_per_id(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    firsts = bf.first_copies(bf.prepared(bf.parse_messages(_messages(data_dir))))
    expected = [
        (r["id"], r["partition"], r["offset"], r["pos"], r["owner"], r["size"], r["stargazers_count"])
        for r in firsts.values()
    ]
    assert_same_rows(jobs.run_first_copy_per_id(spark, data_dir).collect(), expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_new_rows_only(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    cleaned = bf.clean(bf.parse_messages(_messages(data_dir)))
    catalog = bf.read_rows(f"{data_dir}/repo_catalog.parquet")
    expected = [tuple(r[c] for c in REPOSITORY_COLUMNS) for r in bf.new_rows(cleaned, catalog)]
    assert_same_rows(jobs.run_new_rows_only(spark, data_dir).collect(), expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_owner_rules_match_url_splitter(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    urls = {r["htmlUrl"] for r in bf.read_rows(f"{data_dir}/repo_catalog.parquet")}
    urls |= {r["html_url"] for r in bf.parse_messages(_messages(data_dir))}
    df = spark.createDataFrame([(u,) for u in urls], "htmlUrl STRING")
    from repolens.functions import owner_from_url, owner_from_url_lenient

    got = df.select("htmlUrl", owner_from_url("htmlUrl"), owner_from_url_lenient("htmlUrl")).collect()
    for url, strict, lenient in got:
        assert strict == bf.strict_owner(url), url
        assert lenient == bf.lenient_owner(url), url
