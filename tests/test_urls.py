"""Owner rules on hand-picked URLs, and both rules against the standard URL splitter."""

from __future__ import annotations

import pytest

import bruteforce as bf
from repolens.functions import owner_from_url, owner_from_url_lenient, strip_whitespace, year_prefix

# (url, strict owner, lenient owner); hosts are made up for the test.
CASES = [
    ("https://h.org/g/t", "g", "g"),
    ("https://h.org/g/", "g", "g"),
    ("https://h.org/g/t#f", "g", "g"),
    ("/g/t", "g", "g"),
    ("https://h.org/g", None, "g"),
    ("https://h.org/g?x=/y/", None, "g"),
    ("h.org/g/t", None, "g"),
    ("https://h.org/", None, ""),
    ("https://h.org//t", None, ""),
    ("https://h.org", None, None),
    ("", None, None),
    (None, None, None),
    ("https://h.org/a b/t", "a b", "a b"),
    ("https://h.org/a%20b/t", "a%20b", "a%20b"),
    ("https://[bad/g/t", None, None),
    ("   https://h.org/g/t", "g", "g"),
    ("https://h.org/g\t/t", "g", "g"),
    ("ftp://h.org/Acme/t", "Acme", "Acme"),
    ("https://[::1]/g/t", "g", "g"),
    ("https://h/g;x", None, "g"),
    ("https://h/g;x/t", "g;x", "g;x"),
    ("git://h/g;x", None, "g;x"),
]


@pytest.mark.parametrize("url,strict,lenient", CASES)
def test_owner_rules(spark, url, strict, lenient):
    row = (
        spark.createDataFrame([(url,)], "u STRING")
        .select(owner_from_url("u").alias("s"), owner_from_url_lenient("u").alias("l"))
        .first()
    )
    assert (row.s, row.l) == (strict, lenient)
    assert (bf.strict_owner(url), bf.lenient_owner(url)) == (strict, lenient)


def test_year_prefix_and_stripping(spark):
    # Made-up creation times and list lines.
    df = spark.createDataFrame(
        [("2011-06-14T23:41:37Z", "  google  "), ("garbage", "\tNetflix\r"), ("20", ""), (None, None)],
        "c STRING, line STRING",
    )
    got = [tuple(r) for r in df.select(year_prefix("c"), strip_whitespace("line")).collect()]
    assert got == [("2011", "google"), ("garb", "Netflix"), ("20", ""), (None, None)]


def test_owner_rules_on_generated_urls(spark):
    import random

    import duckdb

    from repolens.functions.urls import lenient_owner_sql, strict_owner_sql

    # Made-up URL-like strings mixing schemes, hosts, brackets, user info and separators.
    rng = random.Random(5)
    pieces = list("ab1:/?#[]%.@; \t-+v") + ["https://", "git://", "//", "h.org", "::1", "v1.x", "fe80::1%eth0", "1.2.3.4", "u:p@"]
    urls = sorted({"".join(rng.choice(pieces) for _ in range(rng.randint(0, 12))) for _ in range(6000)})
    df = spark.createDataFrame([(u,) for u in urls], "u STRING")
    got = {r.u: (r.s, r.l) for r in df.select("u", owner_from_url("u").alias("s"), owner_from_url_lenient("u").alias("l")).collect()}
    assert all(got[u] == (bf.strict_owner(u), bf.lenient_owner(u)) for u in urls)
    con = duckdb.connect()
    con.execute("CREATE TABLE t (htmlUrl VARCHAR)")
    con.executemany("INSERT INTO t VALUES (?)", [(u,) for u in urls])
    rows = con.execute(f"SELECT htmlUrl, {strict_owner_sql('htmlUrl')}, {lenient_owner_sql('htmlUrl')} FROM t").fetchall()
    assert all(got[u] == (s, l) for u, s, l in rows)
