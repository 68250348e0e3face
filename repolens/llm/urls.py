"""URL filters: a blocked Bloom filter passes possible hits to an exact join.

The list has two kinds of entries: rules of a host and a path, which fit all subdomains and all
paths that start so, and single canonical URLs. A page asks for its own canonical URL and for every
rule that could fit it; the filter turns nearly all of these keys away where they arise, so only
possible hits are shuffled, and the join removes those that are none.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repolens.sources.tables import checkpoint_root

#: A block is eight 64-bit words; a key sets one bit in each.
WORDS = 8
BLOCK_BITS = 64 * WORDS

_LOCATION = r"(?s)^.*?://([^/?#]*)([^?#]*)"
# Query parameters that only track where a visitor came from.
_TRACKING = r"(?:^|&)(?:utm_[^&=]*|ref|gclid|fbclid)(?:=[^&]*)?(?=&|$)"


def host_of(url: Column) -> Column:
    """The host with A-Z lower-cased, as written otherwise; empty for null or without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _LOCATION, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host up to a query or fragment; empty for null or without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _LOCATION, 2)


def canonical_url(url: Column) -> Column:
    """Host without ``www.``, path without a last slash, and the query without tracking parameters.

    URLs of one page differ in scheme, case of the host, fragment and tracking; none of these is
    left. Empty for null or without ``://``.
    """
    host = F.regexp_replace(host_of(url), r"^www\.", "")
    query = F.regexp_replace(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^[^?#]*\?([^#]*)", 1), _TRACKING, "")
    query = F.regexp_replace(query, "^&", "")
    whole = F.concat(host, F.regexp_replace(path_of(url), "/$", ""), F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))
    return F.when(host != "", whole).otherwise("")


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit("block")), F.lit(blocks))


def _bit(key: Column, word: int) -> Column:
    position = F.shiftrightunsigned(F.xxhash64(key, F.lit("bits")), 6 * word).bitwiseAND(F.lit(63)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), position)


def bloom_filter(keys: DataFrame, key: str, blocks: int) -> DataFrame:
    """One row per non-empty block of the filter: ``block`` and its eight words."""
    words = [F.bit_or(_bit(F.col(key), i)).alias(f"word{i}") for i in range(WORDS)]
    return keys.groupBy(_block(F.col(key), blocks).alias("block")).agg(*words)


def maybe_listed(asked: DataFrame, key: str, bloom: DataFrame, blocks: int) -> DataFrame:
    """The rows of ``asked`` whose key may be in the list; no listed key is lost.

    The filter has at most ``blocks`` rows of 72 bytes, so it can be broadcast.
    """
    found = asked.withColumn("block", _block(F.col(key), blocks)).join(F.broadcast(bloom), "block")
    for i in range(WORDS):
        found = found.where(F.col(f"word{i}").bitwiseAND(_bit(F.col(key), i)) != 0)
    return found.select(*asked.columns)


def judge_urls(
    pages: DataFrame,
    rules: DataFrame,
    listed: DataFrame,
    url: str = "url",
    most_blocks: int = 1 << 20,
    bits_per_key: int = 16,
) -> DataFrame:
    """The rows of ``pages`` in a struct ``row``, with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules``: ``host``, ``path`` (not empty) and ``verdict``. The longest fitting rule decides; of
    equally long ones, that of the longer host, and blocking before allowing. ``listed``: ``url``
    values that are blocked where no rule fits, compared in canonical form. All others are allowed.
    Null and malformed URLs have empty parts, fit nothing and are allowed. Every row gets a row.

    Every URL is judged once, however many rows have it, and verdicts are joined by URL. The filter has
    ``bits_per_key`` bits for each entry. It grows with the list up to ``most_blocks`` blocks of 72 bytes
    (75 MB, enough for 32 million entries), which every task gets; a longer list gives more false
    hits for the join, never a wrong verdict.
    """
    checkpoint_root(pages.sparkSession)
    whole = F.concat("host", "path")
    entries = rules.where("host != '' AND path != ''").select(
        F.concat(F.lit("rule "), whole).alias("key"), whole.alias("rule"), F.length("host").alias("host_length"), "verdict"
    )
    single = listed.select(canonical_url(F.col("url")).alias("url")).where("url != ''").distinct()
    entries = entries.union(single.select(F.concat(F.lit("url "), F.col("url")), F.lit(None).cast("string"), F.lit(0), F.lit("block")))
    entries = entries.distinct().checkpoint()
    blocks = min(most_blocks, 1 + entries.count() * bits_per_key // BLOCK_BITS)
    # Rules have few depths of host and lengths of path; only keys of these can fit.
    forms = rules.where("host != '' AND path != ''").agg(
        F.collect_set(F.size(F.split("host", r"\."))).alias("labels"), F.collect_set(F.length("path")).alias("lengths")
    ).first()

    asked_url = F.coalesce(F.col(url).cast("string"), F.lit(""))
    urls = pages.select(asked_url.alias("url")).distinct().select(
        "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), canonical_url(F.col("url")).alias("canonical")
    )
    keys = [F.concat(F.lit("url "), F.col("canonical"))]
    for labels in sorted(forms["labels"]):
        end = F.substring_index("host", ".", -labels)
        fits = F.size(F.split("host", r"\.")) >= labels
        keys += [
            F.when(fits & (F.length("path") >= n), F.concat(F.lit("rule "), end, F.substring("path", 1, n)))
            for n in sorted(forms["lengths"])
        ]
    asked = urls.select("url", F.explode(F.array_compact(F.array(*keys))).alias("key"))
    hits = maybe_listed(asked, "key", bloom_filter(entries, "key", blocks), blocks).join(entries, "key")
    best = hits.groupBy("url").agg(
        F.max(F.struct(F.length("rule").alias("length"), "host_length", (F.col("verdict") == "block").alias("blocks"), "rule", "verdict")).alias("best")
    )
    rows = pages.select(F.struct(*[pages[c] for c in pages.columns]).alias("row"), asked_url.alias("url"))
    return rows.join(best, "url", "left").select(
        "row", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"),
        F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit("allow")).alias("verdict"),
    )
