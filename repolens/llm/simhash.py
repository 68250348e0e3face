"""Near-duplicate documents by SimHash fingerprints and meet-in-the-middle ball hashing.

A document's fingerprint has a bit set where most of its shingle hashes have it set, so texts
that share most shingles differ in few bits. Fingerprints within ``distance`` bits are linked.

Links are found without comparing pairs. Every fingerprint emits the variants around it, and
two fingerprints are linked if they meet in a variant halfway between them. For three bits, all
fingerprints emit the variants one bit away and those with an odd number of set bits emit
variants two bits away as well; two fingerprints three bits apart have different parity, so
exactly one of them is odd. All fingerprints that meet a near one in a variant are within the
distance, so a chain of links to one near member carries the whole group: a group of thousands
of copies gives as many links, not their square.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from repolens.llm.components import connected_components
from repolens.llm.words import lower_words, with_row_key
from repolens.sources.tables import checkpoint_root

BITS = 64
#: Shingles whose bits are counted at once; bounds the memory a very long text takes.
BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """Signed 64-bit SimHash of a text; zero for null and for texts without words.

    Shingles are the space-joined runs of ``shingle_words`` words with A-Z lower-cased, repeats
    included; a shorter text is one shingle. A bit is set if over half the hashes have it set.
    """
    words = lower_words(text)
    if not words:
        return 0
    width = min(shingle_words, len(words))
    hashes = np.fromiter(
        (xxh64_intdigest(s, 42) for s in map(b" ".join, zip(*(words[i:] for i in range(width))))),
        np.uint64,
        len(words) - width + 1,
    )
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), BLOCK):
        block = hashes[start : start + BLOCK].astype("<u8").view(np.uint8)
        ones += np.unpackbits(block, bitorder="little").reshape(-1, BITS).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, text: str = "text", shingle_words: int = 3, name: str = "fingerprint") -> DataFrame:
    """``docs`` with the SimHash of each whole text as a signed 64-bit number."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.withColumn(name, simhash(F.col(text)))


def _longs(values) -> str:
    signed = (v - (1 << BITS) if v >> (BITS - 1) else v for v in values)
    return f"array({', '.join(f'CAST({v} AS BIGINT)' for v in signed)})"


def _flips(count: int, positions) -> list[int]:
    return [reduce(lambda mask, i: mask | 1 << i, chosen, 0) for chosen in combinations(positions, count)]


def _with_close_blocks(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Fingerprints that agree with another one on half of ``2 * distance`` blocks of bits.

    Fingerprints within the distance differ in at most half of the blocks, so no other one can
    have a link. Only counts of a key's members are formed, never pairs of them.
    """
    edges = [round(i * BITS / (2 * distance)) for i in range(2 * distance + 1)]
    blocks = [sum(1 << i for i in range(lo, hi)) for lo, hi in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(blocks, distance)]
    keyed = fingerprints.select(
        "fingerprint", F.posexplode(F.expr(f"transform({_longs(masks)}, m -> fingerprint & m)")).alias("mask", "part")
    )
    shared = keyed.groupBy("mask", "part").agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high"))
    return keyed.join(shared.where("low != high"), ["mask", "part"], "left_semi").select("fingerprint").distinct()


def fingerprint_links(fingerprints: DataFrame, distance: int = 3) -> DataFrame:
    """Links ``a``, ``b`` that join all ``fingerprint`` values within ``distance`` bits (0 to 4).

    Every link is between fingerprints within the distance, and any two within it are joined by
    a chain of links; not every such pair has a link of its own. Nulls are ignored.
    """
    if not 0 <= distance <= 4:
        raise ValueError("distance must be from 0 to 4")
    distinct = fingerprints.select("fingerprint").where("fingerprint IS NOT NULL").distinct()
    if distance == 0:
        return distinct.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).limit(0)
    parts = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    close = _with_close_blocks(distinct, distance).repartition(parts, "fingerprint")
    half = distance // 2
    near = [m for k in range(half + 1) for m in _flips(k, range(BITS))]
    emitted = close.select("fingerprint", F.lit(True).alias("near"), F.explode(F.expr(f"transform({_longs(near)}, m -> fingerprint ^ m)")).alias("variant"))
    if distance % 2:
        # Of an odd number of differing bits most lie in one half of the word: flips across the halves aren't needed.
        far = [m for side in (range(BITS // 2), range(BITS // 2, BITS)) for m in _flips(half + 1, side)]
        emitted = emitted.union(
            close.where("bit_count(fingerprint) % 2 = 1").select(
                "fingerprint", F.lit(False), F.explode(F.expr(f"transform({_longs(far)}, m -> fingerprint ^ m)"))
            )
        )
    meeting = Window.partitionBy("variant")
    return (
        emitted.withColumn("other", F.min(F.when(F.col("near"), F.col("fingerprint"))).over(meeting))
        .where("other != fingerprint")
        .where(F.expr("bit_count(fingerprint ^ other)") <= distance)
        .select(F.col("fingerprint").alias("a"), F.col("other").alias("b"))
        .distinct()
    )


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3, distance: int = 3
) -> DataFrame:
    """``key``, ``fingerprint`` and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest key reachable over links of at most ``distance`` bits, the
    row's own included. Rows whose text is null or has no words have fingerprint zero and are
    linked like any other. Repeated rows each get a row. Null keys take part in links but are
    never a component's id unless it has no other key. Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    hashed = with_fingerprints(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), "text", shingle_words)
    hashed = hashed.select("key", "fingerprint").checkpoint()
    lowest = hashed.groupBy("fingerprint").agg(F.min("key").alias("low"))
    groups = connected_components(fingerprint_links(lowest, distance))
    rooted = lowest.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "low", F.coalesce("root", "fingerprint").alias("root")
    )
    component = rooted.groupBy("root").agg(F.min("low").alias("component_id"))
    named = rooted.join(component, "root").select("fingerprint", "component_id")
    return hashed.join(named, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")


def keep_one_of_each_group(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3, distance: int = 3
) -> DataFrame:
    """``docs`` with only the row of the smallest key of every near-duplicate component.

    Of rows with that same key the first read stays, so exactly one row remains of each component;
    a null key stays only where a component has no other. Columns are unchanged. The numbered rows
    are checkpointed: a second scan could split the input otherwise and number its rows anew.
    """
    checkpoint_root(docs.sparkSession)
    rows = with_row_key(docs, "number").checkpoint()
    numbered = rows.select(
        F.struct(F.col(f"row.`{key}`").isNull().alias("no_key"), F.col(f"row.`{key}`").alias("key"), "number").alias("order"),
        F.col(f"row.`{text}`").alias("text"),
    )
    found = near_duplicates(numbered, "order", "text", shingle_words, distance)
    kept = found.select("component_id.number").distinct()
    return rows.join(kept, "number", "left_semi").select("row.*")
