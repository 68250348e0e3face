"""Mixing a corpus to target shares of tokens by source, language and topic.

Iterative proportional fitting rakes the token counts of all (source, language, topic) cells
until their sums match each target. The result is one factor per source, language and topic;
their product is a document's weight. Weights are calibrated to the number of copies that a document
gets on average: below one it is the probability that the document is drawn, and above one the
document is repeated, up to a bound. So small sources reach their share without throwing most of the
corpus away. Without repeats, a share can't grow beyond what is there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.llm.words import trigram_buckets
from repolens.sources.tables import checkpoint_root

DIMENSIONS = ("source", "lang", "topic")
TOPIC_BITS = 8
#: Profiles are kept as 16-bit whole numbers.
UNITS = (1 << 16) - 1
#: Name of all values of a dimension beyond the most frequent ones.
OTHER = "(other)"
#: Profiles that are unpacked together; bounds the memory of a task.
BLOCK_ROWS = 1_000


@dataclass
class Mix:
    """A fitted mix: topic centres, and for each dimension the factor of each value."""

    means: dict[str, np.ndarray]
    centres: np.ndarray
    factors: dict[str, dict[str, float]] = field(default_factory=dict)
    scale: float = 1.0
    repeats: int = 1  # the most copies of a document

    def topic(self, text: str | None, lang: str | None) -> str:
        vector = _profile(text) - self.means.get(str(lang), self.means[""])
        return f"topic{int(np.argmax(self.centres @ vector))}"

    def weight(self, *values: str | None) -> float:
        found = (f.get(str(v), f.get(OTHER, 1.0)) for f, v in zip((self.factors[d] for d in DIMENSIONS), values))
        return float(np.prod(list(found)))


def _profile(text: str | None) -> np.ndarray:
    """Square roots of a text's trigram bucket shares, in units of 1 / ``UNITS``; zero without text.

    Whole numbers have the same sum in any order, so a repeated fit gives the same topics.
    """
    counts = np.zeros(1 << TOPIC_BITS)
    for codes in trigram_buckets(text, TOPIC_BITS):
        counts += np.bincount(codes, minlength=len(counts))
    return np.rint(UNITS * np.sqrt(counts / max(counts.sum(), 1.0))).astype(np.int64)


def _vectors(profiles: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(profiles), "<u2").reshape(-1, 1 << TOPIC_BITS).astype(np.int64)


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for start in range(0, len(batch), BLOCK_ROWS):
            yield batch.iloc[start : start + BLOCK_ROWS]


def _language_means(profiles: DataFrame) -> dict[str, np.ndarray]:
    """The mean profile of each language, and that of all documents by the empty name."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in _blocks(batches):
            vectors = np.column_stack([_vectors(batch["profile"]), np.ones(len(batch), np.int64)])
            for lang, rows in batch.groupby("lang").indices.items():
                sums[lang] = sums.get(lang, 0) + vectors[rows].sum(0)
        for lang, total in sums.items():
            yield pd.DataFrame({"lang": lang, "place": np.arange(len(total)), "total": total})

    rows = profiles.mapInPandas(add, "lang string, place int, total long").groupBy("lang", "place").agg(F.sum("total").alias("total"))
    table = rows.toPandas().pivot(index="lang", columns="place", values="total").sort_index()
    sums = {"": table.to_numpy().sum(0)} | dict(zip(table.index, table.to_numpy()))
    return {lang: np.rint(total[:-1] / total[-1]).astype(np.int64) for lang, total in sums.items()}


def _topic_sums(profiles: DataFrame, mix: Mix) -> np.ndarray:
    """For each topic, the sum of its documents' profiles without their languages' means."""
    shape = mix.centres.shape

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros(shape, np.int64)
        for batch in _blocks(batches):
            vectors = _vectors(batch["profile"]) - np.stack([mix.means[lang] for lang in batch["lang"]])
            np.add.at(sums, np.argmax(vectors @ mix.centres.T, 1), vectors)
        yield pd.DataFrame({"cell": np.arange(sums.size), "total": sums.ravel()})

    rows = profiles.mapInPandas(add, "cell int, total long").groupBy("cell").agg(F.sum("total").alias("total")).toPandas()
    sums = np.zeros(shape[0] * shape[1])
    sums[rows["cell"]] = rows["total"]
    return sums.reshape(shape)


def fit_topics(docs: DataFrame, topics: int = 8, rounds: int = 25) -> Mix:
    """Topics of ``docs``: clusters of their trigram profiles after taking out each language's mean.

    Means and clusters are fitted on all documents. The clusters start from the ``topics`` different
    profiles with the smallest hashes. Without documents there is one topic.
    """

    @F.pandas_udf("binary")
    def profile(texts: pd.Series) -> pd.Series:
        return pd.Series([_profile(t).astype("<u2").tobytes() for t in texts], dtype=object)

    checkpoint_root(docs.sparkSession)
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("None")).alias("lang")
    profiles = docs.select(lang, profile("text").alias("profile")).checkpoint()
    number = F.xxhash64("lang", "profile")
    first = [r["number"] for r in profiles.select(number.alias("number")).distinct().orderBy("number").limit(topics).collect()]
    if not first:
        return Mix({"": np.zeros(1 << TOPIC_BITS)}, np.zeros((1, 1 << TOPIC_BITS)))
    starts = profiles.where(number.isin(first)).groupBy(number.alias("number")).agg(F.min(F.struct("lang", "profile")).alias("row"))
    starts = starts.orderBy("number").select("row.*").toPandas()
    means = _language_means(profiles)
    centres = _vectors(starts["profile"]) - np.stack([means[name] for name in starts["lang"]])
    mix = Mix(means, centres / np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1.0))
    for _ in range(rounds):
        sums = _topic_sums(profiles, mix)
        sizes = np.linalg.norm(sums, axis=1, keepdims=True)
        moved = np.where(sizes > 0, sums / np.maximum(sizes, 1.0), mix.centres)
        if np.array_equal(moved, mix.centres):
            break
        mix.centres = moved
    return mix


def tempered_targets(cells: pd.DataFrame, power: float = 0.7) -> dict[str, dict[str, float]]:
    """Target shares of each dimension: its present token shares to ``power``, which lifts small ones."""
    targets = {}
    for name in DIMENSIONS:
        shares = cells.groupby(name)["tokens"].sum().clip(lower=1) ** power
        targets[name] = (shares / shares.sum()).to_dict()
    return targets


def rake(cells: pd.DataFrame, targets: dict[str, dict[str, float]], rounds: int = 200) -> dict[str, dict[str, float]]:
    """Factors by which cells must be multiplied so that each dimension has its target shares.

    ``cells``: ``source``, ``lang``, ``topic`` and ``tokens``. Values without a target keep factor
    one before scaling; targets of values without tokens can't be met and are ignored.
    """
    tokens = cells["tokens"].to_numpy(float)
    total = max(tokens.sum(), 1.0)
    factors = {name: dict.fromkeys(cells[name], 1.0) for name in DIMENSIONS}
    for _ in range(rounds):
        off = 0.0
        for name in DIMENSIONS:
            weights = np.prod([cells[d].map(factors[d]).to_numpy(float) for d in DIMENSIONS], axis=0)
            sums = pd.Series(tokens * weights).groupby(cells[name].to_numpy()).sum()
            present = {v: t for v, t in targets[name].items() if sums.get(v, 0) > 0}
            share = total / max(sum(present.values()), 1e-12)
            for value, target in present.items():
                change = target * share / sums[value]
                off = max(off, abs(change - 1))
                factors[name][value] *= change
        if off < 1e-9:
            break
    return factors


def _calibrate(tokens: np.ndarray, weights: np.ndarray, keep: float, repeats: int) -> float:
    """Scale at which ``min(repeats, scale * weight)`` copies have ``keep`` times the tokens."""
    low, high = 0.0, repeats / max(weights.min(initial=1.0), 1e-12)
    for _ in range(100):
        middle = (low + high) / 2
        enough = (tokens * np.minimum(repeats, middle * weights)).sum() >= keep * tokens.sum()
        low, high = (low, middle) if enough else (middle, high)
    return high


def with_mix(docs: DataFrame, mix: Mix) -> DataFrame:
    """``docs`` with a struct ``mix``: topic, tokens (words), weight and the expected number of ``copies``.

    An existing column ``mix`` is replaced.
    """

    @F.pandas_udf("topic string, tokens long, weight double, copies double")
    def look(texts: pd.Series, langs: pd.Series, sources: pd.Series) -> pd.DataFrame:
        rows = []
        for text, lang, source in zip(texts, langs, sources):
            topic = mix.topic(text, lang)
            weight = mix.weight(source, lang, topic) if mix.factors else 1.0
            rows.append((topic, len((text or "").encode("utf-8", "replace").split()), weight, min(mix.repeats, mix.scale * weight)))
        return pd.DataFrame(rows, columns=["topic", "tokens", "weight", "copies"])

    return docs.withColumn("mix", look("text", F.col("lang").cast("string"), F.col("source").cast("string")))


def fit_mix(
    docs: DataFrame,
    keep: float = 0.9,
    targets: dict[str, dict[str, float]] | None = None,
    topics: int = 8,
    most_values: int = 1_000,
    repeats: int = 1,
) -> Mix:
    """The mix of ``docs`` that meets ``targets`` and has ``keep`` times as many tokens as they have.

    No document comes more than ``repeats`` times. Where a target would need more, it is missed by that.

    Token counts cover all documents. The values that ``targets`` names have factors of their own, and
    so have the ``most_values`` values with the most tokens of each dimension; all others are raked as
    one, so the cells to rake are bounded.
    Without ``targets``, ``tempered_targets`` sets them. Null values are a value like any other.
    """
    mix = fit_topics(docs, topics)
    cells = with_mix(docs.select("text", "lang", "source"), mix)
    names = [F.coalesce(F.col(c).cast("string"), F.lit("None")).alias(d) for c, d in zip(("source", "lang", "mix.topic"), DIMENSIONS)]
    cells = cells.select(*names, F.col("mix.tokens").alias("tokens")).groupBy(*DIMENSIONS).agg(F.sum("tokens").alias("tokens")).checkpoint()
    for name in DIMENSIONS:
        top = cells.groupBy(name).agg(F.sum("tokens").alias("all")).orderBy(F.desc("all"), name).limit(most_values)
        wanted = docs.sparkSession.createDataFrame([(str(v),) for v in (targets or {}).get(name, ())], "named string")
        own = top.select(F.col(name).alias("named")).union(wanted).distinct()
        named = cells.join(F.broadcast(own), F.col(name) == F.col("named"), "left")
        cells = named.withColumn(name, F.coalesce("named", F.lit(OTHER))).drop("named")
    table = cells.groupBy(*DIMENSIONS).agg(F.sum("tokens").alias("tokens")).orderBy(*DIMENSIONS).toPandas()
    mix.factors = rake(table, targets or tempered_targets(table))
    weights = np.array([mix.weight(*row) for row in table[list(DIMENSIONS)].itertuples(index=False)])
    mix.scale, mix.repeats = _calibrate(table["tokens"].to_numpy(float), weights, keep, repeats), repeats
    return mix


def sampled(docs: DataFrame, seed: int = 1) -> DataFrame:
    """``docs`` with ``mix`` and the whole number ``copies`` of each row in the sample, often 0 or 1.

    The part of the expected number behind the point is drawn by a hash of the id and the text, so a
    repeated run or a lost task gives the same sample, and repeated rows share their fate.
    An existing column ``copies`` is replaced.
    """
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed)), 11) / float(1 << 53)
    return docs.withColumn("copies", F.floor(F.col("mix.copies") + draw).cast("int"))


def mix_documents(
    docs: DataFrame, keep: float = 0.9, targets: dict[str, dict[str, float]] | None = None, repeats: int = 1
) -> DataFrame:
    """The sample of ``docs``, with their columns as they were; a row with several copies comes as often."""
    mix = fit_mix(docs, keep, targets, repeats=repeats)
    rows = docs.select("doc_id", "text", "lang", "source", F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    drawn = sampled(with_mix(rows, mix)).where("copies > 0")
    return drawn.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
