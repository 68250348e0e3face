"""Quality rules: counting rules, and a likelihood ratio that tells prose from junk.

The ratio compares two multinomials over hashed byte n-grams: one of a trusted set of documents
and one of the whole corpus. A text whose mean log ratio is well below zero is made of n-grams
that the corpus has and trusted text hasn't (markup remains, shouting, symbol noise).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.llm.words import BLOCK, SPACES, trigram_buckets

BUCKET_BITS = 16
SYMBOLS = "#*$%&|<>"
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, ratio double"


def trusted_documents(labels: DataFrame, where: str = "quality = 1 AND toxic = 0", most: int = 20_000) -> DataFrame:
    """``doc_id`` of at most ``most`` labelled documents that fulfil ``where``.

    The sample is fixed: the documents with the smallest hashes of their ids. Null ids and
    repeated labels are left out.
    """
    ids = labels.where(where).where("doc_id IS NOT NULL").select("doc_id").distinct()
    return ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)


def fit_ratio(docs: DataFrame, trusted: DataFrame) -> np.ndarray:
    """Log ratio of each n-gram bucket, trusted documents against all of ``docs``.

    ``trusted`` holds a bounded number of ``doc_id`` values and is broadcast. Every text counts
    towards the corpus. Each task sends one count per bucket, whatever its number of documents.
    Without trusted documents all ratios are zero, and so judge nothing.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((2, 1 << BUCKET_BITS), np.int64)
        for batch in batches:
            for is_trusted in (False, True):
                waiting, size = [], 0
                for text in [*batch.loc[batch["trusted"] == is_trusted, "text"], None]:
                    for codes in trigram_buckets(text, BUCKET_BITS):
                        waiting.append(codes)
                        size += len(codes)
                    if waiting and (size > BLOCK or text is None):
                        counts[int(is_trusted)] += np.bincount(np.concatenate(waiting), minlength=counts.shape[1])
                        waiting, size = [], 0
        seen = np.flatnonzero(counts.any(0))
        yield pd.DataFrame({"bucket": seen, "other": counts[0][seen], "trusted": counts[1][seen]})

    flagged = docs.select("doc_id", "text").join(
        F.broadcast(trusted.select("doc_id", F.lit(True).alias("trusted"))), "doc_id", "left"
    )
    flagged = flagged.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("trusted", F.lit(False)).alias("trusted"))
    counted = flagged.mapInPandas(count, "bucket long, other long, trusted long").groupBy("bucket")
    rows = counted.agg(F.sum("other").alias("other"), F.sum("trusted").alias("trusted")).toPandas()
    corpus, target = np.full((2, 1 << BUCKET_BITS), 0.5)
    target[rows["bucket"]] += rows["trusted"]
    corpus[rows["bucket"]] += rows["other"] + rows["trusted"]
    if not rows["trusted"].sum():
        return np.zeros(len(target), np.float32)
    return (np.log(target / target.sum()) - np.log(corpus / corpus.sum())).astype(np.float32)


def measure(text: str | None, ratio: np.ndarray) -> tuple:
    """The values named in ``MEASURES`` for one text; null counts as empty.

    Words repeat if they stand in a run of three words that occurs twice or more. A line repeats
    if it has a word and equals an earlier line.
    """
    text = text or ""
    words = text.encode("utf-8", "replace").split()
    runs = Counter(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(runs) < len(words) - 2:
        last = -1  # the last word counted so far
        for i, run in enumerate(zip(words, words[1:], words[2:])):
            if runs[run] > 1:
                repeated += i + 2 - max(last, i - 1)
                last = i + 2
    lines = [line for line in text.split("\n") if line and not line.isspace() or line.strip(SPACES)]
    total = summed = 0
    for codes in trigram_buckets(text, BUCKET_BITS):
        total += len(codes)
        summed += float(ratio[codes].sum(dtype=np.float64))
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated,
        summed / total if total else 0.0,
    )


def judge_documents(docs: DataFrame, ratio: np.ndarray, threshold: float = -0.5, least_words: int = 50) -> DataFrame:
    """``docs`` with a struct ``quality`` of the measures, ``base_failed`` and ``kept``.

    A document fails the base rules with fewer than ``least_words`` words, or if over half of its
    words repeat. Of the others, those stay whose mean log ratio per n-gram reaches ``threshold``.
    Each document is judged by itself, so repeated rows get equal verdicts.
    """

    @F.pandas_udf(MEASURES)
    def measured(texts: pd.Series) -> pd.DataFrame:
        names = [part.split()[0] for part in MEASURES.split(", ")]
        return pd.DataFrame([measure(t, ratio) for t in texts], columns=names)

    measures = measured(F.col("text"))
    failed = (F.col("quality.n_words") < least_words) | (100 * F.col("quality.n_repeat_words") > 50 * F.col("quality.n_words"))
    judged = docs.withColumn("quality", measures)
    judged = judged.withColumn("quality", F.col("quality").withField("base_failed", failed))
    kept = ~F.col("quality.base_failed") & (F.col("quality.ratio") >= threshold)
    return judged.withColumn("quality", F.col("quality").withField("kept", kept))


def keep_good_documents(docs: DataFrame, labels: DataFrame, threshold: float = -0.5) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with their columns as they were."""
    ratio = fit_ratio(docs, trusted_documents(labels))
    rows = docs.select("text", F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    return judge_documents(rows, ratio, threshold).where("quality.kept").select("row.*")
