"""Scores of the suffix tree against a plain version that keeps everything in dictionaries."""

import math
import pickle
import time
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark import SparkFiles
from pyspark.sql import functions as F

from repolens.llm import suffix_tree
from repolens.llm.words import lower_words
from repolens.sources.tables import SHUFFLE_CLEANUP, checkpoint_alone

OFTEN, NOISE, GAIN, LONGEST = 12, 2, 1.0, 4


def _texts() -> list[str | None]:
    """Made-up texts: chains of words in which each mostly has a few followers, and some odd ones."""
    rng = np.random.default_rng(3)
    texts = []
    for i in range(400):
        word, words = int(rng.integers(60)), []
        for _ in range(int(rng.integers(1, 40))):
            words.append(f"w{word}")
            word = (word * 7 + int(rng.integers(2))) % 60 if rng.random() < 0.8 else int(rng.integers(60))
        texts.append(" ".join([*words, f"rare{i}"]))
    return [*texts, None, "", texts[0], texts[0], "W1 w7 " * 3000]


def _plain_scores(texts: list[str | None]) -> list[float]:
    lines = [[*(t or "").lower().split(), None] for t in texts]
    counts = Counter(w for line in lines for w in line)
    unit = sum(counts.values()) + len(counts) + 1

    def symbol(word):
        return word if word is None or counts[word] >= OFTEN else ord(word[-1])

    single, seen = defaultdict(float), Counter()
    for word, n in counts.items():
        single[symbol(word)] += (n + 1) / unit
        seen[(symbol(word),)] += n
    lines = [[None, *map(symbol, line)] for line in lines]
    chance = {(s,): p for s, p in single.items()}  # of a sequence's last symbol, in the sequence's context
    left_over: dict[tuple, float] = {}
    for length in range(2, LONGEST + 1):
        found = defaultdict(Counter)
        for line in lines:
            for i in range(len(line) - length + 1):
                found[tuple(line[i : i + length - 1])][line[i + length - 1]] += 1
        for context, after in found.items():
            if length > 2 and (context not in chance or seen[context] < OFTEN):
                continue
            total = seen[context]
            after = {s: n for s, n in after.items() if n > NOISE}
            left = 1 - sum(n - NOISE for n in after.values()) / total
            new = {s: (n - NOISE) / total + left * chance[(*context[1:], s)] for s, n in after.items() if (*context[1:], s) in chance}
            gain = sum(after[s] * math.log10(p / chance[(*context[1:], s)]) for s, p in new.items())
            gain += (total - sum(after[s] for s in new)) * math.log10(left)
            if new and gain > GAIN:
                left_over[context] = left
                for s, p in new.items():
                    chance[(*context, s)], seen[(*context, s)] = p, after[s]

    def predict(context, word):
        if (*context, word) in chance:
            return chance[(*context, word)]
        return left_over.get(context, 1.0) * predict(context[1:], word)

    scores = []
    for text, line in zip(texts, lines):
        words = [*(text or "").lower().split(), None]
        score = 0.0
        for i, word in enumerate(words, 1):
            context = tuple(line[max(0, i - LONGEST + 1) : i])
            score += math.log10(predict(context, line[i]) * (counts[word] + 1) / unit / single[line[i]])
        scores.append(score)
    return scores


@pytest.mark.parametrize(("frequent", "at_hand"), [(1 << 17, 1 << 16), (20, 64)])
def test_scores_equal_those_of_a_plain_tree_however_little_is_at_hand(spark, frequent, at_hand):
    texts = _texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3).checkpoint()
    words = suffix_tree.fit_vocabulary(docs, often=OFTEN, frequent=frequent)
    encoded = suffix_tree.encode(docs, words)
    tree = suffix_tree.fit_tree(encoded, words, longest=LONGEST, noise=NOISE, gain=GAIN, at_hand=at_hand)
    assert tree.longest == LONGEST and (tree.values.count() > 100 or at_hand > 64)
    found = {r["doc_id"]: r["score"] for r in suffix_tree.score(encoded, words, tree).select("row.doc_id", "score").collect()}
    assert [found[i] for i in range(len(texts))] == pytest.approx(_plain_scores(texts), abs=1e-6)


def test_keys_are_those_that_spark_computes(spark):
    numbers = np.random.default_rng(1).integers(-(1 << 63), (1 << 63) - 1, (50, 2))
    rows = spark.createDataFrame(numbers.tolist(), "a long, b long").select("a", "b", F.xxhash64("a", "b").alias("key")).collect()
    a, b = (np.array([r[c] for r in rows], np.int64) for c in "ab")
    assert suffix_tree._key(a, b).tolist() == [r["key"] for r in rows]


def test_no_texts_and_texts_never_seen(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    words = suffix_tree.fit_vocabulary(none)
    docs = spark.createDataFrame([(1, "new words"), (2, None)], "doc_id long, text string")
    for table, rows in ((none, 0), (docs, 2)):
        encoded = suffix_tree.encode(table, words)
        tree = suffix_tree.fit_tree(suffix_tree.encode(none, words), words)
        scored = suffix_tree.score(encoded, words, tree).collect()
        assert len(scored) == rows and all(r["n_known"] == 0 and r["score"] == r["base_score"] == 0 for r in scored)


def test_checkpoints_leave_no_shuffle_files(spark):
    def files():
        return {f.name for f in Path(SparkFiles.getRootDirectory()).parents[1].glob("blockmgr-*/*/shuffle_*")}

    before, setting = files(), spark.conf.get(SHUFFLE_CLEANUP, None)
    counted = spark.range(1_000).groupBy((F.col("id") % 7).alias("key")).count()
    assert checkpoint_alone(counted).count() == 7
    assert spark.conf.get(SHUFFLE_CLEANUP, None) == setting
    until = time.time() + 20
    while (left := [f for f in files() - before if f.endswith(".data")]) and len(left) > 1 and time.time() < until:
        time.sleep(0.2)
    assert len(left) <= 1  # That of the count above.
    assert counted.count() == 7


def test_tables_are_sent_compressed():
    table = np.zeros(1 << 20, np.int64)
    table[::1000] = 5
    sent = pickle.dumps(suffix_tree.Kept(table, table[:7]))
    assert len(sent) < table.nbytes / 20
    assert np.array_equal(pickle.loads(sent).contexts, table) and len(pickle.loads(sent).sequences) == 7


def test_words_are_those_of_the_other_text_operators():
    texts = ["  The river\x1cİs  THE É \v\f\r\n\t", None, "", " ", "the", "a b a"]
    words, tokens, ends = suffix_tree._split(pa.array(texts))
    found = np.split([words[i] for i in tokens], ends[:-1])
    assert [list(f) for f in found] == [lower_words(t) for t in texts]


def test_only_sequences_that_grow_from_valued_ones_are_looked_up():
    end, line = 9, np.array([1, 2, 3, 9, 1, 2, 9])
    pair = suffix_tree._key(np.array([1]), np.array([2]))
    may = np.zeros(1 << 20, np.int64)
    for key in (1, int(pair[0])):
        may[(key >> 6) & (len(may) - 1)] |= np.array([1 << (key & 63)], np.uint64).view(np.int64)[0]
    tree = suffix_tree.Tree(None, np.full(4, -1), np.zeros(4), may, 4)
    assert [at.tolist() for at, _ in suffix_tree._walk(line, end, tree)] == [[0, 4], [1, 5], [], []]
    # The pair's bit alone isn't enough: its context has no value.
    may[0] = 0
    assert [at.tolist() for at, _ in suffix_tree._walk(line, end, tree)] == [[], [], [], []]
