"""Language-model scores of whole texts by a probabilistic suffix tree over words.

The tree predicts each word from the longest context it has kept. It grows from single words: a
context is tested if its shorter suffix was kept and it occurs often enough, and it is kept if what
follows it diverges from what follows that suffix. Its distribution is smoothed with the suffix's.
Words that occur often are symbols of their own. All others share a symbol for each last byte, which
tells words, punctuation and mark-up apart, and have their own probability within it. Both thresholds
are counts, so that symbols, contexts and their lengths grow with the corpus.

The tree is a table of word sequences. A sequence's ``value`` is what it adds to a text's log10
probability by single words: the change from the shorter context's prediction to its own. Along a
word's contexts these changes add up to its probability in the longest state that was kept, so a text's
score is a sum over its sequences. Tasks keep the values of frequent sequences at hand, in memory of
fixed size. The others are joined.
"""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from repolens.llm.words import with_memory_freed, with_row_key
from repolens.sources.tables import checkpoint_alone, checkpoint_root


#: Texts whose tokens are looked at together.
TEXTS = 2_000
#: Parts in which texts are scored, one after the other, so that the disk holds the joined values of one part only.
PARTS = 3
#: Symbols for frequent words that aren't at hand: as many as there are values of so many bits of their hashes.
SLOT_BITS = 26


class Sent:
    """Tables that tasks get. They are sent compressed, because each executor keeps a copy on its disk for every step."""

    def __getstate__(self) -> bytes:
        return zlib.compress(pickle.dumps(self.__dict__, pickle.HIGHEST_PROTOCOL), 1)

    def __setstate__(self, state: bytes) -> None:
        self.__dict__.update(pickle.loads(zlib.decompress(state)))


@dataclass
class Vocabulary(Sent):
    """Word counts of the training texts, and the tables of bounded size that tasks get.

    A token's place is a number below ``len(hashes)`` for words at hand. Behind these come a place for
    each last byte of rare words, one for the end of a text, and those of other frequent words.
    """

    words: DataFrame | None  # all words by hash, with their counts
    hashes: np.ndarray  # of the words at hand
    counts: np.ndarray  # by place, up to the end's
    symbols: np.ndarray  # by place, up to the end's: the place itself or that of the last byte
    slots: np.ndarray  # bits: which slots hold frequent words that aren't at hand
    often: int  # occurrences from which on a word is a symbol of its own
    tokens: int
    distinct: int

    @property
    def end(self) -> int:
        return len(self.hashes) + 256


@dataclass
class Kept(Sent):
    """Bits of the contexts and of the sequences that were kept; a few others may pass."""

    contexts: np.ndarray
    sequences: np.ndarray


@dataclass
class Tree(Sent):
    """Values of word sequences, and the bounded tables by which tasks find them."""

    values: DataFrame | None  # key, value
    keys: np.ndarray  # of the values at hand, each in the place that its last bits name
    known: np.ndarray
    may: np.ndarray  # bits: which keys may have a value
    longest: int  # words in a sequence


def _signed(word: bytes) -> int:
    value = xxh64_intdigest(word, 42)
    return value - (1 << 64) if value >> 63 else value


def _split(texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Words of some texts as `lower_words` gives them: the distinct ones, each token's place in them, and tokens up to each text's end.

    An empty word may be among the distinct ones, but is no token.
    """
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    coded = lists.flatten().dictionary_encode()
    words, tokens = coded.dictionary.cast(pa.binary()).to_pylist(), coded.indices.to_numpy()
    ends = np.cumsum(lists.value_lengths().to_numpy())
    if b"" in words:  # Before a first or behind a last space.
        real = tokens != words.index(b"")
        tokens, ends = tokens[real], np.concatenate([[0], np.cumsum(real)])[ends]
    return words, tokens, ends


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word`` (64-bit hash), ``last`` byte and count ``n`` of every word of all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, tokens, _ = _split(batch["text"])
            rows = [(_signed(w), w[-1], n) for w, n in zip(words, np.bincount(tokens, minlength=len(words)).tolist()) if n]
            if rows:
                word, last, n = zip(*rows)
                yield pa.record_batch([pa.array(word, pa.int64()), pa.array(last, pa.int32()), pa.array(n, pa.int64())], ["word", "last", "n"])

    counted = docs.select(F.col(text).alias("text")).mapInArrow(lambda b: with_memory_freed(count(b)), "word long, last int, n long")
    return counted.groupBy("word").agg(F.max("last").alias("last"), F.sum("n").alias("n"))


def _frequent(table: DataFrame, most: int) -> pd.DataFrame:
    """The rows with the largest ``n``, at most ``most``: all whose count is above a common bound, rarest first."""
    size = F.floor(F.log2("n") * 16).cast("int")
    steps = table.groupBy(size.alias("size")).agg(F.count("*").alias("rows")).orderBy(F.desc("size")).toPandas()
    taken = steps[steps["rows"].cumsum() <= most]
    bound = int(taken["size"].min()) if len(taken) else None
    return table.where(F.lit(False) if bound is None else size >= bound).toArrow().to_pandas().sort_values("n")


def _bits(keys: DataFrame, bits: int) -> np.ndarray:
    """A bit for each value of the last ``bits`` bits of column ``key``, set if it occurs; at most ``2 ** bits / 8`` bytes."""
    last = F.col("key").bitwiseAND((1 << bits) - 1)
    bit = F.expr("shiftleft(1L, CAST(key & 63 AS INT))")
    rows = keys.groupBy(F.shiftright(last, 6).alias("at")).agg(F.bit_or(bit).alias("set")).toArrow()
    table = np.zeros(1 << (bits - 6), np.int64)
    table[rows["at"].to_numpy()] = rows["set"].to_numpy()
    return table


def _has(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the bits of ``keys`` are set."""
    return (table[(keys >> 6) & (len(table) - 1)] >> (keys & 63)) & 1 == 1


def fit_vocabulary(docs: DataFrame, text: str = "text", often: int = 50, frequent: int = 1 << 17) -> Vocabulary:
    """Count the words of all ``docs``; null texts count as empty.

    Words that occur ``often`` are symbols of their own. The counts of ``frequent`` words are kept at
    hand, which bounds memory only: all others are joined when they are needed.
    """
    checkpoint_root(docs.sparkSession)
    words = checkpoint_alone(count_words(docs, text))
    table = _frequent(words, frequent)
    last, n = table["last"].to_numpy(np.int64), table["n"].to_numpy(np.int64)
    sums = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    ends = docs.count()
    far = words.where(F.col("n") >= often)
    if len(n):  # All words as frequent as the rarest of these are at hand.
        far = far.where(F.col("n") < int(n.min()))
    return Vocabulary(
        words=words,
        hashes=table["word"].to_numpy(np.int64),
        counts=np.concatenate([n, np.zeros(256, np.int64), [ends]]),
        symbols=np.concatenate([np.where(n >= often, np.arange(len(n)), len(n) + last), len(n) + np.arange(257)]),
        slots=_bits(far.select(F.col("word").alias("key")), SLOT_BITS),
        often=often,
        tokens=sums[0] + ends,
        distinct=sums[1] + (ends > 0),
    )


def _packed(places: np.ndarray) -> bytes:
    """32-bit numbers as all their first bytes, then all second ones and so on, which compresses better."""
    return places.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(texts: list[bytes]) -> np.ndarray:
    """The numbers of all ``texts`` in a row."""
    parts = np.concatenate([np.frombuffer(t, np.uint8).reshape(4, -1) for t in texts], axis=1)
    return np.ascontiguousarray(parts.T).view("<i4").ravel()


def encode(docs: DataFrame, vocabulary: Vocabulary, text: str = "text") -> DataFrame:
    """Each row of ``docs`` without its text, in a struct ``row``, with the packed ``places`` of its tokens.

    ``rare`` holds the hashes of words that aren't at hand, and ``number`` tells rows apart. Of all other
    tokens, ``n_known`` occur in the training texts, and ``base`` sums the logarithms of their counts. The
    table is checkpointed, so that training and scoring look words up only once.
    """
    small = replace(vocabulary, words=None)

    def look_up(texts: pa.Array, order: np.ndarray, hashes: np.ndarray) -> pa.Array:
        words, tokens, ends = _split(texts)
        word = np.fromiter(map(_signed, words), np.int64, len(words))
        at = np.searchsorted(hashes[:-1], word)
        last = np.fromiter((w[-1] if w else 0 for w in words), np.int64, len(words))
        far = len(order) - 1 + np.where(_has(small.slots, word), 257 + (word & (1 << SLOT_BITS) - 1), last)
        place = np.where((order[at] >= 0) & (hashes[at] == word), order[at], far)[tokens]
        rare = place >= len(order) - 1
        rare_ends = np.concatenate([[0], np.cumsum(rare)])[np.concatenate([[0], ends])]
        place = np.insert(place, ends, small.end)
        ends = ends + np.arange(1, len(ends) + 1)
        starts = np.concatenate([[0], ends[:-1]])
        n = np.where((place < len(order) - 1) | (place == small.end), small.counts[np.minimum(place, small.end)], 0)
        columns = {
            "places": pa.array([_packed(place[a:b]) for a, b in zip(starts.tolist(), ends.tolist())], pa.binary()),
            "rare": pa.ListArray.from_arrays(pa.array(rare_ends, pa.int32()), pa.array(word[tokens[rare]])),
            "n_tokens": pa.array(ends - starts),
            "n_known": pa.array(np.add.reduceat((n > 0).astype(np.int64), starts)),
            "base": pa.array(np.add.reduceat(np.log10(n + 1.0), starts)),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    @F.arrow_udf("places binary, rare array<long>, n_tokens long, n_known long, base double")
    def look_all_up(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        order = np.argsort(small.hashes)
        hashes, order = np.append(small.hashes[order], 0), np.append(order, -1)
        for texts in batches:
            yield pa.concat_arrays([look_up(texts.slice(i, TEXTS), order, hashes) for i in range(0, len(texts), TEXTS)])

    others = [c for c in docs.columns if c != text]
    rows = with_row_key(docs, "number").select(
        "number", F.struct(*[F.col(f"row.`{c}`") for c in others]).alias("row"), look_all_up(F.col(f"row.`{text}`")).alias("own")
    )
    return checkpoint_alone(rows.select("number", "row", "own.*"))


def _symbols(places: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Symbols of tokens by their places; frequent words that aren't at hand keep theirs."""
    return np.where(places > vocabulary.end, places, vocabulary.symbols[np.minimum(places, vocabulary.end)]).astype(np.int64)


def _key(context: np.ndarray, suffix: np.ndarray) -> np.ndarray:
    """Key of the sequences that begin with ``context`` and end with ``suffix``: XXH64 of both keys, as ``xxhash64`` gives."""
    first, second, third = np.uint64(0x9E3779B185EBCA87), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9)
    fourth, fifth = np.uint64(0x85EBCA77C2B2AE63), np.uint64(0x27D4EB2F165667C5)

    def turn(value: np.ndarray, by: int) -> np.ndarray:
        return value << np.uint64(by) | value >> np.uint64(64 - by)

    seed = np.full(len(context), 42, np.uint64)
    for part in (context, suffix):
        value = (seed + fifth + np.uint64(8)) ^ turn(part.view(np.uint64) * second, 31) * first
        value = turn(value, 27) * first + fourth
        value = (value ^ value >> np.uint64(33)) * second
        value = (value ^ value >> np.uint64(29)) * third
        seed = value ^ value >> np.uint64(32)
    return seed.view(np.int64)


def _sequences(line: np.ndarray, end: int, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each length from two words on: where in ``line`` sequences end, and keys of their contexts and suffixes.

    ``line`` holds texts, each closed by an end. A text's first word has the end before it, and no
    sequence reaches further back.
    """
    keys, at = np.concatenate([[end], line]), np.arange(len(line))
    inside = np.ones(len(line), bool)
    for length in range(2, longest + 1):
        if length > 2:  # All words between the first and the last lie in one text.
            at = at[1:]
            inside = inside[1:] & inside[:-1] if length > 3 else line[:-1] != end
        yield at[inside], keys[:-1][inside], keys[1:][inside]
        if length < longest:
            keys = _key(keys[:-1], keys[1:])


def _count_sequences(encoded: DataFrame, vocabulary: Vocabulary, length: int, least: int, within: Kept | None) -> DataFrame:
    """``context``, ``suffix`` and count ``n`` of all sequences of ``length`` words that occur ``least`` times.

    ``within`` tells which contexts and suffixes to look at, by default all.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), TEXTS):
                line = _symbols(_unpacked(batch["places"].iloc[i : i + TEXTS].to_list()), vocabulary)
                if length == 2:
                    pair, n = np.unique(np.concatenate([[vocabulary.end], line[:-1]]) << 32 | line, return_counts=True)
                    yield pd.DataFrame({"pair": pair, "n": n})
                    continue
                *_, (_, context, suffix) = _sequences(line, vocabulary.end, length)
                if within:
                    both = _has(within.contexts, context) & _has(within.sequences, suffix)
                    context, suffix = context[both], suffix[both]
                order = np.lexsort((suffix, context))  # Equal contexts in a row take less space in the shuffle.
                context, suffix = context[order], suffix[order]
                first = np.flatnonzero(np.concatenate([[True], (np.diff(context) != 0) | (np.diff(suffix) != 0)])[: len(context)])
                n = np.diff(np.append(first, len(context)))
                yield pd.DataFrame({"context": context[first], "suffix": suffix[first], "n": n})

    places = encoded.select("places")
    if length == 2:  # Symbols are small numbers, so that two fit into one.
        counted = places.mapInPandas(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
        return counted.select(F.shiftright("pair", 32).alias("context"), F.col("pair").bitwiseAND((1 << 32) - 1).alias("suffix"), "n")
    counted = places.mapInPandas(count, "context long, suffix long, n long")
    return counted.groupBy("context", "suffix").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _single_symbols(spark: SparkSession, vocabulary: Vocabulary) -> DataFrame:
    """``key``, count ``n`` and probability ``p`` of every symbol without any context."""
    end, often = vocabulary.end, vocabulary.often
    slot = F.col("word").bitwiseAND((1 << SLOT_BITS) - 1) + end + 1
    at_hand = spark.createDataFrame(pa.table({"word": vocabulary.hashes, "place": np.arange(len(vocabulary.hashes))}))
    symbol = F.when(F.col("n") < often, F.col("last") + end - 256).otherwise(F.coalesce("place", slot))
    words = vocabulary.words.join(F.broadcast(at_hand), "word", "left").select(symbol.alias("key"), "n")
    ends = spark.createDataFrame([(end, int(vocabulary.counts[-1]))], "key long, n long")
    mass = (F.sum("n") + F.count("*")) / float(vocabulary.tokens + vocabulary.distinct + 1)
    return words.union(ends).groupBy("key").agg(F.sum("n").alias("n"), mass.alias("p"))


def _diverging(counted: DataFrame, shorter: DataFrame, contexts: DataFrame, noise: int, gain: float) -> DataFrame:
    """Sequences of those ``contexts`` that pass the divergence test, with their probabilities and values.

    Each count is lowered by ``noise``. What that leaves over goes to the shorter context's prediction.
    A context passes if the lowered counts still predict what follows it better than the shorter one
    does: by a factor of ``10 ** gain`` over all its occurrences.
    """
    same = Window.partitionBy("context")
    rows = counted.join(shorter.select(F.col("key").alias("suffix"), F.col("p").alias("before")), "suffix")
    rows = rows.join(contexts.select(F.col("key").alias("context"), F.col("n").alias("total")), "context")
    rows = rows.withColumn("left", F.greatest(F.col("total") - F.sum(F.col("n") - noise).over(same), F.lit(1)) / F.col("total"))
    rows = rows.withColumn("p", (F.col("n") - noise) / F.col("total") + F.col("left") * F.col("before"))
    better = F.sum(F.col("n") * F.log10(F.col("p") / F.col("before"))).over(same)
    others = (F.col("total") - F.sum("n").over(same)) * F.log10("left")
    return rows.withColumn("gain", better + others).where(F.col("gain") > gain).select(
        F.xxhash64("context", "suffix").alias("key"), "context", "n", "total", "p", F.log10("left").alias("rest"),
        (F.log10(F.col("p") / F.col("before")) - F.log10("left")).alias("value"),
    )


def fit_tree(
    encoded: DataFrame, vocabulary: Vocabulary, longest: int = 4, noise: int = 2, gain: float = 2.0, at_hand: int = 1 << 20
) -> Tree:
    """Keep the contexts that tell something about the next word, by all ``encoded`` training texts.

    Sequences have up to ``longest`` words, contexts one less. See `_diverging` for ``noise`` and ``gain``.
    ``at_hand``, a power of two, bounds the table of values that each task holds, not the tree.
    """
    small = replace(vocabulary, words=None)
    shorter = contexts = checkpoint_alone(_single_symbols(encoded.sparkSession, vocabulary))
    within, levels = None, []
    for length in range(2, longest + 1):
        counted = _count_sequences(encoded, small, length, noise + 1, within)
        kept = checkpoint_alone(_diverging(counted, shorter, contexts, noise, gain))
        levels.append(kept)
        contexts = kept.where(F.col("n") >= vocabulary.often)
        if length == longest or contexts.isEmpty():
            break
        within, shorter = Kept(_bits(contexts, 26), _bits(kept, 26)), kept
    rests = [k.groupBy(F.col("context").alias("key")).agg(F.max("total").alias("n"), F.max("rest").alias("value")) for k in levels]
    parts = reduce(DataFrame.union, [*(k.select("key", "n", "value") for k in levels), *rests])
    values = checkpoint_alone(parts.groupBy("key").agg(F.max("n").alias("n"), F.sum("value").alias("value")))
    table = _frequent(values, at_hand)
    keys, known = np.full(at_hand, -1), np.zeros(at_hand)
    place = table["key"].to_numpy(np.int64) & (at_hand - 1)
    keys[place], known[place] = table["key"], table["value"]  # The most frequent one of a place comes last and stays.
    return Tree(values.select("key", "value"), keys, known, _bits(values, 26), 1 + len(levels))


def _walk(line: np.ndarray, end: int, tree: Tree) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length: where in ``line`` sequences end that may have a value, and their keys.

    A sequence has a value only if its context and, from three words on, its suffix have one. So only
    those that grow from such sequences are looked up. See `_sequences` for ``line``.
    """
    keys = np.concatenate([[end], line])  # of the sequences that end at each place, after the end before the first text
    may = _has(tree.may, keys)
    at = np.flatnonzero(may[1:]) + 1
    yield at - 1, keys[at]
    for length in range(2, tree.longest + 1):
        if length == 2:
            at = np.flatnonzero(may[:-1]) + 1
        else:
            both = may[1:] & may[:-1]
            if length == 3:  # The word between the first and the last isn't an end.
                both[1:] &= line[:-1] != end
                both[0] = False
            at = np.flatnonzero(both) + 1
        longer = _key(keys[at - 1], keys[at])
        has = _has(tree.may, longer)
        at, longer = at[has], longer[has]
        yield at - 1, longer
        keys, may = np.zeros_like(keys), np.zeros_like(may)
        keys[at], may[at] = longer, True


def score(encoded: DataFrame, vocabulary: Vocabulary, tree: Tree) -> DataFrame:
    """``row``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` of every encoded document.

    A text is its words with A-Z lower-cased and then an end, which counts as a token. ``n_known``
    tokens occur in the training texts. ``base_score`` is the log10 probability by single words with
    one added to each count; ``score`` is the tree's. Null texts count as empty; repeated rows get
    equal scores.
    """
    small, bounded = replace(vocabulary, words=None), replace(tree, values=None)

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), TEXTS):
                part = batch.slice(i, TEXTS)
                line = _symbols(_unpacked(part["places"].to_pylist()), small)
                ends, number = np.flatnonzero(line == small.end), part["number"].to_numpy()
                own, far = np.zeros(len(line)), []
                for at, keys in _walk(line, small.end, bounded):
                    place = keys & (len(bounded.keys) - 1)
                    found = bounded.keys[place] == keys
                    own[at[found]] += bounded.known[place[found]]
                    far.append((at[~found], keys[~found]))
                at, keys = (np.concatenate(p) for p in zip(*far))
                order = np.argsort(at, kind="stable")  # Rows of one text together take half the space in the shuffle.
                at, keys = at[order], keys[order]
                sums = np.add.reduceat(own, np.concatenate([[0], ends[:-1] + 1]))
                value = pa.array(np.concatenate([sums, np.zeros(len(at))]), mask=np.arange(len(sums) + len(at)) >= len(sums))
                numbers = np.concatenate([number, number[np.searchsorted(ends, at)]])
                yield pa.record_batch([pa.array(numbers), pa.array(np.concatenate([number, keys])), value], ["number", "key", "value"])

    def sums(texts: DataFrame) -> DataFrame:
        # A row for each text, with the sum of its values at hand, and one for each value to be joined.
        looked = texts.select("number", "places").mapInArrow(lambda b: with_memory_freed(look(b)), "number long, key long, value double")
        looked = looked.join(tree.values.select("key", F.col("value").alias("far")), "key", "left")
        return checkpoint_alone(looked.groupBy("number").agg(F.sum(F.coalesce("value", "far", F.lit(0.0))).alias("tree")))

    parts = reduce(DataFrame.union, [sums(encoded.where(F.col("number") % PARTS == i)) for i in range(PARTS)])
    rare = encoded.select("number", F.explode("rare").alias("word")).join(vocabulary.words.select("word", "n"), "word")
    rare = rare.groupBy("number").agg(F.sum(F.log10(F.col("n") + 1.0)).alias("more"), F.count("n").alias("known"))
    unit = float(np.log10(vocabulary.tokens + vocabulary.distinct + 1))
    base = F.col("base") + F.coalesce("more", F.lit(0.0)) - F.col("n_tokens") * unit
    return encoded.drop("places", "rare").join(parts, "number").join(rare, "number", "left").select(
        "row",
        "n_tokens",
        (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        base.alias("base_score"),
        (base + F.col("tree")).alias("score"),
    )
