"""Packing documents into training sequences of a fixed length, in the order they are read.

Each task streams its documents, tokenizes them and chooses where to cut by dynamic programming:
cuts lie between documents or between sentences, and the sum of padding and of penalties for
cutting a document is least. A monotone queue gives the best start of a window, so the time is
in proportion to the number of sentences.
"""

from __future__ import annotations

import os
from array import array
from collections import deque
from collections.abc import Iterator
from itertools import chain, islice
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from repolens.llm.words import text_blocks, with_memory_freed

SENTENCE_CUT = 8
FORCED_CUT = 64
#: Tokens that a task gathers before it chooses cuts; the last window always waits for more.
BLOCK = 2_000_000
PACKED = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"

# What the tokenizer takes apart after lower-casing; a space ends every run.
RUNS = regex.compile(r"\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
MARKS = frozenset(b".,;:!?()[]{}\"*-/#")


def _run_encoder(tokenizer: Tokenizer) -> tiktoken.Encoding:
    """The same vocabulary for runs that end in a space, with the same ids and much less time a call.

    The ids of this vocabulary are in order of merging, which is all the other library asks for.
    The mark of a word's end becomes the space, a byte that no run holds.
    """
    letters = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    shown = {chr(b): b for b in letters}
    shown |= {chr(0x100 + i): b for i, b in enumerate(b for b in range(0x100) if b not in set(letters))}
    ranks = {
        bytes(shown[c] for c in token.removesuffix("</w>")) + b" " * token.endswith("</w>"): number
        for token, number in tokenizer.get_vocab(with_added_tokens=False).items()
        if not token.startswith("<|")
    }
    return tiktoken.Encoding("runs", pat_str=r"[^ ]+ ", mergeable_ranks=ranks, special_tokens={})


class WordIds:
    """Token ids of UTF-8 words as little-endian 32-bit numbers, for tokenizers that treat words alone.

    ``ids`` remembers up to ``limit`` words, because tokenizing takes most of the time. When it is full,
    the half that came first stays, which has most of the frequent words. Words that are seen for the
    first time are tokenized together.
    """

    def __init__(self, file: str | None = None, limit: int = 100_000):
        self.ids: dict[bytes, bytes] = {}
        self.tokenizer = Tokenizer.from_file(file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        self.tokenizer.encode_special_tokens = True
        self.encode_runs = _run_encoder(self.tokenizer).encode_ordinary
        #: By id: whether the token ends a run.
        self.ends = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends[[number for token, number in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self.limit = limit

    def learn(self, words: list[bytes]) -> None:
        """Put the ids of all ``words`` into ``ids``."""
        new = set(words).difference(self.ids)
        if len(self.ids) + len(new) > self.limit:
            self.ids = dict(islice(self.ids.items(), self.limit // 2))
            new = set(words).difference(self.ids)
        # Most words are ASCII letters, often with one mark behind them. These need no further look.
        letters = [w for w in new if w.isalpha()]
        others = new.difference(letters)
        marked = [w for w in others if w[-1] in MARKS and w[:-1].isalpha()]
        plain, counts = letters + marked, [1] * len(letters) + [2] * len(marked)
        runs = [b" ".join(letters + [w[:-1] + b" " + w[-1:] for w in marked]).decode().lower()] if plain else []
        for word in others.difference(marked):
            text = word.decode()
            lower = text.lower()
            # Where the libraries may normalize or lower-case otherwise, the tokenizer does all by itself.
            if "'" in text or not (text.isascii() or len(lower) == len(text) and "\u03a3" not in text and is_normalized("NFC", text)):
                self.ids[word] = array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
                continue
            parts = [lower] if lower.isalpha() else RUNS.findall(lower)
            plain.append(word)
            runs += parts
            counts.append(len(parts))
        if not plain:
            return
        ids = np.array(self.encode_runs(" ".join([*runs, ""])), "<u4")
        bounds = np.concatenate([[0], np.flatnonzero(self.ends[ids]) + 1])[np.cumsum([0, *counts])] * 4
        data, bounds = ids.tobytes(), bounds.tolist()
        self.ids.update(zip(plain, (data[low:high] for low, high in zip(bounds, bounds[1:]))))


def sentence_ids(text: str | None, words: WordIds) -> list[bytes]:
    """Token ids of each sentence or line; joined, they are those of the whole text."""
    data = (text or "").encode("utf-8", "replace").lower()  # As the tokenizer does; so there are fewer words to learn.
    words.learn(data.split())
    for end in (b". ", b"! ", b"? "):
        data = data.replace(end, end[:1] + b"\n")
    return [b"".join(map(words.ids.__getitem__, line.split())) for line in data.split(b"\n")]


def choose_cuts(places: list[int], penalties: list[int], size: int = 2048) -> list[int]:
    """The places, last included, at which windows of at most ``size`` tokens end at least cost.

    ``places`` rise from the start, with steps of at most ``size``. A window costs its padding up
    to ``size`` and the penalty of the place where it ends. Windows of ``size / 2``, ``/ 4`` and
    ``/ 8`` tokens need no padding.
    """
    best, back, at, queue = [0], [0], {places[0]: 0}, deque()
    exact = (size // 2, size // 4, size // 8)
    for j in range(1, len(places)):
        here, reach = places[j], best[j - 1] + places[j - 1]
        while queue and queue[-1][0] >= reach:
            queue.pop()
        queue.append((reach, j - 1))
        while places[queue[0][1]] < here - size:
            queue.popleft()
        cost, start = queue[0]
        cost += size - here
        for length in exact:
            i = at.get(here - length)
            if i is not None and best[i] < cost:
                cost, start = best[i], i
        best.append(cost + penalties[j])
        back.append(start)
        at[here] = j
    ends, j = [], len(places) - 1
    while j:
        ends.append(places[j])
        j = back[j]
    return ends[::-1]


class Packer:
    """Packs a stream of documents. ``first_id`` is the id of the first sequence."""

    def __init__(self, size: int, end_id: int, words: WordIds, first_id: int):
        self.size, self.words, self.sequence = size, words, first_id
        self.end = np.array([end_id], "<u4").tobytes()
        #: Waiting pieces: key, start, all tokens of the document, ids, places of sentence ends.
        self.waiting: list[tuple] = []
        self.tokens = 0

    def add(self, key, text: str | None) -> None:
        parts = sentence_ids(text, self.words)
        ids = b"".join([*parts, self.end])
        ends = np.cumsum([len(p) // 4 for p in parts])
        self.waiting.append((key, 0, len(ids) // 4, ids, ends))
        self.tokens += len(ids) // 4

    def _places(self) -> tuple[list[int], list[int]]:
        places, penalties, base = [np.zeros(1, np.int64)], [np.zeros(1, np.int64)], 0
        for _, _, _, ids, ends in self.waiting:
            length = len(ids) // 4
            inner = np.unique(ends[(ends > 0) & (ends < length)])
            cost = np.full(len(inner), SENTENCE_CUT)
            edges = np.concatenate([[0], inner, [length]])
            if (np.diff(edges) > self.size).any():  # a sentence longer than a window
                forced = np.concatenate([np.arange(a + self.size, b, self.size) for a, b in zip(edges, edges[1:])])
                order = np.argsort(np.concatenate([inner, forced]), kind="stable")
                inner, cost = np.concatenate([inner, forced])[order], np.concatenate([cost, np.full(len(forced), FORCED_CUT)])[order]
            places += [inner + base, [base + length]]
            penalties += [cost, [0]]
            base += length
        return np.concatenate(places).astype(int).tolist(), np.concatenate(penalties).astype(int).tolist()

    def flush(self, last: bool = False) -> list[tuple]:
        """Rows of all finished sequences. What is left at the end of the stream is cut at powers of two."""
        if not self.waiting:
            return []
        ends = choose_cuts(*self._places(), self.size)
        rest = ends[-2] if len(ends) > 1 else 0
        ends.pop()
        if last:
            left = self.tokens - rest
            while left:
                rest += 1 << (left.bit_length() - 1)
                ends.append(rest)
                left = self.tokens - rest
        rows, waiting, base, at, offset = [], [], 0, 0, 0
        for key, start, total, ids, sentences in self.waiting:
            length, done = len(ids) // 4, 0
            while done < length and at < len(ends):
                take = min(length - done, ends[at] - base - done)
                rows.append((key, start + done, take, total, self.sequence, offset, ids[4 * done : 4 * (done + take)]))
                done, offset = done + take, offset + take
                if base + done == ends[at]:
                    at, offset, self.sequence = at + 1, 0, self.sequence + 1
            if done < length:
                waiting.append((key, start + done, total, ids[4 * done :], sentences - done))
            base += length
        self.waiting, self.tokens = waiting, sum(len(w[3]) // 4 for w in waiting)
        return rows


def pack_documents(
    docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 2048, end_id: int = 1, tokenizer: str | None = None
) -> DataFrame:
    """One row per piece of a document: ``key`` and the columns of ``PACKED``.

    A document is its token ids and then ``end_id``; null and empty texts have only that. Each id
    lies in exactly one piece. ``start`` counts the ids before the piece in its document,
    ``offset`` those before it in its sequence, and ``ids`` holds the piece as little-endian
    32-bit numbers. ``size`` is a power of two. ``tokenizer`` is a file for the ``tokenizers``
    library, by default ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.

    Sequences never span two partitions of the input, so nothing is shuffled, and a lost task packs
    its partition the same way again. Repeated rows are packed like any other.
    """
    kind = docs.schema[key].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(size, end_id, WordIds(tokenizer), TaskContext.get().partitionId() << 33)
        names = [key, *(part.split()[0] for part in PACKED.split(", "))]
        types = []

        def table(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        for batch in batches:
            types = [batch.schema.field("key").type, *[pa.int64()] * 5, pa.binary()]
            for name, value in zip(batch["key"].to_pylist(), chain.from_iterable(text_blocks(batch["text"]))):
                packer.add(name, value)
                if packer.tokens >= BLOCK:
                    yield from table(packer.flush())
        yield from table(packer.flush(last=True))

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(lambda batches: with_memory_freed(pack(batches)), f"`{key}` {kind}, {PACKED}")
