"""Secret scans: strict patterns, and automata that learn the format of credentials.

Credentials that strict patterns find are the labelled examples. Their characters, as classes,
form a prefix tree, and states of the tree whose continuations are statistically compatible are
merged (the ALERGIA method). The result is a probabilistic automaton: it gives every candidate
string the likelihood of its format. A second automaton of ordinary long words is the background.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")
#: Kind of the spans that only the automaton finds.
LEARNED = "format"

# A name of a secret with a value of its own; the group is the value.
ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
LEAST = {"assign": 6, "access": 20, "hex": 24}

# Every long string of credential characters is a candidate.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
END = "$"


def _class(c: str) -> str:
    """Hexadecimal digits and letters, other letters and signs each form a class."""
    if c.isdigit():
        return "0"
    return ("a" if c in "abcdef" else "g") if c.islower() else ("A" if c in "ABCDEF" else "G") if c.isupper() else c


@dataclass
class Node:
    """A state: how many strings passed it, and for each class how many went on and where to."""

    passed: int = 0
    counts: dict[str, int] = field(default_factory=dict)
    to: dict[str, "Node"] = field(default_factory=dict)


def prefix_tree(strings: dict[str, int], depth: int = 48) -> Node:
    """Counts of all class strings; from ``depth`` on, characters stay in one state."""
    root = Node()
    for string, n in strings.items():
        node = root
        for i, c in enumerate(string):
            node.passed += n
            node.counts[c] = node.counts.get(c, 0) + n
            node = node.to.setdefault(c, node if i >= depth else Node())
        node.passed += n
        node.counts[END] = node.counts.get(END, 0) + n
    return root


def _compatible(a: Node, b: Node, alpha: float, least: int = 8) -> bool:
    """Whether two states and all that follows could have one distribution (Hoeffding bound).

    A state with few strings says too little to tell it from any other.
    """
    waiting, seen = [(a, b)], set()
    while waiting:
        x, y = waiting.pop()
        if x is y or (id(x), id(y)) in seen or min(x.passed, y.passed) < least:
            continue
        seen.add((id(x), id(y)))
        bound = math.sqrt(0.5 * math.log(2 / alpha)) * (x.passed**-0.5 + y.passed**-0.5)
        for c in x.counts.keys() | y.counts.keys():
            if abs(x.counts.get(c, 0) / x.passed - y.counts.get(c, 0) / y.passed) > bound:
                return False
        waiting += [(x.to[c], y.to[c]) for c in x.to.keys() & y.to.keys()]
    return True


def merge_states(root: Node, alpha: float = 0.01) -> Node:
    """The automaton: each state is merged into the first compatible one, nearest the root first."""
    merged: dict[int, Node] = {}

    def find(node: Node) -> Node:
        while id(node) in merged:
            node = merged[id(node)]
        return node

    def fold(into: Node, other: Node) -> None:
        pairs = [(into, other)]
        while pairs:
            x, y = map(find, pairs.pop())
            if x is y:
                continue
            merged[id(y)] = x
            kept_alive.append(y)
            x.passed += y.passed
            for c, n in y.counts.items():
                x.counts[c] = x.counts.get(c, 0) + n
            for c, below in y.to.items():
                if c in x.to:
                    pairs.append((x.to[c], below))
                else:
                    x.to[c] = below

    kept_alive: list[Node] = []  # so that no identity is used twice
    states, waiting = [root], [root]
    while waiting:
        node = find(waiting.pop(0))
        for c in sorted(node.to):
            child = find(node.to[c])
            if any(child is s for s in states):
                continue
            for state in map(find, states):
                if _compatible(state, child, alpha):
                    fold(state, child)
                    break
            else:
                states.append(child)
                waiting.append(child)
        if len(states) > 1:
            states = list({id(s): s for s in map(find, states)}.values())
    for state in states:
        state.to = {c: find(n) for c, n in state.to.items()}
    return find(root)


def likelihood(automaton: Node, string: str) -> float:
    """Mean log2 probability per character, the end included; unseen steps get a small share."""
    node, total = automaton, 0.0
    classes = 70  # characters that a candidate can hold, and the end
    for c in [*string, END]:
        total += math.log2((node.counts.get(c, 0) + 0.1) / (node.passed + 0.1 * classes))
        node = node.to.get(c, automaton)
    return total / (len(string) + 1)


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind index, end) of every strict match, sorted."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= LEAST["assign"]]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= LEAST["access"]]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(spans)


def _shape(text: str) -> str:
    return "".join(map(_class, text))


def _candidates(text: str, strict: list[tuple[int, int, int]]) -> Iterator[tuple[re.Match, bool]]:
    """Every candidate, and whether a strict span overlaps it."""
    at = reach = 0
    for m in CANDIDATE.finditer(text):
        while at < len(strict) and strict[at][0] < m.end():
            reach = max(reach, strict[at][2])
            at += 1
        yield m, reach > m.start()


@dataclass
class Formats:
    """Automata of credentials and of other long words; None without labelled credentials."""

    secret: Node | None
    other: Node | None

    def score(self, text: str) -> float:
        """Bits per character by which the format is likelier a credential's than a word's."""
        shape = _shape(text)
        return likelihood(self.secret, shape) - likelihood(self.other, shape) if self.secret else -math.inf


def fit_formats(docs: DataFrame, text: str = "text", most: int = 5_000, longest: int = 256, alpha: float = 0.01) -> Formats:
    """Automata trained on at most ``most`` shapes of labelled credentials, and as many of other words.

    The labels are candidates within strict matches, and those without. Shapes are counted over all
    documents; the sample is drawn by a hash from those of up to ``longest`` characters, so that rare
    formats and common ones are in it alike, whatever they begin with.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: dict[tuple[bool, str], int] = {}
            for value in batch["text"]:
                for m, labelled in _candidates(value, strict_spans(value)):
                    if m.end() - m.start() <= longest:
                        shape = (labelled, _shape(m[0]))
                        seen[shape] = seen.get(shape, 0) + 1
            yield pd.DataFrame([(*k, n) for k, n in seen.items()], columns=["labelled", "shape", "n"])

    texts = docs.select(F.coalesce(F.col(text), F.lit("")).alias("text"))
    shapes = texts.mapInPandas(count, "labelled boolean, shape string, n long").groupBy("labelled", "shape").agg(F.sum("n").alias("n"))

    def automaton(labelled: bool) -> Node | None:
        rows = shapes.where(F.col("labelled") == labelled).orderBy(F.xxhash64("shape"), "shape").limit(most).collect()
        return merge_states(prefix_tree({r["shape"]: r["n"] for r in rows}), alpha) if rows else None

    shapes = shapes.checkpoint()
    return Formats(automaton(True), automaton(False) or Node())


def with_secret_spans(
    docs: DataFrame, formats: Formats, text: str = "text", name: str = "secrets", threshold: float = 0.5
) -> DataFrame:
    """``docs`` with a struct ``name`` of two arrays of (kind, start, end): ``strict`` and ``spans``.

    ``spans`` also holds each candidate outside strict matches whose score reaches ``threshold``.
    Both are in order of start. Positions are code points, the end exclusive. Null and empty texts
    have no spans.
    """
    span = "array<struct<kind: string, start: int, end: int>>"

    def look(value: str | None) -> tuple[list, list]:
        strict = strict_spans(value or "")
        named = [{"kind": KINDS[k], "start": s, "end": e} for s, k, e in strict]
        learned = [
            {"kind": LEARNED, "start": m.start(), "end": m.end()}
            for m, labelled in _candidates(value or "", strict)
            if not labelled and formats.score(m[0]) >= threshold
        ]
        return named, sorted(named + learned, key=lambda s: s["start"]) if learned else named

    @F.pandas_udf(f"strict {span}, spans {span}")
    def find(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([look(t) for t in texts], columns=["strict", "spans"])

    return docs.withColumn(name, find(F.col(text)))
