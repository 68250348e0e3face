"""Personal data: strict patterns, and weak labelers that decide about everything similar.

Matches of the strict patterns are always personal data. Looser candidates (numbers in other
notations, card-like numbers, spelled-out addresses) get votes of five labelers. No hand labels
are needed: expectation-maximisation estimates each labeler's reliability from how the votes
agree over all documents, and a logistic classifier of spans is trained on its probabilities.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.llm.words import text_blocks, with_memory_freed

KINDS = ("email", "ip", "card", "phone")

# Characters of a mail address before the @, and the domain after it.
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The look-behind and the possessive + only spare tries within one run of digits.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Looser candidates: addresses with a bracketed "at", and 7 to 19 digits in any grouping.
SPELLED_AT = re.compile(r" ?[(\[](?:at|AT)[)\]] ?")
SPELLED_HOST = re.compile(r"[A-Za-z0-9-]+(?:(?:\.| ?[(\[](?:dot|DOT)[)\]] ?)[A-Za-z0-9-]+)+")
DIGITS = re.compile(r"(?<![\w.])\(?[0-9](?:[ ().-]{0,2}[0-9]){6,18}(?![\w])")

# Notations of phone numbers and cards.
USUAL_FORM = re.compile(r"\(?[0-9]{2,4}\)?[ .-][0-9]{3,4}[ .-][0-9]{3,4}|[0-9]{4}(?:[ -][0-9]{4}){3}")
# First digits of card issuers, country-code-free phone prefixes and usual mail endings.
GAZETTEER = re.compile(r"(?:4|5[1-5]|34|37|6011)[0-9 -]{12,}$|\(?(?:0[1-9]|555)|.*\b(?:com|org|net|edu|de|fr|es)$")
# Words near personal data, in English, German, French and Spanish, and words near other numbers.
CUES = re.compile(r"\b(?:phone|tel|call|mobile|fax|card|visa|mail|contact|telefon|karte|anruf|carte|appel|tarjeta|llame)", re.I)
OTHER_CUES = re.compile(r"\b(?:order|invoice|isbn|issn|version|token|item|total|artikel|rechnung|facture|pedido)\b", re.I)
NEAR = 40

LABELERS = ("form", "checksum", "gazetteer", "context", "neighbour")
#: Feature columns of a vote pattern: kind, size class and the vote of each labeler (-1, 0, 1).
PATTERN = ("kind", "size", *LABELERS)


def _luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    at, end = text.find("@"), 0
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            yield start, (end := domain.end())
        at = text.find("@", max(end, at + 1))


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind index, start, end) of every strict match, in order of kind and start.

    Matches of a kind are leftmost and don't overlap; one that fails its check (parts of an
    address over 255, card or phone length, Luhn digit) is dropped with the text it covers.
    """
    spans = [(0, *span) for span in _emails(text)]
    for m in IP.finditer(text):
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in m[0].split("."))):
            spans.append((1, *m.span()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(digits := _digits(m[0])) <= 19 and _luhn(digits):
            spans.append((2, *m.span()))
    for m in PHONE.finditer(text):
        if 9 <= len(_digits(m[0])) <= 15:
            spans.append((3, *m.span()))
    return spans


def _candidates(text: str, taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Looser spans that overlap neither strict ones nor each other."""
    found = []
    for m in SPELLED_AT.finditer(text):
        start = m.start()
        while start > 0 and text[start - 1] in LOCAL:
            start -= 1
        if start < m.start() and (host := SPELLED_HOST.match(text, m.end())):
            found.append((0, start, host.end()))
    # Four dotted numbers are an address that failed its check, not a phone number.
    numbers = (m for m in DIGITS.finditer(text) if not IP.match(m[0]))
    found += [(2 if len(_digits(m[0])) >= 13 else 3, *m.span()) for m in numbers]
    free, end = [], 0
    strict = sorted((s, e) for _, s, e in taken)
    at = 0
    for kind, s, e in sorted(found, key=lambda span: span[1:]):
        while at < len(strict) and strict[at][1] <= s:
            at += 1
        # Strict spans of different kinds may overlap, so the next few are looked at as well.
        if s >= end and not any(a < e and s < b for a, b in strict[at : at + 4]):
            free.append((kind, s, e))
            end = e
    return free


def _votes(text: str, span: tuple[int, int, int], others: list[int]) -> tuple[int, ...]:
    """The pattern of a span: its kind, size class and votes. ``others``: starts of strict spans."""
    kind, start, end = span
    own, digits = text[start:end], _digits(text[start:end])
    around = f"{text[max(0, start - NEAR) : start]} {text[end : end + NEAR]}"
    numeric = kind in (2, 3)
    i = np.searchsorted(others, start)
    near = any(0 < abs(o - start) <= 5 * NEAR for o in others[max(0, i - 1) : i + 2])
    return (
        kind,
        min(len(digits) // 4, 4),
        (1 if USUAL_FORM.search(own) else 0 if own.isdigit() else -1) if numeric else 1,
        (1 if _luhn(digits) else -1) if kind == 2 else 0,
        1 if GAZETTEER.match(own) else -1 if numeric else 0,
        1 if CUES.search(around) else -1 if OTHER_CUES.search(around) else 0,
        1 if near else 0,
    )


def _looked_at(text: str) -> tuple[list, list, list[tuple[int, ...]]]:
    """Strict spans, looser candidates, and the pattern of each of the latter."""
    strict = strict_spans(text)
    loose = _candidates(text, strict)
    starts = sorted(s for _, s, _ in strict)
    return strict, loose, [_votes(text, span, starts) for span in loose]


def vote_patterns(docs: DataFrame, text: str = "text") -> DataFrame:
    """How often each vote pattern occurs in all texts, and whether as a strict match.

    There are at most a few thousand patterns, however many documents.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[tuple, int] = {}
        for batch in batches:
            for value in chain.from_iterable(text_blocks(batch["text"])):
                strict, _, patterns = _looked_at(value)
                starts = sorted(s for _, s, _ in strict)
                for pattern in [(0, *p) for p in patterns] + [(1, *_votes(value, s, starts)) for s in strict]:
                    seen[pattern] = seen.get(pattern, 0) + 1
        rows = pd.DataFrame([(*p, n) for p, n in seen.items()], columns=["strict", *PATTERN, "n"], dtype="int64")
        yield pa.RecordBatch.from_pandas(rows, preserve_index=False)

    schema = ", ".join(f"{name} long" for name in ("strict", *PATTERN, "n"))
    texts = docs.select(F.coalesce(F.col(text), F.lit("")).alias("text"))
    return texts.mapInArrow(lambda batches: with_memory_freed(count(batches)), schema).groupBy("strict", *PATTERN).agg(F.sum("n").alias("n"))


def estimate_reliability(votes: np.ndarray, n: np.ndarray, known: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability that each pattern is personal data, by expectation-maximisation.

    ``votes``: a row of -1, 0 or 1 per pattern; ``n``: its count; ``known``: strict matches, which
    stay at one. Each labeler has its own vote distribution for personal and for other spans,
    and votes are independent given that. The start is the share of votes in favour.
    """
    belief = np.where(known, 1.0, (1 + (votes > 0).sum(1)) / (2 + (votes != 0).sum(1)))
    for _ in range(rounds):
        log_odds = 0.0
        for label in (1, 0):
            weight = n * (belief if label else 1 - belief)
            score = np.full(len(n), np.log(weight.sum() + 1))
            for column in votes.T:
                share = np.array([weight[column == v].sum() + 1 for v in (-1, 0, 1)])
                score += np.log(share / share.sum())[column + 1]
            log_odds = log_odds + (score if label else -score)
        new = np.where(known, 1.0, 1 / (1 + np.exp(-np.clip(log_odds, -30, 30))))
        if np.abs(new - belief).max() < 1e-6:
            break
        belief = new
    return new


def _features(patterns: np.ndarray) -> np.ndarray:
    """One column per value of each pattern column, and a constant."""
    columns = [patterns[:, i] == v for i, values in enumerate((range(4), range(5), *[(-1, 0, 1)] * len(LABELERS))) for v in values]
    return np.column_stack([*columns, np.ones(len(patterns))]).astype(float)


def fit_span_classifier(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Weights of the logistic span classifier, trained on the patterns of all of ``docs``.

    Without candidates all weights are zero, and no looser span is accepted.
    """
    table = vote_patterns(docs, text).orderBy("strict", *PATTERN).toPandas()
    patterns, n, strict = table[list(PATTERN)].to_numpy(), table["n"].to_numpy(float), table["strict"].to_numpy() == 1
    features = _features(patterns)
    weights = np.zeros(features.shape[1])
    if not len(table):
        return weights
    belief = estimate_reliability(patterns[:, 2:], n, strict)
    share = n / n.sum()
    for _ in range(50):  # Newton steps with a small ridge
        p = 1 / (1 + np.exp(-features @ weights))
        slope = features.T @ (share * (belief - p)) - 1e-3 * weights
        curve = (features * (share * p * (1 - p))[:, None]).T @ features + 1e-3 * np.eye(len(weights))
        weights += np.clip(np.linalg.solve(curve, slope), -5, 5)
    return weights


def personal_spans(text: str | None, weights: np.ndarray, least: float = 0.5) -> tuple[list, list]:
    """Strict spans, and all spans in the same order: those and what the classifier accepts."""
    strict, loose, patterns = _looked_at(text or "")
    if not loose or not weights.any():
        return strict, strict
    odds = _features(np.array(patterns)) @ weights
    return strict, sorted([*strict, *(s for s, o in zip(loose, odds) if o > np.log(least / (1 - least)))])


def with_personal_spans(docs: DataFrame, weights: np.ndarray, text: str = "text", name: str = "personal") -> DataFrame:
    """``docs`` with a struct of two arrays of (kind, start, end): ``strict`` and ``spans``.

    Positions are code points, the end exclusive. Null and empty texts have no spans.
    """
    span = "array<struct<kind: string, start: int, end: int>>"

    @F.pandas_udf(f"strict {span}, spans {span}")
    def find(texts: pd.Series) -> pd.DataFrame:
        named = lambda spans: [{"kind": KINDS[k], "start": s, "end": e} for k, s, e in spans]
        rows = [tuple(map(named, personal_spans(t, weights))) for t in texts]
        return pd.DataFrame(rows, columns=["strict", "spans"])

    return docs.withColumn(name, find(F.col(text)))


def redact(text: str, spans: list[tuple[int, int, int]]) -> str:
    """``text`` with each span replaced by its kind in angle brackets; overlapping spans by one."""
    parts, end = [], 0
    for kind, s, e in sorted(spans, key=lambda x: (x[1], -x[2])):
        if s >= end:
            parts += [text[end:s], f"<{KINDS[kind].upper()}>"]
        end = max(end, e)
    return "".join([*parts, text[end:]])


def redact_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with all personal data in ``text`` replaced; nulls and other columns stay."""
    weights = fit_span_classifier(docs, text)

    def redacted(texts: pa.Array) -> pa.Array:
        cleaned = ([None if t is None else redact(t, personal_spans(t, weights)[1]) for t in block] for block in text_blocks(texts))
        return pa.concat_arrays([pa.array([], texts.type), *(pa.array(block, texts.type) for block in cleaned)])

    @F.arrow_udf("string")
    def clean(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from with_memory_freed(map(redacted, batches))

    return docs.withColumn(text, clean(F.col(text)))
