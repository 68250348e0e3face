"""Fill-in-the-middle training texts, made from texts kept as seekable compressed frames.

A text is stored as independent zstandard frames, each with the number of characters and line ends
before it. To cut the text after some line, only the frame that holds the line's end is decompressed;
all others are passed on as they are. Joined, the frames of a result are one zstandard stream, which
any reader turns into the training text. Digests read frame after frame, so a very long text is
never decompressed as a whole.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from hashlib import sha256
from typing import NamedTuple

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters of a frame.
FRAME = 1 << 16
#: Marks before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = (PREFIX, SUFFIX, MIDDLE)

_OUTPUT = "form string, n_units long, prefix_chars long, middle_chars long, frames array<binary>"


def _pack(text: str) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(text.encode("utf-8", "replace"))


def _unpack(frame: bytes) -> str:
    return zstandard.ZstdDecompressor().decompress(frame).decode("utf-8")


class Place(NamedTuple):
    """A cut: so many characters lie before it, ``inside`` of them in frame ``frame``."""

    chars: int
    frame: int
    inside: int


class FramedText:
    """A text as compressed frames with the characters and line ends up to the end of each."""

    def __init__(self, text: str, size: int = FRAME):
        self.frames, self.chars, self.lines = [], [], []
        chars = lines = 0
        for start in range(0, len(text), size):
            part = text[start : start + size]
            chars, lines = chars + len(part), lines + part.count("\n")
            self.frames.append(_pack(part))
            self.chars.append(chars)
            self.lines.append(lines)
        #: Lines, of which the last may lack a line end.
        self.n_units = lines + bool(text and text[-1] != "\n")

    def after_unit(self, unit: int) -> Place:
        """The cut after ``unit`` lines."""
        if unit <= 0 or not self.frames:
            return Place(0, 0, 0)
        if unit > self.lines[-1]:  # The last line has no end of its own.
            return Place(self.chars[-1], len(self.frames), 0)
        frame = bisect_left(self.lines, unit)
        text = _unpack(self.frames[frame])
        inside = 0
        for _ in range(unit - (self.lines[frame - 1] if frame else 0)):
            inside = text.index("\n", inside) + 1
        return Place((self.chars[frame - 1] if frame else 0) + inside, frame, inside)

    def between(self, start: Place, end: Place) -> Iterator[bytes]:
        """Frames of the text between two cuts; only frames that a cut divides are packed anew."""
        for number in range(start.frame, min(end.frame + 1, len(self.frames))):
            low = start.inside if number == start.frame else 0
            high = end.inside if number == end.frame else None
            if low == 0 and high is None:
                yield self.frames[number]
            elif high is None or low < high:
                yield _pack(_unpack(self.frames[number])[low:high])


def arrange(text: str | None, key: object, seed: int = 7, rate: int = 100, suffix_first: int = 50) -> tuple:
    """``form``, ``n_units``, ``prefix_chars``, ``middle_chars`` and ``frames`` of one text.

    The hash of ``seed`` and ``key`` chooses two cuts among the line ends and the form, so that every
    run gives the same result. Of 100 texts about ``rate`` are rearranged, and of 100 of those about
    ``suffix_first`` have the suffix before the prefix (``spm``, else ``psm``). All others, empty texts
    and texts that hold one of the marks keep their order (``plain``). Null counts as empty.
    """
    text = text or ""
    framed = FramedText(text)
    digest = sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    first, second, chosen, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or any(mark in text for mark in MARKS) or chosen % 100 >= rate:
        return "plain", framed.n_units, None, None, framed.frames
    low, high = (framed.after_unit(u) for u in sorted((first % (framed.n_units + 1), second % (framed.n_units + 1))))
    start, end = Place(0, 0, 0), Place(len(text), len(framed.frames), 0)
    prefix, middle, suffix = (list(framed.between(a, b)) for a, b in ((start, low), (low, high), (high, end)))
    before, after, last = map(_pack, MARKS)
    if order % 100 < suffix_first:
        form, frames = "spm", [after, *suffix, before, *prefix, last, *middle]
    else:
        form, frames = "psm", [before, *prefix, after, *suffix, last, *middle]
    return form, framed.n_units, low.chars, high.chars - low.chars, frames


def restored(frames: Iterable[bytes], form: str) -> Iterator[str]:
    """The original text of a result, in parts."""
    frames = list(frames)
    if form == "plain":
        yield from map(_unpack, frames)
        return
    # Every mark has a frame of its own. No other frame holds one, and only short frames can be marks.
    marks = {_unpack(f): i for i, f in enumerate(frames) if len(f) < 32 and _unpack(f) in MARKS}
    bounds = sorted([*marks.values(), len(frames)])
    for mark in (PREFIX, MIDDLE, SUFFIX):
        start = marks[mark]
        yield from map(_unpack, frames[start + 1 : bounds[bounds.index(start) + 1]])


def with_fill_in_middle(
    docs: DataFrame, key: str = "doc_id", text: str = "text", name: str = "fim", seed: int = 7, rate: int = 100, suffix_first: int = 50
) -> DataFrame:
    """``docs`` with a struct ``name`` that holds the training text of each row; see ``arrange``.

    ``frames`` are its compressed frames, and ``n_units`` counts the lines of the original. An existing
    column ``name`` is replaced; others stay. Repeated rows have equal results; an empty table gives none.
    """

    @F.pandas_udf(_OUTPUT)
    def arranged(keys: pd.Series, texts: pd.Series) -> pd.DataFrame:
        rows = [arrange(t, k, seed, rate, suffix_first) for k, t in zip(keys, texts)]
        return pd.DataFrame(rows, columns=["form", "n_units", "prefix_chars", "middle_chars", "frames"]).astype(
            {"prefix_chars": "Int64", "middle_chars": "Int64"}
        )

    return docs.withColumn(name, arranged(F.col(key).cast("string"), F.col(text)))


def text_of(frames: Column) -> Column:
    """The text that compressed frames hold."""

    @F.pandas_udf("string")
    def joined(column: pd.Series) -> pd.Series:
        return column.map(lambda fs: "".join(map(_unpack, fs)))

    return joined(frames)


def digests(fim: str = "fim") -> Column:
    """SHA-256 of the training text (``output``) and of the original rebuilt from it (``restored``)."""

    @F.pandas_udf("output string, restored string")
    def digested(forms: pd.Series, frames: pd.Series) -> pd.DataFrame:
        rows = []
        for form, parts in zip(forms, frames):
            output, original = sha256(), sha256()
            for part in parts:
                output.update(zstandard.ZstdDecompressor().decompress(part))
            for part in restored(parts, form):
                original.update(part.encode("utf-8"))
            rows.append((output.hexdigest(), original.hexdigest()))
        return pd.DataFrame(rows, columns=["output", "restored"])

    return digested(F.col(f"{fim}.form"), F.col(f"{fim}.frames"))
