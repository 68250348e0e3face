"""Fill-in-the-middle texts, against plain slicing, and their way back."""

import hashlib
import random
import re

import zstandard
from pyspark.sql import functions as F

from repolens.llm import fill_middle


def _plain(key, text):
    """The same choice of cuts and form, on the text as a list of lines."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text):
        return "plain", len(lines), None, None, text
    low, high = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (lines[:low], lines[low:high], lines[high:]))
    if h[3] % 100 < 50:
        return "spm", len(lines), len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", len(lines), len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_cuts_inside_and_between_frames(monkeypatch):
    draw = random.Random(1)
    for size in (1, 2, 7, 1 << 16):
        monkeypatch.setattr(fill_middle.FramedText.__init__, "__defaults__", (size,))
        for key in range(1500):
            # Made up: parts of marks, which must not be taken for marks.
            text = "".join(draw.choice(["a", "\n", "é", "😀", "<", "P>", "<S", "M>"]) for _ in range(draw.randint(0, 30)))
            form, units, prefix, middle, frames = fill_middle.arrange(text, key)
            joined = "".join(zstandard.ZstdDecompressor().decompress(f).decode() for f in frames)
            assert (form, units, prefix, middle, joined) == _plain(key, text)
            assert "".join(fill_middle.restored(frames, form)) == text


def test_whole_table(spark):
    texts = ["one\ntwo\nthree\n", "no line end", "", None, "a <P> mark\n", "\n\n", "long line " * 30_000 + "\nend", "ünï\n😀\n" * 50_000]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(None, texts[0], "x", 1), (0, texts[0], "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fim string, n long")
    done = fill_middle.with_fill_in_middle(docs).withColumns({"out": fill_middle.text_of(F.col("fim.frames")), "sha": fill_middle.digests()})
    found = done.collect()
    assert done.columns[:4] == docs.columns and len(found) == len(rows)
    sha = lambda text: hashlib.sha256((text or "").encode()).hexdigest()
    for row in found:
        form, units, prefix, middle, joined = _plain(row["doc_id"], row["text"])
        assert tuple(row["fim"])[:4] == (form, units, prefix, middle) and row["out"] == joined
        assert tuple(row["sha"]) == (sha(joined), sha(row["text"]))
    assert fill_middle.with_fill_in_middle(docs.limit(0)).collect() == []


def test_the_rate_leaves_some_texts_as_they_are():
    forms = [fill_middle.arrange("a\nb\n", key, rate=30, suffix_first=0)[0] for key in range(1000)]
    assert 230 < forms.count("psm") < 370 and forms.count("spm") == 0
