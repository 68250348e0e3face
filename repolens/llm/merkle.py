"""Document fingerprints: Merkle trees over sections, paragraphs and short runs of characters.

Equal roots mean equal texts. Where roots differ, equal branches can be skipped, and those that
differ say which sections and paragraphs were edited. All of it is built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters of a leaf. Short, so that a small edit leaves most leaves of a paragraph as they were.
LEAF = 16


def merkle_tree(text: Column) -> Column:
    """The tree of a text: ``root`` and ``sections`` of ``hash`` and ``paragraphs`` of ``hash`` and ``leaves``.

    Blank lines part sections and line ends part paragraphs; paragraphs are cut into leaves from
    their start. A node's hash covers those of the nodes below it, and the root also the length.
    A null text counts as empty: one section with one paragraph without leaves.
    """
    text = F.coalesce(text, F.lit(""))

    def paragraph(line: Column) -> Column:
        leaves = F.transform(F.regexp_extract_all(line, F.lit(f"(?s).{{1,{LEAF}}}"), F.lit(0)), lambda leaf: F.xxhash64(leaf))
        return F.struct(F.xxhash64(leaves).alias("hash"), leaves.alias("leaves"))

    def section(lines: Column) -> Column:
        paragraphs = F.transform(F.split(lines, "\n"), paragraph)
        return F.struct(F.xxhash64(F.transform(paragraphs, lambda p: p["hash"])).alias("hash"), paragraphs.alias("paragraphs"))

    sections = F.transform(F.split(text, "\n\n"), section)
    hashes = F.transform(sections, lambda s: s["hash"])
    root = F.sha2(F.concat_ws(":", F.length(text).cast("string"), F.transform(hashes, lambda h: F.hex(h))), 256)
    return F.struct(root.alias("root"), sections.alias("sections"))


def leaves(tree: Column) -> Column:
    """The distinct leaf hashes of a tree."""
    below = F.transform(tree["sections"], lambda s: F.flatten(F.transform(s["paragraphs"], lambda p: p["leaves"])))
    return F.array_distinct(F.flatten(below))


def likeness(a: Column, b: Column) -> Column:
    """Share of leaves that two trees have in common, 0 to 1; 1 for equal roots."""
    own, other = leaves(a), leaves(b)
    common = 2.0 * F.size(F.array_intersect(own, other)) / F.greatest(F.size(own) + F.size(other), F.lit(1))
    return F.when(a["root"] == b["root"], F.lit(1.0)).otherwise(common)


def edited_paragraphs(a: Column, b: Column) -> Column:
    """Places (``section``, ``paragraph``, from 0) of ``a`` whose hash isn't in the same section of ``b``.

    Sections whose hashes are equal aren't looked into. Sections that ``b`` lacks are edited
    throughout.
    """

    def places(section: Column, i: Column) -> Column:
        other = F.get(b["sections"], i)
        known = F.coalesce(F.transform(other["paragraphs"], lambda p: p["hash"]), F.array().cast("array<bigint>"))
        numbered = F.transform(section["paragraphs"], lambda p, j: F.struct(i.alias("section"), j.alias("paragraph"), p["hash"].alias("hash")))
        changed = F.filter(numbered, lambda p: ~F.array_contains(known, p["hash"]))
        same = F.coalesce(section["hash"] == other["hash"], F.lit(False))
        return F.when(same, F.filter(changed, lambda p: F.lit(False))).otherwise(changed)

    found = F.flatten(F.transform(a["sections"], places))
    return F.transform(found, lambda p: F.struct(p["section"].alias("section"), p["paragraph"].alias("paragraph")))


def fingerprint(tree: Column) -> Column:
    """The tree as text: the root, then the hash of each section."""
    return F.concat_ws(".", tree["root"], F.transform(tree["sections"], lambda s: F.lower(F.hex(s["hash"]))))
