"""The prefix tree of conversations, against a dictionary of all openings. All turns are made up."""

import hashlib
import random

from repolens.llm import prefix_trie

SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>, depth string"


def _expected(conversations):
    """Per opening: what ``prefix_tree`` returns, counted plainly."""
    members, children = {}, {}
    for key, turns in conversations:
        turns = tuple((role or "", text or "") for role, text in turns or [])
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append((key, len(turns) == depth))
    for opening in members:
        if opening:
            children.setdefault(opening[:-1], []).append(opening)
    first = {o: min((k for k, _ in m if k is not None), default=None) for o, m in members.items()}
    leaves, saved, rows = {}, {}, []
    for opening in sorted(members, key=len, reverse=True):
        below = children.get(opening, [])
        leaves[opening] = sum(leaves[b] for b in below) or 1
        saved[opening] = (len(members[opening]) - 1) * (len(opening[-1][1]) if opening else 0) + sum(saved[b] for b in below)
        # A null key comes first and is empty text.
        ends = sorted((k for k, last in members[opening] if last), key=lambda k: -1 if k is None else k)
        digest = hashlib.sha256(",".join("" if k is None else str(k) for k in ends).encode()).hexdigest()
        above = first[opening[:-1]] if opening else None
        rows.append((first[opening], len(opening), above, len(members[opening]), len(below), leaves[opening], saved[opening], digest))
    return sorted(rows, key=str)


def _found(spark, conversations):
    rows = [(k, None if t is None else [dict(role=r, text=x) for r, x in t], "x") for k, t in conversations]
    tree = prefix_trie.prefix_tree(spark.createDataFrame(rows, SCHEMA).repartition(3)).drop("opening", "parent")
    columns = ["first", "depth", "parent_first", "conversations", "children", "leaves", "saved", "ends_sha256"]
    return sorted((tuple(r) for r in tree.select(*columns).collect()), key=str)


def test_every_opening_is_counted(spark):
    draw = random.Random(2)
    turn = lambda: (draw.choice(["user", "assistant"]), draw.choice(["a", "b\n", "ü😀"]))
    conversations = [(i, [turn() for _ in range(draw.choice([0, 1, 2, 5, 17]))]) for i in range(120)]
    conversations += [(500 + i, conversations[7][1] + conversations[i][1]) for i in range(60)]
    assert _found(spark, conversations) == _expected(conversations)


def test_nulls_repeated_rows_long_texts_and_an_empty_table(spark):
    long = [("user", "word " * 100_000), (None, None), ("user", "")]
    conversations = [(1, long), (1, long), (2, long[:1]), (None, long[:1]), (None, None), (3, None), (4, [])]
    assert _found(spark, conversations) == _expected(conversations)
    assert _found(spark, []) == []


def test_role_and_text_do_not_run_together():
    one, two = (prefix_trie.turn_digests([t]) for t in (dict(role="ab", text="c"), dict(role="a", text="bc")))
    assert one[0] == two[0] and one[1] != two[1]


def test_small_batches_give_the_same_tree(monkeypatch):
    import pandas as pd

    turns = [[dict(role="u", text=c) for c in f"{i:05b}"] for i in range(32)]
    batch = pd.DataFrame({"key": range(32), "turns": turns})
    totals = []
    for size in (4, 1000):
        monkeypatch.setattr(prefix_trie, "BATCH", size)
        rows = pd.concat(prefix_trie._partial_openings(iter([batch]))).dropna(subset="n")
        totals.append(rows.groupby("opening").agg({"n": "sum", "low": "min", "depth": "first"}).astype(int).sort_index().to_dict())
    assert totals[0] == totals[1] and len(totals[0]["n"]) == 63
