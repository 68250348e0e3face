"""The prefix tree of conversations: which openings are shared, how often, and what sharing them saves.

Conversations are inserted batch by batch into z-fast tries. Such a trie keeps only nodes where
conversations part or end. A node is found by its handle: of the depths between its parent and
itself, the one divisible by the largest power of two. A search halves the range of depths at each
look-up, so a conversation of n turns finds its place in about log2(n) steps.

Every batch then expands its edges to one row per opening, with what it counted. Spark adds up the
rows of equal openings, so an opening that very many conversations share costs one row per batch.
Sums over subtrees double the distance they reach with each round.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b, sha256

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.sources.tables import checkpoint_root

#: The opening without turns.
ROOT = bytes(16)
#: Openings that a batch holds before it is expanded; bounds the memory of a task.
BATCH = 200_000

_PARTIAL = "opening binary, parent binary, depth long, chars long, n long, low long, member long"


def turn_digests(turns: Iterable) -> list[bytes]:
    """A digest of each opening of a conversation, from no turns to all; equal openings have equal ones."""
    digests = [ROOT]
    for turn in turns:
        role, text = (str(turn[f] or "").encode("utf-8", "replace") for f in ("role", "text"))
        digests.append(blake2b(digests[-1] + len(role).to_bytes(8, "little") + role + text, digest_size=16).digest())
    return digests


def two_fattest(low: int, high: int) -> int:
    """The number above ``low`` and up to ``high`` that the largest power of two divides."""
    return high & -1 << ((low ^ high).bit_length() - 1)


class _Node:
    __slots__ = ("top", "depth", "path", "chars", "parent", "n", "low")

    def __init__(self, top, depth, path, chars, parent):
        self.top, self.depth, self.path, self.chars, self.parent = top, depth, path, chars, parent
        self.n, self.low = 0, None

    def add(self, n, low):
        self.n += n
        if self.low is None or low is not None and low < self.low:
            self.low = low


class ZFastTrie:
    """A compacted trie of conversations, given as the digests of their openings.

    A node stands for the openings deeper than its parent's (``top``) up to its own (``depth``).
    """

    def __init__(self):
        self.root = _Node(-1, 0, [ROOT], [0], None)
        self.nodes, self.handles, self.edges = [self.root], {}, {}
        self.size = 1

    def deepest(self, path: list[bytes]) -> _Node:
        """The deepest node whose opening starts the conversation, by fat binary search."""
        found, low, high = self.root, 0, len(path) - 1
        while low < high:
            fat = two_fattest(low, high)
            node = self.handles.get(path[fat])
            if node is not None and node.depth < len(path) and node.path[node.depth] == path[node.depth]:
                found, low = node, node.depth
            else:
                high = fat - 1
        return found

    def _put(self, node: _Node) -> None:
        self.handles[node.path[two_fattest(node.top, node.depth)]] = node
        self.edges[node.path[node.top + 1]] = node

    def insert(self, path: list[bytes], chars: list[int], key: int | None) -> None:
        """Add a conversation with the lengths of its turns, the first of them zero for the root."""
        end, above = len(path) - 1, self.deepest(path)
        if above.depth < end:
            exit_node = self.edges.get(path[above.depth + 1])
            if exit_node is not None:
                # The conversation leaves inside this edge: a node is put where they part.
                low, high = exit_node.top + 1, min(exit_node.depth, end)
                while low < high:
                    middle = (low + high + 1) // 2
                    low, high = (middle, high) if exit_node.path[middle] == path[middle] else (low, middle - 1)
                parting = _Node(exit_node.top, low, exit_node.path, exit_node.chars, above)
                del self.handles[exit_node.path[two_fattest(exit_node.top, exit_node.depth)]]
                exit_node.top, exit_node.parent = low, parting
                self._put(parting)
                self._put(exit_node)
                self.nodes.append(parting)
                above = parting
            if above.depth < end:
                leaf = _Node(above.depth, end, path, chars, above)
                self._put(leaf)
                self.nodes.append(leaf)
                self.size += end - above.depth
                above = leaf
        above.add(1, key)

    def expanded(self) -> Iterator[tuple]:
        """``opening, parent, depth, chars, n, low`` of every opening: its last turn's length, its
        conversations and the smallest of their keys."""
        for node in sorted(self.nodes, key=lambda node: -node.depth):
            if node.parent is not None:
                node.parent.add(node.n, node.low)
            for depth in range(node.top + 1, node.depth + 1):
                yield node.path[depth], node.path[depth - 1] if depth else None, depth, node.chars[depth], node.n, node.low


def _partial_openings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows of openings with what each batch counted, and a row with ``member`` for each conversation."""
    columns = [c.split()[0] for c in _PARTIAL.split(", ")]

    def rows(values: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(values, columns=columns).astype({c: "Int64" for c in columns[2:]})

    trie = ZFastTrie()
    for batch in batches:
        members = []
        for key, turns in zip(batch["key"].array, batch["turns"]):
            turns = [] if turns is None else turns
            path, key = turn_digests(turns), None if pd.isna(key) else int(key)
            trie.insert(path, [0, *(len(turn["text"] or "") for turn in turns)], key)
            members.append((path[-1], None, None, None, None, None, key))
            if trie.size >= BATCH:
                yield rows([(*row, None) for row in trie.expanded()])
                trie = ZFastTrie()
        yield rows(members)
    if trie.root.n or len(trie.nodes) > 1:
        yield rows([(*row, None) for row in trie.expanded()])


def _member_digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of the comma-joined members of each opening, from rows sorted by opening and member."""
    current, digest = None, None
    for batch in batches:
        done = []
        for opening, member in zip(batch["opening"], batch["member"].array):
            member = "" if pd.isna(member) else str(int(member))
            if opening == current:
                digest.update(f",{member}".encode())
                continue
            if current is not None:
                done.append((current, digest.hexdigest()))
            current, digest = opening, sha256(member.encode())
        yield pd.DataFrame(done, columns=["opening", "ends_sha256"])
    if current is not None:
        yield pd.DataFrame([(current, digest.hexdigest())], columns=["opening", "ends_sha256"])


def prefix_tree(conversations: DataFrame, key: str = "conv_id", turns: str = "turns") -> DataFrame:
    """One row for each distinct opening of the conversations, from the empty one (depth 0) on.

    ``conversations`` has a whole number ``key`` and an array ``turns`` of structs with ``role`` and
    ``text``; nulls count as empty. Result: ``opening`` (a digest) and that of its ``parent``;
    ``first``, the smallest key of the conversations that start so, and ``parent_first``; ``depth``;
    how many ``conversations`` start so; its ``children``; the ``leaves`` of its subtree; ``saved``, the
    characters that needn't be processed again in its subtree if each opening is processed once; and
    ``ends_sha256`` of the keys, in order, of the conversations that end there.

    Repeated rows count each. A null key comes after all others for ``first`` and is empty among the
    ends. An empty table gives no rows. Other columns are ignored.
    """
    checkpoint_root(conversations.sparkSession)
    rows = conversations.select(F.col(key).cast("long").alias("key"), F.col(turns).alias("turns"))
    partial = rows.mapInPandas(_partial_openings, _PARTIAL).checkpoint()
    openings = (
        partial.where("n IS NOT NULL")
        .groupBy("opening")
        .agg(
            F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.first("chars").alias("chars"),
            F.sum("n").alias("conversations"), F.min("low").alias("first"),
        )
        .checkpoint()
    )
    members = partial.where("n IS NULL").select("opening", "member")
    ends = members.repartition("opening").sortWithinPartitions("opening", "member").mapInPandas(
        _member_digests, "opening binary, ends_sha256 string"
    )
    above = openings.groupBy(F.col("parent").alias("opening")).agg(F.count("*").alias("children"))
    sums = subtree_sums(
        openings.join(above, "opening", "left").select(
            "opening", "parent",
            F.when(F.col("children").isNull(), 1).otherwise(0).cast("long").alias("leaves"),
            ((F.col("conversations") - 1) * F.col("chars")).alias("saved"),
        ),
        ["leaves", "saved"],
        openings.agg(F.max("depth")).first()[0] or 0,
    )
    parents = openings.select(F.col("opening").alias("parent"), F.col("first").alias("parent_first"))
    return (
        openings.join(parents, "parent", "left")
        .join(above, "opening", "left")
        .join(sums, "opening")
        .join(ends, "opening", "left")
        .select(
            "opening", "parent", "first", "depth", "parent_first", "conversations",
            F.coalesce("children", F.lit(0)).alias("children"), "leaves", "saved",
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )


def subtree_sums(nodes: DataFrame, columns: list[str], depth: int) -> DataFrame:
    """``opening`` with the sums of ``columns`` over its subtree, for trees of at most ``depth`` levels below the root.

    In each round a node passes its sum to the ancestor that ``up`` names, and then looks twice as far
    up. So the rounds grow with the logarithm of the depth.
    """
    nodes = nodes.select("opening", F.col("parent").alias("up"), *columns)
    reach = 1
    while reach <= depth:
        passed = nodes.where("up IS NOT NULL").groupBy(F.col("up").alias("opening")).agg(*[F.sum(c).alias(f"_{c}") for c in columns])
        further = nodes.select(F.col("opening").alias("up"), F.col("up").alias("_up"))
        nodes = (
            nodes.join(passed, "opening", "left")
            .join(further, "up", "left")
            .select("opening", F.col("_up").alias("up"), *[(F.col(c) + F.coalesce(f"_{c}", F.lit(0))).alias(c) for c in columns])
            .checkpoint()
        )
        reach *= 2
    return nodes.select("opening", *columns)
