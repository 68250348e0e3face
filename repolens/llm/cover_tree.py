"""All pairs of similar vectors by dual traversal of cover trees.

On unit vectors a cosine is a distance, so the triangle inequality holds. A cover tree nests balls
of halving radii: the members of a node lie within its radius, and its children are balls of half
that radius. Two trees are compared from their roots down. A pair of nodes too far apart is dropped
with all below it, one close enough links all of its members at once, and only others are opened.

Vectors are compared within their group, such as a label. A group is dealt into blocks of bounded
size around pivots; each block gets a tree, and pairs of blocks are compared in tasks of their own,
unless their pivots and radii show that they hold no similar vectors. So a group that holds a third of
all rows is spread over the cluster. Groups of near copies are counted by node, not pair by pair.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.llm.components import connected_components
from repolens.llm.words import with_row_key
from repolens.sources.tables import checkpoint_root

#: Numbers in the vectors of a block (16 MB); a block has at most ``BLOCK_ROWS`` vectors on average.
BLOCK_VALUES, BLOCK_ROWS = 1 << 21, 4096
#: Pivots over all groups, and the numbers in them. They bound what every task gets, not what is found.
PIVOTS, PIVOT_VALUES = 2048, 1 << 20
#: Distances held at once.
CHUNK = 1 << 20
#: More than the rounding error of a distance, far less than any distance that matters.
SLACK = 1e-7


def unit_vectors(vectors) -> np.ndarray:
    """Vectors of one length, scaled to length one in double precision."""
    rows = np.stack([np.asarray(v, np.float64) for v in vectors])
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def distances(cosines: np.ndarray) -> np.ndarray:
    """Distances between unit vectors of the given cosines."""
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


class CoverTree:
    """Nested balls over unit vectors.

    ``order`` sorts the vectors so that each node holds a run of them, from ``start`` to ``end``, its
    centre first. ``cover`` is the distance of the farthest member, and the children of node i are
    nodes ``child[i]`` to ``child[i] + children[i] - 1``. The last nodes hold one vector, or copies of it.
    """

    def __init__(self, points: np.ndarray):
        order, nodes = np.arange(len(points)), [[0, len(points), 0.0, 0, 0]]
        queue = [(0, 2.0)]
        for index, radius in queue:
            start, end = nodes[index][:2]
            members = order[start:end]
            far = distances(points[members] @ points[members[0]])
            far[0] = 0
            nodes[index][2] = cover = float(far.max())
            if cover <= SLACK:
                if (points[members] == points[members[0]]).all():
                    nodes[index][2] = 0.0
                    continue
                # Distances this small are mostly rounding, so every member is a child of its own.
                centre, own = np.arange(end - start), np.ones(end - start, bool)
            else:
                while radius / 2 >= cover:
                    radius /= 2
                radius /= 2
                centre, own = _nearest_centres(points, members, radius)
            sorting = np.lexsort((~own, centre))
            order[start:end] = members[sorting]
            cuts = np.flatnonzero(np.diff(centre[sorting], prepend=-1, append=len(points)))
            nodes[index][3:] = len(nodes), len(cuts) - 1
            for low, high in zip(cuts, cuts[1:]):
                queue.append((len(nodes), radius))
                nodes.append([start + int(low), start + int(high), 0.0, 0, 0])
        table = np.array(nodes, np.float64)
        self.order, self.points, self.cover = order, points[order], table[:, 2]
        self.start, self.end, self.child, self.children = (table[:, c].astype(np.int64) for c in (0, 1, 3, 4))


def _nearest_centres(points: np.ndarray, members: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """For each member the number of a centre within ``radius``, and whether it is that centre itself.

    Centres are members farther apart than ``radius``; the first member is one.
    """
    limit = 1 - radius * radius / 2
    centre, own = np.full(len(members), -1), np.zeros(len(members), bool)
    count, waiting = 0, np.arange(len(members))
    while len(waiting):
        # Of some members still without a centre, the next centres are chosen one by one.
        first = points[members[waiting[:256]]]
        close = first @ first.T >= limit
        np.fill_diagonal(close, True)
        chosen, covered = [], np.zeros(len(first), bool)
        for i in range(len(first)):
            if not covered[i]:
                chosen.append(i)
                covered |= close[i]
        cosines = points[members[waiting]] @ first[chosen].T
        cosines[chosen, np.arange(len(chosen))] = 2  # A centre is its own, whatever the rounding.
        best = cosines.argmax(axis=1)
        found = cosines[np.arange(len(waiting)), best] >= limit
        centre[waiting[found]] = best[found] + count
        own[waiting[chosen]] = True
        count, waiting = count + len(chosen), waiting[~found]
    return centre, own


class _Groups:
    """Connected groups of numbers, by the smallest number of each."""

    def __init__(self, size: int):
        self.low = np.arange(size)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            a, b = self.low[a], self.low[b]
            differ = a != b
            if not differ.any():
                return
            a, b = a[differ], b[differ]
            np.minimum.at(self.low, np.maximum(a, b), np.minimum(a, b))
            while (self.low[self.low] != self.low).any():
                self.low = self.low[self.low]


def linked_members(one: CoverTree, two: CoverTree, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links between two trees: their numbers for each vector of ``one`` and of ``two``, and the groups they form.

    Groups are numbered over the vectors of ``one``, then ``two``. If both are the same tree, every
    vector is linked with itself as well.
    """
    reach = float(np.sqrt(2 - 2 * cosine))
    counts = [np.zeros(len(t.points) + 1, np.int64) for t in (one, two)]
    groups, whole = _Groups(len(one.points) + len(two.points)), [np.zeros(len(t.start), bool) for t in (one, two)]

    def settle(a: np.ndarray, b: np.ndarray, cosines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count the pairs of nodes that are linked as a whole and return those that must be opened."""
        far, covers = distances(cosines), one.cover[a] + two.cover[b]
        single = covers == 0
        linked = np.where(single, cosines >= cosine, far + covers <= reach - SLACK)
        unsure = ~single & ~linked & (far - covers <= reach + SLACK)
        x, y = a[linked], b[linked]
        for tree, count, mine, other, theirs in ((one, counts[0], x, two, y), (two, counts[1], y, one, x)):
            sizes = other.end[theirs] - other.start[theirs]
            np.add.at(count, tree.start[mine], sizes)
            np.add.at(count, tree.end[mine], -sizes)
        whole[0][x], whole[1][y] = True, True
        groups.join(one.start[x], two.start[y] + len(one.points))
        return a[unsure], b[unsure]

    def opened(tree: CoverTree, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First child and number of children; nodes without any stand for themselves."""
        leaf = tree.children[nodes] == 0
        return np.where(leaf, nodes, tree.child[nodes]), np.where(leaf, 1, tree.children[nodes])

    waiting = [settle(np.zeros(1, np.int64), np.zeros(1, np.int64), one.points[:1] @ two.points[0])]
    while waiting:
        a, b = waiting.pop()
        if not len(a):
            continue
        (first_a, n_a), (first_b, n_b) = opened(one, a), opened(two, b)
        pairs = n_a * n_b
        for i in np.flatnonzero(pairs > 4096):
            # Many children on both sides: one matrix product for all of them, in strips.
            right = np.arange(first_b[i], first_b[i] + n_b[i])
            strip = max(1, CHUNK // len(right))
            for low in range(first_a[i], first_a[i] + n_a[i], strip):
                left = np.arange(low, min(low + strip, first_a[i] + n_a[i]))
                cosines = one.points[one.start[left]] @ two.points[two.start[right]].T
                # Most are too far apart for any cover; only the others are looked at in pairs.
                most = reach + SLACK + one.cover[left].max() + two.cover[right].max()
                x, y = np.nonzero(cosines >= 1 - most * most / 2 if most < 2 else np.ones_like(cosines, bool))
                waiting.append(settle(left[x], right[y], cosines[x, y]))
        few = pairs <= 4096
        first_a, n_b, first_b, pairs = first_a[few], n_b[few], first_b[few], pairs[few]
        step = max(1, CHUNK // one.points.shape[1])
        bounds = np.searchsorted(np.cumsum(pairs), np.arange(step, pairs.sum() + step, step), side="left") + 1
        for low, high in zip([0, *bounds], bounds):
            part = slice(low, min(high, len(pairs)))
            if part.start >= part.stop:
                continue
            size = pairs[part]
            nth = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            width = np.repeat(n_b[part], size)
            left, right = np.repeat(first_a[part], size) + nth // width, np.repeat(first_b[part], size) + nth % width
            cosines = np.einsum("ij,ij->i", one.points[one.start[left]], two.points[two.start[right]])
            waiting.append(settle(left, right, cosines))
    # The members of a node that was linked as a whole are connected through the other side.
    for tree, marks, offset in ((one, whole[0], 0), (two, whole[1], len(one.points))):
        nodes = np.flatnonzero(marks & (tree.end - tree.start > 1))
        joined = np.zeros(len(tree.points), bool)
        for node in nodes[np.argsort(tree.start[nodes] - tree.end[nodes], kind="stable")]:
            if not joined[tree.start[node]]:  # Else a larger node has joined them already.
                joined[tree.start[node] : tree.end[node]] = True
                members = np.arange(tree.start[node], tree.end[node]) + offset
                groups.join(members, np.full(len(members), members[0]))
    if one is two:
        groups.join(np.arange(len(one.points)), np.arange(len(one.points)) + len(one.points))
    return np.cumsum(counts[0])[:-1], np.cumsum(counts[1])[:-1], groups.low


_PLACE = ["group", "size", "cell", "part"]


def _usable(vector: str):
    """Whether a vector has a direction: not null, not zero, and all of its components are finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col(vector).isNotNull() & ~bad & F.exists(vector, lambda x: x != 0)


def _pivots(rows: DataFrame, block_rows: int) -> dict[tuple, tuple[int, np.ndarray]]:
    """Some vectors of every group that is larger than a block, with the number of the first.

    They are drawn by a hash, one for each block of rows but at most ``PIVOTS`` in all; a group may get none.
    """
    large = rows.groupBy("group", "size").count().where(F.col("count") > block_rows)
    longest, total = large.agg(F.max("size"), F.sum("count")).first()
    if longest is None:
        return {}
    drawn = (
        rows.join(large, ["group", "size"], "left_semi")
        .orderBy(F.xxhash64("number"))
        .limit(max(1, min(PIVOTS, PIVOT_VALUES // longest, total // block_rows)))
        .select("group", "size", "vector")
        .collect()
    )
    of_group: dict[tuple, list] = {}
    for row in drawn:
        of_group.setdefault((row["group"], row["size"]), []).append(row["vector"])
    pivots, first = {}, 0
    for place, vectors in of_group.items():
        pivots[place] = first, unit_vectors(vectors)
        first += len(vectors)
    return pivots


def _near_cells(pivots: dict, radius: dict[int, float], reach: float) -> Iterator[tuple[int, int]]:
    """Pairs of cells, the lower number first, that may hold vectors within ``reach`` of each other."""
    yield -1, -1  # A group without pivots is one cell.
    for first, points in pivots.values():
        far = distances(points @ points.T)
        wide = np.array([radius.get(first + i, -4.0) for i in range(len(points))])
        near = far <= wide[:, None] + wide[None, :] + reach + SLACK
        for a, b in zip(*np.nonzero(np.triu(near))):
            yield first + int(a), first + int(b)


def similar_vectors(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", within: str = "label", cosine: float = 0.93,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """``key``, ``n_links`` and ``component_id`` of every row of ``vectors``.

    Two rows are linked if they have equal, non-null values of ``within``, vectors of one length and a
    ``cosine`` (above 0) of at least the one given. ``n_links`` counts the other rows that a row is linked
    with, and ``component_id`` is the smallest key that it reaches over links, its own included. Vectors
    that are null, empty or zero, or that hold nulls or numbers that aren't finite, have no links.

    Repeated rows each get a row and are linked with one another. Null keys name a component only if
    it has no other. An empty table gives no rows; other columns are ignored. ``block_rows`` bounds the
    work of a task and changes no result.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    reach = float(np.sqrt(2 - 2 * cosine))
    rows = with_row_key(
        vectors.select(F.col(key).alias("key"), F.col(vector).alias("vector"), F.col(within).cast("string").alias("group")), "number"
    ).select("number", "row.*").checkpoint()
    usable = rows.where(F.col("group").isNotNull() & _usable("vector")).select("number", "group", F.size("vector").alias("size"), "vector")
    pivots = _pivots(usable, block_rows)

    @F.pandas_udf("cell int, far double")
    def nearest(groups: pd.Series, sizes: pd.Series, column: pd.Series) -> pd.DataFrame:
        cell, far = np.full(len(groups), -1, np.int32), np.zeros(len(groups))
        for place, positions in groups.groupby([groups, sizes]).indices.items():
            if place in pivots:
                first, points = pivots[place]
                cosines = unit_vectors(column.iloc[positions]) @ points.T
                cell[positions] = first + cosines.argmax(axis=1)
                far[positions] = distances(cosines.max(axis=1))
        return pd.DataFrame({"cell": cell, "far": far})

    placed = usable.withColumn("pivot", nearest("group", "size", "vector")).select(*usable.columns, "pivot.*")
    # Long vectors get smaller blocks, so that a block's memory is bounded as well.
    room = F.least(F.lit(block_rows), F.greatest(F.lit(1), F.lit(BLOCK_VALUES) / F.col("size")))
    cells = placed.groupBy("group", "size", "cell").agg(
        F.count("*").alias("n"), F.max("far").alias("far")
    ).withColumn("parts", F.ceil(F.col("n") / room).cast("int")).checkpoint()
    radius = {row["cell"]: row["far"] for row in cells.where("cell >= 0").select("cell", "far").collect()}

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocked = placed.join(cells.drop("n", "far"), ["group", "size", "cell"]).select(
        *_PLACE[:3], F.pmod(F.xxhash64("number"), "parts").cast("int").alias("part"), "number", "vector"
    )
    trees = blocked.repartition(tasks, *_PLACE).groupBy(*_PLACE).applyInPandas(
        _grow, "group string, size int, cell int, part int, numbers binary, tree binary"
    ).checkpoint()

    near = spark.createDataFrame(pd.DataFrame(_near_cells(pivots, radius, reach), columns=["cell", "other"]).astype("int32"))
    blocks = cells.select(*_PLACE[:3], F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    others = blocks.select("group", "size", F.col("cell").alias("other"), F.col("part").alias("other_part"))
    pairs = blocks.join(near, "cell").join(others, ["group", "size", "other"]).where("cell < other OR part <= other_part")
    pair = [*_PLACE, "other", "other_part"]
    ends = F.array_distinct(F.array(F.struct("cell", "part"), F.struct(F.col("other").alias("cell"), F.col("other_part").alias("part"))))
    sides = pairs.select(F.struct(*pair).alias("pair"), "group", "size", F.inline(ends))

    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        return _compare(pdf, cosine)

    found = (
        sides.join(trees, _PLACE).select("pair", "numbers", "tree")
        .repartition(tasks, "pair").groupBy("pair").applyInPandas(compare, "number long, links long, root long")
        .checkpoint()
    )
    links = found.groupBy("number").agg(F.sum("links").alias("n_links"))
    groups = connected_components(found, "number", "root").withColumnsRenamed({"node": "number"})
    rooted = rows.select("number", "key").join(links, "number", "left").join(groups, "number", "left").select(
        "key", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("root", "number").alias("root")
    )
    named = rooted.groupBy("root").agg(F.min("key").alias("component_id"))
    return rooted.join(named, "root").select(F.col("key").alias(key), "n_links", "component_id")


def _grow(pdf: pd.DataFrame) -> pd.DataFrame:
    """The tree of a block, and the row numbers of its vectors in the tree's order."""
    tree = CoverTree(unit_vectors(pdf["vector"]))
    numbers = pdf["number"].to_numpy(np.int64)[tree.order]
    tree.points = np.stack(pdf["vector"])[tree.order]  # As they came: half the size of double precision.
    return pdf[_PLACE].iloc[:1].assign(numbers=[numbers.tobytes()], tree=[pickle.dumps(tree)])


def _compare(pdf: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """Links between two blocks, or within one: their number for each row that has some, and its group's smallest row."""
    trees = [pickle.loads(t) for t in pdf["tree"]]
    for tree in trees:
        tree.points = unit_vectors(tree.points)
    numbers = np.concatenate([np.frombuffer(n, np.int64) for n in pdf["numbers"]])
    left, right, group = linked_members(trees[0], trees[-1], cosine)
    links = np.concatenate([left, right]) if len(trees) == 2 else left - 1
    found = pd.DataFrame({"number": numbers, "links": links, "group": group[: len(numbers)]})
    found["root"] = found.groupby("group")["number"].transform("min")
    return found.loc[found["links"] > 0, ["number", "links", "root"]]
