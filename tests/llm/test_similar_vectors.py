"""Similar vectors, against all pairs in double precision."""

import numpy as np
import pytest

from repolens.llm import cover_tree

SCHEMA = "vec_id long, embedding array<float>, label int, n_links int, number string"


def _near_copies(rng, n, dim):
    """Groups of copies, of near copies at several distances, and vectors of their own."""
    centres = rng.normal(size=(max(1, n // 6), dim))
    noise = rng.normal(size=(n, dim)) * rng.choice([0, 1e-9, 0.05, 0.2, 0.4], size=(n, 1))
    return centres[rng.integers(0, len(centres), n)] + noise


def _lowest_reachable(links):
    low = np.arange(len(links))
    while True:
        new = np.minimum(low, np.where(links, low[None, :], len(links)).min(axis=1))
        if (new == low).all():
            return low
        low = new


@pytest.mark.parametrize("dim", [2, 3, 64])
def test_two_trees_find_the_links_of_all_pairs(dim):
    rng = np.random.default_rng(dim)
    for _ in range(40):
        one, two = (cover_tree.CoverTree(cover_tree.unit_vectors(_near_copies(rng, int(rng.integers(1, 70)), dim))) for _ in "ab")
        for cosine in (0.5, 0.93, 0.99):
            left, right, group = cover_tree.linked_members(one, two, cosine)
            links = one.points @ two.points.T >= cosine
            assert (left == links.sum(axis=1)).all() and (right == links.sum(axis=0)).all()
            n = len(one.points)
            both = np.eye(n + len(two.points), dtype=bool)
            both[:n, n:], both[n:, :n] = links, links.T
            assert (group == _lowest_reachable(both)).all()


@pytest.mark.parametrize("block_rows", [10, 4096])
def test_all_links_are_found_within_and_across_blocks(spark, block_rows):
    rng = np.random.default_rng(1)
    vectors = _near_copies(rng, 150, 8).astype(np.float32)
    labels = rng.choice([1, 1, 1, 2, 3], 150)
    rows = [(i, v.tolist(), int(g), 5, "x") for i, (v, g) in enumerate(zip(vectors, labels))]
    bad = [None, [], [0.0] * 8, [1.0, None] * 4, [float("nan")] * 8, [float("inf")] * 8]
    rows += [(200 + i, v, 1, 5, "x") for i, v in enumerate(bad)]
    rows += [(300, vectors[0].tolist(), None, 5, "x"), (301, vectors[0].tolist()[:4], int(labels[0]), 5, "x")]
    found = cover_tree.similar_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), block_rows=block_rows).collect()
    unit = cover_tree.unit_vectors(vectors)
    links = (unit @ unit.T >= 0.93) & (labels[:, None] == labels[None, :])
    expected = {i: (int(n) - 1, int(low)) for i, (n, low) in enumerate(zip(links.sum(axis=1), _lowest_reachable(links)))}
    expected |= {r[0]: (0, r[0]) for r in rows[150:]}
    assert len(found) == len(rows) and {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found} == expected


def test_repeated_rows_null_keys_and_an_empty_table(spark):
    rows = [(7, [1.0, 0.0], 1, 0, ""), (7, [1.0, 0.0], 1, 0, ""), (None, [2.0, 0.1], 1, 0, ""), (None, [0.0, 1.0], 1, 0, "")]
    found = [tuple(r) for r in cover_tree.similar_vectors(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert sorted(found, key=str) == sorted([(7, 2, 7), (7, 2, 7), (None, 2, 7), (None, 0, None)], key=str)
    assert cover_tree.similar_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
