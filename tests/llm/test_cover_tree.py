"""Similar vectors against a comparison of all pairs."""

import numpy as np
import pytest

from timeledger.llm import cover_tree

ROWS = "vec_id long, embedding array<float>, root int, component string"


def plain(ids, vectors, cosine):
    """Links and components when every pair is compared."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= cosine
    np.fill_diagonal(near, False)
    label = np.array(ids)
    while True:
        lower = np.minimum(label, np.where(near, label, label.max()).min(axis=1))
        if (lower == label).all():
            return near.sum(axis=1), label
        label = lower


def clustered(rng, n, width):
    """Lone vectors, tight and wide groups, chains and exact copies."""
    lone = rng.normal(size=(n, width))
    tight = rng.normal(size=width) + rng.normal(0, 0.02, (n, width))
    wide = rng.normal(size=width) + rng.normal(0, 0.25, (n, width))
    turns = np.linspace(0, 2, n)[:, None]
    chain = np.cos(turns) * np.eye(width)[0] + np.sin(turns) * np.eye(width)[1]
    return np.concatenate([lone, tight, wide, chain * 7, np.repeat(lone[:2], n // 2, axis=0)]).astype(np.float32)


@pytest.mark.parametrize("width", [3, 16])
def test_trees_find_exactly_the_near_pairs(width):
    rng = np.random.default_rng(width)
    points = clustered(rng, 150, width).astype(np.float64)
    for a, b in ((points, None), (points[::2], points[1::2])):
        tree, order = cover_tree.build(a)
        assert sorted(order) == list(range(len(a)))
        if b is None:
            counts, groups = cover_tree.links(tree, tree, 0.95)
            expected, label = plain(range(len(a)), a[order], 0.95)
            assert groups.tolist() == label.tolist()
        else:
            other, order_b = cover_tree.build(b)
            counts, _ = cover_tree.links(tree, other, 0.95)
            near = cover_tree.unit(a[order]) @ cover_tree.unit(b[order_b]).T >= 0.95
            expected = np.concatenate([near.sum(axis=1), near.sum(axis=0)])
        assert counts.tolist() == expected.tolist()


def test_balls_cover_their_points_and_copies_need_no_comparison():
    tree, _ = cover_tree.build(clustered(np.random.default_rng(1), 100, 8).astype(np.float64))
    for (start, end, *_), radius in zip(tree.nodes, tree.radius):
        assert np.linalg.norm(tree.points[start:end] - tree.points[start], axis=1).max() <= radius + 1e-7
    copies, _ = cover_tree.build(np.ones((5000, 4)))
    assert cover_tree.links(copies, copies, 0.95)[0].tolist() == [4999] * 5000


def test_table_equals_comparing_all_pairs(spark):
    vectors = clustered(np.random.default_rng(2), 90, 6)
    ids = [int(i) for i in np.random.default_rng(3).permutation(len(vectors)) + 10]
    odd = [(1, None), (2, [0.0] * 6), (3, [1.0] * 5 + [None]), (4, [1.0] * 5 + [float("inf")]), (5, []), (900, [1.0]), (None, None)]
    rows = [(i, v, 1, "x") for i, v in zip(ids, vectors.tolist())] + [(i, v, 1, "x") for i, v in odd]
    found = cover_tree.similar_vectors(spark.createDataFrame(rows, ROWS).repartition(3), region_vectors=100, pivots=20).collect()
    links, label = plain(ids, vectors.astype(np.float64), 0.95)
    expected = [(i, n, c, i == c) for i, n, c in zip(ids, links.tolist(), label.tolist())] + [(i, 0, i, True) for i, _ in odd]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_repeated_rows_and_empty_tables(spark):
    rows = spark.createDataFrame([(7, [1.0, 0.0], None, None), (7, [1.0, 0.0], None, None), (8, [2.0, 0.1], None, None), (None, [1.0, 0.0], None, None)], ROWS)
    assert sorted(map(tuple, cover_tree.similar_vectors(rows).collect()), key=str) == [(7, 3, 7, True), (7, 3, 7, True), (8, 3, 7, False), (None, 3, 7, False)]
    assert cover_tree.similar_vectors(rows.limit(0)).collect() == []
