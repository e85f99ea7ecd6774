"""Vector codes against a plain search and plain integer means."""

import numpy as np
import pytest

from timeledger.llm import vector_codes

ROWS = "vec_id long, embedding array<float>, label int, error string"


def plain_nearest(part, book):
    distances = [sum((int(x) - int(y)) ** 2 for x, y in zip(part, entry)) for entry in book]
    return distances.index(min(distances)), min(distances)


def plain_codebooks(vectors, parts, entries, rounds, scale):
    whole = [np.floor(np.asarray(v, np.float64) * scale).astype(np.int64).reshape(parts, -1) for _, v in sorted(vectors)]
    books = [[list(v[p]) for v in whole[:entries]] for p in range(parts)]
    for _ in range(rounds):
        for p, book in enumerate(books):
            groups = [[] for _ in book]
            for v in whole:
                groups[plain_nearest(v[p], book)[0]].append(v[p])
            books[p] = [[int(sum(c)) // len(g) for c in zip(*map(lambda x: x.tolist(), g))] if g else e for g, e in zip(groups, book)]
    return np.array(books)


def test_search_equals_trying_every_entry_with_ties_and_equal_sums():
    rng = np.random.default_rng(5)
    book = rng.integers(-3, 4, (12, 4))
    book[7], book[8] = book[2], book[3][::-1]
    parts = rng.integers(-4, 5, (500, 4))
    entry, distance = vector_codes.nearest_entries(parts, book)
    assert list(zip(entry.tolist(), distance.tolist())) == [plain_nearest(p, book) for p in parts]


def test_codebooks_and_codes_equal_plain_loops(spark):
    rng = np.random.default_rng(6)
    vectors = [(i, rng.normal(0, 0.3, 8).astype(np.float32).tolist()) for i in range(120)] + [(200, [0.5] * 8), (200, [0.5] * 8)]
    odd = [(300, None), (301, [0.1] * 7 + [None]), (302, [0.1] * 7 + [float("nan")]), (303, [0.1] * 7 + [float("-inf")]), (304, []), (-5, None)]
    rows = spark.createDataFrame([(i, v, i % 3 if i % 5 else None, "x") for i, v in vectors + odd], ROWS).repartition(3)
    books = vector_codes.fit_codebooks(rows, parts=4, entries=5, rounds=3)
    assert books.tolist() == plain_codebooks(vectors, 4, 5, 3, 4096).tolist()
    found = sorted((r.vec_id, tuple(r.entries), r.error) for r in vector_codes.encode(rows, books).collect())
    expected = []
    for i, v in vectors:
        parts = [plain_nearest(p, b) for p, b in zip(np.floor(np.float64(v) * 4096).astype(int).reshape(4, -1), books)]
        expected.append((i, tuple(p[0] for p in parts), sum(p[1] for p in parts)))
    assert found == sorted(expected)


def test_few_and_no_vectors(spark):
    rows = spark.createDataFrame([(2, [1.0, 2.0], None, None), (1, [1.0, -2.0], 1, None), (3, None, 1, None)], ROWS)
    books = vector_codes.fit_codebooks(rows, parts=2)
    assert books[:, :, 0].tolist() == [[4096, 4096], [-8192, 8192]]
    assert {r.vec_id: r.entries for r in vector_codes.encode(rows, books).collect()} == {1: [0, 0], 2: [0, 1]}
    empty = vector_codes.fit_codebooks(rows.limit(0))
    assert empty.shape[1] == 0 and vector_codes.encode(rows.limit(0), empty).collect() == []


def test_components_beyond_the_range_are_refused(spark):
    rows = spark.createDataFrame([(1, [1e9, 0.0], None, None)], ROWS)
    with pytest.raises(Exception, match="within"):
        vector_codes.fit_codebooks(rows, parts=2)
