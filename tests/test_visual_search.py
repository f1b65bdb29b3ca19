"""Visual search against a comparison of all vectors. The vectors are made up for the tests."""

import numpy as np

from cardvault.operators import cosine
from cardvault.operators.cosine import similar_vectors

SCHEMA = "vec_id long, embedding array<double>"


def true_neighbours(vectors, k):
    """By id: the k most similar others, best first, and all similarities."""
    ids = np.array(sorted(vectors))
    points = np.array([vectors[i] for i in ids], float)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    similarity = np.round(points @ points.T, 8)
    best = {}
    for row, own in enumerate(ids):
        order = [i for i in np.lexsort((ids, -similarity[row])) if ids[i] != own][:k]
        best[int(own)] = [int(ids[i]) for i in order]
    return best, {(int(a), int(b)): similarity[i, j] for i, a in enumerate(ids) for j, b in enumerate(ids)}


def neighbours(spark, rows, k):
    found = {}
    for row in similar_vectors(spark.createDataFrame(rows, SCHEMA), k).collect():
        found.setdefault(row.id, {})[row.neighbor_id] = row.similarity
    return found


def test_small_tables_are_searched_exactly(spark):
    rng = np.random.default_rng(1)
    vectors = {i: rng.normal(size=6).tolist() for i in range(60)}
    for i in range(100, 130):  # copies of one vector, some of them longer
        vectors[i] = [x * (1 + i % 3) for x in vectors[7]]
    unusable = [(900, None), (901, []), (902, [0.0] * 6), (903, [1.0, None] * 3), (904, [float("nan")] * 6), (905, [float("inf")] * 6), (None, [1.0] * 6)]
    other_length = [(800, [1.0, 2.0]), (801, [-1.0, -2.0]), (802, [1e200, 2e200]), (810, [5.0])]
    found = neighbours(spark, [*vectors.items(), *unusable, *other_length], 10)
    best, similarity = true_neighbours(vectors, 10)
    assert {i: set(found[i]) for i in vectors} == {i: set(near) for i, near in best.items()}
    assert all(abs(value - similarity[i, j]) < 1e-6 for i in vectors for j, value in found[i].items())
    assert {i: found[i] for i in found if i not in vectors} == {800: {801: -1.0, 802: 1.0}, 801: {800: -1.0, 802: -1.0}, 802: {800: 1.0, 801: -1.0}}
    assert neighbours(spark, unusable, 10) == {}


def test_cells_hold_nearly_all_neighbours(spark, monkeypatch):
    rng = np.random.default_rng(2)
    groups = rng.normal(size=(40, 16))
    vectors = {i: (groups[i % 40] + rng.normal(scale=0.3, size=16)).tolist() for i in range(2400)}
    visited = []
    measure = cosine._visits
    monkeypatch.setattr(cosine, "_visits", lambda *args: visited.append(measure(*args)) or visited[-1])
    monkeypatch.setattr(cosine, "BLOCK_NUMBERS", 512)  # several blocks in each cell
    found = neighbours(spark, list(vectors.items()), 10)
    best, similarity = true_neighbours(vectors, 10)
    assert all(len(found[i]) == 10 and i not in found[i] for i in vectors)
    assert sum(len(set(found[i]) & set(best[i])) for i in vectors) >= 0.95 * 10 * len(vectors)
    assert all(abs(value - similarity[i, j]) < 1e-6 for i in vectors for j, value in found[i].items())
    assert 0 < visited[0][16] < 16  # of 48 cells


def test_copies_of_vectors_grow_with_the_table(spark, monkeypatch):
    """Vectors without any grouping, whose neighbours lie in most cells."""
    compare, met = cosine._compare, spark.sparkContext.accumulator(0)

    def counted(*args):
        inner = compare(*args)

        def count(searches, others):
            met.add(len(searches) + len(others))
            return inner(searches, others)
        return count

    monkeypatch.setattr(cosine, "_compare", counted)
    points, sums = np.random.default_rng(3).normal(size=(4400, 12)), [0]
    for size in (1100, 4400):
        found = neighbours(spark, [(i, points[i].tolist()) for i in range(size)], 10)
        assert len(found) == size and all(len(near) == 10 for near in found.values())
        sums.append(met.value)
    assert 0 < sums[2] - sums[1] <= 4 * sums[1]
