"""Whitening and clustering of embeddings against plain numpy versions, with odd rows."""

import hashlib

import numpy as np
import pytest

from panelcast.llm import pivot_clusters, whitening

SCHEMA = "vec_id long, embedding array<double>, cluster string, n string, weight int"


def table(spark, vectors, ids=None):
    """Rows with columns whose names the operators also use."""
    ids = range(len(vectors)) if ids is None else ids
    rows = [(i, None if v is None else [None if c is None else float(c) for c in v], "a", "b", 3) for i, v in zip(ids, vectors, strict=True)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_vectors(size):
    ones = [1.0] * (size - 1)
    return [None, [], [*ones, None], [*ones, float("nan")], [*ones, float("inf")], ones, [*ones, 1e300]]


def expected_whitening(x, weights):
    n, sums = weights.sum(), (x * weights[:, None]).sum(axis=0)
    centred = x - sums / n
    values, directions = np.linalg.eigh((centred * weights[:, None]).T @ centred / n)
    return centred @ directions[:, ::-1] / np.sqrt(values[::-1]), values[::-1] / values.sum()


@pytest.mark.parametrize("copies_count", [True, False])
def test_whitening_equals_plain_version(spark, copies_count):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(60, 6)) @ rng.normal(size=(6, 6))
    vectors = np.concatenate([vectors, np.repeat(vectors[:1], 90, axis=0)])  # one vector holds most rows
    rows = table(spark, [*vectors, *odd_vectors(6)])
    got = whitening.whiten(rows, components=4, copies_count=copies_count).orderBy("vec_id").toPandas()
    assert len(got) == 150 and set(got["cluster"]) == {"a"} and set(got["weight"]) == {3}
    x = np.floor(vectors * 64).astype(int) + 1_000_000
    fitted = x if copies_count else x[:60]
    expected, explained = expected_whitening(fitted, np.ones(len(fitted)))
    found = np.stack(got["whitened"])
    sign = np.sign((found[:60] * expected[:60, :4]).sum(axis=0))
    assert np.allclose(found[: len(fitted)] * sign, expected[:, :4], atol=1e-8)
    assert np.allclose(found[60:], found[0])
    assert np.allclose(got["explained"][0], explained[:4])
    n = len(fitted)
    assert set(got["n"]) == {n} and got["identity_error"][0] < 1e-8
    assert got["deviation"].tolist() == ((n * x - fitted.sum(axis=0)) ** 2).sum(axis=1).tolist()


def test_whitening_leaves_out_directions_without_variance(spark):
    got = whitening.whiten(table(spark, [[0, 1, 5], [1, 1, 5], [1, 1, 5]])).collect()
    assert [len(row["whitened"]) for row in got] == [1, 1, 1]
    same = whitening.whiten(table(spark, [[0, 1, 5]] * 3)).collect()
    assert [(row["whitened"], row["deviation"], row["identity_error"]) for row in same] == [([], 0, 0.0)] * 3
    assert whitening.whiten(table(spark, odd_vectors(4)[:5])).count() == 0


def test_deviations_beyond_long_integers_are_null():
    x = np.array([[0], [10**10], [2 * 10**10]])
    model = whitening.Whitening(3, x.sum(axis=0), np.eye(1), np.ones(1))
    assert whitening.squared_deviations(x, model) == [None, 0, None]
    assert whitening.squared_deviations(x[1:2] + 10**9, model) == [9 * 10**18]


def expected_clusters(ids, x, clusters, rounds):
    order = sorted(range(len(ids)), key=lambda i: (hashlib.sha256(f"1:{ids[i]}".encode()).hexdigest(), x[i].tolist()))
    centroids = x[order[:clusters]].copy()
    for left in range(rounds, -1, -1):
        squares = ((x[:, None] - centroids) ** 2).sum(axis=2)
        number = squares.argmin(axis=1)
        for cluster in set(number.tolist()) if left else ():
            centroids[cluster] = x[number == cluster].sum(axis=0) // (number == cluster).sum()
    return number.tolist(), squares.min(axis=1).tolist(), centroids


@pytest.mark.parametrize("scale", [0.02, 1.0, 500.0])
def test_clusters_equal_plain_version(spark, scale):
    """The smallest scale puts most vectors on few grid points, so ties are common and clusters run empty."""
    rng = np.random.default_rng(3)
    vectors = np.concatenate([rng.normal(size=(300, 64)) * scale, np.zeros((200, 64))])
    ids = [*range(250), *range(250)]  # every id twice
    rows = table(spark, [*vectors, *odd_vectors(64)], [*ids, *range(900, 907)])
    got, centroids = pivot_clusters.cluster(rows, clusters=9, rounds=2)
    number, squares, expected = expected_clusters(ids, np.floor(vectors * 64).astype(int), 9, 2)
    assert centroids.tolist() == expected.tolist()
    found = sorted((row["vec_id"], row["cluster"], row["distance"]) for row in got.collect())
    assert found == sorted(zip(ids, number, squares, strict=True))
    assert got.columns == ["vec_id", "embedding", "n", "weight", "cluster", "distance"]


def test_bounds_spare_distances_without_changing_the_nearest():
    rng = np.random.default_rng(1)
    centroids = rng.integers(-500, 500, size=(12, 64))
    x = centroids[rng.integers(0, 12, 400)] + rng.integers(-20, 20, size=(400, 64))
    pivots = pivot_clusters.spread_pivots(centroids)
    number, squares, computed = pivot_clusters.nearest(x, pivot_clusters.distances(x, pivots), centroids, pivots)
    every = ((x[:, None] - centroids) ** 2).sum(axis=2)
    assert number.tolist() == every.argmin(axis=1).tolist() and squares.tolist() == every.min(axis=1).tolist()
    assert computed < 0.5 * every.size


def test_few_or_no_vectors(spark):
    got, centroids = pivot_clusters.cluster(table(spark, [[0.5] * 64, [0.25] * 64]))
    assert len(centroids) == 2 and {row["distance"] for row in got.collect()} == {0}
    assert pivot_clusters.cluster(table(spark, odd_vectors(64)))[0].count() == 0
