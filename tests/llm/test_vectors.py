"""Clusters and whitening of vectors against plain NumPy."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from stratus.llm.clustering import VantageTree, cluster_inertia, cluster_vectors, squared_distances
from stratus.llm.whitening import whiten_vectors

SCHEMA = "vec_id long, embedding array<float>, x string, cluster int"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "x", -1) for i, v in vectors], SCHEMA)


@pytest.fixture
def odd_vectors():
    """Vectors around few places, so that distances tie, with repeated rows; and some that can't be used."""
    rng = np.random.default_rng(3)
    places = rng.integers(-2, 3, (9, 6))
    good = [(int(i), (places[rng.integers(9)] / 4 + rng.integers(0, 2, 6) / 64).tolist()) for i in rng.permutation(300)]
    bad = [(900, None), (901, []), (902, [1.0] * 5), (903, [1.0] * 5 + [None]), (904, [1.0] * 5 + [float("nan")]), (905, [float("-inf")] * 6)]
    return [*good, good[0], good[0], *bad], [*good, good[0], good[0]]


@pytest.mark.parametrize("spread", [1, 3, 40])
def test_tree_finds_the_first_of_the_nearest_points(spread):
    rng = np.random.default_rng(spread)
    for n in (1, 2, 5, 17, 90):
        points, vectors = rng.integers(-spread, spread + 1, (n, 3)), rng.integers(-spread, spread + 1, (200, 3))
        number, distance = VantageTree(points).nearest(vectors)
        every = squared_distances(vectors, points)
        assert (number == every.argmin(1)).all() and (distance == every.min(1)).all()


def test_clusters_match_plain_rounds(spark, odd_vectors):
    rows, good = odd_vectors
    found = cluster_vectors(spark, table(spark, rows), clusters=7, rounds=3, scale=64, dims=6)
    got = sorted(tuple(r) for r in cluster_inertia(found).collect())
    x = np.floor(np.array([v for _, v in good]) * 64).astype(int)
    order = sorted(range(len(good)), key=lambda k: hashlib.sha256(f"1:{good[k][0]}".encode()).hexdigest())
    centroids = x[order[:7]].copy()
    for last in (False, False, False, True):
        every = ((x[:, None] - centroids) ** 2).sum(2)
        own, distance = every.argmin(1), every.min(1)
        for k in set(own.tolist()) if not last else ():
            centroids[k] = x[own == k].sum(0) // (own == k).sum()
    sums = np.bincount(own, distance, 7).astype(int)
    assert (found.centroids == centroids).all()
    assert got == sorted((i, int(k), int(d), int(sums[k]), int(distance.sum())) for (i, _), k, d in zip(good, own, distance))


def test_whitening_matches_the_covariance(spark, odd_vectors):
    rows, good = odd_vectors
    got = {(r["id"], r["component"]): r for r in whiten_vectors(spark, table(spark, rows)).collect()}
    x = np.floor(np.array([v for _, v in good]) * 256).astype(int)
    fit = np.unique(x, axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T.astype(float), bias=True))
    expected = (x - fit.mean(0)) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert len(got) == 4 * 300
    whitened = np.array([[got[i, k]["whitened"] for k in range(1, 5)] for i, _ in good])
    assert np.abs(np.abs(whitened) - np.abs(expected)).max() < 1e-9
    deviation = ((len(fit) * x - fit.sum(0)) ** 2).sum(1).tolist()
    assert [(got[i, 1]["n"], int(got[i, 1]["deviation"])) for i, _ in good] == [(len(fit), d) for d in deviation]
    one = got[good[0][0], 1]
    assert one["explained"] == pytest.approx(values[-1] / values.sum()) and one["identity_error"] < 1e-9


def test_directions_without_variance(spark):
    # The second component repeats the first and the third never changes.
    rows = [(k, [float(k), float(k), 5.0]) for k in range(9)]
    got = whiten_vectors(spark, table(spark, rows)).collect()
    assert {r["component"] for r in got} == {1, 2, 3} and all(r["whitened"] is None for r in got if r["component"] > 1)
    assert sum(r["whitened"] ** 2 for r in got if r["component"] == 1) == pytest.approx(9)
    same = whiten_vectors(spark, table(spark, [(1, [2.0]), (2, [2.0])])).collect()
    assert [(r["n"], r["deviation"], r["whitened"]) for r in same] == [(1, 0, None)] * 2


def test_no_vectors(spark):
    for rows in ([], [(1, None), (2, [float("nan")])]):
        assert cluster_inertia(cluster_vectors(spark, table(spark, rows), dims=1)).count() == 0
        assert whiten_vectors(spark, table(spark, rows)).count() == 0
