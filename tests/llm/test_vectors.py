"""Clustering and whitening of vectors against plain calculations."""

from __future__ import annotations

import hashlib
from fractions import Fraction
from itertools import product

import numpy as np
import pytest

from tillage.llm import clustering, vectorlinks, whitening

KIND = "vec_id long, embedding array<float>, cluster string"
#: Rows that no job may count as vectors.
ODD = [(-1, None, "x"), (-2, [1.0, None, 0.0, 0.0], "x"), (-3, [float("nan"), 0.0, 0.0, 0.0], "x"), (-4, [float("inf")] * 4, "x")]


def vectors(n=900, size=4, seed=1):
    rng = np.random.default_rng(seed)
    rows = rng.normal(0, 1, (n, size)).astype(np.float32)
    rows[: n // 3] = rows[0]  # one vector in a third of all rows
    rows[n // 3: n // 2] = rows[n // 3] + rng.normal(0, 0.01, (n // 2 - n // 3, size))
    return rows


@pytest.mark.parametrize("size, bits", [(2, 4), (3, 3), (5, 2)])
def test_hilbert_neighbours_touch(size, bits):
    """Cells in the order of their keys form one path of single steps through the whole grid."""
    cells = np.array(list(product(range(1 << bits), repeat=size)))
    keys = [k.tobytes() for k in clustering.hilbert_keys(cells, bits)]
    assert len(set(keys)) == len(cells)
    path = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def plain_clusters(rows, k, rounds, scale=1024):
    whole = [[int(np.floor(float(c) * scale)) for c in r] for _, r in rows]
    order = sorted(range(len(rows)), key=lambda i: hashlib.sha256(f"3:{rows[i][0]}".encode()).hexdigest())
    centroids = [whole[i] for i in order[:k]]

    def nearest(x):
        return min((sum((a - b) ** 2 for a, b in zip(x, c)), number) for number, c in enumerate(centroids))

    for _ in range(rounds):
        own = [[] for _ in centroids]
        for x in whole:
            own[nearest(x)[1]].append(x)
        centroids = [[sum(c) // len(o) for c in zip(*o)] if o else centroids[i] for i, o in enumerate(own)]
    return {i: (*nearest(x)[::-1], centroids[nearest(x)[1]]) for (i, _), x in zip(rows, whole)}


@pytest.mark.parametrize("rounds", [0, 1, 6])
def test_clusters_match_plain_rounds(spark, rounds):
    rows = [(i, r.tolist()) for i, r in enumerate(vectors())]
    frame = spark.createDataFrame([(*r, "x") for r in rows] + ODD + [(-5, [1.0], "x"), (-6, [], "x")], KIND).repartition(5)
    want = plain_clusters(rows, 8, rounds)
    got = clustering.clusters(frame, 8, rounds, 4).collect()
    assert {r.vec_id: (r.cluster, r.distance, r.centroid) for r in got} == want and len(got) == len(rows)
    for r in got:
        assert r.inertia == sum(d for _, d, _ in want.values())
        assert r.cluster_inertia == sum(d for c, d, _ in want.values() if c == r.cluster)


def test_few_vectors(spark):
    frame = spark.createDataFrame([(1, [0.5, 1.0], "x"), (1, [0.5, 1.0], "x"), (None, [2.0, 2.0], "x")], KIND)
    got = sorted(clustering.clusters(frame, 8, 10, 2).select("vec_id", "cluster", "distance").collect(), key=str)
    assert got == [(1, 0, 0), (1, 0, 0), (None, 2, 0)]
    assert clustering.clusters(frame.where("false"), 8, 10, 2).count() == 0
    with pytest.raises(ValueError):
        clustering.clusters(spark.createDataFrame([(1, [1e9, 1.0], "x")], KIND), 8, 10, 2)


def test_eigenvectors_of_close_eigenvalues():
    """Eigenvalues a few parts in a trillion apart, and equal ones."""
    rng = np.random.default_rng(2)
    axes = np.linalg.qr(rng.normal(size=(12, 12)))[0].astype(np.longdouble)
    for _ in range(3):  # orthogonal to extended precision
        axes = axes @ (3 * np.eye(12) - axes.T @ axes) / 2
    values = np.array([5, 5 - 1e-12, 5 - 2e-12, 3, 3 - 1e-7, 2, 1, 1, 1, 1e-3, 1e-6, 0], np.longdouble)
    matrix = axes * values @ axes.T
    got, vectors = whitening.eigenvectors((matrix + matrix.T) / 2)
    assert np.abs(got - values).max() < 1e-15
    assert np.abs(vectors.T @ vectors - np.eye(12)).max() < 1e-15
    for k, most in {0: 1e-5, 1: 1e-5, 2: 1e-5, 3: 1e-11, 4: 1e-11, 5: 1e-15, 9: 1e-13, 10: 1e-13, 11: 1e-13}.items():
        apart = min(np.abs(vectors[:, k] - axes[:, k]).max(), np.abs(vectors[:, k] + axes[:, k]).max())
        assert apart < most, k  # rounding over the gap to the next eigenvalue
    assert np.abs(vectors[:, 6:9] @ vectors[:, 6:9].T - axes[:, 6:9] @ axes[:, 6:9].T).max() < 1e-15


def test_whitening_matches_exact_covariance(spark):
    rows = vectors(size=6)
    odd = [(i, v and v[:1] * 6, c) for i, v, c in ODD if v is None or v[0] != 1.0] + [(-7, [1.0], "x")]
    frame = spark.createDataFrame([(i, r.tolist(), "x") for i, r in enumerate(rows)] + odd, KIND).repartition(5)
    x = np.floor(rows.astype(float) * 64).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(0)
    cov = np.array([[float(Fraction(int(((n * fit[:, i] - total[i]) * (n * fit[:, j] - total[j])).sum()), n ** 3))
                     for j in range(6)] for i in range(6)])
    values, axes = np.linalg.eigh(cov)
    values, axes = values[::-1], axes[:, ::-1]
    want = (x - total / n) @ axes / np.sqrt(values)
    got = whitening.whitened(frame, 4).collect()
    assert sorted(r.vec_id for r in got) == list(range(len(rows)))
    signs = np.sign(np.array(got[0].whitened) * want[got[0].vec_id][:4])
    for r in got:
        assert r.n == n and r.deviation == ((n * x[r.vec_id] - total) ** 2).sum()
        assert np.abs(np.array(r.whitened) * signs - want[r.vec_id][:4]).max() < 1e-8
        assert np.allclose(r.explained, values[:4] / values.sum(), rtol=1e-9) and r.identity_error < 1e-12


def test_whitening_without_variance(spark):
    """Two distinct vectors vary along one component only."""
    frame = spark.createDataFrame([(1, [1.0, 1.0], "x"), (1, [1.0, 1.0], "x"), (2, [0.0, 1.0], "x")], KIND)
    got = whitening.whitened(frame, 16).collect()
    assert [abs(r.whitened[0]) for r in got] == [1.0] * 3 and all(r.whitened[1] is None for r in got)
    assert [r.explained for r in got] == [[1.0, 0.0]] * 3
    assert whitening.whitened(frame.where("false"), 16).count() == 0
    assert whitening.whitened(frame.where("vec_id = 1"), 16).first().whitened == [None, None]


def plain_links(rows, least):
    """Number of links and smallest id reachable, by all pairs."""
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1)[:, None]
    linked = unit @ unit.T >= least
    np.fill_diagonal(linked, True)
    root = np.arange(len(rows))
    while True:
        lower = np.where(linked, root, len(rows)).min(1)
        if (lower == root).all():
            return linked.sum(1) - 1, root
        root = lower


@pytest.mark.parametrize("block, size, least", [(4096, 4, 0.9), (64, 4, 0.9), (64, 3, 0.999), (50, 8, 0.7)])
def test_links_match_all_pairs(spark, monkeypatch, block, size, least):
    """Also with many small blocks, and with chains of links that lead through several cells."""
    monkeypatch.setattr(vectorlinks, "BLOCK", block)
    rows = np.concatenate([vectors(600, size), -vectors(300, size, 2) * 1e-3])
    count, root = plain_links(rows, least)
    frame = spark.createDataFrame([(i, r.tolist(), "x") for i, r in enumerate(rows)], KIND).repartition(5)
    got = vectorlinks.vector_groups(frame, least).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {i: (count[i], root[i]) for i in range(len(rows))}
    assert len(got) == len(rows)


def test_vectors_that_link_with_nothing(spark):
    odd = [*ODD, (-5, [0.0, 0.0], "x"), (-6, [], "x"), (7, [1.0], "x"), (8, [1.0, 0.0], "x"), (8, [2.0, 0.0], "x"),
           (None, [3.0, 0.1], "x"), (None, [0.0, 1.0], "x")]
    got = vectorlinks.vector_groups(spark.createDataFrame(odd, KIND)).collect()
    want = [(i, 0, i) for i in (-1, -2, -3, -4, -5, -6, 7, None)] + [(8, 2, 8), (8, 2, 8), (None, 2, 8)]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    nothing = spark.createDataFrame(ODD, KIND)
    assert vectorlinks.vector_groups(nothing).count() == 4
    assert vectorlinks.vector_groups(nothing.where("false")).count() == 0
