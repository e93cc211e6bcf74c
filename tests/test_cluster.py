"""Scores, neighbours, density clustering, Ward and LSA against brute-force NumPy versions."""

from __future__ import annotations

import itertools
from collections import Counter

import numpy as np
import pytest

from trilha.operators import cluster as C
from trilha.operators import features as X
from trilha.operators.graph import connected_components


def vectors_df(spark, points, keys=None):
    keys = keys or [f"k{i:03d}" for i in range(len(points))]
    return spark.createDataFrame([(k, [float(x) for x in p]) for k, p in zip(keys, points)],
                                 "key string, vec array<double>")


def brute_silhouette(x, y):
    d = np.sqrt(((x[:, None] - x[None]) ** 2).sum(-1))
    out = []
    for i in range(len(x)):
        own = y == y[i]
        if own.sum() == 1:
            out.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, y == lab].mean() for lab in np.unique(y) if lab != y[i])
        out.append(0.0 if a == b == 0 else (b - a) / max(a, b))
    return float(np.mean(out))


def test_nearest_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(23, 4))
    x[7] = x[3]
    x[12] = x[3]
    keys = [f"k{i:03d}" for i in range(len(x))]
    df = vectors_df(spark, x, keys)
    got = {(r["key"], r["rank"]): (r["neighbour"], r["distance"])
           for r in C.nearest_neighbours(df, "key", 5, block_size=6).collect()}
    d = np.sqrt(((x[:, None] - x[None]) ** 2).sum(-1))
    for i, k in enumerate(keys):
        order = sorted(range(len(x)), key=lambda j: (d[i, j], keys[j]))[:5]
        for rank, j in enumerate(order, 1):
            assert got[(k, rank)][0] == keys[j]
            assert got[(k, rank)][1] == pytest.approx(d[i, j], abs=1e-12)
    for samples in (2, 4):
        found = {r["key"]: r["distance"] for r in C.kth_distance(df, "key", samples, block_size=6).collect()}
        for i, k in enumerate(keys):
            assert found[k] == pytest.approx(sorted(d[i])[samples - 1], abs=1e-12)


def brute_dbscan(x, keys, eps, min_samples):
    d = np.sqrt(((x[:, None] - x[None]) ** 2).sum(-1))
    near = d <= eps
    core = near.sum(1) >= min_samples
    comp = list(range(len(x)))

    def find(a):
        while comp[a] != a:
            a = comp[a]
        return a
    for i, j in itertools.combinations(range(len(x)), 2):
        if core[i] and core[j] and near[i, j]:
            comp[find(i)] = find(j)
    roots = {}
    for i in range(len(x)):
        if core[i]:
            roots.setdefault(find(i), []).append(keys[i])
    order = sorted(roots, key=lambda r: min(roots[r]))
    number = {r: n for n, r in enumerate(order)}
    labels = {}
    for i in range(len(x)):
        if core[i]:
            labels[keys[i]] = (number[find(i)], True)
        else:
            adj = [number[find(j)] for j in range(len(x)) if core[j] and near[i, j]]
            labels[keys[i]] = (min(adj) if adj else -1, False)
    return labels


def test_radius_sweep_matches_brute_force(spark):
    rng = np.random.default_rng(8)
    x = np.vstack([rng.normal(c, 0.3, size=(12, 3)) for c in (0, 1.2, 4)] + [np.full((6, 3), 2.5)]).round(2)
    keys = [f"k{i:03d}" for i in rng.permutation(len(x))]
    radii = [0.05, 0.3, 0.6, 0.9, 5.0]
    table, reach = C.density_sweep(vectors_df(spark, x, keys), "key", radii, 5, block_size=9)
    got = {r["radius"]: tuple(r)[1:] for r in table.collect()}
    for radius in radii:
        labels = brute_dbscan(x, keys, radius, 5).values()
        sizes = Counter(c for c, _ in labels if c >= 0)
        cores, noise = sum(core for _, core in labels), sum(c < 0 for c, _ in labels)
        assert got[radius] == (len(sizes), cores, len(x) - cores - noise, noise, max(sizes.values(), default=0))
    assert len(got) == len(radii) and reach.count() == len(x)


def test_radius_sweep_without_dense_points(spark):
    table, reach = C.density_sweep(vectors_df(spark, [[0], [1]]), "key", [1.0, 2.0], 3)
    assert sorted(map(tuple, table.collect())) == [(1.0, 0, 0, 0, 2, 0), (2.0, 0, 0, 0, 2, 0)]


def test_dbscan_hand_worked(spark):
    df = vectors_df(spark, [[0], [1], [2], [10]], ["a", "b", "c", "d"])
    got = {r["key"]: (r["cluster"], r["is_core"]) for r in C.dbscan(df, "key", 1.0, 3).collect()}
    assert got == {"a": (0, False), "b": (0, True), "c": (0, False), "d": (-1, False)}


def test_dbscan_matches_brute_force(spark):
    rng = np.random.default_rng(11)
    x = np.vstack([rng.normal(0, 0.3, size=(20, 2)), rng.normal(3, 0.3, size=(20, 2)),
                   rng.uniform(-2, 5, size=(10, 2))])
    x[1] = x[0]
    x[2] = x[0]
    keys = [f"k{i:03d}" for i in range(len(x))]
    got = {r["key"]: (r["cluster"], r["is_core"])
           for r in C.dbscan(vectors_df(spark, x, keys), "key", 0.5, 5, block_size=8).collect()}
    assert got == brute_dbscan(x, keys, 0.5, 5)


@pytest.mark.parametrize("eps, samples", [(0.9, 4), (1.6, 9), (3.0, 30), (9.0, 4)])
def test_dbscan_with_a_wide_radius_matches_brute_force(spark, monkeypatch, eps, samples):
    monkeypatch.setattr(C, "paired_chunks", None)  # no copies of points per pair of chunks
    rng = np.random.default_rng(11)
    x = np.vstack([rng.normal(c, 1, size=(60, 3)) for c in (0, 4, 9)] * 2)[:330].round(1)
    keys = [f"k{i:03d}" for i in range(len(x))]
    got = {r["key"]: (r["cluster"], r["is_core"]) for r in C.dbscan(vectors_df(spark, x, keys), "key", eps, samples).collect()}
    assert got == brute_dbscan(x, keys, eps, samples)


def brute_ward(x, k):
    clusters = {i: [i] for i in range(len(x))}
    while len(clusters) > k:
        best = None
        for a, b in itertools.combinations(sorted(clusters), 2):
            ca, cb = x[clusters[a]].mean(0), x[clusters[b]].mean(0)
            na, nb = len(clusters[a]), len(clusters[b])
            cost = na * nb / (na + nb) * ((ca - cb) ** 2).sum()
            if best is None or cost < best[0] - 1e-12:
                best = (cost, a, b)
        _, a, b = best
        clusters[a] += clusters.pop(b)
    return {frozenset(v) for v in clusters.values()}


def partition(rows, keys):
    groups = {}
    for r in rows:
        groups.setdefault(r["cluster"], set()).add(keys.index(r["key"]))
    return {frozenset(v) for v in groups.values()}


def test_ward_hand_worked(spark):
    keys = ["a", "b", "c", "d", "e"]
    df = vectors_df(spark, [[0], [1], [3], [100], [110]], keys)
    assert partition(C.ward(df, "key", 3).collect(), keys) == {frozenset({0, 1, 2}), frozenset({3}), frozenset({4})}


def test_ward_keeps_copies_apart_to_reach_the_number_of_clusters(spark):
    keys = ["a", "b", "c", "d", "e", "f"]
    df = vectors_df(spark, [[0], [1], [0], [1], [0], [1]], keys)
    assert partition(C.ward(df, "key", 4).collect(), keys) == {
        frozenset({0, 2, 4}), frozenset({1}), frozenset({3}), frozenset({5})}
    assert len(partition(C.ward(df, "key", 9).collect(), keys)) == 6


def test_distance_curve_counts_every_point(spark, monkeypatch):
    monkeypatch.setattr(C, "CURVE_PIECE", 2)
    df = vectors_df(spark, [[0], [0], [0], [0], [0], [3], [10]], list("abcdefg"))
    got = sorted((r["position"], r["distance"]) for r in C.k_distance_curve(df, "key").collect())
    assert got == [(1, 0), (2, 0), (3, 0), (4, 0), (5, 0), (6, 3), (7, 7)]


@pytest.mark.parametrize("block_size", [4, 2048])
def test_ward_matches_brute_force(spark, block_size):
    rng = np.random.default_rng(7)
    x = np.vstack([rng.normal(c, 0.6, size=(8, 3)) for c in (0, 4, 8)])
    keys = [f"k{i:03d}" for i in range(len(x))]
    got = partition(C.ward(vectors_df(spark, x, keys), "key", 4, block_size=block_size).collect(), keys)
    assert got == brute_ward(x, 4)


def test_connected_components(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3), (5, 4), (7, 6), (6, 5), (10, 11)], "u long, v long")
    vertices = spark.createDataFrame([(i,) for i in range(1, 13)], "id long")
    got = {r["id"]: r["component"] for r in connected_components(vertices, edges).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 4, 7: 4, 8: 8, 9: 9, 10: 10, 11: 10, 12: 12}


def test_lsa_matches_numpy_svd(spark):
    rng = np.random.default_rng(2)
    terms = [f"t{i:02d}" for i in range(12)]
    rows = []
    for d in range(30):
        for t in rng.choice(12, size=5, replace=False):
            rows.append((f"d{d:02d}", terms[t], float(rng.uniform(0.1, 1.0))))
    weights = spark.createDataFrame(rows, "doc string, term string, weight double")
    docs = spark.createDataFrame([(f"d{d:02d}",) for d in range(31)], "doc string")  # d30 has no terms
    model = X.fit_lsa(weights, "doc", dims=4)
    got = {r["doc"]: np.array(r["vec"]) for r in X.project(weights, docs, "doc", model).collect()}
    dense = np.zeros((31, 12))
    for d, t, w in rows:
        dense[int(d[1:]), terms.index(t)] = w
    _, sv, vt = np.linalg.svd(dense, full_matrices=False)
    v = vt[:4].T
    for j in range(4):
        if v[np.argmax(np.abs(v[:, j])), j] < 0:
            v[:, j] = -v[:, j]
    z = dense @ v
    norms = np.linalg.norm(z, axis=1, keepdims=True)
    z = np.divide(z, norms, out=np.zeros_like(z), where=norms > 0)
    for d in range(31):
        np.testing.assert_allclose(got[f"d{d:02d}"], z[d], atol=1e-6)
    np.testing.assert_allclose(model.singular_values, sv[:4], rtol=1e-9)
    ratios = X.explained_variance(weights, X.project(weights, docs, "doc", model, normalize=False), 31)
    want = (dense @ v).var(axis=0) / dense.var(axis=0).sum()
    got_ratios = {r["component"]: r["ratio"] for r in ratios.collect()}
    np.testing.assert_allclose([got_ratios[j + 1] for j in range(4)], want, rtol=1e-9)


def test_approx_neighbours_recall_and_exact_distances(spark):
    rng = np.random.default_rng(9)
    x = np.vstack([rng.normal(c, 1.0, size=(60, 5)) for c in range(5)])
    x[1] = x[0]
    keys = [f"k{i:03d}" for i in range(len(x))]
    got = C.approx_nearest_neighbours(vectors_df(spark, x, keys), "key", 10, block_size=16).collect()
    d = np.sqrt(((x[:, None] - x[None]) ** 2).sum(-1))
    hits = total = 0
    for r in got:
        i, j = keys.index(r["key"]), keys.index(r["neighbour"])
        assert i != j
        assert r["distance"] == pytest.approx(d[i, j], abs=1e-12)
        tenth = np.sort(np.delete(d[i], i))[9]
        hits += d[i, j] <= tenth + 1e-12
        total += 1
    assert total == 10 * len(x)
    assert hits / total >= 0.9


def test_kmeans_with_fewer_distinct_points_than_k(spark):
    keys = ["a", "b", "c", "d"]
    df = vectors_df(spark, [[0.0, 1.0], [0.0, 1.0], [1.0, 0.0], [2.0, 2.0]], keys)
    labels, centres, cost = C.kmeans(df, "key", 5)
    assert partition(labels.collect(), keys) == {frozenset({0, 1}), frozenset({2}), frozenset({3})}
    assert cost == 0.0 and len(centres) == 3


def test_bisecting_stops_at_distinct_points_and_takes_empty_tables(spark):
    keys = ["a", "b", "c", "d"]
    points = vectors_df(spark, [[0, 1], [0, 1], [1, 0], [2, 2]], keys)
    labels, centres, cost = C.bisecting_kmeans(points, "key", 9)
    assert partition(labels.collect(), keys) == {frozenset({0, 1}), frozenset({2}), frozenset({3})}
    assert len(centres) == 3 and cost == pytest.approx(0)
    labels, centres, cost = C.bisecting_kmeans(points.limit(0), "key", 9)
    assert labels.count() == 0 and centres == [] and cost == 0
    labels, centres, _ = C.bisecting_kmeans(vectors_df(spark, [[], []]), "key", 9)  # vectors without components
    assert [r["cluster"] for r in labels.collect()] == [0, 0] and len(centres) == 1
