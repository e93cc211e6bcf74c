"""Searches among all points return what comparing every pair gives, and write one row per point."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from trilha.operators import cluster as C
from trilha.operators import features as X
from trilha.operators import search as S


def points_df(spark, x: np.ndarray):
    return spark.createDataFrame([(i, row.tolist(), 1) for i, row in enumerate(x)], "pid long, vec array<double>, weight long")


def every_distance(x: np.ndarray) -> np.ndarray:
    apart = np.sqrt(((x[:, None] - x[None]) ** 2).sum(-1))
    np.fill_diagonal(apart, np.inf)
    return apart


def test_neighbour_search_writes_one_row_per_point(spark):
    x = np.random.default_rng(1).integers(0, 4, (120, 3)).astype(float)  # many are equally far apart
    x = np.unique(x, axis=0)
    df = points_df(spark, x)
    rows = S.against_all(df, df, ["pid"], lambda q: S.Nearest(q, 7), "pid long, npids array<long>, distances array<double>", ["pid"], 5).collect()
    assert len(rows) == len(x)
    order = np.argsort(every_distance(x), axis=1, kind="stable")[:, :7]
    assert {r["pid"]: r["npids"] for r in rows} == {i: o.tolist() for i, o in enumerate(order)}


def test_neighbours_closer_than_single_precision_are_told_apart(monkeypatch):
    rng = np.random.default_rng(7)
    x = 1 + rng.normal(size=(300, 6)) * 1e-5
    all_, compared = {"vec": x, "pid": np.arange(300)}, []
    search = S.Nearest({c: v[:40] for c, v in all_.items()}, 2)
    for i in range(0, 300, 50):
        search.see({c: v[i:i + 50] for c, v in all_.items()})
    assert (search.found == np.argsort(every_distance(x), axis=1)[:40, :2]).all()

    exact = S.pair_distances
    monkeypatch.setattr(S, "pair_distances", lambda a, b, rows, cols: compared.append(len(rows)) or exact(a, b, rows, cols))
    x = rng.normal(size=(3000, 20))
    search = S.Nearest({"vec": x[:100], "pid": np.arange(100)}, 1)
    search.see({"vec": x, "pid": np.arange(3000)})
    assert sum(compared) < 1000  # of 300,000 pairs


def test_partners_have_the_least_cost():
    rng = np.random.default_rng(2)
    x, n = rng.normal(size=(90, 4)), rng.integers(1, 9, 90)
    all_ = {"vec": x, "pid": np.arange(90), "size": n}
    search = S.Partner({c: v[20:50] for c, v in all_.items()})
    for i in range(0, 90, 13):
        search.see({c: v[i:i + 13] for c, v in all_.items()})
    cost = every_distance(x) ** 2 * (n[:, None] * n / (n[:, None] + n))
    assert search.result().column("partner").to_pylist() == cost.argmin(axis=1)[20:50].tolist()


def test_merges_inside_cells_are_merges_of_the_whole_hierarchy():
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 4)) * 9
    x, n = centres[np.arange(240) % 6] + rng.normal(size=(240, 4)), rng.integers(1, 4, 240)
    all_ = {"vec": x, "pid": np.arange(240), "size": n, "cell": np.arange(240) % 6 // 2}
    search = S.CellMerges({c: v[all_["cell"] < 2] for c, v in all_.items()}, 100)
    order = np.argsort(n, kind="stable")
    for i in range(0, 240, 70):
        search.see({c: v[order[i:i + 70]] for c, v in all_.items()})
    found = search.result().to_pylist()
    merges = {(r["cid"], r["partner"]): r["cost"] for r in found if r["partner"] is not None}
    whole = {(a, b): cost for a, b, cost in S.agglomerate(np.arange(240), n, x)[0]}
    assert len(merges) > 80
    assert all(np.isclose(whole[pair], cost) for pair, cost in merges.items())
    assert sum(r["size"] or 0 for r in found) == n[all_["cell"] < 2].sum()


def test_ward_in_rounds_equals_one_chain(spark):
    x = np.random.default_rng(6).normal(size=(500, 3))
    rows = C.ward_merges(points_df(spark, x), "pid", block_size=60).collect()
    whole = S.agglomerate(np.arange(500), np.ones(500), x)[0]
    assert {(r["a"], r["b"]): round(r["cost"], 9) for r in rows} == {(a, b): round(cost, 9) for a, b, cost in whole}


def test_ward_searches_again_only_for_clusters_that_lost_their_partner(spark, monkeypatch):
    monkeypatch.setattr(C, "FEW_MERGES", 1.0)  # no round in cells merges enough
    searched, search = [], C.against_all

    def counted(queries, stored, *args, **kwargs):
        searched.append((queries.count(), stored.count()))
        return search(queries, stored, *args, **kwargs)

    monkeypatch.setattr(C, "against_all", counted)
    x = np.random.default_rng(8).normal(size=(400, 3))
    rows = C.ward_merges(points_df(spark, x), "pid", block_size=60).collect()
    whole = S.agglomerate(np.arange(400), np.ones(400), x)[0]
    assert {(r["a"], r["b"]): round(r["cost"], 9) for r in rows} == {(a, b): round(cost, 9) for a, b, cost in whole}
    later = searched[2:]  # after the cells and the first search of all
    assert len(later) > 1 and all(q < n for q, n in later)


def test_ward_ends_when_all_are_equally_near(spark, monkeypatch):
    monkeypatch.setattr(C, "FEW_MERGES", 1.0)
    x = np.array(list(np.ndindex(3, 3, 2)), dtype=float)
    rows = C.ward_merges(points_df(spark, x), "pid", block_size=9).collect()
    assert len(rows) == 17
    assert sum(r["cost"] for r in rows) == pytest.approx(((x - x.mean(axis=0)) ** 2).sum())


def test_pieces_of_the_distance_matrix_stay_in_the_cache():
    pieces = list(S._pieces(600, 5000))
    assert sum((r.stop - r.start) * (c.stop - c.start) for r, c in pieces) == 600 * 5000
    assert max((r.stop - r.start) * (c.stop - c.start) * 8 for r, c in pieces) <= 2 ** 20


def test_cells_hold_every_pair_within_the_radius_in_few_copies(spark):
    x = np.random.default_rng(3).normal(size=(400, 5))
    near = every_distance(x)
    for eps in (0.5, 3.0):
        cells = {r["pid"]: r for r in C.with_cells(points_df(spark, x), eps, block_size=4).collect()}
        assert all(cells[j]["home"] in cells[i]["cells"] for i, j in zip(*np.nonzero(near <= eps)))
        assert np.mean([len(r["cells"]) for r in cells.values()]) <= 1.5 * C.COPIES


def test_few_points_are_compared_with_all_cells_at_once():
    batch = pa.RecordBatch.from_pydict({"pid": list(range(2500))})
    parts = list(C._slices(iter([batch, batch.slice(0, 0), batch.slice(0, 3)]), 1000))
    assert [len(p) for p in parts] == [1000, 1000, 500, 3]
    assert [i for p in parts for i in p.column("pid").to_pylist()] == [*range(2500), 0, 1, 2]


def test_documents_of_the_same_terms_get_the_same_vector(spark):
    rng = np.random.default_rng(4)
    weights = {f"t{i:02}": float(w) for i, w in enumerate(rng.random(40))}
    rows = [(f"d{d}", t, weights[t]) for d in range(30) for t in rng.permutation(list(weights))]
    df = X.unit_rows(spark.createDataFrame(rows, "doc string, term string, raw double").repartition(7), "doc", "raw", "weight")
    model = X.LsaModel(sorted(weights), rng.normal(size=(40, 6)), np.zeros(6))
    projected = X.project(df, df.select("doc").distinct(), "doc", model)
    assert projected.agg(F.count_distinct("vec")).first()[0] == 1
