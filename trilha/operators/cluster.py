"""Clustering of vector tables ``(key, vec array<double>)``.

* k-means is MLlib's distributed implementation; bisecting k-means splits many clusters
  in the same scans (:mod:`trilha.operators.kmeans`).
* Exact nearest neighbours, the density clustering and Ward agglomeration work on
  *distinct* vectors weighted by multiplicity (identical texts give identical
  vectors, and a standard text may be shared by a large share of all trips), so
  duplicate points cost one aggregation, not a quadratic blow-up.
* Searches among all distinct points (nearest ones, merge partners) run in bounded
  blocks (:mod:`trilha.operators.search`), those within a radius in cells of space;
  only per-point results leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trilha.operators.blocks import DEFAULT_BLOCK_SIZE, matrix
from trilha.operators.graph import connected_components
from trilha.operators.keys import assign_id_ranges, assign_ids, materialize
from trilha.operators.kmeans import bisect, label, split_labels, weighted_points
from trilha.operators.search import (
    POINTS_PER_BLOCK,
    CellMerges,
    Cores,
    FirstCluster,
    Links,
    Nearest,
    Partner,
    Reach,
    against_all,
    agglomerate,
    distances,
    local_roots,
    screened,
    squares,
    vectors_of,
)
from trilha.session import ship_package


# --------------------------------------------------------------------------- k-means family

def _fit(estimator, vectors: DataFrame, key: str) -> tuple[DataFrame, list[list[float]], float]:
    data = vectors.select(key, array_to_vector("vec").alias("features"))
    model = estimator.setFeaturesCol("features").setPredictionCol("cluster").fit(data)
    labels = model.transform(data).select(key, F.col("cluster").cast("int"))
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    return labels, centres, float(model.summary.trainingCost)


def kmeans(vectors: DataFrame, key: str, k: int, max_iter: int = 200, seed: int = 42):
    """Lloyd iterations from MLlib's k-means|| start; (labels, centres, inertia).

    With at most k distinct vectors the optimum is exact and trivial: each distinct
    vector is its own cluster (numbered in order of its smallest key), inertia 0.
    """
    distinct = distinct_points(vectors, key)
    if distinct.limit(k + 1).count() <= k:
        numbered = assign_ids(distinct, ["rep"], id_col="_c")
        centres = [list(map(float, r["vec"])) for r in numbered.orderBy("_c").collect()]  # at most k rows
        labels = vectors.join(numbered.select("vec", (F.col("_c") - 1).cast("int").alias("cluster")), "vec")
        return labels.select(key, "cluster"), centres, 0.0
    return _fit(KMeans(k=k, maxIter=max_iter, seed=seed, initMode="k-means||"), vectors, key)


def bisecting_kmeans(vectors: DataFrame, key: str, k: int, max_iter: int = 200, seed: int = 42):
    """Bisecting k-means: start from one cluster and repeatedly split the cluster of
    largest inertia (within sum of squares) with a distributed 2-means, until k
    clusters exist or none can be split; (labels, centres, inertia).
    """
    splits, centres, cost = bisect(weighted_points(vectors), k, max_iter, seed)
    return label(vectors, key, lambda x: split_labels(x, splits)), [list(map(float, c)) for c in centres], cost


# --------------------------------------------------------------------------- distinct weighted points

def distinct_points(vectors: DataFrame, key: str) -> DataFrame:
    """(vec, weight, rep) per distinct vector; rep is the smallest key carrying it."""
    return vectors.groupBy("vec").agg(F.count(F.lit(1)).alias("weight"), F.min(key).alias("rep"))


def smallest_per_group(df: DataFrame, group: str, order_col: str, k: int, salts: int = 64) -> DataFrame:
    """The k smallest ``order_col`` values per group, without sorting a whole (possibly
    very large) group in one task: first per (group, salt), then per group over at
    most ``salts`` × k survivors."""
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(order_col), F.lit(salts)))
    first = salted.withColumn("_r", F.row_number().over(Window.partitionBy(group, "_salt").orderBy(order_col)))
    survivors = first.filter(F.col("_r") <= k).drop("_r", "_salt")
    final = survivors.withColumn("_r", F.row_number().over(Window.partitionBy(group).orderBy(order_col)))
    return final.filter(F.col("_r") <= k).drop("_r")


def nearest_neighbours(vectors: DataFrame, key: str, k: int, block_size: int = POINTS_PER_BLOCK,
                       include_self: bool = True) -> DataFrame:
    """Exact k nearest keys of every key, ties by key; (key, rank, neighbour, distance).

    Distinct vectors are searched (:func:`exact_neighbour_points`).  Each stands for all keys carrying it,
    which are expanded afterwards in key order.
    """
    points = materialize(assign_ids(distinct_points(vectors, key), ["rep"], id_col="pid"))
    members = materialize(vectors.join(points.select("vec", "pid"), "vec").select("pid", key))
    itself = points.select("pid", F.col("pid").alias("npid"), F.lit(0.0).alias("distance"))
    near = exact_neighbour_points(points.select("pid", "vec"), k, block_size).unionByName(itself)
    # each neighbouring vector stands for its k + 1 smallest keys
    first = smallest_per_group(members.select(F.col("pid").alias("npid"), F.col(key).alias("neighbour")), "npid", "neighbour", k + 1)
    ranked = (near.join(first, "npid").groupBy("pid")
              .agg(F.slice(F.array_sort(F.collect_list(F.struct("distance", "neighbour"))), 1, k + 1).alias("near")))
    # keys with the same vector share one list
    own = F.lit(None) if include_self else F.col(key)
    lists = members.join(ranked, "pid").select(key, F.slice(F.filter("near", lambda n: ~n["neighbour"].eqNullSafe(own)), 1, k).alias("near"))
    return (lists.select(key, F.posexplode("near").alias("at", "n"))
            .select(key, (F.col("at") + 1).cast("int").alias("rank"), "n.neighbour", "n.distance"))


def exact_neighbour_points(points: DataFrame, k: int, block_size: int = POINTS_PER_BLOCK) -> DataFrame:
    """(pid, npid, distance): the exact k nearest other points of every distinct point, ties by point id."""
    found = against_all(points, points, ["pid"], lambda block: Nearest(block, k), "pid long, npids array<long>, distances array<double>",
                        ["pid"], block_size)
    return (found.select("pid", F.explode(F.arrays_zip("npids", "distances")).alias("n"))
            .select("pid", F.col("n.npids").alias("npid"), F.col("n.distances").alias("distance")))


def reach(points: DataFrame, samples: int, block_size: int = POINTS_PER_BLOCK) -> DataFrame:
    """(pid, reach): exact distance within which a distinct point has ``samples`` keys, its own counted.

    ``points`` has pid, vec and weight, the number of keys with that vector.  Points that never have as many
    keys around them are left out.
    """
    alone = points.filter(F.col("weight") >= samples).select("pid", F.lit(0.0).alias("reach"))
    found = against_all(points.filter(F.col("weight") < samples), points, ["pid", "weight"], lambda block: Reach(block, samples),
                        "pid long, reach double", ["pid"], block_size)
    return alone.unionByName(found)


def kth_distance(vectors: DataFrame, key: str, samples: int = 2, block_size: int = POINTS_PER_BLOCK) -> DataFrame:
    """(key, distance) to the ``samples``-th nearest key, the key itself counted; by default to the nearest other one."""
    points = materialize(assign_ids(distinct_points(vectors, key), ["rep"], id_col="pid"))
    per_point = points.select("pid", "vec").join(reach(points, samples, block_size), "pid")
    return vectors.join(per_point.select("vec", F.col("reach").alias("distance")), "vec").select(key, "distance")


CURVE_PIECE = 100_000  # positions laid out at once


def k_distance_curve(vectors: DataFrame, key: str, samples: int = 2, block_size: int = POINTS_PER_BLOCK) -> DataFrame:
    """(position 1..n, distance): distances to the ``samples``-th nearest key sorted ascending; see :func:`kth_distance`."""
    return distance_curve(kth_distance(vectors, key, samples, block_size))


def distance_curve(distances_: DataFrame) -> DataFrame:
    """(position 1..n, distance): the ``distance`` column sorted ascending.

    Each distinct distance gets a run of positions, so the many documents with a twin, all
    at distance 0, are counted and never sorted.  Runs are laid out in pieces over all tasks.
    """
    counts = distances_.groupBy("distance").agg(F.count(F.lit(1)).alias("n"))
    runs = assign_id_ranges(counts, ["distance"], "n", "first")
    end = F.col("first") + F.col("n") - 1
    pieces = runs.select("distance", end.alias("end"), F.explode(F.sequence("first", end, F.lit(CURVE_PIECE))).alias("at"))
    last = F.least("end", F.col("at") + CURVE_PIECE - 1)
    return (pieces.repartition("at").select(F.explode(F.sequence("at", last)).alias("position"), "distance"))


def k_distance_quantiles(vectors: DataFrame, key: str, probabilities=(0.5, 0.9, 0.95, 0.99),
                         accuracy: int = 10_000, block_size: int = POINTS_PER_BLOCK) -> DataFrame:
    """Approximate quantiles (relative rank error 1 / accuracy) of the exact nearest-other
    distances."""
    d = kth_distance(vectors, key, block_size=block_size)
    probs = list(probabilities)
    row = d.agg(F.percentile_approx("distance", probs, accuracy).alias("q")).first()
    values = row["q"] or [None] * len(probs)
    return vectors.sparkSession.createDataFrame(list(zip(map(float, probs), values)), "p double, distance double")


# --------------------------------------------------------------------------- density clustering

def dbscan(vectors: DataFrame, key: str, eps: float, min_samples: int,
           block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """(key, cluster, is_core): density clusters numbered 0, 1, ... by smallest core key; noise is -1.

    A point's neighbourhood counts itself and every point within ``eps`` (weights
    of identical vectors included); cores have at least ``min_samples``.

    Both passes search the cells of :func:`with_cells` and never list
    the pairs within ``eps``: the first sums neighbour weights per group, the
    second emits, per group, star edges of the local components among cores and
    one link per non-core point and adjacent local component.  Global components
    then come from :func:`connected_components`.

    With a radius that reaches most cells, all points pass by every block of points instead, and only those that are
    not yet known to be cores, or to be connected, are compared.
    """
    ship_package(vectors.sparkSession)
    points = materialize(with_cells(assign_ids(distinct_points(vectors, key), ["rep"], id_col="pid"), eps, block_size))
    reached = points.agg(F.avg(F.size("cells")), F.max("home")).first()
    dense = reached[0] is not None and reached[0] > (reached[1] + 1) / 2
    if dense:
        core = against_all(points, points, ["pid", "weight"], lambda block: Cores(block, eps, min_samples), "pid long, core boolean", [])
        flagged = materialize(points.select("pid", "rep", "vec", "weight").join(core, "pid"))
        stored = flagged.filter("core").select("pid", "vec")
        core_edges = against_all(stored, stored, ["pid"], lambda block: Links(block, eps), "u long, v long", [])
    else:
        base = points.select("pid", "vec", "weight", "home", "cells")
        near = (paired_chunks(cell_sides(base, base), block_size, _neighbour_weights(eps), "pid long, near long",
                              extra=("weight",))
                .groupBy("pid").agg(F.sum("near").alias("near")))
        flagged = materialize(points.join(near, "pid", "left").select(
            "pid", "rep", "vec", "weight", "home", "cells", ((F.col("weight") + F.coalesce("near", F.lit(0))) >= min_samples).alias("core")))
        searched = flagged.select("pid", "vec", "core", "home", "cells")
        sides = cell_sides(searched, searched.filter("core"))
        links = materialize(paired_chunks(sides, block_size, _core_links(eps), "p long, q long, border boolean",
                                          extra=("core",)))
        core_edges = links.filter(~F.col("border")).select(F.col("p").alias("u"), F.col("q").alias("v"))
    cores = flagged.filter("core").select(F.col("pid").alias("id"), "rep")
    comps = connected_components(cores.select("id"), core_edges)
    first_rep = comps.join(cores, "id").groupBy("component").agg(F.min("rep").alias("first"))
    numbered = assign_ids(first_rep, ["first"], id_col="_n").withColumn("cluster", (F.col("_n") - 1).cast("int"))
    core_label = comps.join(numbered, "component").select(F.col("id").alias("pid"), "cluster")
    if dense:
        border = against_all(flagged.filter("not core").select("pid", "vec", F.lit(-1).alias("cluster")), stored.join(core_label, "pid"),
                             ["pid", "cluster"], lambda block: FirstCluster(block, eps), "pid long, border_cluster int", ["cluster"])
    else:
        border = (links.filter("border")
                  .join(core_label.select(F.col("pid").alias("q"), "cluster"), "q")
                  .groupBy(F.col("p").alias("pid")).agg(F.min("cluster").alias("border_cluster")))
    labelled = (flagged.join(core_label, "pid", "left").join(border, "pid", "left")
                .select("vec", "core", F.when(F.col("core"), F.col("cluster"))
                        .otherwise(F.coalesce("border_cluster", F.lit(-1))).cast("int").alias("cluster")))
    return vectors.join(labelled, "vec").select(key, "cluster", F.col("core").alias("is_core"))


def density_sweep(vectors: DataFrame, key: str, radii: list[float], min_samples: int,
                  block_size: int = DEFAULT_BLOCK_SIZE) -> tuple[DataFrame, DataFrame]:
    """Density clusterings at several radii, compared: (radius, clusters, cores, borders, noise, largest), and the
    distance of every key to its ``min_samples``-th nearest one, itself counted.

    One neighbour search tells from which radius on a point is a core.  One more search, within the largest
    radius, gives the links for all radii, and their connected components are found together.  Clusters are those
    of :func:`dbscan`.
    """
    ship_package(vectors.sparkSession)
    points = materialize(assign_ids(distinct_points(vectors, key), ["rep"], id_col="pid"))
    reached = materialize(points.join(reach(points, min_samples), "pid", "left"))
    searched = materialize(with_cells(reached.select("pid", "vec", "reach"), max(radii), block_size))
    sides = cell_sides(searched, searched.filter(F.col("reach") <= max(radii)))
    links = materialize(paired_chunks(sides, block_size, _links_by_radius(radii), "radius int, p long, q long, border boolean",
                                      extra=("reach",)))

    def node(pid: str):
        return F.col(pid) * len(radii) + F.col("radius")

    levels = F.explode(F.array(*[F.struct(F.lit(i).alias("radius"), F.lit(r).alias("r")) for i, r in enumerate(radii)]))
    each = reached.select("pid", "rep", "weight", "reach", levels.alias("l")).select(
        "pid", "rep", "weight", "l.radius", F.coalesce(F.col("reach") <= F.col("l.r"), F.lit(False)).alias("core"))
    each = materialize(each.withColumn("id", node("pid")))
    edges = links.filter("not border").select(node("p").alias("u"), node("q").alias("v"))
    cores = each.filter("core").join(connected_components(each.filter("core").select("id"), edges), "id")
    first = cores.groupBy("component").agg(F.min("rep").alias("first"))
    cores = materialize(cores.join(first, "component").select("id", "radius", "weight", "first"))
    borders = (links.filter("border").select(node("p").alias("border_id"), node("q").alias("id")).join(cores.select("id", "first"), "id")
               .groupBy("border_id").agg(F.min("first").alias("first"))
               .join(each.select(F.col("id").alias("border_id"), "radius", "weight"), "border_id"))
    members = (cores.select("radius", "first", "weight", F.lit(True).alias("core"))
               .unionByName(borders.select("radius", "first", "weight", F.lit(False).alias("core"))))
    clusters = members.groupBy("radius", "first").agg(F.sum(F.when(F.col("core"), F.col("weight")).otherwise(0)).alias("cores"),
                                                      F.sum("weight").alias("size"))
    found = clusters.groupBy("radius").agg(F.count("*").alias("clusters"), F.sum("cores").alias("cores"),
                                           F.sum("size").alias("members"), F.max("size").alias("largest"))
    total = F.lit(points.agg(F.coalesce(F.sum("weight"), F.lit(0))).first()[0])
    listed = vectors.sparkSession.createDataFrame(list(enumerate(map(float, radii))), "radius int, r double")
    none = F.lit(0).cast("long")
    table = listed.join(found, "radius", "left").select(
        F.col("r").alias("radius"), *[F.coalesce(c, none).alias(c) for c in ("clusters", "cores")],
        F.coalesce(F.col("members") - F.col("cores"), none).alias("borders"),
        (total - F.coalesce("members", none)).alias("noise"), F.coalesce("largest", none).alias("largest"))
    return table, vectors.join(reached.select("vec", F.col("reach").alias("distance")), "vec").select(key, "distance")


# --------------------------------------------------------------------------- Ward agglomeration

def ward_merges_local(ids: np.ndarray, sizes: np.ndarray, cents: np.ndarray) -> list[tuple[int, int, float]]:
    """All merges of Ward agglomeration by the nearest-neighbour chain (exact, since
    Ward linkage is reducible); returns (a, b, cost) with cost = nₐn_b/(nₐ+n_b)‖cₐ−c_b‖².
    Cluster ids are the smallest member id; cost ties go to the smaller partner id."""
    return agglomerate(ids, sizes, cents)[0]


LAST_CLUSTERS = 16_384  # agglomerated in one task
CLUSTERS_PER_CELL = 4096
FEW_MERGES, FEW_PAIRS = 0.2, 0.02  # of the clusters


def ward_merges(vectors: DataFrame, key_id: str, block_size: int = LAST_CLUSTERS) -> DataFrame:
    """Every merge of the Ward hierarchy over distinct weighted points: (a, b, cost) with
    a, b cluster ids (smallest member point id).

    While more than ``block_size`` clusters remain, each round deals them to cells of clusters near each other,
    other cells each time, and merges inside every cell as far as no cluster elsewhere may be nearer (exact for a
    reducible linkage).  When that merges few, mutual nearest pairs are merged (:func:`_mutual_merges`) as long as there
    are many.  The last ``block_size`` clusters are agglomerated inside one bounded group.
    """
    ship_package(vectors.sparkSession)
    clusters = materialize(vectors.select(F.col(key_id).alias("cid"), F.col("weight").alias("size"),
                                          F.col("vec").alias("centroid")))
    merge_frames = []
    n, turn = clusters.count(), 0
    while n > block_size:
        found = materialize(_merges_in_cells(clusters, n, min(CLUSTERS_PER_CELL, max(block_size // 2, 2)), turn))
        merge_frames.append(found.filter("partner is not null").select(F.col("cid").alias("a"), F.col("partner").alias("b"), "cost"))
        clusters = found.filter("partner is null").select("cid", "size", "centroid")
        before, n, turn = n, clusters.count(), turn + 1
        if n > max(block_size, (1 - FEW_MERGES) * before):
            mutual, clusters = _mutual_merges(clusters, block_size)
            merge_frames += mutual
            n = clusters.count()

    def finish(pdf: pd.DataFrame) -> pd.DataFrame:
        if len(pdf) < 2:
            return pd.DataFrame({"a": [], "b": [], "cost": []})
        merges = ward_merges_local(pdf["cid"].to_numpy(), pdf["size"].to_numpy(), matrix(pdf, "centroid"))
        return pd.DataFrame(merges, columns=["a", "b", "cost"])

    last = clusters.groupBy(F.lit(0).alias("_g")).applyInPandas(finish, "a long, b long, cost double")
    merge_frames.append(last)
    out = merge_frames[0]
    for f in merge_frames[1:]:
        out = out.unionByName(f)
    return out


def _merges_in_cells(clusters: DataFrame, n: int, cell_size: int, turn: int) -> DataFrame:
    """Merges inside cells, and the clusters that are left; see :class:`CellMerges`."""
    k = -(-n // cell_size)
    drawn = clusters.orderBy(F.xxhash64(F.lit(turn), "cid"), "cid").limit(20 * k).select("centroid").collect()  # to place the cells
    tried = np.array([r["centroid"] for r in drawn])
    centres = tried[:k]
    for _ in range(5):
        home = distances(tried, centres).argmin(axis=1)
        centres = np.array([tried[home == i].mean(axis=0) if (home == i).any() else c for i, c in enumerate(centres)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = vectors_of(batch)
                cell = screened(x, centres, squares(x), squares(centres)).argmin(axis=1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell, pa.int64())], [*batch.schema.names, "cell"])

    placed = (clusters.select(F.col("cid").alias("pid"), "size", F.col("centroid").alias("vec"))
              .mapInArrow(run, "pid long, size long, vec array<double>, cell long"))
    return against_all(placed, placed, ["pid", "size", "cell"], lambda block: CellMerges(block, 2 * cell_size),
                       "cid long, size long, centroid array<double>, partner long, cost double", ["size"], together="cell")


def _mutual_merges(clusters: DataFrame, most: int) -> tuple[list[DataFrame], DataFrame]:
    """Merge clusters that are each other's nearest, until at most ``most`` are left or few such pairs are found (as among
    equally near clusters): the merges (a, b, cost) and the clusters left.

    A merged cluster is never nearer to another one than the nearer of its parts was.  So a cluster keeps its partner as
    long as that one isn't merged, and only those without a partner are compared with all others.
    """
    merges = []
    clusters = clusters.select("cid", "size", "centroid", F.lit(None).cast("long").alias("partner"), F.lit(None).cast("double").alias("cost"))
    n, pairs = clusters.count(), None
    while n > most and (pairs is None or pairs > FEW_PAIRS * n):
        points = clusters.select(F.col("cid").alias("pid"), "size", F.col("centroid").alias("vec"), "partner")
        found = against_all(points.filter("partner is null").drop("partner"), points.drop("partner"), ["pid", "size"], Partner,
                            "cid long, partner long, cost double", [])
        best = materialize(found.unionByName(clusters.filter("partner is not null").select("cid", "partner", "cost")))
        back = best.select(F.col("cid").alias("partner"), F.col("partner").alias("cid"))
        mutual = materialize(best.join(back, ["cid", "partner"]).filter(F.col("cid") < F.col("partner"))
                             .select(F.col("cid").alias("a"), F.col("partner").alias("b"), "cost"))
        merges.append(mutual)
        pairs = mutual.count()
        n -= pairs
        gone = mutual.select(F.explode(F.array("a", "b")).alias("gone"))
        lasting = best.join(gone, F.col("partner") == F.col("gone"), "left_anti")
        left = clusters.select("cid", "size", "centroid").join(gone, F.col("cid") == F.col("gone"), "left_anti").join(lasting, "cid", "left")
        one, other = (clusters.select(F.col("cid").alias(c), F.col("size").alias(f"n{c}"), F.col("centroid").alias(f"c{c}")) for c in "ab")
        total = F.col("na") + F.col("nb")
        merged = mutual.join(one, "a").join(other, "b").select(F.col("a").alias("cid"), total.alias("size"), F.zip_with(
            "ca", "cb", lambda x, y: (x * F.col("na") + y * F.col("nb")) / total).alias("centroid"))
        clusters = materialize(left.unionByName(merged, allowMissingColumns=True))
    return merges, clusters.select("cid", "size", "centroid")


def ward(vectors: DataFrame, key: str, k: int, block_size: int = LAST_CLUSTERS) -> DataFrame:
    """(key, cluster): the Ward hierarchy cut at k clusters (all points when fewer).

    The cut applies the n − k cheapest merges of the finished hierarchy (rounds do
    not merge in cost order) and labels points by connected component.  With fewer
    distinct vectors than k, only the first merges of equal points apply.
    """
    points = materialize(assign_ids(distinct_points(vectors, key), ["rep"], id_col="pid"))
    n = points.count()
    if n < k:
        return _merge_copies(vectors, points, key, k)
    merges = materialize(ward_merges(points.select("pid", "weight", "vec"), "pid", block_size))
    chosen = assign_ids(merges, ["cost", "a", "b"], id_col="_r").filter(F.col("_r") <= max(0, n - k))
    comps = connected_components(points.select(F.col("pid").alias("id")),
                                 chosen.select(F.col("a").alias("u"), F.col("b").alias("v")))
    labelled = points.join(comps, points["pid"] == comps["id"]).select("vec", F.col("component").alias("cluster"))
    return vectors.join(labelled, "vec").select(key, F.col("cluster").cast("int"))


def _merge_copies(vectors: DataFrame, points: DataFrame, key: str, k: int) -> DataFrame:
    """(key, cluster) when merging equal points alone leaves fewer than k clusters.

    Each later copy joins the first one, smallest keys first, until k clusters are left.
    """
    copies = vectors.join(points.select("vec", "rep", "pid"), "vec").select(key, "rep", "pid")
    later = assign_ids(copies.filter(F.col(key) != F.col("rep")), ["rep", key], id_col="_r")
    merges = points.agg(F.coalesce(F.sum("weight"), F.lit(0)).alias("n")).first()["n"] - k
    alone = -F.col("_r")  # no point has a negative number
    merged = later.withColumn("cluster", F.when(F.col("_r") <= merges, F.col("pid")).otherwise(alone))
    firsts = copies.filter(F.col(key) == F.col("rep")).withColumn("cluster", F.col("pid"))
    return merged.select(key, F.col("cluster").cast("int")).unionByName(firsts.select(key, F.col("cluster").cast("int")))


def weighted_micro_clusters(vectors: DataFrame, key: str, n_micro: int, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """k-means micro-clusters: (key, micro) assignments and (micro, weight, vec) centres."""
    labels, centres, _ = kmeans(vectors, key, n_micro, max_iter=50, seed=seed)
    spark = vectors.sparkSession
    sizes = labels.groupBy(F.col("cluster").alias("micro")).agg(F.count(F.lit(1)).alias("weight"))
    cents = spark.createDataFrame([(i, c) for i, c in enumerate(centres)], "micro int, vec array<double>")
    return labels.withColumnRenamed("cluster", "micro"), cents.join(sizes, "micro")


def ward_approx(vectors: DataFrame, key: str, k: int, n_micro: int = 2000, seed: int = 42,
                block_size: int = LAST_CLUSTERS) -> DataFrame:
    """Ward at k over weighted k-means micro-clusters (approximate for large corpora)."""
    assignment, micro = weighted_micro_clusters(vectors, key, n_micro, seed)
    micro = micro.select(F.col("micro").cast("long").alias("pid"), "weight", "vec")
    m = micro.count()
    merges = materialize(ward_merges(micro, "pid", block_size))
    chosen = assign_ids(merges, ["cost", "a", "b"], id_col="_r").filter(F.col("_r") <= max(0, m - k))
    comps = connected_components(micro.select(F.col("pid").alias("id")),
                                 chosen.select(F.col("a").alias("u"), F.col("b").alias("v")))
    return (assignment.join(comps, assignment["micro"] == comps["id"])
            .select(key, F.col("component").cast("int").alias("cluster")))


def paired_chunks(sides: DataFrame, block_size: int, fn, schema: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Run ``fn`` over every (query chunk, stored chunk) pair of every cell.

    ``sides`` has pid, vec, cell and role ('q' to search, 'd' to be found).  Each
    cell's rows of a role are cut into about ``block_size``-sized chunks by hash
    (no sort of a whole cell), so no group holds much more than 2 × block_size rows.
    """
    ship_package(sides.sparkSession)
    counts = sides.groupBy("cell", "role").agg(F.count(F.lit(1)).alias("n"))
    chunks = counts.select("cell", "role", F.greatest(F.lit(1), F.ceil(F.col("n") / block_size)).alias("chunks"))
    chunked = (sides.join(chunks, ["cell", "role"])
               .withColumn("chunk", F.pmod(F.xxhash64("pid"), F.col("chunks")).cast("int")).drop("chunks"))
    other_side = chunks.select("cell", F.when(F.col("role") == "q", "d").otherwise("q").alias("role"),
                               (F.col("chunks") - 1).alias("other_last"))
    fanned = (chunked.join(other_side, ["cell", "role"])
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("other_last").cast("int")))))
    group_q = F.when(F.col("role") == "q", F.col("chunk")).otherwise(F.col("other"))
    group_d = F.when(F.col("role") == "d", F.col("chunk")).otherwise(F.col("other"))
    grouped = fanned.select("pid", "vec", *extra, "role", "cell", group_q.alias("qc"), group_d.alias("dc"))
    return grouped.groupBy("cell", "qc", "dc").applyInPandas(fn, schema)


MAX_CELLS = 2000
COPIES = 16  # of a searched point, on average, at most
PLACED = 512  # points compared with all cells at once


def _slices(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``."""
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)


def with_cells(points: DataFrame, eps: float, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Add ``home``, the cell of each point, and ``cells``, all cells that may hold points within ``eps`` of it.

    A cell is what lies nearest to one of the points drawn as centres.  A point that is d from its own centre and
    e from another one is at least (e² − d²) / 2c from that one's cell, where c is the distance of the centres; so a search
    in ``cells`` finds every pair.  A large radius reaches most cells; there are fewer of them then, down to one.
    """
    ship_package(points.sparkSession)
    n = min(MAX_CELLS, points.count() // block_size + 1)
    drawn = [r["vec"] for r in points.orderBy(F.xxhash64("pid"), "pid").limit(n + 500).select("vec").collect()]  # the centres, and points to try them on
    if not drawn:
        return points.select("*", F.lit(0).alias("home"), F.array(F.lit(0)).alias("cells"))
    centres, tried = np.array(drawn[:n]), np.array(drawn[n:] or drawn)

    def reached(x: np.ndarray, c: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        x2, c2 = squares(x), squares(c)
        apart = screened(x, c, x2, c2)
        home = apart.argmin(axis=1)
        between = distances(c, c)
        spare = apart - apart.min(axis=1)[:, None] - 2 * eps * between[home]
        return home, spare <= 1e-9 * (x2 + c2.max())[:, None]

    while len(centres) > 1 and reached(tried, centres)[1].sum(axis=1).mean() > COPIES:
        centres = centres[:len(centres) // 2]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches, PLACED):
            home, near = reached(vectors_of(batch), centres)
            ends = pa.array(np.concatenate([[0], near.sum(axis=1).cumsum()]), pa.int32())
            cells = pa.ListArray.from_arrays(ends, pa.array(np.nonzero(near)[1], pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(home, pa.int32()), cells], [*batch.schema.names, "home", "cells"])

    schema = T.StructType([*points.schema.fields, T.StructField("home", T.IntegerType()), T.StructField("cells", T.ArrayType(T.IntegerType()))])
    return points.mapInArrow(run, schema)


def cell_sides(points: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows (pid, vec, ..., cell, role) for an exact search of ``points`` among ``stored``, both from :func:`with_cells`."""
    kept = stored.withColumn("cell", F.col("home")).withColumn("role", F.lit("d"))
    searched = points.withColumn("cell", F.explode("cells")).withColumn("role", F.lit("q"))
    return kept.unionByName(searched).drop("home", "cells")


def _distances(pdf: pd.DataFrame, radii: list[float]) -> tuple[pd.DataFrame, pd.DataFrame, np.ndarray]:
    """Searched and stored points of a group, and their distances; a point is infinitely far from itself."""
    queries = pdf[pdf["role"] == "q"].reset_index(drop=True)
    data = pdf[pdf["role"] == "d"].reset_index(drop=True)
    if queries.empty or data.empty:
        return queries, data, np.full((len(queries), len(data)), np.inf)
    apart = distances(matrix(queries), matrix(data), radii)
    apart[queries["pid"].to_numpy()[:, None] == data["pid"].to_numpy()[None, :]] = np.inf
    return queries, data, apart


def _within(pdf: pd.DataFrame, eps: float):
    queries, data, apart = _distances(pdf, [eps])
    return queries, data, apart <= eps


def _neighbour_weights(eps: float):
    """Per searched point: total weight of the other stored points within eps."""
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        queries, data, near = _within(pdf, eps)
        if not near.any():
            return pd.DataFrame({"pid": [], "near": []})
        sums = near.astype(np.int64) @ data["weight"].to_numpy(dtype=np.int64)
        keep = sums > 0
        return pd.DataFrame({"pid": queries["pid"].to_numpy()[keep], "near": sums[keep]})
    return fn


def _core_links(eps: float):
    """Within one group: star edges of the local components among cores, and one
    link (``border`` true) from each non-core point to each adjacent local core component."""
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        queries, data, near = _within(pdf, eps)
        return _links(queries["pid"].to_numpy(), data["pid"].to_numpy(), near, queries["core"].to_numpy(dtype=bool))
    return fn


def _links_by_radius(radii: list[float]):
    """The links of :func:`_core_links` for each of several radii; a point is a core from its ``reach`` on."""
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        queries, data, apart = _distances(pdf, radii)
        q_reach, d_reach = queries["reach"].to_numpy(dtype=float), data["reach"].to_numpy(dtype=float)
        found = [_links(queries["pid"].to_numpy(), data["pid"].to_numpy(), (apart <= r) & (d_reach <= r)[None, :], q_reach <= r)
                 .assign(radius=i) for i, r in enumerate(radii)]
        return pd.concat(found, ignore_index=True)[["radius", "p", "q", "border"]]
    return fn


def _links(queries: np.ndarray, data: np.ndarray, near: np.ndarray, is_core_q: np.ndarray) -> pd.DataFrame:
    """Links between searched points and the cores near them."""
    empty = pd.DataFrame({"p": np.zeros(0, np.int64), "q": np.zeros(0, np.int64), "border": np.zeros(0, bool)})
    if not near.any():
        return empty
    qi, dj = np.nonzero(near)
    pids = np.unique(np.concatenate([queries, data]))
    q_node, d_node = np.searchsorted(pids, queries), np.searchsorted(pids, data)
    core_edge = is_core_q[qi]
    roots = local_roots(len(pids), q_node[qi[core_edge]], d_node[dj[core_edge]])
    out = []
    linked = np.unique(np.concatenate([q_node[qi[core_edge]], d_node[dj[core_edge]]]))
    star = linked[roots[linked] != linked]
    if len(star):
        out.append(pd.DataFrame({"p": pids[star], "q": pids[roots[star]], "border": np.zeros(len(star), bool)}))
    border = ~core_edge
    if border.any():
        pairs = np.unique(np.stack([q_node[qi[border]], roots[d_node[dj[border]]]], axis=1), axis=0)
        out.append(pd.DataFrame({"p": pids[pairs[:, 0]], "q": pids[pairs[:, 1]],
                                 "border": np.ones(len(pairs), bool)}))
    return pd.concat(out, ignore_index=True) if out else empty


# --------------------------------------------------------------------------- approximate neighbours

def _cell_topk(k: int):
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        queries, data = pdf[pdf["role"] == "q"], pdf[pdf["role"] == "d"].sort_values("pid")
        if queries.empty or data.empty:
            return pd.DataFrame({"pid": [], "npid": [], "distance": []})
        search = Nearest({"pid": queries["pid"].to_numpy(), "vec": matrix(queries)}, k)
        search.see({"pid": data["pid"].to_numpy(), "vec": matrix(data)})
        rows, places = np.nonzero(np.isfinite(search.distance))
        return pd.DataFrame({"pid": queries["pid"].to_numpy()[rows], "npid": search.found[rows, places], "distance": search.distance[rows, places]})
    return fn


def approx_neighbour_points(points: DataFrame, k: int, probes: int = 3, cells: int | None = None,
                            block_size: int = DEFAULT_BLOCK_SIZE, seed: int = 42) -> DataFrame:
    """(pid, npid, distance): up to k approximate nearest other points of every point.

    Inverted-file search: points are grouped into about √n k-means cells; each
    point is stored in its nearest cell and searched in its ``probes`` nearest
    cells.  Within a cell, queries and stored points are cut into chunks of at
    most ``block_size`` and every (query chunk, stored chunk) pair is one bounded
    task, so the work is about probes × n^1.5 distance evaluations instead of n².
    Returned distances are exact.
    """
    spark = points.sparkSession
    ship_package(spark)
    n = points.count()
    if n < 2:
        return points.sparkSession.createDataFrame([], "pid long, npid long, distance double")
    cells = cells or max(2, int(round(n ** 0.5)))
    model = KMeans(k=min(cells, n), maxIter=20, seed=seed, featuresCol="features").fit(
        points.select(array_to_vector("vec").alias("features")))
    centres = np.array([np.asarray(c, dtype=float) for c in model.clusterCenters()])  # about √n × d
    shared = spark.sparkContext.broadcast(centres)
    n_probe = min(probes, len(centres))

    def nearest_cells(batches):
        c = shared.value
        for pdf in batches:
            x = matrix(pdf)
            d = screened(x, c, squares(x), squares(c)) if len(pdf) else np.zeros((0, len(c)))
            order = np.argsort(d, axis=1)[:, :n_probe]
            yield pd.DataFrame({"pid": pdf["pid"].to_numpy(), "cells": [list(map(int, o)) for o in order]})

    routed = materialize(points.select("pid", "vec").mapInPandas(nearest_cells, "pid long, cells array<int>")
                         .join(points.select("pid", "vec"), "pid"))
    stored = routed.select("pid", "vec", F.col("cells")[0].alias("cell"), F.lit("d").alias("role"))
    queried = routed.select("pid", "vec", F.explode("cells").alias("cell"), F.lit("q").alias("role"))
    cand = paired_chunks(stored.unionByName(queried), block_size, _cell_topk(k),
                         "pid long, npid long, distance double")
    best = cand.dropDuplicates(["pid", "npid"])
    ranked = best.withColumn("_r", F.row_number().over(Window.partitionBy("pid").orderBy("distance", "npid")))
    return ranked.filter(F.col("_r") <= k).drop("_r")


def approx_nearest_neighbours(vectors: DataFrame, key: str, k: int, probes: int = 3,
                              block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """(key, rank, neighbour, distance): up to k approximate nearest other keys, exact distances.

    Keys sharing a vector are each other's nearest neighbours at distance 0; the
    rest come from the inverted-file search over distinct vectors.
    """
    points = materialize(assign_ids(distinct_points(vectors, key), ["rep"], id_col="pid"))
    near = approx_neighbour_points(points.select("pid", "vec"), k, probes, block_size=block_size)
    members = vectors.join(points.select("vec", "pid"), "vec").select("pid", F.col(key).alias("member"))
    limited = smallest_per_group(members, "pid", "member", k + 1)
    twins = limited.select("pid", F.lit(0.0).alias("distance"), F.col("member").alias("neighbour"))
    others = near.join(limited.withColumnRenamed("pid", "npid"), "npid").select(
        "pid", "distance", F.col("member").alias("neighbour"))
    owners = members.select("pid", F.col("member").alias(key))
    candidates = owners.join(twins.unionByName(others), "pid").filter(F.col("neighbour") != F.col(key))
    ranked = candidates.withColumn("rank", F.row_number().over(
        Window.partitionBy(key).orderBy("distance", "neighbour")))
    return ranked.filter(F.col("rank") <= k).select(key, F.col("rank").cast("int"), "neighbour", "distance")
