"""Clustering the justification corpus: k-means, bisecting k-means, density
clustering and Ward over LSA vectors, with model selection and cluster profiles.

Profiles map back to the corpus: sizes, the heaviest terms of each centroid in
term space (centroid · Vᵀ), example texts first seen first, and members.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trilha.operators import cluster as C
from trilha.operators import evaluate as E
from trilha.operators import features as X
from trilha.operators import kmeans as M
from trilha.operators.blocks import distances, matrix
from trilha.operators.keys import materialize
from trilha.plans.corpus import DOC, CorpusFeatures
from trilha.sources.tables import TableStore, write_snapshot

KMEANS_K = 52
BISECTING_K = 42
WARD_K = 57
DENSITY_RADIUS = 0.075
DENSITY_MIN_SAMPLES = 99
NEIGHBOURS = 99
SEED = 42
SWEEP_ITERATIONS = 100
FINAL_ITERATIONS = 200


def labelled_points(vectors: DataFrame, labels: DataFrame) -> DataFrame:
    return vectors.join(labels, DOC).select(F.col(DOC), F.col("cluster").cast("int"), "vec")


@dataclass(frozen=True)
class Scores:
    inertia: float | None
    silhouette: float | None
    calinski_harabasz: float | None
    davies_bouldin: float | None


def score(points: DataFrame, exclude_noise: bool = False) -> Scores:
    """All scores over every point, the silhouette by plain distance between points."""
    if exclude_noise:
        points = points.filter(F.col("cluster") >= 0)
    points = materialize(points)
    return _scores(E.cluster_stats(points), E.silhouette(points).first()["silhouette"])


def _scores(stats, silhouette: float | None) -> Scores:
    return Scores(float(stats["within"].sum()) if len(stats) else None, silhouette,
                  E.calinski_harabasz_from(stats), E.davies_bouldin_from(stats))


def scores_frame(spark, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "k int, inertia double, silhouette double, calinski_harabasz double, "
                                       "davies_bouldin double")


def search_range(features: CorpusFeatures) -> list[int]:
    r = features.k_range().first()
    return list(range(max(2, int(r["k_min"])), int(r["k_max"]) + 1))


def sweep(features: CorpusFeatures, algorithm: str, ks: list[int] | None = None,
          max_iter: int = SWEEP_ITERATIONS) -> DataFrame:
    """(k, inertia, silhouette, calinski_harabasz, davies_bouldin) for every k searched.

    k-means moves the centres of all k in the same scans; bisecting k-means grows one
    hierarchy, whose first splits give the clusters of every k.  The silhouette of a sweep is the
    one over squared distances, which takes one pass over all documents.
    """
    ks = ks or search_range(features)
    if algorithm != "kmeans":
        return sweep_and_fit_bisecting(features, max(ks), ks, max_iter)[0]
    points = M.weighted_points(features.lsa)
    centres = M.kmeans_for_each(points, ks, max_iter, SEED)
    return _sweep_scores(points, lambda x: ((k, M.squared_distances(x, c).argmin(axis=1)) for k, c in centres.items()))


def _sweep_scores(points: DataFrame, labels: Callable[[np.ndarray], M.Labels]) -> DataFrame:
    scores = {k: _scores(stats, silhouette) for k, (stats, silhouette) in M.cluster_profiles(points, labels).items()}
    return scores_frame(points.sparkSession, [(k, s.inertia, s.silhouette, s.calinski_harabasz, s.davies_bouldin)
                                              for k, s in sorted(scores.items())])


def sweep_and_fit_bisecting(features: CorpusFeatures, final_k: int, ks: list[int] | None = None,
                            max_iter: int = SWEEP_ITERATIONS) -> tuple[DataFrame, DataFrame]:
    """One bisecting hierarchy grown to max(final_k, largest searched k): the sweep table
    over ``ks`` and the labels at ``final_k`` (each split extends the previous partition,
    so every k of the sweep and the final fit are prefixes of the same run).  A k above the
    number of clusters that can be made has no row."""
    ks = ks or search_range(features)
    points = M.weighted_points(features.lsa)
    splits, _, _ = M.bisect(points, max(final_k, max(ks)), max_iter, SEED)
    made = [k for k in ks if k <= len(splits) + 1]
    table = _sweep_scores(points, lambda x: ((k, M.split_labels(x, splits[:k - 1])) for k in made))
    return table, M.label(features.lsa, DOC, lambda x: M.split_labels(x, splits[:final_k - 1]))


def best_k(sweep_table: DataFrame) -> DataFrame:
    """(criterion, k, value): best silhouette, best Calinski-Harabasz, lowest Davies-Bouldin;
    ties go to the smaller k."""
    picks = [("silhouette", F.col("silhouette").desc()), ("calinski_harabasz", F.col("calinski_harabasz").desc()),
             ("davies_bouldin", F.col("davies_bouldin").asc())]
    frames = [sweep_table.filter(F.col(c).isNotNull()).orderBy(order, F.col("k").asc()).limit(1)
              .select(F.lit(c).alias("criterion"), "k", F.col(c).alias("value")) for c, order in picks]
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


def cluster_sizes(labels: DataFrame) -> DataFrame:
    return labels.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))


def cluster_top_terms(features: CorpusFeatures, labels: DataFrame, n: int = 10,
                      exclude_noise: bool = True) -> DataFrame:
    """(cluster, rank, term, loading): heaviest terms of each centroid mapped back by Vᵀ."""
    points = labelled_points(features.lsa, labels)
    if exclude_noise:
        points = points.filter(F.col("cluster") >= 0)
    cents = E.centroids(points).select("cluster", "centroid").collect()  # one row per cluster
    model = features.lsa_model
    rows = []
    for c in cents:
        loading = model.loadings @ np.asarray(c["centroid"], dtype=float)
        order = sorted(range(len(model.terms)), key=lambda i: (-loading[i], model.terms[i]))[:n]
        rows += [(int(c["cluster"]), rank + 1, model.terms[i], float(loading[i])) for rank, i in enumerate(order)]
    return points.sparkSession.createDataFrame(rows, "cluster int, rank int, term string, loading double")


def cluster_examples(features: CorpusFeatures, labels: DataFrame, n: int = 20,
                     exclude_noise: bool = True) -> DataFrame:
    """(cluster, rank, texto): up to n distinct texts per cluster, ordered by the smallest
    process id carrying each."""
    docs = features.documents.join(labels, DOC)
    if exclude_noise:
        docs = docs.filter(F.col("cluster") >= 0)
    firsts = docs.groupBy("cluster", "texto").agg(F.min(DOC).alias("_first"))
    chosen = C.smallest_per_group(firsts, "cluster", "_first", n)  # never sorts a whole cluster at once
    w = Window.partitionBy("cluster").orderBy("_first")
    return (chosen.withColumn("rank", F.row_number().over(w))
            .select("cluster", F.col("rank").cast("int"), "texto"))


def cluster_phrases(features: CorpusFeatures, labels: DataFrame, n: int = 20, seed: int = SEED) -> DataFrame:
    """(cluster, size, texto): up to n distinct texts of each cluster, drawn at random, and its number of documents.

    The texts with the smallest seeded hashes are drawn, so each is equally likely, and the
    same texts come out under any partitioning.
    """
    docs = materialize(features.documents.join(labels.select(DOC, "cluster"), DOC))
    draw = F.struct(F.xxhash64(F.lit(seed), "texto").alias("hash"), "texto")
    drawn = C.smallest_per_group(docs.select("cluster", "texto").distinct().withColumn("_draw", draw), "cluster", "_draw", n)
    return drawn.join(cluster_sizes(docs), "cluster").select("cluster", "size", "texto")


class TextClassifier:
    """The k-means clusters of a corpus, stored with all that is needed to sort further texts into them.

    The terms with their weights and directions, the centres, and the labelled documents are fitted and
    written together when they are first needed; later uses read them.
    """

    def __init__(self, store: TableStore, fit_on: Callable[[], CorpusFeatures]):
        store.append("kmeans", lambda: self._fitted(fit_on()))
        self.terms, self.centres, self.documents = (store.appended("kmeans", name) for name in ("terms", "centres", "documents"))

    @staticmethod
    def _fitted(features: CorpusFeatures) -> dict[str, DataFrame]:
        spark, model = features.lsa.sparkSession, features.lsa_model
        labels, centres, _ = C.kmeans(features.lsa, DOC, KMEANS_K, FINAL_ITERATIONS, SEED)
        loadings = spark.createDataFrame(list(zip(model.terms, model.loadings.tolist(), strict=True)), "term string, loading array<double>")
        return {"terms": X.idf(features.kept, features.n_docs).join(loadings, "term"), "centres": centres_table(spark, centres),
                "documents": features.documents.join(labels, DOC).select(DOC, "texto", "cluster")}

    def classify(self, docs: DataFrame) -> DataFrame:
        """(id, texto, cluster) of new documents: the cluster of a known document with the same text, else of the nearest centre.

        Words that are not among the terms are ignored; equally near centres give the smallest number.
        """
        terms = self.terms.orderBy("term").collect()  # the vocabulary
        centres = np.array([r["centre"] for r in self.centres.orderBy("cluster").collect()])
        model = X.LsaModel([r["term"] for r in terms], np.array([r["loading"] for r in terms]), np.zeros(0))
        weights = X.tfidf(X.document_terms(docs, DOC, "texto"), self.terms.select("term", "idf"), DOC)

        def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for pdf in batches:
                found = distances(matrix(pdf), centres).argmin(axis=1) if len(pdf) else []
                yield pd.DataFrame({DOC: pdf[DOC], "nearest": found})

        placed = X.project(weights, docs, DOC, model).mapInPandas(nearest, f"{DOC} string, nearest int")
        known = self.documents.groupBy("texto").agg(F.min("cluster").alias("known"))
        return (docs.join(placed, DOC).join(known, "texto", "left")
                .select(DOC, "texto", F.coalesce("known", "nearest").alias("cluster")))


def cluster_members(features: CorpusFeatures, labels: DataFrame) -> DataFrame:
    return (labels.filter(F.col("cluster") != -1).join(features.documents, DOC)
            .select("cluster", DOC, "texto"))


def write_outputs(out_dir: str, **tables: DataFrame) -> dict[str, DataFrame]:
    return {name: write_snapshot(df, f"{out_dir.rstrip('/')}/{name}") for name, df in tables.items()}


def scores_table(spark, s: Scores) -> DataFrame:
    return spark.createDataFrame([(s.inertia, s.silhouette, s.calinski_harabasz, s.davies_bouldin)],
                                 "inertia double, silhouette double, calinski_harabasz double, "
                                 "davies_bouldin double")


def centres_table(spark, centres: list[list[float]]) -> DataFrame:
    return spark.createDataFrame([(i, c) for i, c in enumerate(centres)], "cluster int, centre array<double>")
