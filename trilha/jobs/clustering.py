"""Text-clustering and cluster-evaluation jobs.

Corpus jobs read the trip feed and the word lists; evaluation jobs read the
``embeddings`` table (vectors with given labels).  End-to-end pipelines write
their labels, examples, top terms and scores under a fresh folder in the
session's shared checkpoint folder and return the cluster sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trilha.jobs.text import features_from
from trilha.jobs.warehouse import table_store
from trilha.operators import cluster as C
from trilha.operators import evaluate as E
from trilha.plans import clustering as P
from trilha.plans.corpus import DOC
from trilha.plans.mining import Justifications, corpus_documents, write_corpus
from trilha.session import new_work_dir
from trilha.sources.exports import read_export
from trilha.sources.feeds import TRIP_COLUMNS, read_table

EMBEDDING_RADIUS = 1.15
EMBEDDING_MIN_SAMPLES = 4


def labelled_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    emb = read_table(spark, data_dir, "embeddings")
    return E.modal_length_points(emb, "embedding", "label", "vec_id")


def cluster_inertia(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.inertia(labelled_embeddings(spark, data_dir))


def silhouette_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.silhouette(labelled_embeddings(spark, data_dir))


def silhouette_score_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.silhouette_sampled(labelled_embeddings(spark, data_dir), "vec_id", 40_000, 42)


def calinski_harabasz_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.calinski_harabasz(labelled_embeddings(spark, data_dir))


def davies_bouldin_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.davies_bouldin(labelled_embeddings(spark, data_dir))


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.cluster_sizes(labelled_embeddings(spark, data_dir))


def density_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    emb = read_table(spark, data_dir, "embeddings")
    points = E.modal_length_points(emb, "embedding", None, "vec_id").select("vec_id", "vec")
    labels = C.dbscan(points, "vec_id", EMBEDDING_RADIUS, EMBEDDING_MIN_SAMPLES)
    return labels.agg(F.count_distinct(F.when(F.col("cluster") >= 0, F.col("cluster"))).alias("clusters"),
                      F.count_if(F.col("cluster") == -1).alias("noise"),
                      F.count_if("is_core").alias("cores"))


def _lsa(spark: SparkSession, data_dir: str):
    features = features_from(spark, data_dir)
    return features, features.lsa


def kmeans_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    features, vectors = _lsa(spark, data_dir)
    labels, centres, _ = C.kmeans(vectors, DOC, P.KMEANS_K, P.FINAL_ITERATIONS, P.SEED)
    return labels.join(P.centres_table(spark, centres), "cluster").select(DOC, "cluster", "centre")


def bisecting_kmeans_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    features, vectors = _lsa(spark, data_dir)
    labels, centres, _ = C.bisecting_kmeans(vectors, DOC, P.BISECTING_K, P.FINAL_ITERATIONS, P.SEED)
    return labels.join(P.centres_table(spark, centres), "cluster").select(DOC, "cluster", "centre")


def sweep_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.sweep(features_from(spark, data_dir), "kmeans")


def sweep_bisecting_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.sweep(features_from(spark, data_dir), "bisecting")


def best_k(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.best_k(P.sweep(features_from(spark, data_dir), "kmeans"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    _, vectors = _lsa(spark, data_dir)
    return C.nearest_neighbours(vectors, DOC, P.NEIGHBOURS)


def approx_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    _, vectors = _lsa(spark, data_dir)
    return C.approx_nearest_neighbours(vectors, DOC, 10, probes=16)


def k_distance_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    _, vectors = _lsa(spark, data_dir)
    return C.k_distance_curve(vectors, DOC)


def k_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    _, vectors = _lsa(spark, data_dir)
    return C.k_distance_quantiles(vectors, DOC)


def _density_labels(features) -> DataFrame:
    return C.dbscan(features.lsa, DOC, P.DENSITY_RADIUS, P.DENSITY_MIN_SAMPLES)


def dbscan_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return _density_labels(features_from(spark, data_dir))


def cluster_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    features = features_from(spark, data_dir)
    return P.cluster_top_terms(features, _density_labels(features))


def cluster_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    features = features_from(spark, data_dir)
    return P.cluster_examples(features, _density_labels(features))


def cluster_members(spark: SparkSession, data_dir: str) -> DataFrame:
    features = features_from(spark, data_dir)
    return P.cluster_members(features, _density_labels(features))


def ward_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    _, vectors = _lsa(spark, data_dir)
    return C.ward(vectors, DOC, P.WARD_K)


def ward_clusters_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    _, vectors = _lsa(spark, data_dir)
    return C.ward_approx(vectors, DOC, P.WARD_K)


def _profile(spark, features, labels: DataFrame, out: str, exclude_noise: bool, top_terms: bool = True):
    labels = P.write_outputs(out, labels=labels.select(DOC, "cluster"))["labels"]  # found once, read by every table below
    scores = P.score(P.labelled_points(features.lsa, labels), exclude_noise=exclude_noise)
    tables = {"examples": P.cluster_examples(features, labels, exclude_noise=exclude_noise), "scores": P.scores_table(spark, scores)}
    if top_terms:
        tables["top_terms"] = P.cluster_top_terms(features, labels, exclude_noise=exclude_noise)
    P.write_outputs(out, **tables)
    return P.cluster_sizes(labels)


def kmeans_text_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus → TF-IDF → LSA → k sweep → final k-means at 52 → profile; returns sizes."""
    features = features_from(spark, data_dir)
    out = new_work_dir(spark, "kmeans-text")
    write_corpus(features.justifications.preprocessed, f"{out}/corpus")
    P.write_outputs(out, sweep=P.sweep(features, "kmeans"))
    labels, _, _ = C.kmeans(features.lsa, DOC, P.KMEANS_K, P.FINAL_ITERATIONS, P.SEED)
    return _profile(spark, features, labels, out, exclude_noise=False)


def bisecting_text_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    features = features_from(spark, data_dir)
    out = new_work_dir(spark, "bisecting-text")
    write_corpus(features.justifications.preprocessed, f"{out}/corpus")
    sweep, labels = P.sweep_and_fit_bisecting(features, P.BISECTING_K, max_iter=P.FINAL_ITERATIONS)
    P.write_outputs(out, sweep=sweep)
    return _profile(spark, features, labels, out, exclude_noise=False)


def dbscan_text_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    features = features_from(spark, data_dir)
    out = new_work_dir(spark, "dbscan-text")
    write_corpus(features.justifications.preprocessed, f"{out}/corpus")
    P.write_outputs(out, k_distance=C.k_distance_curve(features.lsa, DOC))
    labels = _density_labels(features)
    return _profile(spark, features, labels, out, exclude_noise=False)


def ward_text_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    features = features_from(spark, data_dir)
    out = new_work_dir(spark, "ward-text")
    write_corpus(features.justifications.preprocessed, f"{out}/corpus")
    labels = C.ward(features.lsa, DOC, P.WARD_K)
    return _profile(spark, features, labels, out, exclude_noise=False, top_terms=True)


def ward_cluster_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts drawn at random from each Ward cluster, for a person to read and name it."""
    features, vectors = _lsa(spark, data_dir)
    return P.cluster_phrases(features, C.ward(vectors, DOC, P.WARD_K))


RADII = [0.025, 0.05, 0.075, 0.1, 0.125, 0.15]


def sweep_density_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density clusterings over a range of radii; the curve of distances that tells cores is written to a new folder."""
    _, vectors = _lsa(spark, data_dir)
    table, reach = C.density_sweep(vectors, DOC, RADII, P.DENSITY_MIN_SAMPLES)
    P.write_outputs(new_work_dir(spark, "density-sweep"), curve=C.distance_curve(reach.filter("distance is not null")))
    return table


def classify_new_justifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """The known urgent justifications and those of the raw exports, with their k-means cluster.

    The clusters are fitted once per delivery and stored; new texts never change them.
    """
    lists = [read_table(spark, data_dir, name) for name in ("stop_words", "lemma_forms")]
    classifier = P.TextClassifier(table_store(spark, data_dir, "stop_words", "lemma_forms"), lambda: features_from(spark, data_dir))
    records, _ = read_export(read_table(spark, data_dir, "export_chunks"), TRIP_COLUMNS)
    new = corpus_documents(Justifications(records, *lists).preprocessed).join(classifier.documents, DOC, "left_anti")
    return (classifier.documents.select(DOC, "texto", F.lit(False).alias("novo"), "cluster")
            .unionByName(classifier.classify(new).select(DOC, "texto", F.lit(True).alias("novo"), "cluster")))
