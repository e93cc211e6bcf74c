"""Model selection and the text-clustering pipelines on the smallest tables."""

from __future__ import annotations

from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from trilha.jobs import clustering
from trilha.jobs.text import features_from
from trilha.operators.features import LsaModel
from trilha.plans import clustering as P


def test_best_k_takes_the_smaller_of_equals(spark):
    table = P.scores_frame(spark, [(2, 9.0, 0.5, 10.0, 0.7), (3, 5.0, 0.8, 12.0, 0.6), (4, 4.0, 0.8, 11.0, 0.6),
                                   (5, 3.0, None, None, None)])
    got = {(r["criterion"], r["k"], r["value"]) for r in P.best_k(table).collect()}
    assert got == {("silhouette", 3, 0.8), ("calinski_harabasz", 3, 12.0), ("davies_bouldin", 3, 0.6)}


@pytest.mark.parametrize("algorithm", ["kmeans", "bisecting"])
def test_sweep_scores_each_k(spark, small_dir, algorithm):
    rows = sorted(P.sweep(features_from(spark, small_dir), algorithm, [2, 4]).collect())
    assert [r["k"] for r in rows] == [2, 4]
    assert rows[0]["inertia"] > rows[1]["inertia"] > 0
    assert all(-1 <= r["silhouette"] <= 1 for r in rows)


def test_ward_pipeline_counts_every_document(spark, small_dir):
    documents = features_from(spark, small_dir).documents.count()
    sizes = [r["size"] for r in clustering.ward_text_clustering(spark, small_dir).collect()]
    assert sum(sizes) == documents and len(sizes) == min(P.WARD_K, documents)


@pytest.fixture()
def corpus(spark):
    """Two clusters and a noise document, made up for the test."""
    rows = [("1", "bb aa", [1.0, 0.0], 0), ("2", "aa", [1.0, 0.0], 0), ("3", "bb aa", [0.6, 0.8], 0), ("4", "cc", [0.0, 1.0], 1),
            ("5", "zz", [0.0, 0.0], -1)]
    table = spark.createDataFrame(rows, "id_processo string, texto string, vec array<double>, cluster int")
    model = LsaModel(["aa", "bb", "cc"], np.array([[0.8, 0.1], [0.8, 0.2], [0.0, 0.9]]), np.zeros(2))
    return SimpleNamespace(documents=table.select("id_processo", "texto"), lsa=table.select("id_processo", "vec"), lsa_model=model,
                           labels=table.select("id_processo", "cluster"))


def test_cluster_profiles_hand_worked(corpus):
    assert sorted(map(tuple, P.cluster_sizes(corpus.labels).collect())) == [(-1, 1), (0, 3), (1, 1)]
    assert sorted(map(tuple, P.cluster_members(corpus, corpus.labels).collect())) == [
        (0, "1", "bb aa"), (0, "2", "aa"), (0, "3", "bb aa"), (1, "4", "cc")]
    terms = {(r["cluster"], r["rank"]): (r["term"], round(r["loading"], 4)) for r in P.cluster_top_terms(corpus, corpus.labels, n=2).collect()}
    # the centre of cluster 0 is (2.6, 0.8) / 3
    assert terms == {(0, 1): ("bb", 0.7467), (0, 2): ("aa", 0.72), (1, 1): ("cc", 0.9), (1, 2): ("bb", 0.2)}
    examples = sorted(map(tuple, P.cluster_examples(corpus, corpus.labels).collect()))
    assert examples == [(0, 1, "bb aa"), (0, 2, "aa"), (1, 1, "cc")]


def test_a_profile_finds_the_labels_once(spark, corpus, scratch):
    found = spark.sparkContext.accumulator(0)

    def count(cluster: int) -> int:
        found.add(1)
        return cluster

    labels = corpus.labels.withColumn("cluster", F.udf(count, "int")("cluster"))
    sizes = clustering._profile(spark, corpus, labels, f"{scratch}/out", exclude_noise=False).collect()
    assert sorted(map(tuple, sizes)) == [(-1, 1), (0, 3), (1, 1)]
    assert found.value == 5


def test_density_summary_hand_worked(spark, scratch):
    rows = [(i, [float(v), 0.0]) for i, v in enumerate([0, 0.5, 1, 1.1, 2.2, 50, 51, 52, 53, 99])]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>").write.parquet(f"{scratch}/embeddings.parquet")
    got = clustering.density_summary(spark, scratch).first()
    assert (got["clusters"], got["noise"], got["cores"]) == (1, 5, 4)  # the first four are close to each other, and the fifth to one of them only


def test_phrases_are_drawn_evenly_and_alike(spark):
    rows = [(f"{i}", f"t{i % 60:02d}" if i < 400 else "often") for i in range(1000)]
    docs = spark.createDataFrame(rows, "id_processo string, texto string")
    labels = docs.selectExpr("id_processo", "0 as cluster")
    drawn = Counter()
    for seed in range(12):
        got = P.cluster_phrases(SimpleNamespace(documents=docs), labels, 20, seed).collect()
        assert len(got) == len({r["texto"] for r in got}) == 20 and {r["size"] for r in got} == {1000}
        drawn.update(r["texto"] for r in got)
    assert max(drawn.values()) <= 9 and len(drawn) > 50  # each of 61 texts is expected about four times
    again = P.cluster_phrases(SimpleNamespace(documents=docs.repartition(7)), labels, 20, 11).collect()
    assert sorted(again) == sorted(got)


def test_new_texts_join_stored_clusters(spark, small_dir, monkeypatch):
    first = {r["id_processo"]: r for r in clustering.classify_new_justifications(spark, small_dir).collect()}
    monkeypatch.setattr(P.C, "kmeans", lambda *a: pytest.fail("fitted again"))
    assert {r["id_processo"]: r for r in clustering.classify_new_justifications(spark, small_dir).collect()} == first
    known = {r["texto"]: r["cluster"] for r in first.values() if not r["novo"]}
    classifier = P.TextClassifier(clustering.table_store(spark, small_dir, "stop_words", "lemma_forms"), None)
    texts = [*sorted(known)[:30], "xyzzy", sorted(known)[0] + " xyzzy"]
    new = spark.createDataFrame([(f"n{i}", t) for i, t in enumerate(texts)], "id_processo string, texto string")
    got = {r["texto"]: r["cluster"] for r in classifier.classify(new).collect()}
    assert all(got[t] == known[t] for t in texts[:30])
    assert got[texts[-1]] == known[texts[0]]  # unknown words are ignored
    assert 0 <= got["xyzzy"] < P.KMEANS_K
