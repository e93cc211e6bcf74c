"""Text features: document-term counts, TF-IDF, unit rows and latent semantic analysis.

Long form ``(doc, term, value)`` is the working representation; the document
frequency of a term is one ``groupBy``.  LSA needs the right singular vectors of
the (uncentred) TF-IDF matrix X, i.e. the top eigenvectors of the Gram matrix
XᵀX.  Each partition accumulates a partial Gram matrix over its own documents
with NumPy (no per-document pair rows), Spark sums the partials line by line, and only
the m × m model (m = kept vocabulary, bounded by the document-frequency floor)
reaches the driver for the eigen-decomposition.  Projection is a partition-local
matrix product against the broadcast m × r loadings.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trilha.session import ship_package

MIN_TERM_LETTERS = 2


def document_terms(docs: DataFrame, doc: str, text: str) -> DataFrame:
    """(doc, term, count) for every word of two or more letters."""
    words = docs.select(doc, F.explode(F.split(text, " ")).alias("term"))
    return (words.filter(F.length("term") >= MIN_TERM_LETTERS).groupBy(doc, "term")
            .agg(F.count(F.lit(1)).alias("count")))


def kept_terms(doc_terms: DataFrame, doc: str, n_docs: int, min_df: float, max_df: float) -> DataFrame:
    """(term, df) for terms whose document share df / n lies in [min_df, max_df]."""
    share = F.col("df") / F.lit(float(n_docs))
    return (doc_terms.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
            .filter((share >= min_df) & (share <= max_df)))


def term_counts(doc_terms: DataFrame, kept: DataFrame) -> DataFrame:
    return doc_terms.join(kept.select("term"), "term").select(*[c for c in doc_terms.columns])


def unit_rows(df: DataFrame, doc: str, value: str, out: str) -> DataFrame:
    """Divide each document's values by their Euclidean norm (a zero row stays zero)."""
    whole = Window.partitionBy(doc).orderBy("term").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    norm = F.sqrt(F.sum(F.col(value) * F.col(value)).over(whole))  # summed in one order, so equal documents get equal rows
    return df.withColumn(out, F.when(norm > 0, F.col(value) / norm).otherwise(F.lit(0.0)))


def idf(kept: DataFrame, n_docs: int) -> DataFrame:
    """(term, idf) with idf = ln((1 + n) / (1 + df)) + 1."""
    return kept.select("term", (F.log((F.lit(1.0) + n_docs) / (F.lit(1.0) + F.col("df"))) + 1.0).alias("idf"))


def tfidf(counts: DataFrame, idf: DataFrame, doc: str) -> DataFrame:
    """count × idf, then unit rows; terms without an idf are ignored."""
    raw = counts.join(idf, "term").withColumn("_raw", F.col("count") * F.col("idf"))
    return unit_rows(raw, doc, "_raw", "weight").select(doc, "term", "weight")


def k_range(counts: DataFrame, doc: str) -> DataFrame:
    """k0 = ⌊docs × terms / non-zero cells⌋; search ⌊k0 / 2⌋ to 3 k0."""
    shape = counts.agg(F.count_distinct(doc).alias("n"), F.count_distinct("term").alias("m"),
                       F.count(F.lit(1)).alias("z"))
    k0 = F.floor(F.col("n") * F.col("m") / F.col("z")).cast("long")
    return shape.select(k0.alias("k0")).select("k0", F.floor(F.col("k0") / 2).cast("long").alias("k_min"),
                                               (F.col("k0") * 3).alias("k_max"))


# --------------------------------------------------------------------------- LSA

@dataclass(frozen=True)
class LsaModel:
    terms: list[str]          # kept vocabulary, alphabetical
    loadings: np.ndarray      # m × r right singular vectors, sign-fixed
    singular_values: np.ndarray


def _doc_arrays(weights: DataFrame, doc: str, vocab: DataFrame) -> DataFrame:
    """(doc, idx array, value array) per document; one group per document."""
    indexed = weights.join(vocab, "term")
    return (indexed.groupBy(doc).agg(F.collect_list("idx").alias("idx"), F.collect_list("weight").alias("val")))


def _partial_gram(m: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gram = np.zeros((m, m))
        for pdf in batches:
            if pdf.empty:
                continue
            dense = np.zeros((len(pdf), m))
            for row, (idx, val) in enumerate(zip(pdf["idx"], pdf["val"])):
                dense[row, np.asarray(idx, dtype=np.int64)] = np.asarray(val, dtype=float)
            gram += dense.T @ dense
        used = np.flatnonzero(gram.any(axis=1))
        yield pd.DataFrame({"i": used.astype("int32"), "line": list(gram[used])})
    return run


def fit_lsa(weights: DataFrame, doc: str, dims: int = 50) -> LsaModel:
    """Right singular vectors of the r = min(dims, m - 1) largest singular values,
    each signed so that its largest-magnitude entry is positive (first term on ties)."""
    spark = weights.sparkSession
    ship_package(spark)
    terms = [r["term"] for r in weights.select("term").distinct().orderBy("term").collect()]  # the vocabulary
    m = len(terms)
    r = min(dims, m - 1)
    if r < 1:
        return LsaModel(terms, np.zeros((m, 0)), np.zeros(0))
    vocab = spark.createDataFrame([(t, i) for i, t in enumerate(terms)], "term string, idx int")
    arrays = _doc_arrays(weights, doc, F.broadcast(vocab))
    lines = (arrays.mapInPandas(_partial_gram(m), "i int, line array<double>").groupBy("i")
             .agg(vector_to_array(Summarizer.sum(array_to_vector("line"))).alias("line")).collect())  # one row per term
    gram = np.zeros((m, m))
    for row in lines:
        gram[row["i"]] = row["line"]
    gram = (gram + gram.T) / 2  # sums may differ in the last digit
    values, vectors = np.linalg.eigh(gram)
    order = np.argsort(-values, kind="stable")[:r]
    v = vectors[:, order]
    for k in range(r):
        pivot = int(np.argmax(np.abs(v[:, k])))
        if v[pivot, k] < 0:
            v[:, k] = -v[:, k]
    return LsaModel(terms, v, np.sqrt(np.clip(values[order], 0, None)))


def project(weights: DataFrame, docs: DataFrame, doc: str, model: LsaModel, normalize: bool = True) -> DataFrame:
    """(doc, vec) = X·V for every document in ``docs`` (a document without kept terms is a zero vector)."""
    spark = weights.sparkSession
    ship_package(spark)
    vocab = spark.createDataFrame([(t, i) for i, t in enumerate(model.terms)], "term string, idx int")
    arrays = _doc_arrays(weights, doc, F.broadcast(vocab))
    rows = docs.select(doc).distinct().join(arrays, doc, "left")
    loadings = spark.sparkContext.broadcast(model.loadings)
    r = model.loadings.shape[1]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        v = loadings.value
        for pdf in batches:
            out = np.zeros((len(pdf), r))
            for row, (idx, val) in enumerate(zip(pdf["idx"], pdf["val"])):
                if idx is not None and len(idx):
                    order = np.argsort(idx)  # documents with the same terms get the same vector to the last digit
                    out[row] = np.asarray(val, dtype=float)[order] @ v[np.asarray(idx, dtype=np.int64)[order]]
            if normalize:
                norms = np.linalg.norm(out, axis=1, keepdims=True)
                out = np.divide(out, norms, out=np.zeros_like(out), where=norms > 0)
            yield pd.DataFrame({doc: pdf[doc], "vec": list(out)})

    schema = T.StructType([rows.schema[doc], T.StructField("vec", T.ArrayType(T.DoubleType()))])
    return rows.mapInPandas(run, schema)


def explained_variance(weights: DataFrame, projected: DataFrame, n_docs: int) -> DataFrame:
    """(component, ratio): population variance of each projected column over the
    total population variance of the term columns, over all n documents."""
    total = weights.groupBy("term").agg(F.sum("weight").alias("s"), F.sum(F.col("weight") ** 2).alias("q"))
    total_var = total.select((F.col("q") / n_docs - (F.col("s") / n_docs) ** 2).alias("v")).agg(
        F.sum("v").alias("v"))
    comps = projected.select(F.posexplode("vec").alias("pos", "z")).groupBy("pos").agg(
        F.sum("z").alias("s"), F.sum(F.col("z") ** 2).alias("q"))
    denominator = total_var.first()["v"]  # one scalar
    return comps.select((F.col("pos") + 1).cast("int").alias("component"),
                        ((F.col("q") / n_docs - (F.col("s") / n_docs) ** 2) / F.lit(denominator)).alias("ratio"))
