"""Features of the clean justification corpus, shared by every text-clustering job.

Documents are process ids (the smallest non-empty preprocessed text of each);
terms are words of two or more letters within the document-frequency bounds.
TF-IDF weights and LSA vectors are materialised once and reused.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trilha.operators import features as X
from trilha.operators.keys import materialize
from trilha.plans.mining import Justifications, corpus_documents, corpus_rows

DOC = "id_processo"


class CorpusFeatures:
    def __init__(self, justifications: Justifications, min_df: float = 0.01, max_df: float = 0.9,
                 dims: int = 50):
        self.justifications = justifications
        self.min_df = min_df
        self.max_df = max_df
        self.dims = dims

    @cached_property
    def documents(self) -> DataFrame:
        return corpus_documents(self.justifications.preprocessed)

    @cached_property
    def n_docs(self) -> int:
        return self.documents.count()

    @cached_property
    def doc_terms(self) -> DataFrame:
        return X.document_terms(self.documents, DOC, "texto")

    @cached_property
    def kept(self) -> DataFrame:
        return X.kept_terms(self.doc_terms, DOC, self.n_docs, self.min_df, self.max_df)

    @cached_property
    def counts(self) -> DataFrame:
        return X.term_counts(self.doc_terms, self.kept)

    @cached_property
    def weights(self) -> DataFrame:
        return materialize(X.tfidf(self.counts, X.idf(self.kept, self.n_docs), DOC))

    @cached_property
    def lsa_model(self) -> X.LsaModel:
        return X.fit_lsa(self.weights, DOC, self.dims)

    @cached_property
    def lsa(self) -> DataFrame:
        """(id_processo, vec): unit LSA vectors of every document."""
        return materialize(X.project(self.weights, self.documents, DOC, self.lsa_model))

    def explained_variance(self) -> DataFrame:
        raw = X.project(self.weights, self.documents, DOC, self.lsa_model, normalize=False)
        return X.explained_variance(self.weights, raw, self.n_docs)

    def normalized_counts(self) -> DataFrame:
        return X.unit_rows(self.counts, DOC, "count", "value").select(DOC, "term", "value")

    def k_range(self) -> DataFrame:
        return X.k_range(self.counts, DOC)

    def corpus_shape(self) -> DataFrame:
        """Corpus rows (repeats counted), kept terms, and non-zero cells of the
        rows × kept-terms count matrix."""
        rows = corpus_rows(self.justifications.preprocessed).withColumn("_row_key", F.col("_row"))
        row_terms = X.document_terms(rows, "_row_key", "texto").join(self.kept.select("term"), "term")
        documents = rows.count()
        terms = self.kept.count()
        nonzero = row_terms.count()
        return self.documents.sparkSession.createDataFrame(
            [(documents, terms, nonzero)], "documents long, terms long, nonzero long")
