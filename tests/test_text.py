"""Justification mining and text features against their oracle SQL and hand-worked values."""

from __future__ import annotations

import math

import pytest

from conftest import assert_same_rows, duck
from trilha.jobs import text
from trilha.operators import features as X
from trilha.operators.text import remove_words, replace_words
from trilha.plans import mining_sql as S

CASES = [
    (text.urgent_justifications, S.URGENT_JUSTIFICATIONS_SQL),
    (text.clean_justifications, S.CLEAN_JUSTIFICATIONS_SQL),
    (text.stopword_list, S.STOPWORD_LIST_SQL),
    (text.tokenize_justifications, S.TOKENIZE_JUSTIFICATIONS_SQL),
    (text.remove_stopwords, S.REMOVE_STOPWORDS_SQL),
    (text.lemmatize_tokens, S.LEMMATIZE_TOKENS_SQL),
    (text.preprocess_justifications, S.PREPROCESS_JUSTIFICATIONS_SQL),
    (text.word_counts, S.WORD_COUNTS_SQL),
    (text.phrase_counts, S.PHRASE_COUNTS_SQL),
    (text.term_weights, S.TERM_WEIGHTS_SQL),
    (text.export_clean_corpus, S.EXPORT_CLEAN_CORPUS_SQL),
    (text.corpus_shape, S.CORPUS_SHAPE_SQL),
    (text.term_counts, S.TERM_COUNTS_SQL),
    (text.k_range, S.K_RANGE_SQL),
    (text.tfidf_weights, S.TFIDF_WEIGHTS_SQL),
    (text.normalize_rows, S.NORMALIZE_ROWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle_sql(spark, small_dir, job, sql):
    assert_same_rows(job(spark, small_dir), duck(small_dir), sql)


def test_large_dictionary_path_equals_inline_path(spark):
    df = spark.createDataFrame([(1, ["a", "de", "b", "de"]), (2, ["de"]), (3, None), (4, [])],
                               "_row long, tokens array<string>")
    words = spark.createDataFrame([("de",), ("x",)], "word string")
    inline = {r["_row"]: r["tokens"] for r in remove_words(df, "tokens", words, "_row").collect()}
    joined = {r["_row"]: r["tokens"] for r in remove_words(df, "tokens", words, "_row", inline_limit=0).collect()}
    assert inline == joined == {1: ["a", "b"], 2: [], 3: None, 4: []}
    lex = spark.createDataFrame([("a", "A"), ("b", "a")], "form string, lemma string")
    inline = {r["_row"]: r["tokens"] for r in replace_words(df, "tokens", lex, row_key="_row").collect()}
    joined = {r["_row"]: r["tokens"] for r in replace_words(df, "tokens", lex, row_key="_row",
                                                            inline_limit=0).collect()}
    assert inline == joined and inline[1] == ["A", "de", "a", "de"]


def test_tfidf_example(spark):
    docs = spark.createDataFrame([("d1", "aa bb"), ("d2", "aa"), ("d3", "aa cc")], "doc string, texto string")
    terms = X.document_terms(docs, "doc", "texto")
    kept = X.kept_terms(terms, "doc", 3, 0.0, 1.0)
    weights = {(r["doc"], r["term"]): r["weight"] for r in X.tfidf(X.term_counts(terms, kept), X.idf(kept, 3), "doc").collect()}
    assert math.isclose(weights[("d1", "aa")], 0.508542, abs_tol=1e-6)
    assert math.isclose(weights[("d1", "bb")], 0.861037, abs_tol=1e-6)


def test_k_range_example(spark):
    # 100 documents, 20 terms, 250 non-zero cells
    cells = [(f"d{d}", f"t{d % 20}", 1) for d in range(100)]
    cells += [(f"d{d}", f"t{(d + 1 + j) % 20}", 1) for d in range(75) for j in range(2)]
    counts = spark.createDataFrame(cells, "doc string, term string, count long")
    row = X.k_range(counts, "doc").first()
    assert (row["k0"], row["k_min"], row["k_max"]) == (8, 4, 24)
