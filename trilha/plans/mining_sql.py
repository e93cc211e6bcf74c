"""Oracle SQL (DuckDB dialect) for the justification-mining and text-feature jobs.

Over the views ``trip_feed``, ``stop_words`` and ``lemma_forms``; used as test
oracles for the DataFrame plans.
"""

from __future__ import annotations

from trilha.plans.warehouse_sql import _fold


def _words(expr: str) -> str:
    return f"regexp_extract_all(regexp_replace({_fold(f'lower({expr})')}, '<[^\\n]*?>', '', 'g'), '[a-z]+')"


MINING_CTES = f"""
WITH
urgent AS (SELECT id_processo, justificativa_urgencia FROM trip_feed WHERE urgente = 'SIM'),
sw AS (SELECT list(word) AS ws FROM (
         SELECT DISTINCT {_fold("replace(lower(word), ' ', '')")} AS word FROM stop_words)
       WHERE word <> ''),
lm AS (SELECT map(list(form), list(lemma)) AS m FROM lemma_forms),
staged AS (
  SELECT id_processo, justificativa_urgencia,
         CASE WHEN justificativa_urgencia IS NOT NULL THEN {_words('justificativa_urgencia')} END AS tokenized
  FROM urgent),
filtered AS (
  SELECT s.*, list_filter(tokenized, lambda x: NOT list_contains(sw.ws, x)) AS no_stop FROM staged s, sw),
lemmatized AS (
  SELECT f.*, list_transform(no_stop, lambda x: coalesce(map_extract_value(lm.m, x), x)) AS lemmas
  FROM filtered f, lm),
pre AS (SELECT id_processo, array_to_string(lemmas, ' ') AS texto FROM lemmatized),
counted AS (SELECT texto FROM pre WHERE texto IS NOT NULL AND texto NOT IN ('', 'nan')),
word_freq AS (
  SELECT word, count(*) AS n FROM (SELECT unnest(string_split(texto, ' ')) AS word FROM counted)
  WHERE word <> '' GROUP BY word),
docs AS (SELECT id_processo, min(texto) AS texto FROM pre WHERE texto <> '' GROUP BY id_processo),
n_docs AS (SELECT count(*) AS n FROM docs),
doc_terms AS (
  SELECT id_processo, term, count(*) AS count
  FROM (SELECT id_processo, unnest(string_split(texto, ' ')) AS term FROM docs)
  WHERE length(term) >= 2 GROUP BY id_processo, term),
kept AS (
  SELECT term, count(*) AS df FROM doc_terms GROUP BY term
  HAVING count(*) / (SELECT n FROM n_docs) BETWEEN 0.01 AND 0.9),
term_counts AS (SELECT d.id_processo, d.term, d.count FROM doc_terms d JOIN kept USING (term)),
raw_tfidf AS (
  SELECT c.id_processo, c.term,
         c.count * (ln((1.0 + (SELECT n FROM n_docs)) / (1.0 + k.df)) + 1) AS raw
  FROM term_counts c JOIN kept k USING (term))
"""

URGENT_JUSTIFICATIONS_SQL = MINING_CTES + "SELECT id_processo, justificativa_urgencia FROM urgent"
CLEAN_JUSTIFICATIONS_SQL = MINING_CTES + (
    "SELECT id_processo, array_to_string(tokenized, ' ') AS texto_limpo FROM staged")
STOPWORD_LIST_SQL = MINING_CTES + "SELECT unnest(ws) AS word FROM sw"
TOKENIZE_JUSTIFICATIONS_SQL = MINING_CTES + (
    "SELECT id_processo, tokenized AS tokens FROM staged WHERE justificativa_urgencia IS NOT NULL")
REMOVE_STOPWORDS_SQL = MINING_CTES + (
    "SELECT id_processo, no_stop AS tokens FROM filtered WHERE justificativa_urgencia IS NOT NULL")
LEMMATIZE_TOKENS_SQL = MINING_CTES + (
    "SELECT id_processo, lemmas AS tokens FROM lemmatized WHERE justificativa_urgencia IS NOT NULL")
PREPROCESS_JUSTIFICATIONS_SQL = MINING_CTES + "SELECT id_processo, texto FROM pre"
WORD_COUNTS_SQL = MINING_CTES + "SELECT word, n FROM word_freq ORDER BY n DESC, word LIMIT 20"
PHRASE_COUNTS_SQL = MINING_CTES + (
    "SELECT texto, count(*) AS n FROM counted GROUP BY texto ORDER BY n DESC, texto LIMIT 10")
TERM_WEIGHTS_SQL = MINING_CTES + """
SELECT word, n, n / max(n) OVER () AS weight
FROM (SELECT word, n FROM word_freq ORDER BY n DESC, word LIMIT 800)
"""
EXPORT_CLEAN_CORPUS_SQL = MINING_CTES + (
    "SELECT texto AS justificativa_urgencia_viagem FROM pre WHERE texto IS NOT NULL AND texto <> ''")
TERM_COUNTS_SQL = MINING_CTES + "SELECT id_processo, term, count FROM term_counts"
TFIDF_WEIGHTS_SQL = MINING_CTES + """
SELECT id_processo, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY id_processo)) AS weight FROM raw_tfidf
"""
NORMALIZE_ROWS_SQL = MINING_CTES + """
SELECT id_processo, term, count / sqrt(sum(count * count) OVER (PARTITION BY id_processo)) AS value
FROM term_counts
"""
K_RANGE_SQL = MINING_CTES + """
SELECT k0, k0 // 2 AS k_min, 3 * k0 AS k_max FROM (
  SELECT CAST(floor(count(DISTINCT id_processo) * count(DISTINCT term) / count(*)) AS BIGINT) AS k0
  FROM term_counts)
"""
CORPUS_SHAPE_SQL = MINING_CTES + """
, corpus AS (SELECT row_number() OVER () AS r, texto FROM pre WHERE texto IS NOT NULL AND texto <> '')
SELECT (SELECT count(*) FROM corpus) AS documents, (SELECT count(*) FROM kept) AS terms,
       (SELECT count(*) FROM (SELECT DISTINCT r, term FROM
          (SELECT r, unnest(string_split(texto, ' ')) AS term FROM corpus) WHERE term IN (SELECT term FROM kept)))
       AS nonzero
"""
