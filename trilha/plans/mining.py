"""Mining the urgency justifications of trips.

Input rows are the raw trip rows flagged exactly ``SIM`` (repeats and corrections
kept).  Justifications are cleaned to lower-case ASCII words, stop words are
removed and tokens are lemmatised through a supplied lexicon; the result is
materialised once and feeds word and phrase counts, the word-cloud weights, the
clean corpus file and the text-clustering features.

Everything up to the materialised texts is row-local (no shuffle); counts use
map-side partial aggregation, so a standard text shared by a large share of all
trips is combined before it is shuffled.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trilha.functions import clean_text, word_tokens
from trilha.operators.keys import assign_id_ranges, materialize
from trilha.operators.sampling import sample_n
from trilha.operators.text import remove_words, replace_words, word_set

CORPUS_COLUMN = "justificativa_urgencia_viagem"
NOT_A_TEXT = ["", "nan"]


def urgent_justifications(trips: DataFrame) -> DataFrame:
    """(id_processo, justificativa_urgencia) of every raw trip row flagged exactly 'SIM'."""
    return trips.filter(F.col("urgente").eqNullSafe("SIM")).select("id_processo", "justificativa_urgencia")


def clean_justifications(urgent: DataFrame) -> DataFrame:
    return urgent.select("id_processo", clean_text("justificativa_urgencia").alias("texto_limpo"))


def tokenize_justifications(urgent: DataFrame) -> DataFrame:
    return (urgent.filter(F.col("justificativa_urgencia").isNotNull())
            .select("id_processo", word_tokens("justificativa_urgencia").alias("tokens")))


def stopword_list(stop_words: DataFrame) -> DataFrame:
    return word_set(stop_words, "word")


class Justifications:
    """The urgent justifications of one trip delivery and their preprocessing."""

    def __init__(self, trips: DataFrame, stop_words: DataFrame, lemma_forms: DataFrame):
        self.trips = trips
        self.stop_words = stop_words
        self.lemma_forms = lemma_forms

    @cached_property
    def urgent(self) -> DataFrame:
        return urgent_justifications(self.trips)

    @cached_property
    def stopwords(self) -> DataFrame:
        return stopword_list(self.stop_words)

    def _keyed_tokens(self) -> DataFrame:
        """Urgent rows with a row key, taken straight off the scan so that it is stable."""
        return (self.urgent.withColumn("_row", F.monotonically_increasing_id())
                .withColumn("tokens", word_tokens("justificativa_urgencia")))

    def without_stopwords(self, keyed: DataFrame) -> DataFrame:
        return remove_words(keyed, "tokens", self.stopwords, row_key="_row")

    def lemmatized(self, keyed: DataFrame) -> DataFrame:
        return replace_words(self.without_stopwords(keyed), "tokens", self.lemma_forms, "form", "lemma",
                             row_key="_row")

    @cached_property
    def token_stages(self) -> DataFrame:
        """Per urgent row: raw tokens, after stop-word removal and lemmatised (null text → null)."""
        keyed = self._keyed_tokens().withColumn("tokenized", F.col("tokens"))
        no_stop = self.without_stopwords(keyed).withColumn("no_stop", F.col("tokens"))
        lemmas = replace_words(no_stop, "tokens", self.lemma_forms, "form", "lemma", row_key="_row")
        present = F.col("justificativa_urgencia").isNotNull()
        return lemmas.select("_row", "id_processo", "justificativa_urgencia",
                             F.when(present, F.col("tokenized")).alias("tokenized"),
                             F.when(present, F.col("no_stop")).alias("no_stop"),
                             F.when(present, F.col("tokens")).alias("lemmas"))

    @cached_property
    def preprocessed(self) -> DataFrame:
        """(id_processo, texto) per urgent row, materialised once for every later use."""
        stages = self.token_stages.select("_row", "id_processo", F.array_join("lemmas", " ").alias("texto"))
        return materialize(stages)

    def texts(self) -> DataFrame:
        return self.preprocessed.select("id_processo", "texto")


def counted_texts(preprocessed: DataFrame) -> DataFrame:
    return preprocessed.filter(F.col("texto").isNotNull() & ~F.col("texto").isin(NOT_A_TEXT))


def word_frequencies(preprocessed: DataFrame) -> DataFrame:
    words = counted_texts(preprocessed).select(F.explode(F.split("texto", " ")).alias("word"))
    return words.filter(F.col("word") != "").groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_counts(preprocessed: DataFrame, top: int = 20) -> DataFrame:
    return word_frequencies(preprocessed).orderBy(F.col("n").desc(), F.col("word")).limit(top)


def phrase_counts(preprocessed: DataFrame, top: int = 10) -> DataFrame:
    return (counted_texts(preprocessed).groupBy("texto").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("n").desc(), F.col("texto")).limit(top))


def term_weights(preprocessed: DataFrame, top: int = 800) -> DataFrame:
    """The ``top`` most frequent words with weight = n / the largest n."""
    chosen = word_frequencies(preprocessed).orderBy(F.col("n").desc(), F.col("word")).limit(top)
    # the window spans at most ``top`` rows
    return chosen.withColumn("weight", F.col("n") / F.max("n").over(Window.partitionBy(F.lit(1)))).select(
        "word", "n", "weight")


def corpus_rows(preprocessed: DataFrame) -> DataFrame:
    """Rows of the clean corpus: non-empty preprocessed texts, repeats kept."""
    return preprocessed.filter(F.col("texto").isNotNull() & (F.col("texto") != ""))


def write_corpus(preprocessed: DataFrame, path: str) -> None:
    """Write the clean corpus as a one-column Latin-1 ';'-separated file with a header."""
    (corpus_rows(preprocessed).select(F.col("texto").alias(CORPUS_COLUMN))
     .write.mode("errorifexists").option("header", True).option("sep", ";")
     .option("encoding", "ISO-8859-1").csv(path))


def read_corpus(spark, path: str) -> DataFrame:
    """Read the clean corpus back, dropping nulls."""
    return (spark.read.schema(f"{CORPUS_COLUMN} string").option("header", True).option("sep", ";")
            .option("encoding", "ISO-8859-1").csv(path).dropna())


def corpus_documents(preprocessed: DataFrame) -> DataFrame:
    """One document per process id (its smallest non-empty text); equal texts of different
    trips stay separate documents."""
    return (corpus_rows(preprocessed).groupBy("id_processo").agg(F.min("texto").alias("texto")))


COPY_CHUNK = 100_000


def corpus_identities(preprocessed: DataFrame) -> DataFrame:
    """(doc_id, id_processo, texto) for every corpus row, repeats kept.

    Identical rows (same process id and text) are counted map-side, the distinct
    rows get consecutive id runs as long as their counts in (id_processo, texto)
    order, and copies are expanded in chunks of ``COPY_CHUNK`` so that even a
    very large group of identical rows is spread over many tasks.  The ids depend
    only on the content, not on file layout.
    """
    groups = corpus_rows(preprocessed).groupBy("id_processo", "texto").agg(F.count(F.lit(1)).alias("copies"))
    ranged = assign_id_ranges(groups, ["id_processo", "texto"], "copies", start_col="first_id")
    chunks = ranged.select("id_processo", "texto", "first_id", "copies",
                           F.explode(F.sequence(F.lit(0).cast("long"),
                                                ((F.col("copies") - 1) / COPY_CHUNK).cast("long"))).alias("chunk"))
    spread = chunks.repartition("id_processo", "texto", "chunk")
    lo = F.col("first_id") + F.col("chunk") * COPY_CHUNK
    hi = F.least(F.col("first_id") + F.col("copies") - 1, lo + COPY_CHUNK - 1)
    return spread.select(F.explode(F.sequence(lo, hi)).alias("doc_id"), "id_processo", "texto")


def sample_corpus(preprocessed: DataFrame, n: int, seed: int) -> DataFrame:
    """A seeded sample of min(n, rows) corpus rows without replacement; the same seed and
    input give the same rows."""
    return sample_n(corpus_identities(preprocessed), n, seed, "doc_id").select(
        "doc_id", F.col("texto").alias(CORPUS_COLUMN))
