"""Text-mining and text-feature jobs over the trip feed and the supplied word lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trilha.plans import mining as T
from trilha.plans.corpus import CorpusFeatures
from trilha.session import new_work_dir
from trilha.sources.feeds import read_feed_table, read_table

SAMPLE_SIZE = 120_000
SAMPLE_SEED = 42


def justifications_from(spark: SparkSession, data_dir: str) -> T.Justifications:
    return T.Justifications(read_feed_table(spark, data_dir, "trip"), read_table(spark, data_dir, "stop_words"),
                            read_table(spark, data_dir, "lemma_forms"))


def features_from(spark: SparkSession, data_dir: str) -> CorpusFeatures:
    return CorpusFeatures(justifications_from(spark, data_dir))


def urgent_justifications(spark: SparkSession, data_dir: str) -> DataFrame:
    return justifications_from(spark, data_dir).urgent


def clean_justifications(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.clean_justifications(justifications_from(spark, data_dir).urgent)


def tokenize_justifications(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.tokenize_justifications(justifications_from(spark, data_dir).urgent)


def stopword_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return justifications_from(spark, data_dir).stopwords


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    stages = justifications_from(spark, data_dir).token_stages
    return stages.filter(F.col("no_stop").isNotNull()).select("id_processo", F.col("no_stop").alias("tokens"))


def lemmatize_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    stages = justifications_from(spark, data_dir).token_stages
    return stages.filter(F.col("lemmas").isNotNull()).select("id_processo", F.col("lemmas").alias("tokens"))


def preprocess_justifications(spark: SparkSession, data_dir: str) -> DataFrame:
    return justifications_from(spark, data_dir).texts()


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.word_counts(justifications_from(spark, data_dir).preprocessed)


def phrase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.phrase_counts(justifications_from(spark, data_dir).preprocessed)


def term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.term_weights(justifications_from(spark, data_dir).preprocessed)


def export_clean_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    path = new_work_dir(spark, "clean-corpus")
    T.write_corpus(justifications_from(spark, data_dir).preprocessed, path)
    return T.read_corpus(spark, path)


def sample_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.sample_corpus(justifications_from(spark, data_dir).preprocessed, SAMPLE_SIZE, SAMPLE_SEED)


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return features_from(spark, data_dir).counts


def k_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return features_from(spark, data_dir).k_range()


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return features_from(spark, data_dir).weights


def normalize_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return features_from(spark, data_dir).normalized_counts()


def lsa_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    return features_from(spark, data_dir).lsa


def explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    return features_from(spark, data_dir).explained_variance()


def corpus_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return features_from(spark, data_dir).corpus_shape()
