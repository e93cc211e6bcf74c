"""The operators applied to whole tables of a data folder: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trilha.llm import audit, decontaminate, language, lengths, mixing, pages, quality, repeats, reputation, secrets, similar


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents to keep: the plain rules' figures and the verdict against trusted text."""
    judged = quality.judge_documents(_table(spark, data_dir, "documents").select("doc_id", "text"),
                                     _table(spark, data_dir, "labels"))
    return judged.select("doc_id", *quality.FIGURES, "base_failed", "kept", "score")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the share of the item's words found."""
    return decontaminate.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's class of near-duplicates and its number of links."""
    return similar.similar_classes(_table(spark, data_dir, "documents"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strings that may be credentials, each with the forest's verdict."""
    return secrets.find_secrets(_table(spark, data_dir, "documents"))


#: Relative weights in the training mix.
MIX_WEIGHTS = {"crawled": 0.6, "curated": 0.4, "crawled/en": 4.0, "curated/en": 2.0}


def mixed(docs: DataFrame) -> DataFrame:
    """The rows of a training mix as long as ``docs``; sources numbered by one digit are crawled, others curated."""
    domain = F.when(F.col("source").rlike(r"\D\d$"), "crawled").otherwise("curated")
    return mixing.mix_sources(docs, domain, MIX_WEIGHTS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of a training mix as long as the corpus, and how often each is read."""
    return mixed(_table(spark, data_dir, "documents")).select("doc_id", "domain", "lang", "source", "n_tokens", "epochs")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's predicted language; a fifth of the documents is held out of training."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang", language.held_out().alias("held_out"))
    model = language.train(docs.filter("doc_id is not null and not held_out"))
    return (language.identify(docs.drop("lang"), model)
            .select("doc_id", "held_out", "lang_pred", "score", "rejected"))


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and tokens at, within and over every length, under a byte-level vocabulary."""
    docs = _table(spark, data_dir, "documents")
    return lengths.length_histogram(lengths.encoded_lengths(docs, lengths.read_ranks()))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return pages.extract_main_text(_table(spark, data_dir, "pages"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that each document loses to passages of earlier documents, and the digest of what is left."""
    left = repeats.remove_repeats(_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five common filters remove from each language, in every order of the filters."""
    text = F.coalesce("text", F.lit(""))
    words = F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    fails = {"A": F.size(words) < 100,  # short
             "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),  # repetitive
             "C": 100 * capitals > 10 * F.length(text),
             "D": text.rlike("[#$%&*|]")}
    return audit.audit_filters(_table(spark, data_dir, "documents"), F.col("lang"), fails, _table(spark, data_dir, "labels"),
                               repeats="E")


#: Hosts and paths that are judged without looking at their reputation.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which web pages to read, by their address.

    The first number in a page's path is that of its document, whose labels say whether the page is good.
    """
    pages_ = _table(spark, data_dir, "pages").select("page_id", "url")
    url = F.col("url")
    number = F.expr("try_cast(regexp_extract(path, '/([0-9]+)', 1) as long)")
    numbered = (pages_.select(reputation.host_of(url).alias("host"), reputation.path_of(url).alias("path"))
                .groupBy("host", number.alias("doc_id")).agg(F.count("*").alias("n")))
    good = (_table(spark, data_dir, "labels").groupBy("doc_id")
            .agg(F.min(((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).cast("long")).alias("good")))
    labelled = numbered.join(good.filter("good is not null"), "doc_id").select("host", "n", (F.col("n") * F.col("good")).alias("good"))
    return reputation.judge_urls(pages_, labelled, URL_RULES)
