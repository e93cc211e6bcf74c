"""Quality rules: plain rules first, then a likelihood ratio against trusted text.

Two multinomials over hashed three-byte n-grams are counted: one over documents
labelled as good (the target) and one over the whole corpus.  A document's score
is the mean, over all its n-grams, of ``log p_target - log p_corpus``, so length
does not matter; a fixed threshold decides every document alike.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trilha.llm.words import covered, mix, split_words, word_chunks
from trilha.session import ship_package

BUCKETS = 1 << 16
PRECISION = 1 << 20  # parts of one that a log ratio is rounded to
TRUSTED_SAMPLE = 20_000  # most labelled documents that the target model is fitted on
FROM_CORPUS = 0.01  # share of the target model that the corpus lends, for n-grams that trusted texts lack
MIN_SCORE = -0.5
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
FIGURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def ngram_buckets(data: np.ndarray) -> np.ndarray:
    """Bucket of the three bytes from each byte on (words are joined by one space)."""
    d = data.astype(np.uint32)
    code = (d[:-2] | (d[1:-1] << np.uint32(8)) | (d[2:] << np.uint32(16))) * np.uint32(0x9E3779B1)
    return code >> np.uint32(16)


def count_ngrams(texts: Iterable[list[bytes]]) -> np.ndarray:
    """How often each bucket occurs in some texts; no n-gram reaches from one text into the next."""
    total = np.zeros(BUCKETS, dtype=np.int64)
    for chunk in word_chunks(texts):
        if len(chunk.data) > 2:
            ends = chunk.starts[chunk.offsets[1:]]
            outside = np.unique(ends[:, None] - np.arange(1, 4))
            buckets = ngram_buckets(chunk.data)
            total += np.bincount(np.delete(buckets, outside[(outside >= 0) & (outside < len(buckets))]), minlength=BUCKETS)
    return total


def trusted_ids(labels: DataFrame, most: int = TRUSTED_SAMPLE) -> np.ndarray:
    """At most ``most`` ids of documents labelled good and not toxic, chosen by a hash of the id.

    A document with several labels counts by its worst one.
    """
    good = (labels.filter(F.col("doc_id").isNotNull()).groupBy("doc_id")
            .agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic"))
            .filter("quality = 1 and coalesce(toxic, 0) = 0"))
    rows = good.orderBy(F.xxhash64("doc_id"), "doc_id").select("doc_id").limit(most).collect()
    return np.sort(np.array([r[0] for r in rows], dtype=np.int64))


def log_ratios(docs: DataFrame, trusted: np.ndarray) -> np.ndarray:
    """``log p_target - log p_corpus`` of every bucket, counted over all documents.

    Each task sends one count per bucket it met, so at most ``BUCKETS`` rows reach
    the driver however large the corpus is.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        corpus, target = np.zeros(BUCKETS, dtype=np.int64), np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            good = np.isin(batch["doc_id"].fill_null(-1).to_numpy(zero_copy_only=False), trusted)
            texts = list(map(split_words, batch["text"].to_pylist()))
            corpus += count_ngrams(texts)
            target += count_ngrams(t for t, is_good in zip(texts, good, strict=True) if is_good)
        met = np.flatnonzero(corpus)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(corpus[met]), pa.array(target[met])],
                                         ["bucket", "corpus", "target"])

    ship_package(docs.sparkSession)
    counts = (docs.select("doc_id", "text").mapInArrow(count, "bucket long, corpus long, target long")
              .groupBy("bucket").agg(F.sum("corpus"), F.sum("target")).collect())
    corpus, target = np.ones(BUCKETS), np.zeros(BUCKETS)
    for bucket, n_corpus, n_target in counts:
        corpus[bucket] += n_corpus
        target[bucket] += n_target
    corpus /= corpus.sum()
    if not target.any():  # nothing to compare with: only the plain rules decide
        return np.zeros(BUCKETS)
    return np.log((1 - FROM_CORPUS) * target / target.sum() + FROM_CORPUS * corpus) - np.log(corpus)


def text_figures(texts: list[str | None], ratios: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``FIGURES`` and the score of each text; ``ratios`` are whole multiples of 1 / ``PRECISION``."""
    words = list(map(split_words, texts))
    figures, scores = np.zeros((len(texts), len(FIGURES)), dtype=np.int64), np.zeros(len(texts))
    for i, own in enumerate(words):
        if own:
            joined = b"".join(own)
            lines = [line for line in texts[i].split("\n") if line.strip(" \t\n\r\x0b\x0c")]
            figures[i, :4] = (len(own), len(joined.decode("utf-8", "surrogatepass")),
                              len(joined) - len(joined.translate(None, b"#*$%&|<>")), len(lines) - len(set(lines)))
    for chunk in word_chunks(words):
        own = slice(chunk.first, chunk.first + len(chunk.counts))
        if len(chunk.data) > 2:
            sums = np.concatenate(([0], np.cumsum(ratios[ngram_buckets(chunk.data)], dtype=np.int64)))
            edges = chunk.starts[chunk.offsets]
            first = edges[:-1].clip(max=len(sums) - 1)  # empty texts may come last
            ends = np.maximum(first, edges[1:] - 3)  # the n-grams that lie within a text
            scores[own] = (sums[ends] - sums[first]) / np.maximum(1, ends - first) / PRECISION
        keys, starts = chunk.windows(REPEAT_WINDOW)
        keys = keys ^ mix(chunk.text_of[starts].astype(np.uint64))
        ordered = np.sort(keys)
        twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        if len(twice):
            at = np.searchsorted(twice, keys).clip(max=len(twice) - 1)
            hit = covered(starts[twice[at] == keys], REPEAT_WINDOW, len(chunk.hashes))
            figures[own, 4] = np.bincount(chunk.text_of[hit], minlength=len(chunk.counts))
    return figures, scores


def judge_documents(docs: DataFrame, labels: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Every column of ``docs`` plus the rule figures, ``score``, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than ``MIN_WORDS`` words, or over ``MAX_REPEAT_PERCENT`` percent of
    them in windows of ``REPEAT_WINDOW`` words that the text holds twice or more.  Null and
    empty texts have no words and fail; repeated rows are judged alike; without any
    trusted document the score is 0.  Columns of ``docs`` named like a result are replaced.
    """
    # whole numbers, whose sums are the same however the texts are divided among tasks
    ratios = np.round(log_ratios(docs, trusted_ids(labels)) * PRECISION).astype(np.int32)
    source = docs.drop(*FIGURES, "score", "base_failed", "kept")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            figures, scores = text_figures(batch["text"].to_pylist(), ratios)
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, figures.T.copy()), pa.array(scores)],
                                             [*batch.schema.names, *FIGURES, "score"])

    schema = T.StructType([*source.schema.fields, *[T.StructField(name, T.LongType()) for name in FIGURES],
                           T.StructField("score", T.DoubleType())])
    judged = source.mapInArrow(judge, schema)
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
    return (judged.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= min_score)))
