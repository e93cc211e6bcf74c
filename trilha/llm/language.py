"""Language identification by the nearest of several centroids per language.

A text is a TF-IDF vector over hashed three-byte pieces of its lower-case words.  The
documents of each language are clustered, so that different kinds of text have centroids of
their own.  A text takes the language of the centroid with the highest cosine; one that is
far from all of them is marked as rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trilha.llm.words import word_chunks
from trilha.session import ship_package

BUCKETS = 4096
CENTROIDS = 4  # per language
SAMPLE = 2_000  # distinct texts of each language, on average, that its centroids are fitted on
MIN_COSINE = 0.25
UNKNOWN = "und"
_NO_LETTERS = re.compile(r"[\W\d_]+")


@dataclass
class Model:
    languages: list[str]  # of each centroid
    centroids: np.ndarray
    idf: np.ndarray


def letter_words(text: str | None) -> list[bytes]:
    """The lower-case words of a text, letters only; a single one counts twice, so that one letter makes a piece."""
    words = _NO_LETTERS.sub(" ", text.lower()).encode("utf-8", "surrogatepass").split() if text else []
    if words and not any(map(str.isalpha, text)):  # other numerals, such as fractions, count as word characters
        return []
    return words * 2 if len(words) == 1 else words


def piece_counts(texts: list[str | None]) -> Iterator[np.ndarray]:
    """Blocks of rows, one per text in order: how often it has a piece of each bucket."""
    for chunk in word_chunks(map(letter_words, texts)):
        edges = chunk.starts[chunk.offsets]
        owner = np.repeat(np.arange(len(chunk.counts)), np.diff(edges))
        data = chunk.data.astype(np.uint32)
        code = (data[:-2] | (data[1:-1] << np.uint32(8)) | (data[2:] << np.uint32(16))) * np.uint32(0x9E3779B1)
        own = owner[:-2] == owner[2:]
        cells = owner[:-2][own] * BUCKETS + (code[own] >> np.uint32(20))
        yield np.bincount(cells, minlength=len(chunk.counts) * BUCKETS).reshape(-1, BUCKETS)


def unit_vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF rows of length 1, term counts damped by a logarithm; a row without pieces stays 0."""
    rows = np.log1p(counts, dtype=np.float32) * idf
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def cluster(rows: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Unit centroids of at most ``k`` clusters by cosine, begun from rows far from each other."""
    centres = rows[:1]
    while len(centres) < min(k, len(rows)):
        centres = np.vstack([centres, rows[np.argmin((rows @ centres.T).max(axis=1))]])
    for _ in range(rounds):
        nearest = np.argmax(rows @ centres.T, axis=1)
        sums = np.array([rows[nearest == i].sum(axis=0) for i in np.unique(nearest)])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centres


def train(docs: DataFrame) -> Model:
    """Learn from the ``text`` and ``lang`` of all rows of ``docs`` that have both.

    Document frequencies are counted over every row.  The centroids are fitted on a sample of
    about ``SAMPLE`` distinct texts per language, chosen by a hash of the text.
    """
    ship_package(docs.sparkSession)
    known = docs.select("text", "lang").filter("text is not null and lang is not null")
    counted = (known.groupBy("lang", F.xxhash64("text").alias("digest")).agg(F.count("*").alias("copies"))
               .groupBy("lang").agg(F.count("*").alias("texts"), F.sum("copies").alias("rows")).collect())  # one row per language
    sizes = {r["lang"]: r["texts"] for r in counted}

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for counts in piece_counts(batch["text"].to_pylist()):
                total += (counts > 0).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)], ["bucket", "documents"])

    idf = np.zeros(BUCKETS, dtype=np.float32)
    n_all = sum(r["rows"] for r in counted)
    for bucket, n in (known.select("text").mapInArrow(frequencies, "bucket long, documents long")
                      .groupBy("bucket").agg(F.sum("documents")).collect()):
        idf[bucket] = np.log((1 + n_all) / (1 + n)) + 0.1

    def centroids(table: pa.Table) -> pa.Table:
        texts = sorted(set(table["text"].to_pylist()))
        centres = cluster(np.vstack([unit_vectors(c, idf) for c in piece_counts(texts)]), CENTROIDS)
        return pa.table({"lang": [table["lang"][0].as_py()] * len(centres),
                         "centroid": pa.array(centres.tolist(), pa.list_(pa.float32()))})

    if not sizes:
        return Model([], np.zeros((0, BUCKETS), dtype=np.float32), idf)
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, SAMPLE / n))])
    found = (known.filter(F.xxhash64("text") / F.lit(2.0**64) + 0.5 <= F.element_at(share, F.col("lang")))
             .dropDuplicates(["lang", "text"]).groupBy("lang").applyInArrow(centroids, "lang string, centroid array<float>").collect())
    found.sort(key=lambda r: (r["lang"], r["centroid"]))
    return Model([r["lang"] for r in found], np.array([r["centroid"] for r in found], dtype=np.float32), idf)


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """Every column of ``docs`` with ``lang_pred``, ``score`` (cosine, 0 to 1) and ``rejected``.

    A null text or one without a letter is ``UNKNOWN`` with score 0 and rejected; so is every text
    when nothing was learned.  Only ``text`` is looked at.
    """
    source = docs.drop("lang_pred", "score", "rejected")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [], []
            for counts in piece_counts(batch["text"].to_pylist()):
                if not model.languages:
                    names += [UNKNOWN] * len(counts)
                    scores += [0.0] * len(counts)
                    continue
                cosines = unit_vectors(counts, model.idf) @ model.centroids.T
                best = np.argmax(cosines, axis=1)
                lettered = counts.any(axis=1)
                names += [model.languages[i] if ok else UNKNOWN for i, ok in zip(best, lettered, strict=True)]
                scores += np.where(lettered, cosines.max(axis=1), 0).clip(0, 1).astype(float).tolist()
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                [*batch.schema.names, "lang_pred", "score"])

    ship_package(docs.sparkSession)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields)
    return (source.mapInArrow(predict, f"{columns}, lang_pred string, score double")
            .withColumn("rejected", F.col("score") < MIN_COSINE))


def held_out(doc_id: str = "doc_id", folds: int = 5) -> Column:
    """Whether a document is kept from training, by the CRC of its id; rows without one are not."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == 0, F.lit(False))
