"""Removes passages of ``WINDOW`` or more words that an earlier document already has.

1. In every window of a text, the phrase (``PHRASE`` words) with the smallest hash is its
   anchor.  Equal windows have equal anchors, so a passage can only recur where an anchor does.
2. Anchors of two documents or more are confirmed as recurring phrases.  They are compiled into
   Aho-Corasick automata, one for each shard of documents and only of the phrases that its documents
   have.  Every document is streamed through the automaton of its shard, which locates all occurrences.
3. The windows around an occurrence form a piece.  Pieces, and then windows within them, are
   traced to the first document that has them; in all others their words are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trilha.llm.lookups import look_up, may_match
from trilha.llm.words import WordChunk, covered, mix, split_words, word_chunks
from trilha.operators.keys import materialize
from trilha.session import ship_package

WINDOW = 50
PHRASE = 8
SHARD_CHARS = 8_000_000  # text of one automaton's documents
_PLACE = np.uint64((1 << 26) - 1)
_PIECES = "id long, digest long, start long, size long, piece long, windows array<long>"


def anchored_pieces(chunk: WordChunk) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Windows of a chunk grouped by anchor: hash and first word of each window, first window of each
    group (with the number of windows at the end), first word of its anchor, and the anchor's hash."""
    phrases, at = chunk.windows(PHRASE)
    windows, starts = chunk.windows(WINDOW)
    if not len(starts):
        return windows, starts, np.zeros(1, np.int64), starts, windows
    hashes = np.zeros(len(chunk.hashes), dtype=np.uint64)
    hashes[at] = phrases
    least = (mix(hashes) & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
    width, wanted = 1, WINDOW - PHRASE + 1
    while 2 * width <= wanted:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = wanted - width
    least = np.minimum(least[:len(least) - rest], least[rest:])
    anchor = (least[starts] & _PLACE).astype(np.int64)
    groups = np.concatenate(([0], np.flatnonzero(np.diff(anchor)) + 1, [len(anchor)]))
    return windows, starts, groups, anchor[groups[:-1]], hashes[anchor[groups[:-1]]]


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(phrase, words, id, shard) of each distinct anchor of a document."""
    for batch in batches:
        ids, shards = batch["id"].to_numpy(), batch["shard"].to_numpy()
        for chunk in word_chunks(map(split_words, batch["text"].to_pylist())):
            *_, anchor, phrases = anchored_pieces(chunk)
            row = chunk.first + chunk.text_of[anchor]
            _, once = np.unique(phrases ^ mix(row.astype(np.uint64)), return_index=True)
            phrases, row, first = phrases[once], row[once], anchor[once]
            data = chunk.data.tobytes()
            words = [data[a:b] for a, b in zip(chunk.starts[first].tolist(), chunk.starts[first + PHRASE].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(phrases.view(np.int64)), pa.array(words, pa.binary()), pa.array(ids[row]),
                                              pa.array(shards[row])], ["phrase", "words", "id", "shard"])


def _locate(docs: pa.Table, wanted: pa.Table) -> pa.Table:
    """The pieces of a shard's documents around every occurrence of the shard's recurring phrases."""
    ids, digests = docs["id"].to_numpy(), docs["digest"].to_numpy()
    automaton, found = ahocorasick.Automaton(), []
    for words in wanted["words"].to_pylist():
        automaton.add_word(" " + words.decode("latin-1"), len(words) + 1)  # one character per byte
    if len(automaton):
        automaton.make_automaton()
        for chunk in word_chunks(map(split_words, docs["text"].to_pylist())):
            text = " " + chunk.data.tobytes().decode("latin-1")
            windows, starts, groups, anchor, _ = anchored_pieces(chunk)
            at = np.array([end - size + 1 for end, size in automaton.iter(text)], dtype=np.int64)
            hit = np.flatnonzero(np.isin(chunk.starts[anchor], at))
            first, last = groups[hit], groups[hit + 1] - 1
            own = chunk.text_of[anchor[hit]]
            row, sizes = chunk.first + own, last - first + 1
            piece = mix(windows[first] + mix(windows[last] + sizes.astype(np.uint64)))
            inner = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            found.append((ids[row], digests[row], starts[first] - chunk.offsets[own], sizes, piece.view(np.int64),
                          windows[inner].view(np.int64)))
    columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 6
    edges = pa.array(np.concatenate(([0], np.cumsum(columns[3]))), pa.int32())
    return pa.Table.from_arrays([*map(pa.array, columns[:5]), pa.ListArray.from_arrays(edges, pa.array(columns[5]))],
                                ["id", "digest", "start", "size", "piece", "windows"])


def repeated_windows(docs: DataFrame) -> DataFrame:
    """(id, digest, repeats): for each text with windows of an earlier document, their places.

    ``docs`` has ``id``, ``digest`` and ``text``; ``repeats`` holds the first window of a run and the
    number of windows.
    """
    total = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    sharded = docs.withColumn("shard", F.pmod(F.xxhash64("id", "digest"), F.lit(max(1, -(-total // SHARD_CHARS)))))
    anchors = sharded.select("id", "shard", "text").mapInArrow(_anchors, "phrase long, words binary, id long, shard long")
    recurring = materialize(anchors.groupBy("phrase").agg(F.min("id").alias("low"), F.max("id").alias("high"), F.count("*").alias("n"))
                            .filter("low < high").select("phrase", "n"))
    met = materialize(may_match(anchors.select("phrase", "words", "shard"), recurring, "phrase"))
    wanted = look_up(met, recurring, ["phrase"], "n").select("shard", "words").distinct()
    pieces = materialize(sharded.groupBy("shard").cogroup(wanted.groupBy("shard")).applyInArrow(_locate, _PIECES))

    first = materialize(pieces.groupBy("piece").agg(F.min("id").alias("first_id"), F.count("*").alias("n")))
    traced = look_up(pieces.drop("windows"), first, ["piece"], "n")
    later = traced.filter("id > first_id").select("id", "digest", "start", "size")
    # In its first document a piece may still hold windows that another piece had earlier.
    inner = (pieces.select("piece", "windows").dropDuplicates(["piece"]).join(first.drop("n"), "piece")
             .select("piece", "first_id", F.posexplode("windows").alias("place", "window")))
    earliest = inner.groupBy("window").agg(F.min("first_id").alias("earliest"))
    older = inner.join(earliest, "window").filter("earliest < first_id").select("piece", "place")
    within = (traced.filter("id = first_id").join(older, "piece")
              .select("id", "digest", (F.col("start") + F.col("place")).alias("start"), F.lit(1).cast("long").alias("size")))
    return (later.unionByName(within).groupBy("id", "digest")
            .agg(F.collect_set(F.struct("start", "size")).alias("repeats")))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, text, n_words, n_removed) of every row: what is left of its words, joined by one space.

    A word goes if it lies in a window of ``WINDOW`` words that also starts in a document with a
    smaller doc_id; windows are judged on the input.  A null doc_id counts as the largest.  Null
    texts have no words; rows with the same doc_id never count as each other's repeats.
    """
    ship_package(docs.sparkSession)
    keyed = docs.select("doc_id", F.coalesce("doc_id", F.lit(2**63 - 1)).alias("id"),
                        F.xxhash64("text").alias("digest"), "text")
    repeats = materialize(repeated_windows(keyed.drop("doc_id")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, sizes, removed = [], [], []
            for text, places in zip(batch["text"].to_pylist(), batch["repeats"].to_pylist(), strict=True):
                words = split_words(text)
                sizes.append(len(words))
                if places:
                    starts = np.concatenate([np.arange(p["start"], p["start"] + p["size"]) for p in places])
                    gone = covered(starts, WINDOW, len(words))
                    words = [w for w, g in zip(words, gone.tolist(), strict=True) if not g]
                removed.append(sizes[-1] - len(words))
                texts.append(b" ".join(words).decode("utf-8", "surrogatepass"))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string()), pa.array(sizes, pa.int64()),
                                              pa.array(removed, pa.int64())], ["doc_id", "text", "n_words", "n_removed"])

    cut_texts = may_match(keyed, repeats, "digest").join(repeats, ["id", "digest"], "left").select("doc_id", "text", "repeats")
    whole_texts = may_match(keyed, repeats, "digest", "left_anti").select("doc_id", "text", F.lit(None).cast(repeats.schema["repeats"].dataType))
    return (cut_texts.union(whole_texts).toDF("doc_id", "text", "repeats")
            .mapInArrow(cut, "doc_id long, text string, n_words long, n_removed long"))
