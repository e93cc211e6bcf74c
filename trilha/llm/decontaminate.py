"""Finds documents that hold benchmark items, in order or with their parts rearranged.

Documents and items meet on shared seeds (``MIN_MATCH`` words in a row).  Each pair
is then tiled greedily: the longest match of words not yet used is marked, again and
again, until none of ``MIN_MATCH`` words is left.  A document leaks an item when the
tiles cover at least ``MIN_COVERAGE`` of the item's words, so moved sentences count.
Words are compared in lower case without punctuation.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trilha.llm.words import WordChunk, word_chunks
from trilha.session import ship_package

MIN_MATCH = 5
MIN_COVERAGE = 0.5
BLOCK_CHARS = 8_000_000  # benchmark text that one pass over the documents looks for
SHARED_SEEDS = 1_000_000  # pairs of equal seeds that are held at once
_TABLE_BITS = 22
_PLAIN = bytes(32 if chr(i) in "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~" else i for i in range(256))


def plain_words(text: str | None) -> list[bytes]:
    """Lower-case words without ASCII punctuation; none for null."""
    return text.lower().encode("utf-8", "surrogatepass").translate(_PLAIN).split() if text else []


@dataclass
class Seeds:
    """The seeds of some benchmark items, sorted by hash."""

    ids: list[int | None]
    lengths: np.ndarray  # words of each item
    keys: np.ndarray
    items: np.ndarray
    places: np.ndarray
    table: np.ndarray  # whether any key begins with these bits

    @classmethod
    def of(cls, ids: list[int | None], texts: list[str | None]) -> Seeds:
        keys, items, places, lengths = [], [], [], []
        for chunk in word_chunks(map(plain_words, texts)):
            found, starts = chunk.windows(MIN_MATCH)
            own = chunk.text_of[starts]
            keys.append(found)
            items.append(own + chunk.first)
            places.append(starts - chunk.offsets[own])
            lengths.append(chunk.counts)
        key, item, place = (np.concatenate(x) if x else np.zeros(0, np.uint64) for x in (keys, items, places))
        order = np.argsort(key, kind="stable")
        table = np.zeros(1 << _TABLE_BITS, dtype=bool)
        table[key >> np.uint64(64 - _TABLE_BITS)] = True
        return cls(ids, np.concatenate(lengths) if lengths else np.zeros(0, np.int64),
                   key[order], item[order], place[order], table)


@dataclass
class Matches:
    """Stretches of words that texts and items have in common, as long as possible."""

    text: np.ndarray
    item: np.ndarray
    place: np.ndarray  # first word in the item
    at: np.ndarray  # first word in the text's chunk
    size: np.ndarray  # seeds in a row

    @classmethod
    def joined(cls, *parts: np.ndarray) -> Matches:
        """Matches from shorter ones, of which those that continue each other become one."""
        order = np.lexsort((parts[2], parts[3] - parts[2], parts[1], parts[0]))
        text, item, place, at, size = (x[order] for x in parts)
        new = np.ones(len(text), dtype=bool)
        new[1:] = ((text[1:] != text[:-1]) | (item[1:] != item[:-1]) | (place[1:] != place[:-1] + size[:-1])
                   | (at[1:] != at[:-1] + size[:-1]))
        first = np.flatnonzero(new)
        return cls(text[first], item[first], place[first], at[first], np.add.reduceat(size, first) if len(first) else size)


def tiled_words(places: np.ndarray, at: np.ndarray, seeds: np.ndarray, n_words: int) -> int:
    """How many of an item's ``n_words`` words greedy tiles cover, from its matches with a document."""
    matches = [(1 - MIN_MATCH - n, i, j) for i, j, n in zip(places.tolist(), at.tolist(), seeds.tolist(), strict=True)]
    heapq.heapify(matches)
    used_item, used_text, total = set(), set(), 0
    while matches and total + MIN_MATCH <= n_words:
        size, a, b = heapq.heappop(matches)
        free = [a + k not in used_item and b + k not in used_text for k in range(-size)]
        if all(free):
            used_item.update(range(a, a - size))
            used_text.update(range(b, b - size))
            total -= size
            continue
        k = 0
        while k < len(free):  # what is left of the match competes again by its own length
            start = k
            while k < len(free) and free[k]:
                k += 1
            if k - start >= MIN_MATCH:
                heapq.heappush(matches, (start - k, a + start, b + start))
            k += 1
    return total


def leaks_in(chunk: WordChunk, seeds: Seeds) -> Iterator[tuple[int, int, int]]:
    """(text, item, covered words) of every leak in a chunk of texts."""
    keys, starts = chunk.windows(MIN_MATCH)
    maybe = np.flatnonzero(seeds.table[keys >> np.uint64(64 - _TABLE_BITS)])
    low = np.searchsorted(seeds.keys, keys[maybe], "left")
    times = np.searchsorted(seeds.keys, keys[maybe], "right") - low
    found = []
    # a repetitive text and item share each seed many times over; only whole matches are kept
    for part in np.split(np.arange(len(maybe)), np.flatnonzero(np.diff(np.cumsum(times) // SHARED_SEEDS)) + 1):
        n = times[part]
        if n.sum():
            entry = np.repeat(low[part] - np.cumsum(n) + n, n) + np.arange(n.sum())
            at = np.repeat(starts[maybe[part]], n)
            m = Matches.joined(chunk.text_of[at], seeds.items[entry].astype(np.int64), seeds.places[entry].astype(np.int64), at,
                               np.ones(len(at), dtype=np.int64))
            found.append((m.text, m.item, m.place, m.at, m.size))
    if not found:
        return
    m = Matches.joined(*map(np.concatenate, zip(*found, strict=True)))
    order = np.lexsort((m.item, m.text))
    edges = np.flatnonzero(np.diff(m.text[order]) | np.diff(m.item[order])) + 1
    for pair in np.split(order, edges):
        own = int(m.item[pair[0]])
        n = tiled_words(m.place[pair], m.at[pair], m.size[pair], int(seeds.lengths[own]))
        if n >= MIN_COVERAGE * seeds.lengths[own]:
            yield chunk.first + int(m.text[pair[0]]), own, n


def benchmark_blocks(benchmark: DataFrame) -> Iterator[Seeds]:
    """The benchmark in blocks of about ``BLOCK_CHARS`` characters, each small enough to send to every task."""
    size = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = -(-size // BLOCK_CHARS)
    for block in range(n_blocks):
        rows = (benchmark.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block)
                .select("item_id", "text").distinct().collect())
        yield Seeds.of([r[0] for r in rows], [r[1] for r in rows])


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, n_item_words, n_matched, coverage) of every document that leaks an item.

    Null or empty texts and items of under ``MIN_MATCH`` words never match; repeated
    rows of ``docs`` give repeated rows; an empty table gives none.
    """
    ship_package(docs.sparkSession)
    schema = "doc_id long, item_id long, n_item_words long, n_matched long, coverage double"
    found = docs.sparkSession.createDataFrame([], schema)
    for seeds in benchmark_blocks(benchmark):
        def search(batches: Iterator[pa.RecordBatch], seeds: Seeds = seeds) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids, rows = batch["doc_id"].to_pylist(), []
                for chunk in word_chunks(map(plain_words, batch["text"].to_pylist())):
                    for text, item, n in leaks_in(chunk, seeds):
                        size = int(seeds.lengths[item])
                        rows.append((ids[text], seeds.ids[item], size, n, n / size))
                columns = list(zip(*rows, strict=True)) or [()] * 5
                kinds = [pa.int64()] * 4 + [pa.float64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                                 ["doc_id", "item_id", "n_item_words", "n_matched", "coverage"])
        found = found.unionByName(docs.select("doc_id", "text").mapInArrow(search, schema))
    return found


def remove_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that leak a benchmark item; all columns stay as they are.

    Null and empty texts leak nothing and stay; repeated rows go or stay together.
    """
    ship_package(docs.sparkSession)
    for seeds in benchmark_blocks(benchmark):
        def clean(batches: Iterator[pa.RecordBatch], seeds: Seeds = seeds) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(batch.num_rows, dtype=bool)
                for chunk in word_chunks(map(plain_words, batch["text"].to_pylist())):
                    keep[[text for text, _, _ in leaks_in(chunk, seeds)]] = False
                yield batch.filter(pa.array(keep))
        docs = docs.mapInArrow(clean, docs.schema)
    return docs
