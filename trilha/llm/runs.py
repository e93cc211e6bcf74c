"""Finds stretches of a text that repeat a few words over and over, and reduces each to its first period.

A run is a stretch of words with a smallest period (words that far apart are equal) that no
neighbouring word extends.  The words of a text and of its reversal become suffix trees, built
by Ukkonen's algorithm.  Where the paths to two suffixes part, the lowest common ancestor of
their leaves, tells how far the words after two places agree; it is looked up in constant time from
the depths of a tour around the tree.  Every run of two periods or more holds a root that is the
longest Lyndon word from some place, under one of two opposite orders of words.  All those
words are extended in both directions, which gives every run, and nothing else.

Trees are only built where a run can be: each window of ``SHORTEST // LEAST_PERIODS`` words in a
run occurs in it again, one period away.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from trilha.llm.words import WordChunk, covered, mix, split_words, word_chunks
from trilha.session import ship_package

SHORTEST = 24  # words of a run
LEAST_PERIODS = 3
RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])


class SuffixTree:
    """How many symbols any two suffixes of a sequence have in common.

    Built in time and memory linear in the length, but for a table of its logarithm times four bytes a symbol.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        """``symbols``: integers from 1; an end mark that is smaller than all is added."""
        n = len(symbols) + 1
        start, stop, edges, width = self._grow([*symbols.tolist(), 0], int(symbols.max(initial=0)) + 1)
        self._tour(n, start, stop, edges, width)

    @staticmethod
    def _grow(s: list[int], width: int) -> tuple[list[int], list[int], dict[int, int], int]:
        """Edges by (node, first symbol); the symbols of each node's edge; leaves are nodes that end with the sequence."""
        n = len(s)
        start, stop, link, edges = [0], [0], [0], {}
        node = edge = length = waiting = 0  # where the next suffix goes on, and how many wait
        for i, symbol in enumerate(s):
            waiting += 1
            inner = 0  # an inner node that still lacks its suffix link
            while waiting:
                if not length:
                    edge = i
                key = node * width + s[edge]
                child = edges.get(key)
                if child is None:
                    edges[key] = len(start)
                    start.append(i)
                    stop.append(n)
                    link.append(0)
                    if inner:
                        link[inner] = node
                        inner = 0
                else:
                    first = start[child]
                    span = stop[child] - first
                    if length >= span:
                        edge += span
                        length -= span
                        node = child
                        continue
                    if s[first + length] == symbol:
                        length += 1
                        if inner:
                            link[inner] = node
                        break
                    split = len(start)
                    edges[key] = split
                    edges[split * width + symbol] = split + 1
                    edges[split * width + s[first + length]] = child
                    start += (first, i)
                    stop += (first + length, n)
                    link += (0, 0)
                    start[child] = first + length
                    if inner:
                        link[inner] = split
                    inner = split
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = i - waiting + 1
        return start, stop, edges, width

    def _tour(self, n: int, start: list[int], stop: list[int], edges: dict[int, int], width: int) -> None:
        """Rank of each suffix, and the least depth between neighbouring leaves on a tour in the order of symbols."""
        keys = np.fromiter(edges.keys(), np.int64, len(edges))
        children = np.fromiter(edges.values(), np.int64, len(edges))
        order = np.argsort(-keys)  # of one node, the child with the smallest symbol comes last and is visited first
        below = children[order].tolist()
        first = np.searchsorted(-keys[order], -(np.arange(1, len(start) + 1) * width - 1)).tolist()
        first.append(len(below))
        spans = (np.array(stop) - np.array(start)).tolist()
        leaves, shallowest, low, open_nodes = [], [], 0, [(0, 0, 0)]  # node, its depth and its parent's
        while open_nodes:
            node, depth, above = open_nodes.pop()
            if above < low:
                low = above
            if stop[node] == n:
                leaves.append(n - depth)
                shallowest.append(low)
                low = n
            else:
                a, b = first[node], first[node - 1] if node else len(below)
                open_nodes += [(child, depth + spans[child], depth) for child in below[a:b]]
        self.rank = np.empty(n, dtype=np.int32)
        self.rank[leaves] = np.arange(n, dtype=np.int32)
        # least depths of 1, 2, 4, ... neighbours in a row
        self._least = [np.array(shallowest, dtype=np.int32)]
        while 2 << len(self._least) - 1 <= n:
            last, step = self._least[-1], 1 << len(self._least) - 1
            self._least.append(np.minimum(last[:-step], last[step:]))

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Symbols that the suffixes from ``a`` and from ``b`` (all different from ``a``) have in common."""
        low, high = np.sort([self.rank[a], self.rank[b]], axis=0)
        level = np.frexp(high - low)[1] - 1
        found = np.empty(len(low), dtype=np.int64)
        for k in np.unique(level):
            at = level == k
            found[at] = np.minimum(self._least[k][low[at] + 1], self._least[k][high[at] + 1 - (1 << k)])
        return found


def _next_smaller(values: list[int]) -> list[int]:
    """Place of the first smaller value after each, or the number of values."""
    found, open_places = [len(values)] * len(values), []
    for i, value in enumerate(values):
        while open_places and values[open_places[-1]] > value:
            found[open_places.pop()] = i
        open_places.append(i)
    return found


def runs_of(symbols: np.ndarray) -> np.ndarray:
    """(start, length, smallest period) of every run of two periods or more, by start and period."""
    n = len(symbols)
    ids = np.unique(symbols, return_inverse=True)[1] + 1
    ahead, back = SuffixTree(ids), SuffixTree(ids[::-1])
    ranks = ahead.rank[:n]
    at = np.arange(n)
    root, end = np.tile(at, 2), np.concatenate([_next_smaller(ranks.tolist()), _next_smaller((-ranks).tolist())])
    period = end - root
    # the end of the sequence is the suffix that has nothing in common with any other
    after = ahead.common(root, end)
    before = back.common(n - root, n - end)
    start, length = root - before, before + period + after
    keep = length >= 2 * period
    found = np.unique(np.column_stack([start, length, period])[keep], axis=0)
    if len(found):  # a root may be several periods long; the smallest has the same run
        new = np.append(True, (found[1:, :2] != found[:-1, :2]).any(axis=1))
        found = found[new]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _stretches(chunk: WordChunk) -> Iterator[tuple[int, int]]:
    """First word and end of the parts of a chunk's texts in which each window of words occurs again."""
    size = SHORTEST // LEAST_PERIODS
    keys, starts = chunk.windows(size)
    part = chunk.text_of[starts]
    while len(starts):
        own = keys ^ mix(part.astype(np.uint64))
        _, which, times = np.unique(own, return_inverse=True, return_counts=True)
        again = times[which] > 1
        keys, starts, part = keys[again], starts[again], part[again]
        inside = covered(starts, size, len(chunk.hashes))
        edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False]))))
        # texts that follow each other are parts of their own
        edges = np.unique(np.concatenate((edges, chunk.offsets[1:-1][inside[chunk.offsets[1:-1].clip(max=len(inside) - 1)]])))
        firsts, ends = edges[:-1], edges[1:]
        long = (ends - firsts >= SHORTEST) & inside[firsts] if len(edges) else np.zeros(0, bool)
        place = np.searchsorted(edges, starts, "right") - 1
        keep = long[place] if len(starts) else np.zeros(0, bool)
        if again.all() and keep.all():
            yield from zip(firsts[long].tolist(), ends[long].tolist(), strict=True)
            return
        keys, starts, part = keys[keep], starts[keep], place[keep]


def text_runs(texts: list[list[bytes]]) -> list[np.ndarray]:
    """(start, length, period) of the runs of each text, by start and period."""
    found: list[list[np.ndarray]] = [[] for _ in texts]
    for chunk in word_chunks(texts):
        for first, end in _stretches(chunk):
            own = runs_of(chunk.hashes[first:end])
            text = int(chunk.text_of[first])
            own[:, 0] += first - chunk.offsets[text]
            found[chunk.first + text].append(own[own[:, 1] >= np.maximum(SHORTEST, LEAST_PERIODS * own[:, 2])])
    return [np.concatenate(f) if f else np.zeros((0, 3), np.int64) for f in found]


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Every column of ``docs`` with ``runs`` and ``collapsed``, the words left of ``text`` joined by one space.

    ``runs`` lists start, length and period, in words, of every run of ``SHORTEST`` words and ``LEAST_PERIODS`` periods
    or more, by start and period.  A word goes if any run has it after the run's first period.  A null or
    empty text has no runs and nothing left; equal rows give equal results.  One text is worked on in one
    task, with memory in proportion to its repetitive parts.  Columns named like a result are replaced.
    """
    source = docs.drop("runs", "collapsed")

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = list(map(split_words, batch["text"].to_pylist()))
            found, left = text_runs(texts), []
            for words, runs in zip(texts, found, strict=True):
                if len(runs):
                    edges = np.zeros(len(words) + 1, dtype=np.int64)
                    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
                    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
                    words = [w for w, gone in zip(words, np.cumsum(edges[:-1]).tolist(), strict=True) if not gone]
                left.append(b" ".join(words).decode("utf-8", "surrogatepass"))
            rows = np.concatenate([*found, np.zeros((0, 3), np.int64)])
            edges = pa.array(np.concatenate(([0], np.cumsum([len(f) for f in found]))), pa.int32())
            runs = pa.ListArray.from_arrays(edges, pa.StructArray.from_arrays(list(map(pa.array, rows.T.copy())), RUN.names))
            yield pa.RecordBatch.from_arrays([*batch.columns, runs, pa.array(left, pa.string())],
                                             [*batch.schema.names, "runs", "collapsed"])

    ship_package(docs.sparkSession)
    schema = T.StructType([*source.schema.fields, T.StructField("runs", T.ArrayType(RUN)), T.StructField("collapsed", T.StringType())])
    return source.mapInArrow(collapse, schema)
