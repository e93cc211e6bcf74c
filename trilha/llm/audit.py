"""Shows how filters interact: what each removes in any order, alone, or after others have removed it.

Every filter keeps a list of the ids that fail it, for each part of the corpus.  The lists are
split into ranges of ids and sorted.  One task merges all lists of a range, which tells for every id
the set of filters that it fails.  The sizes of these sets, summed over the ranges, give the size of
each union and difference of lists, and so the figures of every order of the filters; no order is
run over the documents.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trilha.llm.lookups import look_up
from trilha.operators.keys import materialize
from trilha.session import ship_package

RANGE_IDS = 2_000_000  # ids on the lists of one range, on average
_ALL, _GOOD, _TOXIC = 0, -1, -2  # lists that are not of a filter
_FIGURES = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def repeated_texts(docs: DataFrame) -> DataFrame:
    """(part, id) of documents whose text one with a smaller doc_id has; ``docs`` has part, id, doc_id and text_key."""
    first = materialize(docs.groupBy("text_key").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).filter("n > 1"))
    return (look_up(docs.select("part", "id", "doc_id", "text_key"), first, ["text_key"], "n")
            .filter("first_id < doc_id or (doc_id is null and first_id is not null)").select("part", "id"))


def merge_lists(lists: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The ids on some sorted lists, each once and in order, and a bit for every list that has it.

    A stable sort takes lists that are sorted already as runs and merges them, galloping over
    stretches that come from one list only.
    """
    ids = np.concatenate(lists)
    order = np.argsort(ids, kind="stable")
    ids = ids[order]
    bits = np.repeat(1 << np.arange(len(lists)), [len(x) for x in lists])[order]
    first = np.flatnonzero(np.append(True, ids[1:] != ids[:-1])) if len(ids) else np.zeros(0, np.int64)
    return ids[first], np.bitwise_or.reduceat(bits, first) if len(first) else bits


def _on_list(ids: np.ndarray, listed: np.ndarray) -> np.ndarray:
    """Which of some ids are on a sorted list."""
    if not len(listed):
        return np.zeros(len(ids), dtype=bool)
    return listed[np.searchsorted(listed, ids).clip(max=len(listed) - 1)] == ids


def _merge_range(n_filters: int):
    """For each part, how many ids of a range fail each set of filters, and how many of these are good or toxic."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        parts = table["part"].combine_chunks().dictionary_encode()
        names, part = parts.dictionary.to_pylist(), parts.indices.fill_null(-1).to_numpy(zero_copy_only=False)
        which, ids = table["list"].to_numpy(), table["id"].to_numpy()
        good, toxic = (np.sort(ids[which == kind]) for kind in (_GOOD, _TOXIC))
        # sorted by part and list
        edges = np.flatnonzero(np.diff(part, prepend=-2, append=-2))
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            if part[a] < 0:
                continue
            ends = a + np.searchsorted(which[a:b], np.arange(n_filters + 2))
            merged, fails = merge_lists([ids[x:y] for x, y in zip(ends[:-1], ends[1:], strict=True)])
            fails = fails >> 1  # the first list has every document
            sizes = [np.bincount(fails[chosen], minlength=1 << n_filters) for chosen in
                     (slice(None), _on_list(merged, good), _on_list(merged, toxic))]
            met = np.flatnonzero(sizes[0])
            yield pa.RecordBatch.from_arrays([pa.array([names[part[a]]] * len(met)), *[pa.array(x) for x in
                                              (met, *[s[met] for s in sizes])]], ["part", "fails", "n", "good", "toxic"])
    return merge


def _figures_by_order(names: list[str]):
    """The figures of every order of the filters, from a part's sizes of the sets of filters that documents fail."""
    every, sets = list(permutations(range(len(names)))), np.arange(1 << len(names))

    def figures(table: pa.Table) -> pa.Table:
        sizes = np.zeros((3, len(sets)), dtype=np.int64)
        sizes[:, table["fails"].to_numpy()] = [table[c].to_numpy() for c in ("n", "good", "toxic")]
        rows, shares = [], np.zeros(len(names), dtype=np.int64)
        for order in every:
            earlier = 0
            for step, own in enumerate(order, 1):
                fails, before = sets & (1 << own) != 0, sets & earlier != 0
                earlier |= 1 << own
                removed, good, toxic = sizes[:, fails & ~before].sum(axis=1)
                shares[own] += removed
                rows.append((own, "".join(names[k] for k in order), step, sizes[0, sets & earlier == 0].sum(), removed,
                             sizes[0, fails & before].sum(), sizes[0, 1 << own], good, toxic))
        own, order, step, *counts = map(np.array, zip(*rows, strict=True))
        return pa.table([pa.array([table["part"][0].as_py()] * len(rows)), order, pa.array(step, pa.int32()), *counts, shares[own]],
                        names=["part", "filter_order", "step", *_FIGURES])
    return figures


def audit_filters(docs: DataFrame, part: Column, fails: Mapping[str, Column], labels: DataFrame,
                  repeats: str | None = None) -> DataFrame:
    """One row per part, order of the filters and step, with the documents of the part that are

    - kept: after this step, and removed: by it
    - redundant: failing this step's filter, but removed earlier
    - unique_fails: failing no other filter
    - good_lost, toxic_lost: removed by this step, and labelled as good or as toxic
    - shapley: removed by this filter, summed over all orders

    ``fails`` maps a filter's one-letter name to its condition of failure on the columns of ``docs`` (``doc_id``,
    ``text``, ...); null counts as passing.  ``repeats`` names a further filter, which repeated texts fail in all but the document
    with the smallest id.  ``labels`` has ``doc_id``, ``quality`` and ``toxic``.

    Documents that share an id count once in a part, and fail what any of them fails; those without
    an id count once for each text, after all others.  A null part is an empty one, a null text an empty one.  No
    documents, no rows.
    """
    ship_package(docs.sparkSession)
    names = [*fails, *([repeats] if repeats else [])]
    text = F.coalesce("text", F.lit(""))
    key = F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))
    failed = F.array_compact(F.array(F.lit(_ALL), *[F.when(c, F.lit(i)) for i, c in enumerate(fails.values(), 1)]))
    read = materialize(docs.select(F.coalesce(part, F.lit("")).alias("part"), "doc_id", key.alias("text_key"), failed.alias("lists"))
                       .withColumn("id", F.coalesce("doc_id", -F.abs(F.shiftright("text_key.a", 1)) - 1)))
    lists = read.select("part", F.explode("lists").alias("list"), "id")
    if repeats:
        lists = lists.unionByName(repeated_texts(read).select("part", F.lit(len(names)).alias("list"), "id"))
    marked = F.array_compact(F.array(F.when(F.col("quality") == 1, F.lit(_GOOD)), F.when(F.col("toxic") == 1, F.lit(_TOXIC))))
    lists = materialize(lists.unionByName(labels.filter("doc_id is not null").select(
        F.lit(None).cast("string").alias("part"), F.explode(marked).alias("list"), F.col("doc_id").alias("id"))))
    ranges = lists.repartitionByRange(max(1, -(-lists.count() // RANGE_IDS)), "id").sortWithinPartitions("part", "list", "id")
    sizes = (ranges.mapInArrow(_merge_range(len(names)), "part string, fails long, n long, good long, toxic long")
             .groupBy("part", "fails").agg(*[F.sum(c).alias(c) for c in ("n", "good", "toxic")]))
    counts = ", ".join(f"{name} long" for name in _FIGURES)
    return sizes.groupBy("part").applyInArrow(_figures_by_order(names), f"part string, filter_order string, step int, {counts}")
