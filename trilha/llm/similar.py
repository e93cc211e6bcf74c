"""Near-duplicate texts by a chosen-path join on five-word shingles.

1. Every text becomes a set of shingle hashes, with a sketch of its smallest ones.  Texts
   with equal sets are copies; one of them stands for all from here on.
2. Each of several runs samples a few sketch tokens per text by a hash that all texts share,
   and texts that sampled the same token meet in a bucket.  Small buckets are compared sketch by
   sketch.  A large one whose texts mostly look like its smallest is a group of candidates as
   it is; any other is split again by tokens sampled anew, at most ``DEPTH`` times.
3. Candidate groups are compared exactly on whole sets, in pairs of blocks.

A pair of similarity ``MIN_SIMILARITY`` meets in one run with a known chance, which sets the
number of runs for ``TARGET_RECALL``.  Pairs are never listed: a comparison returns one row
per text, with its number of links and the smallest text that it is linked to.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trilha.llm.words import WordChunk, mix, split_words, word_chunks
from trilha.operators.graph import connected_components
from trilha.operators.keys import materialize
from trilha.session import ship_package

SHINGLE = 5
MIN_SIMILARITY = 0.8
TARGET_RECALL = 0.99  # in buckets split DEPTH times; far higher in others
SKETCH = 32
SAMPLED = 1.5  # tokens that a text samples in each bucket, on average
SCALE = 1_000_000  # of the hashes that tokens are sampled by
DEPTH = 5
DENSE = 0.8  # share of a large bucket that must look like its smallest text
SMALL_BUCKET = 400
MIN_OVERLAP = 0.6  # of two sketches; pairs of MIN_SIMILARITY share about 0.89
BLOCK = 512
SHARD_TOKENS = 2_000_000
SLOTS = 1 << 20  # hash values of doc_id that are sent to every task at most


def runs_needed() -> int:
    """Runs after which a pair of ``MIN_SIMILARITY`` has met with a chance of ``TARGET_RECALL``."""
    met = 1.0
    for _ in range(DEPTH):
        met = 1 - math.exp(-SAMPLED * MIN_SIMILARITY * met)
    return math.ceil(math.log(1 - TARGET_RECALL) / math.log(1 - met))


def shingle_sets(chunk: WordChunk) -> tuple[np.ndarray, np.ndarray]:
    """(text, token) of every distinct shingle, sorted; a text of fewer words is one shingle."""
    tokens, starts = chunk.windows(SHINGLE)
    owner = chunk.text_of[starts]
    short = np.flatnonzero((chunk.counts > 0) & (chunk.counts < SHINGLE))
    if len(short):
        place = np.arange(1, SHINGLE, dtype=np.uint64)
        whole = [np.sum(mix(chunk.hashes[a:b] ^ place[:b - a])) for a, b in
                 zip(chunk.offsets[short], chunk.offsets[short + 1], strict=True)]
        tokens, owner = np.append(tokens, np.array(whole, dtype=np.uint64)), np.append(owner, short)
    order = np.lexsort((tokens, owner))
    tokens, owner = tokens[order], owner[order]
    new = np.ones(len(tokens), dtype=bool)
    new[1:] = (tokens[1:] != tokens[:-1]) | (owner[1:] != owner[:-1])
    return owner[new], tokens[new]


def _sketches(batches):
    for batch in batches:
        ids, rows = batch["doc_id"], []
        for chunk in word_chunks(map(split_words, batch["text"].to_pylist())):
            owner, tokens = shingle_sets(chunk)
            edges = np.searchsorted(owner, np.arange(len(chunk.counts) + 1))
            sums = np.zeros(len(tokens) + 1, dtype=np.uint64)
            np.cumsum(mix(tokens), out=sums[1:])
            keys = (sums[edges[1:]] - sums[edges[:-1]]).view(np.int64).tolist()
            low = tokens.astype(np.uint32).view(np.int32)
            for key, a, b in zip(keys, edges[:-1].tolist(), edges[1:].tolist(), strict=True):
                rows.append((key, b - a, low[a:min(b, a + SKETCH)]) if b > a else (None, 0, None))
        keys, sizes, sketches = zip(*rows, strict=True) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [ids, pa.array(keys, pa.int64()), pa.array(sizes, pa.int64()), pa.array(sketches, pa.list_(pa.int32()))],
            ["doc_id", "key", "size", "sketch"])


def _with_text_keys(name):
    """Adds the key of its text to every row."""
    def add(batches):
        for batch in batches:
            for sketched in _sketches([batch]):
                yield pa.RecordBatch.from_arrays([*batch.columns, sketched["key"]], [*batch.schema.names, name])
    return add


def _first_neighbours(linked: np.ndarray) -> np.ndarray:
    """The smallest member of each row's connected group in a symmetric matrix of links."""
    roots = np.arange(len(linked))
    while True:
        lower = np.minimum(roots, np.where(linked, roots[None, :], len(linked)).min(axis=1))
        lower = lower[lower]
        if (lower == roots).all():
            return roots
        roots = lower


def shared_tokens(sets: list[np.ndarray]) -> np.ndarray:
    """How many tokens each two sets share."""
    tokens, which, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    common = np.cumsum(times > 1) - 1  # only tokens of two sets or more can be shared
    keep = times[which] > 1
    owner, column = owner[keep], common[which[keep]]
    shared, width = np.zeros((len(sets), len(sets)), dtype=np.float32), 8192
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for first in range(0, int((times > 1).sum()), width):
        a, b = np.searchsorted(column, [first, first + width])
        part = np.zeros((len(sets), width), dtype=np.float32)
        part[owner[a:b], column[a:b] - first] = 1
        shared += part @ part.T
    return shared


def _groups(table: pa.Table, names: list[str]):
    """Row numbers of each distinct value of some integer columns."""
    values = [table[name].to_numpy() for name in names]
    order = np.lexsort(values)
    new = np.flatnonzero(np.any([np.diff(v[order]) != 0 for v in values], axis=0)) + 1
    return np.split(order, new)


def _link_sketches(table: pa.Table) -> pa.Table:
    """Links of each text to the smallest text of its group, for every bucket of a shard."""
    keys, sketches = table["key"].to_numpy(), table["sketch"].to_pylist()
    sets, edges = {}, set()
    for rows in _groups(table, ["path"]):
        rows = rows[np.argsort(keys[rows])]
        if len(rows) <= 8:
            own = [sets.setdefault(int(keys[r]), frozenset(sketches[r])) for r in rows]
            for j in range(1, len(rows)):
                for i in range(j):
                    if len(own[i] & own[j]) >= MIN_OVERLAP * min(len(own[i]), len(own[j])):
                        edges.add((int(keys[rows[j]]), int(keys[rows[i]])))
            continue
        own = [np.array(sketches[r]) for r in rows]
        sizes = np.array([len(s) for s in own])
        roots = _first_neighbours(shared_tokens(own) >= MIN_OVERLAP * np.minimum(sizes[:, None], sizes[None, :]))
        edges.update((int(keys[rows[i]]), int(keys[rows[r]])) for i, r in enumerate(roots) if r < i)
    u, v = zip(*edges, strict=True) if edges else ((), ())
    return pa.table({"u": pa.array(u, pa.int64()), "v": pa.array(v, pa.int64())})


def _link_texts(table: pa.Table) -> pa.Table:
    """Exact links between whole sets, for every pair of blocks of a shard."""
    keys, copies, blocks = (table[c].to_numpy() for c in ("key", "copies", "block"))
    tokens, found = table["tokens"], []
    for rows in _groups(table, ["candidates", "low", "high"]):
        rows = rows[np.argsort(keys[rows])]
        sets = [tokens[int(r)].values.to_numpy() for r in rows]
        sizes = np.array([len(s) for s in sets])
        shared = shared_tokens(sets)
        linked = shared >= MIN_SIMILARITY * (sizes[:, None] + sizes[None, :] - shared)
        np.fill_diagonal(linked, False)
        if table["low"][int(rows[0])] != table["high"][int(rows[0])]:
            linked &= blocks[rows][:, None] != blocks[rows][None, :]
        roots = _first_neighbours(linked)
        found.append((keys[rows], linked @ copies[rows], keys[rows][roots]))
    columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 3
    return pa.table({"key": columns[0], "links": columns[1].astype(np.int64), "root": columns[2]})


def _sampled(rows: DataFrame) -> DataFrame:
    """(path, key) for each token that a text samples in the bucket it is in.

    Hashes are held against one scale, so that what a text samples, a shorter one that shares it samples too.
    """
    pick = F.filter("sketch", lambda t: F.pmod(F.xxhash64(F.col("path"), t), F.lit(SCALE)) * F.size("sketch") < SCALE * SAMPLED)
    return (rows.select("key", "path", F.explode(pick).alias("token"))
            .select("key", F.xxhash64("path", "token", F.lit(1)).alias("path")))


def _candidate_links(texts: DataFrame) -> DataFrame:
    """Edges between texts that met in a bucket and look alike."""
    n = texts.count()
    level = texts.select("key", "sketch",
                         F.explode(F.sequence(F.lit(1).cast("long"), F.lit(runs_needed()))).alias("path"))
    sketches, small, links = texts.select("key", "sketch"), [], []
    split = sketches  # of the texts in buckets that may be split again
    for depth in range(DEPTH):
        paths = materialize(_sampled(level))
        sizes = paths.groupBy("path").agg(F.count("*").alias("n"), F.min("key").alias("least")).filter("n > 1")
        met = materialize(paths.join(sizes, "path"))
        small.append(met.filter(F.col("n") <= SMALL_BUCKET).select("path", "key"))
        large = met.filter(F.col("n") > SMALL_BUCKET)
        if large.isEmpty():
            break
        split = materialize(split.join(large.select("key").distinct(), "key", "left_semi"))
        own = F.array_intersect("sketch", "least_sketch")
        alike = (large.join(split, "key")
                 .join(split.withColumnsRenamed({"key": "least", "sketch": "least_sketch"}), "least")
                 .groupBy("path").agg(F.avg((F.size(own) >= MIN_OVERLAP * F.size("sketch")).cast("int")).alias("alike")))
        dense = F.col("alike") >= (DENSE if depth < DEPTH - 1 else 0)
        large = materialize(large.join(alike, "path"))
        links.append(large.filter(dense).select(F.col("key").alias("u"), F.col("least").alias("v")).filter("u != v"))
        level = large.filter(~dense).select("key", "path").join(split, "key")
    buckets = small[0]
    for more in small[1:]:
        buckets = buckets.unionByName(more)
    shards = max(16, n // 2_000)
    found = (buckets.join(sketches, "key")
             .groupBy(F.pmod(F.xxhash64("path"), F.lit(shards)).alias("shard"))
             .applyInArrow(_link_sketches, "u long, v long"))
    for more in links:
        found = found.unionByName(more)
    return found.distinct()


def _may_be_in(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Rows of ``docs`` whose doc_id shares a hash value with one of ``ids`` (``left_semi``) or with none (``left_anti``).

    At most ``SLOTS`` values are broadcast.  They spare most texts a shuffle as long as ``ids`` are few
    beside ``SLOTS``; with more of them the exact join that follows just gets more rows.
    """
    slots = ids.select(F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS)).alias("slot")).distinct()
    return docs.join(F.broadcast(slots), F.pmod(F.xxhash64(docs["doc_id"]), F.lit(SLOTS)) == slots["slot"], how)


def _exact_links(docs: DataFrame, members: DataFrame) -> DataFrame:
    """(key, links, root) from whole sets; ``members``: key, doc_id, copies, candidates (a group)."""
    def tokenise(batches):
        for batch in batches:
            sets = []
            for chunk in word_chunks(map(split_words, batch["text"].to_pylist())):
                owner, tokens = shingle_sets(chunk)
                sets += np.split(tokens.view(np.int64), np.searchsorted(owner, np.arange(1, len(chunk.counts))))
            own = [None if not len(s) else int(np.sum(mix(s.view(np.uint64))).view(np.int64)) for s in sets]
            rows = pa.array([a == b for a, b in zip(own, batch["key"].to_pylist(), strict=True)])
            columns = [batch[c] for c in ("key", "copies", "candidates", "n")] + [pa.array(sets, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["key", "copies", "candidates", "n", "tokens"]).filter(rows)

    sizes = members.groupBy("candidates").agg(F.count("*").alias("n"))
    texts = _may_be_in(docs.select("doc_id", "text"), members, "left_semi").join(members.join(sizes, "candidates"), "doc_id")
    sets = materialize(texts.mapInArrow(tokenise, "key long, copies long, candidates long, n long, tokens array<long>")
                       .dropDuplicates(["key"]))
    n_blocks = F.ceil(F.col("n") / BLOCK)
    pairs = (sets.withColumn("block", F.pmod(F.xxhash64("key"), n_blocks))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), n_blocks - 1)))
             .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))
    tokens = pairs.agg(F.sum(F.size("tokens"))).first()[0] or 0
    shards = max(16, tokens // SHARD_TOKENS)
    return (pairs.select("key", "copies", "block", "candidates", "low", "high", "tokens")
            .groupBy(F.pmod(F.xxhash64("candidates", "low", "high"), F.lit(shards)).alias("shard"))
            .applyInArrow(_link_texts, "key long, links long, root long"))


def similar_classes(docs: DataFrame) -> DataFrame:
    """(doc_id, class_id, n_links) for every row of ``docs``.

    Documents are linked when their shingle sets have a Jaccard similarity of at least
    ``MIN_SIMILARITY``; linked documents, directly or through others, share a class, named by
    its smallest doc_id.  ``n_links`` counts the other documents linked directly, copies
    included.  Texts of under five words equal only themselves.  Null and blank texts, and
    rows without a doc_id, link to nothing.
    """
    return _classes(docs).select("doc_id", "class_id", "n_links")


def _classes(docs: DataFrame) -> DataFrame:
    """Like :func:`similar_classes`, with the key of each text and whether the row names its class (``first``)."""
    ship_package(docs.sparkSession)
    slim = materialize(docs.select("doc_id", "text").mapInArrow(
        _sketches, "doc_id long, key long, size long, sketch array<int>"))
    texts = materialize(slim.filter("key is not null and doc_id is not null").groupBy("key")
                        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"),
                             F.first("sketch").alias("sketch")))
    links = materialize(_candidate_links(texts))
    near = connected_components(links.select(F.col("u").alias("id")).unionByName(links.select("v")
                                .withColumnRenamed("v", "id")).distinct(), links)
    members = materialize(near.withColumnsRenamed({"id": "key", "component": "candidates"})
                          .join(texts.drop("sketch"), "key"))
    exact = materialize(_exact_links(docs, members).groupBy("key", "root").agg(F.sum("links").alias("links")))
    groups = connected_components(exact.select(F.col("key").alias("id")).distinct(),
                                  exact.select(F.col("key").alias("u"), F.col("root").alias("v")))
    named = groups.join(members.select(F.col("key").alias("id"), "doc_id"), "id")
    classes = named.join(named.groupBy("component").agg(F.min(F.struct("doc_id", "id")).alias("least")), "component")
    linked = (classes.select(F.col("id").alias("key"), F.col("least.doc_id").alias("class_id"), F.col("least.id").alias("class_key"))
              .join(exact.groupBy("key").agg(F.sum("links").alias("links")), "key"))
    every = (texts.select("key", F.col("doc_id").alias("first_id"), "copies").join(linked, "key", "left")
             .select("key", F.coalesce("class_id", "first_id").alias("class_id"),
                     F.coalesce("class_key", "key").alias("class_key"),
                     (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    return (slim.withColumn("key", F.when(F.col("doc_id").isNotNull(), F.col("key"))).join(every, "key", "left")
            .select("doc_id", "key", F.coalesce((F.col("class_key") == F.col("key")) & (F.col("class_id") == F.col("doc_id")),
                                                F.lit(True)).alias("first"),
                    F.coalesce("class_id", "doc_id").alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")))


def one_per_class(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each class: the one that names it.

    Rows that share a doc_id are judged each by its own text; of copies among them one stays.
    """
    classes = materialize(_classes(docs))
    ids = materialize(classes.filter("doc_id is not null").groupBy("doc_id")
                      .agg(F.max("first").alias("stays"), F.count("*").alias("n")).filter("not stays or n > 1"))
    dropped, repeated = ids.filter("not stays").select("doc_id"), ids.filter("stays").select("doc_id")
    suspects = _may_be_in(docs, dropped, "left_semi").join(dropped, "doc_id", "left_anti").select(docs.columns)
    kept = _may_be_in(docs, dropped, "left_anti").select(docs.columns).unionByName(suspects)
    if repeated.isEmpty():
        return kept
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    firsts = classes.filter("first").select(F.col("doc_id").alias("first_id"), "key").distinct()
    named = kept.filter("doc_id is not null")
    text_key = "_".join(["text_key", *docs.columns])  # longer than any name in use
    own = (_may_be_in(named, repeated, "left_semi").select(docs.columns)
           .mapInArrow(_with_text_keys(text_key), f"{fields}, `{text_key}` long"))
    own = (own.join(firsts, (own["doc_id"] == firsts["first_id"]) & own[f"`{text_key}`"].eqNullSafe(firsts["key"]), "left_semi")
           .withColumn(text_key, F.coalesce(f"`{text_key}`", F.xxhash64("text"))).dropDuplicates(["doc_id", text_key]))
    return (_may_be_in(named, repeated, "left_anti").select(docs.columns)
            .unionByName(kept.filter("doc_id is null")).unionByName(own.select(docs.columns)))
