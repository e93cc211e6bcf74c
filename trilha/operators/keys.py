"""Surrogate ids and natural-key lookups.

``assign_ids`` numbers rows 1..n in a chosen order without a single-partition
window: rows are range-partitioned and sorted, tagged with a per-partition
sequence, materialised (range boundaries are sampled, so the partitioning must be
fixed before offsets are computed), and shifted by the row counts of the earlier
partitions.  Only one row per partition ever meets in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trilha.session import checkpoint_root, ship_package

_SEQ_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage by a reliable checkpoint in the session's shared checkpoint folder.

    The rows are persisted (memory, spilling to disk) while the checkpoint is
    written, so computing them and saving them take one pass instead of two.
    """
    checkpoint_root(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return kept.checkpoint(eager=True)
    finally:
        kept.unpersist()


def assign_ids(
    df: DataFrame,
    order_by: Sequence[Column | str] | None,
    id_col: str = "id",
    start: int = 0,
) -> DataFrame:
    """Add ``id_col`` = start + 1, 2, ... in ``order_by`` order (partition order when None).

    Ascending sorts put nulls first and compare text by code point, like the
    keys of the tables this numbers.
    """
    keys = [F.col(c) if isinstance(c, str) else c for c in (order_by or [])]
    source = df
    if keys:
        # the input is read twice (range sampling, partitioning): persist it once
        source = df.persist(StorageLevel.MEMORY_AND_DISK)
        df = source.repartitionByRange(*keys).sortWithinPartitions(*keys)
    tagged = materialize(df.withColumn("_seq", F.monotonically_increasing_id()))
    if keys:
        source.unpersist()
    part = F.shiftright(F.col("_seq"), _SEQ_BITS)
    offsets = (tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_offset", F.coalesce(
                   F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0))))
    # one row per partition: small by construction
    numbered = (tagged.withColumn("_part", part)
                .join(F.broadcast(offsets.select("_part", "_offset")), "_part")
                .withColumn(id_col, (F.lit(start) + F.col("_offset")
                                     + F.col("_seq").bitwiseAND(F.lit((1 << _SEQ_BITS) - 1)) + 1)
                            .cast("long")))
    return numbered.select(id_col, *[c for c in df.columns if c != id_col])


def lookup_key(
    df: DataFrame,
    dim: DataFrame,
    pairs: Sequence[tuple[str, str]],
    id_col: str,
    out: str,
    how: str = "left",
) -> DataFrame:
    """Resolve a (possibly composite, possibly null) natural key to a dimension id.

    Parts compare null-safely, so a place without a state still matches.  The
    dimension is reduced to one id per key first, so a lookup never multiplies
    rows.  ``how='inner'`` drops the misses (a required key).
    """
    rkeys = [r for _, r in pairs]
    d = dim.groupBy(*rkeys).agg(F.max(id_col).alias(out))
    renamed = d.select(*[F.col(r).alias(f"_k{i}") for i, r in enumerate(rkeys)], out)
    cond = None
    for i, (lcol, _) in enumerate(pairs):
        term = df[lcol].eqNullSafe(renamed[f"_k{i}"])
        cond = term if cond is None else cond & term
    joined = df.join(renamed, cond, how)
    return joined.drop(*[f"_k{i}" for i in range(len(pairs))])


def assign_id_ranges(df: DataFrame, order_by: Sequence[Column | str], weight: str,
                     start_col: str = "first_id", start: int = 0) -> DataFrame:
    """Give each row a run of ``weight`` consecutive ids, runs in ``order_by`` order.

    ``start_col`` is the first id of the row's run (ids start at ``start`` + 1).
    Like :func:`assign_ids`, but offsets are sums of weights: per-partition totals
    (one row per partition) are combined on the driver side of a broadcast, and
    the running sum inside each partition is taken partition-locally.
    """
    ship_package(df.sparkSession)
    keys = [F.col(c) if isinstance(c, str) else c for c in order_by]
    source = df.persist(StorageLevel.MEMORY_AND_DISK)
    ordered = source.repartitionByRange(*keys).sortWithinPartitions(*keys)
    tagged = materialize(ordered.withColumn("_part", F.spark_partition_id()))
    source.unpersist()
    totals = (tagged.groupBy("_part").agg(F.sum(weight).alias("_w"))
              .withColumn("_offset", F.coalesce(
                  F.sum("_w").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                  F.lit(0))))
    schema = T.StructType([*tagged.schema.fields, T.StructField(start_col, T.LongType())])
    offsets = {int(r["_part"]): int(r["_offset"]) for r in totals.collect()}  # one row per partition

    def runs(batches):
        carry: dict[int, int] = {}
        for pdf in batches:
            if pdf.empty:
                yield pdf.assign(**{start_col: pdf[weight].astype("int64")})
                continue
            part = int(pdf["_part"].iloc[0])
            base = carry.get(part, offsets.get(part, 0))
            csum = pdf[weight].astype("int64").cumsum()
            pdf[start_col] = start + base + csum - pdf[weight].astype("int64") + 1
            carry[part] = base + int(csum.iloc[-1])
            yield pdf

    return tagged.mapInPandas(runs, schema).drop("_part")
