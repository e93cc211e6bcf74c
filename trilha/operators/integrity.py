"""Table constraints as jobs that return the offending rows (empty when the table is sound)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, rows) for every required column holding nulls; one pass over the table."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stacked = counts.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                                          F.col(c).cast("long").alias("rows"))
                                                 for c in cols])).alias("s")).select("s.*")
    return stacked.filter(F.col("rows") > 0)


def check_unique(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Key values that occur more than once, with their counts."""
    return df.groupBy(*key).agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1)


def check_references(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Child rows whose non-null foreign key names no parent row."""
    keys = parent.select(F.col(pk).alias("_pk"))
    return child.filter(F.col(fk).isNotNull()).join(keys, F.col(fk) == keys["_pk"], "left_anti")


def check_domain(df: DataFrame, col: str, values: Sequence[str] | None = None,
                 max_length: int | None = None) -> DataFrame:
    """Rows whose non-null value is outside the domain or longer than ``max_length`` characters."""
    bad = F.lit(False)
    if values is not None:
        bad = bad | (F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
    if max_length is not None:
        bad = bad | F.coalesce(F.char_length(col) > max_length, F.lit(False))
    return df.filter(bad)
