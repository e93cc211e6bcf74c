"""Row rules applied when rows enter the warehouse (insert rules restated as pure
transforms, so they also apply unchanged to streaming DataFrames)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def clamp_negative(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Negative amounts become 0; zero, positive and null values are unchanged.  Idempotent."""
    return df.withColumns({c: F.when(F.col(c) < 0, F.lit(0).cast(df.schema[c].dataType)).otherwise(F.col(c))
                           for c in cols})


def sentinel_to_null(df: DataFrame, cols: Sequence[str], value: str) -> DataFrame:
    """Each column holding exactly ``value`` (case-sensitive, untrimmed) becomes null,
    independently of the others.  Idempotent."""
    return df.withColumns({c: F.nullif(F.col(c), F.lit(value)) for c in cols})


def apply_service_fee(tickets: DataFrame, chosen_ids: DataFrame, percent: int,
                      integer_percent: bool = False) -> DataFrame:
    """Recompute ``taxa_servico`` as a percentage of ``valor`` for the chosen ticket ids.

    ``integer_percent`` divides the percentage by 100 in integers first (so any
    percentage under 100 gives 0), as the long-standing fee routine does.  Tickets
    without a fare and unchosen tickets keep their fee.
    """
    chosen = chosen_ids.select(F.col("id").alias("_chosen_id")).distinct()
    marked = tickets.join(chosen, tickets["id"] == chosen["_chosen_id"], "left")
    if integer_percent:
        fee = F.col("valor") * F.lit(percent // 100) + F.lit(0.0)  # a negative fare would give -0.0
    else:
        fee = F.col("valor") * F.lit(percent) / F.lit(100)
    new_fee = F.when(F.col("_chosen_id").isNotNull() & F.col("valor").isNotNull(), fee).otherwise(
        F.col("taxa_servico"))
    return marked.withColumn("taxa_servico", new_fee.cast("double")).drop("_chosen_id")


def with_defaults(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Supply columns the rows omit (a load time, false flags, zero amounts); columns
    already present are left as they are."""
    missing = {name: (value if hasattr(value, "alias") else F.lit(value))
               for name, value in defaults.items() if name not in df.columns}
    return df.withColumns(missing) if missing else df
