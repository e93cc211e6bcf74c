"""Exact seeded sampling without replacement."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TWO_64 = float(2 ** 64)


def _uniform(seed: int, key: str):
    """A value in [0, 1) from a seeded 64-bit hash of the key."""
    h = F.xxhash64(F.lit(seed), F.col(key)).cast("double")
    return (h + F.lit(2.0 ** 63)) / F.lit(_TWO_64)


def sample_n(df: DataFrame, n: int, seed: int, key: str) -> DataFrame:
    """Exactly min(n, rows) rows: those with the smallest seeded hash of a unique key.

    The same seed and input give the same rows.  A threshold on the hash keeps
    about 1.1 n + a margin rows first (one counting pass), so only that
    small set is sorted; if too few pass, the threshold is relaxed.
    """
    total = df.count()
    if total <= n:
        return df
    u = _uniform(seed, key)
    fraction = min(1.0, (1.1 * n + 100.0) / total)
    while True:
        candidates = df.withColumn("_u", u).filter(F.col("_u") < F.lit(fraction))
        if fraction >= 1.0 or candidates.count() >= n:
            break
        fraction = min(1.0, fraction * 2)
    return candidates.orderBy("_u", key).limit(n).drop("_u")
