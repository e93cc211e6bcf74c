"""Joins rows to one entry per key when a few keys may hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_KEYS = 1_000  # entries that are sent to every task at most
SLOTS = 1 << 20  # hash values of keys that are sent to every task at most


def may_match(rows: DataFrame, entries: DataFrame, key: str, how: str = "left_semi") -> DataFrame:
    """Rows whose ``key`` shares a hash value with one of ``entries``, or with ``left_anti`` those that don't.

    This spares most rows a shuffle before an exact join, as long as the entries are few beside ``SLOTS``; with
    more of them, that join just gets more rows.
    """
    slots = entries.select(F.pmod(F.xxhash64(key), F.lit(SLOTS)).alias("slot")).distinct()
    return rows.join(F.broadcast(slots), F.pmod(F.xxhash64(rows[key]), F.lit(SLOTS)) == slots["slot"], how)


def look_up(rows: DataFrame, entries: DataFrame, keys: list[str], n: str) -> DataFrame:
    """``rows`` with their entry; rows without one go.

    ``entries`` has one row per key, with the number ``n`` of rows of that key, and should be stored or small to
    compute, as it is read three times.  Keys with more than one in ``HOT_KEYS`` of these rows are fewer than
    ``HOT_KEYS``, whatever the data, so their entries are broadcast; only the rows of other keys are shuffled.
    """
    least = (entries.agg(F.sum(n)).first()[0] or 0) / HOT_KEYS
    hot = F.broadcast(entries.filter(F.col(n) > least).drop(n))
    others = entries.filter(F.col(n) <= least).drop(n)
    return (rows.join(hot, keys)
            .unionByName(rows.join(F.broadcast(hot.select(keys)), keys, "left_anti").join(others, keys)))
