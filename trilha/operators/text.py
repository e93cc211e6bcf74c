"""Token-array operators: word lists, stop-word removal and dictionary lemmatisation.

Dictionaries (stop lists, lexicons) are applied in one of two ways:

* a dictionary of at most ``INLINE_LIMIT`` entries (checked by a bounded
  ``limit(n + 1).collect()``) becomes a constant array or map inside the
  expression, so tokens are rewritten row by row with no shuffle at all;
* a larger dictionary is joined to the exploded tokens (broadcast only if the
  optimizer measures it under the threshold; hot tokens are split by adaptive
  skew-join handling) and token arrays are rebuilt per row in position order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trilha.functions.text import fold_accents

INLINE_LIMIT = 2000


def normalize_word(c: Column | str) -> Column:
    """A supplied word list entry normalised like cleaned text: lower case, spaces
    removed, accents folded."""
    c = F.col(c) if isinstance(c, str) else c
    return fold_accents(F.replace(F.lower(c), F.lit(" "), F.lit("")))


def word_set(words: DataFrame, col: str = "word") -> DataFrame:
    """Distinct normalised words; entries that normalise to nothing are dropped."""
    return (words.select(normalize_word(col).alias("word")).filter(F.col("word") != "").distinct())


def _bounded_rows(df: DataFrame, limit: int) -> list | None:
    rows = df.limit(limit + 1).collect()  # at most limit + 1 rows reach the driver
    return None if len(rows) > limit else rows


def remove_words(df: DataFrame, tokens: str, words: DataFrame, row_key: str | None = None,
                 inline_limit: int = INLINE_LIMIT) -> DataFrame:
    """Drop every token found in ``words`` (column ``word``), keeping order and repeats."""
    rows = _bounded_rows(words.select("word").distinct(), inline_limit)
    if rows is not None:
        listed = F.array(*[F.lit(r["word"]) for r in rows]) if rows else F.array().cast("array<string>")
        return df.withColumn(tokens, F.filter(tokens, lambda t: ~F.array_contains(listed, t)))
    return _rewrite_by_join(df, tokens, words.select(F.col("word").alias("_from"),
                                                     F.lit(None).cast("string").alias("_to"),
                                                     F.lit(True).alias("_drop")), row_key)


def replace_words(df: DataFrame, tokens: str, mapping: DataFrame, src: str = "form", dst: str = "lemma",
                  row_key: str | None = None, inline_limit: int = INLINE_LIMIT) -> DataFrame:
    """Replace each token equal to a ``src`` value by its ``dst`` value, once; other
    tokens pass unchanged and the array keeps its length."""
    pairs = mapping.select(F.col(src).alias("_from"), F.col(dst).alias("_to")).dropDuplicates(["_from"])
    rows = _bounded_rows(pairs, inline_limit)
    if rows is not None:
        if not rows:
            return df
        lookup = F.create_map(*[F.lit(v) for r in rows for v in (r["_from"], r["_to"])])
        return df.withColumn(tokens, F.transform(tokens, lambda t: F.coalesce(F.try_element_at(lookup, t), t)))
    return _rewrite_by_join(df, tokens, pairs.withColumn("_drop", F.lit(False)), row_key)


def _rewrite_by_join(df: DataFrame, tokens: str, dictionary: DataFrame, row_key: str | None) -> DataFrame:
    """Rewrite token arrays through a large dictionary (``_from``, ``_to``, ``_drop``)."""
    if row_key is None:
        raise ValueError("a large dictionary needs a unique row key to rebuild token arrays")
    exploded = df.select(row_key, F.posexplode(tokens).alias("_pos", "_tok"))
    rewritten = (exploded.join(dictionary, exploded["_tok"] == dictionary["_from"], "left")
                 .filter(~F.coalesce(F.col("_drop"), F.lit(False)))
                 .select(row_key, "_pos", F.coalesce(F.col("_to"), F.col("_tok")).alias("_tok")))
    rebuilt = (rewritten.groupBy(row_key)
               .agg(F.array_sort(F.collect_list(F.struct("_pos", "_tok"))).alias("_parts"))
               .select(row_key, F.transform("_parts", lambda p: p["_tok"]).alias("_new")))
    out = df.join(rebuilt, row_key, "left")
    new_tokens = F.when(F.col(tokens).isNull(), F.lit(None)).otherwise(
        F.coalesce(F.col("_new"), F.array().cast("array<string>")))
    return out.withColumn(tokens, new_tokens).drop("_new")
