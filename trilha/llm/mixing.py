"""Mixes sources to target weights over a tree of domains, languages and sources.

A token budget flows down the tree by weight.  A node never gets more than its documents
hold over ``max_epochs`` passes; what it cannot take goes to its siblings first, and leaves
the parent only when all of them are full.  Each source then gives whole passes over its
documents and, for the rest, a prefix of the next pass, whose order is seeded.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trilha.operators.keys import materialize
from trilha.session import new_work_dir

LEVELS = ["domain", "language", "origin"]
MAX_EPOCHS = 4
SEED = 17


def count_words(text: str) -> Column:
    """Words of a text column, as a plain measure of its tokens."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def share_out(nodes: DataFrame, parents: list[str], name: str) -> DataFrame:
    """Add ``given``: each parent's ``budget`` shared among its nodes by ``weight``, at most ``capacity`` each.

    Nodes fill up in the order of capacity per weight.  The common level of those that are not
    full is the highest that any prefix of full nodes leaves for the others.
    """
    family = Window.partitionBy(*parents)
    ordered = family.orderBy(F.col("capacity") / F.col("weight"), name)
    full = F.coalesce(F.sum("capacity").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(ordered.rowsBetween(0, Window.unboundedFollowing))
    return (nodes.withColumn("level", (F.col("budget") - full) / open_weight)
            .withColumn("level", F.max("level").over(family))
            .withColumn("given", F.least(F.col("capacity").cast("double"), F.col("weight") * F.col("level")))
            .drop("level"))


def leaf_budgets(leaves: DataFrame, weights: Mapping[str, float], budget: float | None, max_epochs: int) -> DataFrame:
    """Add ``given`` tokens to each leaf (``LEVELS``, tokens).

    ``weights`` maps ``domain``, ``domain/language`` and ``domain/language/origin`` to a relative
    weight among siblings; a node that it does not name weighs 1, and one of weight 0 gets nothing.
    Without a ``budget`` it is the number of tokens in the corpus.
    """
    listed = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair]) if weights else None
    plan = leaves.filter("tokens > 0").withColumn("capacity", F.col("tokens") * max_epochs)
    for depth in range(len(LEVELS)):
        path = F.concat_ws("/", *LEVELS[:depth + 1])
        weight = F.coalesce(F.try_element_at(listed, path), F.lit(1.0)) if weights else F.lit(1.0)
        plan = plan.withColumn(f"weight_{depth}", weight).filter(F.col(f"weight_{depth}") > 0)
    total = F.lit(float(budget)) if budget is not None else F.sum("tokens").over(Window.partitionBy())
    given = plan.withColumn("given", total.cast("double"))
    for depth in range(len(LEVELS)):
        parents, node = LEVELS[:depth], LEVELS[:depth + 1]
        nodes = given.groupBy(*node).agg(F.sum("capacity").alias("capacity"), F.first(f"weight_{depth}").alias("weight"),
                                         F.first("given").alias("budget"))
        shared = share_out(nodes, parents, LEVELS[depth]).select(*node, "given")
        given = given.drop("given").join(shared, node)
    return given.select(*LEVELS, "tokens", "documents", "given")


def _place(passes: str) -> Column:
    """A document's place in the seeded order of the pass after ``passes`` whole ones."""
    return F.xxhash64(F.lit(SEED), F.col(passes), F.col("doc_id"))


def mix_sources(docs: DataFrame, domain: Column, weights: Mapping[str, float], budget: float | None = None,
                max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """The chosen rows of ``docs`` with ``domain``, ``n_tokens`` and ``epochs``, the times each is to be read.

    The last document of a prefix is taken whole, so a source exceeds its share by less than one
    document.  Rows without words are never chosen; a null language or source is a node named
    ``unknown``; rows with the same doc_id are chosen or left together.  Columns of
    ``docs`` named like a result are replaced.
    """
    own = [F.coalesce(c, F.lit("unknown")) for c in (domain, F.col("lang"), F.col("source"))]
    plain = docs.drop("domain", "n_tokens", "epochs")
    # a document's own columns stay in one, so that their names don't matter
    keyed = docs.select(F.struct(*plain.columns).alias("row"), "doc_id", *[c.alias(n) for c, n in zip(own, LEVELS, strict=True)],
                        count_words("text").alias("n_tokens")).filter("n_tokens > 0")
    slim = materialize(keyed.drop("row"))
    leaves = slim.groupBy(*LEVELS).agg(F.sum("n_tokens").alias("tokens"), F.count("*").alias("documents"))
    plan = materialize(leaf_budgets(leaves, weights, budget, max_epochs)
                       .withColumn("passes", F.floor(F.col("given") / F.col("tokens") + 1e-9))
                       .withColumn("rest", F.greatest(F.lit(0.0), F.col("given") - F.col("passes") * F.col("tokens"))))
    # The end of a prefix is found in two steps, each over about the square root of a source's documents.
    part = F.floor((F.col("place") / F.lit(2.0**64) + 0.5) * F.ceil(F.sqrt("documents")))
    placed = (slim.join(plan.filter("rest >= 1"), LEVELS).withColumn("place", _place("passes"))
              .withColumn("part", part))
    leaf = Window.partitionBy(*LEVELS)
    running = leaf.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ends = (placed.groupBy(*LEVELS, "rest", "part").agg(F.sum("n_tokens").alias("size"))
            .withColumn("before", F.coalesce(F.sum("size").over(running), F.lit(0)))
            .filter("before < rest and before + size >= rest").select(*LEVELS, "part", "before"))
    within = leaf.orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (placed.join(ends, [*LEVELS, "part"])
            .withColumn("before", F.col("before") + F.coalesce(F.sum("n_tokens").over(within), F.lit(0)))
            .filter("before < rest").groupBy(*LEVELS).agg(F.max("place").alias("last_place")))
    # Written and read again, so that the optimizer knows its size and can spare the texts a shuffle.
    path = new_work_dir(docs.sparkSession, "source-plan")
    plan.join(cuts, LEVELS, "left").select(*LEVELS, "passes", "last_place").coalesce(1).write.parquet(path)
    chosen = keyed.join(docs.sparkSession.read.parquet(path), LEVELS)
    extra = F.coalesce((_place("passes") <= F.col("last_place")).cast("long"), F.lit(0))
    return (chosen.withColumn("epochs", F.col("passes") + extra).filter("epochs > 0")
            .select("row.*", "domain", "n_tokens", "epochs"))
