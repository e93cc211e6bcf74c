"""Rebuilds conversations from messages that quote what they answer.

A message may quote all of its parent or a few lines, with or without older quotes.  Its lines of
the lowest quoting level are looked up among the lines that messages wrote themselves; the
message that wrote most of them is the parent.  A line also counts together with the one above
it, which tells short answers such as thanks apart by what they answer.  Where no message wrote
them, the oldest quoted lines lead to an earlier message of the conversation.  Links are
followed to the first message, which names the conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trilha.operators.keys import materialize

_MARKS = r"^((?:>[ \t]?)*)"


def _marked(line: Column) -> Column:
    """A line's quoting level and its text without the marks."""
    marks = F.regexp_extract(line, _MARKS, 1)
    return F.struct((F.length(marks) - F.length(F.replace(marks, F.lit(">")))).alias("level"),
                    F.substring(line, F.length(marks) + 1, F.length(line)).alias("text"))


def _at(level: Column) -> Column:
    """The lines of one level."""
    own = F.filter("lines", lambda line: line["level"] == level)
    return F.array_join(F.transform(own, lambda line: line["text"]), "\n")


def _digest(text: Column) -> Column:
    """Hash of a text without regard to case and white space."""
    return F.xxhash64(F.trim(F.regexp_replace(F.lower(text), r"\s+", " ")))


def _passages(level: Column) -> Column:
    """Hashes of the lines of one level, alone and with the line above, and of all of them together."""
    def passage(line: Column, i: Column) -> Column:
        above = F.get("hashed", i - 1)
        pair = F.when(above["level"] >= level, F.xxhash64(F.col("folder"), above["level"] - level, above["hash"], line["hash"]))
        return F.when(line["level"] == level, F.array(F.xxhash64(F.col("folder"), line["hash"]), pair))

    found = F.flatten(F.filter(F.transform("hashed", passage), lambda p: p.isNotNull()))
    whole = F.xxhash64(F.col("folder"), _digest(_at(level)), F.lit("whole"))
    return F.when(F.size(found) > 0, F.array_sort(F.array_distinct(F.array_compact(F.concat(found, F.array(whole))))))


def _writers(messages: DataFrame, quoted: str) -> DataFrame:
    """(id, writer_id, writer) of messages whose ``quoted`` passages another one wrote.

    The writer has most of the passages, then the fewest others, then the smallest message_id.  Equal texts and equal
    quotes are compared once, and only with the texts that have the rarest passage of the quote.
    """
    texts = materialize(messages.filter("wrote is not null").groupBy(F.xxhash64("wrote").alias("text_key"))
                        .agg(F.first("wrote").alias("wrote"), F.min(F.struct("message_id", "id")).alias("first")))
    places = texts.select("text_key", F.explode("wrote").alias("passage"))
    quotes = messages.filter(F.col(quoted).isNotNull()).select("id", F.xxhash64(quoted).alias("quote_key"), quoted)
    known = materialize(
        quotes.groupBy("quote_key").agg(F.first(quoted).alias("q")).select("quote_key", F.explode("q").alias("passage"))
        .join(places.groupBy("passage").agg(F.count("*").alias("n")), "passage")
        .groupBy("quote_key").agg(F.array_sort(F.collect_list("passage")).alias("known"),
                                  F.min(F.struct("n", "passage"))["passage"].alias("passage"))
        .withColumn("known_key", F.xxhash64("known")))
    fit = F.struct((-F.size(F.array_intersect("known", "wrote"))).alias("shared"), F.size("wrote").alias("size"), "first")
    best = (known.groupBy("known_key").agg(F.first("known").alias("known"), F.min("passage").alias("passage"))
            .join(places, "passage").join(texts, "text_key").groupBy("known_key").agg(F.min(fit)["first"].alias("first")))
    return (quotes.join(known.select("quote_key", "known_key"), "quote_key").join(best, "known_key")
            .select("id", F.col("first.id").alias("writer_id"), F.col("first.message_id").alias("writer"))
            .filter("id != writer_id"))


def _first_messages(links: DataFrame) -> DataFrame:
    """(id, first_id, depth, cut) from (id, writer_id, away): where the links lead, and how far.

    Every round doubles the distance followed.  Messages that quote each other in a circle begin with the smallest
    id, whose own link is ``cut``.
    """
    n = links.count()
    cut = links.select("id").limit(0)
    while True:
        own = links.join(cut.withColumn("cut", F.lit(True)), "id", "left").withColumn("cut", F.coalesce("cut", F.lit(False)))
        begins = F.col("writer_id").isNull() | F.col("cut")
        state = materialize(own.select(
            "id", "cut", F.when(begins, F.col("id")).otherwise(F.col("writer_id")).alias("first_id"),
            F.when(begins, 0).otherwise(F.col("away")).cast("long").alias("depth"), begins.alias("done"),
            F.least("id", F.when(~begins, F.col("writer_id"))).alias("least")))
        followed = 1
        while followed <= 2 * n and not state.filter("not done").isEmpty():
            ahead = state.select(F.col("id").alias("first_id"), F.col("first_id").alias("next_id"), F.col("depth").alias("more"),
                                 F.col("done").alias("ends"), F.col("least").alias("next_least"))
            moved = (state.filter("not done").join(ahead, "first_id")
                     .select("id", "cut", F.col("next_id").alias("first_id"), (F.col("depth") + F.col("more")).alias("depth"),
                             F.col("ends").alias("done"), F.least("least", "next_least").alias("least")))
            state = materialize(state.filter("done").unionByName(moved))
            followed *= 2
        circles = state.filter("not done")
        if circles.isEmpty():
            return state.select("id", "first_id", "depth", "cut")
        cut = materialize(cut.unionByName(circles.select(F.col("least").alias("id")).distinct()
                                          .join(circles.select(F.col("first_id").alias("id")).distinct(), "id")))


def link_quotations(messages: DataFrame) -> DataFrame:
    """(folder, conversation, depth, message_id, parent_id, author, text) of every message.

    ``messages`` has ``folder``, ``message_id``, ``author`` and ``body``; quotes are linked within a
    folder, which may be null for all.  Sorted by ``depth`` and ``message_id``, a conversation reads in the order of
    replies, and ``text`` is free of quotes.  ``parent_id`` is null for a first message and where the
    quoted one is missing; of several with the same text, the smallest id is taken.  A conversation is named by its first
    message or, where that is missing, by the text quoted from it.  Rows that repeat a folder and message_id count once (the first in order of lines); a
    null body is empty.
    """
    lines = F.transform(F.split(F.coalesce("body", F.lit("")), "\r?\n"), _marked)
    once = (messages.select("folder", "message_id", "author", lines.alias("lines"))
            .groupBy("folder", "message_id").agg(F.min(F.struct("lines", "author")).alias("m"))
            .select(F.xxhash64("folder", "message_id").alias("id"), "folder", "message_id", "m.author", "m.lines"))
    written = F.filter("lines", lambda line: line["text"].rlike(r"\S"))
    hashed = F.transform(written, lambda line: F.struct(line["level"].alias("level"), _digest(line["text"]).alias("hash")))
    levels = F.filter("hashed.level", lambda level: level > 0)
    read = (once.withColumn("hashed", hashed).withColumn("nearest", F.array_min(levels))
            .withColumn("oldest", F.coalesce(F.array_max(levels), F.lit(0))))
    passages = materialize(read.select(
        "id", "message_id", "nearest", "oldest",
        F.when(F.col("oldest") == 0, F.col("id")).otherwise(_digest(_at(F.col("oldest")))).alias("conversation"),
        _passages(F.lit(0)).alias("wrote"), _passages(F.col("nearest")).alias("answers"),
        F.when(F.col("oldest") > F.col("nearest"), _passages(F.col("oldest"))).alias("begins")))
    parents = materialize(_writers(passages, "answers"))
    earlier = _writers(passages.join(parents, "id", "left_anti").select("id", "message_id", "begins", F.lit(None).cast(
        "array<long>").alias("wrote")).unionByName(passages.select("id", "message_id", F.lit(None).cast(
            "array<long>").alias("begins"), "wrote")), "begins")
    far = passages.select("id", (F.col("oldest") - F.col("nearest") + 1).alias("away"))
    links = materialize(parents.withColumn("away", F.lit(1)).withColumn("direct", F.lit(True))
                        .unionByName(earlier.join(far, "id").withColumn("direct", F.lit(False))))
    ends = _first_messages(passages.select("id").join(links, "id", "left").select("id", "writer_id", "away"))
    named = passages.select(F.col("id").alias("first_id"), "conversation", "oldest")
    placed = (ends.join(named, "first_id").join(links.filter("direct").select("id", "writer"), "id", "left")
              .select("id", "conversation", (F.col("depth") + F.col("oldest")).cast("int").alias("depth"),
                      F.when(~F.col("cut"), F.col("writer")).alias("parent_id")))
    return (once.withColumn("text", F.trim(_at(F.lit(0)))).join(placed, "id")
            .select("folder", "conversation", "depth", "message_id", "parent_id", "author", "text"))
