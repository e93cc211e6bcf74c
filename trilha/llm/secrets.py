"""Finds credentials in texts and tells them from harmless strings with a random forest.

Candidates are runs of 16 or more key characters with a digit, and whatever is assigned to a
name such as password.  Each occurrence is judged by its own neighbours.  The forest sees a
candidate's length, its changes between letters, digits and cases, how much of it
dictionary words cover, whether it lies in a path, and the words before and after it.  It is trained
on labelled findings; :func:`label_by_format` labels those whose form leaves no doubt.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trilha.operators.keys import materialize

#: Words that name a credential, and what may stand between one and its value.
_NAMES = r"(?:password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key)"
_ASSIGNED = r"""["']?\s{0,2}[:=]>?\s{0,2}["']?"""
#: A value in quotes ends with them, any other at white space, without the punctuation of a sentence.
_VALUE = (rf"""(?<=[:=][>\s"']{{0,4}})(?=[^\s"'>])(?<=(?i:{_NAMES}){_ASSIGNED})"""
          r"""(?:(?<=")[^"\n]+(?=")|(?<=')[^'\n]+(?=')|\S*[^\s"'.,;)\]}>])""")
_KEY = r"(?<![A-Za-z0-9/+_-])(?=[A-Za-z/+_-]*[0-9])[A-Za-z0-9/+_-]{16,}={0,2}"
CANDIDATE = f"(?:{_VALUE}|{_KEY})"
CONTEXT = 40  # characters before and after a candidate in which its neighbours are looked for
DICTIONARY_WORDS = 1_000
TRAINING_FINDINGS = 20_000  # most labelled findings that the forest is fitted on
MASK = "[SECRET]"
DISTINCTIVE = r"^(?=.*[0-9]).{8,}$"  # secrets that are masked wherever they stand; others could be parts of words
#: The end of a text before a named credential, and prefixes of issued keys.
_NAMED = rf"(?i){_NAMES}(?:\W{{0,4}}|{_ASSIGNED})$"
_ISSUED = r"^(AKIA|ASIA)[A-Z0-9]{16}$|^gh[pousr]_[A-Za-z0-9]{36}$|^xox[abpr]-"
_NUMBERS = ["length", "transitions", "coverage", "digits", "slashes", "in_path"]


def dictionary(docs: DataFrame, size: int = DICTIONARY_WORDS) -> list[str]:
    """The ``size`` most frequent words of four to twelve letters in the whole corpus."""
    words = docs.select(F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word"))
    top = (words.filter(F.length("word").between(4, 12)).groupBy("word").count()
           .orderBy(F.desc("count"), "word").limit(size))
    return [r["word"] for r in top.collect()]


def _removed(column: Column, pattern: str) -> Column:
    """Characters of a text column that a pattern covers."""
    return F.length(column) - F.length(F.regexp_replace(column, pattern, ""))


def _matches() -> Column:
    """The candidates of ``text`` in order."""
    return F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0))


def _gaps() -> Column:
    """The text before each candidate, back to the one before it, and the text after the last."""
    return F.split("text", CANDIDATE, -1)


def _words(column: str) -> Column:
    return F.filter(F.split(F.lower(column), r"[^\p{L}]+"), lambda w: w != "")


def candidates(docs: DataFrame, words: list[str]) -> DataFrame:
    """(doc_id, candidate, before, after, and the figures the forest uses), one row per candidate of a text and the words around it."""
    def occurrence(match: Column, i: Column) -> Column:
        earlier = F.coalesce(F.concat(F.get("gaps", i - 1), F.get("matches", i - 1)), F.lit(""))
        later = F.concat(F.get("gaps", i + 1), F.coalesce(F.get("matches", i + 1), F.lit("")))
        return F.struct(match.alias("candidate"), F.right(F.concat(earlier, F.get("gaps", i)), F.lit(CONTEXT)).alias("before"),
                        F.left(later, F.lit(CONTEXT)).alias("after"))

    found = (docs.filter(F.col("text").rlike(CANDIDATE)).select("doc_id", _matches().alias("matches"), _gaps().alias("gaps"))
             .select("doc_id", F.explode(F.array_distinct(F.transform("matches", occurrence))).alias("o"))
             .select("doc_id", "o.candidate", "o.before", "o.after"))
    c = F.col("candidate")
    changes = r"(?<=[a-z])(?=[A-Z0-9])|(?<=[A-Z])(?=[a-z0-9])|(?<=[0-9])(?=[A-Za-z])"
    covered = _removed(F.lower(c), "|".join(sorted(words, key=lambda w: (-len(w), w)))) if words else F.lit(0)
    return (found.withColumn("length", F.length(c))
            .withColumn("transitions", (F.length(F.regexp_replace(c, changes, " ")) - F.length(c)) / F.length(c))
            .withColumn("coverage", covered / F.length(c))
            .withColumn("digits", _removed(c, "[0-9]") / F.length(c))
            .withColumn("slashes", _removed(c, "/"))
            .withColumn("in_path", F.col("before").rlike(r"(://|[\w.]/|\.)\S*$").cast("int"))
            .withColumn("neighbours", F.concat(F.slice(F.reverse(_words("before")), 1, 3),
                                               F.transform(F.slice(_words("after"), 1, 3), lambda w: F.concat(F.lit(">"), w)))))


def label_by_format(found: DataFrame) -> DataFrame:
    """``found`` with ``label``: 1 for issued or named credentials, 0 for plain numbers, paths and words, else null."""
    secret = F.col("candidate").rlike(_ISSUED) | F.col("before").rlike(_NAMED)
    harmless = F.col("candidate").rlike(r"^[0-9/+_-]+$") | (F.col("in_path") == 1) | (F.col("coverage") > 0.5)
    return found.withColumn("label", F.when(secret, 1.0).when(harmless, 0.0))


def find_secrets(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """(doc_id, candidate, before, after, label, probability, is_secret) of every candidate of every text.

    ``labelled`` (doc_id, candidate, label) holds reviewed findings; without it, labels come
    from :func:`label_by_format`.  If the labels are not of both kinds there is nothing to learn,
    and a candidate counts as secret only when it is labelled so.  Null texts have no
    candidates; repeated rows give repeated findings.
    """
    found = candidates(docs, dictionary(docs))
    if labelled is None:
        found = label_by_format(found)
    else:
        reviewed = labelled.groupBy("doc_id", "candidate").agg(F.max("label").cast("double").alias("label"))
        found = found.join(reviewed, ["doc_id", "candidate"], "left")
    found = materialize(found)
    known = (found.filter("label is not null").orderBy(F.xxhash64("candidate", "doc_id"), "candidate", "doc_id")
             .limit(TRAINING_FINDINGS))
    columns = ["doc_id", "candidate", "before", "after", "label"]
    if known.select("label").distinct().count() < 2:
        probability = F.coalesce("label", F.lit(0.0))
        return found.select(*columns, probability.alias("probability"), (probability > 0.5).alias("is_secret"))
    model = Pipeline(stages=[
        HashingTF(inputCol="neighbours", outputCol="near", numFeatures=64, binary=True),
        VectorAssembler(inputCols=[*_NUMBERS, "near"], outputCol="features"),
        RandomForestClassifier(numTrees=20, maxDepth=6, seed=11, probabilityCol="chances",
                               featureSubsetStrategy="onethird"),
    ]).fit(materialize(known))
    probability = vector_to_array("chances")[1]
    return model.transform(found).select(*columns, probability.alias("probability"),
                                         (probability > 0.5).alias("is_secret"))


def redact_secrets(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``MASK``; rows and other columns stay.

    Only texts with a candidate are shuffled, to meet their findings.  Null and empty texts stay as they are; rows
    that share a doc_id, or have none, lose the secrets found in any of them.
    """
    secrets = (find_secrets(docs, labelled).filter("is_secret").groupBy(F.col("doc_id").alias("own_id"))
               .agg(F.collect_set("candidate").alias("own_secrets")))
    own = F.coalesce("own_secrets", F.array().cast("array<string>"))
    suspect = F.coalesce(F.col("text").rlike(CANDIDATE), F.lit(False))
    shown = F.transform(_matches(), lambda match: F.when(F.array_contains(own, match), F.lit(MASK)).otherwise(match))
    masked = F.array_join(F.flatten(F.zip_with(_gaps(), shown, lambda gap, match: F.array(gap, F.coalesce(match, F.lit(""))))), "")
    longest_first = F.array_sort(F.filter(own, lambda secret: secret.rlike(DISTINCTIVE)), lambda a, b: F.length(b) - F.length(a))
    redacted = F.aggregate(longest_first, masked, lambda text, secret: F.replace(text, secret, F.lit(MASK)))
    held = docs.filter(suspect).select("text", F.struct("*").alias("row"))
    clean = (held.join(secrets, F.col("row.doc_id").eqNullSafe(secrets["own_id"]), "left")
             .select("row", redacted.alias("redacted")))
    return docs.filter(~suspect).unionByName(clean.select(*[F.col("redacted" if c == "text" else f"row.`{c}`").alias(c) for c in docs.columns]))
