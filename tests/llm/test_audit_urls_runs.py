"""Filter audits, host reputations and repetitive stretches, against brute force over rows made up for the tests."""

from __future__ import annotations

import random
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from trilha.llm import audit, reputation, runs

LABELS = "doc_id long, quality int, toxic int"


def test_audit_equals_running_every_order(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice(["a", "ab", "abc", "b c", "c", "", None]), rng.choice(["x", "y", None])) for i in range(300)]
    labels = [(i, rng.randrange(2), rng.randrange(2)) for i in range(0, 300, 2)] + [(None, 1, 1), (0, None, None), (999, 1, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    fails = {"A": F.col("text").contains("a"), "B": F.col("text").contains("b"), "C": F.col("text").contains("c")}
    got = audit.audit_filters(docs, F.col("lang"), fails, spark.createDataFrame(labels, LABELS), repeats="R").collect()

    first, failed = {}, {}
    for i, text, part in rows:
        own = {name for name in "ABC" if name.lower() in (text or "")}
        failed[i] = part or "", own | ({"R"} if (text or "") in first else set())
        first.setdefault(text or "", i)
    good, toxic = ({i for i, *marks in labels if marks[k]} for k in (0, 1))
    want, shares = {}, Counter()
    for part in ("", "x", "y"):
        own = {i: f for i, (p, f) in failed.items() if p == part}
        for order in permutations("ABCR"):
            left = set(own)
            for step, name in enumerate(order, 1):
                hit = {i for i, f in own.items() if name in f}
                removed = hit & left
                left -= removed
                shares[part, name] += len(removed)
                want[part, "".join(order), step] = (len(left), len(removed), len(hit - removed), sum(own[i] == {name} for i in hit),
                                                    len(removed & good), len(removed & toxic))
    assert {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:9] for r in got} == want
    assert all(r["shapley"] == shares[r["part"], r["filter_order"][r["step"] - 1]] for r in got)


def test_audit_of_odd_rows(spark):
    # rows that share an id count once, those without an id once for each text, and none is a repeat of another
    rows = [(1, "a"), (1, "a"), (1, "z"), (None, "a"), (None, "a"), (None, "q"), (None, None), (2, "long " * 50_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("part", F.lit(7)).withColumn("list", F.lit("own"))
    got = audit.audit_filters(docs, F.lit(None), {"A": F.col("text") == "a"}, spark.createDataFrame([], LABELS), repeats="R")
    found = {(r["filter_order"], r["step"]): (r["kept"], r["removed"]) for r in got.collect()}
    assert found == {("AR", 1): (3, 2), ("AR", 2): (3, 0), ("RA", 1): (4, 1), ("RA", 2): (3, 1)}
    assert audit.audit_filters(docs.limit(0), F.lit("x"), {"A": F.lit(True)}, spark.createDataFrame([], LABELS)).count() == 0


def test_lists_merge_like_sets():
    rng = np.random.default_rng(1)
    lists = [np.unique(rng.integers(0, 60, n)) for n in (0, 5, 40, 60)]
    ids, bits = audit.merge_lists(lists)
    assert dict(zip(ids.tolist(), bits.tolist(), strict=True)) == {
        i: sum(1 << k for k, own in enumerate(lists) if i in own) for i in set().union(*map(set, map(np.ndarray.tolist, lists)))}


RULES = {"net/": "block", "a.net/en/": "allow", "com/x": "block"}


def test_longest_rule_decides(spark):
    urls = {"http://A.Net/en/1?q": ("a.net", "/en/1", "a.net/en/", "allow"), "x://b.a.net/EN/": ("b.a.net", "/EN/", "net/", "block"),
            "http://anet/": ("anet", "/", None, "allow"), "http://net#/en/": ("net", "", None, "allow"),
            "https://b.com/xy://z/": ("b.com", "/xy://z/", "com/x", "block"), "no address": ("", "", None, "allow"),
            "://": ("", "", None, "allow"), None: ("", "", None, "allow"), "http://É.net/a\nb": ("É.net", "/a\nb", "net/", "block")}
    rows = list(enumerate(urls)) * 2
    got = reputation.judge_urls(spark.createDataFrame(rows, "page_id long, url string"),
                                spark.createDataFrame([], "host string, n long, good long"), RULES)
    assert Counter(tuple(r)[:5] for r in got.collect()) == Counter((i, *urls[u]) for i, u in rows)


def test_reputation_is_shared_within_a_domain(spark):
    # hosts made up for the test: all but one domain are mostly good
    labelled = [(f"www.site{i}.com", 40, 36 + i % 4) for i in range(30)]
    labelled += [(f"p{i}.spam.co.uk", 30, i % 3) for i in range(8)] + [("ok.spam.co.uk", 400, 390), ("good.co.uk", 50, 50)]
    hosts = [h for h, *_ in labelled] + ["new.spam.co.uk", "new.site1.com", "other.co.uk", "one", ""]
    got = {r["host"]: r for r in reputation.judge_urls(
        spark.createDataFrame([(i, f"http://{h}/") for i, h in enumerate(hosts)], "page_id long, url string"),
        spark.createDataFrame(labelled, "host string, n long, good long"), {}).collect()}
    blocked = {h for h, r in got.items() if r["verdict"] == "block"}
    assert blocked == {f"p{i}.spam.co.uk" for i in range(8)}
    assert got["new.spam.co.uk"]["good_share"] < got["other.co.uk"]["good_share"] < got["www.site3.com"]["good_share"]
    assert all(0 <= r["good_share"] <= r["bound"] <= 1 for r in got.values())


def all_runs(words):
    """Every run of ``words``, by comparing them at each distance."""
    found, n = {}, len(words)
    for period in range(1, n // 2 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            if end - start >= period:
                found.setdefault((start, end + period), period)
            start = max(end, start + 1)
    return sorted((a, b - a, p) for (a, b), p in found.items())


@pytest.mark.parametrize("letters", [1, 2, 3])
def test_runs_of_short_sequences(letters):
    rng = random.Random(letters)
    for _ in range(300):
        own = [rng.randrange(letters) for _ in range(rng.randrange(1, 40))]
        assert [tuple(r) for r in runs.runs_of(np.array(own)).tolist()] == all_runs(own)


def test_repetitive_texts_are_collapsed(spark):
    rng, texts = random.Random(3), [None, "", " \n ", "one", "again " * 30_000]
    words = [a + b for a in "bdfg" for b in "aeiou"]
    for _ in range(150):
        own = []
        while len(own) < 120:
            base = rng.choices(words, k=rng.choice([1, 2, 3, 5, 8, 13, 20]))
            own += (base * 30)[:rng.randrange(len(base), 5 * len(base) + 20)]
        texts.append(" ".join(own))
    docs = spark.createDataFrame([(i // 2, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    total = 0
    for row, text in zip(runs.collapse_runs(docs.coalesce(1)).collect(), texts, strict=True):
        own = (text or "").split()
        want = ([(0, 30_000, 1)] if len(own) == 30_000 else
                [r for r in all_runs(own) if r[1] >= max(runs.SHORTEST, runs.LEAST_PERIODS * r[2])])
        gone = {i for start, length, period in want for i in range(start + period, start + length)}
        assert [tuple(r) for r in row["runs"]] == sorted(want, key=lambda r: (r[0], r[2]))
        assert row["collapsed"] == " ".join(w for i, w in enumerate(own) if i not in gone)
        total += len(want)
    assert total > 100 and runs.collapse_runs(docs.limit(0)).count() == 0
