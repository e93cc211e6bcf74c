"""Operators on document tables, against brute force over small rows made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from trilha.llm import decontaminate, language, lengths, mixing, quality, repeats, secrets, similar

WORDS = [a + b for a in ("ba", "ko", "ri", "su", "ten", "mo") for b in ("la", "vo", "ni", "ds", "per", "gu")]
SCHEMA = "doc_id long, text string, lang string, source string, extra long"


def prose(seed: int, n: int) -> list[str]:
    return random.Random(seed).choices(WORDS, k=n)


def table(spark, texts, langs=None, sources=None):
    rows = [(i if i >= 0 else None, t, (langs or {}).get(i, "xx"), (sources or {}).get(i, "s1"), 7) for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


ODD = [(900, None), (901, ""), (902, " \n\t "), (903, "x"), (903, "x"), (-1, "no id " * 9), (904, "long " * 30_000)]


def test_quality_figures_and_verdicts(spark):
    good = [(i, " ".join(prose(i, 60))) for i in range(40)]
    # junk made up for the test
    bad = [(100 + i, " ".join(w.upper() + "&%&" for w in prose(i, 60))) for i in range(10)]
    docs = table(spark, good + bad + ODD + [(950, "a b c d e f g h\n" * 2 + "a # b\n \n" + " ".join(prose(3, 30)))])
    labels = spark.createDataFrame([(i, 1, 0) for i in range(0, 40, 2)] + [(100, 0, 0), (None, 1, None)],
                                   "doc_id long, quality int, toxic int")
    got = quality.judge_documents(docs.withColumnRenamed("extra", "score"), labels).collect()
    assert len(got) == docs.count()
    by_id = {r["doc_id"]: r for r in got}
    assert all(by_id[i]["kept"] for i, _ in good)
    assert not any(by_id[i]["kept"] for i, _ in bad + [(900, ""), (901, ""), (904, "")])
    row = by_id[950]
    text = next(r["text"] for r in got if r["doc_id"] == 950)
    assert (row["n_words"], row["word_chars"]) == (len(words_of(text)), sum(map(len, words_of(text))))
    assert (row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == (1, 1, 17)


def test_scores_do_not_depend_on_partitions(spark):
    rows = [(i, " ".join(prose(i, 5 + i))) for i in range(60)] + ODD
    labels = spark.createDataFrame([(i, 1, 0) for i in range(0, 60, 3)], "doc_id long, quality int, toxic int")
    found = [sorted(((r["doc_id"] or -1, r["score"]) for r in quality.judge_documents(table(spark, rows).repartition(n), labels).collect()))
             for n in (1, 13)]
    assert found[0] == found[1] and len({score for _, score in found[0]}) > 50
    # the score is the mean log ratio of a text's n-grams between trusted texts and all
    texts = {i: (" ".join(words_of(t)) + " ").encode() for i, t in rows if words_of(t)}

    def buckets(data):
        return [int(b) for b in quality.ngram_buckets(quality.np.frombuffer(data[:-1], quality.np.uint8))] if len(data) > 3 else []

    count = {True: Counter(), False: Counter()}
    for i, t in rows:
        own = buckets((" ".join(words_of(t)) + " ").encode()) if words_of(t) else []
        count[False].update(own)
        count[True].update(own if i in range(0, 60, 3) else [])
    log = quality.np.log
    trusted, total, lent = sum(count[True].values()), sum(count[False].values()) + quality.BUCKETS, quality.FROM_CORPUS
    for i in (7, 30, 59):
        own = buckets(texts[i])
        want = sum(log((1 - lent) * count[True][b] / trusted / ((count[False][b] + 1) / total) + lent) for b in own) / len(own)
        assert dict(found[0])[i] == pytest.approx(want, abs=1e-5)


def test_passages_of_earlier_documents_are_cut(spark):
    shared = prose(1, 70)
    docs = [(1, shared + prose(2, 30)), (2, prose(3, 20) + shared[:55] + prose(4, 9)), (3, prose(5, 10) + shared),
            (4, shared[:49]), (5, prose(2, 30)), (6, shared + prose(2, 30)), (7, (shared[:20] * 6))]
    rows = [(i, " ".join(w)) for i, w in docs] + ODD
    first = {}
    for i, text in sorted((i if i >= 0 else 2**63, t) for i, t in rows if t):
        w = words_of(text)
        for k in range(len(w) - 49):
            first.setdefault(tuple(w[k:k + 50]), i)
    want = Counter()
    for i, text in rows:
        w, gone = words_of(text), set()
        for k in range(len(w) - 49):
            if first[tuple(w[k:k + 50])] < (i if i >= 0 else 2**63):
                gone.update(range(k, k + 50))
        want[(i if i >= 0 else None, " ".join(x for k, x in enumerate(w) if k not in gone), len(w), len(gone))] += 1
    got = Counter(tuple(r) for r in repeats.remove_repeats(table(spark, rows)).collect())
    assert got == want


def test_similarity_classes_match_brute_force(spark):
    base = {g: prose(g, 80) for g in range(12)}
    texts, rng = [], random.Random(5)
    for i in range(120):
        own = list(base[i % 12])
        for _ in range(rng.randrange(4)):
            own[rng.randrange(80)] = "changed"
        texts.append((i, " ".join(own)))
    texts += [(200, "one two"), (201, "one two"), (202, "two one")]
    sets = {i: {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} for i, t in texts for w in [t.split()]}
    links, group = defaultdict(int), {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i != j and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                links[i] += 1
                low, high = sorted((group[i], group[j]))
                group = {k: low if v == high else v for k, v in group.items()}
    got = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in similar.similar_classes(table(spark, texts + ODD)).collect()}
    assert {i: got[i] for i in sets} == {i: (group[i], links[i]) for i in sets}
    assert got[900] == (900, 0)
    kept = similar.one_per_class(table(spark, texts + ODD)).collect()
    assert sorted(r["doc_id"] for r in kept if r["doc_id"] in sets) == sorted(set(group.values()))
    assert [r["doc_id"] for r in kept].count(903) == 1


def test_short_texts_meet_those_with_words_more_or_less_at_the_ends(spark):
    texts = []
    for i in range(300):
        own = prose(1000 + i, 9 + i % 32)
        longer = [own + ["more"], ["more"] + own, own[1:], own[:-1]][i % 4]
        texts += [(2 * i, " ".join(own)), (2 * i + 1, " ".join(longer))]
    sets = [{tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} for _, t in texts for w in [t.split()]]
    want = {i: int(len(sets[i] & sets[i ^ 1]) >= 0.8 * len(sets[i] | sets[i ^ 1])) for i in range(600)}
    got = {r["doc_id"]: r["n_links"] for r in similar.similar_classes(table(spark, texts)).collect()}
    assert got == want and sum(want.values()) > 500


def test_rows_of_one_id_are_judged_by_their_own_text(spark):
    copied, alone, other = (" ".join(prose(i, 40)) for i in (1, 2, 3))
    rows = [(1, copied), (2, copied + " more"), (2, alone), (3, other), (3, copied), (4, other), (5, alone), (-1, copied), (-1, copied)]
    kept = similar.one_per_class(table(spark, rows)).collect()
    assert sorted((r["doc_id"] or -1, r["text"]) for r in kept) == sorted(
        [(1, copied), (2, alone), (3, other), (-1, copied), (-1, copied)])


def test_reordered_benchmark_items_are_found(spark):
    item = prose(1, 40)
    bench = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(prose(2, 30))), (3, None), (4, "too short")],
                                  "item_id long, text string")
    parts = prose(7, 20) + item[25:] + prose(8, 15) + item[:25]
    docs = table(spark, [(1, " ".join(prose(9, 50) + item).upper()), (2, " ".join(parts)), (3, " ".join(prose(6, 90))),
                         (4, " ".join(item[:12] + prose(11, 40)))] + ODD)
    found = decontaminate.find_leaks(docs, bench).collect()
    assert sorted((r["doc_id"], r["item_id"], r["n_matched"]) for r in found) == [(1, 1, 40), (2, 1, 40)]
    kept = decontaminate.remove_leaks(docs, bench)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 2


def greedy_tiles(item, text):
    """Words of an item covered by greedy tiles, by comparing every pair of places."""
    free_item, free_text, total = [True] * len(item), [True] * len(text), 0
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(text)):
                n = 0
                while (i + n < len(item) and j + n < len(text) and item[i + n] == text[j + n] and free_item[i + n] and free_text[j + n]):
                    n += 1
                best = min(best, (-n, i, j))
        n, i, j = best
        if -n < decontaminate.MIN_MATCH:
            return total
        free_item[i:i - n], free_text[j:j - n], total = [False] * -n, [False] * -n, total - n


@pytest.mark.parametrize("held", [7, 10**6])
def test_tiles_match_brute_force(monkeypatch, held):
    monkeypatch.setattr(decontaminate, "SHARED_SEEDS", held)
    monkeypatch.setattr(decontaminate, "MIN_COVERAGE", 0)
    rng = random.Random(held)
    for _ in range(60):
        item, text = (rng.choices("ab", k=rng.randrange(5, 25)) for _ in range(2))
        text += item[8:] + ["c"] + item[:8]
        seeds = decontaminate.Seeds.of([1], [" ".join(item)])
        chunk = next(iter(decontaminate.word_chunks([decontaminate.plain_words(" ".join(text))])))
        assert [n for *_, n in decontaminate.leaks_in(chunk, seeds)] == [greedy_tiles(item, text)] or greedy_tiles(item, text) == 0


def test_repetitive_texts_and_items_are_compared(spark):
    bench = spark.createDataFrame([(1, "na " * 200), (2, "la li " * 100)], "item_id long, text string")
    docs = table(spark, [(1, "na " * 300_000), (2, "li la " * 100_000), (3, "na la " * 1000)])
    found = decontaminate.find_leaks(docs, bench).collect()
    assert sorted((r["doc_id"], r["item_id"], r["n_matched"]) for r in found) == [(1, 1, 200), (2, 2, 200)]


def test_clashing_columns_stay(spark):
    rows = [(i, " ".join(prose(i, 30)) + f" password=Winter{i}2024") for i in range(12)] + [(3, " ".join(prose(0, 30)))]
    names = ["passes", "last_place", "row", "domain", "own_secrets", "own_id", "text_key", "first_id", "slot", "key", "redacted"]
    from pyspark.sql import functions as F

    docs = table(spark, rows).select("*", *[F.lit(i).alias(n) for i, n in enumerate(names)])
    for got in (mixing.mix_sources(docs.drop("domain"), F.lit("web"), {}), secrets.redact_secrets(docs), similar.one_per_class(docs)):
        kept = [n for n in names if n != "domain"]
        assert {tuple(r) for r in got.select(kept).collect()} == {tuple(i for i, n in enumerate(names) if n != "domain")}


def test_long_white_space_is_counted():
    ranks = {bytes([i]): i for i in range(256)}
    count = lengths.token_counter(ranks)
    assert [count(t) for t in (" " * 2_000_000, "a" + "\n" * 1_500_000 + " b", None)] == [2_000_000, 1_500_003, 0]


def test_languages_of_held_out_texts(spark):
    north = ["strak", "hvelm", "groth", "brunk", "skald", "throm"]  # invented languages
    south = ["alio", "memea", "oiro", "lunia", "eavo", "sirea"]
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices(north if i % 2 else south, k=12))) for i in range(80)]
    docs = table(spark, rows, {i: "no" if i % 2 else "so" for i in range(80)})
    model = language.train(docs.filter("doc_id % 5 != 0"))
    got = {r["doc_id"]: r for r in language.identify(table(spark, rows + [(300, None), (301, "12 + 3"), (302, "a"), (303, "½ ²")]), model).collect()}
    assert all(got[i]["lang_pred"] == ("no" if i % 2 else "so") for i in range(80))
    assert [got[i]["lang_pred"] for i in (300, 301, 303)] == ["und"] * 3 and got[302]["lang_pred"] != "und"
    assert all(0 <= r["score"] <= 1 for r in got.values())


def test_copies_do_not_displace_the_other_texts_of_a_language(spark, monkeypatch):
    monkeypatch.setattr(language, "SAMPLE", 20)
    rows = [(i, " ".join(prose(i, 12))) for i in range(20)] + [(100 + i, "copied text") for i in range(4000)]
    assert len(language.train(table(spark, rows)).languages) == language.CENTROIDS


def test_secrets_are_masked_and_numbers_stay(spark):
    # credentials made up for the test
    rng = random.Random(3)
    rows = []
    for i in range(60):
        key = "".join(rng.choices("0123456789abcdef", k=32))
        rows.append((i, f"we set password={key} there" if i % 2 else f"call {rng.randrange(10**15, 10**16)} now"))
    docs = table(spark, rows + ODD)
    got = {r["doc_id"]: r["text"] for r in secrets.redact_secrets(docs).collect()}
    assert all((got[i] == "we set password=[SECRET] there") if i % 2 else got[i] == t for i, t in rows)
    assert secrets.redact_secrets(docs).count() == docs.count()


def test_forest_learns_from_reviewed_findings(spark):
    # keys and order numbers made up for the test; only the words after them tell them apart
    rng = random.Random(5)
    rows, truth = [], {}
    for i in range(240):
        value = "".join(rng.choices("0123456789abcdef", k=31)) + "7"
        truth[i] = rng.random() < 0.5
        after = rng.choice(["opens the vault", "opens every door"]) if truth[i] else rng.choice(["was shipped today", "was shipped late"])
        rows.append((i, f"{' '.join(prose(i, 4))} {value} {after} {' '.join(prose(i + 1, 4))}"))
    docs = table(spark, rows)
    known = secrets.candidates(docs.filter("doc_id < 160"), []).select("doc_id", "candidate").collect()
    reviewed = spark.createDataFrame([(r["doc_id"], r["candidate"], int(truth[r["doc_id"]])) for r in known],
                                     "doc_id long, candidate string, label int")
    got = secrets.find_secrets(docs, reviewed).filter("doc_id >= 160").collect()
    assert len(got) == 80 and all(r["label"] is None for r in got)
    assert sum(r["is_secret"] == truth[r["doc_id"]] for r in got) >= 76


def test_named_values_of_any_form_are_masked(spark):
    # credentials made up for the test
    key = "9f8e7d6c5b4a39281706f5e4d3c2b1a0"
    texts = {1: ("log in with password=Winter2024, please", "log in with password=[SECRET], please"),
             2: ('{"pwd": "a b!", "user": "a b"}', '{"pwd": "[SECRET]", "user": "a b"}'),
             3: ("Secret: p@ss;w0rd!\nnext", "Secret: [SECRET]\nnext"),
             4: (f"see http://x.example/{key} or token = {key}", None), 5: ("a token of love", "a token of love"),
             6: ("password=a and a cat", "password=[SECRET] and a cat")}
    docs = table(spark, [(i, t) for i, (t, _) in texts.items()] + [(20 + i, f"call {10**15 + i} now") for i in range(20)])
    got = {r["doc_id"]: r["text"] for r in secrets.redact_secrets(docs).collect()}
    assert {i: got[i] for i in texts if i != 4} == {i: t for i, (_, t) in texts.items() if i != 4}
    assert key not in got[4] and got[4].endswith("token = [SECRET]") and got[25] == f"call {10**15 + 5} now"


def test_length_histogram_answers_every_limit(spark):
    sizes = [0, 3, 3, 8, 20, 20, 21]
    got = lengths.length_histogram(spark.createDataFrame([(n,) for n in sizes], "n_tokens long")).collect()
    for r in got:
        limit = r["n_tokens"]
        assert r["documents_within"] == sum(n <= limit for n in sizes)
        assert r["truncated_tokens"] == sum(min(n, limit) for n in sizes)


def test_byte_vocabulary_counts_tokens(spark):
    ranks = {bytes([i]): i for i in range(256)} | {b"ab": 256}
    got = lengths.encoded_lengths(table(spark, [(1, "abab ab"), (2, None), (3, "")]), ranks).collect()
    assert sorted(map(tuple, got)) == [(1, 4), (2, 0), (3, 0)]


def test_shortage_goes_to_siblings_first(spark):
    texts, langs, sources = [], {}, {}
    for i in range(400):
        texts.append((i, " ".join(prose(i, 10))))
        sources[i] = "small" if i < 10 else "big" if i < 200 else "other"
        langs[i] = "en" if i < 200 else "fr"
    docs = table(spark, texts, langs, sources)
    from pyspark.sql import functions as F

    got = mixing.mix_sources(docs, F.lit("web"), {}, budget=2000, max_epochs=2)
    taken = {r["source"]: r["n"] for r in got.groupBy("source").agg(F.sum(F.col("n_tokens") * F.col("epochs")).alias("n")).collect()}
    # English gets 1000: the small source gives all it has twice, its sibling the rest.
    assert taken == {"small": 200, "big": 800, "other": 1000}
    assert mixing.mix_sources(table(spark, ODD), F.lit("web"), {}).filter("n_tokens = 0").count() == 0
    again = mixing.mix_sources(docs, F.lit("web"), {}, budget=2000, max_epochs=2)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, got.collect()))


@pytest.mark.parametrize("run", [
    lambda d, s: similar.similar_classes(d), lambda d, s: repeats.remove_repeats(d), lambda d, s: secrets.redact_secrets(d),
    lambda d, s: language.identify(d, language.train(d)),
    lambda d, s: quality.judge_documents(d, s.createDataFrame([], "doc_id long, quality int, toxic int")),
    lambda d, s: decontaminate.find_leaks(d, s.createDataFrame([], "item_id long, text string")),
    lambda d, s: lengths.length_histogram(lengths.encoded_lengths(d, {bytes([i]): i for i in range(256)})),
])
def test_empty_tables_give_no_rows(spark, run):
    assert run(spark.createDataFrame([], SCHEMA), spark).count() == 0
