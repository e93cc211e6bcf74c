"""The corpus pipeline from documents to the training mix, on a small table made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline

WORDS = [a + b for a in ("ba", "ko", "ri", "su", "ten", "mo") for b in ("la", "vo", "ni", "ds", "per", "gu")]


def prose(seed: int, n: int = 60) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def test_every_stage_takes_effect(spark, scratch):
    item = prose(500, 40)
    texts = {i: prose(i) for i in range(60)}
    texts[100] = texts[3] + " more"  # a near copy
    texts[101] = prose(101, 20) + " " + item
    texts[102] = prose(102) + " password=Winter2024"  # a credential made up for the test
    texts |= {103: "too short", 104: None, 105: "", 106: "again " * 90, 107: prose(107)}
    rows = [(i, t, None if i == 107 else "en", f"src{i % 3}", len(t or ""), i) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, passes long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(0, 60, 2)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, scratch)
        assert kept.columns == docs.columns
    found = {r["doc_id"]: r for r in kept.collect()}
    assert set(found) == set(texts) - {100, 101, 103, 104, 105, 106}
    assert found[102]["text"].endswith(" password=[SECRET]") and found[102]["n_chars"] == len(found[102]["text"])
    assert all(found[i]["text"] == texts[i] and found[i]["passes"] == i for i in found if i != 102)

    mix = corpus_pipeline.run(spark, scratch).collect()
    assert {r["doc_id"] for r in mix} <= set(found) and all(r["epochs"] > 0 for r in mix)
    words = sum(len(r["text"].split()) * r["epochs"] for r in mix)
    total = sum(len(r["text"].split()) for r in found.values())
    assert abs(words - total) < 5 * 61  # each source exceeds its share by less than a document


def test_an_empty_table_stays_empty(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
