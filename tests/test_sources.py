"""Raw export chunks, the corpus file round trip, sampling and the streaming rules."""

from __future__ import annotations

import csv
import io
import os

import pytest
from trilha.operators.sampling import sample_n
from trilha.plans.mining import CORPUS_COLUMN, read_corpus, write_corpus
from trilha.sources import exports
from trilha.sources.exports import file_chunks, read_export, split_record
from trilha.sources.feeds import TRIP_COLUMNS


def brute_records(data: bytes) -> tuple[list[list], int]:
    rows = list(csv.reader(io.StringIO(data.decode("latin-1"), newline=""), delimiter=";", quotechar='"'))
    body = [r for r in rows[1:] if r]
    good = [[v if v != "" else None for v in r] for r in body if len(r) == len(TRIP_COLUMNS)]
    return good, sum(1 for r in body if len(r) != len(TRIP_COLUMNS))


def make_file() -> bytes:
    # made-up export rows for the test, with quoted separators, doubled quotes and line breaks
    header = ";".join(f'"Coluna {i} "' for i in range(22))
    rows = []
    for i in range(40):
        fields = [f"{i:012d}", f"{i:06d}/22", "Realizada", "SIM" if i % 2 else "NÃO",
                  'Texto "citado"; com quebra\r\nde linha' if i % 3 == 0 else "", "29000", "Ministério", "29495",
                  "Órgão", "***.123.456-**", "NOME", "", "", "", "01/02/2022", "03/02/2022", "Cidade/UF", "Motivo",
                  "1,00", "2,00", "0,00", "0,00"]
        rows.append(";".join('"' + f.replace('"', '""') + '"' for f in fields))
    rows.insert(17, '"999";"x";"y"')
    return ("\r\n".join([header] + rows) + "\r\n").encode("latin-1")


@pytest.mark.parametrize("chunk_size", [7, 64, 1000, 100000])
def test_export_chunks_match_whole_file_parse(spark, chunk_size):
    data = make_file()
    chunks = [(i, "f.csv", i, data[o:o + chunk_size]) for i, o in enumerate(range(0, len(data), chunk_size))]
    df = spark.createDataFrame(chunks, "chunk_id long, file_name string, chunk_no int, content binary")
    good, bad = read_export(df, TRIP_COLUMNS)
    want, want_bad = brute_records(data)
    got = sorted(tuple(r[c] for c in TRIP_COLUMNS) for r in good.collect())
    assert got == sorted(tuple(r) for r in want)
    assert bad.count() == want_bad == 1


def test_records_are_split_once_for_both_tables(spark):
    content = b'"a";"b"\r\n"1";"2"\r\n"3"\r\n"4";"5"\r\n'
    chunks = spark.createDataFrame([("f", 0, bytearray(content))], "file_name string, chunk_no long, content binary")
    kept = []
    good, bad = read_export(chunks, ["a", "b"], lambda split: kept.append(split.localCheckpoint()) or kept[-1])
    plans = [df._jdf.queryExecution().executedPlan().toString() for df in (read_export(chunks, ["a", "b"])[0], good, bad)]
    assert [plan.count("ArrowEvalPython") for plan in plans] == [1, 0, 0]
    assert sorted((r["a"], r["b"]) for r in good.collect()) == [("1", "2"), ("4", "5")]
    assert [(r["text"], r["fields"]) for r in bad.collect()] == [('"3"', 1)]


def test_corpus_round_trip(spark, scratch):
    pre = spark.createDataFrame([(1, "a", "bom dia"), (2, "b", ""), (3, "c", None), (4, "d", "bom dia")],
                                "_row long, id_processo string, texto string")
    path = os.path.join(scratch, "corpus")
    write_corpus(pre, path)
    back = sorted(r[CORPUS_COLUMN] for r in read_corpus(spark, path).collect())
    assert back == ["bom dia", "bom dia"]


def test_sample_is_exact_seeded_and_bounded(spark):
    df = spark.range(1, 5001).withColumnRenamed("id", "doc_id")
    one = sorted(r["doc_id"] for r in sample_n(df, 300, 42, "doc_id").collect())
    two = sorted(r["doc_id"] for r in sample_n(df, 300, 42, "doc_id").collect())
    assert len(one) == 300 and one == two and len(set(one)) == 300
    assert sample_n(df, 10_000, 42, "doc_id").count() == 5000


@pytest.mark.parametrize("split_bytes,chunk_bytes", [(300, 100), (5_000, 700), (10**8, 10**6)])
def test_a_file_is_read_by_many_tasks_alike(spark, scratch, monkeypatch, split_bytes, chunk_bytes):
    monkeypatch.setattr(exports, "CHUNK_BYTES", chunk_bytes)
    data = make_file()
    os.mkdir(f"{scratch}/trip.csv")
    for name, own in (("a.csv", data), ("b.csv", data.removesuffix(b"\r\n"))):
        with open(f"{scratch}/trip.csv/{name}", "wb") as f:
            f.write(own)
    before = {key: spark.conf.get(key) for key in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
        spark.conf.set("spark.sql.files.openCostInBytes", 1)
        chunks = file_chunks(spark, f"{scratch}/trip.csv")
        assert split_bytes > 10**6 or chunks.rdd.getNumPartitions() > 2
        good, bad = read_export(chunks, TRIP_COLUMNS)
        want, want_bad = brute_records(data)
        assert sorted(tuple(r[c] for c in TRIP_COLUMNS) for r in good.collect()) == sorted([tuple(r) for r in want] * 2)
        assert bad.count() == 2 * want_bad
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_corpus_identities_are_dense_unique_and_content_based(spark):
    from trilha.plans import mining
    from trilha.plans.mining import corpus_identities
    rows = [(1, "b", "x y"), (2, "a", "x y"), (3, "a", "x y"), (4, "c", ""), (5, "a", "z"), (6, "d", None)]
    pre = spark.createDataFrame(rows, "_row long, id_processo string, texto string")
    saved = mining.COPY_CHUNK
    try:
        mining.COPY_CHUNK = 1  # every copy in its own chunk
        got = sorted((r["doc_id"], r["id_processo"], r["texto"]) for r in corpus_identities(pre).collect())
    finally:
        mining.COPY_CHUNK = saved
    assert [g[0] for g in got] == [1, 2, 3, 4]
    assert [(p, t) for _, p, t in got] == [("a", "x y"), ("a", "x y"), ("a", "z"), ("b", "x y")]
    shuffled = spark.createDataFrame(list(reversed(rows)), "_row long, id_processo string, texto string").repartition(3)
    again = sorted((r["doc_id"], r["id_processo"], r["texto"]) for r in corpus_identities(shuffled).collect())
    assert again == got


def test_a_record_may_hold_a_field_of_any_length():
    assert split_record('"' + "x" * 200_000 + '";;"b"') == ["x" * 200_000, None, "b"]
