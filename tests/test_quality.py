"""Data-quality, rule and maintenance jobs against their oracle SQL, plus invariants."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck
from trilha.jobs import maintenance, quality, reports
from trilha.jobs.maintenance import append_export_batch
from trilha.jobs.warehouse import table_store, warehouse_from
from trilha.operators.rules import apply_service_fee, clamp_negative, sentinel_to_null
from trilha.plans import maintenance as M
from trilha.plans import quality_sql as S
from trilha.plans import reports as R
from trilha.plans.warehouse import Warehouse
from trilha.sources.exports import read_export
from trilha.sources.feeds import TRIP_COLUMNS, read_table

CASES = [
    (quality.missing_required_values, S.MISSING_REQUIRED_VALUES_SQL),
    (quality.duplicate_keys, S.DUPLICATE_KEYS_SQL),
    (quality.orphan_references, S.ORPHAN_REFERENCES_SQL),
    (quality.domain_violations, S.DOMAIN_VIOLATIONS_SQL),
    (quality.agency_key_profile, S.AGENCY_KEY_PROFILE_SQL),
    (quality.data_quality_summary, S.DATA_QUALITY_SUMMARY_SQL),
    (maintenance.clamp_ticket_amounts, S.CLAMP_TICKET_AMOUNTS_SQL),
    (maintenance.clamp_payment_amounts, S.CLAMP_PAYMENT_AMOUNTS_SQL),
    (maintenance.null_place_sentinels, S.NULL_PLACE_SENTINELS_SQL),
    (maintenance.apply_service_fee, S.APPLY_SERVICE_FEE_SQL),
    (maintenance.apply_service_fee_integer_percent, S.APPLY_SERVICE_FEE_INTEGER_PERCENT_SQL),
    (maintenance.delete_trips_cascade, S.DELETE_TRIPS_CASCADE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle_sql(spark, small_dir, job, sql):
    assert_same_rows(job(spark, small_dir), duck(small_dir), sql)


def test_clamp_rules(spark):
    df = spark.createDataFrame([(-5.0,), (3.0,), (None,), (0.0,)], "v double")
    once = clamp_negative(df, ["v"])
    assert [r["v"] for r in once.collect()] == [0.0, 3.0, None, 0.0]
    assert [r["v"] for r in clamp_negative(once, ["v"]).collect()] == [0.0, 3.0, None, 0.0]


def test_sentinel_rule(spark):
    df = spark.createDataFrame([("Sem Informação", "Sem informação", "x")], "a string, b string, c string")
    row = sentinel_to_null(df, ["a", "b", "c"], "Sem Informação").first()
    assert row["a"] is None and row["b"] == "Sem informação" and row["c"] == "x"


def test_service_fee(spark):
    tickets = spark.createDataFrame([(1, 200.0, 5.0), (2, 100.0, 7.0)], "id long, valor double, taxa_servico double")
    chosen = spark.createDataFrame([(1,)], "id long")
    real = {r["id"]: r["taxa_servico"] for r in apply_service_fee(tickets, chosen, 20).collect()}
    assert real == {1: 40.0, 2: 7.0}
    integer = {r["id"]: r["taxa_servico"] for r in apply_service_fee(tickets, chosen, 20, True).collect()}
    assert integer == {1: 0.0, 2: 7.0}


def test_load_is_restartable_and_sound(spark, small_dir, scratch):
    wh = warehouse_from(spark, small_dir)
    first = {r["table_name"]: r["row_count"] for r in M.load_warehouse(wh, scratch, "delivery-1").collect()}
    again = {r["table_name"]: r["row_count"] for r in
             M.load_warehouse(warehouse_from(spark, small_dir), scratch, "delivery-1").collect()}
    assert first == again and len(first) == 10
    from trilha.sources.tables import CREATED_COLUMN, read_committed
    tables = {n: read_committed(spark, scratch, n, "delivery-1") for n in first}
    assert M.constraint_violations(tables) == []
    assert all(CREATED_COLUMN in t.columns for t in tables.values())
    assert tables["viagem"].filter(tables["viagem"][CREATED_COLUMN].isNull()).count() == 0


def test_delete_cascade_is_idempotent(spark, small_dir, scratch):
    wh = warehouse_from(spark, small_dir)
    tables = {n: wh.table(n) for n in ("viagem", "passagem", "trecho", "pagamento")}
    gone = wh.viagem.filter(F.col("situacao") == "NAO_REALIZADA").select("id")
    once = M.delete_trips_cascade(tables, gone, f"{scratch}/one")
    twice = M.delete_trips_cascade(once, gone, f"{scratch}/two")
    assert {n: df.count() for n, df in once.items()} == {n: df.count() for n, df in twice.items()}
    assert once["passagem"].join(gone, once["passagem"]["viagem_id"] == gone["id"], "left_semi").count() == 0


def copied_delivery(small_dir, scratch):
    """A delivery folder of its own, so that a test's appends stay out of other tests."""
    for name in os.listdir(small_dir):
        os.symlink(f"{small_dir}/{name}", f"{scratch}/{name}")
    return scratch


def test_append_continues_ids_and_is_idempotent(spark, small_dir, scratch):
    data_dir = copied_delivery(small_dir, scratch)
    wh = warehouse_from(spark, data_dir)
    top, before = wh.viagem.agg(F.max("id"), F.count("*")).first()
    added = sorted((r["id"], r["id_processo"]) for r in append_export_batch(spark, data_dir).collect())
    assert added, "the export holds new trips"
    assert [i for i, _ in added] == list(range(top + 1, top + 1 + len(added)))
    assert [p for _, p in added] == sorted(p for _, p in added)
    grown = maintenance.GrownWarehouse(wh.store)
    assert grown.viagem.count() == before + len(added) and wh.viagem.count() == before
    assert grown.servidor.groupBy("id").count().filter("count > 1").count() == 0
    assert grown.viagem.join(grown.servidor, F.col("servidor_id") == grown.servidor["id"], "left_anti").isEmpty()
    raw = read_export(read_table(spark, data_dir, "export_chunks"), TRIP_COLUMNS)[0].drop("file_name")
    assert all(rows.isEmpty() for rows in M.append_trips(grown, raw).values())
    assert sorted((r["id"], r["id_processo"]) for r in append_export_batch(spark, data_dir).collect()) == added


def test_an_append_that_stops_halfway_is_not_seen(spark, small_dir, scratch):
    store = warehouse_from(spark, copied_delivery(small_dir, scratch)).store
    store.table("cargo", lambda: spark.createDataFrame([(1, "A")], "id long, nome string"))

    def broken():
        return {"cargo": spark.createDataFrame([(2, "B")], "id long, nome string"), "funcao": None}

    with pytest.raises(AttributeError):
        store.append("next", broken)
    assert store.grown("cargo").count() == 1
    store.append("next", lambda: {"cargo": spark.createDataFrame([(2, "B")], "id long, nome string")})
    assert sorted(map(tuple, store.grown("cargo").collect())) == [(1, "A"), (2, "B")]


def test_reports_count_appended_trips(spark, small_dir, scratch):
    data_dir = copied_delivery(small_dir, scratch)
    first = maintenance.refresh_reports(spark, data_dir).collect()
    assert first == maintenance.refresh_reports(spark, data_dir).collect()
    grown = maintenance.GrownWarehouse(warehouse_from(spark, data_dir).store)
    lines = [(r["line"], r["label"], int(r["value"])) for r in first if r["report"] == "travellers"]
    trips = (grown.viagem.join(grown.servidor.withColumnRenamed("id", "servidor_id"), "servidor_id")
             .join(grown.cargo.select(F.col("id").alias("cargo_id"), "orgao_id"), "cargo_id", "left")
             .groupBy("nome", "cpf", "orgao_id").count().collect())
    want = sorted(trips, key=lambda r: (-r["count"], r["nome"], r["cpf"] or "", r["orgao_id"] or -9))[:10]
    assert lines == [(i, r["nome"], r["count"]) for i, r in enumerate(want, 1)]
    assert [r["report"] for r in first].count("fare") == 1


def test_reports_in_a_new_session_read_the_stored_warehouse(spark, small_dir):
    reports.top_spending_agencies(spark, small_dir).collect()
    stored = Warehouse(None, table_store(spark, small_dir))  # without feeds, nothing can be built
    want = reports.top_spending_agencies(spark, small_dir).collect()
    assert R.top_spending_agencies(stored).collect() == want
