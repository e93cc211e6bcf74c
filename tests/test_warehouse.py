"""Warehouse parse, build and report jobs against their oracle SQL, plus load invariants."""

from __future__ import annotations

import os
import random
from datetime import date, timedelta
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_root, duck
from trilha.jobs import reports, warehouse
from trilha.plans import reports as R
from trilha.plans import warehouse_sql as S
from trilha.plans.warehouse import parse_feed
from trilha.sources.feeds import Feeds

CASES = [
    (warehouse.parsed_trips, S.PARSED_TRIPS_SQL),
    (warehouse.parsed_tickets, S.PARSED_TICKETS_SQL),
    (warehouse.parsed_legs, S.PARSED_LEGS_SQL),
    (warehouse.parsed_payments, S.PARSED_PAYMENTS_SQL),
    (warehouse.places, S.PLACES_SQL),
    (warehouse.parent_agencies, S.PARENT_AGENCIES_SQL),
    (warehouse.agencies, S.AGENCIES_SQL),
    (warehouse.positions, S.POSITIONS_SQL),
    (warehouse.roles, S.ROLES_SQL),
    (warehouse.travellers, S.TRAVELLERS_SQL),
    (warehouse.trips, S.TRIPS_SQL),
    (reports.top_spending_agencies, S.TOP_SPENDING_AGENCIES_SQL),
    (reports.top_spending_agencies_intended, S.TOP_SPENDING_AGENCIES_INTENDED_SQL),
    (reports.top_urgent_agencies, S.TOP_URGENT_AGENCIES_SQL),
    (reports.top_urgent_agencies_intended, S.TOP_URGENT_AGENCIES_INTENDED_SQL),
    (reports.top_travellers, S.TOP_TRAVELLERS_SQL),
    (reports.top_travellers_intended, S.TOP_TRAVELLERS_INTENDED_SQL),
    (reports.top_destinations, S.TOP_DESTINATIONS_SQL),
    (reports.average_fare_from_place, S.AVERAGE_FARE_FROM_PLACE_SQL),
    (reports.average_fare_to_place, S.AVERAGE_FARE_TO_PLACE_SQL),
    (reports.trip_details, S.TRIP_DETAILS_SQL),
    (reports.trip_payments, S.TRIP_PAYMENTS_SQL),
    (reports.payment_type_mix, S.PAYMENT_TYPE_MIX_SQL),
    (reports.payment_reconciliation, S.PAYMENT_RECONCILIATION_SQL),
    (reports.monthly_urgency, S.MONTHLY_URGENCY_SQL),
    (reports.leg_per_diem_days, S.LEG_PER_DIEM_DAYS_SQL),
    (reports.urgency_by_agency, S.URGENCY_BY_AGENCY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle_sql(spark, small_dir, job, sql):
    assert_same_rows(job(spark, small_dir), duck(small_dir), sql)


FACTS = [(warehouse.tickets, S.TICKETS_SQL), (warehouse.legs, S.LEGS_SQL), (warehouse.payments, S.PAYMENTS_SQL)]


def assert_same_facts(df, con, sql: str) -> None:
    """Equal rows, numbered 1 to n in any order."""
    ids = sorted(r["id"] for r in df.select("id").collect())
    assert ids == list(range(1, len(ids) + 1))
    assert_same_rows(df.drop("id"), con, f"SELECT * EXCLUDE (id) FROM ({sql})")


@pytest.mark.parametrize("job,sql", FACTS, ids=[c[0].__name__ for c in FACTS])
def test_facts_match_sql(spark, small_dir, job, sql):
    assert_same_facts(job(spark, small_dir), duck(small_dir), sql)


@pytest.fixture()
def odd_dir() -> str:
    for parent in (data_root(), os.path.dirname(data_root())):
        if os.path.isdir(os.path.join(parent, "odd")):
            return os.path.join(parent, "odd")
    pytest.skip("no odd tables next to the scale folders")


@pytest.mark.parametrize("job,sql", [
    (warehouse.trips, S.TRIPS_SQL), (reports.top_spending_agencies, S.TOP_SPENDING_AGENCIES_SQL),
    (reports.top_destinations, S.TOP_DESTINATIONS_SQL), (reports.leg_per_diem_days, S.LEG_PER_DIEM_DAYS_SQL)],
    ids=["trips", "top_spending", "destinations", "leg_days"])
def test_odd_tables(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), duck(odd_dir), sql)


def test_odd_facts(spark, odd_dir):
    assert_same_facts(warehouse.tickets(spark, odd_dir), duck(odd_dir), S.TICKETS_SQL)


def test_kept_plus_rejected_equals_input(spark, small_dir):
    feeds = Feeds.from_tables(spark, small_dir)
    for feed in ("trip", "ticket", "leg", "payment"):
        raw = feeds.get(feed)
        parsed = parse_feed(raw, feed)
        assert parsed.rows.count() + parsed.rejects.count() == raw.count()


def test_ids_are_dense_and_ordered(spark, small_dir):
    trips = warehouse.trips(spark, small_dir).select("id", "id_processo").collect()
    ids = sorted(r["id"] for r in trips)
    assert ids == list(range(1, len(ids) + 1))
    by_id = [r["id_processo"] for r in sorted(trips, key=lambda r: r["id"])]
    assert by_id == sorted(by_id)


def test_parse_quarantines_bad_values(spark):
    # made-up raw trip rows for the test: one valid, one with an impossible date, one with a thousands dot
    from trilha.sources.feeds import TRIP_COLUMNS
    base = dict.fromkeys(TRIP_COLUMNS, None)
    good = {**base, "id_processo": "000000000001", "data_inicio": "1/2/2022", "data_fim": "03/02/2022",
            "valor_diarias": "10,5", "orgao_superior": "-3", "urgente": "SIM", "situacao": "Não realizada"}
    bad_date = {**good, "id_processo": "000000000002", "data_fim": "31/02/2022"}
    bad_amount = {**good, "id_processo": "000000000003", "valor_diarias": "1.234,56"}
    raw = spark.createDataFrame([tuple(r[c] for c in TRIP_COLUMNS) for r in (good, bad_date, bad_amount)],
                                ", ".join(f"{c} string" for c in TRIP_COLUMNS))
    parsed = parse_feed(raw, "trip")
    row = parsed.rows.first()
    assert parsed.rows.count() == 1 and row["id_processo"] == "000000000001"
    assert row["orgao_superior"] == -3 and row["urgente"] is True and row["situacao"] == "NAO_REALIZADA"
    reasons = {r["id_processo"]: r["reject_reason"] for r in parsed.rejects.collect()}
    assert reasons == {"000000000002": "bad_date:data_fim", "000000000003": "bad_amount:valor_diarias"}
    assert parsed.rejects.filter(F.col("valor_diarias") == "1.234,56").count() == 1


def test_overlaps_match_brute_force(spark):
    # trips made up for the test; one traveller has most of them
    rng, trips = random.Random(6), []
    for i in range(500):
        start = date(2022, 1, 1) + timedelta(rng.randrange(900 if i < 400 else 60))
        trips.append((f"{i}", 1 if i < 400 else rng.randrange(2, 9), start, start + timedelta(rng.randrange(-1, 9)), "REALIZADA" if i % 9 else "NAO_REALIZADA"))
    people = [(1, "c1", "A"), (2, "c1", "B"), (3, "c1", "A"), (4, None, "A"), (5, "c5", None), (6, "c6", "F"), (7, "c7", "G"), (8, "c8", "H")]
    wh = SimpleNamespace(viagem=spark.createDataFrame(trips, "id_processo string, servidor_id long, data_inicio date, data_fim date, situacao string"),
                         servidor=spark.createDataFrame(people, "id long, cpf string, nome string"))
    who = {i: (cpf, name) for i, cpf, name in people}
    own = [(t[0], who[t[1]], t[2], t[3]) for t in trips if t[4] == "REALIZADA" and t[2] <= t[3] and who[t[1]][0]]
    want = {}
    for key, person, start, end in own:
        others = [t for t in own if t[1] == person and t[0] != key and t[2] <= end and t[3] >= start]
        days = {d for d in range(start.toordinal(), end.toordinal() + 1) for t in others if t[2].toordinal() <= d <= t[3].toordinal()}
        if others:
            want[key] = (*person, start, end, len(others), len(days))
    assert {r["id_processo"]: tuple(r)[1:] for r in R.overlapping_trips(wh).collect()} == want and len(want) > 200
