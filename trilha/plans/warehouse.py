"""Warehouse load: four raw feeds to ten related tables.

Parse: every feed is typed column by column; a non-null value that does not parse
sends its whole row to quarantine with a reason, so kept plus rejected rows always
equal the input.

Build (in dependency order): places, parent agencies, agencies, positions, roles,
travellers, trips, then the three fact tables (tickets, legs, payments).
Dimensions are keyed by natural keys and numbered in natural-key order; facts
resolve the trip by process id and places by (country, state, city), null-safely.

Scale notes: each feed is scanned once per job; dimension members come from
``distinct``/``groupBy`` with map-side partial aggregation, so hot keys (one paying
agency may hold a large share of all payments) are combined before any shuffle;
small dimensions are broadcast by the optimizer only when their measured size is
under the broadcast threshold, and trips (which grow with the data) are joined by
shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trilha.functions import (
    amount_ok,
    date_ok,
    day_first_date,
    decimal_comma,
    enum_code,
    flag,
    int_ok,
    issue_timestamp,
    parse_int,
    payment_type_code,
    status_code,
    timestamp_ok,
)
from trilha.operators.keys import assign_ids, lookup_key
from trilha.sources.feeds import Feeds
from trilha.sources.tables import TableStore

# Warehouse enum domains.
STATUS_CODES = ["REALIZADA", "NAO_REALIZADA"]
TRANSPORT_CODES = ["AEREO", "RODOVIARIO", "FLUVIAL", "VEICULO_PROPRIO", "VEICULO_OFICIAL",
                   "MARITIMO", "FERROVIARIO", "INVALIDO"]
PAYMENT_CODES = ["PASSAGEM", "DIARIAS", "SERVICO_CORRELATO_SEGURO", "RESTITUICAO"]
MAX_TEXT_LENGTH = 1000
# Placeholder names meaning "no information" (the feeds spell the i both ways).
NO_INFO_PLACE = "Sem Informação"
NO_INFO_AGENCY = "Sem informação"

TICKET_PLACE_ROLES = ["origem_ida", "destino_ida", "origem_volta", "destino_volta"]
LEG_PLACE_ROLES = ["origem", "destino"]

TABLE_NAMES = ["local", "orgao_superior", "orgao_subordinado", "cargo", "funcao", "servidor",
               "viagem", "passagem", "trecho", "pagamento"]

# Typed columns per feed, by kind.
DATE_COLUMNS = {"trip": ["data_inicio", "data_fim"], "leg": ["data_origem", "data_destino"]}
AMOUNT_COLUMNS = {
    "trip": ["valor_diarias", "valor_passagens", "valor_devolucao", "valor_outros_gastos"],
    "ticket": ["valor_passagem", "taxa_servico"],
    "leg": ["numero_diarias"],
    "payment": ["valor"],
}
CODE_COLUMNS = {
    "trip": ["orgao_superior", "orgao_solicitante"],
    "leg": ["sequencia_trecho"],
    "payment": ["codigo_orgao_superior", "codigo_orgao_pagador", "codigo_unidade_gestora_pagadora"],
}
AGENCY_CODE_COLUMNS = {
    "trip": ["orgao_superior", "orgao_solicitante"],
    "payment": ["codigo_orgao_superior", "codigo_orgao_pagador", "codigo_unidade_gestora_pagadora"],
}


# --------------------------------------------------------------------------- parse

def _label_failures(pairs: list[tuple[str, Column]]) -> Column:
    """A reason label listing every failed check, or null when all pass."""
    labels = F.concat_ws(";", *[F.when(~ok, F.lit(label)) for label, ok in pairs])
    return F.when(labels != "", labels)


def parse_checks(feed: str) -> list[tuple[str, Column]]:
    """(label, passes) for every parse rule of a feed, over its raw string columns."""
    checks = [(f"bad_date:{c}", date_ok(c)) for c in DATE_COLUMNS.get(feed, [])]
    if feed == "ticket":
        checks.append(("bad_date:data_hora_emissao", timestamp_ok("data_emissao", "hora_emissao")))
    checks += [(f"bad_amount:{c}", amount_ok(c)) for c in AMOUNT_COLUMNS.get(feed, [])]
    checks += [(f"bad_code:{c}", int_ok(c)) for c in CODE_COLUMNS.get(feed, [])]
    return checks


def reject_reason(feed: str) -> Column:
    return _label_failures(parse_checks(feed))


def _typed_columns(feed: str) -> dict[str, Column]:
    typed: dict[str, Column] = {}
    typed.update({c: day_first_date(c) for c in DATE_COLUMNS.get(feed, [])})
    typed.update({c: decimal_comma(c) for c in AMOUNT_COLUMNS.get(feed, [])})
    typed.update({c: parse_int(c) for c in CODE_COLUMNS.get(feed, [])})
    if feed == "trip":
        typed["situacao"] = status_code("situacao")
        typed["urgente"] = flag("urgente", "SIM")
    elif feed in ("ticket", "leg"):
        typed["meio_transporte"] = enum_code("meio_transporte")
        if feed == "leg":
            typed["missao"] = flag("missao", "Sim")
    elif feed == "payment":
        typed["tipo_pagamento"] = payment_type_code("tipo_pagamento")
    return typed


def typed_rows(raw: DataFrame, feed: str) -> DataFrame:
    """All raw rows typed (failed values become null), plus ``reject_reason``."""
    typed = _typed_columns(feed)
    cols = [typed.get(c, F.col(c)).alias(c) for c in raw.columns if c not in ("data_emissao", "hora_emissao")]
    if feed == "ticket":
        cols.append(issue_timestamp("data_emissao", "hora_emissao").alias("data_hora_emissao"))
    return raw.select(*cols, reject_reason(feed).alias("reject_reason"))


@dataclass(frozen=True)
class Parsed:
    """Rows that parse (typed), and the quarantined rest (raw text plus a reason)."""

    rows: DataFrame
    rejects: DataFrame


def parse_feed(raw: DataFrame, feed: str) -> Parsed:
    rows = typed_rows(raw, feed).filter(F.col("reject_reason").isNull()).drop("reject_reason")
    rejects = raw.select("*", reject_reason(feed).alias("reject_reason")).filter(
        F.col("reject_reason").isNotNull())
    return Parsed(rows, rejects)


# --------------------------------------------------------------------------- dimensions

def place_groups(tickets: DataFrame, legs: DataFrame) -> DataFrame:
    """Every (pais, estado, cidade) named on a ticket or leg, with repeats; groups
    lacking a country or a city are skipped."""
    def stacked(df: DataFrame, roles: list[str]) -> DataFrame:
        groups = [F.struct(F.col(f"pais_{r}").alias("pais"), F.col(f"uf_{r}").alias("estado"),
                           F.col(f"cidade_{r}").alias("cidade")) for r in roles]
        return df.select(F.inline(F.array(*groups)))
    both = stacked(tickets, TICKET_PLACE_ROLES).unionByName(stacked(legs, LEG_PLACE_ROLES))
    return both.filter(F.col("pais").isNotNull() & F.col("cidade").isNotNull())


def build_places(tickets: DataFrame, legs: DataFrame) -> DataFrame:
    """Distinct places; id in (pais, estado nulls first, cidade) order."""
    distinct = place_groups(tickets, legs).distinct()
    return assign_ids(distinct, ["pais", F.col("estado").asc_nulls_first(), "cidade"]).select(
        "id", "cidade", "estado", "pais")


def parent_agency_pairs(trips: DataFrame, payments: DataFrame) -> DataFrame:
    """(codigo, nome) pairs from both feeds with integer codes, before any name rule."""
    return (payments.select(parse_int("codigo_orgao_superior").alias("codigo"),
                            F.col("nome_orgao_superior").alias("nome"))
            .unionByName(trips.select(parse_int("orgao_superior").alias("codigo"),
                                      F.col("nome_orgao_superior").alias("nome")))
            .filter(F.col("codigo").isNotNull()))


def kept_parent_pairs(trips: DataFrame, payments: DataFrame) -> DataFrame:
    return parent_agency_pairs(trips, payments).filter(
        F.col("nome").isNotNull() & (F.col("nome") != NO_INFO_AGENCY))


def build_parent_agencies(trips: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per parent code with its smallest name."""
    return kept_parent_pairs(trips, payments).groupBy("codigo").agg(F.min("nome").alias("nome"))


def agency_triples(trips: DataFrame, payments: DataFrame) -> DataFrame:
    """(codigo, nome, orgao_superior) from paying agencies, paying units and requesting
    agencies, codes parsed as integers (null when not an integer)."""
    def triple(df: DataFrame, code: str, name: str, parent: str) -> DataFrame:
        return df.select(parse_int(code).alias("codigo"), F.col(name).alias("nome"),
                         parse_int(parent).alias("orgao_superior"))
    return (triple(payments, "codigo_orgao_pagador", "nome_orgao_pagador", "codigo_orgao_superior")
            .unionByName(triple(payments, "codigo_unidade_gestora_pagadora", "nome_unidade_gestora_pagadora",
                                "codigo_orgao_superior"))
            .unionByName(triple(trips, "orgao_solicitante", "nome_orgao_solicitante", "orgao_superior")))


def named_agency_triples(trips: DataFrame, payments: DataFrame) -> DataFrame:
    return agency_triples(trips, payments).filter(F.col("codigo").isNotNull() & F.col("nome").isNotNull())


def build_agencies(trips: DataFrame, payments: DataFrame, parents: DataFrame) -> DataFrame:
    """One row per agency code: its smallest (name, parent); a parent that is not a
    known parent agency becomes null."""
    best = (named_agency_triples(trips, payments).groupBy("codigo")
            .agg(F.min(F.struct("nome", "orgao_superior")).alias("_b"))
            .select("codigo", "_b.nome", F.col("_b.orgao_superior").alias("_parent")))
    known = parents.select(F.col("codigo").alias("_known"))
    return (best.join(known, best["_parent"] == known["_known"], "left")
            .select("codigo", "nome", F.col("_known").alias("orgao_superior")))


def conflicting_agencies(trips: DataFrame, payments: DataFrame) -> DataFrame:
    """(codigo, nome) of every agency code that comes with more than one name."""
    names = named_agency_triples(trips, payments).select("codigo", "nome").distinct()
    several = names.groupBy("codigo").agg(F.count(F.lit(1)).alias("names")).filter("names > 1")
    return names.join(several, "codigo", "left_semi")


def _titles_within_agency(trips: DataFrame, agencies: DataFrame, title: str) -> DataFrame:
    rows = (trips.select(F.col(title).alias("nome"), parse_int("orgao_solicitante").alias("orgao_id"))
            .filter(F.col("nome").isNotNull() & F.col("orgao_id").isNotNull()).distinct())
    rows = rows.join(agencies.select(F.col("codigo").alias("orgao_id")), "orgao_id", "left_semi")
    return assign_ids(rows, ["orgao_id", "nome"]).select("id", "nome", "orgao_id")


def build_positions(trips: DataFrame, agencies: DataFrame) -> DataFrame:
    return _titles_within_agency(trips, agencies, "cargo")


def build_roles(trips: DataFrame, agencies: DataFrame) -> DataFrame:
    return _titles_within_agency(trips, agencies, "funcao")


def with_title_ids(parsed_trips: DataFrame, positions: DataFrame, roles: DataFrame) -> DataFrame:
    """Resolve cargo and funcao within the requesting agency (null when absent)."""
    out = lookup_key(parsed_trips, positions, [("cargo", "nome"), ("orgao_solicitante", "orgao_id")],
                     "id", "cargo_id")
    return lookup_key(out, roles, [("funcao", "nome"), ("orgao_solicitante", "orgao_id")], "id", "funcao_id")


TRAVELLER_KEY = ["cpf", "nome", "cargo_id", "funcao_id"]


def build_travellers(parsed_trips: DataFrame, positions: DataFrame, roles: DataFrame) -> DataFrame:
    """Distinct (cpf, nome, cargo_id, funcao_id), nulls equal; id in (nome, cpf, cargo_id,
    funcao_id) order, nulls first."""
    keys = with_title_ids(parsed_trips, positions, roles).select(*TRAVELLER_KEY).distinct()
    return assign_ids(keys, [F.col(c).asc_nulls_first() for c in ["nome", "cpf", "cargo_id", "funcao_id"]]
                      ).select("id", *TRAVELLER_KEY)


TRIP_COLUMNS_OUT = ["id", "id_processo", "numero_proposta", "situacao", "urgente", "justificativa_urgencia",
                    "servidor_id", "data_inicio", "data_fim", "motivo"]


def trip_versions(parsed_trips: DataFrame) -> DataFrame:
    """One row per process id with the set of its distinct parsed rows (exact repeats
    collapse map-side before the shuffle)."""
    others = [c for c in parsed_trips.columns if c != "id_processo"]
    return parsed_trips.groupBy("id_processo").agg(F.collect_set(F.struct(*others)).alias("versions"))


def too_long(c: Column | str) -> Column:
    """True for a text over the warehouse length limit (counted in characters)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.char_length(c) > MAX_TEXT_LENGTH, F.lit(False))


def trip_drop_reason() -> Column:
    return (F.when(F.size("versions") > 1, F.lit("conflicting_versions"))
            .when(F.col("data_inicio").isNull() | F.col("data_fim").isNull(), F.lit("missing_date"))
            .when(too_long(F.col("justificativa_urgencia")) | too_long(F.col("motivo")), F.lit("text_too_long")))


def classify_trips(parsed_trips: DataFrame) -> DataFrame:
    """Distinct parsed trip rows with ``drop_reason`` (null for trips that load)."""
    versions = trip_versions(parsed_trips)
    return (versions.select("id_processo", "versions", F.inline("versions"))
            .withColumn("drop_reason", trip_drop_reason()).drop("versions"))


def conflicting_trips(parsed_trips: DataFrame) -> DataFrame:
    """Every version of the trips whose process id comes with different rows."""
    return classify_trips(parsed_trips).filter("drop_reason = 'conflicting_versions'").drop("drop_reason")


def build_trips(parsed_trips: DataFrame, positions: DataFrame, roles: DataFrame,
                travellers: DataFrame) -> DataFrame:
    kept = classify_trips(parsed_trips).filter(F.col("drop_reason").isNull()).drop("drop_reason")
    resolved = lookup_key(with_title_ids(kept, positions, roles), travellers,
                          [(c, c) for c in TRAVELLER_KEY], "id", "servidor_id")
    rows = resolved.select("id_processo", F.col("pcdp").alias("numero_proposta"), "situacao", "urgente",
                           "justificativa_urgencia", "servidor_id", "data_inicio", "data_fim", "motivo")
    return assign_ids(rows, ["id_processo"]).select(*TRIP_COLUMNS_OUT)


# --------------------------------------------------------------------------- facts

def place_id(df: DataFrame, places: DataFrame, pais: str, uf: str, cidade: str, out: str) -> DataFrame:
    """The place id of (pais, uf, cidade), nulls equal; null when country or city is null."""
    return lookup_key(df, places, [(pais, "pais"), (uf, "estado"), (cidade, "cidade")], "id", out)


def _with_trip(df: DataFrame, trips: DataFrame, how: str) -> DataFrame:
    ids = trips.select(F.col("id_processo").alias("_trip_key"), F.col("id").alias("viagem_id"))
    return df.join(ids, df["id_processo"] == ids["_trip_key"], how).drop("_trip_key")


TICKET_COLUMNS_OUT = ["id", "viagem_id", "local_origem_ida_id", "local_destino_ida_id", "local_origem_volta_id",
                      "local_destino_volta_id", "meio_transporte", "valor", "taxa_servico", "data_hora_emissao"]
LEG_COLUMNS_OUT = ["id", "viagem_id", "local_origem_id", "local_destino_id", "data_origem", "data_destino",
                   "meio_transporte", "numero_diarias", "missao"]
PAYMENT_COLUMNS_OUT = ["id", "viagem_id", "orgao_pagador_id", "tipo_pagamento", "valor"]


def resolve_tickets(parsed_tickets: DataFrame, trips: DataFrame, places: DataFrame) -> DataFrame:
    """Every parsed ticket with its trip id (null for orphans), four place ids and ``drop_reason``."""
    df = _with_trip(parsed_tickets, trips, "left")
    for role in TICKET_PLACE_ROLES:
        df = place_id(df, places, f"pais_{role}", f"uf_{role}", f"cidade_{role}", f"local_{role}_id")
    reason = (F.when(F.col("viagem_id").isNull(), F.lit("unknown_trip"))
              .when(F.col("valor_passagem").isNull(), F.lit("missing_fare"))
              .when(~F.col("meio_transporte").isin(TRANSPORT_CODES), F.lit("unknown_transport")))
    return df.withColumn("drop_reason", reason)


def build_tickets(parsed_tickets: DataFrame, trips: DataFrame, places: DataFrame) -> DataFrame:
    kept = resolve_tickets(parsed_tickets, trips, places).filter(F.col("drop_reason").isNull())
    rows = kept.select("viagem_id", *[f"local_{r}_id" for r in TICKET_PLACE_ROLES], "meio_transporte",
                       F.col("valor_passagem").alias("valor"), "taxa_servico", "data_hora_emissao")
    return assign_ids(rows, None).select(*TICKET_COLUMNS_OUT)


def resolve_legs(parsed_legs: DataFrame, trips: DataFrame, places: DataFrame) -> DataFrame:
    df = _with_trip(parsed_legs, trips, "left")
    for role in LEG_PLACE_ROLES:
        df = place_id(df, places, f"pais_{role}", f"uf_{role}", f"cidade_{role}", f"local_{role}_id")
    reason = (F.when(F.col("viagem_id").isNull(), F.lit("unknown_trip"))
              .when(F.col("local_origem_id").isNull() | F.col("local_destino_id").isNull(),
                    F.lit("unknown_place"))
              .when(F.col("data_origem").isNull() | F.col("data_destino").isNull(), F.lit("missing_date"))
              .when(~F.col("meio_transporte").isin(TRANSPORT_CODES), F.lit("unknown_transport")))
    return df.withColumn("drop_reason", reason)


def build_legs(parsed_legs: DataFrame, trips: DataFrame, places: DataFrame) -> DataFrame:
    kept = resolve_legs(parsed_legs, trips, places).filter(F.col("drop_reason").isNull())
    rows = kept.select("viagem_id", "local_origem_id", "local_destino_id", "data_origem", "data_destino",
                       "meio_transporte", "numero_diarias", "missao")
    return assign_ids(rows, None).select(*LEG_COLUMNS_OUT)


def resolve_payments(parsed_payments: DataFrame, trips: DataFrame, agencies: DataFrame) -> DataFrame:
    df = _with_trip(parsed_payments, trips, "left")
    known = agencies.select(F.col("codigo").alias("_agency"))
    df = df.join(known, df["codigo_orgao_pagador"] == known["_agency"], "left")
    reason = (F.when(F.col("viagem_id").isNull(), F.lit("unknown_trip"))
              .when(F.col("_agency").isNull(), F.lit("unknown_agency"))
              .when(F.col("valor").isNull(), F.lit("missing_amount"))
              .when(F.col("tipo_pagamento").isNotNull() & ~F.col("tipo_pagamento").isin(PAYMENT_CODES),
                    F.lit("unknown_payment_type")))
    return df.withColumn("drop_reason", reason).drop("_agency")


def build_payments(parsed_payments: DataFrame, trips: DataFrame, agencies: DataFrame) -> DataFrame:
    kept = resolve_payments(parsed_payments, trips, agencies).filter(F.col("drop_reason").isNull())
    rows = kept.select("viagem_id", F.col("codigo_orgao_pagador").alias("orgao_pagador_id"), "tipo_pagamento",
                       "valor")
    return assign_ids(rows, None).select(*PAYMENT_COLUMNS_OUT)


# --------------------------------------------------------------------------- the whole build

def _warehouse_table(build: Callable[[Warehouse], DataFrame]) -> cached_property:
    """A table named like the method that builds it, kept in the warehouse's store if there is one."""
    @wraps(build)
    def table(warehouse: Warehouse) -> DataFrame:
        store = warehouse.store
        return store.table(build.__name__, lambda: build(warehouse)) if store else build(warehouse)

    return cached_property(table)


class Warehouse:
    """The ten warehouse tables of one delivery of raw feeds, each built on first use.

    With a ``store``, a table that it holds is read from there, and one that it lacks is
    built and written before anything uses it.
    """

    def __init__(self, feeds: Feeds, store: TableStore | None = None):
        self.feeds = feeds
        self.store = store

    @cached_property
    def parsed(self) -> dict[str, Parsed]:
        return {f: parse_feed(self.feeds.get(f), f) for f in ("trip", "ticket", "leg", "payment")}

    @_warehouse_table
    def local(self) -> DataFrame:
        return build_places(self.feeds.tickets, self.feeds.legs)

    @_warehouse_table
    def orgao_superior(self) -> DataFrame:
        return build_parent_agencies(self.feeds.trips, self.feeds.payments)

    @_warehouse_table
    def orgao_subordinado(self) -> DataFrame:
        return build_agencies(self.feeds.trips, self.feeds.payments, self.orgao_superior)

    @_warehouse_table
    def cargo(self) -> DataFrame:
        return build_positions(self.feeds.trips, self.orgao_subordinado)

    @_warehouse_table
    def funcao(self) -> DataFrame:
        return build_roles(self.feeds.trips, self.orgao_subordinado)

    @_warehouse_table
    def servidor(self) -> DataFrame:
        return build_travellers(self.parsed["trip"].rows, self.cargo, self.funcao)

    @_warehouse_table
    def viagem(self) -> DataFrame:
        return build_trips(self.parsed["trip"].rows, self.cargo, self.funcao, self.servidor)

    @_warehouse_table
    def passagem(self) -> DataFrame:
        return build_tickets(self.parsed["ticket"].rows, self.viagem, self.local)

    @_warehouse_table
    def trecho(self) -> DataFrame:
        return build_legs(self.parsed["leg"].rows, self.viagem, self.local)

    @_warehouse_table
    def pagamento(self) -> DataFrame:
        return build_payments(self.parsed["payment"].rows, self.viagem, self.orgao_subordinado)

    def table(self, name: str) -> DataFrame:
        if name not in TABLE_NAMES:
            raise KeyError(name)
        return getattr(self, name)
