"""Reports over the warehouse: top spenders, urgency, travellers, destinations, fares,
the per-ticket detail view and the payments of one trip.

Some reports exist in two forms.  The plain form keeps the long-standing report
definition (for instance counting each payment once per ticket of its trip); the
``*_intended`` form answers the question in the report's title.

Plans pre-aggregate before joining wherever a join would multiply rows: tickets
are first counted per trip, so "one payment per ticket" becomes a multiplication
instead of a row explosion, and per-agency sums are computed on codes before the
(small) name lookup.  Every top-k breaks ties on the group key.
"""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trilha.functions import format_date, format_timestamp, money, money_round, place_label
from trilha.plans.warehouse import resolve_legs

SAO_PAULO = ("São Paulo", "SP", "Brasil")
NO_INFO_PLACE = "Sem Informação"
DETAIL_VIEW = "viagens_servidores"


class WarehouseTables(Protocol):
    local: DataFrame
    orgao_superior: DataFrame
    orgao_subordinado: DataFrame
    cargo: DataFrame
    funcao: DataFrame
    servidor: DataFrame
    viagem: DataFrame
    passagem: DataFrame
    trecho: DataFrame
    pagamento: DataFrame


def tickets_per_trip(wh: WarehouseTables) -> DataFrame:
    return wh.passagem.groupBy("viagem_id").agg(F.count(F.lit(1)).alias("tickets"))


def _agency_names(wh: WarehouseTables) -> DataFrame:
    return wh.orgao_subordinado.select(F.col("codigo").alias("orgao_pagador_id"), F.col("nome").alias("_name"))


def _top_spenders(per_code: DataFrame, wh: WarehouseTables, k: int) -> DataFrame:
    per_name = (per_code.join(_agency_names(wh), "orgao_pagador_id")
                .groupBy("_name").agg(F.sum("_total").alias("_total")))
    return (per_name.filter("_total > 0")
            .select(F.upper("_name").alias("orgao"), money_round("_total").alias("gasto_total"), "_name")
            .orderBy(F.col("gasto_total").desc(), F.col("_name").asc()).limit(k)
            .select("orgao", "gasto_total"))


def _trip_payments(wh: WarehouseTables) -> DataFrame:
    """Payments that belong to a loaded trip (all of them, by construction of the load)."""
    return wh.pagamento.join(wh.viagem.select(F.col("id").alias("viagem_id"), "urgente"), "viagem_id")


def top_spending_agencies(wh: WarehouseTables, k: int = 10) -> DataFrame:
    """Paying agencies by positive payment total, each payment counted once per ticket
    of its trip (trips without tickets contribute nothing)."""
    weighted = (_trip_payments(wh).join(tickets_per_trip(wh), "viagem_id")
                .groupBy("orgao_pagador_id")
                .agg(F.sum(money("valor") * F.col("tickets")).alias("_total")))
    return _top_spenders(weighted, wh, k)


def top_spending_agencies_intended(wh: WarehouseTables, k: int = 10) -> DataFrame:
    """Paying agencies by positive payment total, each payment counted once."""
    per_code = _trip_payments(wh).groupBy("orgao_pagador_id").agg(F.sum(money("valor")).alias("_total"))
    return _top_spenders(per_code, wh, k)


def _top_counts(per_name: DataFrame, count_col: str, k: int) -> DataFrame:
    per_name = per_name.groupBy("_name").agg(F.sum("_n").cast("long").alias(count_col))
    return (per_name.filter(F.col(count_col) > 0)
            .orderBy(F.col(count_col).desc(), F.col("_name").asc()).limit(k)
            .select(F.upper("_name").alias("orgao"), count_col))


def top_urgent_agencies(wh: WarehouseTables, k: int = 10) -> DataFrame:
    """Paying agencies by number of payment rows on urgent trips."""
    per_code = (_trip_payments(wh).filter("urgente").groupBy("orgao_pagador_id")
                .agg(F.count(F.lit(1)).alias("_n")))
    return _top_counts(per_code.join(_agency_names(wh), "orgao_pagador_id"), "total_urgencias", k)


def top_urgent_agencies_intended(wh: WarehouseTables, k: int = 10) -> DataFrame:
    """Paying agencies by number of distinct tickets of urgent trips they paid on.

    Codes that share a name are one agency, so a trip that both paid on counts once.
    """
    paid = _trip_payments(wh).filter("urgente").select("orgao_pagador_id", "viagem_id").distinct()
    named = paid.join(_agency_names(wh), "orgao_pagador_id").select("_name", "viagem_id").distinct()
    tickets = named.join(tickets_per_trip(wh), "viagem_id").select("_name", F.col("tickets").alias("_n"))
    return _top_counts(tickets, "total_urgencias", k)


def _traveller_agency(wh: WarehouseTables) -> DataFrame:
    """Each traveller with the agency of their position (null without a position)."""
    pos = wh.cargo.select(F.col("id").alias("cargo_id"), F.col("orgao_id"))
    agency = wh.orgao_subordinado.select(F.col("codigo").alias("orgao_id"), F.col("nome").alias("_agency"))
    return (wh.servidor.select(F.col("id").alias("servidor_id"), "nome", "cpf", "cargo_id")
            .join(pos, "cargo_id", "left").join(agency, "orgao_id", "left"))


def top_travellers(wh: WarehouseTables, k: int = 10) -> DataFrame:
    """Traveller names by ticket count per agency of their position; namesakes merge
    and travellers without a position drop out."""
    per_traveller = (wh.viagem.select(F.col("id").alias("viagem_id"), "servidor_id")
                     .join(tickets_per_trip(wh), "viagem_id")
                     .groupBy("servidor_id").agg(F.sum("tickets").alias("_n")))
    with_agency = _traveller_agency(wh).filter(F.col("orgao_id").isNotNull() & F.col("_agency").isNotNull())
    per_name = (per_traveller.join(with_agency, "servidor_id").groupBy("nome", "_agency")
                .agg(F.sum("_n").cast("long").alias("qtd_viagens")))
    return (per_name.orderBy(F.col("qtd_viagens").desc(), F.col("nome").asc(), F.col("_agency").asc()).limit(k)
            .select("nome", F.upper("_agency").alias("orgao"), "qtd_viagens"))


def top_travellers_intended(wh: WarehouseTables, k: int = 10) -> DataFrame:
    """Travellers told apart by name, tax id and agency, by number of trips."""
    per_traveller = wh.viagem.groupBy("servidor_id").agg(F.count(F.lit(1)).alias("_n"))
    grouped = (per_traveller.join(_traveller_agency(wh), "servidor_id")
               .groupBy("nome", "cpf", "orgao_id")
               .agg(F.sum("_n").cast("long").alias("qtd_viagens"), F.min("_agency").alias("_agency")))
    return (grouped.orderBy(F.col("qtd_viagens").desc(), F.col("nome").asc_nulls_first(),
                            F.col("cpf").asc_nulls_first(), F.col("orgao_id").asc_nulls_first()).limit(k)
            .select("nome", "cpf", F.upper("_agency").alias("orgao"), "qtd_viagens"))


def top_destinations(wh: WarehouseTables, k: int = 10) -> DataFrame:
    """Most frequent ticket destinations, outbound and return stacked together."""
    stacked = wh.passagem.select(F.explode(F.array("local_destino_ida_id", "local_destino_volta_id")).alias("id"))
    per_place = stacked.filter(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("_n"))
    places = (wh.local.filter(F.col("cidade").isNotNull() & (F.col("cidade") != NO_INFO_PLACE))
              .select("id", place_label("cidade", "estado", "pais").alias("destino")))
    return (per_place.join(places, "id").groupBy("destino").agg(F.sum("_n").cast("long").alias("quantidade"))
            .orderBy(F.col("quantidade").desc(), F.col("destino").asc()).limit(k))


def _place_ids(wh: WarehouseTables, place: tuple[str, str, str]) -> DataFrame:
    city, state, country = place
    return wh.local.filter((F.col("cidade") == city) & (F.col("estado") == state) & (F.col("pais") == country)
                           ).select("id")


def _mean_fare(tickets: DataFrame) -> DataFrame:
    return tickets.agg(money_round(F.sum(money("valor")) / F.count("valor")).alias("media"))


def average_fare_from_place(wh: WarehouseTables, place: tuple[str, str, str] = SAO_PAULO) -> DataFrame:
    """Mean fare of tickets whose outbound origin is the place (the long-standing
    definition of this report, which matches every role on the outbound origin)."""
    ids = _place_ids(wh, place).select(F.col("id").alias("local_origem_ida_id"))
    return _mean_fare(wh.passagem.join(ids, "local_origem_ida_id", "left_semi"))


def average_fare_to_place(wh: WarehouseTables, place: tuple[str, str, str] = SAO_PAULO) -> DataFrame:
    """Mean fare of tickets going to the place, outbound or return; each ticket once."""
    ids = [r for r in _place_ids(wh, place).collect()]  # a place key is unique: at most one id
    target = F.lit(ids[0]["id"]) if ids else F.lit(None).cast("long")
    chosen = wh.passagem.filter((F.col("local_destino_ida_id") == target)
                                | (F.col("local_destino_volta_id") == target))
    return _mean_fare(chosen)


def trip_details(wh: WarehouseTables, view_name: str | None = DETAIL_VIEW) -> DataFrame:
    """One display row per ticket; also published as a temporary view."""
    trips = wh.viagem.select(F.col("id").alias("viagem_id"), "id_processo", "numero_proposta", "situacao",
                             "urgente", "data_inicio", "data_fim", "servidor_id")
    person = _traveller_agency(wh).select("servidor_id", F.col("nome").alias("_traveller"), "cargo_id", "_agency")
    positions = wh.cargo.select(F.col("id").alias("cargo_id"), F.col("nome").alias("_position"))
    df = (wh.passagem.join(trips, "viagem_id").join(person, "servidor_id", "left")
          .join(positions, "cargo_id", "left"))
    for role in ("origem_ida", "destino_ida", "origem_volta", "destino_volta"):
        places = wh.local.select(F.col("id").alias(f"local_{role}_id"),
                                 place_label("cidade", "estado", "pais").alias(role))
        df = df.join(places, f"local_{role}_id", "left")
    out = df.select(
        "id_processo", "numero_proposta",
        F.when(F.col("situacao") == "REALIZADA", "REALIZADA").otherwise("NÃO REALIZADA").alias("situacao"),
        F.when(F.col("urgente"), "SIM").otherwise("NÃO").alias("urgente"),
        format_date("data_inicio").alias("data_inicio"), format_date("data_fim").alias("data_fim"),
        F.upper("_traveller").alias("nome_servidor"), F.upper("_position").alias("nome_cargo"),
        F.upper("_agency").alias("nome_orgao"),
        format_timestamp("data_hora_emissao").alias("data_hora_emissao_passagem"),
        *[F.coalesce(F.col(r), F.lit(" -  - ")).alias(r)
          for r in ("origem_ida", "destino_ida", "origem_volta", "destino_volta")],
        "valor", "taxa_servico", (F.col("valor") + F.col("taxa_servico")).alias("soma_total_valores"))
    if view_name:
        out.createOrReplaceTempView(view_name)
    return out


def trip_payments(wh: WarehouseTables, trip_id: int = 1) -> DataFrame:
    """The payments of one trip: type (as text) and amount, repeats kept."""
    return wh.pagamento.filter(F.col("viagem_id") == trip_id).select(
        F.col("tipo_pagamento").cast("string"), "valor")


def payment_type_mix(wh: WarehouseTables) -> DataFrame:
    """Payments per paying agency name and payment type: count and exact total."""
    per_code = (wh.pagamento.groupBy("orgao_pagador_id", "tipo_pagamento")
                .agg(F.count(F.lit(1)).alias("_n"), F.sum(money("valor")).alias("_total")))
    return (per_code.join(_agency_names(wh), "orgao_pagador_id")
            .groupBy("_name", "tipo_pagamento")
            .agg(F.sum("_n").cast("long").alias("pagamentos"), money_round(F.sum("_total")).alias("total"))
            .select(F.upper("_name").alias("orgao"), "_name", "tipo_pagamento", "pagamentos", "total")
            .drop("_name"))


def payment_reconciliation(wh: WarehouseTables, parsed_trips: DataFrame) -> DataFrame:
    """Per loaded trip: per diems and fares declared on the trip record against the
    per-diem and ticket payments made for it, and whether both agree to the cent."""
    declared = (parsed_trips.select("id_processo", "valor_diarias", "valor_passagens").distinct()
                .join(wh.viagem.select(F.col("id").alias("viagem_id"), "id_processo"), "id_processo"))
    paid = (wh.pagamento.groupBy("viagem_id")
            .agg(F.sum(F.when(F.col("tipo_pagamento") == "DIARIAS", money("valor"))).alias("_d"),
                 F.sum(F.when(F.col("tipo_pagamento") == "PASSAGEM", money("valor"))).alias("_p")))
    zero = F.lit(0).cast("decimal(38,2)")
    out = declared.join(paid, "viagem_id", "left").select(
        "id_processo",
        money_round("valor_diarias").alias("diarias_declaradas"),
        F.coalesce(money_round("_d"), zero).alias("diarias_pagas"),
        money_round("valor_passagens").alias("passagens_declaradas"),
        F.coalesce(money_round("_p"), zero).alias("passagens_pagas"))
    agree = ((F.col("diarias_declaradas") == F.col("diarias_pagas"))
             & (F.col("passagens_declaradas") == F.col("passagens_pagas")))
    return out.withColumn("confere", F.coalesce(agree, F.lit(False)))


def monthly_urgency(wh: WarehouseTables) -> DataFrame:
    """Trips per start month, how many were urgent, and the urgent share."""
    return (wh.viagem.groupBy(F.date_format("data_inicio", "yyyy-MM").alias("mes"))
            .agg(F.count(F.lit(1)).alias("viagens"), F.count_if("urgente").alias("urgentes"))
            .withColumn("taxa_urgencia", F.col("urgentes") / F.col("viagens")))


def leg_per_diem_days(wh: WarehouseTables, parsed_legs: DataFrame) -> DataFrame:
    """Per trip: per-diem days claimed over its legs against the days the trip lasted
    (start and end day included), and whether the legs claim more than that.

    A leg that the feed repeats in all columns is claimed once.
    """
    legs = resolve_legs(parsed_legs.distinct(), wh.viagem, wh.local).filter("drop_reason is null")
    claimed = legs.groupBy("viagem_id").agg(F.sum("numero_diarias").alias("diarias_trechos"),
                                            F.count(F.lit(1)).alias("trechos"))
    trips = wh.viagem.select(F.col("id").alias("viagem_id"), "id_processo",
                             (F.datediff("data_fim", "data_inicio") + 1).alias("dias_viagem"))
    return (trips.join(claimed, "viagem_id")
            .select("id_processo", "trechos", "diarias_trechos", "dias_viagem",
                    F.coalesce(F.col("diarias_trechos") > F.col("dias_viagem"), F.lit(False)).alias("excede")))


def urgency_by_agency(wh: WarehouseTables, parsed_trips: DataFrame) -> DataFrame:
    """Per requesting agency and start month: trips, urgent trips and the urgent share."""
    requested = (parsed_trips.select("id_processo", "orgao_solicitante").distinct()
                 .join(wh.viagem.select("id_processo", "urgente", "data_inicio"), "id_processo"))
    per_code = (requested.groupBy("orgao_solicitante", F.date_format("data_inicio", "yyyy-MM").alias("mes"))
                .agg(F.count(F.lit(1)).alias("viagens"), F.count_if("urgente").alias("urgentes")))
    names = wh.orgao_subordinado.select(F.col("codigo").alias("orgao_solicitante"), F.col("nome").alias("orgao"))
    return (per_code.join(names, "orgao_solicitante", "left")
            .select("orgao_solicitante", "orgao", "mes", "viagens", "urgentes",
                    (F.col("urgentes") / F.col("viagens")).alias("taxa_urgencia")))


def overlapping_trips(wh: WarehouseTables) -> DataFrame:
    """Trips that share a day with another one of the same traveller: how many others, and how many shared days.

    Travellers are told apart by tax id and name.  Trips are never paired: running counts of starts and ends
    over a traveller's calendar days answer for all of them, so one with very many trips
    costs no more than there are days.
    """
    people = wh.servidor.select(F.col("id").alias("servidor_id"), "cpf", "nome").filter("cpf is not null")
    trips = (wh.viagem.filter("situacao = 'REALIZADA' and data_inicio <= data_fim").join(people, "servidor_id")
             .select("id_processo", "cpf", "nome", "data_inicio", "data_fim",
                     F.xxhash64("cpf", F.coalesce("nome", F.lit("\0"))).alias("person")))
    after = F.date_add("data_fim", 1)
    days = (trips.select("person", F.inline(F.array(
        F.struct(F.col("data_inicio").alias("day"), F.lit(1).alias("starts"), F.lit(0).alias("ends")),
        F.struct(after.alias("day"), F.lit(0).alias("starts"), F.lit(1).alias("ends")))))
        .groupBy("person", "day").agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends")))
    upward = Window.partitionBy("person").orderBy("day")
    before = upward.rowsBetween(Window.unboundedPreceding, -1)
    counted = (days.withColumn("ended", F.sum("ends").over(upward)).withColumn("open", F.sum("starts").over(upward) - F.col("ended"))
               .withColumn("started_before", F.coalesce(F.sum("starts").over(before), F.lit(0)))
               .withColumn("shared", F.when(F.col("open") > 1, F.datediff(F.lead("day").over(upward), "day")).otherwise(0))
               .withColumn("shared_before", F.coalesce(F.sum("shared").over(before), F.lit(0))))
    first = counted.select("person", F.col("day").alias("data_inicio"), "ended", F.col("shared_before").alias("shared_at_start"))
    last = counted.select("person", F.date_sub("day", 1).alias("data_fim"), "started_before", "shared_before")
    return (trips.join(first, ["person", "data_inicio"]).join(last, ["person", "data_fim"])
            .withColumn("outras", F.col("started_before") - F.col("ended") - 1).filter("outras > 0")
            .select("id_processo", "cpf", "nome", "data_inicio", "data_fim", "outras",
                    (F.col("shared_before") - F.col("shared_at_start")).alias("dias_comuns")))
