"""Warehouse maintenance: the full load, appending a further export, cascading
deletes, insert rules and the service-fee update.

Tables are immutable snapshots: every change writes new files (a new snapshot or
a new committed load attempt) instead of updating rows in place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trilha.operators.keys import assign_ids, lookup_key
from trilha.operators.rules import apply_service_fee, clamp_negative, sentinel_to_null
from trilha.plans import warehouse as W
from trilha.plans.reports import WarehouseTables
from trilha.sources.feeds import FEED_COLUMNS, FEED_TABLES, string_schema
from trilha.sources.tables import TableStore, read_committed, write_snapshot

T = TypeVar("T")

REQUIRED = {
    "local": ["id", "cidade", "pais"], "orgao_superior": ["codigo", "nome"], "orgao_subordinado": ["codigo", "nome"],
    "cargo": ["id", "nome", "orgao_id"], "funcao": ["id", "nome", "orgao_id"], "servidor": ["id", "nome"],
    "viagem": ["id", "id_processo", "numero_proposta", "situacao", "urgente", "servidor_id", "data_inicio",
               "data_fim"],
    "passagem": ["id", "viagem_id", "valor", "taxa_servico"],
    "trecho": ["id", "viagem_id", "local_origem_id", "local_destino_id", "data_origem", "data_destino", "missao"],
    "pagamento": ["id", "viagem_id", "orgao_pagador_id", "valor"],
}
# Columns without repeats, each by itself.
KEYS = {"local": ["id"], "orgao_superior": ["codigo"], "orgao_subordinado": ["codigo"], "cargo": ["id"],
        "funcao": ["id"], "servidor": ["id"], "viagem": ["id", "id_processo"], "passagem": ["id"], "trecho": ["id"],
        "pagamento": ["id"]}
REFERENCES = [
    ("orgao_subordinado", "orgao_superior", "orgao_superior", "codigo"),
    ("cargo", "orgao_id", "orgao_subordinado", "codigo"), ("funcao", "orgao_id", "orgao_subordinado", "codigo"),
    ("servidor", "cargo_id", "cargo", "id"), ("servidor", "funcao_id", "funcao", "id"),
    ("viagem", "servidor_id", "servidor", "id"),
    ("passagem", "viagem_id", "viagem", "id"),
    *[("passagem", f"local_{r}_id", "local", "id") for r in W.TICKET_PLACE_ROLES],
    ("trecho", "viagem_id", "viagem", "id"), ("trecho", "local_origem_id", "local", "id"),
    ("trecho", "local_destino_id", "local", "id"),
    ("pagamento", "viagem_id", "viagem", "id"), ("pagamento", "orgao_pagador_id", "orgao_subordinado", "codigo"),
]
DOMAINS = [("viagem", "situacao", W.STATUS_CODES, None), ("viagem", "justificativa_urgencia", None, 1000),
           ("viagem", "motivo", None, 1000), ("passagem", "meio_transporte", W.TRANSPORT_CODES, None),
           ("trecho", "meio_transporte", W.TRANSPORT_CODES, None),
           ("pagamento", "tipo_pagamento", W.PAYMENT_CODES, None)]

def constraint_violations(tables: dict[str, DataFrame]) -> list[tuple[str, str, int]]:
    """(table, check, offending rows) for every violated constraint; empty for a sound warehouse.

    One aggregation pass per table covers its not-null, key and domain checks
    (key uniqueness as rows minus distinct keys); one more pass per child table
    covers all of its references, each a left join to the parent keys.
    """
    def own_checks(table: str) -> list[tuple[str, str, int]]:
        df = tables[table]
        checks = [(f"not_null:{c}", F.count_if(F.col(c).isNull())) for c in REQUIRED.get(table, [])]
        checks += [(f"unique:{key}", F.count(key) - F.count_distinct(key)) for key in KEYS.get(table, [])]
        for t, col, values, max_len in DOMAINS:
            if t == table:
                bad = F.lit(False)
                if values is not None:
                    bad = bad | (F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
                if max_len is not None:
                    bad = bad | F.coalesce(F.char_length(col) > max_len, F.lit(False))
                checks.append((f"domain:{col}", F.count_if(bad)))
        if not checks:
            return []
        row = df.agg(*[expr.alias(f"c{i}") for i, (_, expr) in enumerate(checks)]).first()
        return [(table, name, int(row[f"c{i}"])) for i, (name, _) in enumerate(checks) if row[f"c{i}"]]

    def references(child: str) -> list[tuple[str, str, int]]:
        df = tables[child]
        flags = []
        for i, (c, fk, parent, pk) in enumerate(r for r in REFERENCES if r[0] == child):
            keys = tables[parent].select(F.col(pk).alias(f"_pk{i}"), F.lit(True).alias(f"_hit{i}")).distinct()
            df = df.join(keys, df[fk] == keys[f"_pk{i}"], "left")
            flags.append((f"references:{fk}", F.count_if(F.col(fk).isNotNull() & F.col(f"_hit{i}").isNull())))
        row = df.agg(*[expr.alias(f"r{i}") for i, (_, expr) in enumerate(flags)]).first()
        return [(child, name, int(row[f"r{i}"])) for i, (name, _) in enumerate(flags) if row[f"r{i}"]]

    children = list(dict.fromkeys(c for c, _, _, _ in REFERENCES))
    return sum(at_once([*[partial(own_checks, table) for table in tables], *[partial(references, c) for c in children]]), [])


def at_once(jobs: Sequence[Callable[[], T]]) -> list[T]:
    """Results of independent Spark jobs, submitted together so that small ones share the cluster."""
    with ThreadPoolExecutor(len(jobs) or 1) as threads:
        return [job.result() for job in [threads.submit(job) for job in jobs]]


#: The ten tables, each after those that it refers to; tables of one step don't need each other.
LOAD_STEPS = [["local", "orgao_superior"], ["orgao_subordinado"], ["cargo", "funcao"], ["servidor"], ["viagem"],
              ["passagem", "trecho", "pagamento"]]


QUARANTINE_TABLE = "quarentena"
# Part of every load's id: raise it when the tables' rules change, so that stored ones are built anew.
TABLES_VERSION = 2


def fingerprint(*parts: str) -> str:
    return hashlib.sha1("\x1f".join(parts).encode()).hexdigest()[:16]


def load_warehouse(wh: W.Warehouse, root: str, load_id: str, strict: bool = True) -> DataFrame:
    """Write the ten tables and the quarantine of rejected raw rows (restartable:
    committed tables are not rewritten), check the constraints on what was
    written, and report (table_name, row_count) for the ten tables."""
    from trilha.plans.quality import load_rejects

    spark = wh.feeds.trips.sparkSession
    store = TableStore(spark, root, load_id)
    def build(name: str) -> DataFrame:
        return store.table(name, lambda: load_rejects(wh) if name == QUARANTINE_TABLE else wh.table(name))

    for step in LOAD_STEPS:  # a resumed load builds only what is missing
        at_once([partial(build, name) for name in [*step, *([QUARANTINE_TABLE] if step is LOAD_STEPS[-1] else [])]])
    written = {name: read_committed(spark, root, name, load_id) for name in W.TABLE_NAMES}
    violations, *sizes = at_once([partial(constraint_violations, written), *[df.count for df in written.values()]])
    if violations and strict:
        raise ValueError(f"warehouse constraints violated: {violations}")
    counts = list(zip(written, sizes, strict=True))
    return spark.createDataFrame(counts, "table_name string, row_count long")


def delete_trips_cascade(tables: dict[str, DataFrame], trip_ids: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """New snapshot of trips, tickets, legs and payments without the given trips and
    everything that belongs to them; dimensions are unchanged."""
    gone = trip_ids.select(F.col("id").alias("_gone")).distinct()
    kept = {"viagem": tables["viagem"].join(gone, F.col("id") == gone["_gone"], "left_anti")}
    for name in ("passagem", "trecho", "pagamento"):
        kept[name] = tables[name].join(gone, F.col("viagem_id") == gone["_gone"], "left_anti")
    return {name: write_snapshot(df, f"{out_dir.rstrip('/')}/{name}") for name, df in kept.items()}


def clamp_ticket_amounts(parsed_tickets: DataFrame) -> DataFrame:
    """Ticket insert rule: negative fares and fees become 0; nulls stay null."""
    return clamp_negative(parsed_tickets, ["valor_passagem", "taxa_servico"]).select(
        "id_processo", "valor_passagem", "taxa_servico")


def clamp_payment_amounts(parsed_payments: DataFrame) -> DataFrame:
    """Payment insert rule: negative amounts become 0 (restitutions too); nulls stay null."""
    return clamp_negative(parsed_payments, ["valor"]).select("id_processo", "tipo_pagamento", "valor")


def null_place_sentinels(places: DataFrame) -> DataFrame:
    """Place rule: a city, state or country spelled exactly as the placeholder becomes null."""
    return sentinel_to_null(places, ["cidade", "estado", "pais"], W.NO_INFO_PLACE)


def urgent_ticket_ids(tickets: DataFrame, trips: DataFrame) -> DataFrame:
    urgent = trips.filter("urgente").select(F.col("id").alias("viagem_id"))
    return tickets.join(urgent, "viagem_id", "left_semi").select("id")


def service_fee_snapshot(tickets: DataFrame, trips: DataFrame, percent: int, out_dir: str,
                         integer_percent: bool = False) -> DataFrame:
    """Fee = fare × percent / 100 on the tickets of urgent trips, as a new ticket snapshot."""
    updated = apply_service_fee(tickets, urgent_ticket_ids(tickets, trips), percent, integer_percent)
    return write_snapshot(updated.select(*W.TICKET_COLUMNS_OUT), out_dir)


def _new_members(existing: DataFrame, candidates: DataFrame, key: list[str], order: list) -> DataFrame:
    """The candidate keys that ``existing`` lacks, numbered after its current maximum."""
    new = _anti_null_safe(candidates.select(*key).distinct(), existing.select(*key), key)
    top = existing.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).first()["m"]  # one scalar
    return assign_ids(new, order, start=int(top)).select("id", *key)


def _anti_null_safe(left: DataFrame, right: DataFrame, key: list[str]) -> DataFrame:
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in key]).distinct()
    cond = None
    for k in key:
        term = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = term if cond is None else cond & term
    return left.join(r, cond, "left_anti")


def append_trips(wh: WarehouseTables, raw_trips: DataFrame) -> dict[str, DataFrame]:
    """The rows that a further raw trip export adds to each table of a warehouse.

    New records are parsed and built as in the full load.  Parent agencies, agencies, positions, roles and
    travellers resolve against the existing tables, and missing members are added, with ids after the
    current maximum where they have one.  Trips already loaded are skipped, so an
    append applied twice adds nothing the second time.
    """
    parsed = W.parse_feed(raw_trips, "trip").rows
    no_payments = raw_trips.sparkSession.createDataFrame([], string_schema(FEED_COLUMNS["payment"]))
    parents = (W.build_parent_agencies(raw_trips, no_payments)
               .join(wh.orgao_superior.select("codigo"), "codigo", "left_anti").select("codigo", "nome"))
    all_parents = wh.orgao_superior.select("codigo", "nome").unionByName(parents)
    agencies = (W.build_agencies(raw_trips, no_payments, all_parents)
                .join(wh.orgao_subordinado.select("codigo"), "codigo", "left_anti"))
    known_agencies = wh.orgao_subordinado.select("codigo").unionByName(agencies.select("codigo")).withColumnRenamed("codigo", "orgao_id")

    def titles(col: str) -> DataFrame:
        return (parsed.select(F.col(col).alias("nome"), F.col("orgao_solicitante").alias("orgao_id"))
                .filter(F.col("nome").isNotNull() & F.col("orgao_id").isNotNull())
                .join(known_agencies, "orgao_id", "left_semi"))

    def grown(name: str, new: DataFrame) -> DataFrame:
        return getattr(wh, name).select(new.columns).unionByName(new)

    cargo = _new_members(wh.cargo, titles("cargo"), ["nome", "orgao_id"], ["orgao_id", "nome"])
    funcao = _new_members(wh.funcao, titles("funcao"), ["nome", "orgao_id"], ["orgao_id", "nome"])
    keyed = W.with_title_ids(parsed, grown("cargo", cargo), grown("funcao", funcao))
    servidor = _new_members(wh.servidor, keyed.select(*W.TRAVELLER_KEY), W.TRAVELLER_KEY,
                            [F.col(c).asc_nulls_first() for c in ["nome", "cpf", "cargo_id", "funcao_id"]])
    fresh = parsed.join(wh.viagem.select("id_processo"), "id_processo", "left_anti")
    kept = W.classify_trips(fresh).filter(F.col("drop_reason").isNull()).drop("drop_reason")
    resolved = lookup_key(W.with_title_ids(kept, grown("cargo", cargo), grown("funcao", funcao)), grown("servidor", servidor),
                          [(c, c) for c in W.TRAVELLER_KEY], "id", "servidor_id")
    rows = resolved.select("id_processo", F.col("pcdp").alias("numero_proposta"), "situacao", "urgente",
                           "justificativa_urgencia", "servidor_id", "data_inicio", "data_fim", "motivo")
    top = wh.viagem.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).first()["m"]  # one scalar
    trips = assign_ids(rows, ["id_processo"], start=int(top)).select(*W.TRIP_COLUMNS_OUT)
    return {"orgao_superior": parents, "orgao_subordinado": agencies, "cargo": cargo, "funcao": funcao,
            "servidor": servidor, "viagem": trips}


def load_id_for(spark: SparkSession, data_dir: str,
                files: Sequence[str] = tuple(f"{table}.parquet" for table in FEED_TABLES.values())) -> str:
    """A load id for a delivery folder: its path plus the size and time of its files."""
    jvm = spark.sparkContext._jvm
    parts = [data_dir, str(TABLES_VERSION)]
    for name in files:
        path = jvm.org.apache.hadoop.fs.Path(f"{data_dir.rstrip('/')}/{name}")
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        summary = fs.getContentSummary(path)
        status = fs.getFileStatus(path)
        parts.append(f"{name}:{summary.getLength()}:{status.getModificationTime()}")
    return fingerprint(*parts)
