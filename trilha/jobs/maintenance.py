"""Load, append, delete, rule and update jobs over the raw feeds in a folder.

Outputs are written under the session's shared checkpoint folder: the full load
to a stable place per delivery (so a rerun resumes and never duplicates), one-off
snapshots to fresh folders.
"""

from __future__ import annotations

from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trilha.jobs.warehouse import table_store, warehouse_from
from trilha.plans import maintenance as M
from trilha.plans import reports as R
from trilha.plans import warehouse as W
from trilha.session import is_folder, new_work_dir, shared_root
from trilha.sources.exports import read_export
from trilha.sources.feeds import FEED_COLUMNS, FEED_TABLES, TRIP_COLUMNS, Feeds, read_table
from trilha.sources.tables import TableStore
from trilha.streaming.rules import run_clamp_stream


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = warehouse_from(spark, data_dir)
    return M.load_warehouse(wh, wh.store.root, wh.store.load_id)


#: The table that each feed's rows are loaded into.
FACT_TABLES = {"trip": "viagem", "ticket": "passagem", "leg": "trecho", "payment": "pagamento"}


def load_csv_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Load the warehouse from the CSV exports of a folder: ``trip.csv``, ``ticket.csv``, ``leg.csv`` and ``payment.csv``.

    Reports (table_name, row_count, rejected): the rows written to each table, and for the tables that
    rows of a feed go to the number of that feed's records that were left out.  Running it again resumes.
    """
    store = TableStore(spark, f"{shared_root(spark)}/trilha-warehouse",
                       M.load_id_for(spark, folder, [f"{feed}.csv" for feed in FEED_COLUMNS]))
    counts = M.load_warehouse(W.Warehouse(Feeds.from_exports(spark, folder, store), store), store.root, store.load_id)
    rejects = store.read(M.QUARANTINE_TABLE).select("feed")
    for feed in FEED_COLUMNS:
        rejects = rejects.unionByName(store.read(f"{feed}_malformed").select(F.lit(feed).alias("feed")))
    left_out = {r["feed"]: r["n"] for r in rejects.groupBy("feed").agg(F.count("*").alias("n")).collect()}
    fed = {table: left_out.get(feed, 0) for feed, table in FACT_TABLES.items()}
    rows = [(r["table_name"], r["row_count"], fed.get(r["table_name"])) for r in counts.collect()]  # ten rows
    return spark.createDataFrame(rows, "table_name string, row_count long, rejected long")


def delete_trips_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the trips that did not take place, with their tickets, legs and payments."""
    wh = warehouse_from(spark, data_dir)
    tables = {n: wh.table(n) for n in ("viagem", "passagem", "trecho", "pagamento")}
    not_done = wh.viagem.filter(F.col("situacao") == "NAO_REALIZADA").select("id")
    snapshot = M.delete_trips_cascade(tables, not_done, new_work_dir(spark, "delete-trips"))
    counts = [(name, df.count()) for name, df in snapshot.items()]
    return spark.createDataFrame(counts, "table_name string, row_count long")


def clamp_ticket_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.clamp_ticket_amounts(warehouse_from(spark, data_dir).parsed["ticket"].rows)


def clamp_payment_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.clamp_payment_amounts(warehouse_from(spark, data_dir).parsed["payment"].rows)


def null_place_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.null_place_sentinels(warehouse_from(spark, data_dir).local)


def apply_service_fee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fee of 10% of the fare on the tickets of urgent trips, as a new ticket snapshot."""
    wh = warehouse_from(spark, data_dir)
    snap = M.service_fee_snapshot(wh.passagem, wh.viagem, 10, new_work_dir(spark, "ticket-fee"))
    return snap.select("viagem_id", "valor", "taxa_servico")


def apply_service_fee_integer_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same update with the percentage integer-divided by 100 first."""
    wh = warehouse_from(spark, data_dir)
    snap = M.service_fee_snapshot(wh.passagem, wh.viagem, 10, new_work_dir(spark, "ticket-fee"),
                                  integer_percent=True)
    return snap.select("viagem_id", "valor", "taxa_servico")


def read_raw_exports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records of the raw exports; malformed ones are written to a table of their own."""
    records, rejects = read_export(read_table(spark, data_dir, "export_chunks"), TRIP_COLUMNS)
    table_store(spark, data_dir, "export_chunks").table("export_rejects", lambda: rejects)
    return records


class GrownWarehouse:
    """The stored warehouse of a delivery with everything appended to it until a table is first used."""

    def __init__(self, store: TableStore):
        self._store = store

    def __getattr__(self, name: str) -> DataFrame:
        if name not in W.TABLE_NAMES:
            raise AttributeError(name)
        table = self._store.grown(name)
        setattr(self, name, table)
        return table


def _append_exports(spark: SparkSession, data_dir: str) -> tuple[TableStore, str]:
    """Append the trips of the raw export chunks to the stored warehouse for good; returns its store and the batch's name."""
    store = warehouse_from(spark, data_dir).store
    for name in ("viagem", "servidor"):  # and what these refer to
        warehouse_from(spark, data_dir).table(name)
    batch = M.load_id_for(spark, data_dir, ["export_chunks.parquet"])
    store.append(batch, lambda: M.append_trips(GrownWarehouse(store), read_export(
        read_table(spark, data_dir, "export_chunks"), TRIP_COLUMNS)[0].drop("file_name")))
    return store, batch


def append_export_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trips that the raw export chunks add to the warehouse built from the feeds.

    Only new rows are written.  They become visible in all tables together; running the same batch again adds nothing.
    """
    store, batch = _append_exports(spark, data_dir)
    return store.appended(batch, "viagem").select("id_processo", "id")


#: Each report with the columns that hold a line's label and its value.
REPORTS = {
    "spending": (R.top_spending_agencies_intended, "orgao", "gasto_total"),
    "urgency": (R.top_urgent_agencies_intended, "orgao", "total_urgencias"),
    "travellers": (R.top_travellers_intended, "nome", "qtd_viagens"),
    "destinations": (R.top_destinations, "destino", "quantidade"),
    "fare": (R.average_fare_to_place, None, "media"),
}


def refresh_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the raw export chunks to the stored warehouse, then renew its reports: (report, line, label, value).

    Every report is also written with all its columns, to a new folder of its own.
    """
    load_warehouse(spark, data_dir)
    store, _ = _append_exports(spark, data_dir)
    wh, out = GrownWarehouse(store), new_work_dir(spark, "reports")

    def renew(name: str) -> list[tuple]:
        report, label, value = REPORTS[name]
        df = report(wh)
        rows = df.collect()  # ten lines at most
        spark.createDataFrame([(i, *row) for i, row in enumerate(rows, 1)],
                              T.StructType([T.StructField("line", T.IntegerType()), *df.schema.fields])).write.parquet(f"{out}/{name}")
        return [(name, i, row[label] if label else None, None if row[value] is None else Decimal(row[value]))
                for i, row in enumerate(rows, 1)]

    lines = M.at_once([partial(renew, name) for name in REPORTS])
    return spark.createDataFrame(sum(lines, []), "report string, line int, label string, value decimal(38,2)")


def _stream(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    out = f"{shared_root(spark)}/trilha-streams/{feed}-{M.load_id_for(spark, data_dir)}"
    table = f"{FEED_TABLES[feed]}.parquet"
    if is_folder(spark, f"{data_dir}/{table}"):
        outputs = run_clamp_stream(spark, f"{data_dir}/{table}", feed, out)
    else:
        outputs = run_clamp_stream(spark, data_dir, feed, out, file_glob=table)
    return spark.read.parquet(outputs.rows_path)


def stream_ticket_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stream(spark, data_dir, "ticket")


def stream_payment_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stream(spark, data_dir, "payment")
