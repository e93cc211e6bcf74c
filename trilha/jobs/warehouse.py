"""Warehouse jobs: parse the feeds, build each table, load all ten."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trilha.plans import warehouse as W
from trilha.plans.maintenance import load_id_for
from trilha.session import shared_root
from trilha.sources.feeds import FEED_TABLES, Feeds
from trilha.sources.tables import TableStore


_BUILT: dict[tuple[str, str], W.Warehouse] = {}


def warehouse_from(spark: SparkSession, data_dir: str) -> W.Warehouse:
    """The stored warehouse of a delivery folder; tables not yet loaded are built and written on first use."""
    store = table_store(spark, data_dir)
    key = (spark.sparkContext.applicationId, store.load_id)
    if key not in _BUILT:
        _BUILT[key] = W.Warehouse(Feeds.from_tables(spark, data_dir), store)
    return _BUILT[key]


def table_store(spark: SparkSession, data_dir: str, *more: str) -> TableStore:
    """Where the tables made from a delivery's feeds, and from ``more`` of its tables, are kept while those stay the same."""
    return TableStore(spark, f"{shared_root(spark)}/trilha-warehouse",
                      load_id_for(spark, data_dir, [f"{name}.parquet" for name in (*FEED_TABLES.values(), *more)]))


def _parsed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """A feed's typed rows; those that do not parse are written to a table of their own, with the reason."""
    wh = warehouse_from(spark, data_dir)
    wh.store.table(f"{feed}_rejects", lambda: wh.parsed[feed].rejects)
    return wh.parsed[feed].rows


def parsed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return _parsed(spark, data_dir, "trip")


def parsed_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return _parsed(spark, data_dir, "ticket")


def parsed_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _parsed(spark, data_dir, "leg")


def parsed_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return _parsed(spark, data_dir, "payment")


def places(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse_from(spark, data_dir).local


def parent_agencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse_from(spark, data_dir).orgao_superior


def agencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The agencies; codes that come with several names are also written to a table of their own."""
    wh = warehouse_from(spark, data_dir)
    wh.store.table("conflicting_agencies", lambda: W.conflicting_agencies(wh.feeds.trips, wh.feeds.payments))
    return wh.orgao_subordinado


def positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse_from(spark, data_dir).cargo


def roles(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse_from(spark, data_dir).funcao


def travellers(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse_from(spark, data_dir).servidor


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trips; those that come in different versions are written to a table of their own instead."""
    wh = warehouse_from(spark, data_dir)
    wh.store.table("conflicting_trips", lambda: W.conflicting_trips(wh.parsed["trip"].rows))
    return wh.viagem


def tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse_from(spark, data_dir).passagem


def legs(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse_from(spark, data_dir).trecho


def payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse_from(spark, data_dir).pagamento
