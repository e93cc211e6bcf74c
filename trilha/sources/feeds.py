"""The four raw feeds, bound to canonical column names by position.

Export headers carry uneven accents and a trailing space, so columns are bound by
position, never by header text.  Every value is read as a string; typing is the
job of the parse step, which quarantines what does not parse.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from trilha.sources.exports import file_chunks, read_export
from trilha.sources.tables import TableStore

# Canonical names of the raw feeds, in export order.
TRIP_COLUMNS = [
    "id_processo", "pcdp", "situacao", "urgente", "justificativa_urgencia",
    "orgao_superior", "nome_orgao_superior", "orgao_solicitante", "nome_orgao_solicitante",
    "cpf", "nome", "cargo", "funcao", "descricao_funcao", "data_inicio", "data_fim",
    "destinos", "motivo", "valor_diarias", "valor_passagens", "valor_devolucao",
    "valor_outros_gastos",
]
TICKET_COLUMNS = [
    "id_processo", "pcdp", "meio_transporte",
    "pais_origem_ida", "uf_origem_ida", "cidade_origem_ida",
    "pais_destino_ida", "uf_destino_ida", "cidade_destino_ida",
    "pais_origem_volta", "uf_origem_volta", "cidade_origem_volta",
    "pais_destino_volta", "uf_destino_volta", "cidade_destino_volta",
    "valor_passagem", "taxa_servico", "data_emissao", "hora_emissao",
]
LEG_COLUMNS = [
    "id_processo", "pcdp", "sequencia_trecho", "data_origem", "pais_origem", "uf_origem",
    "cidade_origem", "data_destino", "pais_destino", "uf_destino", "cidade_destino",
    "meio_transporte", "numero_diarias", "missao",
]
PAYMENT_COLUMNS = [
    "id_processo", "pcdp", "codigo_orgao_superior", "nome_orgao_superior",
    "codigo_orgao_pagador", "nome_orgao_pagador", "codigo_unidade_gestora_pagadora",
    "nome_unidade_gestora_pagadora", "tipo_pagamento", "valor",
]

FEED_COLUMNS = {
    "trip": TRIP_COLUMNS,
    "ticket": TICKET_COLUMNS,
    "leg": LEG_COLUMNS,
    "payment": PAYMENT_COLUMNS,
}
FEED_TABLES = {"trip": "trip_feed", "ticket": "ticket_feed", "leg": "leg_feed", "payment": "payment_feed"}


def string_schema(names: list[str]) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


def bind_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Rename columns by position and keep them as strings."""
    if len(df.columns) != len(names):
        raise ValueError(f"expected {len(names)} columns, found {len(df.columns)}")
    return df.toDF(*names)


def read_feed_table(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read a raw feed stored as a table of strings and bind it by position."""
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{FEED_TABLES[feed]}.parquet")
    return bind_columns(df, FEED_COLUMNS[feed])


@dataclass(frozen=True)
class Feeds:
    """One delivery of the four raw feeds."""

    trips: DataFrame
    tickets: DataFrame
    legs: DataFrame
    payments: DataFrame

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> "Feeds":
        return cls(*(read_feed_table(spark, data_dir, f) for f in ("trip", "ticket", "leg", "payment")))

    @classmethod
    def from_exports(cls, spark: SparkSession, folder: str, store: TableStore) -> "Feeds":
        """The feeds of CSV exports, ``trip.csv`` and so on, each one file or a folder of files.

        Every export is parsed once and kept in ``store``, malformed records in a table of their own.
        """
        def feed(name: str) -> DataFrame:
            records, rejects = read_export(file_chunks(spark, f"{folder.rstrip('/')}/{name}.csv"), FEED_COLUMNS[name],
                                           lambda split: store.table(f"{name}_records", lambda: split))
            store.table(f"{name}_malformed", lambda: rejects)
            return store.table(f"{name}_export", lambda: records.drop("file_name"))

        return cls(*map(feed, FEED_COLUMNS))

    def get(self, feed: str) -> DataFrame:
        return {"trip": self.trips, "ticket": self.tickets, "leg": self.legs, "payment": self.payments}[feed]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
