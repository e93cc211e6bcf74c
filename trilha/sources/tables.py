"""Warehouse storage: restart-safe table writes and snapshot reads.

A table is written under ``<root>/<table>/load=<load_id>/attempt=<uuid>/``.  An
attempt counts once Spark's commit marker (``_SUCCESS``) is in it; a rerun of the
same load finds the committed attempt and skips the table, and an interrupted
attempt is simply ignored, so a restart never duplicates rows and never has to
delete anything.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trilha.operators.rules import with_defaults
from trilha.session import create_file, list_dirs, path_exists

# Every stored row records when it was loaded.
CREATED_COLUMN = "data_hora_criacao"
_BATCH = "batch-"


def committed_attempt(spark: SparkSession, root: str, table: str, load_id: str) -> str | None:
    base = f"{root.rstrip('/')}/{table}/load={load_id}"
    for attempt in list_dirs(spark, base):
        if path_exists(spark, f"{attempt}/_SUCCESS"):
            return attempt
    return None


def write_table_once(df: DataFrame, root: str, table: str, load_id: str) -> str:
    """Write ``df`` as this load's version of ``table`` unless it is already committed."""
    spark = df.sparkSession
    done = committed_attempt(spark, root, table, load_id)
    if done:
        return done
    path = f"{root.rstrip('/')}/{table}/load={load_id}/attempt={uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return path


def read_committed(spark: SparkSession, root: str, table: str, load_id: str) -> DataFrame:
    path = committed_attempt(spark, root, table, load_id)
    if path is None:
        raise FileNotFoundError(f"no committed {table} for load {load_id} under {root}")
    return spark.read.parquet(path)


@dataclass(frozen=True)
class TableStore:
    """The committed tables of one load under ``root``."""

    spark: SparkSession
    root: str
    load_id: str

    def table(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The stored table without its load time; built and written first if it is not there yet."""
        if committed_attempt(self.spark, self.root, name, self.load_id) is None:
            loaded_at = F.lit(datetime.now(timezone.utc).replace(tzinfo=None)).cast("timestamp_ntz")
            write_table_once(with_defaults(build(), {CREATED_COLUMN: loaded_at}), self.root, name, self.load_id)
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        """A table that was stored before, without its load time."""
        return read_committed(self.spark, self.root, name, self.load_id).drop(CREATED_COLUMN)


    def append(self, batch: str, new_rows: Callable[[], dict[str, DataFrame]]) -> None:
        """Add a batch of rows to several tables; readers see all of them or none.  A batch that is there already stays as it is."""
        if self._batch(batch):
            return
        path = f"{self.root.rstrip('/')}/{_BATCH}{batch}/load={self.load_id}/attempt={uuid.uuid4().hex}"
        loaded_at = F.lit(datetime.now(timezone.utc).replace(tzinfo=None)).cast("timestamp_ntz")
        for name, rows in new_rows().items():
            with_defaults(rows, {CREATED_COLUMN: loaded_at}).write.parquet(f"{path}/{name}")
        create_file(self.spark, f"{path}/_SUCCESS")

    def _batch(self, batch: str) -> str | None:
        return committed_attempt(self.spark, self.root, f"{_BATCH}{batch}", self.load_id)

    def appended(self, batch: str, name: str) -> DataFrame:
        """The rows that a batch added to a table."""
        return self.spark.read.parquet(f"{self._batch(batch)}/{name}").drop(CREATED_COLUMN)

    def grown(self, name: str) -> DataFrame:
        """A stored table with the rows of all batches."""
        names = [path.rsplit("/", 1)[-1] for path in list_dirs(self.spark, self.root)]
        batches = [self._batch(n.removeprefix(_BATCH)) for n in names if n.startswith(_BATCH)]
        paths = [f"{path}/{name}" for path in batches if path and path_exists(self.spark, f"{path}/{name}")]
        return self.spark.read.parquet(committed_attempt(self.spark, self.root, name, self.load_id), *paths).drop(CREATED_COLUMN)


def write_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Write a new snapshot (a fresh path) and return it read back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
