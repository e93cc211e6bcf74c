"""Raw ';'-separated Latin-1 exports, read in parallel however large one file is.

An export arrives as files or as a table of byte chunks; chunks cut through records and
characters at any byte.  The reader never gathers a whole file in one place:

1. files are read by byte ranges and packed into chunks of whole lines, numbered by their place in the file;
2. per chunk, count the quote bytes; a running count over the chunk numbers of a
   file (a window over chunk metadata only, not content) tells whether each chunk
   starts inside a quoted value;
3. per chunk, find the line feeds outside quotes (vectorised over the bytes) and
   cut the chunk into a head, complete records and a tail;
4. stitch the pieces of records that cross chunk boundaries by grouping on the
   chunk where each record starts (a group holds one record);
5. split each record into fields (quoted ';', doubled quotes and line breaks
   belong to the value; an empty field is null).

Latin-1 maps every byte to one character, so cutting at any byte is safe.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trilha.session import ship_package

QUOTE = 0x22
LINE_FEED = 0x0A
CHUNK_BYTES = 1 << 20

_PIECE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("chunk_no", T.LongType()),
    T.StructField("piece", T.StringType()),    # head, record, tail or middle
    T.StructField("seq", T.IntegerType()),
    T.StructField("text", T.StringType()),
])


def _pack_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks of whole lines; a chunk's number is its place in the file, or a little less, in the order of the file."""
    file, block, place, lines, size = None, None, 0, [], 0

    def chunk() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([file]), pa.array([place], pa.int64()), pa.array([b"\n".join(lines) + b"\n"], pa.binary())],
            ["file_name", "chunk_no", "content"])

    for batch in batches:
        for own_file, own_block, line in zip(*(batch[c].to_pylist() for c in ("file", "block", "line")), strict=True):
            moved = (own_file, own_block) != (file, block)
            if lines and (moved or size >= CHUNK_BYTES):
                yield chunk()
                lines, place, size = [], place + size, 0
            if moved:
                file, block, place = own_file, own_block, own_block
            lines.append(line)
            size += len(line) + 1
    if lines:
        yield chunk()


def file_chunks(spark: SparkSession, path: str) -> DataFrame:
    """(file_name, chunk_no, content) of one file or a folder of files; a file is read by as many tasks as it has splits."""
    ship_package(spark)
    lines = (spark.read.option("lineSep", "\n").text(path)
             .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                     F.col("value").cast("binary").alias("line")))
    return lines.mapInArrow(_pack_lines, "file_name string, chunk_no long, content binary")


def _cut_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for name, no, content, in_quote in zip(pdf["file_name"], pdf["chunk_no"], pdf["content"],
                                               pdf["starts_in_quote"]):
            data = np.frombuffer(bytes(content), dtype=np.uint8)
            parity = (np.cumsum(data == QUOTE) + (1 if in_quote else 0)) % 2
            ends = np.flatnonzero((data == LINE_FEED) & (parity == 0))
            text = bytes(content).decode("latin-1")
            if len(ends) == 0:
                out.append((name, no, "middle", 0, text))
                continue
            out.append((name, no, "head", 0, text[: ends[0]]))
            for i in range(len(ends) - 1):
                out.append((name, no, "record", i, text[ends[i] + 1: ends[i + 1]]))
            out.append((name, no, "tail", 0, text[ends[-1] + 1:]))
        yield pd.DataFrame(out, columns=[f.name for f in _PIECE_SCHEMA.fields])


def split_record(record: str) -> list[str | None]:
    """Fields of one ';'-separated, '"'-quoted record of any length; an empty field is null."""
    csv.field_size_limit(max(csv.field_size_limit(), len(record) + 1))
    fields = next(csv.reader(io.StringIO(record, newline=""), delimiter=";", quotechar='"', doublequote=True,
                             strict=False), [])
    return [f if f != "" else None for f in fields]


@F.pandas_udf(T.ArrayType(T.StringType()))
def _split_records(records: pd.Series) -> pd.Series:
    return records.map(split_record)


_split_records = _split_records.asNondeterministic()  # else a filter on the fields splits every record again


def export_records(chunks: DataFrame) -> DataFrame:
    """(file_name, pos, text) for every record after the header of every file."""
    ship_package(chunks.sparkSession)
    text = F.decode("content", "ISO-8859-1")
    meta = chunks.select("file_name", "chunk_no",
                         (F.length(text) - F.length(F.replace(text, F.lit('"'), F.lit("")))).alias("quotes"))
    before = Window.partitionBy("file_name").orderBy("chunk_no").rowsBetween(Window.unboundedPreceding, -1)
    meta = meta.select("file_name", "chunk_no",
                       ((F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2) == 1).alias("starts_in_quote"))
    pieces = (chunks.join(meta, ["file_name", "chunk_no"])
              .select("file_name", "chunk_no", "content", "starts_in_quote")
              .mapInPandas(_cut_chunks, _PIECE_SCHEMA))
    return _stitch(pieces)


_LAST_SEQ = (1 << 30)


def _stitch(pieces: DataFrame) -> DataFrame:
    """Whole records: complete ones as they are, crossing ones rebuilt from their pieces.

    A crossing record starts in the tail of the last chunk before it that holds a
    record end, runs through chunks without one ("middle") and ends in the head of
    the next chunk with one.  The first record of a file (the header) starts at the
    file start, numbered chunk -1.
    """
    complete = pieces.filter(F.col("piece") == "record").select(
        "file_name", F.struct("chunk_no", "seq").alias("pos"), "text", F.lit(False).alias("is_header"))
    crossing = (pieces.filter(F.col("piece") != "record")
                .withColumn("order", F.when(F.col("piece") == "tail", 1).otherwise(0)))
    # the record start of each piece, computed on metadata only (no text in the window)
    earlier = Window.partitionBy("file_name").orderBy("chunk_no", "order").rowsBetween(
        Window.unboundedPreceding, -1)
    own = F.when(F.col("piece") == "tail", F.col("chunk_no"))
    starts = (crossing.select("file_name", "chunk_no", "order", own.alias("own_start"))
              .select("file_name", "chunk_no", "order",
                      F.coalesce(F.col("own_start"), F.max("own_start").over(earlier), F.lit(-1)).alias("start")))
    rebuilt = (crossing.join(starts, ["file_name", "chunk_no", "order"])
               .groupBy("file_name", "start")
               .agg(F.array_sort(F.collect_list(F.struct("chunk_no", "order", "text"))).alias("parts"))
               .select("file_name",
                       F.struct(F.col("start").alias("chunk_no"), F.lit(_LAST_SEQ).alias("seq")).alias("pos"),
                       F.array_join(F.transform("parts", lambda p: p["text"]), "").alias("text"),
                       (F.col("start") == -1).alias("is_header")))
    records = complete.unionByName(rebuilt).withColumn("text", F.regexp_replace("text", "\r$", ""))
    return records.filter(~F.col("is_header") & (F.col("text") != "")).select("file_name", "pos", "text")


def read_export(chunks: DataFrame, columns: list[str],
                keep: Callable[[DataFrame], DataFrame] = lambda records: records) -> tuple[DataFrame, DataFrame]:
    """The records of an export with its columns bound by position, and malformed records.

    Returns (records, rejects): records with exactly as many fields as ``columns``, all strings
as (file_name, text, fields) for any other count.
    ``keep`` may store the split records (file_name, text, fields), from which both are taken.
, rejects as (file_name, text, fields) for any other count.
    """
    records = keep(export_records(chunks).select("file_name", "text", _split_records("text").alias("fields")))
    good = records.filter(F.size("fields") == len(columns)).select(
        "file_name", *[F.col("fields")[i].alias(c) for i, c in enumerate(columns)])
    bad = records.filter(F.size("fields") != len(columns)).select(
        "file_name", "text", F.size("fields").alias("fields"))
    return good, bad
