"""CSV snapshots in and CSV outputs out.

A listings extract is gzip CSV with a header, quoted fields, doubled quotes and
embedded newlines. It is read per file, with its own header, all columns as text,
and rejected outright when a row is ragged; outputs are written UTF-8 with a header
so that awkward text survives a round trip unchanged.
"""

from __future__ import annotations

import csv
import gzip
import io
import zlib
from collections.abc import Iterator
from itertools import islice
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.schemas import LISTING_COLUMNS
from staylens.sources.storage import open_file

CSV_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "mode": "FAILFAST",
    "inferSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": None,
    "emptyValue": "",
    "encoding": "UTF-8",
}

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "escapeQuotes": "true",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read one CSV snapshot (plain or gzip) as all-text columns named by its own header.

    Ragged rows fail the read (FAILFAST) instead of being padded or cut. Each file is
    read alone so that files with different headers never bind columns by position.
    """
    reader = spark.read.format("csv")
    for key, value in CSV_READ_OPTIONS.items():
        if value is not None:
            reader = reader.option(key, value)
    return reader.load(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``df`` as UTF-8 CSV with a header, even when ``df`` is empty."""
    writer = df.write.mode("overwrite").format("csv")
    for key, value in CSV_WRITE_OPTIONS.items():
        writer = writer.option(key, value)
    writer.save(path)


def write_if_nonempty(df: DataFrame, path: str) -> bool:
    """Write ``df`` as CSV only when it has rows; otherwise leave the previous output in place."""
    if df.isEmpty():
        return False
    write_csv(df, path)
    return True


#: What a damaged file raises while it is read. Failures of the storage are none of these and are raised.
DAMAGE = (EOFError, gzip.BadGzipFile, zlib.error, UnicodeDecodeError, csv.Error)

ROWS_AT_ONCE = 4096

LOADED = pa.schema([*((c, pa.string()) for c in LISTING_COLUMNS), ("source_id", pa.string()), ("cause", pa.string()), ("row_count", pa.int64())])
LOADED_SCHEMA = ", ".join([*(f"`{c}` string" for c in LISTING_COLUMNS), "source_id string", "cause string", "row_count bigint"])


class FileRejected(Exception):
    """A file can't be loaded; the message is the cause."""


def csv_rows(path: str) -> Iterator[list[str]]:
    """Records of a CSV file, plain or gzip, whose body is read as it streams in."""
    csv.field_size_limit(2**31 - 1)
    with open_file(path) as raw:
        zipped = raw.read(2) == b"\x1f\x8b"
        raw.seek(0)
        with io.TextIOWrapper(gzip.GzipFile(fileobj=raw) if zipped else raw, "utf-8-sig", newline="") as text:
            yield from (row for row in csv.reader(text) if row)


def listing_columns(path: str) -> Iterator[list[list[str]]]:
    """The required columns of a listings file, a few thousand rows at a time, bound by its own header."""
    rows = csv_rows(path)
    header = next(rows, [])
    if any(c not in header for c in LISTING_COLUMNS):
        raise FileRejected("missing_columns")
    at = [header.index(c) for c in LISTING_COLUMNS]
    while part := list(islice(rows, ROWS_AT_ONCE)):
        if any(len(row) != len(header) for row in part):
            raise FileRejected("ragged")
        yield [[row[i] for row in part] for i in at]


def load_file(source_id: str, path: str) -> Iterator[pa.RecordBatch]:
    """A file's rows, then one row with only its row count, or the cause for which all its rows are void."""
    count, cause = 0, None
    try:
        for columns in listing_columns(path):
            size = len(columns[0])
            count += size
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array([source_id] * size), pa.nulls(size, pa.string()), pa.nulls(size, pa.int64())], schema=LOADED)
    except FileRejected as exc:
        cause = str(exc)
    except DAMAGE:
        cause = "unreadable"
    yield pa.RecordBatch.from_pylist([{"source_id": source_id, "cause": cause, "row_count": 0 if cause else count}], LOADED)


def load_listing_files(spark: SparkSession, landed: DataFrame, staging_dir: str, max_parallel: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Load fetched listings CSV files (plain or gzip) into rows of the 40 required columns.

    ``landed`` holds source_id and path of files whose fetch succeeded. Each file is read once, from
    its start to its end, by one task (a gzip stream can't be divided), and never held whole; columns
    bind by its own header. A file is rejected as a whole when its header lacks a required column
    ('missing_columns'), when a row is ragged ('ragged') or when it is cut off or damaged
    ('unreadable'). Rows are stored under ``staging_dir`` as Parquet. Missing values are empty text.
    Returns (rows with source_id, one status row per file).
    """

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield from load_file(row["source_id"], row["path"])

    files = landed.select("source_id", "path").repartition(max_parallel or spark.sparkContext.defaultParallelism, "source_id")
    at = f"{staging_dir.rstrip('/')}/{uuid4().hex}"
    files.mapInArrow(load, LOADED_SCHEMA).write.parquet(at)
    staged = spark.read.schema(LOADED_SCHEMA).parquet(at)
    status = staged.where("row_count is not null").select(
        "source_id", F.when(F.col("cause").isNull(), F.lit("loaded")).otherwise(F.lit("failed")).alias("status"), "cause", "row_count")
    good = status.where("status = 'loaded'").select("source_id")
    return staged.where("row_count is null").join(good, "source_id", "left_semi").select(*LISTING_COLUMNS, "source_id"), status
