"""Listing snapshot files: which ones load, and their rows bound by column name.

A landed file is loaded only when its fetch succeeded, its stream was complete and
its header names all 40 required columns. Rows of any other file never enter the
appended listings table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.parsing import null_tokens_sql
from staylens.schemas import LISTING_COLUMNS


def _required() -> Column:
    return F.array(*[F.lit(c) for c in LISTING_COLUMNS])


def missing_columns(header: Column) -> Column:
    """Required column names absent from a header (all of them when there is no header)."""
    return F.array_except(_required(), F.coalesce(header, F.array().cast("array<string>")))


def file_cause(listing_files: DataFrame) -> Column:
    """Why a listings file is not loaded, the first that holds; null when it loads."""
    return (
        F.when(F.col("http_status").isNull(), F.lit("timeout"))
        .when(F.col("http_status") != 200, F.lit("http_error"))
        .when(F.col("error").isNotNull(), F.lit("truncated"))
        .when(F.size(missing_columns(F.col("header"))) > 0, F.lit("missing_columns"))
    )


def file_outcomes(listing_files: DataFrame) -> DataFrame:
    """One row per listings file: source_id, snapshot_date, cause (null when loaded), loaded."""
    cause = file_cause(listing_files)
    return listing_files.select(
        "source_id", "snapshot_date", cause.alias("cause"), cause.isNull().alias("loaded")
    )


def loaded_files(listing_files: DataFrame) -> DataFrame:
    """source_id and snapshot_date of the files whose rows may be loaded."""
    return file_outcomes(listing_files).filter("loaded").select("source_id", "snapshot_date")


def landed_rows(listing_snapshots: DataFrame, listing_files: DataFrame) -> DataFrame:
    """Rows of loaded files, raw text untouched, with source_id and snapshot_date.

    The file table is tiny next to the rows (a file holds thousands of rows). Spark
    broadcasts it when its measured size is under the broadcast threshold, so the rows
    never shuffle; beyond it the join falls back to a shuffle join.
    """
    files = loaded_files(listing_files)
    rows = listing_snapshots.select(*LISTING_COLUMNS, "source_id")
    return rows.join(files, "source_id", "inner")


def listings_ingest(listing_snapshots: DataFrame, listing_files: DataFrame,
                    keep_source: bool = False) -> DataFrame:
    """Appended listings: the 40 required columns as text, null tokens made null.

    Repeated rows are all kept. With ``keep_source`` the source_id and snapshot_date
    of each row's file are kept too, for lineage and tie-breaking downstream.
    """
    rows = landed_rows(listing_snapshots, listing_files)
    cols = [f"{null_tokens_sql(c)} AS `{c}`" for c in LISTING_COLUMNS]
    if keep_source:
        cols += ["source_id", "snapshot_date"]
    return rows.selectExpr(*cols)


class MissingColumnsError(ValueError):
    """A snapshot lacks required columns; the snapshot is rejected as a whole."""

    def __init__(self, missing: list[str]):
        super().__init__(f"snapshot lacks required columns: {', '.join(missing)}")
        self.missing = missing


def require_columns(snapshot: DataFrame) -> DataFrame:
    """The 40 required columns of one read snapshot, by name and in order, as text.

    Extra columns are dropped; a missing one rejects the snapshot (MissingColumnsError).
    """
    missing = [c for c in LISTING_COLUMNS if c not in snapshot.columns]
    if missing:
        raise MissingColumnsError(missing)
    return snapshot.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in LISTING_COLUMNS])


def normalize_nulls(df: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Null every value equal, as the whole field, to a missing-value token; other text is kept."""
    cols = set(columns or df.columns)
    return df.selectExpr(*[f"{null_tokens_sql(c)} AS `{c}`" if c in cols else f"`{c}`" for c in df.columns])


def append_snapshots(frames: list[DataFrame], spark=None) -> DataFrame:
    """UNION ALL of snapshots by column name; repeats are kept and no snapshot tag is added.

    With no frames at all (every source failed) the result is an empty table with the
    40 text columns, so a run still writes its output with a header.
    """
    if not frames:
        if spark is None:
            raise ValueError("a session is needed to build an empty snapshot table")
        schema = ", ".join(f"`{c}` string" for c in LISTING_COLUMNS)
        return spark.createDataFrame([], schema)
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out
