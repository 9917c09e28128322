"""From listing file addresses to one listings table, in one run: fetch, unzip, check, append, write."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.plans.ingest import RunLog
from staylens.schemas import LISTING_COLUMNS
from staylens.session import apply_job_conf
from staylens.sources.csv_files import load_listing_files, read_snapshot, write_csv
from staylens.sources.fetch import Transport, fetch_sources
from staylens.sources.listings import normalize_nulls


def file_outcomes(fetched: DataFrame, loaded: DataFrame) -> DataFrame:
    """Whether each file was loaded, its rows, and otherwise why it could not be fetched or read."""
    read = loaded.select("source_id", F.col("status").alias("read_status"), "cause", "row_count")
    return fetched.join(read, "source_id", "left").select(
        "source_id", F.lit("listings").alias("kind"), F.coalesce("read_status", F.lit("failed")).alias("status"),
        F.coalesce("row_count", F.lit(0)).alias("row_count"), F.coalesce("cause", "error").alias("cause"))


def listings_from_files(spark: SparkSession, manifest: DataFrame, out_dir: str, transport: Transport | None = None,
                        run_id: str | None = None) -> DataFrame:
    """Fetch every listings file of a manifest once and append the usable ones; the rows as written.

    ``manifest`` holds source_id, url and timeout_s. Writes ``<out>/listings`` (CSV with a header, even when
    empty) and appends each file's outcome, with the cause of a failure, to ``<out>/run_log``. A failed file
    never stops the run; an output that can't be written does, after it was logged.
    """
    apply_job_conf(spark)
    out = out_dir.rstrip("/")
    log = RunLog(spark, f"{out}/run_log", run_id)
    fetched = fetch_sources(manifest, f"{out}/landing", transport)
    rows, loaded = load_listing_files(spark, fetched.where("status = 'landed'"), f"{out}/loaded")
    log.append_sources(file_outcomes(fetched, loaded))
    log.write_step("stage_listings", normalize_nulls(rows.select(*LISTING_COLUMNS)), lambda d: write_csv(d, f"{out}/listings"))
    log.flush()
    if log.failures:
        raise RuntimeError("the listings could not be written: " + "; ".join(log.failures))
    return read_snapshot(spark, f"{out}/listings")
