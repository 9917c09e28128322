"""Every exactly specified job equals its DuckDB reference query over the same tables."""

from __future__ import annotations

import os
import re
import tempfile

import duckdb
import pytest
from compare import RAW_TABLES

from staylens.operators import  fact
from staylens.plans import jobs, merge
from staylens.schemas import LISTING_COLUMNS

# Jobs over all rows; the others pick one row of several, and may pick any of those that tie.
ALL_ROWS = {"listings_ingest", "stage_listings", "parse_error_report", "column_null_profile", "quarantine_listing_rows",
            "duplicate_listing_keys", "snapshot_counts", "snapshot_drift", "check_keys", "listing_row_reconciliation", "ingest_run",
            "dim_property", "dim_location", "dim_date"}


@pytest.fixture(scope="session")
def untied(data_root):
    """The odd tables without listing rows that tie with a different row of their listing and scrape date."""
    odd, folder = os.path.join(data_root, "odd"), tempfile.mkdtemp(prefix="staylens-untied-")
    for name in RAW_TABLES:
        rows = f"read_parquet('{odd}/{name}.parquet')"
        if name == "listing_snapshots":
            rows = f"""(SELECT * EXCLUDE (versions) FROM (
                SELECT *, count(DISTINCT ({", ".join(LISTING_COLUMNS)})) OVER (PARTITION BY id, last_scraped) AS versions
                FROM {rows}) WHERE versions = 1)"""
        duckdb.execute(f"COPY (SELECT * FROM {rows}) TO '{folder}/{name}.parquet' (FORMAT parquet)")
    return folder


def test_any_of_tied_rows_may_be_the_latest(spark, data_root):
    odd = os.path.join(data_root, "odd")
    latest = jobs.latest_listing_per_id(spark, odd)
    staged = jobs.stage_listings(spark, odd).drop("parse_errors")
    assert latest.exceptAll(latest.dropDuplicates(["id"])).isEmpty()
    assert latest.exceptAll(staged).isEmpty()


def test_report_reads_only_the_columns_it_uses(spark, sf0001):
    plan = jobs.neighbourhood_distribution(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    schemas = re.findall(r"ReadSchema: struct<([^>]*)", plan)
    assert max(s.count(":") for s in schemas) <= 6
