"""Typed listing rows stored apart from those that cannot enter the fact, and an account of every landed row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.operators.fact import dedupe_grain, reconcile_rows
from staylens.operators.staging import divided_rows
from staylens.plans.warehouse import Warehouse

QUARANTINE_COLUMNS = ["source_id", "raw_id", "raw_last_scraped", "reason"]


def write_listing_rows(landed: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Type the landed rows and write them in one pass: (staged rows, quarantined rows), as stored.

    They lie in folders of their own, ``part=staged`` and ``part=quarantined``, so reading one never opens the other.
    """
    rows = divided_rows(landed)
    rows.write.partitionBy("part").parquet(path)
    stored = landed.sparkSession.read.schema(rows.schema).parquet(path)
    staged = stored.where("part = 'staged'").drop("part", "raw_id", "raw_last_scraped", "reason")
    return staged, stored.where("part = 'quarantined'").select(*QUARANTINE_COLUMNS)


def written_counts(quarantined: DataFrame, facts: DataFrame) -> DataFrame:
    """Per file, its rows in the written quarantine and fact tables."""
    counts = [rows.groupBy("source_id").agg(F.count("*").alias(name)) for name, rows in (("written_quarantined", quarantined), ("written_fact", facts))]
    return counts[0].join(counts[1], "source_id", "full")


def differences(accounts: DataFrame, written: DataFrame) -> DataFrame:
    """Files whose account disagrees with what was written, with both counts."""
    both = accounts.select("source_id", "quarantined_rows", "fact_rows").join(written, "source_id", "full").fillna(0)
    return both.where("quarantined_rows <> written_quarantined OR fact_rows <> written_fact")


def reconciled_rows(wh: Warehouse, out_dir: str) -> DataFrame:
    """Write the divided rows and the keys of the fact, and account for every landed row per file.

    The account is drawn up from the landed tables. If it disagrees with the written ones, rows were lost or
    doubled on the way, and the run fails naming the files.
    """
    out = out_dir.rstrip("/")
    staged, quarantined = write_listing_rows(wh.landed, f"{out}/listing_rows")
    dedupe_grain(staged, ["id", "last_scraped"]).select("id", "last_scraped", "source_id").write.parquet(f"{out}/fact_keys")
    accounts = reconcile_rows(wh.listing_snapshots, wh.listing_files, wh.staged)
    wrong = differences(accounts, written_counts(quarantined, wh.spark.read.parquet(f"{out}/fact_keys"))).limit(20).collect()
    if wrong:
        raise RuntimeError("written rows differ from the account of " + "; ".join(map(str, wrong)))
    return accounts
