"""Merging a newly landed snapshot into a stored warehouse without rebuilding it.

The fact is partitioned by last_scraped, so a snapshot touches only the partitions
of its scrape dates: those are rewritten (dynamic partition overwrite), every other
partition stays as it is. Merged data is checkpointed before it overwrites the
table it was read from. Both merges are idempotent: merging the same snapshot
again rewrites identical rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.keys import keep_first
from staylens.plans.warehouse import Warehouse, write_table
from staylens.schemas import FACT_COLUMNS, HOST_COLUMNS, JUNE_SNAPSHOT, SEPTEMBER_SNAPSHOT
from staylens.session import apply_job_conf, new_run_dir, shared_dir, stored
from staylens.sources.tables import RawTables

#: The dimensions that grow with the fact, and the key that tells their members apart.
DIMENSION_IDS = {"dim_property": "property_id", "dim_location": "location_id", "dim_host": "host_id", "dim_date": "full_date"}
HOST_ORDER_COLUMNS = ("last_scraped", "id")


def _snapshot_warehouse(raw: RawTables, snapshot_date: str) -> Warehouse:
    files = raw.listing_files.filter(F.col("snapshot_date") == F.lit(snapshot_date).cast("date"))
    typed = Warehouse(raw, listing_files=files)
    return Warehouse(raw, listing_files=files, staged=stored(typed.staged, "staged-snapshot"))


def merge_fact(spark: SparkSession, fact_path: str, incoming: DataFrame) -> None:
    """Upsert ``incoming`` fact rows into the stored fact: same (listing_id, last_scraped) is replaced.

    Only partitions (scrape dates) present in ``incoming`` are rewritten.
    """
    shared_dir(spark)
    stored = spark.read.parquet(fact_path)
    dates = incoming.select("last_scraped").distinct()
    touched = stored.join(F.broadcast(dates), "last_scraped", "left_semi")
    kept = touched.join(incoming.select("listing_id", "last_scraped"), ["listing_id", "last_scraped"], "left_anti")
    merged = kept.unionByName(incoming.select(*stored.columns)).checkpoint(eager=True)
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        merged.write.mode("overwrite").partitionBy("last_scraped").parquet(fact_path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def append_new_members(table_path: str, incoming: DataFrame, key: str) -> None:
    """Append dimension rows whose key the stored dimension lacks."""
    spark = incoming.sparkSession
    stored = spark.read.parquet(table_path)
    new = incoming.join(stored.select(key), key, "left_anti").select(*stored.columns).checkpoint(eager=True)
    new.write.mode("append").parquet(table_path)


def merge_snapshot_into_fact(spark: SparkSession, raw_dir: str, out_dir: str | None = None,
                             existing: str = JUNE_SNAPSHOT, incoming: str = SEPTEMBER_SNAPSHOT) -> DataFrame:
    """Build the fact from the ``existing`` snapshot, then merge the ``incoming`` one into it.

    Each snapshot is staged once. Hosts, dates, properties and locations that only the
    incoming rows need are appended to their dimensions. Returns the stored fact after the merge.
    """
    apply_job_conf(spark)
    out = (out_dir or new_run_dir(spark, "merge-fact")).rstrip("/")
    raw = RawTables(spark, raw_dir)
    base = _snapshot_warehouse(raw, existing)
    write_table(base.fact, f"{out}/fact_listings", partition_by=["last_scraped"])
    for name in DIMENSION_IDS:
        write_table(getattr(base, name), f"{out}/{name}")

    new = _snapshot_warehouse(raw, incoming)
    merge_fact(spark, f"{out}/fact_listings", stored(new.fact, "incoming-fact"))
    for name, key in DIMENSION_IDS.items():
        append_new_members(f"{out}/{name}", getattr(new, name), key)
    return spark.read.parquet(f"{out}/fact_listings").select(*FACT_COLUMNS)


def host_candidates(eligible: DataFrame) -> DataFrame:
    """Latest row per host (last_scraped, then id) with the ordering columns kept."""
    hosts = eligible.filter(F.col("host_id").isNotNull()).select(*HOST_COLUMNS, *HOST_ORDER_COLUMNS)
    return keep_first(hosts, ["host_id"], [F.col("last_scraped").desc(), F.col("id").desc()])


def merge_hosts(spark: SparkSession, host_path: str, incoming: DataFrame) -> None:
    """Replace a stored host record when an incoming one is later by (last_scraped, id); add new hosts."""
    shared_dir(spark)
    stored = spark.read.parquet(host_path)
    both = stored.unionByName(incoming.select(*stored.columns))
    merged = keep_first(both, ["host_id"], [F.col("last_scraped").desc(), F.col("id").desc()]).checkpoint(eager=True)
    merged.write.mode("overwrite").parquet(host_path)


def upsert_dim_host(spark: SparkSession, raw_dir: str, out_dir: str | None = None,
                    existing: str = JUNE_SNAPSHOT, incoming: str = SEPTEMBER_SNAPSHOT) -> DataFrame:
    """Build the host dimension from ``existing`` files, then merge the ``incoming`` snapshot's hosts.

    The stored table keeps, beside the host columns, the last_scraped and id of the
    row each record came from, so a later merge can tell which record is newer.
    """
    apply_job_conf(spark)
    out = (out_dir or new_run_dir(spark, "merge-host")).rstrip("/")
    raw = RawTables(spark, raw_dir)
    path = f"{out}/dim_host"
    write_table(host_candidates(_snapshot_warehouse(raw, existing).eligible), path)
    merge_hosts(spark, path, host_candidates(_snapshot_warehouse(raw, incoming).eligible))
    return spark.read.parquet(path).select(*HOST_COLUMNS)
