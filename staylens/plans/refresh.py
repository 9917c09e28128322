"""Whole-warehouse runs: build, refresh after new sources land, and publish dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators import analytics, correlation
from staylens.operators import weather_analytics as wxa
from staylens.plans.ingest import RunLog, run_ingest
from staylens.plans.warehouse import StoredWarehouse, build_warehouse, write_table
from staylens.session import apply_job_conf, new_run_dir


def warehouse_build(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write staged tables, the five dimensions and the fact in one run; one row per table."""
    apply_job_conf(spark)
    return build_warehouse(spark, raw_dir, out_dir or new_run_dir(spark, "warehouse"))


def dashboard_tables(wh) -> dict[str, DataFrame]:
    """Every dashboard table, computed from a warehouse (built or stored)."""
    latest = wh.star(latest=True, host=False)
    return {
        "neighbourhood_distribution": analytics.neighbourhood_distribution(latest),
        "neighbourhood_quality": analytics.neighbourhood_quality(latest),
        "segment_profile": analytics.segment_profile(latest),
        "neighbourhood_group_rollup": analytics.neighbourhood_group_rollup(latest),
        "weather_summary": wxa.weather_summary(wh.dim_weather),
        "weather_rating_correlation": correlation.weather_rating_correlation(wh.star(host=False)),
    }


def publish_dashboards(spark: SparkSession, warehouse_dir: str, out_dir: str) -> DataFrame:
    """Recompute every dashboard table from a stored warehouse and write each; one row per table."""
    wh = StoredWarehouse(spark, warehouse_dir)
    summary = None
    for name, table in dashboard_tables(wh).items():
        path = f"{out_dir.rstrip('/')}/{name}"
        write_table(table.repartition(1), path)
        part = spark.read.parquet(path).agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(path).alias("path")
        )
        summary = part if summary is None else summary.unionByName(part)
    return summary


def dashboard_refresh(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the warehouse, then publish every dashboard table from it."""
    apply_job_conf(spark)
    out = (out_dir or new_run_dir(spark, "dashboard")).rstrip("/")
    build_warehouse(spark, raw_dir, f"{out}/warehouse")
    return publish_dashboards(spark, f"{out}/warehouse", f"{out}/tables")


def warehouse_refresh(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rerun ingest, warehouse and dashboards after new sources land, logging each step.

    A failed step is logged and ends the run, as each step works on the output of the one before. Returns this run's log rows.
    """
    apply_job_conf(spark)
    out = (out_dir or new_run_dir(spark, "refresh")).rstrip("/")
    log = RunLog(spark, f"{out}/run_log")

    def ingest_step() -> int:
        return run_ingest(spark, raw_dir, f"{out}/ingest", run_id=log.run_id).count()

    def build_step() -> int:
        return build_warehouse(spark, raw_dir, f"{out}/warehouse").agg(F.sum("row_count")).first()[0]

    def publish_step() -> int:
        return publish_dashboards(spark, f"{out}/warehouse", f"{out}/dashboard").agg(F.sum("row_count")).first()[0]

    for name, action in (("ingest", ingest_step), ("build_warehouse", build_step), ("write_outputs", publish_step)):
        log.step(name, action)
        if log.failures:
            break
    log.flush()
    return spark.read.parquet(f"{out}/run_log").filter(F.col("run_id") == log.run_id)
