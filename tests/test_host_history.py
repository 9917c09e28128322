"""Host versions on small made-up histories, and the laws that tie them to the host dimension and the fact."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from staylens.operators.history import dim_host_history
from staylens.plans.warehouse import Warehouse
from staylens.schemas import HOST_COLUMNS


def day(n: int) -> dt.date:
    return dt.date(2025, 6, n)


def test_versions_follow_the_changes_of_a_record(spark):
    schema = "host_id bigint, last_scraped date, id bigint, host_name string, host_is_superhost boolean"
    rows = [
        (1, day(1), 5, "Ann", True), (1, day(1), 9, "Ann", False), (1, day(4), 5, "Ann", False), (1, day(4), 5, "Ann", False),
        (1, day(8), 5, None, None), (1, day(9), 5, None, None), (1, day(12), 5, "Ann", False),
        (2, day(3), 1, None, None), (None, day(3), 2, "No host", True),
    ]
    missing = [F.lit(None).cast("string").alias(c) for c in HOST_COLUMNS if c not in schema]
    found = dim_host_history(spark.createDataFrame(rows, schema).select("*", *missing))
    versions = sorted((r["host_id"], r["valid_from"], r["valid_to"], r["host_name"], r["host_is_superhost"]) for r in found.collect())
    assert versions == [
        (1, day(1), day(7), "Ann", False), (1, day(8), day(11), None, None), (1, day(12), None, "Ann", False), (2, day(3), None, None, None)]


def test_periods_cover_every_fact_row_once_and_end_in_the_host_dimension(spark, sf001):
    wh = Warehouse.from_dir(spark, sf001)
    history = wh.dim_host_history.cache()
    assert history.groupBy("host_id").agg(F.count_if(F.col("valid_to").isNull()).alias("open")).where("open <> 1").isEmpty()
    last = history.where("valid_to is null").select(*HOST_COLUMNS)
    assert last.exceptAll(wh.dim_host).isEmpty() and wh.dim_host.exceptAll(last).isEmpty()
    facts = wh.fact.where("host_id is not null").select("listing_id", "host_id", "last_scraped")
    within = (F.col("last_scraped") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("last_scraped") <= F.col("valid_to")))
    matched = facts.join(history, "host_id").where(within)
    assert matched.count() == facts.count() == matched.select("listing_id", "last_scraped").distinct().count() > 0
    history.unpersist()
