"""Dimension, fact and star rules on hand-built staged rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from staylens.operators.dimensions import dim_date, dim_host, dim_location, dim_property, dim_weather
from staylens.operators.fact import check_keys, fact_listings, listing_star
from staylens.operators.staging import stage_listings
from staylens.schemas import LISTING_COLUMNS, WEATHER_MEASURES


def staged(spark, rows: list[dict]):
    """Made-up raw listings with lineage columns, typed by the staging job."""
    cols = [*LISTING_COLUMNS, "source_id", "snapshot_date"]
    data = [tuple(({c: None for c in cols} | r)[c] for c in cols) for r in rows]
    schema = ", ".join([*(f"`{c}` string" for c in LISTING_COLUMNS), "source_id string", "snapshot_date date"])
    return stage_listings(spark.createDataFrame(data, schema))


def weather(spark, days):
    rows = [(-33.9388, 18.6462, d, *([1.0] * len(WEATHER_MEASURES))) for d in days]
    schema = "latitude double, longitude double, date date, " + ", ".join(f"{m} double" for m in WEATHER_MEASURES)
    return dim_weather(spark.createDataFrame(rows, schema))


JUNE, SEPT = dt.date(2025, 6, 25), dt.date(2025, 9, 28)


def test_season_edges_both_hemispheres(spark):
    rows = staged(spark, [{"id": "1", "last_scraped": "2024-02-28"}, {"id": "2", "last_scraped": "2024-09-01"}])
    wx = weather(spark, [])
    south = {r["full_date"]: r["season"] for r in dim_date(rows, wx).collect()}
    assert south[dt.date(2024, 2, 29)] == "Summer" and south[dt.date(2024, 5, 31)] == "Autumn"
    assert south[dt.date(2024, 6, 1)] == "Winter" and south[dt.date(2024, 8, 31)] == "Winter"
    assert south[dt.date(2024, 9, 1)] == "Spring" and len(south) == 187
    north = {r["full_date"]: r for r in dim_date(rows, wx, "north").collect()}
    assert north[dt.date(2024, 6, 1)]["season"] == "Summer" and north[dt.date(2024, 6, 1)]["month_name"] == "June"


def test_null_key_parts_give_distinct_property_keys(spark):
    rows = staged(spark, [
        {"id": "1", "last_scraped": "2025-06-25", "bedrooms": None, "beds": "2"},
        {"id": "2", "last_scraped": "2025-06-25", "bedrooms": "2", "beds": None},
        {"id": "3", "last_scraped": "2025-06-25", "bedrooms": "2", "beds": None},
    ])
    props = dim_property(rows).collect()
    assert len(props) == 2 and len({p["property_id"] for p in props}) == 2
    fact = fact_listings(rows, weather(spark, []))
    joined = fact.join(dim_property(rows), "property_id", "left_anti")
    assert joined.count() == 0


def test_host_latest_whole_record_and_repeated_rows(spark):
    rows = staged(spark, [
        {"id": "1", "last_scraped": "2025-06-25", "host_id": "7", "host_is_superhost": "t", "host_name": "A",
         "source_id": "a", "snapshot_date": JUNE},
        {"id": "1", "last_scraped": "2025-06-25", "host_id": "7", "host_is_superhost": "t", "host_name": "A",
         "source_id": "a", "snapshot_date": JUNE},
        {"id": "1", "last_scraped": "2025-09-29", "host_id": "7", "host_is_superhost": None, "host_name": "A",
         "source_id": "b", "snapshot_date": SEPT},
    ])
    host = dim_host(rows).collect()
    assert len(host) == 1 and host[0]["host_is_superhost"] is None
    fact = fact_listings(rows, weather(spark, [dt.date(2025, 6, 25)]))
    assert fact.count() == 2


def test_late_scrape_keeps_fact_row_without_weather(spark):
    rows = staged(spark, [{"id": "1", "last_scraped": "2025-10-01", "source_id": "b", "snapshot_date": SEPT},
                          {"id": "2", "last_scraped": "2025-09-30", "source_id": "b", "snapshot_date": SEPT}])
    wx = weather(spark, [dt.date(2025, 9, 30)])
    fact = {r["listing_id"]: r["weather_id"] for r in fact_listings(rows, wx).collect()}
    assert fact == {1: None, 2: 20250930}


def test_star_never_drops_or_multiplies_rows_and_keys_are_clean(spark):
    rows = staged(spark, [
        {"id": str(i), "last_scraped": f"2025-06-2{i % 5}", "host_id": str(i % 3), "source_id": "a",
         "snapshot_date": JUNE, "neighbourhood_cleansed": None if i % 4 == 0 else f"N{i % 2}"}
        for i in range(1, 40)
    ] + [{"id": "99", "last_scraped": "2025-06-21", "host_id": None, "source_id": "a", "snapshot_date": JUNE},
         {"id": None, "last_scraped": "2025-06-21", "source_id": "a", "snapshot_date": JUNE}])
    eligible = rows.filter(F.col("id").isNotNull() & F.col("last_scraped").isNotNull())
    wx = weather(spark, [dt.date(2025, 6, 21)])
    fact = fact_listings(eligible, wx)
    host, prop, loc, cal = dim_host(eligible), dim_property(eligible), dim_location(eligible), dim_date(eligible, wx)
    star = listing_star(fact, host, prop, loc, cal, wx)
    assert star.count() == fact.count() == 40
    latest = listing_star(fact, host, prop, loc, cal, wx, latest=True)
    assert latest.count() == latest.select("listing_id").distinct().count() == 40
    checks = {(r["table_name"], r["check_name"]): r["violations"] for r in check_keys(
        rows, fact, {"dim_host": (host, ["host_id"]), "dim_date": (cal, ["full_date"])}, host).collect()}
    assert checks[("stage_listings", "null_id")] == 1
    assert checks[("fact_listings", "null_host")] == 1
    assert checks[("fact_listings", "orphan_host")] == 0
    assert checks[("dim_host", "duplicate_key")] == 0
