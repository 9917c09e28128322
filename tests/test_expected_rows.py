"""Weather staging, neighbourhood quality and the warehouse runs against rows written by hand."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from staylens.plans import jobs
from staylens.schemas import LISTING_COLUMNS, MAIN_POINT, WEATHER_VARIABLES

JUNE, SEPTEMBER = dt.date(2025, 6, 25), dt.date(2025, 9, 28)


def body(**days: float) -> str:
    """A made-up response: a temperature for each day, no other measure."""
    return json.dumps({"daily": {"time": [f"2025-06-{d[1:]}" for d in days]} | {k: [t if k == "temperature_2m_mean" else None for t in days.values()] for k, _ in WEATHER_VARIABLES}})


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory):
    """Made-up tables: one loaded file per snapshot, and one weather point asked for twice."""
    folder = tmp_path_factory.mktemp("written by hand")
    header = list(LISTING_COLUMNS)
    at = dt.datetime(2025, 10, 1)
    spark.createDataFrame(
        [("june", JUNE, "u", at, 200, None, 1, header), ("sept", SEPTEMBER, "u", at, 200, None, 1, header)],
        "source_id string, snapshot_date date, url string, fetched_at timestamp, http_status int, error string, content_bytes long, header array<string>",
    ).write.parquet(f"{folder}/listing_files.parquet")
    rows = [
        ("june", "1", "2025-06-26", "10", "Hill", "3.00", "t"), ("sept", "1", "2025-09-29", "10", "Hill", "4.00", "t"), ("june", "2", "2025-06-26", "10", "Hill", "5.00", "t"),
        ("june", "3", "2025-06-27", "11", "Shore", "4.80", "f"), ("june", "4", "2025-06-27", "12", "Shore", "N/A", "f"), ("june", "x", "2025-06-27", "12", "Shore", "1.00", "f"),
        ("sept", "5", "2025-09-30", None, "Dunes", "", "f"),
    ]
    known = ("source_id", "id", "last_scraped", "host_id", "neighbourhood_cleansed", "review_scores_rating", "host_is_superhost")
    spark.createDataFrame(
        [tuple(dict(zip(known, r, strict=True)).get(c) for c in [*header, "source_id"]) for r in rows], ", ".join(f"`{c}` string" for c in [*header, "source_id"]),
    ).write.parquet(f"{folder}/listing_snapshots.parquet")
    spark.createDataFrame(
        [(i, "p", *MAIN_POINT, dt.date(2025, 6, 25), dt.date(2025, 6, 28), "GMT+2", at) for i in (1, 2)],
        "request_id long, label string, latitude double, longitude double, start_date date, end_date date, timezone string, requested_at timestamp",
    ).write.parquet(f"{folder}/weather_requests.parquet")
    fetched = [(1, 1, 3, 200, body(d25=9.0, d26=10.0)), (2, 1, 1, 200, body(d25=1.0, d26=1.0)), (3, 2, 4, 200, body(d26=12.0, d27=13.0)), (4, 2, 5, 500, body(d27=0.0))]
    spark.createDataFrame(
        [(f, r, at + dt.timedelta(hours=h), s, b) for f, r, h, s, b in fetched], "fetch_id long, request_id long, fetched_at timestamp, http_status int, body string",
    ).write.parquet(f"{folder}/weather_payloads.parquet")
    return str(folder)


def test_the_newest_valid_fetch_of_a_point_and_day_is_staged(spark, raw):
    found = {r["date"].day: (r["latitude"], r["longitude"], r["temp_mean_c"], r["precipitation_sum_mm"]) for r in jobs.stage_weather(spark, raw).collect()}
    assert found == {25: (*MAIN_POINT, 9.0, None), 26: (*MAIN_POINT, 12.0, None), 27: (*MAIN_POINT, 13.0, None)}


def test_neighbourhoods_rank_by_the_ratings_of_their_current_listings(spark, raw):
    found = [r.asDict() for r in jobs.neighbourhood_quality(spark, raw).collect()]
    rated = {r["neighbourhood_cleansed"]: (r["rank"], float(next(v for k, v in r.items() if k.startswith("mean") and "rating" in k))) for r in found}
    assert rated == {"Shore": (1, 4.8), "Hill": (2, 4.5)}


def test_the_built_warehouse_holds_every_table(spark, raw, tmp_path):
    sizes = {r["table_name"]: r["row_count"] for r in jobs.refresh.warehouse_build(spark, raw, str(tmp_path)).collect()}
    assert {k: v for k, v in sizes.items() if k != "check_keys"} == {
        "stage_listings": 7, "stage_weather": 3, "dim_host": 3, "dim_host_history": 3, "dim_property": 1, "dim_location": 3, "dim_date": 98, "dim_weather": 3, "fact_listings": 6}
    weather = {(r["listing_id"], r["last_scraped"].month): r["weather_id"] for r in spark.read.parquet(f"{tmp_path}/fact_listings").collect()}
    assert weather == {(1, 6): 20250626, (1, 9): None, (2, 6): 20250626, (3, 6): 20250627, (4, 6): 20250627, (5, 9): None}


def test_a_refresh_logs_its_steps_and_publishes_the_dashboard(spark, raw, tmp_path):
    steps = {r["step"]: (r["status"], r["error"]) for r in jobs.refresh.warehouse_refresh(spark, raw, str(tmp_path)).where("source_id is null").collect()}
    assert {s for s, _ in steps.values()} == {"succeeded"} and {"ingest", "build_warehouse", "write_outputs"} <= set(steps)
    shown = {r["neighbourhood_cleansed"]: r["rank"] for r in spark.read.parquet(f"{tmp_path}/dashboard/neighbourhood_quality").collect()}
    assert shown == {"Shore": 1, "Hill": 2}
