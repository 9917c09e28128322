"""Weather between two scrapes on made-up days: both ends, gaps, missing values and listings that don't count."""

from __future__ import annotations

import datetime as dt

from staylens.operators.exposure import listing_weather_exposure
from staylens.schemas import JUNE_SNAPSHOT, SEPTEMBER_SNAPSHOT


def day(n: int) -> dt.date:
    return dt.date(2025, 7, n)


def test_only_days_after_the_first_scrape_up_to_the_second_count(spark):
    june, september = dt.date.fromisoformat(JUNE_SNAPSHOT), dt.date.fromisoformat(SEPTEMBER_SNAPSHOT)
    scrapes = spark.createDataFrame(
        [(i, day(a), june, "a", x) for i, a, x in [(1, 2, "4.50"), (1, 2, "4.50"), (2, 2, None), (3, 9, "4.00"), (4, 20, "4.00"), (5, 5, "4.00"), (6, 2, "4.00")]]
        + [(i, day(b), september, "b", y) for i, b, y in [(1, 4, "4.25"), (2, 4, "5.00"), (3, 12, "4.10"), (4, 20, "4.00"), (6, 4, "4.00")]],
        "id long, last_scraped date, snapshot_date date, source_id string, rating string",
    ).selectExpr("id", "last_scraped", "snapshot_date", "source_id", "CAST(rating AS DECIMAL(3, 2)) AS review_scores_rating")
    near = spark.createDataFrame([(i, 1.0, 2.0) for i in (1, 2, 3, 4, 5)], "listing_id long, point_latitude double, point_longitude double")
    daily = spark.createDataFrame(
        [(1.0, 2.0, day(1), 99.0, 99.0, 3600.0), (1.0, 2.0, day(2), 99.0, 99.0, 3600.0), (1.0, 2.0, day(3), 10.0, 0.0, 7200.0), (1.0, 2.0, day(4), None, 0.3, None),
         (1.0, 2.0, day(5), 99.0, 99.0, 3600.0), (7.0, 2.0, day(3), 50.0, 50.0, 50.0)],
        "latitude double, longitude double, date date, temp_mean_c double, precipitation_sum_mm double, sunshine_duration_s double")
    found = {r["listing_id"]: r for r in listing_weather_exposure(scrapes, near, daily).collect()}
    assert sorted(found) == [1, 2, 3]
    weather = ["days", "mean_temp_c", "precipitation_mm", "wet_days", "sunshine_hours"]
    assert [found[1][c] for c in weather] == [found[2][c] for c in weather] == [2, 10.0, 0.3, 1, 2.0]
    assert [found[3][c] for c in weather] == [0, None, None, 0, None]
    assert [None if r["rating_change"] is None else float(r["rating_change"]) for r in (found[1], found[2], found[3])] == [-0.25, None, 0.1]
