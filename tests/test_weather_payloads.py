"""Weather payload validation and the newest-valid-fetch rule on hand-built payloads."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from staylens.operators.weather_analytics import weather_revisions
from staylens.sources.weather import checked_fetches, weather_ingest, weather_source_status

MEASURES = ["temperature_2m_mean", "temperature_2m_max", "temperature_2m_min", "daylight_duration",
            "sunshine_duration", "precipitation_sum", "rain_sum", "precipitation_hours", "windspeed_10m_max",
            "winddirection_10m_dominant"]


def body(days=("2025-06-01", "2025-06-02"), drop=None, short=None, value=1.0):
    """A made-up archive response with the given days."""
    daily = {"time": list(days)}
    for m in MEASURES:
        if m == drop:
            continue
        arr = [value + i for i in range(len(days))]
        daily[m] = arr[:-1] if m == short else arr
    daily["temperature_2m_mean"] = [None] + daily["temperature_2m_mean"][1:] if "temperature_2m_mean" in daily \
        else None
    return json.dumps({"latitude": 1.0, "longitude": 2.0, "daily": daily})


def frames(spark, payloads):
    requests = spark.createDataFrame(
        [(r, f"p{r}", -33.9388, 18.6462, dt.date(2025, 6, 1), dt.date(2025, 6, 2), "GMT+2", dt.datetime(2025, 1, 1))
         for r in sorted({p[1] for p in payloads} | {99})],
        "request_id bigint, label string, latitude double, longitude double, start_date date, end_date date, "
        "timezone string, requested_at timestamp")
    rows = [(f, r, dt.datetime(2025, 10, 1, 0, m), s, b) for f, r, m, s, b in payloads]
    fetches = spark.createDataFrame(rows, "fetch_id bigint, request_id bigint, fetched_at timestamp, "
                                          "http_status int, body string")
    return requests, fetches


@pytest.mark.parametrize("payload, cause", [
    ((1, 1, 0, None, None), "timeout"),
    ((1, 1, 0, 500, "<html>oops</html>"), "http_error"),
    ((1, 1, 0, 200, "<html>oops</html>"), "not_json"),
    ((1, 1, 0, 200, '{"daily": {"time": ["2025-06-01"'), "not_json"),
    ((1, 1, 0, 200, "{}"), "no_daily"),
    ((1, 1, 0, 200, body(short="rain_sum")), "ragged"),
    ((1, 1, 0, 200, body(days=("2025-06-01", "2025-06-31"))), "bad_date"),
    ((1, 1, 0, 200, body(days=("2025-06-01", "2025-06-01"))), "bad_date"),
    ((1, 1, 0, 200, body(drop="sunshine_duration")), None),
])
def test_fetch_causes(spark, payload, cause):
    _, fetches = frames(spark, [payload])
    assert checked_fetches(fetches).collect()[0]["cause"] == cause


def test_absent_measure_is_null_and_point_is_requested(spark):
    requests, fetches = frames(spark, [(1, 1, 0, 200, body(drop="sunshine_duration"))])
    rows = weather_ingest(requests, fetches).orderBy("date").collect()
    assert len(rows) == 2
    assert all(r["sunshine_duration_s"] is None for r in rows)
    assert rows[0]["temp_mean_c"] is None and rows[1]["temp_mean_c"] == 2.0
    assert rows[0]["latitude"] == -33.9388 and rows[0]["longitude"] == 18.6462


def test_newest_valid_fetch_wins_and_invalid_never_replaces(spark):
    requests, fetches = frames(spark, [
        (1, 1, 0, 200, body(value=1.0)),
        (2, 1, 5, 200, body(value=7.0)),
        (3, 1, 9, 503, None),
        (4, 2, 0, 200, body(short="rain_sum")),
    ])
    rows = weather_ingest(requests, fetches).collect()
    assert {r["request_id"] for r in rows} == {1}
    assert sorted(r["temp_max_c"] for r in rows) == [7.0, 8.0]
    status = {r["source_id"]: r["cause"] for r in weather_source_status(requests, fetches).collect()}
    assert status == {"wx-1": None, "wx-2": "ragged", "wx-99": "no_fetch"}


def test_revisions_compare_two_newest_valid_fetches(spark):
    _, fetches = frames(spark, [(1, 1, 0, 200, body(value=1.0)), (2, 1, 5, 200, body(value=1.0, drop="rain_sum"))])
    rows = weather_revisions(fetches).collect()
    assert {(r["measure"], r["old_value"], r["new_value"]) for r in rows} == {("rain_sum_mm", 1.0, None),
                                                                              ("rain_sum_mm", 2.0, None)}
