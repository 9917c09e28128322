"""The five dimensions of the listings star: host, property, location, date and weather."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.keys import content_key, date_key, keep_first
from staylens.operators.staging import LISTING_CTES_SQL
from staylens.schemas import (
    DATE_PART_COLUMNS,
    HOST_COLUMNS,
    LOCATION_COLUMNS,
    MAIN_POINT,
    PROPERTY_COLUMNS,
    SCORE_COLUMNS,
    WEATHER_MEASURES,
)
from staylens.sources.weather import WEATHER_CTES_SQL

SEASONS = {
    # Season of each month, by hemisphere.
    "south": {12: "Summer", 1: "Summer", 2: "Summer", 3: "Autumn", 4: "Autumn", 5: "Autumn",
              6: "Winter", 7: "Winter", 8: "Winter", 9: "Spring", 10: "Spring", 11: "Spring"},
    "north": {12: "Winter", 1: "Winter", 2: "Winter", 3: "Spring", 4: "Spring", 5: "Spring",
              6: "Summer", 7: "Summer", 8: "Summer", 9: "Autumn", 10: "Autumn", 11: "Autumn"},
}


def dim_host(eligible: DataFrame) -> DataFrame:
    """One row per host: the host columns of its latest row (last_scraped, then id), nulls kept."""
    hosts = eligible.filter(F.col("host_id").isNotNull()).select(*HOST_COLUMNS, "last_scraped", "id")
    latest = keep_first(hosts, ["host_id"], [F.col("last_scraped").desc(), F.col("id").desc()])
    return latest.select(*HOST_COLUMNS)


def property_key() -> Column:
    return content_key(*PROPERTY_COLUMNS)


def location_key() -> Column:
    return content_key(*LOCATION_COLUMNS)


def dim_property(eligible: DataFrame) -> DataFrame:
    """Distinct property attribute combinations, keyed by a hash of their values."""
    combos = eligible.select(*PROPERTY_COLUMNS).distinct()
    return combos.select(property_key().alias("property_id"), *PROPERTY_COLUMNS)


def dim_location(eligible: DataFrame) -> DataFrame:
    """Distinct neighbourhood, group and coordinate combinations, keyed by a hash of their values."""
    combos = eligible.select(*LOCATION_COLUMNS).distinct()
    return combos.select(location_key().alias("location_id"), *LOCATION_COLUMNS)


def dim_weather(staged_weather: DataFrame, latitude: float = MAIN_POINT[0],
                longitude: float = MAIN_POINT[1]) -> DataFrame:
    """Daily weather at one point, keyed by the date (yyyyMMdd): at most one row per day."""
    at_point = staged_weather.filter((F.col("latitude") == F.lit(latitude)) & (F.col("longitude") == F.lit(longitude)))
    return at_point.select(
        date_key(F.col("date")).alias("weather_id"), F.col("date").alias("weather_date"), *WEATHER_MEASURES
    )


def season(month: Column, hemisphere: str = "south") -> Column:
    names = SEASONS[hemisphere]
    expr = None
    for m, name in names.items():
        expr = F.when(month == m, F.lit(name)) if expr is None else expr.when(month == m, F.lit(name))
    return expr


def date_parts(d: Column, hemisphere: str = "south") -> list[Column]:
    """Day parts of a date, as the calendar dimension holds them."""
    return [
        F.dayofmonth(d).alias("day"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).alias("quarter"),
        F.year(d).alias("year"),
        season(F.month(d), hemisphere).alias("season"),
    ]


def dim_date(eligible: DataFrame, weather: DataFrame, hemisphere: str = "south") -> DataFrame:
    """Gap-free calendar from the least to the greatest scrape or weather date.

    Only the two bounds travel to one task; the days are generated from them, so the
    calendar costs one row per day whatever the data size.
    """
    if hemisphere not in SEASONS:
        raise ValueError(f"hemisphere must be one of {sorted(SEASONS)}")
    dates = eligible.select(F.col("last_scraped").alias("d")).unionByName(
        weather.select(F.col("weather_date").alias("d"))
    )
    bounds = dates.agg(F.min("d").alias("lo"), F.max("d").alias("hi")).filter(F.col("lo").isNotNull())
    days = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 day"))).alias("full_date"))
    return days.select("full_date", *date_parts(F.col("full_date"), hemisphere))


# Reference SQL (DuckDB dialect): the star schema stated over the staging and weather
# reference CTEs; tests compare the jobs with these queries.

def _duckdb_key(cols: tuple[str, ...]) -> str:
    parts = ", ".join(f"coalesce(md5(CAST({c} AS VARCHAR)), '~')" for c in cols)
    return f"md5(concat({parts}))"


def _star_ctes() -> str:
    host_attrs = [c for c in HOST_COLUMNS if c != "host_id"]
    prop_attrs = [c for c in PROPERTY_COLUMNS if c != "room_type"]
    fact_cols = f"""
        f.id AS listing_id, f.host_id, {_duckdb_key(PROPERTY_COLUMNS)} AS property_id, f.room_type,
        {_duckdb_key(LOCATION_COLUMNS)} AS location_id, f.last_scraped, w.weather_id, f.price, f.minimum_nights,
        f.maximum_nights, f.availability_365, CAST(f.estimated_occupancy_l365d AS DOUBLE) / 365.0 AS occupancy_rate,
        f.estimated_revenue_l365d AS estimated_revenue, {", ".join("f." + c for c in SCORE_COLUMNS)},
        f.reviews_per_month, f.has_availability, f.instant_bookable, f.number_of_reviews, f.number_of_reviews_ltm"""
    season = ("CASE WHEN month(full_date) IN (12, 1, 2) THEN 'Summer' WHEN month(full_date) IN (3, 4, 5) THEN 'Autumn' "
              "WHEN month(full_date) IN (6, 7, 8) THEN 'Winter' ELSE 'Spring' END")
    return WEATHER_CTES_SQL + ",\n" + LISTING_CTES_SQL.replace("WITH", "", 1) + f""",
fact AS (
    SELECT {fact_cols}
    FROM fact_rows f LEFT JOIN dim_weather w ON f.last_scraped = w.weather_date
),
dim_host AS (
    SELECT {", ".join(HOST_COLUMNS)} FROM (
        SELECT *, row_number() OVER (PARTITION BY host_id ORDER BY last_scraped DESC, id DESC,
            {", ".join(f"{c} DESC NULLS LAST" for c in [*HOST_COLUMNS[1:], "last_scraped", "id"])}) AS rn
        FROM eligible WHERE host_id IS NOT NULL) WHERE rn = 1
),
dim_property AS (
    SELECT {_duckdb_key(PROPERTY_COLUMNS)} AS property_id, * FROM (
        SELECT DISTINCT {", ".join(PROPERTY_COLUMNS)} FROM eligible)
),
dim_location AS (
    SELECT {_duckdb_key(LOCATION_COLUMNS)} AS location_id, * FROM (
        SELECT DISTINCT {", ".join(LOCATION_COLUMNS)} FROM eligible)
),
date_bounds AS (
    SELECT min(d) AS lo, max(d) AS hi FROM (
        SELECT last_scraped AS d FROM eligible UNION ALL SELECT weather_date FROM dim_weather)
),
dim_date AS (
    SELECT full_date, CAST(day(full_date) AS INTEGER) AS day, CAST(month(full_date) AS INTEGER) AS month,
           monthname(full_date) AS month_name, CAST(quarter(full_date) AS INTEGER) AS quarter,
           CAST(year(full_date) AS INTEGER) AS year, {season} AS season
    FROM (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS full_date
          FROM date_bounds WHERE lo IS NOT NULL)
),
star AS (
    SELECT f.*, {", ".join("h." + c for c in host_attrs)}, {", ".join("p." + c for c in prop_attrs)},
           {", ".join("l." + c for c in LOCATION_COLUMNS)}, {", ".join("d." + c for c in DATE_PART_COLUMNS)},
           {", ".join("w." + c for c in WEATHER_MEASURES)}
    FROM fact f
    LEFT JOIN dim_host h ON f.host_id = h.host_id
    LEFT JOIN dim_property p ON f.property_id = p.property_id
    LEFT JOIN dim_location l ON f.location_id = l.location_id
    LEFT JOIN dim_date d ON f.last_scraped = d.full_date
    LEFT JOIN dim_weather w ON f.weather_id = w.weather_id
),
latest_star AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY last_scraped DESC) AS rn FROM star)
    WHERE rn = 1
)"""


STAR_CTES_SQL = _star_ctes()


DIM_HOST_SQL = STAR_CTES_SQL + "\nSELECT * FROM dim_host"
DIM_PROPERTY_SQL = STAR_CTES_SQL + "\nSELECT * FROM dim_property"
DIM_LOCATION_SQL = STAR_CTES_SQL + "\nSELECT * FROM dim_location"
DIM_DATE_SQL = STAR_CTES_SQL + "\nSELECT * FROM dim_date"
DIM_WEATHER_SQL = STAR_CTES_SQL + "\nSELECT * FROM dim_weather"
