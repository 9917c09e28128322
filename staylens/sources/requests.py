"""Weather archive requests: one URL per requested point and date range."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.schemas import WEATHER_TIMEOUT_S, WEATHER_TIMEZONE, WEATHER_UNITS, WEATHER_VARIABLES
from staylens.sources.weather import request_source_id

DEFAULT_ARCHIVE_URL = "https://archive-api.open-meteo.com/v1/archive"


def _param(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}="), F.url_encode(value))


def plain_decimal(value: Column) -> Column:
    """The shortest decimal text of a double, never in exponent notation: 0.0005, not 5.0E-4."""
    text = value.cast("string")
    digits = F.regexp_replace(text.try_cast("decimal(38,18)").cast("string"), "([.][0-9]+?)0*$", "$1")
    return F.when(text.contains("E"), digits).otherwise(text)


def weather_request_urls(weather_requests: DataFrame, base_url: str = DEFAULT_ARCHIVE_URL) -> DataFrame:
    """source_id 'wx-<request_id>', the archive URL and the timeout, one row per request.

    Parameters are form-URL-encoded in a fixed order: point, date range, the ten daily
    variables, zone and units. The URL is null when the point or a date is missing;
    out-of-range values are still encoded, for the archive to reject.
    """
    daily = ",".join(key for key, _ in WEATHER_VARIABLES)
    params = [
        _param("latitude", plain_decimal(F.col("latitude"))),
        _param("longitude", plain_decimal(F.col("longitude"))),
        _param("start_date", F.date_format("start_date", "yyyy-MM-dd")),
        _param("end_date", F.date_format("end_date", "yyyy-MM-dd")),
        _param("daily", F.lit(daily)),
        _param("timezone", F.lit(WEATHER_TIMEZONE)),
        *[_param(k, F.lit(v)) for k, v in WEATHER_UNITS],
    ]
    query = F.concat_ws("&", *params)
    complete = F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & \
        F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
    return weather_requests.select(
        request_source_id(F.col("request_id")).alias("source_id"),
        F.when(complete, F.concat(F.lit(base_url), F.lit("?"), query)).alias("url"),
        F.lit(WEATHER_TIMEOUT_S).cast("int").alias("timeout_s"),
    )


# Reference SQL (DuckDB dialect) over weather_requests registered as a view.
WEATHER_REQUEST_URLS_SQL = f"""
SELECT 'wx-' || CAST(request_id AS VARCHAR) AS source_id,
       CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL
            THEN '{DEFAULT_ARCHIVE_URL}?latitude=' || url_encode(CAST(latitude AS VARCHAR))
                 || '&longitude=' || url_encode(CAST(longitude AS VARCHAR))
                 || '&start_date=' || strftime(start_date, '%Y-%m-%d') || '&end_date=' || strftime(end_date, '%Y-%m-%d')
                 || '&daily=' || url_encode('{",".join(key for key, _ in WEATHER_VARIABLES)}')
                 || '&timezone=' || url_encode('{WEATHER_TIMEZONE}')
                 {" ".join(f"|| '&{k}={v}'" for k, v in WEATHER_UNITS)}
       END AS url,
       {WEATHER_TIMEOUT_S} AS timeout_s
FROM weather_requests"""
