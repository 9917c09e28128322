"""Weather archive payloads: validation, the latest valid fetch, and daily rows.

A payload is a JSON object whose ``daily`` member holds parallel arrays: ``time``
and one array per measure. It is parsed once with a declared schema; validity is
decided with array functions, so no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.schemas import WEATHER_MEASURES, WEATHER_VARIABLES

DAILY_SCHEMA = T.StructType(
    [
        T.StructField(
            "daily",
            T.StructType(
                [T.StructField("time", T.ArrayType(T.StringType()))]
                + [T.StructField(key, T.ArrayType(T.DoubleType())) for key, _ in WEATHER_VARIABLES]
            ),
        )
    ]
)

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

def payload_renames() -> dict[str, str]:
    """Archive payload names and the column names they become (the day is ``date``)."""
    return {"time": "date", **dict(WEATHER_VARIABLES)}


def rename_columns(df: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Rename columns by ``mapping`` (default: payload names to unit-bearing names).

    Names in the mapping that the frame lacks are ignored.
    """
    return df.withColumnsRenamed(mapping if mapping is not None else payload_renames())


def fetch_order() -> tuple[Column, Column]:
    """Newest fetch first: greatest fetched_at, then greatest fetch_id."""
    return F.col("fetched_at").desc(), F.col("fetch_id").desc()


def _is_real_date(t: Column) -> Column:
    return F.coalesce(t.rlike(_ISO_DATE) & F.try_to_date(t, "yyyy-MM-dd").isNotNull(), F.lit(False))


def fetch_cause() -> Column:
    """Why a fetch is unusable, the first that holds; null for a valid fetch.

    Expects the columns http_status, body and the parsed ``daily`` struct.
    """
    time = F.col("daily.time")
    ragged = F.lit(False)
    for key, _ in WEATHER_VARIABLES:
        arr = F.col(f"daily.{key}")
        ragged = ragged | (arr.isNotNull() & F.coalesce(F.size(arr) != F.size(time), F.lit(False)))
    bad_date = ~F.forall(time, _is_real_date) | (F.size(F.array_distinct(time)) != F.size(time))
    return (
        F.when(F.col("http_status").isNull(), F.lit("timeout"))
        .when(F.col("http_status") != 200, F.lit("http_error"))
        .when(F.col("body").isNull() | F.json_object_keys("body").isNull(), F.lit("not_json"))
        .when(F.col("daily").isNull() | time.isNull(), F.lit("no_daily"))
        .when(ragged, F.lit("ragged"))
        .when(bad_date, F.lit("bad_date"))
    )


def checked_fetches(weather_payloads: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every fetch with its parsed daily arrays and its cause (null when valid); ``keep`` passes through."""
    parsed = weather_payloads.select(
        "fetch_id", "request_id", "fetched_at", "http_status", "body", *keep,
        F.from_json("body", DAILY_SCHEMA).getField("daily").alias("daily"),
    )
    return parsed.select(
        "fetch_id", "request_id", "fetched_at", "http_status", *keep, "daily", fetch_cause().alias("cause")
    )


def latest_per_request(fetches: DataFrame, n: int = 1, also: tuple[str, ...] = ()) -> DataFrame:
    """The ``n`` newest fetches of each request (greatest fetched_at, then fetch_id), ranked.

    Spark applies the rank limit on the map side before the shuffle, so a request
    fetched very many times still moves at most ``n`` rows per task. ``also`` names
    columns constant per request (its point) added to the partitioning, so filters
    on them can be pushed below the window.
    """
    w = Window.partitionBy("request_id", *also).orderBy(*fetch_order())
    return fetches.withColumn("fetch_rank", F.row_number().over(w)).filter(F.col("fetch_rank") <= n)


def daily_rows(fetches: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per element of ``daily.time``: request_id, date and the ten renamed measures.

    Absent measure arrays and null elements give nulls; arrays are read by index,
    never padded.
    """
    def day(t, i):
        measures = [F.get(F.col(f"daily.{key}"), i).alias(out) for key, out in WEATHER_VARIABLES]
        return F.struct(F.to_date(t, "yyyy-MM-dd").alias("date"), *measures)

    exploded = fetches.select("request_id", *keep, F.explode(F.transform("daily.time", day)).alias("d"))
    return exploded.select("request_id", "d.date", *[f"d.{out}" for _, out in WEATHER_VARIABLES], *keep)


def weather_ingest(weather_requests: DataFrame, weather_payloads: DataFrame,
                   keep_fetch: bool = False) -> DataFrame:
    """Daily rows of each request's newest valid fetch, with the requested point.

    Requests without a valid fetch give no rows. The point is the request's, never
    the one echoed in the body. With ``keep_fetch`` the fetch_id and fetched_at of
    the chosen fetch are kept. Requests are joined before payloads are parsed, so a
    filter on the point (as the single-point weather dimension applies) reaches the
    requests scan and only that point's payloads are parsed.
    """
    points = weather_requests.select("request_id", "latitude", "longitude")
    located = weather_payloads.join(points, "request_id", "inner")
    valid = checked_fetches(located, keep=("latitude", "longitude")).filter(F.col("cause").isNull())
    latest = latest_per_request(valid, also=("latitude", "longitude")).drop("fetch_rank")
    keep = ("fetch_id", "fetched_at") if keep_fetch else ()
    return daily_rows(latest, keep=("latitude", "longitude", *keep))


def request_source_id(request_id: Column) -> Column:
    return F.concat(F.lit("wx-"), request_id.cast("string"))


def weather_source_status(weather_requests: DataFrame, weather_payloads: DataFrame) -> DataFrame:
    """One row per request: source_id 'wx-<id>', and the cause (null when a valid fetch exists).

    A request with a valid fetch loads. Otherwise its newest fetch is judged, and a
    request never fetched is 'no_fetch'.
    """
    fetches = checked_fetches(weather_payloads).select("request_id", "fetched_at", "fetch_id", "cause")
    per_request = fetches.groupBy("request_id").agg(
        F.max(F.col("cause").isNull()).alias("has_valid"),
        F.max_by("cause", F.struct("fetched_at", "fetch_id")).alias("latest_cause"),
    )
    cause = (
        F.when(F.col("has_valid"), F.lit(None).cast("string"))
        .when(F.col("has_valid").isNull(), F.lit("no_fetch"))
        .otherwise(F.col("latest_cause"))
    )
    return (
        weather_requests.select("request_id")
        .join(per_request, "request_id", "left")
        .select(request_source_id(F.col("request_id")).alias("source_id"), "request_id", cause.alias("cause"))
    )


def stage_weather(ingested_with_fetch: DataFrame) -> DataFrame:
    """One row per (latitude, longitude, date); the newest fetch wins across requests."""
    w = Window.partitionBy("latitude", "longitude", "date").orderBy(*fetch_order(), F.col("request_id").desc())
    return (
        ingested_with_fetch.withColumn("_rn", F.row_number().over(w))
        .filter("_rn = 1")
        .select("latitude", "longitude", "date", *WEATHER_MEASURES)
    )


# Reference SQL (DuckDB dialect) over the raw tables registered as views under their
# names: fetch validity, the newest valid fetch per request and its daily rows.

def _weather_ctes() -> str:
    measures = ",\n           ".join(
        f"CASE WHEN is_object THEN TRY_CAST(json_extract(body, '$.daily.{key}') AS DOUBLE[]) END AS {out}"
        for key, out in WEATHER_VARIABLES
    )
    ragged = " OR ".join(f"coalesce(len({out}) <> len(t), false)" for _, out in WEATHER_VARIABLES)
    day_values = ",\n           ".join(f"{out}[i] AS {out}" for _, out in WEATHER_VARIABLES)
    return f"""
WITH parsed AS (
    SELECT fetch_id, request_id, fetched_at, http_status, body,
           CASE WHEN coalesce(json_valid(body), false) THEN json_type(body) = 'OBJECT' ELSE false END AS is_object,
           CASE WHEN coalesce(json_valid(body), false) THEN json_type(body, '$.daily') END AS daily_type,
           CASE WHEN coalesce(json_valid(body), false) THEN json_type(body, '$.daily.time') END AS time_type
    FROM weather_payloads
),
arrays AS (
    SELECT *, CASE WHEN time_type = 'ARRAY' THEN TRY_CAST(json_extract(body, '$.daily.time') AS VARCHAR[]) END AS t,
           {measures}
    FROM parsed
),
checked AS (
    SELECT *,
           CASE WHEN http_status IS NULL THEN 'timeout'
                WHEN http_status <> 200 THEN 'http_error'
                WHEN body IS NULL OR NOT is_object THEN 'not_json'
                WHEN daily_type IS DISTINCT FROM 'OBJECT' OR t IS NULL THEN 'no_daily'
                WHEN {ragged} THEN 'ragged'
                WHEN list_count(list_filter(t, lambda d: regexp_full_match(d, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                                                     AND TRY_CAST(d AS DATE) IS NOT NULL)) <> len(t)
                     OR len(list_distinct(t)) <> len(t) THEN 'bad_date'
           END AS cause
    FROM arrays
),
newest_valid AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY fetched_at DESC, fetch_id DESC) AS rn
        FROM checked WHERE cause IS NULL) WHERE rn = 1
),
weather_rows AS (
    SELECT v.request_id, CAST(v.t[i] AS DATE) AS date,
           {day_values},
           r.latitude, r.longitude, v.fetch_id, v.fetched_at
    FROM newest_valid v JOIN weather_requests r ON v.request_id = r.request_id,
         generate_series(1, len(v.t)) AS g(i)
),
staged_weather AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY latitude, longitude, date
                                     ORDER BY fetched_at DESC, fetch_id DESC, request_id DESC) AS rn
        FROM weather_rows) WHERE rn = 1
),
dim_weather AS (
    SELECT CAST(strftime(date, '%Y%m%d') AS BIGINT) AS weather_id, date AS weather_date,
           {", ".join(WEATHER_MEASURES)}
    FROM staged_weather WHERE latitude = -33.9388 AND longitude = 18.6462
)"""


WEATHER_CTES_SQL = _weather_ctes()

WEATHER_INGEST_SQL = WEATHER_CTES_SQL + "\nSELECT * EXCLUDE (fetch_id, fetched_at) FROM weather_rows"

STAGE_WEATHER_SQL = WEATHER_CTES_SQL + "\nSELECT latitude, longitude, date, " + ", ".join(WEATHER_MEASURES) + \
    " FROM staged_weather"
