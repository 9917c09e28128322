"""Weather reports: monthly conditions, extremes, spells, rolling means, coverage and checks.

The studied point's weather holds one row per day, so windows over it are small;
reports over every point partition by the point.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.schemas import WEATHER_MEASURES
from staylens.sources.weather import WEATHER_CTES_SQL, checked_fetches, daily_rows, latest_per_request

COMPASS = ("N", "NE", "E", "SE", "S", "SW", "W", "NW")


def circular_mean_deg(deg: Column) -> Column:
    """Aggregate: direction of the mean unit vector of bearings, in [0, 360).

    Null when there are no bearings or the vector has (numerically) zero length, so
    350 and 10 give 0 and opposite bearings give null.
    """
    rad = F.radians(deg)
    s, c = F.avg(F.sin(rad)), F.avg(F.cos(rad))
    length = F.sqrt(s * s + c * c)
    angle = F.pmod(F.round(F.degrees(F.atan2(s, c)), 9), F.lit(360.0))
    return F.when(length > F.lit(1e-12), angle)


def weather_summary(dim_weather: DataFrame, months: list[int] | None = None) -> DataFrame:
    """Per year and month: temperatures, rain, wet days, daylight, sunshine, wind and mean bearing."""
    rows = dim_weather
    if months:
        rows = rows.filter(F.month("weather_date").isin(*months))
    return rows.groupBy(F.year("weather_date").alias("year"), F.month("weather_date").alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("days"),
        F.avg("temp_mean_c").alias("mean_temp_c"),
        F.min("temp_min_c").alias("min_temp_c"),
        F.max("temp_max_c").alias("max_temp_c"),
        F.sum("rain_sum_mm").alias("rain_mm"),
        F.sum("precipitation_sum_mm").alias("precipitation_mm"),
        F.count_if(F.col("precipitation_sum_mm") > 0).cast("bigint").alias("wet_days"),
        F.avg(F.col("daylight_duration_s") / 3600.0).alias("mean_daylight_h"),
        F.avg(F.col("sunshine_duration_s") / 3600.0).alias("mean_sunshine_h"),
        F.max("wind_max_speed_kmh").alias("max_wind_kmh"),
        circular_mean_deg(F.col("wind_dominant_direction_deg")).alias("mean_wind_direction_deg"),
    ).select(F.col("year").cast("int"), F.col("month").cast("int"), "days", "mean_temp_c", "min_temp_c",
             "max_temp_c", "rain_mm", "precipitation_mm", "wet_days", "mean_daylight_h", "mean_sunshine_h",
             "max_wind_kmh", "mean_wind_direction_deg")


EXTREMES = (
    # kind, measure, highest first
    ("hottest", "temp_max_c", True),
    ("coldest", "temp_min_c", False),
    ("wettest", "precipitation_sum_mm", True),
    ("windiest", "wind_max_speed_kmh", True),
)


def weather_extremes(dim_weather: DataFrame, k: int = 5) -> DataFrame:
    """The top ``k`` days of each kind (hottest, coldest, wettest, windiest); ties to the earlier date."""
    parts = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(m).alias("value"), F.lit(desc).alias("desc"))
                      for kind, m, desc in EXTREMES])
    long = dim_weather.select("weather_date", F.explode(parts).alias("e")).select("weather_date", "e.*")
    long = long.filter(F.col("value").isNotNull())
    key = F.when(F.col("desc"), -F.col("value")).otherwise(F.col("value"))
    w = Window.partitionBy("kind").orderBy(key.asc(), F.col("weather_date").asc())
    ranked = long.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("kind", F.col("rank").cast("int"), "weather_date", "value")


def wet_spell_lengths(dim_weather: DataFrame) -> DataFrame:
    """Maximal runs of wet days (precipitation > 0) on consecutive dates.

    Gaps-and-islands: consecutive wet dates share ``date - row_number``. A dry day, a
    null value or a missing date breaks the run.
    """
    wet = dim_weather.filter(F.col("precipitation_sum_mm") > 0).select("weather_date", "precipitation_sum_mm")
    seq = F.row_number().over(Window.orderBy("weather_date"))
    islands = wet.withColumn("island", F.date_sub(F.col("weather_date"), seq))
    return islands.groupBy("island").agg(
        F.min("weather_date").alias("start_date"),
        F.max("weather_date").alias("end_date"),
        F.count(F.lit(1)).cast("int").alias("days"),
        F.sum("precipitation_sum_mm").alias("total_mm"),
    ).drop("island")


def weather_rolling_temperature(dim_weather: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day mean of temp_mean_c per date (calendar range), and the day's departure."""
    day_no = F.unix_date(F.col("weather_date"))
    w = Window.orderBy(day_no).rangeBetween(-(days - 1), 0)
    rolled = dim_weather.select(
        "weather_date", "temp_mean_c",
        F.avg("temp_mean_c").over(w).alias("rolling_mean_c"),
        F.count("temp_mean_c").over(w).cast("int").alias("n_days"),
    )
    return rolled.select("weather_date", "rolling_mean_c", "n_days",
                         (F.col("temp_mean_c") - F.col("rolling_mean_c")).alias("anomaly_c"))


def wind_direction_sectors(dim_weather: DataFrame) -> DataFrame:
    """Days per 45-degree compass sector of the dominant wind, per year and month, all eight sectors."""
    rows = dim_weather.filter(F.col("wind_dominant_direction_deg").isNotNull())
    idx = F.floor(F.pmod(F.col("wind_dominant_direction_deg") + 22.5, F.lit(360.0)) / 45.0).cast("int")
    counts = rows.groupBy(
        F.year("weather_date").cast("int").alias("year"), F.month("weather_date").cast("int").alias("month")
    ).agg(*[F.count_if(idx == i).cast("bigint").alias(name) for i, name in enumerate(COMPASS)])
    parts = ", ".join(f"'{name}', {name}" for name in COMPASS)
    return counts.selectExpr("year", "month", f"stack({len(COMPASS)}, {parts}) as (sector, days)")


def weather_point_summary(staged_weather: DataFrame) -> DataFrame:
    """Per requested point: coverage, mean temperature, precipitation and wet days."""
    return staged_weather.groupBy("latitude", "longitude").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).cast("bigint").alias("days"),
        F.avg("temp_mean_c").alias("mean_temp_c"),
        F.sum("precipitation_sum_mm").alias("precipitation_mm"),
        F.count_if(F.col("precipitation_sum_mm") > 0).cast("bigint").alias("wet_days"),
    )


def weather_coverage_gaps(weather_requests: DataFrame, weather_rows: DataFrame) -> DataFrame:
    """Per request: expected days, days received inside the range, missing, and days outside it."""
    req = weather_requests.select("request_id", "start_date", "end_date")
    inside = F.col("date").between(F.col("start_date"), F.col("end_date"))
    got = weather_rows.select("request_id", "date").join(req, "request_id").groupBy("request_id").agg(
        F.count_if(inside).alias("received"), F.count_if(~inside).alias("outside")
    )
    expected = F.when(F.col("start_date") > F.col("end_date"), F.lit(0)).otherwise(
        F.datediff("end_date", "start_date") + 1
    )
    out = req.join(got, "request_id", "left").select(
        "request_id",
        expected.cast("int").alias("expected"),
        F.coalesce("received", F.lit(0)).cast("int").alias("received"),
        F.coalesce("outside", F.lit(0)).cast("int").alias("outside"),
    )
    return out.select(
        "request_id", "expected", "received", (F.col("expected") - F.col("received")).alias("missing"), "outside",
        ((F.col("expected") - F.col("received") == 0) & (F.col("expected") > 0)).alias("complete"),
    )


def duplicate_weather_points(weather_requests: DataFrame) -> DataFrame:
    """Points requested under more than one request id, with the ids in ascending order."""
    pts = weather_requests.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return pts.groupBy("latitude", "longitude").agg(
        F.count(F.lit(1)).cast("bigint").alias("requests"),
        F.sort_array(F.collect_list("request_id")).alias("request_ids"),
    ).filter(F.col("requests") >= 2)


WEATHER_RULES = (
    "temp_order",
    "rain_within_precipitation",
    "sunshine_within_daylight",
    "daylight_range",
    "precipitation_hours_range",
    "non_negative",
    "bearing_range",
)


def weather_plausibility_checks(staged_weather: DataFrame) -> DataFrame:
    """Daily rows whose measures contradict each other or leave their physical range.

    One row per point, date and failed rule; each rule is judged only on present values.
    """
    c = F.col
    rules = [
        ("temp_order", (c("temp_min_c") > c("temp_mean_c")) | (c("temp_mean_c") > c("temp_max_c"))),
        ("rain_within_precipitation", c("rain_sum_mm") > c("precipitation_sum_mm")),
        ("sunshine_within_daylight", c("sunshine_duration_s") > c("daylight_duration_s")),
        ("daylight_range", ~c("daylight_duration_s").between(0, 86400)),
        ("precipitation_hours_range", ~c("precipitation_hours").between(0, 24)),
        ("non_negative", (c("precipitation_sum_mm") < 0) | (c("rain_sum_mm") < 0) | (c("wind_max_speed_kmh") < 0)),
        ("bearing_range", ~c("wind_dominant_direction_deg").between(0, 360)),
    ]
    failed = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules])
    return staged_weather.select(
        "latitude", "longitude", "date", F.explode(F.array_compact(failed)).alias("rule")
    )


def weather_revisions(weather_payloads: DataFrame) -> DataFrame:
    """Days whose values changed between each request's two newest valid fetches.

    One row per request, date and measure where the values differ (null against a
    value differs, null against null does not).
    """
    valid = checked_fetches(weather_payloads).filter(F.col("cause").isNull())
    two = latest_per_request(valid, n=2)
    days = daily_rows(two, keep=("fetch_rank",))
    both = days.groupBy("request_id", "date").agg(
        *[F.max_by(F.struct(m), F.when(F.col("fetch_rank") == 1, F.lit(1))).alias(f"new_{m}") for m in WEATHER_MEASURES],
        *[F.max_by(F.struct(m), F.when(F.col("fetch_rank") == 2, F.lit(1))).alias(f"old_{m}") for m in WEATHER_MEASURES],
        F.count_if(F.col("fetch_rank") == 1).alias("n_new"),
        F.count_if(F.col("fetch_rank") == 2).alias("n_old"),
    ).filter((F.col("n_new") > 0) & (F.col("n_old") > 0))
    pairs = F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(f"old_{m}.{m}").alias("old_value"), F.col(f"new_{m}.{m}").alias("new_value"))
        for m in WEATHER_MEASURES
    ])
    long = both.select("request_id", "date", F.explode(pairs).alias("p")).select("request_id", "date", "p.*")
    return long.filter(~F.col("old_value").eqNullSafe(F.col("new_value")))


# Reference SQL (DuckDB dialect) over the weather reference CTEs.

WEATHER_SUMMARY_SQL = WEATHER_CTES_SQL + """
SELECT CAST(year(weather_date) AS INTEGER) AS year, CAST(month(weather_date) AS INTEGER) AS month, count(*) AS days,
       avg(temp_mean_c) AS mean_temp_c, min(temp_min_c) AS min_temp_c, max(temp_max_c) AS max_temp_c,
       sum(rain_sum_mm) AS rain_mm, sum(precipitation_sum_mm) AS precipitation_mm,
       count(*) FILTER (WHERE precipitation_sum_mm > 0) AS wet_days,
       avg(daylight_duration_s / 3600.0) AS mean_daylight_h, avg(sunshine_duration_s / 3600.0) AS mean_sunshine_h,
       max(wind_max_speed_kmh) AS max_wind_kmh,
       CASE WHEN sqrt(avg(sin(radians(wind_dominant_direction_deg))) ^ 2
                      + avg(cos(radians(wind_dominant_direction_deg))) ^ 2) > 1e-12
            THEN (round(degrees(atan2(avg(sin(radians(wind_dominant_direction_deg))),
                                      avg(cos(radians(wind_dominant_direction_deg))))), 9) + 360) % 360
       END AS mean_wind_direction_deg
FROM dim_weather GROUP BY 1, 2"""

WEATHER_EXTREMES_SQL = WEATHER_CTES_SQL + """
, kinds AS (
    SELECT 'hottest' AS kind, weather_date, temp_max_c AS value, -temp_max_c AS k FROM dim_weather
    UNION ALL SELECT 'coldest', weather_date, temp_min_c, temp_min_c FROM dim_weather
    UNION ALL SELECT 'wettest', weather_date, precipitation_sum_mm, -precipitation_sum_mm FROM dim_weather
    UNION ALL SELECT 'windiest', weather_date, wind_max_speed_kmh, -wind_max_speed_kmh FROM dim_weather
)
SELECT kind, CAST(rank AS INTEGER) AS rank, weather_date, value FROM (
    SELECT *, row_number() OVER (PARTITION BY kind ORDER BY k, weather_date) AS rank
    FROM kinds WHERE value IS NOT NULL) WHERE rank <= 5"""

WET_SPELL_LENGTHS_SQL = WEATHER_CTES_SQL + """
SELECT min(weather_date) AS start_date, max(weather_date) AS end_date, CAST(count(*) AS INTEGER) AS days,
       sum(precipitation_sum_mm) AS total_mm
FROM (SELECT weather_date, precipitation_sum_mm,
             weather_date - CAST(row_number() OVER (ORDER BY weather_date) AS INTEGER) AS island
      FROM dim_weather WHERE precipitation_sum_mm > 0)
GROUP BY island"""

WEATHER_ROLLING_TEMPERATURE_SQL = WEATHER_CTES_SQL + """
SELECT a.weather_date, avg(b.temp_mean_c) AS rolling_mean_c, CAST(count(b.temp_mean_c) AS INTEGER) AS n_days,
       any_value(a.temp_mean_c) - avg(b.temp_mean_c) AS anomaly_c
FROM dim_weather a JOIN dim_weather b
  ON b.weather_date BETWEEN a.weather_date - INTERVAL 6 DAY AND a.weather_date
GROUP BY a.weather_date"""

WIND_DIRECTION_SECTORS_SQL = WEATHER_CTES_SQL + """
, months AS (
    SELECT DISTINCT CAST(year(weather_date) AS INTEGER) AS year, CAST(month(weather_date) AS INTEGER) AS month
    FROM dim_weather WHERE wind_dominant_direction_deg IS NOT NULL
),
sectors AS (SELECT * FROM (VALUES (0, 'N'), (1, 'NE'), (2, 'E'), (3, 'SE'), (4, 'S'), (5, 'SW'), (6, 'W'),
                                  (7, 'NW')) s(idx, sector)),
days AS (
    SELECT CAST(year(weather_date) AS INTEGER) AS year, CAST(month(weather_date) AS INTEGER) AS month,
           CAST(floor(((wind_dominant_direction_deg + 22.5) % 360 + 360) % 360 / 45) AS INTEGER) AS idx
    FROM dim_weather WHERE wind_dominant_direction_deg IS NOT NULL
)
SELECT m.year, m.month, s.sector, count(d.idx) AS days
FROM months m CROSS JOIN sectors s LEFT JOIN days d ON d.year = m.year AND d.month = m.month AND d.idx = s.idx
GROUP BY m.year, m.month, s.sector"""

WEATHER_POINT_SUMMARY_SQL = WEATHER_CTES_SQL + """
SELECT latitude, longitude, min(date) AS first_date, max(date) AS last_date, count(*) AS days,
       avg(temp_mean_c) AS mean_temp_c, sum(precipitation_sum_mm) AS precipitation_mm,
       count(*) FILTER (WHERE precipitation_sum_mm > 0) AS wet_days
FROM staged_weather GROUP BY latitude, longitude"""

WEATHER_COVERAGE_GAPS_SQL = WEATHER_CTES_SQL + """
SELECT request_id, expected, received, expected - received AS missing, outside,
       expected - received = 0 AND expected > 0 AS complete FROM (
    SELECT r.request_id,
           CAST(CASE WHEN r.start_date > r.end_date THEN 0 ELSE r.end_date - r.start_date + 1 END AS INTEGER)
               AS expected,
           CAST(count(w.date) FILTER (WHERE w.date BETWEEN r.start_date AND r.end_date) AS INTEGER) AS received,
           CAST(count(w.date) FILTER (WHERE NOT (w.date BETWEEN r.start_date AND r.end_date)) AS INTEGER) AS outside
    FROM weather_requests r LEFT JOIN weather_rows w ON r.request_id = w.request_id
    GROUP BY r.request_id, r.start_date, r.end_date)"""

DUPLICATE_WEATHER_POINTS_SQL = """
SELECT latitude, longitude, count(*) AS requests, list_sort(list(request_id)) AS request_ids
FROM weather_requests WHERE latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY latitude, longitude HAVING count(*) >= 2"""

WEATHER_PLAUSIBILITY_CHECKS_SQL = WEATHER_CTES_SQL + """
SELECT latitude, longitude, date, rule FROM (
    SELECT *, 'temp_order' AS rule FROM staged_weather
        WHERE temp_min_c > temp_mean_c OR temp_mean_c > temp_max_c
    UNION ALL SELECT *, 'rain_within_precipitation' FROM staged_weather WHERE rain_sum_mm > precipitation_sum_mm
    UNION ALL SELECT *, 'sunshine_within_daylight' FROM staged_weather
        WHERE sunshine_duration_s > daylight_duration_s
    UNION ALL SELECT *, 'daylight_range' FROM staged_weather
        WHERE daylight_duration_s < 0 OR daylight_duration_s > 86400
    UNION ALL SELECT *, 'precipitation_hours_range' FROM staged_weather
        WHERE precipitation_hours < 0 OR precipitation_hours > 24
    UNION ALL SELECT *, 'non_negative' FROM staged_weather
        WHERE precipitation_sum_mm < 0 OR rain_sum_mm < 0 OR wind_max_speed_kmh < 0
    UNION ALL SELECT *, 'bearing_range' FROM staged_weather
        WHERE wind_dominant_direction_deg < 0 OR wind_dominant_direction_deg > 360
)"""

WEATHER_REVISIONS_SQL = WEATHER_CTES_SQL + f"""
, ranked AS (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY fetched_at DESC, fetch_id DESC) AS fetch_rank
    FROM checked WHERE cause IS NULL
),
days AS (
    SELECT request_id, fetch_rank, CAST(t[i] AS DATE) AS date,
           {", ".join(f"{m}[i] AS {m}" for m in WEATHER_MEASURES)}
    FROM ranked, generate_series(1, len(t)) AS g(i) WHERE fetch_rank <= 2
),
pairs AS (
    SELECT n.request_id, n.date, {", ".join(f"o.{m} AS old_{m}, n.{m} AS new_{m}" for m in WEATHER_MEASURES)}
    FROM days n JOIN days o ON n.request_id = o.request_id AND n.date = o.date
    WHERE n.fetch_rank = 1 AND o.fetch_rank = 2
)
SELECT * FROM (
    {" UNION ALL ".join(f"SELECT request_id, date, '{m}' AS measure, old_{m} AS old_value, new_{m} AS new_value FROM pairs WHERE old_{m} IS DISTINCT FROM new_{m}" for m in WEATHER_MEASURES)}
)"""
