"""The weather between two scrapes of a listing, beside how its rating changed in that time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.operators.snapshots import _snapshot_latest_sql, snapshot_records
from staylens.operators.spatial import NEAREST_WEATHER_POINT_SQL
from staylens.sources.weather import STAGE_WEATHER_SQL

POINT = ["point_latitude", "point_longitude"]
EXPOSURES = ["days", "mean_temp_c", "precipitation_mm", "wet_days", "sunshine_hours"]


def running_totals(daily: DataFrame, dates: DataFrame) -> DataFrame:
    """Per point and date of ``dates``: count and sum of each measure on all days up to then.

    Dates without weather count too: they take the totals of the last day before. A point has
    one row per day at most, so the windows are bounded by the calendar.
    """
    measures = {
        "day": F.lit(1), "temp": F.col("temp_mean_c"), "rain": F.col("precipitation_sum_mm"),
        "wet": F.when(F.col("precipitation_sum_mm") > 0, 1), "sun": F.col("sunshine_duration_s") / 3600,
    }
    days = daily.select(F.col("latitude").alias(POINT[0]), F.col("longitude").alias(POINT[1]), "date", *[m.cast("double").alias(n) for n, m in measures.items()])
    upto = Window.partitionBy(*POINT).orderBy("date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    both = days.unionByName(dates.withColumn("asked", F.lit(True)), allowMissingColumns=True)
    totals = [f(n).over(upto).alias(f"{kind}_{n}") for n in measures for kind, f in (("n", F.count), ("sum", F.sum))]
    return both.select(*POINT, "date", "asked", *totals).where("asked").drop("asked")


def listing_weather_exposure(eligible: DataFrame, nearest: DataFrame, daily: DataFrame) -> DataFrame:
    """Per listing scraped for both snapshots: the weather at its nearest point in between, and its rating change.

    ``nearest`` names each listing's weather point and ``daily`` holds one row per point and day. The days are
    those after the first scrape up to the second. Sums and means are over non-null values, null without any.
    Every period's weather is the difference of two running totals, so no listing meets a daily row.
    """
    scrapes = snapshot_records(eligible, ["last_scraped", "review_scores_rating"])
    periods = scrapes.where("sept.last_scraped > june.last_scraped").select(
        F.col("id").alias("listing_id"), F.col("june.last_scraped").alias("from_date"), F.col("sept.last_scraped").alias("to_date"),
        (F.col("sept.review_scores_rating") - F.col("june.review_scores_rating")).cast("decimal(4,2)").alias("rating_change"),
    ).join(nearest.select("listing_id", *POINT), "listing_id")
    distinct = periods.select(*POINT, "from_date", "to_date").distinct()
    dates = distinct.select(*POINT, F.explode(F.array("from_date", "to_date")).alias("date")).distinct()
    totals = running_totals(daily, dates)
    ends = {side: totals.select(*POINT, F.col("date").alias(f"{side}_date"), F.struct(*[c for c in totals.columns if c[:2] in ("n_", "su")]).alias(side))
            for side in ("from", "to")}

    def between(name: str) -> Column:
        return F.col("to")[name] - F.coalesce(F.col("from")[name], F.lit(0))

    def total(name: str) -> Column:
        return F.when(between(f"n_{name}") > 0, F.round(between(f"sum_{name}"), 9))

    weather = distinct.join(ends["from"], [*POINT, "from_date"]).join(ends["to"], [*POINT, "to_date"]).select(
        *POINT, "from_date", "to_date", between("n_day").alias("days"), (total("temp") / between("n_temp")).alias("mean_temp_c"),
        total("rain").alias("precipitation_mm"), between("n_wet").alias("wet_days"), total("sun").alias("sunshine_hours"))
    return periods.join(weather, [*POINT, "from_date", "to_date"]).select("listing_id", "from_date", "to_date", *POINT, *EXPOSURES, "rating_change")


def exposure_correlation(exposure: DataFrame) -> DataFrame:
    """Correlation of the rating change with each weather column, with the listings and distinct values behind it.

    r is null with fewer than two listings or where either side never varies.
    """
    both = {c: F.when(F.col("rating_change").isNotNull(), F.col(c).cast("double")) for c in EXPOSURES}
    change = {c: F.when(F.col(c).isNotNull(), F.col("rating_change").cast("double")) for c in EXPOSURES}
    figures = [
        F.struct(
            F.lit(c).alias("measure"), F.when((F.min(x) < F.max(x)) & (F.min(change[c]) < F.max(change[c])), F.corr(x, change[c])).alias("r"),
            F.count(F.when(change[c].isNotNull(), x)).alias("listings"), F.count_distinct(x).alias("distinct_values"))
        for c, x in both.items()]
    return exposure.agg(F.array(*figures).alias("figures")).select(F.inline("figures"))


def new_review_rating_by_weather(eligible: DataFrame, exposure: DataFrame) -> DataFrame:
    """Per weather point and period: what new reviews alone said of stays in that weather.

    A listing's rating covers all its reviews. Its new ones are what the second scrape has more, and their
    stars what its rating times its reviews grew by. Listings without new reviews, with fewer than before or
    without the ratings this needs don't count. Scores are rounded, so a mean can lie outside 0 to 5; it is not
    clipped.
    """
    scrapes = snapshot_records(eligible, ["number_of_reviews", "review_scores_rating"])
    before, after = F.col("june.number_of_reviews"), F.col("sept.number_of_reviews")
    old_stars = F.when(before == 0, F.lit(0.0)).otherwise(F.col("june.review_scores_rating").cast("double") * before)
    counted = scrapes.where((before >= 0) & (before < after)).select(
        F.col("id").alias("listing_id"), (after - before).cast("long").alias("reviews"), (F.col("sept.review_scores_rating").cast("double") * after - old_stars).alias("stars"))
    period = [*POINT, "from_date", "to_date"]
    return exposure.join(counted.where("stars IS NOT NULL"), "listing_id").groupBy(*period, *EXPOSURES).agg(
        F.count("*").alias("listings"), F.sum("reviews").alias("new_reviews"), (F.sum("stars") / F.sum("reviews")).alias("new_review_rating"),
    ).select(*period, "listings", "new_reviews", "new_review_rating", *EXPOSURES)


LISTING_WEATHER_EXPOSURE_SQL = f"""
WITH near AS ({NEAREST_WEATHER_POINT_SQL}),
daily AS ({STAGE_WEATHER_SQL}),
periods AS ({_snapshot_latest_sql()}
    SELECT j.id AS listing_id, j.last_scraped AS from_date, s.last_scraped AS to_date,
           s.review_scores_rating - j.review_scores_rating AS rating_change
    FROM june j JOIN sept s ON j.id = s.id WHERE s.last_scraped > j.last_scraped)
SELECT p.listing_id, from_date, to_date, point_latitude, point_longitude, count(d.date) AS days, round(sum(temp_mean_c), 9) / count(temp_mean_c) AS mean_temp_c,
       round(sum(precipitation_sum_mm), 9) AS precipitation_mm, count(*) FILTER (WHERE precipitation_sum_mm > 0) AS wet_days,
       round(sum(sunshine_duration_s / 3600), 9) AS sunshine_hours, rating_change
FROM periods p JOIN near n ON p.listing_id = n.listing_id
LEFT JOIN daily d ON d.latitude = point_latitude AND d.longitude = point_longitude AND d.date > from_date AND d.date <= to_date
GROUP BY ALL"""

EXPOSURE_CORRELATION_SQL = f"WITH exposure AS ({LISTING_WEATHER_EXPOSURE_SQL})\n" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS measure,
       CASE WHEN min({c}) < max({c}) AND min(rating_change) < max(rating_change) THEN corr({c}, CAST(rating_change AS DOUBLE)) END AS r,
       count(*) AS listings, count(DISTINCT {c}) AS distinct_values
FROM exposure WHERE rating_change IS NOT NULL AND {c} IS NOT NULL""" for c in EXPOSURES)

NEW_REVIEW_RATING_BY_WEATHER_SQL = f"""
WITH exposure AS ({LISTING_WEATHER_EXPOSURE_SQL}),
reviewed AS ({_snapshot_latest_sql()}
    SELECT j.id AS listing_id, s.number_of_reviews - j.number_of_reviews AS reviews,
           CAST(s.review_scores_rating AS DOUBLE) * s.number_of_reviews
           - CASE WHEN j.number_of_reviews = 0 THEN 0 ELSE CAST(j.review_scores_rating AS DOUBLE) * j.number_of_reviews END AS stars
    FROM june j JOIN sept s ON j.id = s.id
    WHERE j.number_of_reviews >= 0 AND j.number_of_reviews < s.number_of_reviews AND s.review_scores_rating IS NOT NULL
      AND (j.review_scores_rating IS NOT NULL OR j.number_of_reviews = 0))
SELECT point_latitude, point_longitude, from_date, to_date, count(*) AS listings, sum(reviews) AS new_reviews, sum(stars) / sum(reviews) AS new_review_rating,
       {", ".join(f"any_value({c}) AS {c}" for c in EXPOSURES)}
FROM exposure e JOIN reviewed r ON e.listing_id = r.listing_id
GROUP BY point_latitude, point_longitude, from_date, to_date"""
