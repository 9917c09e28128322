"""Comparisons between two listing snapshots (by default June and September 2025).

Each listing's record in each snapshot is found in one aggregation by id: ``max_by``
picks the latest row among that snapshot's rows (a null ordering skips the others),
so both records arrive in one row per listing after a single, map-side combined
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.operators.staging import LISTING_CTES_SQL
from staylens.schemas import JUNE_SNAPSHOT, LISTING_COLUMNS, SEPTEMBER_SNAPSHOT


def _in_snapshot(day: str) -> Column:
    return F.col("snapshot_date") == F.lit(day).cast("date")


def _listing_order() -> Column:
    """Latest staged row of a listing: last_scraped, then snapshot_date and source_id."""
    return F.struct("last_scraped", "snapshot_date", "source_id")


def snapshot_records(eligible: DataFrame, cols: list[str], key: str = "id",
                     order: Column | None = None, june: str = JUNE_SNAPSHOT,
                     september: str = SEPTEMBER_SNAPSHOT) -> DataFrame:
    """Per ``key``: its latest row's ``cols`` in each snapshot (june, sept) and over all rows (latest).

    Each is a struct, null when the key has no row in that snapshot.
    """
    order = order if order is not None else _listing_order()
    values = F.struct(*cols)
    return eligible.groupBy(key).agg(
        F.max_by(values, F.when(_in_snapshot(june), order)).alias("june"),
        F.max_by(values, F.when(_in_snapshot(september), order)).alias("sept"),
        F.max_by(values, order).alias("latest"),
    )


def snapshot_listing_churn(eligible: DataFrame, june: str = JUNE_SNAPSHOT,
                           september: str = SEPTEMBER_SNAPSHOT) -> DataFrame:
    """Per neighbourhood (of each listing's latest row): listings kept, added and removed."""
    rec = snapshot_records(eligible, ["neighbourhood_cleansed"], june=june, september=september)
    in_june, in_sept = F.col("june").isNotNull(), F.col("sept").isNotNull()
    return rec.groupBy(F.col("latest.neighbourhood_cleansed").alias("neighbourhood_cleansed")).agg(
        F.count_if(in_june & in_sept).cast("bigint").alias("kept"),
        F.count_if(~in_june & in_sept).cast("bigint").alias("added"),
        F.count_if(in_june & ~in_sept).cast("bigint").alias("removed"),
    )


def price_change_by_neighbourhood(eligible: DataFrame, june: str = JUNE_SNAPSHOT,
                                  september: str = SEPTEMBER_SNAPSHOT) -> DataFrame:
    """Median and mean relative price change (sept / june - 1) per neighbourhood of the September row."""
    rec = snapshot_records(eligible, ["price", "neighbourhood_cleansed"], june=june, september=september)
    p0, p1 = F.col("june.price"), F.col("sept.price")
    changes = rec.filter(p0.isNotNull() & p1.isNotNull() & (p0 > 0)).select(
        F.col("sept.neighbourhood_cleansed").alias("neighbourhood_cleansed"),
        (p1.cast("double") / p0.cast("double") - 1.0).alias("change"),
    )
    return changes.groupBy("neighbourhood_cleansed").agg(
        F.count(F.lit(1)).cast("bigint").alias("listings"),
        F.avg("change").alias("mean_change"),
        F.percentile("change", 0.5).alias("median_change"),
    )


def review_growth(eligible: DataFrame, june: str = JUNE_SNAPSHOT, september: str = SEPTEMBER_SNAPSHOT) -> DataFrame:
    """Reviews gained between snapshots by listings present in both, per September neighbourhood."""
    rec = snapshot_records(eligible, ["number_of_reviews", "neighbourhood_cleansed"], june=june, september=september)
    r0, r1 = F.col("june.number_of_reviews"), F.col("sept.number_of_reviews")
    both = rec.filter(r0.isNotNull() & r1.isNotNull())
    per = both.groupBy(F.col("sept.neighbourhood_cleansed").alias("neighbourhood_cleansed")).agg(
        F.count(F.lit(1)).cast("bigint").alias("listings"),
        F.sum(r0).cast("bigint").alias("june_reviews"),
        F.sum(r1).cast("bigint").alias("sept_reviews"),
    )
    return per.withColumn("gained", F.col("sept_reviews") - F.col("june_reviews"))


def neighbourhood_rating_change(eligible: DataFrame, june: str = JUNE_SNAPSHOT,
                                september: str = SEPTEMBER_SNAPSHOT) -> DataFrame:
    """Mean overall rating per neighbourhood in each snapshot, and the change."""
    rec = snapshot_records(eligible, ["review_scores_rating", "neighbourhood_cleansed"], june=june,
                           september=september)
    rows = rec.select(F.explode(F.array(
        F.struct(F.lit("june").alias("snap"), F.col("june").alias("r")),
        F.struct(F.lit("sept").alias("snap"), F.col("sept").alias("r")),
    )).alias("e")).filter(F.col("e.r").isNotNull()).select(
        "e.snap", F.col("e.r.neighbourhood_cleansed").alias("neighbourhood_cleansed"),
        F.col("e.r.review_scores_rating").cast("double").alias("rating"),
    )
    j, s = F.col("snap") == "june", F.col("snap") == "sept"
    per = rows.groupBy("neighbourhood_cleansed").agg(
        F.count_if(j & F.col("rating").isNotNull()).cast("bigint").alias("june_rated"),
        F.count_if(s & F.col("rating").isNotNull()).cast("bigint").alias("sept_rated"),
        F.avg(F.when(j, F.col("rating"))).alias("june_mean"),
        F.avg(F.when(s, F.col("rating"))).alias("sept_mean"),
    )
    return per.withColumn("change", F.col("sept_mean") - F.col("june_mean"))


def host_attribute_changes(eligible: DataFrame, june: str = JUNE_SNAPSHOT,
                           september: str = SEPTEMBER_SNAPSHOT) -> DataFrame:
    """Hosts whose superhost flag, response time or listing count differ between snapshots.

    A host's record in a snapshot is the host columns of its latest row there
    (last_scraped, then id). Null differs from a value; null equals null.
    """
    hosted = eligible.filter(F.col("host_id").isNotNull())
    order = F.struct("last_scraped", "id")
    rec = snapshot_records(hosted, ["host_is_superhost", "host_response_time", "host_listings_count"],
                           key="host_id", order=order, june=june, september=september)
    both = rec.filter(F.col("june").isNotNull() & F.col("sept").isNotNull())
    differs = (
        ~F.col("june.host_is_superhost").eqNullSafe(F.col("sept.host_is_superhost"))
        | ~F.col("june.host_response_time").eqNullSafe(F.col("sept.host_response_time"))
        | ~F.col("june.host_listings_count").eqNullSafe(F.col("sept.host_listings_count"))
    )
    return both.filter(differs).select(
        "host_id",
        F.col("june.host_is_superhost").alias("june_superhost"),
        F.col("sept.host_is_superhost").alias("sept_superhost"),
        F.col("june.host_response_time").alias("june_response_time"),
        F.col("sept.host_response_time").alias("sept_response_time"),
        F.col("june.host_listings_count").alias("june_listings_count"),
        F.col("sept.host_listings_count").alias("sept_listings_count"),
    )


def snapshot_counts(listing_files: DataFrame, file_outcomes: DataFrame, staged: DataFrame) -> DataFrame:
    """Per snapshot date: landed files, loaded files, loaded rows, distinct listings and hosts."""
    files = file_outcomes.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("files"),
        F.count_if("loaded").cast("bigint").alias("loaded_files"),
    )
    rows = staged.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_distinct("id").cast("bigint").alias("listings"),
        F.count_distinct("host_id").cast("bigint").alias("hosts"),
    )
    return files.join(rows, "snapshot_date", "left").select(
        "snapshot_date", "files", "loaded_files",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_rows", "listings", "hosts")],
    )



def listing_lifecycle(wide_fact: DataFrame) -> DataFrame:
    """Per listing, over its fact rows: first and last scrape, scrapes, snapshots present,
    distinct non-null prices and distinct hosts, a history of the listing across snapshots.

    ``wide_fact`` holds one staged row per (listing, scrape date) with its snapshot_date.
    One map-side combined aggregation by listing; the distinct counts are partial per
    (listing, value) before the shuffle.
    """
    return wide_fact.groupBy(F.col("id").alias("listing_id")).agg(
        F.min("last_scraped").alias("first_scraped"),
        F.max("last_scraped").alias("last_scraped"),
        F.count(F.lit(1)).cast("bigint").alias("scrapes"),
        F.count_distinct("snapshot_date").cast("bigint").alias("snapshots"),
        F.count_distinct("price").cast("bigint").alias("distinct_prices"),
        F.count_distinct("host_id").cast("bigint").alias("distinct_hosts"),
    )

# Reference SQL (DuckDB dialect) over the staging reference CTEs.

def _snapshot_latest_sql(extra: str = "") -> str:
    return LISTING_CTES_SQL + f"""
, snap AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id, snapshot_date
                                     ORDER BY last_scraped DESC, source_id DESC,
                                              {", ".join(f"{c} DESC NULLS LAST" for c in LISTING_COLUMNS)}) AS rn
        FROM eligible WHERE snapshot_date IN (DATE '{JUNE_SNAPSHOT}', DATE '{SEPTEMBER_SNAPSHOT}')) WHERE rn = 1
),
june AS (SELECT * FROM snap WHERE snapshot_date = DATE '{JUNE_SNAPSHOT}'),
sept AS (SELECT * FROM snap WHERE snapshot_date = DATE '{SEPTEMBER_SNAPSHOT}'){extra}"""


SNAPSHOT_LISTING_CHURN_SQL = _snapshot_latest_sql() + """
SELECT l.neighbourhood_cleansed,
       count(*) FILTER (WHERE j.id IS NOT NULL AND s.id IS NOT NULL) AS kept,
       count(*) FILTER (WHERE j.id IS NULL AND s.id IS NOT NULL) AS added,
       count(*) FILTER (WHERE j.id IS NOT NULL AND s.id IS NULL) AS removed
FROM latest_rows l LEFT JOIN june j ON l.id = j.id LEFT JOIN sept s ON l.id = s.id
GROUP BY l.neighbourhood_cleansed"""

PRICE_CHANGE_BY_NEIGHBOURHOOD_SQL = _snapshot_latest_sql() + """
SELECT neighbourhood_cleansed, count(*) AS listings, avg(change) AS mean_change, median(change) AS median_change
FROM (SELECT s.neighbourhood_cleansed, CAST(s.price AS DOUBLE) / CAST(j.price AS DOUBLE) - 1 AS change
      FROM june j JOIN sept s ON j.id = s.id
      WHERE j.price IS NOT NULL AND s.price IS NOT NULL AND j.price > 0)
GROUP BY neighbourhood_cleansed"""

REVIEW_GROWTH_SQL = _snapshot_latest_sql() + """
SELECT neighbourhood_cleansed, listings, june_reviews, sept_reviews, sept_reviews - june_reviews AS gained FROM (
    SELECT s.neighbourhood_cleansed, count(*) AS listings, sum(j.number_of_reviews) AS june_reviews,
           sum(s.number_of_reviews) AS sept_reviews
    FROM june j JOIN sept s ON j.id = s.id
    WHERE j.number_of_reviews IS NOT NULL AND s.number_of_reviews IS NOT NULL
    GROUP BY s.neighbourhood_cleansed)"""

NEIGHBOURHOOD_RATING_CHANGE_SQL = _snapshot_latest_sql() + """
SELECT neighbourhood_cleansed, june_rated, sept_rated, june_mean, sept_mean, sept_mean - june_mean AS change FROM (
    SELECT neighbourhood_cleansed,
           count(review_scores_rating) FILTER (WHERE snap = 'june') AS june_rated,
           count(review_scores_rating) FILTER (WHERE snap = 'sept') AS sept_rated,
           avg(CAST(review_scores_rating AS DOUBLE)) FILTER (WHERE snap = 'june') AS june_mean,
           avg(CAST(review_scores_rating AS DOUBLE)) FILTER (WHERE snap = 'sept') AS sept_mean
    FROM (SELECT 'june' AS snap, neighbourhood_cleansed, review_scores_rating FROM june
          UNION ALL SELECT 'sept', neighbourhood_cleansed, review_scores_rating FROM sept)
    GROUP BY neighbourhood_cleansed)"""

HOST_ATTRIBUTE_CHANGES_SQL = LISTING_CTES_SQL + f"""
, host_snap AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT host_id, snapshot_date, host_is_superhost, host_response_time, host_listings_count,
               row_number() OVER (PARTITION BY host_id, snapshot_date ORDER BY last_scraped DESC, id DESC,
                   {", ".join(f"{c} DESC NULLS LAST" for c in [*LISTING_COLUMNS, "source_id"])}) AS rn
        FROM eligible WHERE host_id IS NOT NULL) WHERE rn = 1
)
SELECT j.host_id, j.host_is_superhost AS june_superhost, s.host_is_superhost AS sept_superhost,
       j.host_response_time AS june_response_time, s.host_response_time AS sept_response_time,
       j.host_listings_count AS june_listings_count, s.host_listings_count AS sept_listings_count
FROM host_snap j JOIN host_snap s ON j.host_id = s.host_id
WHERE j.snapshot_date = DATE '{JUNE_SNAPSHOT}' AND s.snapshot_date = DATE '{SEPTEMBER_SNAPSHOT}'
  AND (j.host_is_superhost IS DISTINCT FROM s.host_is_superhost
       OR j.host_response_time IS DISTINCT FROM s.host_response_time
       OR j.host_listings_count IS DISTINCT FROM s.host_listings_count)"""

SNAPSHOT_COUNTS_SQL = LISTING_CTES_SQL + """
, files AS (
    SELECT f.snapshot_date, count(*) AS files, count(l.source_id) AS loaded_files
    FROM listing_files f LEFT JOIN loaded_files l ON f.source_id = l.source_id GROUP BY f.snapshot_date
),
loaded_rows AS (
    SELECT snapshot_date, count(*) AS n_rows, count(DISTINCT id) AS listings, count(DISTINCT host_id) AS hosts
    FROM staged GROUP BY snapshot_date
)
SELECT f.snapshot_date, f.files, f.loaded_files, coalesce(r.n_rows, 0) AS n_rows,
       coalesce(r.listings, 0) AS listings, coalesce(r.hosts, 0) AS hosts
FROM files f LEFT JOIN loaded_rows r ON f.snapshot_date = r.snapshot_date"""

LISTING_LIFECYCLE_SQL = LISTING_CTES_SQL + """
SELECT id AS listing_id, min(last_scraped) AS first_scraped, max(last_scraped) AS last_scraped, count(*) AS scrapes,
       count(DISTINCT snapshot_date) AS snapshots, count(DISTINCT price) AS distinct_prices,
       count(DISTINCT host_id) AS distinct_hosts
FROM fact_rows GROUP BY id"""
