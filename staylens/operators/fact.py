"""The listing fact, the star view over it, and key and plausibility checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.joins import bounded_broadcast
from staylens.functions.keys import keep_first
from staylens.operators.dimensions import STAR_CTES_SQL, date_parts, location_key, property_key
from staylens.operators.staging import fact_eligible
from staylens.schemas import (
    DATE_PART_COLUMNS,
    FACT_COLUMNS,
    HOST_COLUMNS,
    LISTING_COLUMNS,
    LOCATION_COLUMNS,
    PROPERTY_COLUMNS,
    SCORE_COLUMNS,
    WEATHER_MEASURES,
)

STAR_VIEW = "listing_star"


def dedupe_grain(eligible: DataFrame, keys: list[str]) -> DataFrame:
    """One staged row per ``keys``: from the newest snapshot file, then the greatest source_id."""
    cols = [*LISTING_COLUMNS, "source_id", "snapshot_date"]
    return keep_first(eligible.select(*cols), keys, [F.col("snapshot_date").desc(), F.col("source_id").desc()])


def latest_per_listing(eligible: DataFrame) -> DataFrame:
    """One staged row per listing id: greatest last_scraped, newest snapshot, greatest source_id."""
    cols = [*LISTING_COLUMNS, "source_id", "snapshot_date"]
    order = [F.col("last_scraped").desc(), F.col("snapshot_date").desc(), F.col("source_id").desc()]
    return keep_first(eligible.select(*cols), ["id"], order)


def attach_weather(rows: DataFrame, dim_weather: DataFrame) -> DataFrame:
    """Left join the weather of each row's scrape day: weather_id and the ten measures.

    The weather dimension holds at most one row per day, so it is broadcast and the
    listing rows never shuffle for it.
    """
    wx = bounded_broadcast(
        dim_weather.select("weather_id", F.col("weather_date").alias("last_scraped"), *WEATHER_MEASURES)
    )
    return rows.join(wx, "last_scraped", "left")


def _fact_columns() -> list:
    occupancy = (F.col("estimated_occupancy_l365d").cast("double") / F.lit(365.0)).alias("occupancy_rate")
    return [
        F.col("id").alias("listing_id"),
        "host_id",
        property_key().alias("property_id"),
        "room_type",
        location_key().alias("location_id"),
        "last_scraped",
        "weather_id",
        "price",
        "minimum_nights",
        "maximum_nights",
        "availability_365",
        occupancy,
        F.col("estimated_revenue_l365d").alias("estimated_revenue"),
        *SCORE_COLUMNS,
        "reviews_per_month",
        "has_availability",
        "instant_bookable",
        "number_of_reviews",
        "number_of_reviews_ltm",
    ]


def fact_projection(wide: DataFrame) -> DataFrame:
    """Fact columns of staged rows that carry weather_id.

    property_id and location_id are hashes of the row's own attributes, so they are
    computed in place instead of joined.
    """
    return wide.select(*_fact_columns())


def fact_listings(eligible: DataFrame, dim_weather: DataFrame) -> DataFrame:
    """One row per (listing, scrape date) with dimension keys and measures."""
    return fact_projection(attach_weather(dedupe_grain(eligible, ["id", "last_scraped"]), dim_weather))


def star_from_staged(wide: DataFrame, dim_host: DataFrame | None = None, hemisphere: str = "south",
                     weather: bool = True) -> DataFrame:
    """Star rows from staged rows, with their weather when ``weather`` (see ``attach_weather``).

    Property and location attributes are the row's own values (their keys hash
    exactly those values) and date parts are functions of last_scraped, so only the
    host dimension needs a join, and only when ``dim_host`` is given; without it the
    host attribute columns are left out. Without ``weather`` the weather key and
    measures are left out. The rows are the same as ``listing_star``'s.
    """
    rows = wide
    host_cols: list = []
    if dim_host is not None:
        renamed = dim_host.select("host_id", *[F.col(c).alias(f"_h_{c}") for c in HOST_COLUMNS if c != "host_id"])
        rows = rows.join(renamed, "host_id", "left")
        host_cols = [F.col(f"_h_{c}").alias(c) for c in HOST_COLUMNS if c != "host_id"]
    # Without weather the fact's weather_id (a plain column name in the list) is left out.
    fact_cols = [c for c in _fact_columns() if weather or not (isinstance(c, str) and c == "weather_id")]
    return rows.select(
        *fact_cols,
        *host_cols,
        *[c for c in PROPERTY_COLUMNS if c != "room_type"],
        *LOCATION_COLUMNS,
        *date_parts(F.col("last_scraped"), hemisphere),
        *(WEATHER_MEASURES if weather else ()),
    )


def latest_fact(fact: DataFrame) -> DataFrame:
    """Each listing's row with the greatest last_scraped (the fact grain makes it unique)."""
    return keep_first(fact, ["listing_id"], [F.col("last_scraped").desc()])


def listing_star(fact: DataFrame, dim_host: DataFrame | None, dim_property: DataFrame, dim_location: DataFrame,
                 dim_date: DataFrame, dim_weather: DataFrame, latest: bool = False,
                 register: bool = False) -> DataFrame:
    """The fact joined many-to-one to its five dimensions; never drops or multiplies a row.

    Without ``dim_host`` the host attributes and their join are left out.

    With ``latest`` the fact is cut to each listing's last scrape before joining, so the
    joins see one row per listing. Date and weather dimensions hold one row per day and
    are broadcast; host, property and location grow with the data and are left to
    Spark, which broadcasts them only when measured small and splits skewed hosts.
    """
    rows = latest_fact(fact) if latest else fact
    prop = dim_property.select("property_id", *[c for c in PROPERTY_COLUMNS if c != "room_type"])
    loc = dim_location.select("location_id", *LOCATION_COLUMNS)
    cal = bounded_broadcast(dim_date.select(F.col("full_date").alias("last_scraped"), *DATE_PART_COLUMNS))
    wx = bounded_broadcast(dim_weather.select("weather_id", *WEATHER_MEASURES))
    host_columns = [c for c in HOST_COLUMNS if c != "host_id"] if dim_host is not None else []
    star = (
        (rows if dim_host is None else rows.join(dim_host.select(*HOST_COLUMNS), "host_id", "left"))
        .join(prop, "property_id", "left")
        .join(loc, "location_id", "left")
        .join(cal, "last_scraped", "left")
        .join(wx, "weather_id", "left")
    )
    out = star.select(
        *FACT_COLUMNS,
        *host_columns,
        *[c for c in PROPERTY_COLUMNS if c != "room_type"],
        *LOCATION_COLUMNS,
        *DATE_PART_COLUMNS,
        *WEATHER_MEASURES,
    )
    if register:
        out.createOrReplaceTempView(STAR_VIEW)
    return out


def check_keys(staged: DataFrame, fact: DataFrame, dims: dict[str, tuple[DataFrame, list[str]]],
               dim_host: DataFrame) -> DataFrame:
    """Key violations as (table_name, check_name, violations); 0 when clean.

    ``dims`` maps each dimension name to (table, key columns). Every count is one
    aggregate or one anti join; nothing is collected.
    """
    s = staged.agg(
        F.count_if(F.col("id").isNull()).alias("null_id"),
        F.count_if(F.col("id").isNotNull() & F.col("last_scraped").isNull()).alias("null_last_scraped"),
        (F.count_if(F.col("id").isNotNull() & F.col("last_scraped").isNotNull())
         - F.count_distinct(F.when(F.col("id").isNotNull() & F.col("last_scraped").isNotNull(),
                                  F.struct("id", "last_scraped")))
         ).alias("duplicate_grain"),
    )
    staged_rows = s.selectExpr(
        "stack(3, 'null_id', null_id, 'null_last_scraped', null_last_scraped, "
        "'duplicate_grain', duplicate_grain) as (check_name, violations)"
    ).select(F.lit("stage_listings").alias("table_name"), "check_name", "violations")

    f = fact.agg(
        (F.count(F.lit(1)) - F.count_distinct(F.struct("listing_id", "last_scraped"))).alias("duplicate_key"),
        F.count_if(F.col("listing_id").isNull() | F.col("last_scraped").isNull()).alias("null_key"),
        F.count_if(F.col("host_id").isNull()).alias("null_host"),
        F.count_if(F.col("weather_id").isNull()).alias("no_weather"),
    )
    fact_counts = f.selectExpr(
        "stack(4, 'duplicate_key', duplicate_key, 'null_key', null_key, 'null_host', null_host, "
        "'no_weather', no_weather) as (check_name, violations)"
    )
    orphans = (
        fact.filter(F.col("host_id").isNotNull()).select("host_id")
        .join(dim_host.select("host_id"), "host_id", "left_anti")
        .agg(F.lit("orphan_host").alias("check_name"), F.count(F.lit(1)).alias("violations"))
    )
    fact_rows = fact_counts.unionByName(orphans).select(
        F.lit("fact_listings").alias("table_name"), "check_name", "violations"
    )

    dim_rows = [
        table.agg((F.count(F.lit(1)) - F.count_distinct(F.struct(*keys))).alias("violations")).select(
            F.lit(name).alias("table_name"), F.lit("duplicate_key").alias("check_name"), "violations"
        )
        for name, (table, keys) in dims.items()
    ]
    parts = [staged_rows, fact_rows, *dim_rows]
    out = reduce(DataFrame.unionByName, parts)
    return out.select("table_name", "check_name", F.col("violations").cast("bigint"))


def reconcile_rows(listing_snapshots: DataFrame, listing_files: DataFrame, staged: DataFrame) -> DataFrame:
    """Per file: its landed rows, each counted as rejected, quarantined, superseded or kept in the fact.

    A row is rejected with its file, quarantined without an id or scrape date, and
    superseded when the fact keeps another copy of its listing and scrape date.
    """
    landed = listing_snapshots.groupBy("source_id").agg(F.count(F.lit(1)).alias("landed_rows"))
    usable = F.col("id").isNotNull() & F.col("last_scraped").isNotNull()
    loaded = staged.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("loaded"), F.count_if(usable).alias("usable"))
    kept = dedupe_grain(fact_eligible(staged), ["id", "last_scraped"]).groupBy("source_id").agg(
        F.count(F.lit(1)).alias("fact_rows"))
    counts = (
        listing_files.select("source_id").join(landed, "source_id", "full")
        .join(loaded, "source_id", "left").join(kept, "source_id", "left").fillna(0)
    )
    return counts.select(
        "source_id", "landed_rows",
        (F.col("landed_rows") - F.col("loaded")).alias("rejected_rows"),
        (F.col("loaded") - F.col("usable")).alias("quarantined_rows"),
        (F.col("usable") - F.col("fact_rows")).alias("superseded_rows"),
        "fact_rows",
    )


def listing_plausibility_checks(fact: DataFrame) -> DataFrame:
    """Fact rows whose values contradict each other: one row per failed rule.

    Each rule is judged only when its values are present.
    """
    rules = [
        ("nights_order", F.col("minimum_nights") > F.col("maximum_nights")),
        ("availability_range", ~F.col("availability_365").between(0, 365)),
        ("reviews_ltm_within_total", F.col("number_of_reviews_ltm") > F.col("number_of_reviews")),
        ("occupancy_range", ~F.col("occupancy_rate").between(0.0, 1.0)),
        ("scores_without_reviews",
         (F.col("number_of_reviews") == 0) & F.col("review_scores_rating").isNotNull()),
        ("price_positive", F.col("price") <= 0),
    ]
    failed = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules])
    return (
        fact.select("listing_id", "last_scraped", F.explode(F.array_compact(failed)).alias("rule"))
    )


# Reference SQL (DuckDB dialect) for the fact, the star and the checks; the star
# CTEs are defined with the dimensions.

FACT_LISTINGS_SQL = STAR_CTES_SQL + "\nSELECT * FROM fact"

LISTING_STAR_SQL = STAR_CTES_SQL + "\nSELECT * FROM star"

LISTING_ROW_RECONCILIATION_SQL = STAR_CTES_SQL + """
SELECT source_id, landed_rows, landed_rows - loaded AS rejected_rows, loaded - usable AS quarantined_rows,
       usable - fact_rows AS superseded_rows, fact_rows
FROM (
    SELECT f.source_id,
           (SELECT count(*) FROM listing_snapshots s WHERE s.source_id = f.source_id) AS landed_rows,
           (SELECT count(*) FROM staged s WHERE s.source_id = f.source_id) AS loaded,
           (SELECT count(*) FROM eligible s WHERE s.source_id = f.source_id) AS usable,
           (SELECT count(*) FROM fact_rows s WHERE s.source_id = f.source_id) AS fact_rows
    FROM (SELECT source_id FROM listing_files UNION SELECT source_id FROM listing_snapshots) f
)"""

LISTING_PLAUSIBILITY_CHECKS_SQL = STAR_CTES_SQL + """
SELECT listing_id, last_scraped, rule FROM (
    SELECT listing_id, last_scraped, 'nights_order' AS rule FROM fact WHERE minimum_nights > maximum_nights
    UNION ALL SELECT listing_id, last_scraped, 'availability_range' FROM fact
        WHERE availability_365 < 0 OR availability_365 > 365
    UNION ALL SELECT listing_id, last_scraped, 'reviews_ltm_within_total' FROM fact
        WHERE number_of_reviews_ltm > number_of_reviews
    UNION ALL SELECT listing_id, last_scraped, 'occupancy_range' FROM fact
        WHERE occupancy_rate < 0 OR occupancy_rate > 1
    UNION ALL SELECT listing_id, last_scraped, 'scores_without_reviews' FROM fact
        WHERE number_of_reviews = 0 AND review_scores_rating IS NOT NULL
    UNION ALL SELECT listing_id, last_scraped, 'price_positive' FROM fact WHERE price <= 0
)"""

CHECK_KEYS_SQL = STAR_CTES_SQL + """
SELECT 'stage_listings' AS table_name, 'null_id' AS check_name, count(*) FILTER (WHERE id IS NULL) AS violations
FROM staged
UNION ALL SELECT 'stage_listings', 'null_last_scraped', count(*) FILTER (WHERE id IS NOT NULL AND last_scraped IS NULL)
FROM staged
UNION ALL SELECT 'stage_listings', 'duplicate_grain', (SELECT count(*) FROM eligible)
    - (SELECT count(*) FROM (SELECT DISTINCT id, last_scraped FROM eligible))
UNION ALL SELECT 'fact_listings', 'duplicate_key', (SELECT count(*) FROM fact)
    - (SELECT count(*) FROM (SELECT DISTINCT listing_id, last_scraped FROM fact))
UNION ALL SELECT 'fact_listings', 'null_key', count(*) FILTER (WHERE listing_id IS NULL OR last_scraped IS NULL)
FROM fact
UNION ALL SELECT 'fact_listings', 'null_host', count(*) FILTER (WHERE host_id IS NULL) FROM fact
UNION ALL SELECT 'fact_listings', 'orphan_host', count(*) FROM fact f
    WHERE f.host_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_host h WHERE h.host_id = f.host_id)
UNION ALL SELECT 'fact_listings', 'no_weather', count(*) FILTER (WHERE weather_id IS NULL) FROM fact
UNION ALL SELECT 'dim_host', 'duplicate_key', count(*) - count(DISTINCT host_id) FROM dim_host
UNION ALL SELECT 'dim_property', 'duplicate_key', count(*) - (SELECT count(*) FROM (
    SELECT DISTINCT property_type, room_type, accommodates, bathrooms_text, bedrooms, beds FROM dim_property))
FROM dim_property
UNION ALL SELECT 'dim_location', 'duplicate_key', count(*) - (SELECT count(*) FROM (
    SELECT DISTINCT neighbourhood_cleansed, neighbourhood_group_cleansed, latitude, longitude FROM dim_location))
FROM dim_location
UNION ALL SELECT 'dim_date', 'duplicate_key', count(*) - count(DISTINCT full_date) FROM dim_date
UNION ALL SELECT 'dim_weather', 'duplicate_key', count(*) - count(DISTINCT weather_date) FROM dim_weather"""
