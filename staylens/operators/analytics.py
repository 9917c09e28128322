"""Dashboard analytics over current listings (one row per listing, its last scrape).

Every function takes star rows and returns a small aggregate. Aggregations are
partial on the map side, so a neighbourhood or host holding a large share of the
listings never sends its rows through the shuffle one by one. Windows appear only
over already-aggregated results (one row per neighbourhood, host or band).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.operators.dimensions import STAR_CTES_SQL
from staylens.schemas import SCORE_COLUMNS


def _mean(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.avg(col.cast("double"))


def neighbourhood_distribution(latest: DataFrame) -> DataFrame:
    """Per neighbourhood: listings, distinct hosts, and its share of all current listings."""
    per = latest.groupBy("neighbourhood_cleansed").agg(
        F.count(F.lit(1)).alias("listings"), F.count_distinct("host_id").alias("hosts")
    )
    total = F.sum("listings").over(Window.partitionBy())
    return per.select(
        "neighbourhood_cleansed",
        F.col("listings").cast("bigint"),
        F.col("hosts").cast("bigint"),
        (F.col("listings") / total).cast("double").alias("share"),
    )


def neighbourhood_quality(latest: DataFrame, min_rated: int = 1) -> DataFrame:
    """Neighbourhoods ranked by mean overall rating, with the mean of every review score.

    Only neighbourhoods with at least ``min_rated`` rated listings are kept; equal
    means (rounded to 6 places) share a dense rank.
    """
    names = ["rating", "accuracy", "cleanliness", "checkin", "communication", "location", "value"]
    per = latest.groupBy("neighbourhood_cleansed").agg(
        F.count("review_scores_rating").cast("bigint").alias("rated"),
        *[_mean(c).alias(f"mean_{n}") for c, n in zip(SCORE_COLUMNS, names)],
    ).filter(F.col("rated") >= min_rated)
    rank = F.dense_rank().over(Window.orderBy(F.round("mean_rating", 6).desc_nulls_last()))
    return per.withColumn("rank", rank.cast("int"))


def rollup_profile(latest: DataFrame, *by: str) -> DataFrame:
    """Counts and mean price, occupancy, revenue and rating for a rollup over ``by``.

    lvl is ``grouping_id()``: 0 for the finest groups, then one bit per rolled-up
    attribute from the right (for two attributes: 1 for subtotals of the first, 3 for
    the grand total), so null attribute values stay distinguishable from subtotals.
    """
    return latest.rollup(*by).agg(
        F.grouping_id().cast("int").alias("lvl"),
        F.count(F.lit(1)).cast("bigint").alias("listings"),
        _mean("price").alias("mean_price"),
        _mean("occupancy_rate").alias("mean_occupancy_rate"),
        _mean("estimated_revenue").alias("mean_revenue"),
        _mean("review_scores_rating").alias("mean_rating"),
    ).select(*by, "lvl", "listings", "mean_price", "mean_occupancy_rate", "mean_revenue", "mean_rating")


def segment_profile(latest: DataFrame, by: tuple[str, ...] = ("room_type", "property_type")) -> DataFrame:
    """Current supply by any dimension attributes (room type, then property type by default), with subtotals."""
    return rollup_profile(latest, *by)


def neighbourhood_group_rollup(latest: DataFrame) -> DataFrame:
    """Current supply by neighbourhood group, then neighbourhood, with subtotals."""
    return rollup_profile(latest, "neighbourhood_group_cleansed", "neighbourhood_cleansed")


def top_hosts_by_listings(latest: DataFrame, dim_host: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` hosts with most current listings (ties: smaller host_id), ranked 1..k.

    Hosts are aggregated without their attributes; only the k winners are joined to
    the host dimension for their names, with the k-row side broadcast.
    """
    per = latest.filter(F.col("host_id").isNotNull()).groupBy("host_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("listings"),
        F.count_distinct("neighbourhood_cleansed").cast("bigint").alias("neighbourhoods"),
        _mean("price").alias("mean_price"),
        _mean("review_scores_rating").alias("mean_rating"),
    )
    top = per.orderBy(F.col("listings").desc(), F.col("host_id").asc()).limit(k)
    named = dim_host.select("host_id", "host_name").join(F.broadcast(top), "host_id", "inner")
    rank = F.row_number().over(Window.orderBy(F.col("listings").desc(), F.col("host_id").asc()))
    return named.select(
        rank.cast("int").alias("rank"), "host_id", "host_name", "listings", "neighbourhoods", "mean_price", "mean_rating"
    )


def superhost_rating_gap(latest: DataFrame) -> DataFrame:
    """Per neighbourhood: mean rating of superhost and other rated listings, and the gap."""
    rated = latest.filter(F.col("review_scores_rating").isNotNull())
    r = F.col("review_scores_rating").cast("double")
    sup = F.col("host_is_superhost")
    per = rated.groupBy("neighbourhood_cleansed").agg(
        F.count_if(sup).cast("bigint").alias("super_n"),
        F.count_if(~sup).cast("bigint").alias("other_n"),
        F.avg(F.when(sup, r)).alias("super_mean"),
        F.avg(F.when(~sup, r)).alias("other_mean"),
    )
    return per.withColumn("gap", F.col("super_mean") - F.col("other_mean"))


def room_type_mix(latest: DataFrame) -> DataFrame:
    """Per neighbourhood and room type: listings and share of the neighbourhood's listings."""
    per = latest.groupBy("neighbourhood_cleansed", "room_type").agg(F.count(F.lit(1)).cast("bigint").alias("listings"))
    hood_total = F.sum("listings").over(Window.partitionBy("neighbourhood_cleansed"))
    return per.withColumn("share", (F.col("listings") / hood_total).cast("double"))


PORTFOLIO_BANDS = (("1", 1, 1), ("2-5", 2, 5), ("6-20", 6, 20), ("21+", 21, None))


def multi_listing_hosts(latest: DataFrame) -> DataFrame:
    """Hosts and listings per portfolio-size band ('1', '2-5', '6-20', '21+'), all four always present."""
    sizes = latest.filter(F.col("host_id").isNotNull()).groupBy("host_id").agg(F.count(F.lit(1)).alias("n"))
    aggs = []
    for label, lo, hi in PORTFOLIO_BANDS:
        inside = F.col("n") >= lo if hi is None else F.col("n").between(lo, hi)
        aggs += [F.count_if(inside).alias(f"h{lo}"), F.coalesce(F.sum(F.when(inside, F.col("n"))), F.lit(0)).alias(f"l{lo}")]
    wide = sizes.agg(*aggs, F.coalesce(F.sum("n"), F.lit(0)).alias("total"))
    parts = ", ".join(f"'{label}', h{lo}, l{lo}" for label, lo, _ in PORTFOLIO_BANDS)
    long = wide.selectExpr(f"stack({len(PORTFOLIO_BANDS)}, {parts}) as (band, hosts, listings)", "total")
    return long.select(
        "band", F.col("hosts").cast("bigint"), F.col("listings").cast("bigint"),
        F.try_divide(F.col("listings").cast("double"), F.col("total").cast("double")).alias("share"),
    )


def neighbourhood_price_stats(latest: DataFrame) -> DataFrame:
    """Exact price distribution per neighbourhood: n, min, quartiles (linear interpolation), max, mean.

    ``percentile`` keeps one counter per distinct price and merges them across tasks,
    so its memory follows the number of distinct prices, not of listings.
    """
    priced = latest.filter(F.col("price").isNotNull())
    per = priced.groupBy("neighbourhood_cleansed").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.min("price").alias("min_price"),
        F.percentile(F.col("price"), [0.25, 0.5, 0.75]).alias("q"),
        F.max("price").alias("max_price"),
        _mean("price").alias("mean_price"),
    )
    return per.select(
        "neighbourhood_cleansed", "n", "min_price",
        F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"),
        "max_price", "mean_price",
    )


def approx_price_quantiles(latest: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate price quartiles per neighbourhood in one bounded pass.

    Each value is a price of the group whose rank is within n/accuracy of the exact
    one; the sketch size is fixed by ``accuracy``, whatever the group size.
    """
    priced = latest.filter(F.col("price").isNotNull())
    per = priced.groupBy("neighbourhood_cleansed").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy).alias("q"),
    )
    return per.select(
        "neighbourhood_cleansed", "n",
        *[F.col("q")[i].cast("double").alias(name) for i, name in enumerate(("q1", "median", "q3"))],
    )


def approx_distinct_hosts(fact_rows: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct hosts per neighbourhood from mergeable HLL sketches.

    One sketch per neighbourhood and scrape date is built first, then the sketches are
    unioned per neighbourhood: the same sketches merge across snapshots or runs
    without rereading rows.
    """
    hosted = fact_rows.filter(F.col("host_id").isNotNull())
    partial = hosted.groupBy("neighbourhood_cleansed", "last_scraped").agg(
        F.count(F.lit(1)).alias("n"), F.hll_sketch_agg("host_id", lg_config_k).alias("sketch")
    )
    return partial.groupBy("neighbourhood_cleansed").agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("bigint").alias("hosts_estimate"),
    )


def listing_density_grid(latest: DataFrame) -> DataFrame:
    """Listings and mean price per 0.01-degree cell (floor of the coordinate times 100)."""
    located = latest.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    cells = located.select(
        F.floor(F.col("latitude") * 100).cast("bigint").alias("cell_lat"),
        F.floor(F.col("longitude") * 100).cast("bigint").alias("cell_lon"),
        "price",
    )
    return cells.groupBy("cell_lat", "cell_lon").agg(
        F.count(F.lit(1)).cast("bigint").alias("listings"), _mean("price").alias("mean_price")
    )


def host_tenure_quality(latest: DataFrame) -> DataFrame:
    """Listings, rated listings and mean rating by the year the host joined."""
    return latest.groupBy(F.year("host_since").cast("int").alias("since_year")).agg(
        F.count(F.lit(1)).cast("bigint").alias("listings"),
        F.count("review_scores_rating").cast("bigint").alias("rated"),
        _mean("review_scores_rating").alias("mean_rating"),
    )


def minimum_stay_profile(latest: DataFrame, long_stay_nights: int = 30) -> DataFrame:
    """Per neighbourhood: share of listings that only take stays of ``long_stay_nights`` or more."""
    known = latest.filter(F.col("minimum_nights").isNotNull())
    per = known.groupBy("neighbourhood_cleansed").agg(
        F.count(F.lit(1)).cast("bigint").alias("listings"),
        F.count_if(F.col("minimum_nights") >= long_stay_nights).cast("bigint").alias("long_stay"),
    )
    return per.withColumn("share", (F.col("long_stay") / F.col("listings")).cast("double"))


def response_time_quality(latest: DataFrame) -> DataFrame:
    """Mean rating and communication score by host response time category."""
    return latest.groupBy("host_response_time").agg(
        F.count(F.lit(1)).cast("bigint").alias("listings"),
        F.count("review_scores_rating").cast("bigint").alias("rated"),
        _mean("review_scores_rating").alias("mean_rating"),
        _mean("review_scores_communication").alias("mean_communication"),
    )


def stratified_listing_sample(latest: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample with the same fraction in every neighbourhood.

    Each listing is kept when a seeded hash of its id falls below ``fraction``: the
    decision depends on the listing alone, not on partitioning or row order, so the
    same seed and input give the same sample in any run or cluster.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    mask = (1 << 53) - 1
    u = F.xxhash64(F.lit(seed), F.col("listing_id")).bitwiseAND(F.lit(mask)).cast("double") / float(1 << 53)
    return latest.filter(u < F.lit(fraction)).select(
        "listing_id", "neighbourhood_cleansed", "price", "review_scores_rating"
    )


def rating_by_scrape_day_weather(star: DataFrame) -> DataFrame:
    """Mean rating of rows scraped on wet days, dry days and days without weather."""
    p = F.col("precipitation_sum_mm")
    kind = F.when(p > 0, F.lit("wet")).when(p == 0, F.lit("dry")).otherwise(F.lit("unknown"))
    return star.groupBy(kind.alias("day_kind")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count("review_scores_rating").cast("bigint").alias("rated"),
        _mean("review_scores_rating").alias("mean_rating"),
        F.count_distinct("last_scraped").cast("bigint").alias("distinct_dates"),
    )


def scrape_day_weather_context(fact: DataFrame, dim_weather: DataFrame) -> DataFrame:
    """Per scrape date: fact rows, mean rating, and that day's weather (null when none).

    The fact is aggregated to one row per date first; the weather dimension (one row
    per day) is then joined to that small result.
    """
    per = fact.groupBy("last_scraped").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"), _mean("review_scores_rating").alias("mean_rating")
    )
    wx = dim_weather.select(
        F.col("weather_date").alias("last_scraped"), "temp_mean_c", "precipitation_sum_mm", "sunshine_duration_s"
    )
    return per.join(F.broadcast(wx), "last_scraped", "left").select(
        "last_scraped", "n_rows", "mean_rating", "temp_mean_c", "precipitation_sum_mm", "sunshine_duration_s"
    )



def neighbourhood_revenue_occupancy(latest: DataFrame) -> DataFrame:
    """Per neighbourhood and room type: listings, occupancy and estimated revenue of current supply.

    mean_occupancy_rate averages the occupancy rate over known values; revenue_listings
    counts known revenues, whose total, mean and exact median (linear interpolation)
    follow. Null neighbourhoods and room types are groups of their own.
    """
    rev = F.col("estimated_revenue")
    return latest.groupBy("neighbourhood_cleansed", "room_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("listings"),
        _mean("occupancy_rate").alias("mean_occupancy_rate"),
        F.count(rev).cast("bigint").alias("revenue_listings"),
        F.sum(rev).cast("double").alias("total_revenue"),
        _mean("estimated_revenue").alias("mean_revenue"),
        F.percentile(rev, 0.5).alias("median_revenue"),
    )


def host_portfolio_spread(latest: DataFrame, min_listings: int = 2) -> DataFrame:
    """Per host with at least ``min_listings`` current listings: how widely they spread.

    listings, distinct non-null neighbourhoods and property types, and the share of the
    host's listings in its largest neighbourhood (null neighbourhood counted as one).
    Listings are first counted per (host, neighbourhood), so a host holding a large share
    of all listings is reduced to a few rows before its final aggregation.
    """
    hosted = latest.filter(F.col("host_id").isNotNull())
    per_hood = hosted.groupBy("host_id", "neighbourhood_cleansed").agg(F.count(F.lit(1)).alias("n"))
    spread = per_hood.groupBy("host_id").agg(F.sum("n").alias("listings"), F.max("n").alias("top_n"))
    kinds = hosted.groupBy("host_id").agg(
        F.count_distinct("neighbourhood_cleansed").cast("bigint").alias("neighbourhoods"),
        F.count_distinct("property_type").cast("bigint").alias("property_types"),
    )
    return spread.filter(F.col("listings") >= min_listings).join(kinds, "host_id").select(
        "host_id", F.col("listings").cast("bigint"), "neighbourhoods", "property_types",
        (F.col("top_n") / F.col("listings")).cast("double").alias("top_neighbourhood_share"),
    )

# Reference SQL (DuckDB dialect) over the star reference CTEs (``latest_star`` holds
# one row per listing, its last scrape).

def _mean_sql(c: str) -> str:
    return f"avg(CAST({c} AS DOUBLE))"


NEIGHBOURHOOD_DISTRIBUTION_SQL = STAR_CTES_SQL + """
SELECT neighbourhood_cleansed, count(*) AS listings, count(DISTINCT host_id) AS hosts,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM latest_star) AS share
FROM latest_star GROUP BY neighbourhood_cleansed"""

NEIGHBOURHOOD_QUALITY_SQL = STAR_CTES_SQL + f"""
, per AS (
    SELECT neighbourhood_cleansed, count(review_scores_rating) AS rated,
           {", ".join(f"{_mean_sql(c)} AS mean_{c.removeprefix('review_scores_')}" for c in SCORE_COLUMNS)}
    FROM latest_star GROUP BY neighbourhood_cleansed HAVING count(review_scores_rating) >= 1
)
SELECT *, CAST(dense_rank() OVER (ORDER BY round(mean_rating, 6) DESC NULLS LAST) AS INTEGER) AS rank FROM per"""


def _rollup_sql(a: str, b: str) -> str:
    return STAR_CTES_SQL + f"""
SELECT {a}, {b}, CAST(grouping({a}, {b}) AS INTEGER) AS lvl, count(*) AS listings,
       {_mean_sql("price")} AS mean_price, {_mean_sql("occupancy_rate")} AS mean_occupancy_rate,
       {_mean_sql("estimated_revenue")} AS mean_revenue, {_mean_sql("review_scores_rating")} AS mean_rating
FROM latest_star GROUP BY ROLLUP ({a}, {b})"""


SEGMENT_PROFILE_SQL = _rollup_sql("room_type", "property_type")
NEIGHBOURHOOD_GROUP_ROLLUP_SQL = _rollup_sql("neighbourhood_group_cleansed", "neighbourhood_cleansed")

TOP_HOSTS_BY_LISTINGS_SQL = STAR_CTES_SQL + f"""
SELECT CAST(row_number() OVER (ORDER BY listings DESC, host_id) AS INTEGER) AS rank, * FROM (
    SELECT host_id, any_value(host_name) AS host_name, count(*) AS listings,
           count(DISTINCT neighbourhood_cleansed) AS neighbourhoods,
           {_mean_sql("price")} AS mean_price, {_mean_sql("review_scores_rating")} AS mean_rating
    FROM latest_star WHERE host_id IS NOT NULL GROUP BY host_id
    ORDER BY listings DESC, host_id LIMIT 10)"""

SUPERHOST_RATING_GAP_SQL = STAR_CTES_SQL + """
SELECT neighbourhood_cleansed, super_n, other_n, super_mean, other_mean, super_mean - other_mean AS gap FROM (
    SELECT neighbourhood_cleansed,
           count(*) FILTER (WHERE host_is_superhost) AS super_n,
           count(*) FILTER (WHERE NOT host_is_superhost) AS other_n,
           avg(CAST(review_scores_rating AS DOUBLE)) FILTER (WHERE host_is_superhost) AS super_mean,
           avg(CAST(review_scores_rating AS DOUBLE)) FILTER (WHERE NOT host_is_superhost) AS other_mean
    FROM latest_star WHERE review_scores_rating IS NOT NULL GROUP BY neighbourhood_cleansed)"""

ROOM_TYPE_MIX_SQL = STAR_CTES_SQL + """
SELECT neighbourhood_cleansed, room_type, listings,
       CAST(listings AS DOUBLE) / sum(listings) OVER (PARTITION BY neighbourhood_cleansed) AS share
FROM (SELECT neighbourhood_cleansed, room_type, count(*) AS listings FROM latest_star
      GROUP BY neighbourhood_cleansed, room_type)"""

MULTI_LISTING_HOSTS_SQL = STAR_CTES_SQL + """
, sizes AS (SELECT host_id, count(*) AS n FROM latest_star WHERE host_id IS NOT NULL GROUP BY host_id),
bands AS (SELECT * FROM (VALUES ('1', 1, 1), ('2-5', 2, 5), ('6-20', 6, 20), ('21+', 21, NULL)) b(band, lo, hi))
SELECT b.band, count(s.host_id) AS hosts, coalesce(sum(s.n), 0) AS listings,
       CAST(coalesce(sum(s.n), 0) AS DOUBLE) / nullif((SELECT sum(n) FROM sizes), 0) AS share
FROM bands b LEFT JOIN sizes s ON s.n >= b.lo AND (b.hi IS NULL OR s.n <= b.hi)
GROUP BY b.band"""

NEIGHBOURHOOD_PRICE_STATS_SQL = STAR_CTES_SQL + f"""
SELECT neighbourhood_cleansed, count(*) AS n, min(price) AS min_price,
       quantile_cont(CAST(price AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(price AS DOUBLE), 0.5) AS median,
       quantile_cont(CAST(price AS DOUBLE), 0.75) AS q3, max(price) AS max_price, {_mean_sql("price")} AS mean_price
FROM latest_star WHERE price IS NOT NULL GROUP BY neighbourhood_cleansed"""

LISTING_DENSITY_GRID_SQL = STAR_CTES_SQL + f"""
SELECT CAST(floor(latitude * 100) AS BIGINT) AS cell_lat, CAST(floor(longitude * 100) AS BIGINT) AS cell_lon,
       count(*) AS listings, {_mean_sql("price")} AS mean_price
FROM latest_star WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1, 2"""

HOST_TENURE_QUALITY_SQL = STAR_CTES_SQL + f"""
SELECT CAST(year(host_since) AS INTEGER) AS since_year, count(*) AS listings, count(review_scores_rating) AS rated,
       {_mean_sql("review_scores_rating")} AS mean_rating
FROM latest_star GROUP BY 1"""

MINIMUM_STAY_PROFILE_SQL = STAR_CTES_SQL + """
SELECT neighbourhood_cleansed, count(*) AS listings, count(*) FILTER (WHERE minimum_nights >= 30) AS long_stay,
       CAST(count(*) FILTER (WHERE minimum_nights >= 30) AS DOUBLE) / count(*) AS share
FROM latest_star WHERE minimum_nights IS NOT NULL GROUP BY neighbourhood_cleansed"""

RESPONSE_TIME_QUALITY_SQL = STAR_CTES_SQL + f"""
SELECT host_response_time, count(*) AS listings, count(review_scores_rating) AS rated,
       {_mean_sql("review_scores_rating")} AS mean_rating,
       {_mean_sql("review_scores_communication")} AS mean_communication
FROM latest_star GROUP BY host_response_time"""

RATING_BY_SCRAPE_DAY_WEATHER_SQL = STAR_CTES_SQL + f"""
SELECT day_kind, count(*) AS n_rows, count(review_scores_rating) AS rated,
       {_mean_sql("review_scores_rating")} AS mean_rating, count(DISTINCT last_scraped) AS distinct_dates
FROM (SELECT *, CASE WHEN precipitation_sum_mm > 0 THEN 'wet' WHEN precipitation_sum_mm = 0 THEN 'dry'
                     ELSE 'unknown' END AS day_kind FROM star)
GROUP BY day_kind"""

SCRAPE_DAY_WEATHER_CONTEXT_SQL = STAR_CTES_SQL + f"""
SELECT f.last_scraped, count(*) AS n_rows, {_mean_sql("f.review_scores_rating")} AS mean_rating,
       any_value(w.temp_mean_c) AS temp_mean_c, any_value(w.precipitation_sum_mm) AS precipitation_sum_mm,
       any_value(w.sunshine_duration_s) AS sunshine_duration_s
FROM fact f LEFT JOIN dim_weather w ON f.last_scraped = w.weather_date GROUP BY f.last_scraped"""

NEIGHBOURHOOD_REVENUE_OCCUPANCY_SQL = STAR_CTES_SQL + f"""
SELECT neighbourhood_cleansed, room_type, count(*) AS listings, {_mean_sql("occupancy_rate")} AS mean_occupancy_rate,
       count(estimated_revenue) AS revenue_listings, CAST(sum(estimated_revenue) AS DOUBLE) AS total_revenue,
       {_mean_sql("estimated_revenue")} AS mean_revenue,
       quantile_cont(CAST(estimated_revenue AS DOUBLE), 0.5) AS median_revenue
FROM latest_star GROUP BY neighbourhood_cleansed, room_type"""

HOST_PORTFOLIO_SPREAD_SQL = STAR_CTES_SQL + """
, per_hood AS (
    SELECT host_id, neighbourhood_cleansed, count(*) AS n FROM latest_star WHERE host_id IS NOT NULL
    GROUP BY host_id, neighbourhood_cleansed
)
SELECT h.host_id, h.listings, k.neighbourhoods, k.property_types,
       CAST(h.top_n AS DOUBLE) / h.listings AS top_neighbourhood_share
FROM (SELECT host_id, sum(n) AS listings, max(n) AS top_n FROM per_hood GROUP BY host_id) h
JOIN (SELECT host_id, count(DISTINCT neighbourhood_cleansed) AS neighbourhoods,
             count(DISTINCT property_type) AS property_types
      FROM latest_star WHERE host_id IS NOT NULL GROUP BY host_id) k ON h.host_id = k.host_id
WHERE h.listings >= 2"""
