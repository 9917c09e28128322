"""Spatial operators: nearest weather point, prices of nearby listings and location clusters."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.operators.dimensions import STAR_CTES_SQL
from staylens.operators.nearest import EARTH_RADIUS_KM, nearest_points, uncrowded

def located(rows: DataFrame) -> DataFrame:
    """Rows that have coordinates, as doubles."""
    return rows.withColumns({c: F.col(c).cast("double") for c in ("latitude", "longitude")}).dropna(subset=["latitude", "longitude"])


def nearest_weather_point(listings: DataFrame, points: DataFrame) -> DataFrame:
    """Each listing's nearest point by haversine distance; ties to smaller latitude, then longitude.

    ``listings`` holds listing_id, latitude, longitude; ``points`` the points (latitude,
    longitude), repeats allowed. Listings without coordinates give no row, and none do
    when there is no point.
    """
    places = located(listings.select(F.col("listing_id").alias("id"), "latitude", "longitude"))
    targets = located(points.select("latitude", "longitude")).distinct().withColumn("id", F.lit(None).cast("bigint"))
    found = nearest_points(places, targets, 1, ties=["latitude", "longitude"])
    return found.select(F.col("id").alias("listing_id"), F.explode("nearest").alias("point")).select(
        "listing_id", F.col("point.latitude").alias("point_latitude"), F.col("point.longitude").alias("point_longitude"), "point.distance_km")


def comparable_listing_prices(listings: DataFrame, k: int = 10) -> DataFrame:
    """Each listing's price beside the median of its k nearest comparable ones, which show whether it is dear for its place.

    ``listings`` holds listing_id, price, latitude, longitude, room_type and accommodates and is read
    twice; rows where any is null are left out. Comparable are other listings of the same room type for as
    many guests. Distances that round to the same millimetre are ties, won by the smaller listing_id.
    Without comparables the count is 0 and the figures from them are null.
    """
    kind = ["room_type", "accommodates"]
    rows = located(listings.select("listing_id", "price", "latitude", "longitude", *kind).dropna()).withColumns(
        {"id": F.col("listing_id"), "amount": F.col("price").cast("double")})
    found = nearest_points(rows, uncrowded(rows, k, *kind), k, ties=["id"], also=["amount"], decimals=6, category=F.struct(*kind))
    amounts = F.array_sort(F.transform("nearest", lambda n: n["amount"]))
    count = F.size("nearest")
    middle = (F.get(amounts, F.floor((count - 1) / 2).cast("int")) + F.get(amounts, F.floor(count / 2).cast("int"))) / 2
    near = found.select(
        F.col("id").alias("listing_id"), count.cast("bigint").alias("comparables"), F.array_max(F.transform("nearest", lambda n: n["distance_km"])).alias("farthest_km"),
        F.when(count > 0, middle).alias("median_price"))
    return rows.select("listing_id", "price").join(near, "listing_id").select(
        "listing_id", "price", "comparables", "farthest_km", "median_price", F.try_divide(F.col("price").cast("double"), "median_price").alias("price_ratio"))


def location_clusters(listings: DataFrame, k: int = 8, seed: int = 7, max_iter: int = 30) -> DataFrame:
    """k-means clusters of listing coordinates: each listing's cluster, its centre and size.

    Spark ML fits the centres with distributed passes over the listings; only the k
    centres reach the driver. Coordinates are clustered in degrees, which is fine at
    city scale.
    """
    located = listings.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "listing_id", F.col("latitude").cast("double").alias("lat"), F.col("longitude").cast("double").alias("lon")
    )
    vectors = VectorAssembler(inputCols=["lat", "lon"], outputCol="features").transform(located)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster").fit(vectors)
    centres = [(i, float(c[0]), float(c[1])) for i, c in enumerate(model.clusterCenters())]
    centre_df = listings.sparkSession.createDataFrame(centres, "cluster int, centre_latitude double, "
                                                               "centre_longitude double")
    assigned = model.transform(vectors).select("listing_id", F.col("cluster").cast("int"))
    sizes = assigned.groupBy("cluster").agg(F.count(F.lit(1)).cast("bigint").alias("cluster_size"))
    return (
        assigned.join(F.broadcast(centre_df), "cluster")
        .join(F.broadcast(sizes), "cluster")
        .select("listing_id", "cluster", "centre_latitude", "centre_longitude", "cluster_size")
    )


def weather_point_distance_bias(listings: DataFrame, points: DataFrame, studied: tuple[float, float]) -> DataFrame:
    """Per weather point: how far the listings nearest to it lie, and their ratings beside all others'.

    ``listings`` holds listing_id, latitude, longitude and review_scores_rating, and is read
    twice. Points without listings are kept with counts of 0 and null means.
    """
    at = points.select(F.col("latitude").cast("double"), F.col("longitude").cast("double")).dropna().distinct()
    rated = listings.select("listing_id", F.col("review_scores_rating").cast("double").alias("rating"))
    per = nearest_weather_point(listings, points).join(rated, "listing_id").groupBy(
        F.col("point_latitude").alias("latitude"), F.col("point_longitude").alias("longitude")
    ).agg(
        F.count(F.lit(1)).alias("listings"),
        F.min("distance_km").alias("min_distance_km"),
        F.avg("distance_km").alias("mean_distance_km"),
        F.max("distance_km").alias("max_distance_km"),
        F.count("rating").alias("rated"),
        F.sum("rating").alias("total"),
    )
    counted = at.join(per, ["latitude", "longitude"], "left").fillna(0, ["listings", "rated"]).fillna(0.0, ["total"])
    everywhere = Window.partitionBy()
    others = F.sum("rated").over(everywhere) - F.col("rated")
    return counted.select(
        "latitude", "longitude",
        ((F.col("latitude") == studied[0]) & (F.col("longitude") == studied[1])).alias("is_studied"),
        "listings", "min_distance_km", "mean_distance_km", "max_distance_km", "rated",
        F.try_divide("total", "rated").alias("mean_rating"),
        F.try_divide(F.sum("total").over(everywhere) - F.col("total"), others).alias("other_mean_rating"),
    )


# Reference SQL (DuckDB dialect): brute force over every (listing, point) pair, as a check.
def _nearest_weather_point_sql() -> str:
    return STAR_CTES_SQL + f"""
, points AS (SELECT DISTINCT latitude AS plat, longitude AS plon FROM staged_weather),
located AS (SELECT listing_id, CAST(latitude AS DOUBLE) AS lat, CAST(longitude AS DOUBLE) AS lon
            FROM latest_star WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
dist AS (
    SELECT listing_id, plat, plon,
           2 * {EARTH_RADIUS_KM} * asin(sqrt(least(1.0, greatest(0.0,
               sin((radians(plat) - radians(lat)) / 2) ^ 2
               + cos(radians(lat)) * cos(radians(plat)) * sin((radians(plon) - radians(lon)) / 2) ^ 2)))) AS d
    FROM located CROSS JOIN points
)
SELECT listing_id, plat AS point_latitude, plon AS point_longitude, d AS distance_km FROM (
    SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY d, plat, plon) AS rn FROM dist) WHERE rn = 1"""


NEAREST_WEATHER_POINT_SQL = _nearest_weather_point_sql()
STAR_SQL = STAR_CTES_SQL + "\nSELECT * FROM latest_star"
POINTS_SQL = STAR_CTES_SQL + """
SELECT DISTINCT latitude, longitude FROM staged_weather WHERE latitude IS NOT NULL AND longitude IS NOT NULL"""

WEATHER_POINT_DISTANCE_BIAS_SQL = f"""
WITH near AS ({NEAREST_WEATHER_POINT_SQL}),
rated AS (
    SELECT n.*, CAST(s.review_scores_rating AS DOUBLE) AS rating
    FROM near n JOIN ({STAR_SQL}) s USING (listing_id)
)
SELECT p.latitude, p.longitude, p.latitude = -33.9388 AND p.longitude = 18.6462 AS is_studied,
       count(r.listing_id) AS listings, min(distance_km) AS min_distance_km, avg(distance_km) AS mean_distance_km,
       max(distance_km) AS max_distance_km, count(rating) AS rated, avg(rating) AS mean_rating,
       (SELECT avg(o.rating) FROM rated o WHERE o.point_latitude <> p.latitude OR o.point_longitude <> p.longitude)
           AS other_mean_rating
FROM ({POINTS_SQL}) p LEFT JOIN rated r ON r.point_latitude = p.latitude AND r.point_longitude = p.longitude
GROUP BY p.latitude, p.longitude"""

COMPARABLE_LISTING_PRICES_SQL = STAR_CTES_SQL + f"""
, priced AS (
    SELECT listing_id, price, room_type, accommodates, CAST(latitude AS DOUBLE) AS lat, CAST(longitude AS DOUBLE) AS lon
    FROM latest_star
    WHERE price IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND room_type IS NOT NULL AND accommodates IS NOT NULL
),
pairs AS (
    SELECT a.listing_id, b.listing_id AS other, b.price AS other_price,
           2 * {EARTH_RADIUS_KM} * asin(sqrt(least(1.0, greatest(0.0,
               sin((radians(b.lat) - radians(a.lat)) / 2) ^ 2
               + cos(radians(a.lat)) * cos(radians(b.lat)) * sin((radians(b.lon) - radians(a.lon)) / 2) ^ 2)))) AS d
    FROM priced a JOIN priced b USING (room_type, accommodates)
    WHERE a.listing_id <> b.listing_id
),
nearest AS (SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY round(d, 6), other) <= 10)
SELECT p.listing_id, p.price, count(n.other) AS comparables, max(n.d) AS farthest_km, CAST(median(CAST(n.other_price AS DOUBLE)) AS DOUBLE) AS median_price,
       CAST(p.price AS DOUBLE) / nullif(median(CAST(n.other_price AS DOUBLE)), 0) AS price_ratio
FROM priced p LEFT JOIN nearest n USING (listing_id)
GROUP BY p.listing_id, p.price"""
