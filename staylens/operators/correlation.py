"""Pearson correlation of scrape-day weather with review scores.

A scrape day's weather is one value per measure, so the star rows are first
aggregated per (group, scrape date, measure values): for each score its count, mean,
sum of squared deviations (from Spark's stable variance) and range. That pass is a
single map-side combined aggregation with no per-pair row explosion; the handful of
resulting groups are then unpivoted to (measure, score) pairs and combined exactly
with the pooled-variance identities:

    N   = sum n_g
    Sxx = sum n_g (x_g - mean x)^2
    Syy = sum M2_g + sum n_g (mean y_g - mean y)^2
    Sxy = sum n_g (x_g - mean x)(mean y_g - mean y)
    r   = Sxy / sqrt(Sxx Syy)

Grouping by the measure values keeps this exact even if a date carried several
weather values. Zero variance is detected exactly from the value ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.operators.dimensions import STAR_CTES_SQL
from staylens.schemas import CORRELATED_MEASURES, SCORE_COLUMNS


def score_moments(star: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per (by..., last_scraped, measure values): count, mean, M2, min and max of each score."""
    aggs = []
    for i, s in enumerate(SCORE_COLUMNS):
        y = F.col(s).cast("double")
        aggs += [
            F.count(y).alias(f"n{i}"), F.avg(y).alias(f"mean{i}"),
            (F.var_pop(y) * F.count(y)).alias(f"m2_{i}"), F.min(y).alias(f"lo{i}"), F.max(y).alias(f"hi{i}"),
        ]
    measures = [F.col(m).cast("double").alias(m) for m in CORRELATED_MEASURES]
    return star.select(*by, "last_scraped", *measures, *SCORE_COLUMNS).groupBy(
        *by, "last_scraped", *CORRELATED_MEASURES).agg(*aggs)


def weather_rating_correlation(star: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """r, pair count and distinct scrape dates for every weather measure and review score.

    r is null with fewer than two pairs or when either side has zero variance, never
    an error. Pairs without complete rows still appear, with n_pairs 0.
    """
    groups = score_moments(star, by)
    pairs = F.array(*[
        F.struct(F.lit(m).alias("measure"), F.lit(s).alias("score"), F.col(m).alias("x"),
                 F.when(F.col(m).isNotNull(), F.col(f"n{i}")).otherwise(F.lit(0)).alias("n"),
                 F.col(f"mean{i}").alias("my"), F.col(f"m2_{i}").alias("m2"),
                 F.col(f"lo{i}").alias("lo"), F.col(f"hi{i}").alias("hi"))
        for m in CORRELATED_MEASURES for i, s in enumerate(SCORE_COLUMNS)
    ])
    long = groups.select(*by, "last_scraped", F.explode(pairs).alias("p")).select(*by, "last_scraped", "p.*")
    keys = [*by, "measure", "score"]
    n, used = F.col("n"), F.col("n") > 0
    # The per-group table is small (groups x dates x 63), so pooled means come from a
    # window over it, and one aggregation then forms the sums of squares and products.
    w = Window.partitionBy(*keys)
    total = F.sum(n).over(w)
    centred = long.select(
        "*",
        (F.sum(F.when(used, n * F.col("x"))).over(w) / total).alias("mx"),
        (F.sum(F.when(used, n * F.col("my"))).over(w) / total).alias("mean_y"),
    )
    dx, dy = F.col("x") - F.col("mx"), F.col("my") - F.col("mean_y")
    stats = centred.groupBy(*keys).agg(
        F.sum(n).cast("bigint").alias("n_pairs"),
        F.count_distinct(F.when(used, F.col("last_scraped"))).cast("bigint").alias("distinct_dates"),
        F.sum(F.when(used, n * dx * dx)).alias("sxx"),
        F.sum(F.when(used, F.col("m2") + n * dy * dy)).alias("syy"),
        F.sum(F.when(used, n * dx * dy)).alias("sxy"),
        F.min(F.when(used, F.col("x"))).alias("x_lo"), F.max(F.when(used, F.col("x"))).alias("x_hi"),
        F.min(F.when(used, F.col("lo"))).alias("y_lo"), F.max(F.when(used, F.col("hi"))).alias("y_hi"),
    )
    usable = (F.col("n_pairs") >= 2) & (F.col("x_lo") < F.col("x_hi")) & (F.col("y_lo") < F.col("y_hi"))
    raw = F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy"))
    # Rounding can push |r| a hair past 1; clamp without turning a null into a bound.
    clamped = F.when(raw > 1.0, F.lit(1.0)).when(raw < -1.0, F.lit(-1.0)).otherwise(raw)
    return stats.select(*keys, F.when(usable, clamped).alias("r"), "n_pairs", "distinct_dates")


# Reference SQL (DuckDB dialect) over the star reference CTEs.

def _correlation_sql(by: tuple[str, ...] = ()) -> str:
    group = "".join(f"{c}, " for c in by)
    pairs = "\nUNION ALL\n".join(
        f"SELECT {group}'{m}' AS measure, '{s}' AS score, last_scraped, "
        f"CASE WHEN {m} IS NOT NULL AND {s} IS NOT NULL THEN CAST({m} AS DOUBLE) END AS x, "
        f"CASE WHEN {m} IS NOT NULL AND {s} IS NOT NULL THEN CAST({s} AS DOUBLE) END AS y FROM star"
        for m in CORRELATED_MEASURES for s in SCORE_COLUMNS
    )
    return STAR_CTES_SQL + f"""
, pairs AS ({pairs}),
stats AS (
    SELECT {group}measure, score, count(x) AS n_pairs, covar_samp(x, y) AS cov, var_samp(x) AS vx,
           var_samp(y) AS vy, count(DISTINCT CASE WHEN x IS NOT NULL THEN last_scraped END) AS distinct_dates
    FROM pairs GROUP BY {group}measure, score
)
SELECT {group}measure, score,
       CASE WHEN n_pairs >= 2 AND vx > 0 AND vy > 0 THEN greatest(-1.0, least(1.0, cov / sqrt(vx * vy))) END AS r,
       n_pairs, distinct_dates
FROM stats"""


WEATHER_RATING_CORRELATION_SQL = _correlation_sql()
RATING_WEATHER_CORRELATION_BY_ROOM_TYPE_SQL = _correlation_sql(("room_type",))
