"""Models over current listings, fitted with Spark ML (distributed passes; only
coefficients and tree ensembles reach the driver)."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.schemas import CORRELATED_MEASURES

PRICE_CATEGORIES = ("room_type", "property_type", "neighbourhood_cleansed")
#: A category's mean log price counts as if so many average listings had been added to it.
PRIOR_LISTINGS = 20
#: A training listing takes that mean from the other folds, so that the model never sees its own price.
LEVEL_FOLDS = 5
PRICE_NUMBERS = ("accommodates", "bedrooms", "beds", "latitude", "longitude")


def rating_weather_regression(latest: DataFrame, reg_param: float = 0.01) -> DataFrame:
    """Linear fit of review_scores_rating on the nine scrape-day weather measures.

    Rows need a rating and all nine measures. Measures are standardised and a small
    ridge penalty keeps the fit defined, since the scrape days give few distinct
    weather values. One row per term (intercept first) with its coefficient, beside
    the fit's r2, rmse, row count and distinct scrape dates.
    """
    cols = list(CORRELATED_MEASURES)
    rows = latest.select("last_scraped", F.col("review_scores_rating").cast("double").alias("label"),
                         *[F.col(c).cast("double") for c in cols]).dropna()
    vectors = VectorAssembler(inputCols=cols, outputCol="features").transform(rows)
    model = LinearRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                             elasticNetParam=0.0, standardization=True).fit(vectors)
    s = model.summary
    distinct_dates = rows.select("last_scraped").distinct().count()
    terms = [("intercept", float(model.intercept))] + [(c, float(v)) for c, v in zip(cols, model.coefficients)]
    fit = (float(s.r2), float(s.rootMeanSquaredError), int(s.numInstances), int(distinct_dates))
    return latest.sparkSession.createDataFrame(
        [(t, v, *fit) for t, v in terms],
        "term string, coefficient double, r2 double, rmse double, n_rows bigint, distinct_dates bigint",
    )


def _split(listing_id_col: str, holdout: float, seed: int):
    u = F.xxhash64(F.lit(seed), F.col(listing_id_col)).bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / float(1 << 53)
    return F.when(u < holdout, F.lit("test")).otherwise(F.lit("train"))


def listing_price_model(latest: DataFrame, holdout: float = 0.2, seed: int = 11, trees: int = 60) -> DataFrame:
    """A random forest predicting log price from property and location attributes.

    Listings with a positive price are split train/test by a seeded hash of the id
    (reproducible on any partitioning); the model is fitted on the training part and
    scores every current listing. A category enters as its mean log price among the training
    listings, so it may have any number of values. Averaging many trees with large leaves keeps the fit
    from chasing noise when the attributes explain little of the price.
    Columns: listing_id, split, price, predicted_price.
    """
    base = latest.select(
        "listing_id", F.col("price").cast("double").alias("price"),
        *[F.coalesce(F.col(c), F.lit("(none)")).alias(c) for c in PRICE_CATEGORIES],
        *[F.col(c).cast("double").alias(c) for c in PRICE_NUMBERS],
    ).withColumn("split", _split("listing_id", holdout, seed))
    train = base.filter((F.col("price") > 0) & (F.col("split") == "train")).withColumn("label", F.log(F.col("price")))
    train = train.withColumn("fold", F.pmod(F.xxhash64("listing_id"), F.lit(LEVEL_FOLDS)))
    overall = train.agg(F.avg("label")).first()[0] or 0.0

    def level(total, n):
        return (total + PRIOR_LISTINGS * overall) / (n + PRIOR_LISTINGS)

    fitted = train
    for c in PRICE_CATEGORIES:
        per_fold = train.groupBy(c, "fold").agg(F.sum("label").alias("own"), F.count("label").alias("own_n"))
        per = per_fold.groupBy(c).agg(F.sum("own").alias("total"), F.sum("own_n").alias("n"))
        base = base.join(per.select(c, level(F.col("total"), F.col("n")).alias(f"{c}_level")), c, "left")
        others = per_fold.join(per, c).select(
            c, "fold", level(F.col("total") - F.col("own"), F.col("n") - F.col("own_n")).alias(f"{c}_level"))
        fitted = fitted.join(others, [c, "fold"], "left")
    numbers = [*PRICE_NUMBERS, *(f"{c}_level" for c in PRICE_CATEGORIES)]
    imputer = Imputer(inputCols=numbers, outputCols=[f"{c}_f" for c in numbers], strategy="median")
    assembler = VectorAssembler(inputCols=[f"{c}_f" for c in numbers], outputCol="features", handleInvalid="keep")
    forest = RandomForestRegressor(featuresCol="features", labelCol="label", numTrees=trees, maxDepth=6,
                                   minInstancesPerNode=50, subsamplingRate=0.8, seed=seed)
    model = Pipeline(stages=[imputer, assembler, forest]).fit(fitted)
    scored = model.transform(base)
    return scored.select("listing_id", "split", "price", F.exp("prediction").alias("predicted_price"))
