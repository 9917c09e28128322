"""Analytics edge cases on hand-built rows, and approximate results against brute force."""

from __future__ import annotations

import datetime as dt
import math
import os

import numpy as np
import pandas as pd

from staylens.operators import analytics
from staylens.operators.correlation import weather_rating_correlation
from staylens.operators.weather_analytics import weather_summary, wet_spell_lengths, wind_direction_sectors
from staylens.plans import jobs
from staylens.schemas import CORRELATED_MEASURES, SCORE_COLUMNS, WEATHER_MEASURES


def weather_days(spark, rows):
    """Made-up daily weather: (date, precipitation, bearing)."""
    data = []
    for d, precip, bearing in rows:
        values = {m: 10.0 for m in WEATHER_MEASURES}
        values.update(precipitation_sum_mm=precip, wind_dominant_direction_deg=bearing)
        data.append((int(d.strftime("%Y%m%d")), d, *[values[m] for m in WEATHER_MEASURES]))
    schema = "weather_id bigint, weather_date date, " + ", ".join(f"{m} double" for m in WEATHER_MEASURES)
    return spark.createDataFrame(data, schema)


def test_circular_mean_of_north_winds(spark):
    d = dt.date(2025, 6, 1)
    wx = weather_days(spark, [(d, 0.0, 350.0), (d + dt.timedelta(1), 0.0, 10.0), (dt.date(2025, 7, 1), 1.0, 90.0),
                              (dt.date(2025, 7, 2), 1.0, 270.0)])
    out = {r["month"]: r for r in weather_summary(wx).collect()}
    assert abs(out[6]["mean_wind_direction_deg"]) < 1e-6 or abs(out[6]["mean_wind_direction_deg"] - 360) < 1e-6
    assert out[7]["mean_wind_direction_deg"] is None
    assert out[6]["wet_days"] == 0 and out[7]["wet_days"] == 2


def test_wet_spells_break_on_gaps_and_dry_days(spark):
    base = dt.date(2025, 6, 1)
    days = [(base + dt.timedelta(i), p, 0.0) for i, p in enumerate([1.0, 2.0, 0.0, 3.0, None, 4.0, 5.0])]
    days.append((base + dt.timedelta(9), 6.0, 0.0))
    spells = sorted((r["start_date"].day, r["days"], r["total_mm"]) for r in wet_spell_lengths(weather_days(spark, days)).collect())
    assert spells == [(1, 2, 3.0), (4, 1, 3.0), (6, 2, 9.0), (10, 1, 6.0)]


def test_all_eight_sectors_present(spark):
    wx = weather_days(spark, [(dt.date(2025, 6, 1), 0.0, 337.5), (dt.date(2025, 6, 2), 0.0, 22.4)])
    rows = {(r["sector"], r["days"]) for r in wind_direction_sectors(wx).collect()}
    assert len(rows) == 8 and ("N", 2) in rows


def test_flat_weather_gives_null_correlation(spark):
    cols = ["last_scraped", "room_type", *CORRELATED_MEASURES, *SCORE_COLUMNS]
    rows = [(dt.date(2025, 6, 25), "Entire", *([12.0] * len(CORRELATED_MEASURES)), *([4.0 + i / 10] * 7))
            for i in range(5)]
    star = spark.createDataFrame(rows, ", ".join(f"{c} {'date' if c == 'last_scraped' else 'string' if c == 'room_type' else 'double'}" for c in cols))
    out = weather_rating_correlation(star).collect()
    assert len(out) == 63 and all(r["r"] is None for r in out)
    assert all(r["n_pairs"] == 5 and r["distinct_dates"] == 1 for r in out)
    single = weather_rating_correlation(star.limit(1)).collect()
    assert all(r["r"] is None and r["n_pairs"] == 1 for r in single)


def test_multi_listing_bands_always_four(spark):
    latest = spark.createDataFrame([(1, 10), (2, 10), (3, 11), (4, None)], "listing_id bigint, host_id bigint")
    out = {r["band"]: (r["hosts"], r["listings"]) for r in analytics.multi_listing_hosts(latest).collect()}
    assert out == {"1": (1, 1), "2-5": (1, 2), "6-20": (0, 0), "21+": (0, 0)}


def test_shares_sum_to_one_and_sample_is_reproducible(spark, sf001):
    shares = jobs.neighbourhood_distribution(spark, sf001).toPandas()["share"].sum()
    assert math.isclose(shares, 1.0, rel_tol=1e-9)
    a = jobs.stratified_listing_sample(spark, sf001, fraction=0.2, seed=5).toPandas()
    b = jobs.stratified_listing_sample(spark, sf001, fraction=0.2, seed=5).toPandas()
    assert a.sort_values("listing_id").reset_index(drop=True).equals(b.sort_values("listing_id").reset_index(drop=True))
    assert a["listing_id"].is_unique
    latest = jobs.latest_listing_per_id(spark, sf001).toPandas()
    sizes = latest.groupby(latest["neighbourhood_cleansed"].fillna("<null>")).size()
    got = a.groupby(a["neighbourhood_cleansed"].fillna("<null>")).size()
    for hood, n in sizes.items():
        k = got.get(hood, 0)
        assert abs(k - n * 0.2) <= 4 * math.sqrt(n * 0.2 * 0.8) + 1


def test_approximate_quantiles_and_distinct_hosts_within_bounds(spark, sf001):
    latest = jobs.latest_listing_per_id(spark, sf001).toPandas()
    approx = jobs.approx_price_quantiles(spark, sf001).toPandas()
    priced = latest[latest["price"].notna()]
    for _, row in approx.iterrows():
        hood = row["neighbourhood_cleansed"]
        prices = np.sort(priced[(priced["neighbourhood_cleansed"] == hood) if hood is not None
                                else priced["neighbourhood_cleansed"].isna()]["price"].astype(float).to_numpy())
        n = len(prices)
        assert row["n"] == n
        for p, col in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            ranks = np.nonzero(prices == row[col])[0] + 1
            assert len(ranks) and np.min(np.abs(ranks - p * n)) <= 0.01 * n + 1
    est = jobs.approx_distinct_hosts_by_neighbourhood(spark, sf001).toPandas()
    fact = jobs.listing_star(spark, sf001).select("neighbourhood_cleansed", "host_id").toPandas()
    fact = fact[fact["host_id"].notna()]
    exact = fact.groupby(fact["neighbourhood_cleansed"].fillna("<null>"))["host_id"].nunique()
    for _, row in est.iterrows():
        e = exact[row["neighbourhood_cleansed"] if row["neighbourhood_cleansed"] is not None else "<null>"]
        assert abs(row["hosts_estimate"] - e) <= 0.05 * e and row["hosts_estimate"] >= 1


def test_price_stats_match_pandas_linear_quantiles(spark, sf001):
    stats = jobs.neighbourhood_price_stats(spark, sf001).toPandas()
    latest = jobs.latest_listing_per_id(spark, sf001).toPandas()
    priced = latest[latest["price"].notna()].copy()
    priced["price"] = priced["price"].astype(float)
    expected = priced.groupby(priced["neighbourhood_cleansed"].fillna("<null>"))["price"].quantile([0.25, 0.5, 0.75])
    for _, row in stats.iterrows():
        hood = row["neighbourhood_cleansed"] if row["neighbourhood_cleansed"] is not None else "<null>"
        assert math.isclose(row["q1"], expected[(hood, 0.25)], rel_tol=1e-9)
        assert math.isclose(row["median"], expected[(hood, 0.5)], rel_tol=1e-9)
        assert math.isclose(row["q3"], expected[(hood, 0.75)], rel_tol=1e-9)
    assert isinstance(pd.DataFrame(), pd.DataFrame)


def test_two_phase_correlation_equals_direct_aggregates(spark, data_root):
    # The odd tables hold nulls, repeats and a null room type; compare with one-pass aggregates.
    from pyspark.sql import functions as F

    from staylens.plans.warehouse import Warehouse

    star = Warehouse.from_dir(spark, os.path.join(data_root, "odd")).star(host=False).cache()
    got = {(r["room_type"], r["measure"], r["score"]): r
           for r in weather_rating_correlation(star, by=("room_type",)).collect()}
    for m in ("temp_mean_c", "sunshine_duration_s", "precipitation_sum_mm"):
        for s in ("review_scores_rating", "review_scores_value"):
            both = star.filter(F.col(m).isNotNull() & F.col(s).isNotNull())
            direct = both.groupBy("room_type").agg(
                F.count(F.lit(1)).alias("n"), F.corr(F.col(m), F.col(s).cast("double")).alias("r"),
                F.count_distinct("last_scraped").alias("d"), F.stddev(m).alias("sx"),
                F.stddev(F.col(s).cast("double")).alias("sy"))
            for row in direct.collect():
                mine = got[(row["room_type"], m, s)]
                assert mine["n_pairs"] == row["n"] and mine["distinct_dates"] == row["d"]
                if row["n"] >= 2 and row["sx"] > 0 and row["sy"] > 0:
                    assert math.isclose(mine["r"], row["r"], rel_tol=1e-9, abs_tol=1e-12)
                else:
                    assert mine["r"] is None


def test_rollup_over_three_attributes_and_payload_renames(spark):
    from staylens.sources.weather import rename_columns

    latest = spark.createDataFrame(
        [("A", "x", "p", 10.0), ("A", "y", "p", 20.0), ("B", None, "q", 30.0)],
        "room_type string, property_type string, neighbourhood_cleansed string, price double"
    ).selectExpr("*", "CAST(NULL AS DOUBLE) AS occupancy_rate", "CAST(NULL AS DOUBLE) AS estimated_revenue",
                 "CAST(NULL AS DOUBLE) AS review_scores_rating")
    out = analytics.segment_profile(latest, by=("room_type", "property_type", "neighbourhood_cleansed")).collect()
    levels = sorted({r["lvl"] for r in out})
    assert levels == [0, 1, 3, 7]
    total = [r for r in out if r["lvl"] == 7][0]
    assert total["listings"] == 3 and total["mean_price"] == 20.0
    renamed = rename_columns(spark.createDataFrame([("2025-06-01", 1.0, 2.0)], "time string, rain_sum double, x double"))
    assert renamed.columns == ["date", "rain_sum_mm", "x"]
