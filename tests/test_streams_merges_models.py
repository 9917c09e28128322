"""Streams across restarts with late rows, idempotent merges, models and plan shape."""

from __future__ import annotations

import math
import os
import shutil

import numpy as np
import pyarrow.parquet as pq
from compare import assert_same_rows

from staylens.operators import nearest, spatial, staging
from staylens.operators.fact import FACT_LISTINGS_SQL
from staylens.plans import jobs, merge
from staylens.plans.warehouse import Warehouse
from staylens.streaming import listings as stream_listings
from staylens.streaming.listings import CURRENT_COLUMNS


def _split_raw(src: str, dst: str, parts: int) -> list[str]:
    """Copy the raw tables, with listing rows split into files, September files first (late June rows)."""
    os.makedirs(dst)
    for name in ("listing_files", "weather_requests", "weather_payloads", "run_log"):
        shutil.copy(os.path.join(src, f"{name}.parquet"), os.path.join(dst, f"{name}.parquet"))
    table = pq.read_table(os.path.join(src, "listing_snapshots.parquet"))
    order = np.argsort([-ord(s[4 + 7]) if s else 0 for s in table.column("source_id").to_pylist()], kind="stable")
    table = table.take(order)
    chunks = np.array_split(np.arange(table.num_rows), parts)
    folder = os.path.join(dst, "incoming")
    os.makedirs(folder)
    paths = []
    for i, idx in enumerate(chunks):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.take(idx), path)
        paths.append(path)
    return paths


def test_listing_stream_survives_restart_with_late_rows(spark, sf0001, scratch_dir):
    raw = os.path.join(scratch_dir, "raw")
    paths = _split_raw(sf0001, raw, 4)
    live = os.path.join(raw, "listing_snapshots.parquet")
    os.makedirs(live)
    out = os.path.join(scratch_dir, "stream")
    for p in paths[:2]:
        shutil.copy(p, live)
    stream_listings.run_listing_stream(spark, raw, out, max_files=1)
    for p in paths[2:]:
        shutil.copy(p, live)
    tables = stream_listings.run_listing_stream(spark, raw, out, max_files=1)
    current = tables["current"].current(spark).select(*CURRENT_COLUMNS)
    assert len(tables["current"].versions(spark)) == 4
    sql = f"SELECT {', '.join(CURRENT_COLUMNS)} FROM ({staging.LATEST_LISTING_PER_ID_SQL})"
    assert_same_rows(current, sf0001, sql)
    counts = tables["pairs"].current(spark).groupBy("neighbourhood_cleansed").sum("n")
    assert counts.agg({"sum(n)": "sum"}).first()[0] == current.count()


def test_fact_merge_is_idempotent(spark, sf0001, scratch_dir):
    out = os.path.join(scratch_dir, "merge")
    merge.merge_snapshot_into_fact(spark, sf0001, out)
    again = Warehouse.from_dir(spark, sf0001, listing_files=spark.read.parquet(
        os.path.join(sf0001, "listing_files.parquet")).filter("snapshot_date = DATE'2025-09-28'"))
    from staylens.operators.fact import fact_listings

    merge.merge_fact(spark, os.path.join(out, "fact_listings"), fact_listings(again.eligible, again.dim_weather))
    assert_same_rows(spark.read.parquet(os.path.join(out, "fact_listings")), sf0001, FACT_LISTINGS_SQL)


def _held_out_errors(scored):
    priced = scored[scored["price"].astype(float) > 0]
    train, test = priced[priced["split"] == "train"], priced[priced["split"] == "test"]
    y = np.log(test["price"].astype(float))
    model_err = np.sqrt(np.mean((np.log(test["predicted_price"]) - y) ** 2))
    mean_err = np.sqrt(np.mean((np.log(train["price"].astype(float)).mean() - y) ** 2))
    return len(test), model_err, mean_err


def test_price_model_learns_a_real_signal(spark):
    # Made-up listings whose log price depends on size, room type and place, plus noise.
    rng = np.random.default_rng(3)
    rows = []
    for i in range(3000):
        acc, room, hood = int(rng.integers(1, 9)), ["Entire", "Private", "Shared"][i % 3], f"N{i % 7}"
        lp = 6.0 + 0.15 * acc - 0.5 * (room != "Entire") + 0.1 * (i % 7) + rng.normal(0, 0.2)
        rows.append((i, float(np.exp(lp)), room, "Flat", hood, acc, acc // 2, acc // 2, -33.9 + (i % 7) * 0.01, 18.4))
    latest = spark.createDataFrame(rows, "listing_id bigint, price double, room_type string, property_type string, "
                                         "neighbourhood_cleansed string, accommodates int, bedrooms int, beds int, "
                                         "latitude double, longitude double")
    from staylens.operators.models import listing_price_model

    n, model_err, mean_err = _held_out_errors(listing_price_model(latest).toPandas())
    assert n > 400 and model_err < 0.5 * mean_err


def test_price_model_no_worse_than_mean_on_listings(spark, sf001):
    # The listings' prices carry almost no signal in their attributes; the model must not chase noise.
    n, model_err, mean_err = _held_out_errors(jobs.listing_price_model(spark, sf001).toPandas())
    assert n > 50 and model_err <= 1.02 * mean_err


def test_clusters_cover_every_located_listing(spark, sf001):
    clusters = jobs.location_clusters(spark, sf001, k=5).toPandas()
    assert clusters["listing_id"].is_unique
    sizes = clusters.groupby("cluster").size()
    assert (clusters.groupby("cluster")["cluster_size"].first() == sizes).all()
    assert clusters["cluster"].nunique() <= 5


def test_regression_reports_every_term(spark, sf001):
    terms = jobs.rating_weather_regression(spark, sf001).toPandas()
    assert len(terms) == 10 and terms["term"].iloc[0] == "intercept"
    assert terms["n_rows"].iloc[0] > 0 and math.isfinite(terms["r2"].iloc[0])


def test_nearest_point_matches_numpy_brute_force(spark, sf0001):
    wh = Warehouse.from_dir(spark, sf0001)
    got = spatial.nearest_weather_point(wh.star(latest=True, host=False), wh.staged_weather).toPandas()
    pts = wh.staged_weather.select("latitude", "longitude").distinct().toPandas().to_numpy()
    listings = wh.star(latest=True, host=False).select("listing_id", "latitude", "longitude").toPandas().dropna()
    for _, row in listings.head(50).iterrows():
        d = nearest.haversine_km(float(row["latitude"]), float(row["longitude"]), pts[:, 0], pts[:, 1])
        best = got[got["listing_id"] == row["listing_id"]].iloc[0]
        assert math.isclose(best["distance_km"], d.min(), rel_tol=1e-9)


def test_core_plans_stay_in_the_jvm_and_prune_columns(spark, sf001):
    for job in (jobs.stage_listings, jobs.fact_listings, jobs.neighbourhood_quality, jobs.weather_rating_correlation):
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    plan = jobs.neighbourhood_quality(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "description" not in plan and "amenities" not in plan


def test_nearest_point_over_many_blocks_equals_search_in_one(spark, sf0001, monkeypatch):
    wh = Warehouse.from_dir(spark, sf0001)
    listings = wh.star(latest=True, host=False, weather=False)
    one = spatial.nearest_weather_point(listings, wh.staged_weather).toPandas().sort_values("listing_id")
    monkeypatch.setattr(nearest, "BLOCK_BITS", 1)
    many = spatial.nearest_weather_point(listings, wh.staged_weather).toPandas()
    many = many.sort_values("listing_id")
    assert len(one) == len(many) and (one["listing_id"].to_numpy() == many["listing_id"].to_numpy()).all()
    assert np.allclose(one["distance_km"].to_numpy(), many["distance_km"].to_numpy(), rtol=1e-12)
    assert (one["point_latitude"].to_numpy() == many["point_latitude"].to_numpy()).all()
