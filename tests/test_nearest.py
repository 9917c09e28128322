"""The nearest-points search against all pairs, on points spread unevenly over the globe."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from staylens.operators import nearest
from staylens.operators.nearest import haversine_km, nearest_points, uncrowded


@pytest.fixture(scope="module")
def points():
    rng = np.random.default_rng(5)
    city = np.round(rng.normal((-33.9, 18.4), 0.02, (900, 2)), 3)
    globe = np.column_stack([np.degrees(np.arcsin(rng.uniform(-1, 1, 300))), rng.uniform(-180, 180, 300)])
    edge = np.column_stack([rng.uniform(-1, 1, 60), rng.choice([-1, 1], 60) * (180 - rng.uniform(0, 0.5, 60))])
    poles = np.column_stack([rng.choice([-1, 1], 40) * (90 - rng.uniform(0, 0.3, 40)), rng.uniform(-180, 180, 40)])
    spot = np.repeat([[10.0, 10.0]], 200, 0)
    at = np.concatenate([city, globe, edge, poles, spot])
    return [(i, float(a), float(b), int(c)) for i, ((a, b), c) in enumerate(zip(at, rng.choice(3, len(at), p=[0.9, 0.09, 0.01]), strict=True))]


def all_pairs(points, k):
    ids, lat, lon, kind = map(np.array, zip(*points, strict=True))
    for i in range(len(ids)):
        distance = haversine_km(lat[i], lon[i], lat, lon)
        distance[(kind != kind[i]) | (ids == ids[i])] = np.inf
        order = np.lexsort([ids, np.round(distance, 6)])[:k]
        yield i, [int(ids[j]) for j in order if np.isfinite(distance[j])]


def test_nearest_points_equal_all_pairs(spark, points, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK_BITS", 4)
    table = spark.createDataFrame(points, "id long, latitude double, longitude double, kind int")
    found = nearest_points(table, uncrowded(table, 7, "kind"), 7, ties=["id"], decimals=6, category=F.col("kind"))
    assert {r["id"]: [n["id"] for n in r["nearest"]] for r in found.collect()} == dict(all_pairs(points, 7))


def test_places_without_points(spark, points):
    table = spark.createDataFrame(points[:3], "id long, latitude double, longitude double, kind int")
    assert [r["nearest"] for r in nearest_points(table, table.where("false"), 2, ties=["id"]).collect()] == [[], [], []]
    assert nearest_points(table.where("false"), table, 2, ties=["id"]).collect() == []
