"""The nearest points of many places, exactly and without comparing all pairs.

Places and points are each laid out along the map and cut into blocks of neighbouring rows. The extents of
the blocks alone tell which blocks of points can hold one of the nearest of any place in a block of places.
These visit it, nearest first, and a task keeps only the best found so far. Crowded areas give many small
blocks and empty ones few wide ones, so no task depends on how the points are spread. Extents are measured
through the globe, where neither the poles nor the 180th meridian are special.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.session import stored

EARTH_RADIUS_KM = 6371.0

#: Rows in a block at least, as a power of two. More points give larger blocks, so that all extents fit into every task.
BLOCK_BITS = 9
MAX_BLOCKS = 1 << 16

#: Distances are compared this much too generously while blocks are ruled out, which covers rounding.
SLACK_KM = 1e-5
AT_ONCE = 1024

AXES = ("x", "y", "z")


def haversine_km(lat1, lon1, lat2, lon2):
    """Great-circle distance in km on a sphere (numpy; inputs in degrees, broadcastable)."""
    p1, p2 = np.radians(lat1), np.radians(lat2)
    a = np.sin((p2 - p1) / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin((np.radians(lon2) - np.radians(lon1)) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.clip(a, 0.0, 1.0)))


def laid_out(rows: DataFrame) -> DataFrame:
    """Rows of category, latitude and longitude in the order of ever finer map squares, numbered by `place`."""
    squares = [F.floor(F.col(c) * 10**digits) for digits in range(-1, 5) for c in ("latitude", "longitude")]
    ordered = rows.repartitionByRange("category", *squares).sortWithinPartitions("category", *squares)
    return stored(ordered.withColumn("place", F.monotonically_increasing_id()), "places")


def in_blocks(rows: DataFrame, block_bits: int) -> tuple[DataFrame, DataFrame]:
    """The rows with their block, and the extent, categories and size of every block."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    xyz = dict(zip(AXES, (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)), strict=True))
    blocks = rows.withColumn("block", F.shiftright("place", block_bits)).drop("place")
    extents = [f(c).alias(f"{name}_{axis}") for axis, c in [*xyz.items(), ("category", F.col("category"))] for name, f in (("low", F.min), ("high", F.max))]
    return blocks, blocks.groupBy("block").agg(*extents, F.count("*").alias("size"))


def reachable(extents: dict[str, np.ndarray], own: dict, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks of points that can hold one of the k nearest of a place in a block, and the gap to each in km."""
    gap, span = np.zeros(len(extents["block"])), np.zeros(len(extents["block"]))
    for axis in AXES:
        below, above = extents[f"low_{axis}"] - own[f"high_{axis}"], own[f"low_{axis}"] - extents[f"high_{axis}"]
        gap += np.maximum(0, np.maximum(below, above)) ** 2
        span += np.minimum(below, above) ** 2
    gap, span = (2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(1, np.sqrt(squared) / 2)) for squared in (gap, span))
    shared = (extents["low_category"] <= own["high_category"]) & (extents["high_category"] >= own["low_category"])
    same = shared & (extents["low_category"] == extents["high_category"]) & (own["low_category"] == own["high_category"])
    reach = span[same & (extents["size"] > k)].min(initial=np.inf)
    found = np.flatnonzero(shared & (gap <= reach + SLACK_KM))
    return found, gap[found]


class Nearest:
    """The k nearest points found so far of each place in a block."""

    def __init__(self, k: int, ties: list[str], kept: list[str], decimals: int | None) -> None:
        self.k, self.ties, self.kept, self.decimals = k, ties, kept, decimals
        self.parts: list[dict[str, np.ndarray]] = []

    def add(self, places: dict[str, np.ndarray]) -> None:
        """Places, at most a thousand at once, before any point."""
        places["found"] = {"distance_km": np.empty((len(places["id"]), 0))}
        self.parts.append(places)

    def rounded(self, distance: np.ndarray) -> np.ndarray:
        return distance if self.decimals is None else np.round(distance, self.decimals)

    def visit(self, points: dict[str, np.ndarray], gap: float) -> None:
        for part in self.parts:
            found = part["found"]
            full = found["distance_km"].shape[1] == self.k
            worst = self.rounded(found["distance_km"][:, -1]) if full else np.full(len(part["id"]), np.inf)
            if gap > worst.max() + SLACK_KM:
                continue
            distance = haversine_km(part["latitude"][:, None], part["longitude"][:, None], points["latitude"], points["longitude"])
            distance[(part["category"][:, None] != points["category"]) | (part["id"][:, None] == points["id"])] = np.inf
            near = np.flatnonzero((np.isfinite(distance) & (self.rounded(distance) <= worst[:, None])).any(0))
            if len(near):
                new = {"distance_km": distance[:, near]} | {c: np.broadcast_to(points[c][near], (len(distance), len(near))) for c in self.kept}
                both = {c: np.concatenate([found[c], v], axis=1) if c in found else v for c, v in new.items()}
                order = np.lexsort([*(both[c] for c in reversed(self.ties)), self.rounded(both["distance_km"])], axis=1)[:, : self.k]
                part["found"] = {c: np.take_along_axis(v, order, axis=1) for c, v in both.items()}

    def results(self, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        for part in self.parts:
            distance = part["found"]["distance_km"]
            real = np.isfinite(distance)
            fields = schema.field("nearest").type.value_type
            values = [pa.array(part["found"][f.name][real] if f.name in part["found"] else [], f.type) for f in fields]
            bounds = np.concatenate([[0], np.cumsum(real.sum(1))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(part["id"]), pa.ListArray.from_arrays(pa.array(bounds), pa.StructArray.from_arrays(values, fields=list(fields)))], schema=schema)


def nearest_points(places: DataFrame, points: DataFrame, k: int, ties: list[str], also: list[str] | None = None,
                   decimals: int | None = None, category: Column | None = None) -> DataFrame:
    """The k nearest points of every place, nearest first, as id and an array of distance_km and point columns.

    Both tables hold id, and latitude and longitude in degrees as doubles, not null. A point with the id of a
    place is that place and left out for it; points may have null ids, places not. Only points with the same `category` as the place count; by default all do. Points at
    equal distances, after rounding to `decimals` where that is given, are ordered by the columns `ties`; `also` names
    further columns to return. All are numbers. A place without points has an empty array.
    """
    kept = [*ties, *(also or [])]
    own = F.lit(0).cast("long") if category is None else F.xxhash64(category)
    needed = dict.fromkeys(["id", "latitude", "longitude", *kept])
    laid = laid_out(points.select(*needed, own.alias("category")))
    bits = max(BLOCK_BITS, (laid.count() // MAX_BLOCKS).bit_length())
    point_rows, extents = in_blocks(laid, bits)
    place_rows, place_extents = in_blocks(laid_out(places.select("id", "latitude", "longitude", own.alias("category"))), BLOCK_BITS)
    columns = extents.toArrow()
    shared = places.sparkSession.sparkContext.broadcast({n: columns.column(n).to_numpy() for n in columns.column_names})

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for block in rows.to_pylist():
                found, gap = reachable(shared.value, block, k)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), block["block"])), pa.array(shared.value["block"][found]), pa.array(gap)], ["visited", "block", "gap"])

    visits = place_extents.mapInArrow(pair, "visited long, block long, gap double")
    stream = place_rows.withColumnRenamed("block", "visited").withColumn("gap", F.lit(-1.0)).unionByName(
        point_rows.join(visits, "block"), allowMissingColumns=True).repartition("visited").sortWithinPartitions("visited", "gap", "block")
    types = {f.name: f.dataType.simpleString() for f in points.schema}
    fields = ", ".join(["distance_km: double", *(f"{c}: {types[c]}" for c in kept)])
    arrow = {"bigint": pa.int64(), "double": pa.float64()}
    schema = pa.schema([("id", pa.int64()), ("nearest", pa.list_(pa.struct([("distance_km", pa.float64()), *((c, arrow[types[c]]) for c in kept)])))])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held = None, Nearest(k, ties, kept, decimals)
        for rows in batches:
            gaps, visited = rows.column("gap").to_numpy(), rows.column("visited").to_numpy()
            changes = np.flatnonzero((np.diff(visited) != 0) | (np.diff(gaps) != 0)) + 1
            for first, end in zip([0, *changes], [*changes, len(gaps)], strict=True):
                if visited[first] != block:
                    yield from held.results(schema)
                    block, held = visited[first], Nearest(k, ties, kept, decimals)
                for start in range(first, end, AT_ONCE):
                    part = rows.slice(start, min(AT_ONCE, end - start))
                    if gaps[first] < 0:
                        held.add({c: part.column(c).to_numpy(zero_copy_only=False) for c in ("id", "category", "latitude", "longitude")})
                    else:
                        held.visit({c: part.column(c).to_numpy(zero_copy_only=False) for c in [*needed, "category"]}, gaps[first])
        yield from held.results(schema)

    return stream.mapInArrow(search, f"id long, nearest array<struct<{fields}>>")


def uncrowded(points: DataFrame, k: int, *category: str) -> DataFrame:
    """Points without those that k + 1 others at the very same spot come before, by id: these can't be among the k nearest."""
    order = Window.partitionBy(*category, "latitude", "longitude").orderBy("id")
    return points.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k + 1).drop("rank")
