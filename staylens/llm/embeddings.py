"""Near-duplicate embeddings by an inverted multi-index.

Each half of the unit vectors has a codebook of its own, and a pair of codewords is a cell of the product
grid. A vector lives in the cell of its nearest codewords and visits cells around it, nearest first, until the
expected recall is reached. In each cell, visitors are compared with residents exactly. Crowded cells are split
into blocks that are compared pair by pair, so no task holds more than two blocks and no vector is left out.
Vectors of each length have a grid and cells of their own, as only equal lengths can be compared.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from math import ceil, sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.components import components
from staylens.llm.frames import batch, fraction_for, hash_sample, stored

MIN_COSINE = 0.9
SAMPLE_ROWS = 10_000
CELL_ROWS = 1000
BLOCK_ROWS = 2048
#: So few vectors of one length share a single cell.
FEW_ROWS = 32
#: Cells are visited up to this many standard deviations of a random difference of the largest length that links.
DEVIATIONS = 2.5


def codebook(points: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """k codewords by k-means."""
    words = points[np.random.default_rng(3).choice(len(points), min(k, len(points)), replace=False)]
    for _ in range(rounds):
        nearest = squared(points, words).argmin(1)
        words = np.stack([points[nearest == i].mean(0) if (nearest == i).any() else words[i] for i in range(len(words))])
    return np.unique(words, axis=0)


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * a).sum(1)[:, None] - 2 * a @ b.T + (b * b).sum(1)


@dataclass(frozen=True)
class Grid:
    """The product grid, and how far from a vector's own cell its partners are sought."""

    halves: tuple[np.ndarray, np.ndarray]
    reach: float
    first: int = 0  # number of its first cell, as no two grids share one

    @property
    def end(self) -> int:
        return self.first + len(self.halves[0]) * len(self.halves[1])

    def beyond(self, half: int, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest codeword of each point, and the squared distance to the border of every other's region."""
        words = self.halves[half]
        distance = squared(points, words)
        own = distance.argmin(1)
        apart = np.sqrt(np.maximum(squared(words, words), 1e-12))[own]
        border = np.maximum(distance - distance[np.arange(len(own)), own][:, None], 0) / (2 * apart)
        border[np.arange(len(own)), own] = 0
        return own, border**2

    def route(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Home cell of each vector, and (vector, cell) for every visit."""
        half = vectors.shape[1] // 2
        (own_a, far_a), (own_b, far_b) = self.beyond(0, vectors[:, :half]), self.beyond(1, vectors[:, half:])
        width, limit = len(self.halves[1]), self.reach**2
        order = np.argsort(far_b, axis=1)
        sorted_b = np.take_along_axis(far_b, order, 1)
        who, cells = [], []
        for a in range(far_a.shape[1]):
            near = np.flatnonzero(far_a[:, a] <= limit)
            rank = 0
            while len(near) and rank < width:
                near = near[far_a[near, a] + sorted_b[near, rank] <= limit]
                who.append(near)
                cells.append(self.first + a * width + order[near, rank])
                rank += 1
        return self.first + own_a * width + own_b, np.concatenate(who), np.concatenate(cells)

    def visits(self, vectors: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Whether each vector visits the cell beside it."""
        half, (a, b) = vectors.shape[1] // 2, np.divmod(cells - self.first, len(self.halves[1]))
        at = np.arange(len(cells))
        return self.beyond(0, vectors[:, :half])[1][at, a] + self.beyond(1, vectors[:, half:])[1][at, b] <= self.reach**2


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def matrix(column: pa.Array | pd.Series) -> np.ndarray:
    return np.stack([np.frombuffer(x if isinstance(x, bytes) else x.as_py(), np.float64) for x in column])


def by_length(rows: pa.RecordBatch, lengths: pa.Array) -> Iterator[tuple[int, pa.RecordBatch]]:
    """The rows of each length."""
    for length in pc.unique(lengths).to_pylist():
        yield length, rows.filter(pc.equal(lengths, length))


def directions(vectors: DataFrame) -> DataFrame:
    """Rows of comparable vectors: vec_id and the unit vector in double precision."""
    usable = vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0)).select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for mixed in batches:
            for size, rows in by_length(mixed, pc.list_value_length(mixed.column("embedding"))):
                values = rows.column("embedding").flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
                with np.errstate(all="ignore"):
                    sound = np.isfinite(values).all(1) & (np.abs(values).max(1) > 0)
                    values = values[sound] / np.abs(values[sound]).max(1, keepdims=True)
                yield batch(vec_id=rows.column("vec_id").filter(pa.array(sound)), vector=pa.array([v.tobytes() for v in unit(values)], pa.binary()))

    return usable.mapInArrow(run, "vec_id long, vector binary")


def fit(points: DataFrame, rows: int, min_cosine: float = MIN_COSINE, sample_rows: int = SAMPLE_ROWS) -> Grid:
    """Codebooks from a sample of about `sample_rows` vectors, with cells for about a thousand vectors each."""
    sample = hash_sample(points, "vec_id", fraction_for(rows, sample_rows)).toArrow().sort_by("vec_id")
    vectors = matrix(sample.column("vector"))
    half, k = vectors.shape[1] // 2, max(2, ceil(sqrt(rows / CELL_ROWS)))
    reach = DEVIATIONS * sqrt(2 - 2 * min_cosine) / sqrt(vectors.shape[1])
    return Grid((codebook(vectors[:, :half], k), codebook(vectors[:, half:], k)), reach)


def grids(points: DataFrame, min_cosine: float) -> dict[int, Grid]:
    """The grid of each length, by the bytes of its vectors."""
    found: dict[int, Grid] = {}
    first, length = 0, F.octet_length("vector")
    for size, rows in sorted(map(tuple, points.groupBy(length).count().collect())):
        half = size // 16
        whole = Grid((np.zeros((1, half)), np.zeros((1, size // 8 - half))), 0.0)
        grid = whole if rows <= FEW_ROWS else fit(points.where(length == size), rows, min_cosine)
        found[size] = replace(grid, first=first)
        first = found[size].end
    return found


def near_embeddings(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Links between vectors of a cosine of at least `min_cosine`, and the groups they form.

    Returns vec_id, n_links (other vectors linked directly) and component_id (the smallest vec_id
    reachable). Vectors of different lengths never link, and those that are null, empty, zero, or hold a
    null or non-finite component link with nothing. Equal vectors are compared once and counted as often as
    they occur. Repeated ids are separate vectors of one result row; rows without an id are left out.
    Other columns are ignored.
    """
    ids = vectors.where("vec_id is not null").select(F.col("vec_id").cast("long")).distinct()
    points = stored(directions(vectors), "directions")
    classes = stored(points.groupBy("vector").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "vectors")
    made = grids(classes, min_cosine)
    if not made:
        return ids.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    shared = vectors.sparkSession.sparkContext.broadcast(made)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for mixed in batches:
            for size, part in by_length(mixed, pc.binary_length(mixed.column("vector"))):
                for at in range(0, part.num_rows, 2048):
                    some = part.slice(at, 2048)
                    home, who, cells = shared.value[size].route(matrix(some.column("vector")))
                    for index, cell, visitor in ((np.arange(len(home)), home, False), (who, cells, True)):
                        chosen = some.take(pa.array(index))
                        yield batch(cell=cell.astype(np.int64), visitor=np.full(len(index), visitor), home=home[index].astype(np.int64),
                                    vec_id=chosen.column("vec_id"), copies=chosen.column("copies"), vector=chosen.column("vector"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        residents, visitors = group[~group["visitor"]], group[group["visitor"]]
        if not len(residents) or not len(visitors):
            return pd.DataFrame({"vec_id": [], "links": [], "root": []}).astype("int64")
        a, b = matrix(visitors["vector"]), matrix(residents["vector"])
        id_a, id_b = visitors["vec_id"].to_numpy(), residents["vec_id"].to_numpy()
        close = (a @ b.T >= min_cosine) & (id_a[:, None] != id_b[None, :])
        links_a = close @ residents["copies"].to_numpy()
        x, y = np.nonzero(close & (visitors["home"].to_numpy()[:, None] != residents["home"].to_numpy()[None, :]))
        once = ~shared.value[b.shape[1] * 8].visits(b[y], visitors["home"].to_numpy()[x]) if len(x) else np.empty(0, bool)
        links_b = np.bincount(y[once], visitors["copies"].to_numpy()[x[once]], len(b)).astype(np.int64)
        root_a, root_b, most = id_a.copy(), id_b.copy(), np.iinfo(np.int64).max
        while True:
            lower_a = np.minimum(root_a, np.where(close, root_b[None, :], most).min(1))
            lower_b = np.minimum(root_b, np.where(close, lower_a[:, None], most).min(0))
            if (lower_a == root_a).all() and (lower_b == root_b).all():
                break
            root_a, root_b = lower_a, lower_b
        out = pd.DataFrame({"vec_id": np.r_[id_a, id_b], "links": np.r_[links_a, links_b], "root": np.r_[root_a, root_b]})
        return out[(out["links"] > 0) | (out["root"] != out["vec_id"])]

    routed = stored(classes.mapInArrow(route, "cell long, visitor boolean, home long, vec_id long, copies long, vector binary"), "cells")
    blocks = routed.groupBy("cell").agg(*[F.ceil(F.greatest(F.lit(1), F.count_if(F.col("visitor") == v)) / BLOCK_ROWS).cast("int").alias(n) for n, v in (("across", True), ("down", False))])
    own = F.pmod(F.xxhash64("vec_id"), F.when(F.col("visitor"), F.col("across")).otherwise(F.col("down"))).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.when(F.col("visitor"), F.col("down")).otherwise(F.col("across")) - 1))
    spread = routed.join(blocks, "cell").withColumn("own", own).withColumn("other", other)
    column, line = F.when(F.col("visitor"), F.col("own")).otherwise(F.col("other")), F.when(F.col("visitor"), F.col("other")).otherwise(F.col("own"))
    found = stored(
        spread.withColumns({"column": column, "line": line}).groupBy("cell", "column", "line").applyInPandas(compare, "vec_id long, links long, root long"), "vector-links")
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    groups = components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    members = points.join(classes.select("vector", F.col("vec_id").alias("first"), "copies"), "vector").select("vec_id", "first", "copies")
    placed = (
        members.join(links, members["first"] == links["vec_id"], "left").join(groups, members["first"] == groups["id"], "left")
        .groupBy(members["vec_id"]).agg(F.sum(F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.min(F.coalesce("component", "first")).alias("component_id"))
    )
    return ids.join(placed, "vec_id", "left").select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
