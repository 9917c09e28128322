"""Small helpers that the corpus operators share: stored intermediate tables and Arrow results."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.session import new_run_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write the rows once to the shared folder and read them back.

    Later steps then neither repeat the work behind them nor depend on any executor staying alive.
    The table stays in the folder, as the caller's lazy result may still read it.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def batch(**columns: object) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()], list(columns))


def signed(values: np.ndarray) -> np.ndarray:
    """64-bit hashes as Spark's signed long."""
    return values.astype(np.uint64, copy=False).view(np.int64)


def fraction_for(rows: int, bound: int) -> float:
    return 1.0 if rows <= bound else bound / rows


def hash_sample(df: DataFrame, key: str, fraction: float | object, salt: int = 0) -> DataFrame:
    """Rows whose hashed key falls under the fraction: the same rows however the table is split."""
    return df.where(F.pmod(F.xxhash64(F.col(key), F.lit(salt)), F.lit(1 << 30)) < F.lit(1 << 30) * fraction)


def occurring_twice(rows: DataFrame, key: str) -> DataFrame:
    """Rows whose key occurs in more than one row. Keys are counted before they are joined, so frequent ones can be split."""
    return rows.join(rows.groupBy(key).count().where("count > 1").select(key), key, "left_semi")


def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Batches that have rows, counted from 0."""
    number = 0
    for item in batches:
        if item.num_rows:
            yield number, item
            number += 1
