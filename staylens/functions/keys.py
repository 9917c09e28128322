"""Surrogate keys and the choice of one row per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def content_key(*cols: str) -> Column:
    """A stable STRING key that is a function of the values alone.

    Each part is the md5 of its text, or '~' for null, so (null, 2) and (2, null)
    differ and no separator can collide. Decimals and integers print at a fixed
    scale, so equal values always give equal keys, in any run.
    """
    parts = [F.coalesce(F.md5(F.col(c).cast("string")), F.lit("~")) for c in cols]
    return F.md5(F.concat(*parts))


def date_key(c: Column) -> Column:
    """yyyyMMdd of a date as BIGINT: the weather dimension's key."""
    return F.date_format(c, "yyyyMMdd").cast("bigint")


def keep_first(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per ``keys``: the first by ``order``; of rows that tie there, any one.

    Only the keys and ``order`` are compared, so a report reads no more columns than it
    uses. A job that goes over the picked rows more than once stores them first
    (``session.stored``), as another pass may pick another of the tied rows.
    Spark turns ``row_number() = 1`` into a map-side partial limit, so even a key
    holding a third of all rows sends at most one row per task through the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_first", F.row_number().over(w)).filter(F.col("_first") == 1).drop("_first")
