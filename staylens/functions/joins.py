"""Broadcast policy.

A side is broadcast on a job's own authority only when its size is bounded by
construction: the calendar and the single-point weather dimension hold at most one
row per day, top-k results hold k rows, cluster centres k rows. Metadata tables
(files, requests) and dimensions that grow with the data (hosts, locations) are left
to Spark, which broadcasts them only when their measured size is under
``spark.sql.autoBroadcastJoinThreshold`` (at planning or, with adaptive execution, at
run time) and otherwise shuffles; adaptive execution also splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_broadcast(df: DataFrame) -> DataFrame:
    """Broadcast hint for a side holding at most one row per calendar day."""
    return F.broadcast(df)
