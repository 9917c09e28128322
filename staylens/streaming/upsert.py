"""Keyed tables kept current by streaming micro-batches.

Each micro-batch only appends its own rows, as ``v=<epoch>``, so its work follows its size and not
the table's. Reading picks the newest rows of each key. Writing is idempotent per epoch: when a
restarted query replays an epoch, the same folder is simply overwritten, so a restart neither
loses nor double-counts rows. Old rows stay as history; nothing is deleted here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


class UpsertTable:
    """Parquet table keyed by ``keys`` (null key values compare equal).

    A batch replaces all earlier rows that share its values of ``replace_keys``, by default the keys.
    """

    def __init__(self, path: str, keys: list[str], replace_keys: list[str] | None = None):
        self.path = path.rstrip("/")
        self.keys = keys
        self.replace_keys = replace_keys or keys

    def versions(self, spark: SparkSession) -> list[int]:
        """Committed epochs (folders holding Spark's success marker), oldest first."""
        fs, root = _fs(spark, self.path)
        if not fs.exists(root):
            return []
        out = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if name.startswith("v=") and fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
                    status.getPath(), "_SUCCESS")):
                out.append(int(name[2:]))
        return sorted(out)

    def changes(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        """All appended rows with their epoch ``v`` (only older ones than ``before`` when given)."""
        versions = [v for v in self.versions(spark) if before is None or v < before]
        if not versions:
            return None
        return spark.read.parquet(self.path).where(F.col("v") <= versions[-1])

    def current(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        """The rows that the newest epoch of their ``replace_keys`` brought."""
        changes = self.changes(spark, before)
        if changes is None:
            return None
        newest = Window.partitionBy(*self.replace_keys).orderBy(F.col("v").desc())
        return changes.withColumn("_age", F.rank().over(newest)).where("_age = 1").drop("_age", "v")

    def merge(self, batch: DataFrame, epoch_id: int) -> None:
        """Append the rows of an epoch."""
        batch.write.mode("overwrite").parquet(f"{self.path}/v={epoch_id:012d}")


class CountTable(UpsertTable):
    """Counts ``n`` per key, appended as differences and added up when read; keys at zero are left out."""

    def current(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        changes = self.changes(spark, before)
        return None if changes is None else changes.groupBy(*self.keys).agg(F.sum("n").alias("n")).where("n <> 0")
