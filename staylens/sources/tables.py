"""The landed raw tables an ingest works from, one Parquet table each."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = ("listing_snapshots", "listing_files", "weather_requests", "weather_payloads", "run_log")


@dataclass(frozen=True)
class RawTables:
    """Lazily read raw tables under one folder (``<root>/<name>.parquet``)."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root.rstrip('/')}/{name}.parquet")

    @property
    def listing_snapshots(self) -> DataFrame:
        return self.table("listing_snapshots")

    @property
    def listing_files(self) -> DataFrame:
        return self.table("listing_files")

    @property
    def weather_requests(self) -> DataFrame:
        return self.table("weather_requests")

    @property
    def weather_payloads(self) -> DataFrame:
        return self.table("weather_payloads")

    @property
    def run_log(self) -> DataFrame:
        return self.table("run_log")
