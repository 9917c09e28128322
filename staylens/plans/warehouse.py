"""The star schema, built lazily from raw tables or read from a written warehouse.

``Warehouse`` wires the operators into one lineage: ingest, staging, the five
dimensions, the fact and the star. Every attribute is a lazy DataFrame; nothing runs
until a job acts on it, and Catalyst prunes what a given query does not use.
``build_warehouse`` writes the tables, cutting lineage at the staged table.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators import dimensions as dims
from staylens.operators.fact import (
    attach_weather,
    check_keys,
    dedupe_grain,
    fact_listings,
    fact_projection,
    latest_fact,
    latest_per_listing,
    listing_star,
    star_from_staged,
)
from staylens.operators.fact import STAR_VIEW
from staylens.operators.history import dim_host_history
from staylens.operators.staging import fact_eligible, stage_listings
from staylens.schemas import LISTING_COLUMNS, LOCATION_COLUMNS, MAIN_POINT, PROPERTY_COLUMNS
from staylens.sources.listings import landed_rows, listings_ingest
from staylens.sources.tables import RawTables
from staylens.sources.weather import stage_weather, weather_ingest

WAREHOUSE_TABLES = ("dim_host", "dim_host_history", "dim_property", "dim_location", "dim_date", "dim_weather", "fact_listings")


class Warehouse:
    """All warehouse tables of one set of raw tables, as lazy DataFrames."""

    def __init__(self, raw: RawTables, hemisphere: str = "south", point: tuple[float, float] = MAIN_POINT,
                 staged: DataFrame | None = None, listing_snapshots: DataFrame | None = None,
                 listing_files: DataFrame | None = None, staged_weather: DataFrame | None = None):
        self.raw = raw
        self.hemisphere = hemisphere
        self.point = point
        self._staged = staged
        self._snapshots = listing_snapshots
        self._files = listing_files
        self._staged_weather = staged_weather

    @classmethod
    def from_dir(cls, spark: SparkSession, raw_dir: str, **kwargs) -> "Warehouse":
        return cls(RawTables(spark, raw_dir), **kwargs)

    @property
    def spark(self) -> SparkSession:
        return self.raw.spark

    # raw inputs (overridable, e.g. to stage one snapshot only)
    @cached_property
    def listing_snapshots(self) -> DataFrame:
        return self._snapshots if self._snapshots is not None else self.raw.listing_snapshots

    @cached_property
    def listing_files(self) -> DataFrame:
        return self._files if self._files is not None else self.raw.listing_files

    # listings
    @cached_property
    def landed(self) -> DataFrame:
        """Raw text rows of loaded files, with source_id and snapshot_date."""
        return landed_rows(self.listing_snapshots, self.listing_files)

    @cached_property
    def ingested(self) -> DataFrame:
        """Appended listings with lineage columns (source_id, snapshot_date)."""
        return listings_ingest(self.listing_snapshots, self.listing_files, keep_source=True)

    @cached_property
    def staged(self) -> DataFrame:
        """Typed listings with parse_errors and lineage columns."""
        if self._staged is not None:
            return self._staged
        return stage_listings(self.ingested)

    @cached_property
    def eligible(self) -> DataFrame:
        return fact_eligible(self.staged)

    @cached_property
    def latest_listings(self) -> DataFrame:
        """One staged row per listing id (its latest scrape), without lineage columns."""
        return latest_per_listing(self.eligible).select(*LISTING_COLUMNS)

    # weather
    @cached_property
    def weather_rows(self) -> DataFrame:
        """Daily rows of each request's newest valid fetch, with fetch_id and fetched_at."""
        return weather_ingest(self.raw.weather_requests, self.raw.weather_payloads, keep_fetch=True)

    @cached_property
    def staged_weather(self) -> DataFrame:
        if self._staged_weather is not None:
            return self._staged_weather
        return stage_weather(self.weather_rows)

    # dimensions and fact
    @cached_property
    def dim_weather(self) -> DataFrame:
        return dims.dim_weather(self.staged_weather, *self.point)

    @cached_property
    def dim_host(self) -> DataFrame:
        return dims.dim_host(self.eligible)

    @cached_property
    def dim_host_history(self) -> DataFrame:
        return dim_host_history(self.eligible)

    @cached_property
    def dim_property(self) -> DataFrame:
        return dims.dim_property(self.eligible)

    @cached_property
    def dim_location(self) -> DataFrame:
        return dims.dim_location(self.eligible)

    @cached_property
    def dim_date(self) -> DataFrame:
        return dims.dim_date(self.eligible, self.dim_weather, self.hemisphere)

    @cached_property
    def wide_fact(self) -> DataFrame:
        """Staged fact rows (one per listing and scrape date) with their weather."""
        return attach_weather(dedupe_grain(self.eligible, ["id", "last_scraped"]), self.dim_weather)

    @cached_property
    def wide_latest(self) -> DataFrame:
        """Each listing's latest staged row with its weather: one shuffle, straight from staging."""
        return attach_weather(latest_per_listing(self.eligible), self.dim_weather)

    @cached_property
    def fact(self) -> DataFrame:
        return fact_projection(self.wide_fact)

    @cached_property
    def latest_fact(self) -> DataFrame:
        return fact_projection(self.wide_latest)

    def star(self, latest: bool = False, host: bool = True, weather: bool = True,
             register: bool = False) -> DataFrame:
        """The listing star.

        ``host=False`` leaves out the host attributes and their join; ``weather=False``
        leaves out the weather key and measures, and with them the payload parsing and
        the weather join (Catalyst cannot prove the weather dimension unique per day,
        so it would keep that left join even when no weather column is used).
        """
        if weather:
            wide = self.wide_latest if latest else self.wide_fact
        else:
            wide = latest_per_listing(self.eligible) if latest else dedupe_grain(self.eligible, ["id", "last_scraped"])
        out = star_from_staged(wide, self.dim_host if host else None, self.hemisphere, weather=weather)
        if register:
            out.createOrReplaceTempView(STAR_VIEW)
        return out

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, "fact" if name == "fact_listings" else name) for name in WAREHOUSE_TABLES}


class StoredWarehouse:
    """A written warehouse read back: the same table attributes as ``Warehouse``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{name}")

    @property
    def fact(self) -> DataFrame:
        return self._read("fact_listings")

    def __getattr__(self, name: str) -> DataFrame:
        if name in WAREHOUSE_TABLES or name in ("stage_listings", "stage_weather"):
            return self._read(name)
        raise AttributeError(name)

    def star(self, latest: bool = False, host: bool = True, register: bool = False) -> DataFrame:
        return listing_star(self.fact, self.dim_host if host else None, self.dim_property, self.dim_location,
                            self.dim_date, self.dim_weather, latest=latest, register=register)

    @property
    def latest_fact(self) -> DataFrame:
        return latest_fact(self.fact)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def build_warehouse(spark: SparkSession, raw_dir: str, out_dir: str, hemisphere: str = "south") -> DataFrame:
    """Stage the raw tables and write the star schema under ``out_dir``.

    The typed staging tables are written first and read back, which cuts lineage:
    dimensions and fact are computed from stored Parquet, not by re-parsing the raw
    text, and a lost executor only reruns from there. The fact is partitioned by
    last_scraped. Returns one row per written table with its row count.
    """
    out = out_dir.rstrip("/")
    source = Warehouse.from_dir(spark, raw_dir, hemisphere=hemisphere)
    write_table(source.staged, f"{out}/stage_listings")
    write_table(source.staged_weather, f"{out}/stage_weather")
    wh = Warehouse(source.raw, hemisphere=hemisphere, staged=spark.read.parquet(f"{out}/stage_listings"),
                   staged_weather=spark.read.parquet(f"{out}/stage_weather"))
    for name in ("dim_weather", "dim_date", "dim_host", "dim_host_history", "dim_property", "dim_location"):
        write_table(getattr(wh, name), f"{out}/{name}")
    stored = StoredWarehouse(spark, out)
    fact = fact_listings(wh.eligible, stored.dim_weather)
    write_table(fact, f"{out}/fact_listings", partition_by=["last_scraped"])
    # Validate the stored star: the checks read only key columns of the written tables.
    write_table(key_checks(stored.stage_listings, stored).coalesce(1), f"{out}/check_keys")
    summary = None
    for name in ("stage_listings", "stage_weather", *WAREHOUSE_TABLES, "check_keys"):
        part = spark.read.parquet(f"{out}/{name}").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.col("row_count").cast("bigint"), F.lit(f"{out}/{name}").alias("path")
        )
        summary = part if summary is None else summary.unionByName(part)
    return summary


DIMENSION_KEYS = {
    "dim_host": ["host_id"],
    "dim_property": list(PROPERTY_COLUMNS),
    "dim_location": list(LOCATION_COLUMNS),
    "dim_date": ["full_date"],
    "dim_weather": ["weather_date"],
}


def key_checks(staged: DataFrame, wh) -> DataFrame:
    """Key violations of staged listings, the fact and the five dimensions of ``wh``."""
    dims = {name: (getattr(wh, name), keys) for name, keys in DIMENSION_KEYS.items()}
    return check_keys(staged, wh.fact, dims, wh.dim_host)
