"""Runnable jobs: each takes a session and the folder of raw tables and returns a DataFrame.

These are the entry points a scheduler or notebook calls. Each builds the lazy
warehouse lineage it needs and applies one operator; Catalyst prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.operators import analytics, correlation, drift, exposure, models, snapshots, spatial, staging
from staylens.operators import weather_analytics as wxa
from staylens.operators.fact import dedupe_grain
from staylens.operators.fact import listing_plausibility_checks as _plausibility
from staylens.plans import ingest, merge, quarantine, refresh
from staylens.plans.warehouse import Warehouse, key_checks
from staylens.schemas import MAIN_POINT
from staylens.session import apply_job_conf, new_run_dir, stored
from staylens.sources.requests import DEFAULT_ARCHIVE_URL
from staylens.sources import listings as listing_source
from staylens.sources import requests
from staylens.sources import weather as weather_source
from staylens.streaming import hosts as stream_hosts
from staylens.streaming import listings as stream_listings
from staylens.streaming import weather as stream_weather


def _warehouse(spark: SparkSession, raw_dir: str, **kwargs) -> Warehouse:
    apply_job_conf(spark)
    return Warehouse.from_dir(spark, raw_dir, **kwargs)


# ingest and staging

def listings_ingest(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Appended rows of every usable listings file: 40 text columns, null tokens made null."""
    wh = _warehouse(spark, raw_dir)
    return listing_source.listings_ingest(wh.listing_snapshots, wh.listing_files)


def stage_listings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Typed listings, one row per ingested row, with per-row parse_errors."""
    return _warehouse(spark, raw_dir).staged.drop("source_id", "snapshot_date")


def parse_error_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _warehouse(spark, raw_dir)
    return staging.parse_error_report(wh.ingested)


def column_null_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    return staging.column_null_profile(_warehouse(spark, raw_dir).landed)


def quarantine_listing_rows(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write staged and quarantined rows apart; the quarantined ones with their reason."""
    landed = _warehouse(spark, raw_dir).landed
    return quarantine.write_listing_rows(landed, f"{out_dir or new_run_dir(spark, 'staged')}/listing_rows")[1]


def duplicate_listing_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    return staging.duplicate_listing_keys(_warehouse(spark, raw_dir).staged)


def listing_row_reconciliation(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """What became of every landed listing row, counted per file and checked against the written tables."""
    return quarantine.reconciled_rows(_warehouse(spark, raw_dir), out_dir or new_run_dir(spark, "reconciled"))


def latest_listing_per_id(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _warehouse(spark, raw_dir).latest_listings


def weather_ingest(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Daily rows of each weather request's newest valid fetch."""
    wh = _warehouse(spark, raw_dir)
    return weather_source.weather_ingest(wh.raw.weather_requests, wh.raw.weather_payloads)


def stage_weather(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _warehouse(spark, raw_dir).staged_weather


def snapshot_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _warehouse(spark, raw_dir)
    return snapshots.snapshot_counts(wh.listing_files, listing_source.file_outcomes(wh.listing_files), wh.staged)


# dimensions, fact and star

def dim_host(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _warehouse(spark, raw_dir).dim_host


def dim_host_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every version of each host's record with the period it held."""
    return _warehouse(spark, raw_dir).dim_host_history


def dim_property(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _warehouse(spark, raw_dir).dim_property


def dim_location(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _warehouse(spark, raw_dir).dim_location


def dim_date(spark: SparkSession, raw_dir: str, hemisphere: str = "south") -> DataFrame:
    return _warehouse(spark, raw_dir, hemisphere=hemisphere).dim_date


def dim_weather(spark: SparkSession, raw_dir: str, latitude: float = MAIN_POINT[0],
                longitude: float = MAIN_POINT[1]) -> DataFrame:
    return _warehouse(spark, raw_dir, point=(latitude, longitude)).dim_weather


def fact_listings(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _warehouse(spark, raw_dir).fact


def listing_star(spark: SparkSession, raw_dir: str, latest: bool = False) -> DataFrame:
    """The wide star, registered as the temporary view ``listing_star``."""
    return _warehouse(spark, raw_dir).star(latest=latest, register=True)


def check_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = _warehouse(spark, raw_dir)
    staged, weather = stored(raw.staged, "staged-listings"), stored(raw.staged_weather, "staged-weather")
    return key_checks(staged, Warehouse(raw.raw, staged=staged, staged_weather=weather))


def listing_plausibility_checks(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _plausibility(_warehouse(spark, raw_dir).fact)


# current-listing analytics

def neighbourhood_distribution(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.neighbourhood_distribution(_warehouse(spark, raw_dir).star(latest=True, host=False, weather=False))


def neighbourhood_quality(spark: SparkSession, raw_dir: str, min_rated: int = 1) -> DataFrame:
    return analytics.neighbourhood_quality(_warehouse(spark, raw_dir).star(latest=True, host=False, weather=False), min_rated)


def segment_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.segment_profile(_warehouse(spark, raw_dir).star(latest=True, host=False, weather=False))


def neighbourhood_group_rollup(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.neighbourhood_group_rollup(_warehouse(spark, raw_dir).star(latest=True, host=False, weather=False))


def top_hosts_by_listings(spark: SparkSession, raw_dir: str, k: int = 10) -> DataFrame:
    wh = _warehouse(spark, raw_dir)
    return analytics.top_hosts_by_listings(wh.star(latest=True, host=False, weather=False), wh.dim_host, k)


def host_portfolio_spread(spark: SparkSession, raw_dir: str, min_listings: int = 2) -> DataFrame:
    rows = _warehouse(spark, raw_dir).star(latest=True, host=False, weather=False)
    return analytics.host_portfolio_spread(
        stored(rows.select("host_id", "neighbourhood_cleansed", "property_type"), "host-portfolios"), min_listings)


def superhost_rating_gap(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.superhost_rating_gap(_warehouse(spark, raw_dir).star(latest=True, weather=False))


def room_type_mix(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.room_type_mix(_warehouse(spark, raw_dir).star(latest=True, host=False, weather=False))


def multi_listing_hosts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.multi_listing_hosts(_warehouse(spark, raw_dir).star(latest=True, host=False, weather=False))


def neighbourhood_price_stats(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.neighbourhood_price_stats(_warehouse(spark, raw_dir).star(latest=True, host=False, weather=False))


def approx_price_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.approx_price_quantiles(_warehouse(spark, raw_dir).star(latest=True, host=False, weather=False))


def approx_distinct_hosts_by_neighbourhood(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.approx_distinct_hosts(_warehouse(spark, raw_dir).star(host=False, weather=False))


def neighbourhood_revenue_occupancy(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.neighbourhood_revenue_occupancy(_warehouse(spark, raw_dir).star(latest=True, host=False,
                                                                                     weather=False))


def listing_density_grid(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.listing_density_grid(_warehouse(spark, raw_dir).star(latest=True, host=False, weather=False))


def host_tenure_quality(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.host_tenure_quality(_warehouse(spark, raw_dir).star(latest=True, weather=False))


def minimum_stay_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.minimum_stay_profile(_warehouse(spark, raw_dir).star(latest=True, host=False, weather=False))


def response_time_quality(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.response_time_quality(_warehouse(spark, raw_dir).star(latest=True, weather=False))


def stratified_listing_sample(spark: SparkSession, raw_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    return analytics.stratified_listing_sample(_warehouse(spark, raw_dir).star(latest=True, host=False, weather=False),
                                               fraction, seed)


def rating_by_scrape_day_weather(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.rating_by_scrape_day_weather(_warehouse(spark, raw_dir).star(host=False))


def scrape_day_weather_context(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _warehouse(spark, raw_dir)
    return analytics.scrape_day_weather_context(wh.fact, wh.dim_weather)


def weather_rating_correlation(spark: SparkSession, raw_dir: str) -> DataFrame:
    return correlation.weather_rating_correlation(_warehouse(spark, raw_dir).star(host=False))


def rating_weather_correlation_by_room_type(spark: SparkSession, raw_dir: str) -> DataFrame:
    return correlation.weather_rating_correlation(_warehouse(spark, raw_dir).star(host=False), by=("room_type",))


# snapshot comparisons

def snapshot_listing_churn(spark: SparkSession, raw_dir: str) -> DataFrame:
    return snapshots.snapshot_listing_churn(_warehouse(spark, raw_dir).eligible)


def listing_lifecycle(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per listing: first and last scrape, scrapes, snapshots, distinct prices and hosts."""
    wh = _warehouse(spark, raw_dir)
    return snapshots.listing_lifecycle(dedupe_grain(wh.eligible, ["id", "last_scraped"]))


def price_change_by_neighbourhood(spark: SparkSession, raw_dir: str) -> DataFrame:
    return snapshots.price_change_by_neighbourhood(_warehouse(spark, raw_dir).eligible)


def host_attribute_changes(spark: SparkSession, raw_dir: str) -> DataFrame:
    return snapshots.host_attribute_changes(_warehouse(spark, raw_dir).eligible)


def review_growth(spark: SparkSession, raw_dir: str) -> DataFrame:
    return snapshots.review_growth(_warehouse(spark, raw_dir).eligible)


def neighbourhood_rating_change(spark: SparkSession, raw_dir: str) -> DataFrame:
    return snapshots.neighbourhood_rating_change(_warehouse(spark, raw_dir).eligible)


# weather reports

def weather_summary(spark: SparkSession, raw_dir: str, months: list[int] | None = None) -> DataFrame:
    return wxa.weather_summary(_warehouse(spark, raw_dir).dim_weather, months)


def weather_extremes(spark: SparkSession, raw_dir: str, k: int = 5) -> DataFrame:
    return wxa.weather_extremes(_warehouse(spark, raw_dir).dim_weather, k)


def wet_spell_lengths(spark: SparkSession, raw_dir: str) -> DataFrame:
    return wxa.wet_spell_lengths(_warehouse(spark, raw_dir).dim_weather)


def weather_rolling_temperature(spark: SparkSession, raw_dir: str) -> DataFrame:
    return wxa.weather_rolling_temperature(_warehouse(spark, raw_dir).dim_weather)


def wind_direction_sectors(spark: SparkSession, raw_dir: str) -> DataFrame:
    return wxa.wind_direction_sectors(_warehouse(spark, raw_dir).dim_weather)


def weather_point_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return wxa.weather_point_summary(_warehouse(spark, raw_dir).staged_weather)


def weather_coverage_gaps(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _warehouse(spark, raw_dir)
    return wxa.weather_coverage_gaps(wh.raw.weather_requests,
                                     weather_source.weather_ingest(wh.raw.weather_requests, wh.raw.weather_payloads))


def duplicate_weather_points(spark: SparkSession, raw_dir: str) -> DataFrame:
    return wxa.duplicate_weather_points(_warehouse(spark, raw_dir).raw.weather_requests)


def weather_plausibility_checks(spark: SparkSession, raw_dir: str) -> DataFrame:
    return wxa.weather_plausibility_checks(_warehouse(spark, raw_dir).staged_weather)


def weather_revisions(spark: SparkSession, raw_dir: str) -> DataFrame:
    return wxa.weather_revisions(_warehouse(spark, raw_dir).raw.weather_payloads)



# ingest runs and their logs

def source_status(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = _warehouse(spark, raw_dir).raw
    return ingest.source_status(raw.listing_files, raw.weather_requests, raw.weather_payloads)


def ingest_run(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole ingest run; writes the outputs and run log, returns each source's outcome."""
    apply_job_conf(spark)
    return ingest.ingest_run(spark, raw_dir, out_dir)


def resume_ingest(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = _warehouse(spark, raw_dir).raw
    return ingest.resume_plan(raw.run_log, raw.listing_files, raw.weather_requests)


def run_step_log(spark: SparkSession, raw_dir: str) -> DataFrame:
    return ingest.run_step_log(_warehouse(spark, raw_dir).raw.run_log)


def weather_request_urls(spark: SparkSession, raw_dir: str, base_url: str = DEFAULT_ARCHIVE_URL) -> DataFrame:
    return requests.weather_request_urls(_warehouse(spark, raw_dir).raw.weather_requests, base_url)


# streams (each runs to the end of the landed data, then returns its current table)

def listing_stream_latest(spark: SparkSession, raw_dir: str) -> DataFrame:
    return stream_listings.listing_stream_latest(spark, raw_dir)


def dim_host_stream(spark: SparkSession, raw_dir: str) -> DataFrame:
    return stream_hosts.dim_host_stream(spark, raw_dir)


def listing_stream_neighbourhood_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return stream_listings.listing_stream_neighbourhood_counts(spark, raw_dir)


def listing_files_stream_ingest(spark: SparkSession, raw_dir: str) -> DataFrame:
    return stream_listings.listing_files_stream_ingest(spark, raw_dir)


def weather_payload_stream(spark: SparkSession, raw_dir: str) -> DataFrame:
    return stream_weather.weather_payload_stream(spark, raw_dir)


def run_log_stream_status(spark: SparkSession, raw_dir: str) -> DataFrame:
    return stream_weather.run_log_stream_status(spark, raw_dir)


# incremental merges and whole-warehouse runs

def merge_snapshot_into_fact(spark: SparkSession, raw_dir: str) -> DataFrame:
    return merge.merge_snapshot_into_fact(spark, raw_dir)


def upsert_dim_host(spark: SparkSession, raw_dir: str) -> DataFrame:
    return merge.upsert_dim_host(spark, raw_dir)


def warehouse_build(spark: SparkSession, raw_dir: str) -> DataFrame:
    return refresh.warehouse_build(spark, raw_dir)


def warehouse_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    return refresh.warehouse_refresh(spark, raw_dir)


def dashboard_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    return refresh.dashboard_refresh(spark, raw_dir)


def snapshot_drift(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Columns whose nulls, failures or values changed between the snapshots."""
    return drift.snapshot_drift(_warehouse(spark, raw_dir).ingested)


# spatial and models

def nearest_weather_point(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _warehouse(spark, raw_dir)
    return spatial.nearest_weather_point(wh.star(latest=True, host=False, weather=False), wh.staged_weather)


def weather_point_distance_bias(spark: SparkSession, raw_dir: str,
                                studied: tuple[float, float] = MAIN_POINT) -> DataFrame:
    """Whether the studied weather point stands for the whole city: distances and ratings per point."""
    wh = _warehouse(spark, raw_dir)
    rows = wh.star(latest=True, host=False, weather=False)
    located = stored(rows.select("listing_id", "latitude", "longitude", "review_scores_rating"), "rated")
    return spatial.weather_point_distance_bias(located, wh.staged_weather, studied)


def comparable_listing_prices(spark: SparkSession, raw_dir: str, k: int = 10) -> DataFrame:
    """Current listings priced above or below their nearest comparable ones."""
    rows = _warehouse(spark, raw_dir).star(latest=True, host=False, weather=False)
    used = rows.select("listing_id", "price", "latitude", "longitude", "room_type", "accommodates")
    return spatial.comparable_listing_prices(stored(used, "priced"), k)


def listing_weather_exposure(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The weather near each listing between its two snapshots, beside its rating change."""
    wh = _warehouse(spark, raw_dir)
    rows = wh.eligible.select("id", "last_scraped", "snapshot_date", "source_id", "review_scores_rating")
    return exposure.listing_weather_exposure(rows, nearest_weather_point(spark, raw_dir), wh.staged_weather)


def rating_change_weather_correlation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Whether ratings moved with the weather between the snapshots."""
    return exposure.exposure_correlation(listing_weather_exposure(spark, raw_dir))


def new_review_rating_by_weather(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How guests rated stays between the snapshots, beside the weather of that time."""
    return exposure.new_review_rating_by_weather(_warehouse(spark, raw_dir).eligible, listing_weather_exposure(spark, raw_dir))


def location_clusters(spark: SparkSession, raw_dir: str, k: int = 8) -> DataFrame:
    rows = _warehouse(spark, raw_dir).star(latest=True, host=False, weather=False)
    return spatial.location_clusters(stored(rows.select("listing_id", "latitude", "longitude"), "located"), k=k)


def rating_weather_regression(spark: SparkSession, raw_dir: str) -> DataFrame:
    return models.rating_weather_regression(_warehouse(spark, raw_dir).star(latest=True, host=False))


def listing_price_model(spark: SparkSession, raw_dir: str) -> DataFrame:
    rows = _warehouse(spark, raw_dir).star(latest=True, host=False, weather=False)
    used = rows.select("listing_id", "price", *models.PRICE_CATEGORIES, *models.PRICE_NUMBERS)
    return models.listing_price_model(stored(used, "priced"))
