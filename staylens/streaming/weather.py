"""Weather payloads and run-log rows arriving as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.session import apply_job_conf, new_run_dir
from staylens.sources.weather import checked_fetches, daily_rows
from staylens.streaming.listings import stream_table
from staylens.streaming.upsert import UpsertTable

DAILY_STREAM_COLUMNS = ("request_id", "date", "temp_mean_c", "precipitation_sum_mm", "latitude", "longitude")
STEP_STATUS_COLUMNS = ("run_id", "step", "source_id", "status", "started_at", "ended_at")


def newest_valid_fetch_updates(payloads: DataFrame, weather_requests: DataFrame) -> DataFrame:
    """Streaming newest valid fetch per request (greatest fetched_at, then fetch_id), update mode.

    Invalid fetches are dropped before the aggregation, so they never displace rows;
    an older fetch arriving late loses to the newer one held in state.
    """
    valid = checked_fetches(payloads).filter(F.col("cause").isNull())
    points = weather_requests.select("request_id", "latitude", "longitude")
    with_point = valid.join(points, "request_id", "inner")
    best = F.max(F.struct("fetched_at", "fetch_id", "latitude", "longitude", "daily")).alias("f")
    return with_point.groupBy("request_id").agg(best).select("request_id", "f.*")


def weather_payload_stream(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily rows per request from its newest valid fetch, kept current as fetches stream in.

    Each micro-batch replaces all days of the requests whose newest fetch changed.
    """
    apply_job_conf(spark)
    base = raw_dir.rstrip("/")
    out = (out_dir or new_run_dir(spark, "weather-stream")).rstrip("/")
    requests = spark.read.parquet(f"{base}/weather_requests.parquet")
    payloads = stream_table(spark, f"{base}/weather_payloads.parquet")
    table = UpsertTable(f"{out}/daily", ["request_id", "date"], replace_keys=["request_id"])

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        days = daily_rows(batch, keep=("latitude", "longitude")).select(*DAILY_STREAM_COLUMNS)
        table.merge(days, epoch_id)

    query = (newest_valid_fetch_updates(payloads, requests).writeStream.outputMode("update")
             .option("checkpointLocation", f"{out}/_checkpoint").foreachBatch(upsert)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    current = table.current(spark)
    if current is None:
        return spark.createDataFrame([], "request_id bigint, date date, temp_mean_c double, "
                                         "precipitation_sum_mm double, latitude double, longitude double")
    return current.select(*DAILY_STREAM_COLUMNS)


def run_log_stream_status(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current status of every (run, step, source) as run-log rows stream in, in any order."""
    apply_job_conf(spark)
    out = (out_dir or new_run_dir(spark, "run-log-stream")).rstrip("/")
    log = stream_table(spark, f"{raw_dir.rstrip('/')}/run_log.parquet")
    latest = log.groupBy("run_id", "step", "source_id").agg(
        F.max(F.struct("started_at", "log_id", "status", "ended_at")).alias("r")
    ).select("run_id", "step", "source_id", "r.status", "r.started_at", "r.ended_at")
    table = UpsertTable(f"{out}/status", ["run_id", "step", "source_id"])
    query = (latest.writeStream.outputMode("update").option("checkpointLocation", f"{out}/_checkpoint")
             .foreachBatch(lambda batch, epoch_id: table.merge(batch, epoch_id))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return table.current(spark).select(*STEP_STATUS_COLUMNS)


# Reference SQL (DuckDB dialect): a finished stream equals the batch result over the same rows.
def _weather_payload_stream_sql() -> str:
    from staylens.sources.weather import WEATHER_INGEST_SQL

    return f"SELECT {', '.join(DAILY_STREAM_COLUMNS)} FROM ({WEATHER_INGEST_SQL})"


WEATHER_PAYLOAD_STREAM_SQL = _weather_payload_stream_sql()
