"""The host dimension kept current while listing rows stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.keys import keep_first
from staylens.functions.parsing import null_tokens_sql, typed_sql
from staylens.operators.dimensions import DIM_HOST_SQL
from staylens.schemas import HOST_COLUMNS
from staylens.session import apply_job_conf, new_run_dir
from staylens.sources.listings import loaded_files
from staylens.streaming.listings import stream_table

STREAMED_COLUMNS = [*HOST_COLUMNS, "last_scraped", "id"]


def newest_records(rows: DataFrame) -> DataFrame:
    """Each host's row with the greatest last_scraped, then the greatest listing id."""
    return keep_first(rows, ["host_id"], [F.col("last_scraped").desc(), F.col("id").desc()])


def streamed_hosts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The host dimension after all batches so far."""
    return newest_records(spark.read.parquet(f"{out_dir.rstrip('/')}/records").select(*STREAMED_COLUMNS)).select(*HOST_COLUMNS)


def ingest_hosts(spark: SparkSession, raw_dir: str, out_dir: str, max_files: int | None = None) -> None:
    """Take in the listing rows that have arrived since the last call.

    A batch appends the newest record of each host in it and reads nothing back. Which record is the newest
    of all is decided on reading, so late and repeated rows do no harm and no state is kept.
    """
    apply_job_conf(spark)
    base, out = raw_dir.rstrip("/"), out_dir.rstrip("/")
    rows = stream_table(spark, f"{base}/listing_snapshots.parquet", max_files)
    usable = rows.join(loaded_files(spark.read.parquet(f"{base}/listing_files.parquet")), "source_id", "left_semi")
    typed = usable.selectExpr(*[f"{typed_sql(c, f'({null_tokens_sql(c)})')} AS `{c}`" for c in STREAMED_COLUMNS])
    records = typed.where("host_id is not null and id is not null and last_scraped is not null")

    def append(batch: DataFrame, epoch_id: int) -> None:
        newest_records(batch).write.mode("overwrite").parquet(f"{out}/records/epoch={epoch_id}")

    query = records.writeStream.option("checkpointLocation", f"{out}/_checkpoint").foreachBatch(append).trigger(availableNow=True).start()
    query.awaitTermination()


def dim_host_stream(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per host with its newest record, after streaming every landed row."""
    out = out_dir or new_run_dir(spark, "host-stream")
    ingest_hosts(spark, raw_dir, out)
    return streamed_hosts(spark, out)


DIM_HOST_STREAM_SQL = DIM_HOST_SQL
