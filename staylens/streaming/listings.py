"""Listing rows and files arriving as streams.

The current row per listing is a streaming aggregation (``max`` of an ordering
struct per id) whose state lives in the checkpoint; each micro-batch appends its
changed listings to a table. Neighbourhood counts are maintained incrementally from
the same changes: a listing that moves subtracts one from its old
(neighbourhood, host) pair and adds one to its new pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staylens.functions.parsing import null_tokens_sql, typed_sql
from staylens.schemas import LISTING_COLUMNS
from staylens.session import apply_job_conf, new_run_dir
from staylens.sources.listings import file_outcomes, loaded_files
from staylens.streaming.upsert import CountTable, UpsertTable

CURRENT_COLUMNS = ("id", "last_scraped", "host_id", "neighbourhood_cleansed", "price", "review_scores_rating")
FILE_STREAM_COLUMNS = ("id", "last_scraped", "name", "host_id", "price", "review_scores_rating",
                       "neighbourhood_cleansed")


def _typed(col: str) -> str:
    return f"{typed_sql(col, f'({null_tokens_sql(col)})')} AS `{col}`"


def stream_table(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """A Parquet table read as a stream of arriving files, schema taken from its footer.

    ``path`` is a folder of part files, or one file, in which case its folder is
    watched for files of that name.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    folder, _, name = path.rstrip("/").rpartition("/")
    if name.endswith(".parquet") and not _is_dir(spark, path):
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def current_listing_updates(rows: DataFrame, listing_files: DataFrame) -> DataFrame:
    """Streaming current row per listing id among rows of loaded files (update mode).

    The newest row wins by last_scraped, then snapshot_date, then source_id, so a late
    or repeated row never replaces a newer one.
    """
    loaded = loaded_files(listing_files)
    typed = rows.join(loaded, "source_id", "inner").selectExpr(
        *[_typed(c) for c in CURRENT_COLUMNS], "snapshot_date", "source_id"
    ).filter(F.col("id").isNotNull() & F.col("last_scraped").isNotNull())
    order = F.struct("last_scraped", "snapshot_date", "source_id",
                     *[c for c in CURRENT_COLUMNS if c not in ("id", "last_scraped")])
    return typed.groupBy("id").agg(F.max(order).alias("r")).select(
        "id", *[F.col(f"r.{c}").alias(c) for c in CURRENT_COLUMNS if c != "id"]
    )


def pair_deltas(previous: DataFrame | None, batch: DataFrame) -> DataFrame:
    """(+1 for the new, -1 for the old) counts per (neighbourhood, host) for listings in ``batch``."""
    new = batch.select("neighbourhood_cleansed", "host_id", F.lit(1).alias("n"))
    if previous is None:
        return new
    old = previous.join(batch.select("id"), "id", "left_semi").select(
        "neighbourhood_cleansed", "host_id", F.lit(-1).alias("n")
    )
    return new.unionByName(old)


def run_listing_stream(spark: SparkSession, raw_dir: str, out_dir: str | None = None,
                       max_files: int | None = None) -> dict[str, UpsertTable]:
    """Run the listing stream to the end of the landed rows; returns its current and pair tables."""
    apply_job_conf(spark)
    out = (out_dir or new_run_dir(spark, "listing-stream")).rstrip("/")
    files = spark.read.parquet(f"{raw_dir.rstrip('/')}/listing_files.parquet")
    rows = stream_table(spark, f"{raw_dir.rstrip('/')}/listing_snapshots.parquet", max_files)
    current = UpsertTable(f"{out}/current", ["id"])
    pairs = CountTable(f"{out}/pairs", ["neighbourhood_cleansed", "host_id"])

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        previous = current.current(batch.sparkSession, before=epoch_id)
        deltas = pair_deltas(previous, batch).groupBy("neighbourhood_cleansed", "host_id").agg(F.sum("n").alias("n"))
        pairs.merge(deltas.where("n <> 0"), epoch_id)
        current.merge(batch, epoch_id)
        batch.unpersist()

    query = (
        current_listing_updates(rows, files).writeStream.outputMode("update")
        .option("checkpointLocation", f"{out}/_checkpoint")
        .foreachBatch(upsert).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return {"current": current, "pairs": pairs}


def listing_stream_latest(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current row per listing after streaming every landed row, read from the upserted table."""
    tables = run_listing_stream(spark, raw_dir, out_dir)
    return tables["current"].current(spark).select(*CURRENT_COLUMNS)


def listing_stream_neighbourhood_counts(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per neighbourhood: current listings and distinct hosts, maintained while rows stream in."""
    tables = run_listing_stream(spark, raw_dir, out_dir)
    pairs = tables["pairs"].current(spark)
    return pairs.groupBy("neighbourhood_cleansed").agg(
        F.sum("n").cast("bigint").alias("listings"),
        F.count_if(F.col("host_id").isNotNull() & (F.col("n") > 0)).cast("bigint").alias("hosts"),
    )


def append_stream(rows: DataFrame, out: str, name: str) -> StreamingQuery:
    """Append all rows that have arrived to a Parquet table, each exactly once across restarts."""
    return (rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", f"{out}/_checkpoint_{name}")
            .trigger(availableNow=True).start(f"{out}/{name}"))


def streamed_listings(spark: SparkSession, out_dir: str) -> DataFrame:
    """The appended rows of all files judged loaded so far, as 40 text columns with their source_id."""
    out = out_dir.rstrip("/")
    loaded = spark.read.parquet(f"{out}/file_status").where("loaded").select("source_id")
    return spark.read.parquet(f"{out}/landed_rows").join(loaded, "source_id", "left_semi")


def ingest_listing_files(spark: SparkSession, raw_dir: str, out_dir: str) -> None:
    """Take in the listing files and rows that have arrived since the last call.

    Rows are appended as they come, and each file's status once its record is there. Which rows count follows
    from the two tables when they are read. So neither stream waits for the other, in whatever order files and
    rows arrive, and no row is kept as state.
    """
    apply_job_conf(spark)
    base, out = raw_dir.rstrip("/"), out_dir.rstrip("/")
    files = stream_table(spark, f"{base}/listing_files.parquet")
    rows = stream_table(spark, f"{base}/listing_snapshots.parquet")
    cleaned = rows.selectExpr(*[f"{null_tokens_sql(c)} AS `{c}`" for c in LISTING_COLUMNS], "source_id")
    queries = [append_stream(cleaned, out, "landed_rows"), append_stream(file_outcomes(files), out, "file_status")]
    for query in queries:
        query.awaitTermination()


def listing_files_stream_ingest(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Listings of every usable file after streaming all that has arrived."""
    out = out_dir or new_run_dir(spark, "listing-files-stream")
    ingest_listing_files(spark, raw_dir, out)
    return streamed_listings(spark, out).select(*FILE_STREAM_COLUMNS)


# Reference SQL (DuckDB dialect): a finished stream equals the batch result over the same rows.

def _projection(sql: str, cols) -> str:
    return f"SELECT {', '.join(cols)} FROM ({sql})"


def _reference_sql():
    from staylens.operators.analytics import NEIGHBOURHOOD_DISTRIBUTION_SQL
    from staylens.operators.staging import LATEST_LISTING_PER_ID_SQL, LISTINGS_INGEST_SQL

    return (
        _projection(LATEST_LISTING_PER_ID_SQL, CURRENT_COLUMNS),
        _projection(NEIGHBOURHOOD_DISTRIBUTION_SQL, ("neighbourhood_cleansed", "listings", "hosts")),
        _projection(LISTINGS_INGEST_SQL, FILE_STREAM_COLUMNS),
    )


LISTING_STREAM_LATEST_SQL, LISTING_STREAM_NEIGHBOURHOOD_COUNTS_SQL, LISTING_FILES_STREAM_INGEST_SQL = _reference_sql()
