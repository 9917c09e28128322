"""Files and rows that arrive in any order, over several runs of the stream, give the batch result once."""

from __future__ import annotations

from staylens.plans import jobs
from staylens.schemas import LISTING_COLUMNS
from staylens.sources.listings import listings_ingest
from staylens.sources.tables import RawTables
from staylens.streaming.hosts import ingest_hosts, streamed_hosts
from staylens.streaming.listings import ingest_listing_files, streamed_listings


def test_order_of_arrival_does_not_matter(spark, sf0001, tmp_path):
    raw, out = RawTables(spark, sf0001), str(tmp_path / "out")
    files, rows = raw.listing_files, raw.listing_snapshots
    early = [r["source_id"] for r in files.orderBy("source_id").limit(3).collect()]
    known = files.source_id.isin(early)

    def arrive(name, part):
        part.coalesce(1).write.mode("append").parquet(f"{tmp_path}/raw/{name}.parquet")

    # First some files without all of their rows, with rows of others; then the rest of both.
    arrive("listing_files", files.where(known))
    arrive("listing_snapshots", rows.where("hash(id, source_id) % 2 = 0"))
    ingest_listing_files(spark, f"{tmp_path}/raw", out)
    seen = {r["source_id"] for r in streamed_listings(spark, out).select("source_id").distinct().collect()}
    assert seen <= set(early)
    arrive("listing_files", files.where(~known))
    arrive("listing_snapshots", rows.where("NOT hash(id, source_id) % 2 = 0"))
    for _ in range(2):
        ingest_listing_files(spark, f"{tmp_path}/raw", out)
    found, expected = streamed_listings(spark, out).select(*LISTING_COLUMNS), listings_ingest(rows, files)
    assert found.count() == expected.count() > 0
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()


def test_hosts_are_the_same_after_late_rows_and_restarts(spark, sf0001, tmp_path):
    raw, out = RawTables(spark, sf0001), str(tmp_path / "out")
    raw.listing_files.write.parquet(f"{tmp_path}/raw/listing_files.parquet")
    late = "source_id LIKE '%-06-%'"
    for part in (f"NOT {late}", late, f"{late} AND hash(id) % 3 = 0"):
        raw.listing_snapshots.where(part).repartition(2).write.mode("append").parquet(f"{tmp_path}/raw/listing_snapshots.parquet")
        ingest_hosts(spark, f"{tmp_path}/raw", out, max_files=1)
    found, expected = streamed_hosts(spark, out), jobs.dim_host(spark, sf0001)
    assert found.count() == expected.count() > 0
    assert found.exceptAll(expected).isEmpty()
