"""Fetching a manifest with an injected transport: failures isolated, bodies landed once."""

from __future__ import annotations

import os
import uuid

import pytest

from staylens.sources.fetch import fetch_manifest, fetch_sources


def test_fetch_isolates_failures_and_lands_bodies(spark, scratch_dir):
    manifest = spark.createDataFrame([
        ("ok", "https://example.invalid/ok", 30),
        ("slow", "https://example.invalid/slow", 30),
        ("down", "https://example.invalid/down", 30),
        ("broken", "https://example.invalid/broken", 30),
        ("breaks off", "https://example.invalid/breaks", 30),
        ("nourl", None, 30),
    ], "source_id string, url string, timeout_s int")

    calls = os.path.join(scratch_dir, "calls")
    os.makedirs(calls)

    def get(row):
        # Made-up responses standing in for a remote service, which counts its requests.
        name = row["source_id"]
        open(os.path.join(calls, f"{name}-{uuid.uuid4().hex}"), "w").close()
        if name == "slow":
            raise TimeoutError("read timed out")
        if name == "down":
            raise ConnectionError("refused")
        if name == "broken":
            return 500, b"oops"
        return 200, body(name)

    def body(name):
        yield b'{"daily": '
        if name == "breaks off":
            raise ConnectionResetError("gone")
        yield b"{}}"

    landing = os.path.join(scratch_dir, "landing")
    fetched = fetch_sources(manifest, landing, get)
    assert fetched.count() == 6
    first = {r["source_id"]: r for r in fetched.collect()}
    assert sorted(name.rpartition("-")[0] for name in os.listdir(calls)) == ["breaks off", "broken", "down", "ok", "slow"]
    assert first["ok"]["status"] == "landed" and first["ok"]["bytes"] == 13
    assert open(first["ok"]["path"], "rb").read() == b'{"daily": {}}'
    assert first["slow"]["error"].startswith("timeout") and first["down"]["error"].startswith("connection")
    assert first["broken"]["http_status"] == 500 and first["nourl"]["error"] == "no_url"
    assert first["breaks off"]["error"] == "connection: gone" and first["breaks off"]["path"] is None
    again = {r["source_id"]: r for r in fetch_sources(manifest, landing, get).collect()}
    assert {k: v["status"] for k, v in again.items()} == {k: v["status"] for k, v in first.items()}
    assert again["ok"]["path"] != first["ok"]["path"]


def test_full_landing_storage_is_no_failure_of_the_source(spark, scratch_dir):
    manifest = spark.createDataFrame([("ok", "https://example.invalid/ok", 30)], "source_id string, url string, timeout_s int")
    landing = os.path.join(scratch_dir, "a file")
    open(landing, "w").close()
    with pytest.raises(Exception, match="a file"):
        fetch_sources(manifest, landing, lambda row: (200, b"body"))


def test_manifest_covers_files_and_requests(spark, sf0001):
    files = spark.read.parquet(os.path.join(sf0001, "listing_files.parquet"))
    requests = spark.read.parquet(os.path.join(sf0001, "weather_requests.parquet"))
    manifest = fetch_manifest(files, requests).collect()
    assert len(manifest) == files.count() + requests.count()
    assert {r["timeout_s"] for r in manifest} == {30, 120}
