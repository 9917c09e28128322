"""Fetching every source of a manifest once into landing storage, on the executors.

The manifest (source_id, url, timeout_s, plus any columns a transport needs) is spread over a
bounded number of tasks so a public service is not flooded. Each body is streamed to a file of its
own, named after the source and the attempt, on any storage the executors reach. The status rows
are stored as soon as all sources were tried: whoever uses them, however often, causes no further
request. A task repeated after a lost executor writes new files, and only those of the attempt that
succeeded are in the status table. A failure never stops the others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.schemas import LISTINGS_TIMEOUT_S
from staylens.session import stored
from staylens.sources.requests import DEFAULT_ARCHIVE_URL, weather_request_urls
from staylens.sources.storage import create_file

STATUS_SCHEMA = ("source_id string, url string, path string, status string, http_status int, "
                 "error string, bytes bigint")
STATUS_ARROW = pa.schema([("source_id", pa.string()), ("url", pa.string()), ("path", pa.string()), ("status", pa.string()),
                          ("http_status", pa.int32()), ("error", pa.string()), ("bytes", pa.int64())])

CHUNK_BYTES = 1 << 20

#: Gets a manifest row and returns the HTTP status and the body, whole or in chunks.
Transport = Callable[[dict], tuple[int, bytes | Iterable[bytes]]]


def fetch_manifest(listing_files: DataFrame, weather_requests: DataFrame,
                   base_url: str = DEFAULT_ARCHIVE_URL) -> DataFrame:
    """Every listings file URL and weather request URL, with its timeout (120 s and 30 s)."""
    listings = listing_files.select("source_id", "url", F.lit(LISTINGS_TIMEOUT_S).cast("int").alias("timeout_s"))
    return listings.unionByName(weather_request_urls(weather_requests, base_url))


def http_transport() -> Transport:
    """The default transport: an HTTP(S) GET with the row's timeout, its body read in chunks."""
    def chunks(response) -> Iterator[bytes]:
        with response:
            while chunk := response.read(CHUNK_BYTES):
                yield chunk

    def get(row: dict) -> tuple[int, Iterable[bytes]]:
        import urllib.error
        import urllib.request

        try:
            response = urllib.request.urlopen(row["url"], timeout=row["timeout_s"])
        except urllib.error.HTTPError as exc:
            return exc.code, b""
        except urllib.error.URLError as exc:
            if isinstance(exc.reason, TimeoutError):
                raise TimeoutError(str(exc.reason)) from exc
            raise ConnectionError(str(exc.reason)) from exc
        return response.status, chunks(response)

    return get


class FetchFailed(Exception):
    """No usable response came; the message says why."""


def response_parts(fetch: Transport, row: dict) -> Iterator[int | bytes]:
    """The HTTP status, then the chunks of the body; any failure of the source is a FetchFailed."""
    try:
        status, body = fetch(row)
        yield int(status)
        yield from [body] if isinstance(body, bytes) else body
    except TimeoutError as exc:
        raise FetchFailed(f"timeout: {exc}") from exc
    except ConnectionError as exc:
        raise FetchFailed(f"connection: {exc}") from exc
    except Exception as exc:
        raise FetchFailed(f"{type(exc).__name__}: {exc}") from exc


def fetch_one(fetch: Transport, row: dict, landing: str) -> dict:
    """Fetch one source into a new file; its status row. Failures of the landing storage are raised."""
    status = {"source_id": row["source_id"], "url": row["url"], "status": "failed"}
    if row["url"] is None:
        return status | {"error": "no_url"}
    path = f"{landing}/{quote(row['source_id'], safe='')}-{uuid4().hex}"
    parts = response_parts(fetch, row)
    try:
        status["http_status"] = next(parts)
        if status["http_status"] != 200:
            return status | {"error": f"http_error: {status['http_status']}"}
        with create_file(path) as out:
            size = sum(out.write(chunk) for chunk in parts)
    except FetchFailed as exc:
        return status | {"error": str(exc)}
    return status | {"path": path, "status": "landed", "bytes": size}


def fetch_sources(manifest: DataFrame, landing_dir: str, transport: Transport | None = None, max_parallel: int = 8) -> DataFrame:
    """Fetch each manifest row once, now; the stored status rows, one per source.

    ``transport(row) -> (http_status, body)`` gets the manifest row as a dict and raises
    TimeoutError or ConnectionError when no response arrives. At most ``max_parallel`` tasks
    fetch at once. What arrived of a body that broke off stays in the folder, named by no status row.
    """
    fetch, landing = transport or http_transport(), landing_dir.rstrip("/")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield pa.RecordBatch.from_pylist([fetch_one(fetch, row, landing)], STATUS_ARROW)

    spread = manifest.repartition(max_parallel, "source_id")
    return stored(spread.mapInArrow(run, STATUS_SCHEMA), "fetched")
