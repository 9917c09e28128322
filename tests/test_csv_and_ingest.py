"""CSV round trips, sinks, ingest runs with failing sources, and the resume plan."""

from __future__ import annotations

import datetime as dt
import glob
import gzip
import os

import pytest
from pyspark.sql import functions as F
from staylens.schemas import LISTING_COLUMNS
from staylens.sources.csv_files import read_snapshot, write_csv, write_if_nonempty
from staylens.sources.listings import file_outcomes, listings_ingest

# Made-up awkward text values for the round trip.
AWKWARD = ["plain", "comma, inside", 'doubled "quote"', "new\nline", "trailing backslash\\", "  padded  ",
           "non-ASCII: café ü 東京", "", None]


def test_awkward_text_survives_csv_round_trip(spark, scratch_dir):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(AWKWARD)], "k int, v string")
    path = os.path.join(scratch_dir, "out")
    write_csv(df.select(F.col("k").cast("string"), "v"), path)
    back = read_snapshot(spark, path)
    got = {int(r["k"]): r["v"] for r in back.collect()}
    # Empty text reads back as null, like every other missing value (it is a null token).
    assert got == {i: (None if v == "" else v) for i, v in enumerate(AWKWARD)}


def test_gzip_snapshot_with_reordered_header_binds_by_name(spark, scratch_dir):
    path = os.path.join(scratch_dir, "snap.csv.gz")
    with gzip.open(path, "wt", encoding="utf-8") as f:
        f.write('price,extra,id\n"$1,250.00",x,1\n"$2,000.00",y,2\n')
    df = read_snapshot(spark, path)
    assert sorted((r["id"], r["price"]) for r in df.collect()) == [("1", "$1,250.00"), ("2", "$2,000.00")]


def test_ragged_csv_row_fails_the_read(spark, scratch_dir):
    path = os.path.join(scratch_dir, "ragged.csv")
    with open(path, "w") as f:
        f.write("a,b\n1,2\n3\n")
    with pytest.raises(Exception):
        read_snapshot(spark, path).collect()


def test_empty_output_keeps_header_and_weather_is_kept(spark, scratch_dir):
    empty = spark.createDataFrame([], "id string, price string")
    path = os.path.join(scratch_dir, "listings")
    write_csv(empty, path)
    text = "".join(open(p).read() for p in glob.glob(os.path.join(path, "part-*")))
    assert text.strip() == "id,price"
    weather = os.path.join(scratch_dir, "weather")
    assert write_if_nonempty(spark.createDataFrame([("1",)], "d string"), weather)
    assert not write_if_nonempty(spark.createDataFrame([], "d string"), weather)
    assert read_snapshot(spark, weather).count() == 1


def _files(spark):
    """Made-up listing file records: good, timeout, 503, truncated, missing price, reordered header."""
    full = list(LISTING_COLUMNS)
    rows = [
        ("good", 200, None, full),
        ("timeout", None, "read timed out", None),
        ("busy", 503, "HTTP 503", None),
        ("cut", 200, "unexpected end of compressed stream", full),
        ("noprice", 200, None, [c for c in full if c != "price"]),
        ("reordered", 200, None, list(reversed(full)) + ["extra"]),
    ]
    return spark.createDataFrame(
        [(s, dt.date(2025, 6, 25), f"https://example.invalid/{s}", dt.datetime(2025, 6, 29), st, err, 10, h)
         for s, st, err, h in rows],
        "source_id string, snapshot_date date, url string, fetched_at timestamp, http_status int, error string, "
        "content_bytes bigint, header array<string>")


def _snapshots(spark, sources):
    cols = [*LISTING_COLUMNS, "description", "amenities", "license", "calendar_last_scraped", "source", "source_id"]
    rows = [tuple({"id": str(i), "host_name": "Nancy" if i == 0 else "N/A", "source_id": s}.get(c) for c in cols)
            for i, s in enumerate(sources)]
    return spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in cols))


def test_file_outcomes_and_loaded_rows(spark):
    files = _files(spark)
    causes = {r["source_id"]: r["cause"] for r in file_outcomes(files).collect()}
    assert causes == {"good": None, "timeout": "timeout", "busy": "http_error", "cut": "truncated",
                      "noprice": "missing_columns", "reordered": None}
    rows = listings_ingest(_snapshots(spark, ["good", "good", "cut", "noprice", "reordered"]), files).collect()
    assert len(rows) == 3
    assert sorted(r["host_name"] for r in rows if r["host_name"]) == ["Nancy"]


def test_snapshot_building_blocks(spark, scratch_dir):
    from staylens.sources.listings import MissingColumnsError, append_snapshots, normalize_nulls, require_columns

    full = spark.createDataFrame([tuple(f"{c}-1" for c in reversed(LISTING_COLUMNS)) + ("x",)],
                                 ", ".join(f"`{c}` string" for c in [*reversed(LISTING_COLUMNS), "extra"]))
    kept = require_columns(full)
    assert kept.columns == list(LISTING_COLUMNS) and kept.first()["price"] == "price-1"
    with pytest.raises(MissingColumnsError) as err:
        require_columns(full.drop("price"))
    assert err.value.missing == ["price"]
    both = append_snapshots([kept, kept])
    assert both.count() == 2
    empty = append_snapshots([], spark)
    assert empty.count() == 0 and empty.columns == list(LISTING_COLUMNS)
    tokens = spark.createDataFrame([("N/A", "Nancy"), ("", "-nan")], "a string, b string")
    assert [tuple(r) for r in normalize_nulls(tokens).collect()] == [(None, "Nancy"), (None, None)]


def test_load_fetched_listing_files_isolates_bad_files(spark, scratch_dir):
    from staylens.sources.csv_files import load_listing_files

    def csv_text(cols, rows):
        lines = [",".join(cols)] + [",".join(r) for r in rows]
        return "\n".join(lines) + "\n"

    cols = list(LISTING_COLUMNS)
    row = lambda i: [f'"{c} {i}, with comma"' if c == "name" else str(i) if c == "id" else "x" for c in cols]
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    # Made-up landed files: good plain CSV, good gzip with reordered header plus an extra column,
    # a ragged file, a truncated gzip and a file without the price column.
    files = {
        "good": (cols, csv_text(cols, [row(1), row(2)]), False),
        "reordered": (list(reversed(cols)) + ["extra"],
                      csv_text(list(reversed(cols)) + ["extra"], [list(reversed(row(3))) + ["e"]]), True),
        "ragged": (cols, csv_text(cols, [row(4), row(5)[:-2]]), False),
        "cut": (cols, csv_text(cols, [row(i) for i in range(6, 400)]), True),
        "noprice": ([c for c in cols if c != "price"], "ignored\n", False),
    }
    landed = []
    for sid, (header, text, zipped) in files.items():
        path = os.path.join(landing, f"{sid}.csv.gz" if zipped else f"{sid}.csv")
        if zipped:
            data = gzip.compress(text.encode())
            with open(path, "wb") as fh:
                fh.write(data[: len(data) // 2] if sid == "cut" else data)
        else:
            with open(path, "w") as fh:
                fh.write(text)
        landed.append((sid, path, header))
    landed_df = spark.createDataFrame(landed, "source_id string, path string, header array<string>")
    rows, status = load_listing_files(spark, landed_df, os.path.join(scratch_dir, "staging"))
    outcome = {r["source_id"]: (r["status"], r["cause"], r["row_count"]) for r in status.collect()}
    assert outcome == {"good": ("loaded", None, 2), "reordered": ("loaded", None, 1),
                       "ragged": ("failed", "ragged", 0), "cut": ("failed", "unreadable", 0),
                       "noprice": ("failed", "missing_columns", 0)}
    got = {(r["source_id"], r["id"], r["name"]) for r in rows.collect()}
    assert got == {("good", "1", "name 1, with comma"), ("good", "2", "name 2, with comma"),
                   ("reordered", "3", "name 3, with comma")}
