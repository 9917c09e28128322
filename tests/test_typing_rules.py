"""Typing rules of staging on hand-built rows, including malformed text."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from staylens.functions.parsing import null_tokens_sql, typed_sql
from staylens.operators.staging import stage_listings
from staylens.schemas import LISTING_COLUMNS, NULL_TOKENS


def _rows(spark, overrides: list[dict]):
    """Made-up raw listing rows: every column '1'-like text unless overridden."""
    base = {c: None for c in LISTING_COLUMNS}
    rows = [tuple({**base, **o}[c] for c in LISTING_COLUMNS) for o in overrides]
    schema = ", ".join(f"`{c}` string" for c in LISTING_COLUMNS)
    return spark.createDataFrame(rows, schema)


def _typed(spark, name, values):
    df = spark.createDataFrame([(v,) for v in values], f"`{name}` string")
    return [r[0] for r in df.selectExpr(f"{typed_sql(name)} AS v").collect()]


def test_money_rates_flags_and_counts(spark):
    assert _typed(spark, "price", ["$1,250.00", "1250", "$1.250,00", "R1 200", "abc", "$12,50", "$0.5", None]) == [
        Decimal("1250.00"), Decimal("1250.00"), None, None, None, None, Decimal("0.50"), None]
    assert _typed(spark, "host_response_rate", ["95%", "100%", "100.5%", "95", "9.99%", "101%"]) == [
        Decimal("95.00"), Decimal("100.00"), None, None, Decimal("9.99"), None]
    assert _typed(spark, "host_is_superhost", ["t", "f", "T", "true", None]) == [True, False, None, None, None]
    assert _typed(spark, "bedrooms", ["2.0", "2", "2.5", "-1", "2147483648", " 2"]) == [2, 2, None, -1, None, None]


def test_dates_ids_and_bounded_decimals(spark):
    assert [str(d) if d else None for d in _typed(spark, "last_scraped", ["2025-09-30", "2025-09-31", "2024-02-29",
                                                                          "2025-9-1", "20250-01-01"])] == [
        "2025-09-30", None, "2024-02-29", None, None]
    assert _typed(spark, "id", ["1400000000000000123", "9223372036854775808", "12.0", "1e5"]) == [
        1400000000000000123, None, 12, None]
    assert _typed(spark, "review_scores_rating", ["4.87", "5.5", "5", "4.871", "-0.1"]) == [
        Decimal("4.87"), None, Decimal("5.00"), None, None]
    assert _typed(spark, "latitude", ["-33.881851", "-339.1234", "90", "-33.8818512"]) == [
        Decimal("-33.881851"), None, Decimal("90.000000"), None]
    assert _typed(spark, "reviews_per_month", ["0.11", "-0.5", "12"]) == [Decimal("0.11"), None, Decimal("12.00")]


def test_null_tokens_keep_real_text(spark):
    values = [*NULL_TOKENS, "Nancy", " NA", "none", "NaNa"]
    df = spark.createDataFrame([(v,) for v in values], "host_name string")
    out = [r[0] for r in df.selectExpr(f"{null_tokens_sql('host_name')} AS v").collect()]
    assert out[: len(NULL_TOKENS)] == [None] * len(NULL_TOKENS)
    assert out[len(NULL_TOKENS):] == ["Nancy", " NA", "none", "NaNa"]


def test_stage_counts_parse_errors_per_row(spark):
    raw = _rows(spark, [
        {"id": "1", "price": "$1,250.00", "host_response_rate": "95%", "host_is_superhost": "t", "beds": "2.0"},
        {"id": "2", "price": "abc", "beds": "2.5", "last_scraped": "2025-09-31"},
        {"id": None, "name": "Flat \"A\", sea view\nsecond line\\"},
    ])
    staged = stage_listings(raw).orderBy(F.col("id").asc_nulls_last()).collect()
    assert staged[0]["price"] == Decimal("1250.00") and staged[0]["beds"] == 2 and staged[0]["parse_errors"] == 0
    assert staged[1]["price"] is None and staged[1]["beds"] is None and staged[1]["parse_errors"] == 3
    assert staged[2]["name"] == "Flat \"A\", sea view\nsecond line\\" and staged[2]["parse_errors"] == 0
