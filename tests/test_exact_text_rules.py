"""Rules that depend on the exact text of a value, and failures that must show."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from staylens.functions.parsing import typed_sql
from staylens.operators.models import listing_price_model
from staylens.sources.requests import plain_decimal

VALUES = {"id": "12", "last_scraped": "2025-06-25", "price": "$12.50", "host_response_rate": "95%", "review_scores_rating": "4.87",
          "latitude": "-33.9", "host_is_superhost": "t"}


@pytest.mark.parametrize("name", VALUES)
def test_a_last_line_break_is_not_part_of_a_value(spark, name):
    rows = spark.createDataFrame([(VALUES[name],), (VALUES[name] + "\n",)], f"{name} string")
    good, broken = [r[0] for r in rows.selectExpr(typed_sql(name)).collect()]
    assert good is not None and broken is None


def test_coordinates_print_without_exponents(spark):
    values = [0.0005, 12345678.5, -33.9388, 18.0, 1e-7]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select(plain_decimal(F.col("v"))).collect()
    assert [r[0] for r in rows] == ["0.0005", "12345678.5", "-33.9388", "18.0", "0.0000001"]


def test_price_model_takes_any_number_of_neighbourhoods(spark):
    rows = spark.range(2000).selectExpr(
        "id listing_id", "cast(50 + id % 200 as decimal(12,2)) price", "'Entire' room_type", "'Flat' property_type",
        "concat('n', id % 200) neighbourhood_cleansed", "cast(2 as int) accommodates", "cast(1 as int) bedrooms", "cast(1 as int) beds",
        "cast(-33.9 as double) latitude", "cast(18.4 as double) longitude")
    found = listing_price_model(rows, trees=5)
    assert found.count() == 2000 and found.where("predicted_price is null").count() == 0
