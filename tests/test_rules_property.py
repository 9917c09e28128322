"""Typing rules against a plain-Python statement of the same rules, on generated text."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st

from staylens.functions.parsing import typed_sql
from staylens.sources.requests import weather_request_urls

INT_RANGES = {"INT": (-2**31, 2**31 - 1), "BIGINT": (-2**63, 2**63 - 1)}


def expected(kind: str, text: str | None, scale: int = 2, bounds=(None, None), bits="INT", precision=12):
    """The staging rule written out directly in Python."""
    if text is None:
        return None
    if kind == "integer":
        if not re.fullmatch(r"-?[0-9]+(\.0)?", text):
            return None
        v = int(text.split(".")[0])
        lo, hi = INT_RANGES[bits]
        return v if lo <= v <= hi else None
    if kind == "money":
        if not re.fullmatch(r"\$?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]{1,2})?", text):
            return None
        v = Decimal(text.replace("$", "").replace(",", ""))
        return v.quantize(Decimal("0.01")) if abs(v) < Decimal(10) ** (precision - 2) else None
    if kind == "date":
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
            return None
        try:
            return dt.date.fromisoformat(text)
        except ValueError:
            return None
    if kind == "decimal":
        if not re.fullmatch(rf"-?[0-9]+(\.[0-9]{{1,{scale}}})?", text):
            return None
        try:
            v = Decimal(text)
        except InvalidOperation:
            return None
        lo, hi = bounds
        if (lo is not None and v < lo) or (hi is not None and v > hi):
            return None
        q = v.quantize(Decimal(1).scaleb(-scale))
        return q if abs(q) < Decimal(10) ** (precision - scale) else None
    raise ValueError(kind)


digits = st.text(alphabet="0123456789", min_size=1, max_size=12)
noise = st.text(alphabet="0123456789-.,$% abe", max_size=14)
money_like = st.one_of(
    noise,
    st.builds(lambda a, b: f"${a}.{b}", digits, st.text(alphabet="0123456789", min_size=1, max_size=3)),
    st.builds(lambda n: f"${n:,}.00", st.integers(0, 10**11)),
)
int_like = st.one_of(noise, digits, st.builds(lambda d: d + ".0", digits), st.builds(lambda d: "-" + d, digits))
date_like = st.one_of(noise, st.builds(lambda y, m, d: f"{y:04d}-{m:02d}-{d:02d}", st.integers(1900, 2100),
                                       st.integers(0, 13), st.integers(0, 32)))
score_like = st.one_of(noise, st.builds(lambda a, b: f"{a}.{b}", st.integers(-1, 6),
                                        st.text(alphabet="0123456789", min_size=1, max_size=3)))


def _typed(spark, name, values):
    df = spark.createDataFrame([(v,) for v in values], f"`{name}` string")
    return [r[0] for r in df.selectExpr(f"{typed_sql(name)} AS v").collect()]


@settings(max_examples=8, deadline=None)
@given(st.lists(money_like, min_size=40, max_size=40), st.lists(int_like, min_size=40, max_size=40),
       st.lists(date_like, min_size=40, max_size=40), st.lists(score_like, min_size=40, max_size=40))
def test_typing_matches_plain_rules(spark, money, ints, dates, scores):
    assert _typed(spark, "price", money) == [expected("money", t) for t in money]
    assert _typed(spark, "accommodates", ints) == [expected("integer", t) for t in ints]
    assert _typed(spark, "id", ints) == [expected("integer", t, bits="BIGINT") for t in ints]
    assert _typed(spark, "host_since", dates) == [expected("date", t) for t in dates]
    assert _typed(spark, "review_scores_rating", scores) == [
        expected("decimal", t, 2, (0, 5), precision=3) for t in scores]


def test_request_urls_encode_point_range_and_units(spark):
    # A made-up request south of the equator, and one without a start date.
    requests = spark.createDataFrame(
        [(7, -33.9388, 18.6462, dt.date(2025, 6, 1), dt.date(2025, 9, 30)), (8, 1.5, 2.0, None, dt.date(2025, 1, 2))],
        "request_id bigint, latitude double, longitude double, start_date date, end_date date")
    urls = {r["source_id"]: r for r in weather_request_urls(requests, "https://archive.example/v1").collect()}
    assert urls["wx-7"]["url"] == (
        "https://archive.example/v1?latitude=-33.9388&longitude=18.6462&start_date=2025-06-01&end_date=2025-09-30"
        "&daily=temperature_2m_mean%2Ctemperature_2m_max%2Ctemperature_2m_min%2Cdaylight_duration"
        "%2Csunshine_duration%2Cprecipitation_sum%2Crain_sum%2Cprecipitation_hours%2Cwindspeed_10m_max"
        "%2Cwinddirection_10m_dominant&timezone=GMT%2B2&temperature_unit=celsius&wind_speed_unit=kmh"
        "&precipitation_unit=mm&timeformat=iso8601")
    assert urls["wx-8"]["url"] is None and urls["wx-7"]["timeout_s"] == 30
