"""Licence detection by ordered signature rules.

A text becomes lower-case words with one space between them. The words that it holds select the rules to
try, so most texts try none. Where detections overlap, one that lies inside a detection of a higher-ranking
rule is dropped: "general public license" says nothing new inside "gnu lesser general public license".
"""

from __future__ import annotations

import re
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.license_rules import TIERS
from staylens.llm.words import PUNCTUATION

#: Bytes in lower case, with a space for every byte that ends a word.
WORD_BYTES = bytes(0x20 if ends else b + 32 if 65 <= b <= 90 else b for b, ends in enumerate(PUNCTUATION))

DETECTION = pa.struct([("label", pa.string()), ("tier", pa.string()), ("confidence", pa.float64()), ("first_word", pa.int64()), ("end_word", pa.int64())])

DETECTED = "n_words long, detections array<struct<label string, tier string, confidence double, first_word long, end_word long>>"


class Rule(NamedTuple):
    rank: int
    label: str
    tier: str
    confidence: float
    keyword: bytes
    pattern: re.Pattern[bytes]


def parse_rules(tiers: list[tuple[str, float, str]]) -> list[Rule]:
    """Rules from lines of label, keyword and expression; their order is their rank."""
    lines = [(tier, confidence, *line.split(None, 2)) for tier, confidence, text in tiers for line in text.strip().splitlines()]
    return [
        Rule(rank, label, tier, confidence, keyword.encode(), re.compile(rb"(?<![^ ])(?:%b)(?![^ ])" % expression.encode()))
        for rank, (tier, confidence, label, keyword, expression) in enumerate(lines)
    ]


def by_keyword(rules: list[Rule]) -> dict[bytes, list[Rule]]:
    found: dict[bytes, list[Rule]] = {}
    for rule in rules:
        found.setdefault(rule.keyword, []).append(rule)
    return found


RULES = by_keyword(parse_rules(TIERS))


def outranked_dropped(found: list[tuple[int, int, Rule]]) -> list[tuple[int, int, Rule]]:
    """The (start, end, rule) that lie in no detection of a higher-ranking rule, by place, longer ones first."""
    kept, open_ones = [], []
    for start, end, rule in sorted(found, key=lambda d: (d[0], -d[1], d[2].rank)):
        open_ones = [o for o in open_ones if o[0] > start]
        if not any(until >= end and rank < rule.rank for until, rank in open_ones):
            kept.append((start, end, rule))
        open_ones.append((end, rule.rank))
    return kept


def detect(text: str | None, rules: dict[bytes, list[Rule]] = RULES) -> tuple[int, list[dict]]:
    """Number of words of a text, and its detections in order of their place."""
    words = (text or "").encode().translate(WORD_BYTES).split()
    present = rules.keys() & set(words)
    if not present:
        return len(words), []
    line = b" ".join(words)
    found = [(*m.span(), rule) for keyword in present for rule in rules[keyword] for m in rule.pattern.finditer(line)]
    out, at, number = [], 0, 0
    for start, end, rule in outranked_dropped(found):
        number, at = number + line.count(b" ", at, start), start
        out.append({"label": rule.label, "tier": rule.tier, "confidence": rule.confidence, "first_word": number, "end_word": number + line.count(b" ", start, end) + 1})
    return len(words), out


def detected(texts: pa.Array) -> pa.Array:
    counts, found = zip(*(detect(t.as_py()) for t in texts), strict=True) if len(texts) else ((), ())
    return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(found, pa.list_(DETECTION))], ["n_words", "detections"])


def licenses(docs: DataFrame) -> DataFrame:
    """The documents with n_words and detections, an array of the licence statements in their text.

    A detection names the licence, the tier and confidence of its rule, and its words from first_word up to
    before end_word, counted from 0. Words are runs of letters, digits and non-ASCII characters. Detections
    are in order of their place; a text without any, empty or null, has an empty array, and a null text no
    words. Each row is judged by itself, so repeated rows and ids, null ones too, don't matter. Other columns
    stay; those named like the results are replaced.
    """
    found = docs.withColumn("detections", F.arrow_udf(detected, DETECTED)(F.col("text").cast("string")))
    return found.withColumns({"n_words": F.col("detections.n_words"), "detections": F.col("detections.detections")})


def labels(detections: Column) -> Column:
    """Distinct labels of detections in order, comma-joined."""
    return F.array_join(F.array_sort(F.array_distinct(F.transform(detections, lambda d: d["label"]))), ",")
