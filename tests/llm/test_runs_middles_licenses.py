"""Periodic runs and licence statements against plain statements of both, and fill-in-middle texts there and back."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from staylens.llm import licenses, queries
from staylens.llm.fill_in_middle import PIECE_UNITS, arranged_pieces, fill_in_middle, output_digests
from staylens.llm.periodic_runs import periodic_runs, periodic_runs_of
from tests.llm.rows import DOCUMENTS, ODD_TEXTS, document_rows, prose

JOBS = [periodic_runs, licenses.licenses, fill_in_middle, lambda d: output_digests(arranged_pieces(d))]


def runs_by_every_lag(words: list[str], min_length: int = 12) -> list[tuple[int, int, int]]:
    found = {}
    for lag in range(1, len(words) // 2 + 1):
        same = "".join("01"[a == b] for a, b in zip(words, words[lag:], strict=False))
        for stretch in re.finditer("1+", same):
            place = (stretch.start(), stretch.end() + lag)
            if place[1] - place[0] >= max(min_length, 2 * lag):
                found.setdefault(place, lag)
    return sorted(((a, b - a, lag) for (a, b), lag in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_equal_a_scan_of_every_lag():
    rng = random.Random(3)
    for _ in range(1500):
        words = [rng.choice("abcdefghijkl"[: rng.choice((1, 2, 3, 12))]) for _ in range(rng.randint(0, 300))]
        for _ in range(rng.randint(0, 3)):
            start, period = rng.randint(0, len(words)), rng.randint(1, 90)
            for i in range(start + period, min(len(words), start + period * rng.randint(2, 5))):
                words[i] = words[i - period]
        assert periodic_runs_of(words) == runs_by_every_lag(words)


def test_long_texts_of_one_kind_of_row_take_little_time():
    assert periodic_runs_of(["ha"] * 300_000) == [(0, 300_000, 1)]
    assert periodic_runs_of([str(i % 70_001) for i in range(300_000)]) == [(0, 300_000, 70_001)]
    assert periodic_runs_of([str(i) for k in range(100_000) for i in (k + 1, k)]) == []


def test_collapsed_texts_keep_one_period(spark):
    texts = [*ODD_TEXTS, "so " + "na na hey " * 9 + "good bye", "x " * 11, "x " * 12]
    rows = {r["doc_id"]: r for r in periodic_runs(spark.createDataFrame(document_rows(texts), DOCUMENTS)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").encode().decode().split()
        assert (rows[i]["n_words"], [tuple(r) for r in rows[i]["runs"]], rows[i]["lang"]) == (len(words), runs_by_every_lag(words) if len(words) < 1000 else [], "en" if i % 2 else None)
    assert [rows[i]["collapsed"] for i in (0, 1, 7, 9, 10, 11)] == ["", "", "ha", "so na na hey good bye", " ".join("x" * 11), "x"]


def test_fill_in_middle_texts_hold_their_parts_in_order(spark):
    texts = [*ODD_TEXTS, *[" ".join(prose(s, 30)) for s in range(60)], "holds <S> already", "1" * (3 * PIECE_UNITS)]
    rows = document_rows(texts)
    docs = spark.createDataFrame([*rows, rows[12], rows[12], (12, "another text", None, None), (None, "no id", None, None)], DOCUMENTS)
    found = fill_in_middle(docs).collect()
    assert len(found) == len(texts) + 4
    assert len([r for r in found if r["doc_id"] == 12]) == 4
    forms = set()
    for row in found:
        text = {None: "no id"}.get(row["doc_id"], texts[row["doc_id"] or 0]) or ""
        if row["doc_id"] == 12 and "another" in row["text"]:
            text = "another text"
        assert row["n_units"] == len(re.findall("[A-Za-z]+|[^A-Za-z]", text))
        forms.add(row["form"])
        if row["form"] == "plain":
            assert (row["text"], row["prefix_chars"], row["middle_chars"]) == (text, None, None)
            continue
        a, b = row["prefix_chars"], row["prefix_chars"] + row["middle_chars"]
        expected = f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}" if row["form"] == "psm" else f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
        assert row["text"] == expected
        assert not re.search("[A-Za-z]{2}", text[a - 1 : a + 1] if a else "")
    assert forms == {"plain", "psm", "spm"}
    digests = output_digests(arranged_pieces(docs)).collect()
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert sorted((r["doc_id"] or -1, r["output_sha256"]) for r in digests) == sorted((r["doc_id"] or -1, sha(r["text"])) for r in found)
    assert {r["restored_sha256"] for r in digests} == {sha(t or "") for t in [*texts, "another text", "no id"]}


def detections(text: str) -> list[tuple]:
    return [(d["label"], d["tier"], d["first_word"], d["end_word"]) for d in licenses.detect(text)[1]]


def test_longer_statements_of_higher_rank_hide_what_they_contain():
    assert detections("Uses the GNU Lesser General Public License, v2.1.") == [("lgpl-2.1", "title", 2, 9)]
    assert detections("(Licensed under CC BY-NC-SA 4.0)") == [("cc-by-nc-sa", "title", 2, 8), ("cc-by-nc", "phrase", 2, 5)]
    assert detections("SPDX-License-Identifier: GPL-3.0-or-later\nAll rights reserved") == [("gpl-3.0", "tag", 0, 8), ("proprietary", "notice", 8, 11)]
    assert detections("She was admitted to the committee for public licences; mit Apache und Python.") == []


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.data())
def test_every_match_of_a_rule_holds_its_keyword(data):
    for rule in (r for rules in licenses.RULES.values() for r in rules):
        expression = re.sub(rb"\\S", b"[a-z]", rule.pattern.pattern[len(rb"(?<![^ ])") : -len(rb"(?![^ ])")].replace(rb"\d", b"[0-9]"))
        match = data.draw(st.from_regex(expression, fullmatch=True))
        assert rule.keyword in match.split(), match
        assert licenses.detect(match.decode())[1], match


def test_licenses_count_every_phrase(spark, tmp_path):
    texts = [*ODD_TEXTS, "Under the MIT-License, under the mit license. CC-BY-NC!", "Ünder the MIT license", "apache license, version 2.0 " * 3000]
    spark.createDataFrame(document_rows(texts), DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r["doc_id"]: r for r in queries.document_licenses(spark, str(tmp_path)).collect()}
    assert len(rows) == len(texts)
    assert tuple(rows[9])[1:] == (11, 3, 0, 8, "cc-by-nc,mit", "cc-by-nc,mit", 0.9)
    assert tuple(rows[10])[1:] == (4, 0, None, None, "", "mit", 0.6)
    assert tuple(rows[11])[1:6] == (15000, 3000, 0, 14995, "apache-2")
    assert all(tuple(rows[i])[2:] == (0, None, None, "", "", 0.0) for i in range(len(ODD_TEXTS)))


@pytest.mark.parametrize("job", JOBS)
def test_empty_tables_give_no_rows(spark, job):
    assert job(spark.createDataFrame([], DOCUMENTS)).collect() == []
