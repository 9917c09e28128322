"""Near-duplicates, repeated passages, benchmark overlap and embeddings against brute force."""

from __future__ import annotations

import hashlib
import itertools
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from staylens.llm.components import components
from staylens.llm.contamination import contamination
from staylens.llm.embeddings import near_embeddings
from staylens.llm.near_duplicates import near_duplicates
from staylens.llm.repeats import without_repeats
from tests.llm.rows import DOCUMENTS, ODD_TEXTS, document_rows, prose


def groups(ids, linked) -> dict:
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in linked:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i: find(i) for i in ids}


def edited(words: list[str], seed: int, changes: int) -> str:
    """The words with some replaced."""
    out = list(words)
    for i, w in zip(np.random.default_rng(seed).choice(len(out), changes, replace=False), prose(seed, changes), strict=True):
        out[i] = w + "x"
    return " ".join(out)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    base = [prose(s, 150) for s in range(20, 24)]
    near = [edited(b, 100 * i + c, c) for i, b in enumerate(base) for c in (0, 1, 2, 4, 6, 9)]
    shared = " ".join(prose(99, 50))
    around = [" ".join(prose(s, 60)) + " " + shared + " " + " ".join(prose(s + 1, 40)) for s in (200, 210, 220)]
    return ODD_TEXTS + near + around + [near[0].upper()]


def test_components_follow_long_chains(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7)]
    found = {r["id"]: r["component"] for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def test_near_duplicates_equal_brute_force(spark, texts):
    fold = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    sets = {}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(fold))
        sets[i] = {tuple(words[k : k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set())
    linked = [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    root = groups(sets, linked)
    rows = near_duplicates(spark.createDataFrame(document_rows(texts), DOCUMENTS)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == {i: (len(s), root[i]) for i, s in sets.items()}
    assert len(rows) == len(texts)


def test_repeated_passages_equal_brute_force(spark, texts):
    words = {i: (t or "").encode().split() for i, t in enumerate(texts)}
    counts: dict = {}
    for w in words.values():
        for k in range(len(w) - 34):
            counts[tuple(w[k : k + 35])] = counts.get(tuple(w[k : k + 35]), 0) + 1
    rows = {r["doc_id"]: r for r in without_repeats(spark.createDataFrame(document_rows(texts), DOCUMENTS)).collect()}
    assert len(rows) == len(texts)
    for i, w in words.items():
        gone = {j for k in range(len(w) - 34) if counts[tuple(w[k : k + 35])] > 1 for j in range(k, k + 35)}
        left = b" ".join(x for j, x in enumerate(w) if j not in gone).decode()
        assert (rows[i]["n_words"], rows[i]["n_removed"], rows[i]["text"]) == (len(w), len(gone), left if gone else texts[i])


def test_benchmark_overlap_equals_brute_force(spark, texts):
    items = [" ".join((texts[12] or "").split()[5:40]), "", None, "ha ha HA", " ".join(prose(99, 50)[:12]), "never seen words here"]
    pattern = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    split = lambda t: pattern.findall((t or "").encode().lower())
    windows: dict = {}
    for i, item in enumerate(items):
        w = split(item)
        size = min(10, len(w))
        for k in range(len(w) - size + 1 if size else 0):
            windows.setdefault(tuple(w[k : k + size]), set()).add(i)
    found = contamination(spark.createDataFrame(document_rows(texts), DOCUMENTS), spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    rows = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in found.collect()}
    for i, text in enumerate(texts):
        w, hit, of = split(text), set(), set()
        for size in {len(k) for k in windows}:
            for k in range(len(w) - size + 1):
                if known := windows.get(tuple(w[k : k + size])):
                    hit |= set(range(k, k + size))
                    of |= known
        assert rows[i] == (len(w), len(hit), sorted(of)), hashlib.sha256((text or "").encode()).hexdigest()


def test_near_embeddings_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(60, 16))
    rows = [*base, *(base[:10] + rng.normal(size=(10, 16)) * 0.1), *(base[:10] + rng.normal(size=(10, 16)) * 0.4), base[3], base[3] * 2]
    values = [[float(np.float32(v)) for v in r] for r in rows] + [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [1.0] * 3]
    unit = np.array(values[:-6])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    close = (unit @ unit.T >= 0.9) & ~np.eye(len(unit), dtype=bool)
    root = groups(range(len(values)), zip(*map(np.ndarray.tolist, np.nonzero(close)), strict=True))
    counts = [*close.sum(1).tolist(), *[0] * 6]
    found = near_embeddings(spark.createDataFrame(list(enumerate(values)), "vec_id long, embedding array<float>"))
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found.collect()} == {i: (counts[i], root[i]) for i in range(len(values))}


def test_embeddings_of_every_length_are_compared(spark):
    rng = np.random.default_rng(5)
    values = [v for size, count in ((16, 60), (8, 40), (5, 3), (1, 2)) for v in np.abs(rng.normal(size=(count, size)))]
    values += [v * 2 for v in values[::7]] + [v + 0.05 for v in values[::5]]
    linked = [(i, j) for i, a in enumerate(values) for j, b in enumerate(values)
              if i != j and len(a) == len(b) and a @ b >= 0.9 * np.linalg.norm(a) * np.linalg.norm(b)]
    root = groups(range(len(values)), linked)
    found = near_embeddings(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)], "vec_id long, embedding array<double>"))
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found.collect()} == {i: (sum(a == i for a, _ in linked), root[i]) for i in range(len(values))}


@pytest.mark.parametrize("job", [near_duplicates, without_repeats, lambda d: contamination(d, d.select(F.col("doc_id").alias("item_id"), "text"))])
def test_empty_tables_give_no_rows(spark, job):
    assert job(spark.createDataFrame([], DOCUMENTS)).collect() == []


def test_no_embeddings_give_no_rows(spark):
    assert near_embeddings(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []
