"""The corpus jobs over small tables: digests against plain Python, stages in order, and empty tables."""

from __future__ import annotations

import base64
import hashlib
import os
import re
import zlib
from array import array
from collections import Counter

import pytest

from staylens.llm import language, queries, repeats
from tests.llm.rows import DOCUMENTS, ODD_TEXTS, document_rows, prose

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "pages": "page_id long, url string, html string",
    "labels": "doc_id long, quality int, toxic int",
}
JOBS = [queries.document_languages, queries.document_toxicity, queries.benchmark_overlap, queries.packed_sequences, queries.token_file_contents,
        queries.archived_pages, queries.duplicate_documents, queries.repeated_passages, queries.duplicate_embeddings, queries.page_texts,
        queries.fill_in_middle_digests, queries.document_licenses]


def written(spark, folder, **rows) -> str:
    for name, schema in TABLES.items():
        spark.createDataFrame(rows.get(name, []), schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    """Made-up documents in two made-up languages, with copies, shared passages and a benchmark item."""
    shared, item = " ".join(prose(7, 60)), " ".join(prose(8, 14))
    texts = [*ODD_TEXTS, *[" ".join(prose(s, 120)) for s in range(40, 60)], " ".join(prose(40, 120)), *[" ".join(prose(s, 50)) + f" {shared} end" for s in (60, 61)],
             " ".join(prose(62, 50)) + f" {item.upper()}, so it was"]
    texts += [" ".join(w[::-1] + "k" for w in prose(s, 120)) for s in range(70, 80)]
    docs = [(i, t, "aa" if i < 33 else "bb", "made up", len(t or "")) for i, t in enumerate(texts)]
    pages = [(i, f"https://example.invalid/{i}", f"<p>{t}</p>" if t else t) for i, t in enumerate(texts[:12])]
    return written(spark, tmp_path_factory.mktemp("small"), documents=docs, benchmark=[(5, item), (40, item), (6, None)], pages=pages), dict(enumerate(texts)), item


def test_digests_equal_plain_python(spark, small):
    folder, texts, item = small
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in texts.items()}
    windows = Counter(tuple(w[k : k + 35]) for w in words.values() for k in range(len(w) - 34))
    often = {w for w, n in windows.items() if n > 1}
    for row in queries.repeated_passages(spark, folder).collect():
        own = words[row["doc_id"]]
        gone = {j for k in range(len(own) - 34) if tuple(own[k : k + 35]) in often for j in range(k, k + 35)}
        assert tuple(row)[1:] == (len(own), len(gone), sha(" ".join(w for j, w in enumerate(own) if j not in gone)))
    overlap = {r["doc_id"]: tuple(r)[2:] for r in queries.benchmark_overlap(spark, folder).collect()}
    assert {i: r for i, r in overlap.items() if r[0]} == {32: (14, 2, sha("40,5"), True)}
    assert overlap[0] == (0, 0, sha(""), False)

    archived = {r["page_id"]: r for r in queries.archived_pages(spark, folder).collect()}
    for i in range(12):
        payload = (f"<p>{texts[i]}</p>" if texts[i] else "").encode()
        assert archived[i]["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
    assert [(archived[i]["record_type"], archived[i]["refers_to"]) for i in (0, 1, 5, 6)] == [("revisit", 1), ("response", None), ("revisit", 6), ("response", None)]


def test_token_jobs_keep_every_id(spark, small):
    from tokenizers import Tokenizer

    folder, texts, _ = small
    ids = {}
    for name, end in (("byte_bpe_50k.json", 2), ("word_bpe_49k.json", 1)):
        tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
        ids[end] = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, end] for i, t in texts.items()}
    start = 0
    for row in sorted(queries.token_file_contents(spark, folder).collect()):
        own = ids[2][row["doc_id"]]
        assert tuple(row)[1:] == (start, len(own), zlib.crc32(array("I", own).tobytes()))
        start += len(own)
    filled, seen = {}, dict.fromkeys(texts, 0)
    for row in sorted(queries.packed_sequences(spark, folder).collect(), key=lambda r: (r["doc_id"], r["start"])):
        piece = ids[1][row["doc_id"]][row["start"] : row["start"] + row["length"]]
        assert (row["start"], row["ids_crc32"]) == (seen[row["doc_id"]], zlib.crc32(array("I", piece).tobytes()))
        seen[row["doc_id"]] += row["length"]
        filled.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    assert seen == {i: len(own) for i, own in ids[1].items()}
    for places in filled.values():
        places.sort()
        assert [p for p, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 2048


def test_the_pipeline_keeps_clean_documents(spark, small):
    import corpus_pipeline

    folder, texts, _ = small
    packed = {r["doc_id"] for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(range(10, 29)) | {30, 31} | set(range(33, 43)) <= packed
    assert not packed & {0, 1, 2, 29, 32}
    assert len(packed & {5, 6}) == 1


@pytest.fixture(scope="module")
def nothing(spark, tmp_path_factory):
    return written(spark, tmp_path_factory.mktemp("nothing"))


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_jobs_on_empty_tables_give_no_rows(spark, nothing, job):
    assert job(spark, nothing).collect() == []


def test_the_pipeline_on_empty_tables_gives_no_rows(spark, nothing):
    import corpus_pipeline

    assert corpus_pipeline.run(spark, nothing).collect() == []


def test_columns_with_names_that_operators_use_stay(spark):
    docs = spark.createDataFrame([(*r, "own") for r in document_rows(ODD_TEXTS[3:7])], f"{DOCUMENTS}, _id string")
    assert {r["_id"] for r in repeats.without_repeats(docs).collect()} == {"own"}
    kept = language.identify(docs.withColumnRenamed("_id", "_guess"), language.train(docs)).collect()
    assert {r["_guess"] for r in kept} == {"own"}
