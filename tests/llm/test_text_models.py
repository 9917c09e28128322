"""Language, toxicity and main text on held-out rows, and their odd rows."""

from __future__ import annotations

import os
import zlib

import pytest
from pyspark.sql import functions as F

from staylens.llm import language, main_text, toxicity
from staylens.llm.layouts import page
from tests.llm.rows import DOCUMENTS, ODD_TEXTS, document_rows


@pytest.fixture(scope="module")
def documents(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "sf0.1", "documents.parquet"))


def test_languages_of_held_out_documents(documents):
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 1
    model = language.train(documents.where(~held_out))
    found = language.identify(documents.where(held_out & F.col("lang").isNotNull()), model)
    right, rows, rejected = found.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*"), F.count_if("rejected")).first()
    assert right >= 0.99 * rows and rejected <= 0.001 * rows


@pytest.mark.parametrize("lang", ["de", "en", "es", "fr"])
def test_documents_in_unknown_languages_are_rejected(documents, lang):
    model = language.train(documents.where(F.col("lang") != lang))
    unknown = documents.where((F.col("lang") == lang) & (F.length("text") >= 200))
    rejected, rows = language.identify(unknown, model).agg(F.count_if("rejected"), F.count("*")).first()
    assert rejected >= 0.95 * rows


def test_short_texts_in_known_languages_stay(documents):
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 1
    short = documents.where(held_out).withColumn("text", F.substring("text", 1, 60)).where(~F.col("text").rlike("[0-9#%$=<{]"))
    rejected, rows = language.identify(short, language.train(documents.where(~held_out))).agg(F.count_if("rejected"), F.count("*")).first()
    assert rows > 1000 and rejected <= 0.002 * rows


def test_language_of_odd_texts(spark, documents):
    rows = language.identify(spark.createDataFrame(document_rows([*ODD_TEXTS, "12 34 -"]), DOCUMENTS), language.train(documents)).collect()
    found = {r["doc_id"]: r for r in rows}
    assert [i for i, r in found.items() if r["lang_pred"] == "und"] == [0, 1, 2, 9]
    assert all(found[i]["rejected"] and found[i]["lang_score"] == 0 for i in (0, 1, 2, 9))
    with pytest.raises(ValueError):
        language.train(spark.createDataFrame([(1, "no label", None, None)], DOCUMENTS))


def test_toxicity_of_held_out_documents(spark, documents, data_root):
    labels = spark.read.parquet(os.path.join(data_root, "sf0.1", "labels.parquet"))
    fold = lambda i: zlib.crc32(str(i).encode()) % 4 == 2
    known = {r["doc_id"]: r["toxic"] for r in labels.collect() if r["toxic"] is not None}
    train = spark.createDataFrame([(i, t) for i, t in known.items() if not fold(i)], "doc_id long, toxic int")
    scores = {r["doc_id"]: r["toxicity"] for r in toxicity.score(documents, toxicity.train(documents, train)).select("doc_id", "toxicity").collect()}
    found = [(scores[i] >= 0.3, t == 1) for i, t in known.items() if fold(i)]
    caught = sum(p and t for p, t in found)
    assert caught >= 0.7 * sum(t for _, t in found) and caught >= 0.9 * sum(p for p, _ in found)


def test_toxicity_of_odd_texts_without_labels(spark):
    docs = spark.createDataFrame(document_rows(ODD_TEXTS), DOCUMENTS)
    model = toxicity.train(docs, spark.createDataFrame([(None, 1), (1, None)], "doc_id long, toxic int"))
    assert {r["toxicity"] for r in toxicity.score(docs, model).collect()} == {0.5}


@pytest.fixture(scope="module")
def trees(spark):
    return main_text.train(spark, pages=800)


def test_main_text_of_unseen_layouts(spark, trees):
    right = total = 0
    rows = spark.createDataFrame([(i, page(i)) for i in range(5000, 5150)], "page_id long, html string")
    for r in main_text.extract(rows, trees).collect():
        made = main_text.Page(r["html"])
        labels = [label > 0 for _, label in main_text.labelled_elements(r["html"])]
        expected, found = set(made.text(labels).split()), set(r["main_text"].split())
        right += len(expected & found)
        total += len(expected | found)
    assert right >= 0.9 * total


def test_main_text_of_written_pages(spark, trees):
    """Pages made up for the test."""
    story = "The river rose in the night, and by morning the lower fields were gone. Nobody had expected it so early in the year."
    pages = [
        (1, None), (2, ""), (3, "<p"),
        (4, f"<nav><a href=a>Home</a></nav><article><h1>Flood &amp; fields</h1><p><b>{story}<br><p>Second\n  part&hellip;</article><footer>&copy; 2024</footer>"),
        (5, f"<body><div class=sidebar><ul><li><a href=b>More</a></ul></div><div class=post-content><p>{story}</p><p>{story}</p></div>"
            "<div class=comments><div class=comment><p>First! Great read.</p></div></div></body>"),
    ]
    found = {r["page_id"]: r["main_text"] for r in main_text.extract(spark.createDataFrame(pages, "page_id long, html string"), trees).collect()}
    assert [found[1], found[2]] == ["", ""]
    assert found[4] == f"Flood & fields {story} Second part…"
    assert found[5] == f"{story} {story}"


@pytest.mark.parametrize("html", [
    "<html><head><title>Name</title><meta charset=utf-8><body><p>Shown text</p></body></html>",
    "<head><title>Name <b>in bold</b></title><noscript><img src=a></noscript><style>p {}</style><p>Shown text",
    "<head><title>Name</title>Shown text",
    "<body><div><svg/><p>Shown text</p></div></body>",
    "<head><title>Name</title></head><body><svg><title>Icon</title><path/></svg>Shown<svg class=i />text",
])
def test_text_after_open_heads_and_empty_drawings_is_shown(html):
    """Pages made up for the test."""
    made = main_text.Page(html)
    assert made.text([True] * len(made.tags)) == "Shown text"


def test_only_breaks_and_blocks_part_words():
    """A page made up for the test."""
    made = main_text.Page("<p>super<wbr>market, fire<img src=a>works, one<br>two<b>three</b><hr>four</p>")
    assert made.text([True] * len(made.tags)) == "supermarket, fireworks, one twothree four"
