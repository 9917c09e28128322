"""Corpus jobs over a folder of tables: each reads whole tables and returns a digest of the operator's result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm import (
    contamination, embeddings, fill_in_middle, language, licenses, main_text, near_duplicates, packing, repeats, token_files, toxicity, warc,
)
from staylens.llm.tokens import tokenizer_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def fold(parts: int) -> Column:
    """The fixed fold of a document, for holding some out of training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of the labelled ones."""
    docs = table(spark, folder, "documents")
    model = language.train(docs.where(fold(3) != 1))
    found = language.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def document_toxicity(spark: SparkSession, folder: str, limit: float = 0.3) -> DataFrame:
    """Toxicity score of every document, learned from three quarters of the labels."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.train(docs, table(spark, folder, "labels").where(fold(4) != 2))
    return toxicity.score(docs, model).select(
        "doc_id", (fold(4) == 2).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= limit).cast("int").alias("predicted"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that repeat ten or more consecutive words of a benchmark item."""
    found = contamination.contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", names).cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    return packing.pack(table(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"))


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written to compressed token files and read back."""
    files = token_files.write_token_files(table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"), end_id=2)
    return token_files.read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to web archives and read back."""
    found = warc.read_archives(warc.write_archives(table(spark, folder, "pages")), payloads=False)
    return found.where("problem is null").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document and the one to keep of each."""
    found = near_duplicates.near_duplicates(table(spark, folder, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in passages of 35 or more words found elsewhere, and a digest of the rest."""
    left = repeats.without_repeats(table(spark, folder, "documents"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))


def duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of near-equal embeddings, and the one to keep of each group."""
    found = embeddings.near_embeddings(table(spark, folder, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    found = main_text.extract(table(spark, folder, "pages"), main_text.train(spark))
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.char_length("main_text").cast("long").alias("n_chars"))


def fill_in_middle_digests(spark: SparkSession, folder: str) -> DataFrame:
    """How every document becomes a fill-in-middle text, with digests of the result and of the text restored from it."""
    found = fill_in_middle.output_digests(fill_in_middle.arranged_pieces(table(spark, folder, "documents")))
    return found.withColumnRenamed("n_units", "n")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence statements of every document; base columns tell about the phrases that are counted everywhere."""
    found = licenses.licenses(table(spark, folder, "documents").select("doc_id", "text"))
    base = F.filter("detections", lambda d: d["tier"] == "phrase")
    starts = F.transform(base, lambda d: d["first_word"])
    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        licenses.labels(base).alias("base_labels"), licenses.labels(F.col("detections")).alias("labels"),
        F.coalesce(F.array_max(F.transform("detections", lambda d: d["confidence"])), F.lit(0.0)).alias("score"))
