"""From raw documents to packed training sequences, one stage after the other.

Every stage takes all documents that the one before kept. Its result is written as Parquet under the shared
folder and read back, so a lost executor or a later failure never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm import language
from staylens.llm.contamination import contamination
from staylens.llm.near_duplicates import near_duplicates
from staylens.llm.packing import pack
from staylens.llm.repeats import without_repeats
from staylens.llm.tokens import tokenizer_path
from staylens.session import new_run_dir

#: Rows that Spark hands to Python at once; whole documents are long, and several tasks hold some at the same time.
BATCH_ROWS = 1000


def in_small_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without text in any of the languages that the labelled ones are written in.

    Null texts and those without a letter go too. An empty table stays empty.
    """
    in_small_batches(spark)
    found = language.identify(docs, language.train(docs))
    return found.where(~F.col("rejected")).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates; documents without an id stay."""
    in_small_batches(spark)
    others = near_duplicates(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that other documents share; a document that holds nothing else goes.

    Null and empty texts share nothing and stay.
    """
    in_small_batches(spark)
    left = without_repeats(docs).where((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words")))
    return left.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.char_length("text").cast("long")).otherwise(F.col("n_chars"))).select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat a passage of a benchmark item; documents without an id stay."""
    in_small_batches(spark)
    found = contamination(docs, spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"))
    return docs.join(found.where("n_hit > 0 and doc_id is not null").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the remaining documents in training sequences; a null or empty text is its end mark alone."""
    in_small_batches(spark)
    return pack(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each),
    ("repeated_passages", without_repeated_passages),
    ("benchmarks", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    at = new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{at}/{name}")
        docs = spark.read.parquet(f"{at}/{name}")
    return docs
