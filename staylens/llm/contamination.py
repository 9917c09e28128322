"""Benchmark decontamination by winnowing.

Every window of ten words has one fingerprint: the smallest hash among its five-word grams. Equal
windows have equal fingerprints, so any document that shares ten consecutive words with a benchmark
item shares a fingerprint with it: a shared span can't be missed. Documents send on only windows whose
fingerprint a benchmark window may have, and the join on the full window confirms them.

The filter that tasks carry is a bitmap of fixed size, whatever the size of the benchmark. A very
large benchmark fills it and more windows reach the join, which stays exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.frames import batch, signed
from staylens.llm.words import PUNCTUATION, Spans, Words, sliced_words

WINDOW = 10
GRAM = 5
FILTER_BITS = 24

WINDOWS_SCHEMA = "item_id long, size int, fingerprint long, window_hash long"
CANDIDATES_SCHEMA = "doc_id long, n_words long, start int, size int, window_hash long"


def fingerprints(grams: np.ndarray, window: int, gram: int) -> np.ndarray:
    """Smallest gram hash of each window of words."""
    count = max(0, len(grams) - (window - gram))
    lowest = grams[:count].copy()
    for shift in range(1, window - gram + 1):
        np.minimum(lowest, grams[shift : shift + count], out=lowest)
    return lowest


def windows_of(words: Words, size: int, whole_only: bool, window: int = WINDOW, gram: int = GRAM) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, fingerprint and hash of every window of `size` words inside one text.

    Windows shorter than the full size stand for short items and are their own fingerprints; with
    `whole_only` just those texts count that have exactly this many words.
    """
    spans = Spans(words.hashes)
    hashes = spans.every(size)
    starts = np.arange(len(hashes))
    text = words.text_of()[: len(hashes)]
    inside = starts + size <= words.bounds[1:][text]
    if whole_only:
        inside &= np.diff(words.bounds)[text] == size
    marks = fingerprints(spans.every(gram), window, gram) if size == window else hashes
    starts = starts[inside]
    return starts, marks[starts], hashes[starts]


def bitmap(slots: np.ndarray) -> np.ndarray:
    bits = np.zeros(1 << FILTER_BITS, bool)
    bits[slots] = True
    return np.packbits(bits)


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """All windows of the benchmark items; an item of fewer words is one window of its length."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            ids = rows.column("item_id").to_numpy(zero_copy_only=False)
            for first, _, words in sliced_words(rows.column("text"), PUNCTUATION, fold_case=True):
                text = words.text_of()
                for size in range(1, window + 1):
                    starts, marks, hashes = windows_of(words, size, size < window, window, gram)
                    if len(starts):
                        yield batch(item_id=pa.array(ids[first + text[starts]]).cast(pa.int64()), size=np.full(len(starts), size, np.int32),
                                    fingerprint=signed(marks), window_hash=signed(hashes))

    items = benchmark.where(F.col("item_id").isNotNull()).select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    return items.mapInArrow(cut, WINDOWS_SCHEMA)


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """Per document: its words, the words inside benchmark windows, and the items they come from.

    Returns doc_id, n_words, n_hit and items (sorted distinct item ids, never null). Words are runs of
    letters, digits and non-ASCII characters, compared without ASCII case. A null or empty text has no
    words and no hits. Items without an id or words are ignored. Rows that repeat a doc_id count as one
    document, with the hits of all and the words of the longest; rows without an id form one too. Other
    columns are ignored.
    """
    items = benchmark_windows(benchmark, window, gram)
    slots = items.select(F.pmod("fingerprint", F.lit(1 << FILTER_BITS)).cast("int").alias("slot"), "size").distinct().toPandas()
    allowed = {int(size): bitmap(part.to_numpy()) for size, part in slots.groupby("size")["slot"]}
    shared = docs.sparkSession.sparkContext.broadcast(allowed)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            ids = rows.column("doc_id")
            for first, end, words in sliced_words(rows.column("text"), PUNCTUATION, fold_case=True):
                count = end - first
                spread = signed(np.random.default_rng(first).integers(0, 2**63, count, dtype=np.uint64))
                yield batch(doc_id=ids.slice(first, count), n_words=np.diff(words.bounds), start=pa.nulls(count, pa.int32()),
                            size=np.zeros(count, np.int32), window_hash=spread)
                text = words.text_of()
                for size, bits in shared.value.items():
                    starts, marks, hashes = windows_of(words, size, False, window, gram)
                    slot = (marks & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64)
                    kept = np.flatnonzero((bits[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8)) & 1)
                    if len(kept):
                        of = text[starts[kept]]
                        yield batch(doc_id=ids.take(pa.array(first + of)), n_words=pa.nulls(len(kept), pa.int64()),
                                    start=(starts[kept] - words.bounds[of]).astype(np.int32), size=np.full(len(kept), size, np.int32),
                                    window_hash=signed(hashes[kept]))

    candidates = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scan, CANDIDATES_SCHEMA)
    known = items.groupBy("window_hash", F.col("size").alias("item_size")).agg(F.collect_set("item_id").alias("items"))
    found = candidates.join(known, "window_hash", "left").withColumn("items", F.when(F.col("size") == F.col("item_size"), F.col("items")))
    span = F.when(F.col("items").isNotNull(), F.struct("start", (F.col("start") + F.col("size")).alias("end")))
    covered = F.aggregate(
        F.array_sort("spans"),
        F.struct(F.lit(0).alias("upto"), F.lit(0).cast("long").alias("total")),
        lambda seen, s: F.struct(
            F.greatest(seen["upto"], s["end"]).alias("upto"),
            (seen["total"] + F.greatest(F.lit(0), s["end"] - F.greatest(seen["upto"], s["start"]))).alias("total"),
        ),
        lambda seen: seen["total"],
    )
    return (
        found.groupBy("doc_id")
        .agg(F.max("n_words").alias("n_words"), F.collect_set(span).alias("spans"), F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
        .select("doc_id", "n_words", covered.alias("n_hit"), F.array_sort("items").alias("items"))
    )
