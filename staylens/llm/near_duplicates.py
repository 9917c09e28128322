"""Near-duplicate documents by an LSH forest, confirmed on full shingle sets.

1. Documents with equal shingle sets form a class, and one of them stands for it.
2. Every representative has a MinHash signature. Each of several orders sorts them by the signature
   from another position on. Representatives that share the order's first values are in one region, where those
   with the longest common prefixes lie side by side; a crowded region is thereby compared at greater
   depth. Neighbours whose signatures agree well enough are tied together into families.
3. The members of a family are compared on their full sets. Very large families are compared block by
   block, so that a task holds two blocks at most, and nothing is left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.components import components
from staylens.llm.frames import batch, numbered, occurring_twice, signed, stored
from staylens.llm.words import WHITE_SPACE, Spans, Words, mix, sliced_words

SHINGLE = 5
PERCENT = 75
ORDERS = 21
PREFIX = 3
VALUES = ORDERS * PREFIX
#: Equal values, of all, from which signatures count as neighbours. At a similarity of 0.75 fewer are a one in ten thousand event.
AGREEMENT = 34
REGION_ROWS = 1024
BLOCK_ROWS = 2048
#: Bits of the map of ids whose texts are compared, as a power of two: at most 262,144 words of 64 bits.
FILTER_BITS = 24

_MULTIPLIERS = mix(np.arange(1, VALUES + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(words: Words, size: int = SHINGLE) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; fewer words than a shingle are one together."""
    spans = Spans(words.hashes)
    every = spans.every(size)
    for first, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True):
        if end - first >= size:
            yield np.unique(every[first : end - size + 1])
        elif end > first:
            yield mix(spans(np.array([first]), np.array([end])) + np.uint64(end - first))
        else:
            yield np.empty(0, np.uint64)


def sketches(docs: DataFrame) -> DataFrame:
    """Per document: set size, identity of the set, and its signature."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for first, end, words in sliced_words(rows.column("text"), WHITE_SPACE, fold_case=True):
                sets = list(shingle_sets(words))
                sizes = np.array([len(s) for s in sets])
                least = np.zeros((len(sets), VALUES), np.uint64)
                if sizes.any():
                    full, starts = np.concatenate(sets), np.concatenate([[0], np.cumsum(sizes[sizes > 0])[:-1]])
                    for k, multiplier in enumerate(_MULTIPLIERS):
                        least[sizes > 0, k] = np.minimum.reduceat(full * multiplier, starts)
                yield batch(doc_id=rows.column("doc_id").slice(first, end - first), n_shingles=sizes.astype(np.int64),
                            same=pa.array([blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                            signature=pa.array([(m >> np.uint64(32)).astype(np.uint32).tobytes() for m in least], pa.binary()))

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, n_shingles long, same binary, signature binary")


def signature_values(column: pa.Array) -> np.ndarray:
    return np.stack([np.frombuffer(x.as_buffer(), np.uint32) for x in column])


def region_keys(representatives: DataFrame) -> DataFrame:
    """One row per order: a key of the order's first values, which representatives of one region share."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in numbered(batches):
            values = signature_values(rows.column("signature"))
            for order in range(ORDERS):
                key = np.full(len(values), order + 1, np.uint64)
                for value in values[:, PREFIX * order : PREFIX * (order + 1)].T:
                    key = mix(key + value)
                yield batch(key=signed(key), place=np.full(len(values), order, np.int8), doc_id=rows.column("doc_id"))

    return representatives.select("doc_id", "signature").mapInArrow(run, "key long, place byte, doc_id long")


def forest(representatives: DataFrame) -> DataFrame:
    """The representatives of every region that has several: its key, and the signature from the order's place on, a byte a value.

    Most keys occur once. They are dropped before any signature is sent along.
    """

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in numbered(batches):
            short = (signature_values(rows.column("signature")) & 0xFF).astype(np.uint8)
            first = PREFIX * (rows.column("place").to_numpy().astype(np.int64) + 1)
            turned = np.take_along_axis(short, (first[:, None] + np.arange(VALUES)) % VALUES, axis=1)
            yield batch(key=rows.column("key"), turned=pa.array([r.tobytes() for r in turned], pa.binary()), doc_id=rows.column("doc_id"))

    shared = occurring_twice(region_keys(representatives), "key")
    return shared.join(representatives.select("doc_id", "signature"), "doc_id").select("key", "place", "doc_id", "signature").mapInArrow(
        turn, "key long, turned binary, doc_id long")


def mostly_among(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows whose doc_id is among the ids, and few others, found without a shuffle of the rows.

    Every task holds a bitmap of hashed ids, whose size is fixed. The more ids there are, the more other rows pass.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(1 << FILTER_BITS))
    bit = F.expr("shiftleft(1L, CAST(slot % 64 AS INT))")
    words = ids.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("word")).agg(F.bit_or(bit).alias("bits"))
    marked = rows.withColumn("slot", slot).withColumn("word", F.shiftright("slot", 6)).join(F.broadcast(words), "word")
    return marked.where(F.col("bits").bitwiseAND(bit) != 0).select(rows.columns)


def tied(values: np.ndarray) -> np.ndarray:
    """For each signature of a region, the first one it is tied to, directly or through others."""
    close = (values[:, None, :] == values[None, :, :]).sum(2) >= AGREEMENT if len(values) <= 64 else np.stack([(values == v).sum(1) >= AGREEMENT for v in values])
    root = np.arange(len(values))
    while True:
        lower = np.where(close, root[None, :], len(values)).min(1)
        if (lower == root).all():
            return root
        root = lower


def neighbours(rows: DataFrame) -> DataFrame:
    """Ties between neighbours of the same region, from rows sorted by key and signature."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept_keys, kept_values, kept_ids = np.empty(0, np.int64), np.empty((0, VALUES), np.uint8), np.empty(0, np.int64)
        for rows in batches:
            if not rows.num_rows:
                continue
            values = np.frombuffer(b"".join(rows.column("turned").to_pylist()), np.uint8).reshape(-1, VALUES)
            keys = np.concatenate([kept_keys, rows.column("key").to_numpy()])
            values, ids = np.concatenate([kept_values, values]), np.concatenate([kept_ids, rows.column("doc_id").to_numpy()])
            cuts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
            a, b = [], []
            for first, end in zip(cuts[:-1][np.diff(cuts) > 1].tolist(), cuts[1:][np.diff(cuts) > 1].tolist(), strict=True):
                for begin in range(first, max(first + 1, end - REGION_ROWS // 2), REGION_ROWS // 2):
                    stop = min(begin + REGION_ROWS, end)
                    root = tied(values[begin:stop])
                    other = root != np.arange(stop - begin)
                    a.append(ids[begin:stop][other])
                    b.append(ids[begin:stop][root[other]])
            if a:
                yield batch(a=np.concatenate(a), b=np.concatenate(b))
            last = max(int(cuts[-2]), len(keys) - REGION_ROWS)
            kept_keys, kept_values, kept_ids = keys[last:].copy(), values[last:].copy(), ids[last:].copy()

    return rows.mapInArrow(run, "a long, b long")


def confirmed(sets: list[np.ndarray], percent: int = PERCENT) -> Iterator[tuple[int, np.ndarray]]:
    """For each set, the earlier ones that share enough of it: 100 * intersection >= percent * union."""
    sizes = np.array([len(s) for s in sets])
    flat, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    _, code, counts = np.unique(flat, return_inverse=True, return_counts=True)
    order = np.argsort(code, kind="stable")
    holders, starts = owner[order], np.concatenate([[0], np.cumsum(counts)])
    shared = counts[code] > 1
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    for i in range(1, len(sets)):
        own = code[bounds[i] : bounds[i + 1]][shared[bounds[i] : bounds[i + 1]]]
        if len(own):
            length = counts[own]
            at = np.repeat(starts[own] - np.concatenate([[0], np.cumsum(length)[:-1]]), length) + np.arange(length.sum())
            both = np.bincount(holders[at], minlength=len(sets))[:i]
            yield i, np.flatnonzero(100 * both >= percent * (sizes[:i] + sizes[i] - both))


def family_links(families: DataFrame, docs: DataFrame) -> DataFrame:
    """Confirmed links inside families: each member and a smaller one of its group."""
    sizes = families.groupBy("component").count().where(F.col("count") > BLOCK_ROWS).select("component", F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("blocks"))
    member = families.join(sizes, "component", "left").select(
        F.col("id").alias("doc_id"), "component", F.coalesce("blocks", F.lit(1)).alias("blocks"))
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    spread = member.withColumn("own", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "doc_id", "component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    texts = mostly_among(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), member)

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("doc_id").drop_duplicates("doc_id")
        ids = group["doc_id"].to_numpy()
        sets = [s for _, _, words in sliced_words(pa.array(group["text"], pa.large_string()), WHITE_SPACE, fold_case=True) for s in shingle_sets(words)]
        root = np.arange(len(ids))
        for i, close in confirmed(sets):
            if len(close):
                reached = np.unique(root[close])
                root[np.isin(root, reached)] = reached[0]
                root[i] = reached[0]
        other = root != np.arange(len(ids))
        return pd.DataFrame({"a": ids[other], "b": ids[root[other]]})

    return spread.join(texts, "doc_id").groupBy("component", "low", "high").applyInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least 0.75 on five-word shingles.

    Returns doc_id, n_shingles (distinct shingles) and component_id (the smallest doc_id reachable over
    links). Words are split at white space and compared without ASCII case. A text of fewer than five
    words is one shingle; a null or empty one has none, and is linked with nothing. Rows that repeat a
    doc_id appear as often, in the same group if their sets are equal or the id's links join them; rows without
    doc_id are left out. Other columns are ignored.
    """
    docs = docs.where(F.col("doc_id").isNotNull())
    sketched = stored(sketches(docs), "sketches")
    classes = sketched.where("n_shingles > 0").groupBy("same").agg(F.min("doc_id").alias("first"), F.first("signature").alias("signature"))
    classes = stored(classes, "set-classes")
    rows = forest(classes.select(F.col("first").alias("doc_id"), "signature"))
    ordered = stored(rows, "forest").repartitionByRange("key", "turned").sortWithinPartitions("key", "turned")
    families = components(neighbours(ordered))
    groups = components(family_links(families, docs))
    placed = sketched.select("doc_id", "n_shingles", "same").join(classes.select("same", "first"), "same", "left")
    reached = placed.join(groups, placed["first"] == groups["id"], "left")
    return reached.select("doc_id", "n_shingles", F.coalesce("component", "first", "doc_id").alias("component_id"))
