"""Removal of long passages that repeat across the corpus, found by recompression.

Every text is rewritten in rounds. Runs of one word get a name; then neighbouring symbols are paired
where the first falls in one half of the alphabet and the second in the other, and each pair gets a name.
A name is a hash of what it stands for, so it is the same for the whole corpus, and a decision to pair
depends on the two symbols alone. Equal passages therefore get equal symbols except near their edges.

A symbol whose surroundings decided its form knows how far those reach. If such a symbol occurs once in the
corpus, no window that holds it with its surroundings can repeat: that rules out nearly all text after a
count of symbols. Text without such symbols, like one phrase over and over, is never ruled out. The windows left over are compared by hash, which settles exactly what repeats.
"""

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.frames import batch, occurring_twice, signed, stored
from staylens.llm.words import WHITE_SPACE, Spans, Words, mix, sliced_words

WINDOW = 35
ROUNDS = 5
MIN_SYMBOL = 4
OUTSIDE = 1 << 40


class Symbols:
    """Symbols of a slice of texts: name, the words they cover, and the words that decided their form."""

    def __init__(self, words: Words) -> None:
        n = len(words.hashes)
        self.name, self.text = words.hashes, words.text_of()
        self.start = np.arange(n)
        self.end = self.start + 1
        self.low, self.high = self.start, self.end

    def __len__(self) -> int:
        return len(self.name)

    def follows(self) -> np.ndarray:
        """Whether a symbol has one before it in its text."""
        return np.concatenate([[False], self.text[1:] == self.text[:-1]]) if len(self) else np.empty(0, bool)

    def reach_left(self, at: np.ndarray) -> np.ndarray:
        return np.where(self.follows()[at], self.low[np.maximum(at - 1, 0)], -OUTSIDE)

    def reach_right(self, at: np.ndarray) -> np.ndarray:
        after = np.minimum(at + 1, len(self) - 1)
        return np.where((at + 1 < len(self)) & self.follows()[after], self.high[after], OUTSIDE)

    def merge(self, first: np.ndarray, last: np.ndarray, name: np.ndarray, low: np.ndarray, high: np.ndarray) -> None:
        self.name, self.text, self.start, self.end, self.low, self.high = name, self.text[first], self.start[first], self.end[last], low, high

    def name_runs(self) -> None:
        """One symbol for each run of equal ones; both neighbours decide where a run ends."""
        first = np.flatnonzero(~(self.follows() & np.concatenate([[False], self.name[1:] == self.name[:-1]])))
        last = np.concatenate([first[1:], [len(self)]]) - 1
        count = (last - first + 1).astype(np.uint64)
        name = np.where(count > 1, mix(self.name[first] * np.uint64(3) + count), self.name[first])
        self.merge(first, last, name, self.reach_left(first), self.reach_right(last))

    def name_pairs(self, number: int) -> None:
        """One symbol for each pair of a left-half and a right-half symbol.

        A pair stands whatever surrounds it. A single left-half symbol depends on what follows, a
        right-half one on what comes before.
        """
        left = (mix(self.name + np.uint64(number)) & np.uint64(1)).astype(bool)
        second = self.follows()
        second[1:] &= left[:-1] & ~left[1:]
        pairs = np.concatenate([second[1:], [False]])
        every = np.arange(len(self))
        low = np.where(~left & ~second, self.reach_left(every), self.low)
        high = np.where(left & ~pairs, self.reach_right(every), self.high)
        first = np.flatnonzero(~second)
        last = first + pairs[first]
        name = np.where(pairs[first], mix(self.name[first] * np.uint64(5) + self.name[last] * np.uint64(7)), self.name[first])
        self.merge(first, last, name, np.minimum(low[first], low[last]), np.maximum(high[first], high[last]))


def recompressed(words: Words, window: int = WINDOW) -> Symbols:
    """The symbols after all rounds that are long enough to tell, with surroundings that fit into a window."""
    symbols = Symbols(words)
    if len(symbols):
        symbols.name_runs()
        for number in range(1, ROUNDS + 1):
            symbols.name_pairs(number)
        kept = np.flatnonzero((symbols.high - symbols.low <= window) & (symbols.end - symbols.start >= MIN_SYMBOL))
        symbols.merge(kept, kept, symbols.name[kept], symbols.low[kept], symbols.high[kept])
    return symbols


def parsed(docs: DataFrame, window: int) -> DataFrame:
    """Per document: its words, the identity of their sequence, and the names of its symbols."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for first, end, words in sliced_words(rows.column("text"), WHITE_SPACE):
                symbols = recompressed(words, window)
                cuts = np.searchsorted(symbols.text, np.arange(end - first + 1)).astype(np.int32)
                same = [blake2b(words.hashes[a:b].tobytes(), digest_size=16).digest() for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True)]
                yield batch(doc_id=rows.column("doc_id").slice(first, end - first), n_words=np.diff(words.bounds).astype(np.int64),
                            same=pa.array(same, pa.binary()), names=pa.ListArray.from_arrays(pa.array(cuts), pa.array(signed(symbols.name))))

    return docs.mapInArrow(run, "doc_id long, n_words long, same binary, names array<long>")


def candidate_windows(docs: DataFrame, window: int) -> DataFrame:
    """Hash and start of every window that no unique symbol rules out; `shared` holds the other symbols' names."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            shared = rows.column("shared")
            for first, end, words in sliced_words(rows.column("text"), WHITE_SPACE):
                symbols, text = recompressed(words, window), words.text_of()
                names = shared.slice(first, end - first)
                known = np.unique(signed(mix(names.flatten().to_numpy().view(np.uint64) + np.repeat(np.arange(end - first), names.value_lengths().fill_null(0).to_numpy()).astype(np.uint64))))
                alone = ~np.isin(signed(mix(symbols.name + symbols.text.astype(np.uint64))), known)
                ruled_out = np.zeros(len(text) + 1, np.int64)
                np.add.at(ruled_out, np.maximum(symbols.high[alone] - window, 0), 1)
                np.add.at(ruled_out, symbols.low[alone] + 1, -1)
                hashes = Spans(words.hashes).every(window)
                starts = np.arange(len(hashes))
                left = np.flatnonzero((np.cumsum(ruled_out)[: len(hashes)] <= 0) & (starts + window <= words.bounds[1:][text[: len(hashes)]]))
                if len(left):
                    of = text[left]
                    yield batch(window_hash=signed(hashes[left]), doc_id=rows.column("doc_id").take(pa.array(first + of)), start=(left - words.bounds[of]).astype(np.int32))

    return docs.mapInArrow(run, "window_hash long, doc_id long, start int")


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Documents without the words of any passage of `window` words or more that also starts elsewhere.

    Returns the documents with a new text, n_words and n_removed. All occurrences go, also within one
    document, and all are judged on the input. Words are runs of anything but white space. Where words were
    removed, the text is what is left, joined by one space; other texts, null ones too, stay as they are.
    doc_id must be unique and not null: rows without one are left as they are, and rows that share one
    lose the words that repeat in any of them. Other columns stay; those named like the results are replaced.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    known = stored(parsed(texts.where("doc_id is not null"), window), "symbols")
    classes = known.where(F.col("n_words") >= window).groupBy("same").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    copied = known.join(classes.where("copies > 1"), "same").select("doc_id", (F.col("doc_id") == F.col("first")).alias("stands"))
    copied = stored(copied, "copies")
    single = known.join(copied.where("not stands"), "doc_id", "left_anti")
    names = single.select("doc_id", F.explode("names").alias("name"))
    shared = occurring_twice(names, "name").groupBy("doc_id").agg(F.collect_set("name").alias("shared"))
    compared = single.where(F.col("n_words") >= window).select("doc_id").distinct().join(shared, "doc_id", "left")
    windows = stored(candidate_windows(texts.join(compared, "doc_id"), window), "windows")
    starts = occurring_twice(windows, "window_hash").groupBy("doc_id").agg(F.collect_set("start").alias("starts"))
    whole = copied.select("doc_id", F.lit(True).alias("whole")).distinct()

    @F.pandas_udf("text string, n_words long, n_removed long")
    def cut(texts: pd.Series, starts: pd.Series, whole: pd.Series) -> pd.DataFrame:
        out = []
        for text, at, every in zip(texts, starts, whole, strict=True):
            words = (text or "").encode().split()
            gone = np.full(len(words) + 1, every is True, np.int64)
            if at is not None and every is not True:
                at = at[at + window <= len(words)]
                np.add.at(gone, at, 1)
                np.add.at(gone, at + window, -1)
                gone = np.cumsum(gone)
            removed = int((gone[: len(words)] > 0).sum())
            out.append((b" ".join([w for w, g in zip(words, gone.tolist(), strict=False) if not g]).decode() if removed else text, len(words), removed))
        return pd.DataFrame(out, columns=["text", "n_words", "n_removed"])

    marked = starts.join(whole, "doc_id", "full_outer").withColumnRenamed("doc_id", "of")
    rows = docs.select(F.struct("*").alias("row")).join(marked, F.col("row.doc_id") == F.col("of"), "left")
    left = rows.select("row", cut(F.col("row.text").cast("string"), "starts", "whole").alias("left"))
    results = ["text", "n_words", "n_removed"]
    names = [*docs.columns, *(c for c in results if c not in docs.columns)]
    return left.select(*[F.col("left" if c in results else "row")[c].alias(c) for c in names])
