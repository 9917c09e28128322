"""Toxicity scores by logistic regression, trained with FTRL-proximal.

Features are the presence of hashed words, word pairs and pairs that skip a word. Every coordinate has
its own learning rate, and the L1 term leaves most weights at exactly zero, so that the trained model
is small enough to send to every task, whatever the size of the corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.frames import fraction_for, hash_sample
from staylens.llm.words import PUNCTUATION, Words, sliced_words

BITS = 20
SAMPLE_ROWS = 12_000
EPOCHS = 6
#: Features of fewer training texts are left out: each would explain away one text.
MIN_TEXTS = 3


def features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) for every occurrence in a slice of texts."""
    text = words.text_of()
    shift = np.uint64(64 - BITS)
    own = [(text, words.hashes >> shift)]
    for skip in (1, 2):
        count = max(0, len(text) - skip)
        pair = (words.hashes[:count] * np.uint64(2 * skip + 1) + words.hashes[skip:]) * np.uint64(0x9E3779B97F4A7C15) >> shift
        same = text[:count] == text[skip:]
        own.append((text[:count][same], pair[same]))
    return np.concatenate([t for t, _ in own]), np.concatenate([f for _, f in own]).astype(np.int64)


@dataclass
class Ftrl:
    """Follow-the-regularised-leader with per-coordinate rates, on sets of present features."""

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 6.0
    l2: float = 0.1

    def __post_init__(self) -> None:
        self.z = np.zeros(1 << BITS)
        self.n = np.zeros(1 << BITS)
        self.bias = self.bias_n = 0.0

    def weights(self, at: np.ndarray | slice) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        shrunk = np.sign(z) * self.l1 - z
        return np.where(np.abs(z) > self.l1, shrunk / ((self.beta + np.sqrt(n)) / self.alpha + self.l2), 0.0)

    def learn(self, present: np.ndarray, label: int) -> None:
        w = self.weights(present)
        error = 1 / (1 + np.exp(-np.clip(w.sum() + self.bias, -35, 35))) - label
        n = self.n[present]
        self.z[present] += error - (np.sqrt(n + error**2) - np.sqrt(n)) / self.alpha * w
        self.n[present] = n + error**2
        self.bias_n += error**2
        self.bias -= self.alpha * error / (self.beta + np.sqrt(self.bias_n))


@dataclass(frozen=True)
class ToxicityModel:
    present: np.ndarray  # features with a weight
    weights: np.ndarray
    bias: float

    def scorer(self):
        dense = np.zeros(1 << BITS)
        dense[self.present] = self.weights

        def score(texts: pa.Array) -> np.ndarray:
            total = np.full(len(texts), self.bias)
            for first, end, words in sliced_words(texts, PUNCTUATION, fold_case=True):
                text, feature = features(words)
                weighted = dense[feature] != 0
                once = np.unique((text[weighted] << BITS) | feature[weighted])
                total[first:end] += np.bincount(once >> BITS, dense[once & ((1 << BITS) - 1)], end - first)
            return 1 / (1 + np.exp(-np.clip(total, -35, 35)))

        return score


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, epochs: int = EPOCHS) -> ToxicityModel:
    """Fit on the documents whose doc_id has a label in `labels` (doc_id, toxic 0 or 1).

    About `sample_rows` labels are used, chosen by the hashed doc_id and seen in that order. Rows with
    a null id or label are skipped, and so are labels without a document. Repeated labels count each time.
    The sampled ids are broadcast; their number is bounded by `sample_rows`. No usable row gives a model
    that scores every text 0.5.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1)).select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"))
    chosen = hash_sample(known, "doc_id", fraction_for(known.count(), sample_rows), salt=9)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id")
    ordered = texts.repartition(1).sortWithinPartitions(F.xxhash64("doc_id", F.lit(5)), "toxic", "text").select("text", "toxic")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple[np.ndarray, int]] = []
        for part in batches:
            toxic = part.column("toxic").to_pylist()
            for first, end, words in sliced_words(part.column("text"), PUNCTUATION, fold_case=True):
                text, feature = features(words)
                once = np.unique((text << BITS) | feature)
                cuts = np.searchsorted(once >> BITS, np.arange(end - first + 1))
                once = (once & ((1 << BITS) - 1)).astype(np.int32)
                rows += [(once[cuts[i] : cuts[i + 1]].copy(), toxic[first + i]) for i in range(end - first)]
        texts_with = np.zeros(1 << BITS, np.int32)
        for present, _ in rows:
            texts_with[present] += 1
        rows = [(present[texts_with[present] >= MIN_TEXTS], label) for present, label in rows]
        model = Ftrl()
        for _ in range(epochs):
            for present, label in rows:
                model.learn(present, label)
        weights = model.weights(slice(None))
        kept = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(np.r_[-1, kept]), pa.array(np.r_[model.bias, weights[kept]])], ["feature", "weight"])

    rows = ordered.mapInArrow(fit, "feature long, weight double").toArrow().sort_by("feature")
    feature, weight = rows.column("feature").to_numpy(), rows.column("weight").to_numpy()
    return ToxicityModel(feature[1:], weight[1:], float(weight[0]) if len(weight) else 0.0)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents with toxicity, the probability of label 1 (0 to 1) from the whole text.

    A null or empty text has the score of a text without any known feature. All rows and columns are kept; a column
    named toxicity is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def rate(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = shared.value.scorer()
        for texts in batches:
            yield pd.Series(scorer(pa.Array.from_pandas(texts, type=pa.large_string())))

    return docs.withColumn("toxicity", rate(F.col("text").cast("string")))
