"""Main text of web pages by gradient-boosted trees over their elements.

The trees give every block element a probability of being part of the article. Decoding then picks the
likeliest consistent labelling of the whole page: outside, then article, then left out again. Nothing below a
left-out part can return, and an article inside an article is the same article.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.dom import FEATURES, Page
from staylens.llm.frames import batch
from staylens.llm.layouts import page

TRAINING_PAGES = 1500
TREES, DEPTH = 20, 5
PAGES_AT_ONCE = 200

OUTSIDE, MAIN, LEFT_OUT = range(3)


@dataclass(frozen=True)
class Trees:
    """Boosted trees as arrays; a leaf leads to itself."""

    feature: np.ndarray
    limit: np.ndarray
    lower: np.ndarray
    higher: np.ndarray
    value: np.ndarray
    roots: tuple[int, ...]
    depth: int

    def probability(self, rows: np.ndarray) -> np.ndarray:
        total, at = np.zeros(len(rows)), np.arange(len(rows))
        for root in self.roots:
            node = np.full(len(rows), root)
            for _ in range(self.depth):
                node = np.where(rows[at, self.feature[node]] <= self.limit[node], self.lower[node], self.higher[node])
            total += self.value[node]
        return 1 / (1 + np.exp(-2 * total))


def exported(model: GBTClassificationModel) -> Trees:
    """The model's trees as arrays, from its printed form."""
    nodes: list[list[float]] = []
    roots: list[int] = []
    for weight, tree in zip(model.treeWeights, model.trees, strict=True):
        lines = iter(x.strip() for x in tree.toDebugString.splitlines()[1:] if x.strip())

        def grow() -> int:
            line, at = next(lines), len(nodes)
            if line.startswith("Predict:"):
                nodes.append([0, 0.0, at, at, weight * float(line.split()[1])])
                return at
            feature, limit = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
            nodes.append([int(feature), float(limit), 0, 0, 0.0])
            nodes[at][2] = grow()
            next(lines)
            nodes[at][3] = grow()
            return at

        roots.append(grow())
    feature, limit, lower, higher, value = map(np.array, zip(*nodes, strict=True))
    return Trees(feature.astype(int), limit, lower.astype(int), higher.astype(int), value, tuple(roots), model.getMaxDepth())


def labelled_elements(html: str) -> Iterator[tuple[list[float], float]]:
    """Features of a marked page's elements, and whether each belongs to the article."""
    made = Page(html)
    labels: list[float] = []
    for row, mark, parent in zip(made.features(), made.marks, made.parents, strict=True):
        labels.append(labels[parent] if mark is None and parent >= 0 else float(mark or 0))
        yield row, labels[-1]


def train(spark: SparkSession, pages: int = TRAINING_PAGES) -> Trees:
    """Fit on the elements of `pages` invented layouts."""

    def elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for seeds in batches:
            for seed in seeds.column("id").to_pylist():
                rows, labels = zip(*labelled_elements(page(seed)), strict=True)
                yield batch(features=pa.array([[float(v) for v in r] for r in rows]), label=pa.array(labels))

    rows = spark.range(pages, numPartitions=6).mapInArrow(elements, "features array<double>, label double")
    rows = rows.select(array_to_vector("features").alias("features"), "label").cache()
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=11, maxBins=32).fit(rows)
    rows.unpersist()
    return exported(model)


def decoded(parents: list[int], probability: np.ndarray) -> list[bool]:
    """The likeliest labelling in which no left-out element has an article below it."""
    p = np.clip(probability, 1e-6, 1 - 1e-6)
    inside, other = np.log(p).tolist(), np.log(1 - p).tolist()
    n = len(parents)
    best = [[o, i, o] for o, i in zip(other, inside, strict=True)]
    for i in range(n - 1, 0, -1):
        outside, main, left_out = best[i]
        total = best[parents[i]]
        total[OUTSIDE] += max(outside, main)
        total[MAIN] += max(main, left_out)
        total[LEFT_OUT] += left_out
    state = [OUTSIDE] * n
    for i in range(n):
        above = state[parents[i]] if i else OUTSIDE
        outside, main, left_out = best[i]
        state[i] = above if above == LEFT_OUT else (MAIN if main >= left_out else LEFT_OUT) if above == MAIN else MAIN if main > outside else OUTSIDE
    return [s == MAIN for s in state]


def extract(pages: DataFrame, trees: Trees) -> DataFrame:
    """The pages with main_text, the article without anything around it.

    Character references are decoded, white space is turned into single spaces, and blocks follow each
    other in page order. Null or empty html, and pages without an article, give an empty string. All rows
    and columns are kept; a column named main_text is replaced.
    """
    shared = pages.sparkSession.sparkContext.broadcast(trees)

    @F.pandas_udf("string")
    def texts(html: pd.Series) -> pd.Series:
        out: list[str] = []
        for first in range(0, len(html), PAGES_AT_ONCE):
            made = [Page(x or "") for x in html.iloc[first : first + PAGES_AT_ONCE]]
            rows = [m.features() for m in made]
            probability = shared.value.probability(np.array([r for page_rows in rows for r in page_rows], float).reshape(-1, len(FEATURES)))
            cuts = np.cumsum([0, *map(len, rows)])
            out += [m.text(decoded(m.parents, probability[a:b])) for m, a, b in zip(made, cuts[:-1], cuts[1:], strict=True)]
        return pd.Series(out, dtype=object)

    return pages.withColumn("main_text", texts(F.col("html").cast("string")))
