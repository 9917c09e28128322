"""Language identification by the nearest centroid.

A text becomes a vector of hashed letter n-grams (two and three bytes of UTF-8, ASCII case folded),
weighted by TF-IDF and normalised. Each language has several centroids, found by clustering its
training texts by cosine, so that its registers and alphabets need not share one mean. A text takes the
language of the closest centroid, and is rejected when even that one is too far away: how far is learned
from labelled texts that the centroids they are compared with have not seen.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.frames import batch, fraction_for, hash_sample
from staylens.llm.words import PUNCTUATION

DIMENSIONS = 4096
CENTROIDS = 4
SAMPLE_ROWS = 4000
#: Rows to learn a language from, however many languages share the sample.
LEAST_ROWS = 20
UNKNOWN = "und"
#: A text must come this near to a centroid, as a share of what all but one in a hundred unseen texts in known languages reach.
NEARNESS = 0.8
#: That reach where no language has a second text to compare: farther texts share next to no n-grams with any other.
LEAST_REACH = 0.06
#: Texts of this many distinct n-grams reach about 0.7 of the cosine of long ones, and the fewer they have, the more it scatters.
SPREAD, SCATTER = 400, 120
FOLDS = 4

BLOCK_ROWS, BLOCK_BYTES = 256, 1 << 20

_FOLDED = np.arange(256, dtype=np.uint32)
_FOLDED[ord("A") : ord("Z") + 1] += 32
_FOLDED[PUNCTUATION | np.isin(np.arange(256), range(0x30, 0x3A))] = 0


def count_vectors(texts: pa.Array) -> Iterator[np.ndarray]:
    """N-gram counts of whole texts, a block of rows at a time."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        end = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1
        end = min(max(first + 1, end), first + BLOCK_ROWS)
        own = offsets[first : end + 1] - offsets[first]
        letters = _FOLDED[data[offsets[first] : offsets[end]]]
        row = np.repeat(np.arange(end - first, dtype=np.int64) * DIMENSIONS, np.diff(own))
        flat = []
        for size in (2, 3):
            count = max(0, len(letters) - size + 1)
            gram = np.full(count, size, np.uint32)
            for i in range(size):
                gram = gram * np.uint32(0x01000193) + letters[i : i + count]
            gram = (gram * np.uint32(0x9E3779B1)) >> np.uint32(20)
            inside = (row[:count] == row[size - 1 :]) & ((letters[:count] > 0) | (letters[size - 1 :] > 0))
            flat.append((row[:count] + gram)[inside])
        counts = np.bincount(np.concatenate(flat), minlength=(end - first) * DIMENSIONS)
        yield counts.reshape(end - first, DIMENSIONS).astype(np.float32)
        first = end


def normalised(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def expected(vectors: np.ndarray) -> np.ndarray:
    """What texts in a known language reach at least, as a share of the cosine of very long ones: less for fewer distinct n-grams."""
    distinct = np.count_nonzero(vectors, axis=1)
    return np.sqrt(distinct / (distinct + SPREAD)) * distinct / (distinct + SCATTER)


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    idf: np.ndarray
    centroids: np.ndarray
    owner: np.ndarray  # index of each centroid's language
    limit: float  # cosine up to which a very long text is in none of the languages

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Index of the closest language, the cosine to its centroid, and whether that is too far."""
        best, cosine, far = [], [], []
        for counts in count_vectors(texts):
            similarity = normalised(counts * self.idf) @ self.centroids.T
            nearest = similarity.argmax(1)
            best.append(self.owner[nearest])
            cosine.append(similarity[np.arange(len(nearest)), nearest])
            far.append(cosine[-1] <= self.limit * expected(counts))
        return np.concatenate(best), np.clip(np.concatenate(cosine), 0.0, 1.0), np.concatenate(far)


def clustered(vectors: np.ndarray, k: int, rounds: int = 12, seed: int = 7) -> np.ndarray:
    """Up to k centroids of unit vectors by cosine."""
    start = np.random.default_rng(seed).choice(len(vectors), min(k, len(vectors)), replace=False)
    centroids = vectors[np.sort(start)]
    for _ in range(rounds):
        nearest = (vectors @ centroids.T).argmax(1)
        centroids = normalised(np.stack([vectors[nearest == c].sum(0) for c in np.unique(nearest)]))
    return centroids


def unseen_reach(vectors: np.ndarray, centroids: int) -> np.ndarray:
    """Cosine of each text of one language to centroids of its other texts, over what is expected of it."""
    fold, found = np.arange(len(vectors)) % FOLDS, []
    for part in range(min(FOLDS, len(vectors)) if len(vectors) > 1 else 0):
        unseen = vectors[fold == part]
        cosine = (unseen @ clustered(vectors[fold != part], centroids).T).max(1)
        found.append(cosine / np.maximum(expected(unseen), 1e-12))
    return np.concatenate(found) if found else np.empty(0)


def train(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS, centroids: int = CENTROIDS) -> LanguageModel:
    """Fit on rows of doc_id, text and lang.

    About `sample_rows` rows in all are used, as many of each language as of the others where it has
    them; which ones follows from the hashed doc_id alone. Rows without text or lang are skipped. No
    usable row among others raises an error; an empty table gives a model that knows no language.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & (F.length("text") > 0))
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not counts and labelled.isEmpty():
        return LanguageModel((), np.zeros(DIMENSIONS, np.float32), np.zeros((1, DIMENSIONS), np.float32), np.array([-1]), LEAST_REACH)
    if not counts:
        raise ValueError("language identification needs labelled texts to learn from")
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, fraction_for(n, max(LEAST_ROWS, sample_rows // len(counts))))])

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            if rows.num_rows:
                made = np.concatenate(list(count_vectors(rows.column("text"))))
                yield batch(doc_id=rows.column("doc_id"), lang=rows.column("lang"),
                            counts=pa.array([np.minimum(v, 65535).astype(np.uint16).tobytes() for v in made], pa.binary()))

    sample = hash_sample(usable.select(F.col("doc_id").cast("long"), "text", "lang"), "doc_id", share[F.col("lang")])
    rows = sample.mapInArrow(vectors, "doc_id long, lang string, counts binary").toArrow().sort_by([("lang", "ascending"), ("doc_id", "ascending")])
    if not rows.num_rows:
        raise ValueError("the labelled texts are too few to sample")
    made = np.stack([np.frombuffer(v.as_buffer(), np.uint16) for v in rows.column("counts")]).astype(np.float32)
    idf = np.log((1 + len(made)) / (1 + (made > 0).sum(0))).astype(np.float32) + 1
    made *= idf
    made /= np.maximum(np.linalg.norm(made, axis=1, keepdims=True), 1e-12)
    langs = np.array(rows.column("lang").to_pylist())
    languages = tuple(dict.fromkeys(langs.tolist()))
    own = [clustered(made[langs == lang], centroids) for lang in languages]
    unseen = np.concatenate([unseen_reach(made[langs == lang], centroids) for lang in languages])
    limit = NEARNESS * float(np.quantile(unseen, 0.01) if len(unseen) else LEAST_REACH)
    return LanguageModel(languages, idf, np.concatenate(own), np.repeat(np.arange(len(own)), [len(c) for c in own]), limit)


def has_letter(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts.cast(pa.large_string()).fill_null(""), r"\p{L}")


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents with lang_pred, lang_score (cosine to the closest centroid, 0 to 1) and rejected.

    A null text, or one without any letter, is `und` with score 0 and rejected. A text much farther from
    all centroids than texts of its length in known languages is rejected too, and keeps the closest
    language's name. All rows and columns are kept; columns named like the results are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, far boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        column = pa.Array.from_pandas(texts, type=pa.large_string())
        found, score, far = shared.value.predict(column)
        lettered = has_letter(column).to_numpy(zero_copy_only=False)
        names = np.array([*shared.value.languages, UNKNOWN], object)
        return pd.DataFrame({"lang": names[np.where(lettered, found, -1)], "score": np.where(lettered, score, 0.0), "far": far | ~lettered})

    found = docs.withColumn("lang_pred", predict(F.col("text").cast("string")))
    return found.withColumns({"lang_pred": F.col("lang_pred.lang"), "lang_score": F.col("lang_pred.score"), "rejected": F.col("lang_pred.far")})
