"""Detection of periodic runs, stretches of text that repeat a block of words over and over.

A run holds each of its words at least twice. So a word that occurs only once within a segment lies in no run
and splits the segment there; the parts are split again by what occurs only once in them, until nothing
changes. That leaves little of ordinary text. The segments left are compared with themselves at every lag.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.words import Spans

MIN_LENGTH = 12

#: Lags that are compared word by word; longer ones are found by whole blocks first.
SHORT_LAGS = 16

#: Passes end when one removes less than this share of the words left: comparing those costs no more than another pass.
MIN_SHARE = 0.01

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
FOUND = "n_words long, runs array<struct<start long, length long, period long>>, collapsed string"


def stretches(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]])))
    return edges[::2], edges[1::2]


def neighbours(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of each word's last and next occurrence; -1 and the number of words where there is none."""
    order = np.argsort(words, kind="stable")
    same = words[order[1:]] == words[order[:-1]]
    before, after = np.full(len(words), -1), np.full(len(words), len(words))
    before[order[1:][same]] = order[:-1][same]
    after[order[:-1][same]] = order[1:][same]
    return before, after


def segments(words: np.ndarray, min_length: int = MIN_LENGTH) -> list[tuple[int, int]]:
    """Segments that hold all runs, in which hardly a word occurs only once."""
    before, after = neighbours(words)
    at, start, end = np.arange(len(words)), np.zeros(len(words), np.int64), np.full(len(words), len(words))
    while len(at):
        flags = np.zeros(len(words), bool)
        flags[at[(before[at] >= start) | (after[at] < end)]] = True
        starts, ends = stretches(flags)
        long = ends - starts >= min_length
        starts, ends = starts[long], ends[long]
        sizes = ends - starts
        left = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        stable = len(at) - len(left) <= MIN_SHARE * len(at)
        at, start, end = left, np.repeat(starts, sizes), np.repeat(ends, sizes)
        if stable:
            return list(zip(starts.tolist(), ends.tolist(), strict=True))
    return []


def extent(words: np.ndarray, at: int, lag: int) -> tuple[int, int]:
    """The widest stretch around a place in which words `lag` apart are identical."""
    start, end, step = at, at + lag, 64
    while start:
        size = min(step, start)
        differ = np.flatnonzero(words[start - size : start] != words[start - size + lag : start + lag])
        start -= size - (differ[-1] + 1 if len(differ) else 0)
        if len(differ):
            break
        step *= 2
    step = 64
    while end < len(words):
        size = min(step, len(words) - end)
        differ = np.flatnonzero(words[end : end + size] != words[end - lag : end - lag + size])
        end += differ[0] if len(differ) else size
        if len(differ):
            break
        step *= 2
    return int(start), int(end)


def equal_blocks(words: np.ndarray, spans: Spans, lags: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and lags, from `lags` to below twice that, at which equal blocks of half that size follow.

    A run repeats at least one period, so it holds a whole block that begins at a multiple of the size.
    """
    size = lags // 2
    blocks = spans.every(size)
    padded = np.concatenate([blocks, np.zeros(2 * lags, np.uint64)])
    places = np.arange(0, max(0, len(blocks) - lags), size)
    later = np.lib.stride_tricks.sliding_window_view(padded, lags)[places + lags]
    row, lag = np.nonzero(later == blocks[places][:, None])
    inside = places[row] + lags + lag < len(blocks)
    return places[row[inside]], lags + lag[inside]


def runs_within(words: np.ndarray, min_length: int = MIN_LENGTH) -> list[tuple[int, int, int]]:
    """All (start, end, period) of a segment, found by comparing it with itself at rising lags.

    A stretch that a shorter lag explains has the same start and end there, so the first lag is its period.
    Each doubling of the lag costs time in proportion to the segment.
    """
    found: dict[tuple[int, int], int] = {}
    for lag in range(1, min(SHORT_LAGS, len(words) // 2 + 1)):
        starts, ends = stretches(words[lag:] == words[:-lag])
        long = ends - starts >= max(lag, min_length - lag)
        for start, end in zip(starts[long].tolist(), (ends[long] + lag).tolist(), strict=True):
            found.setdefault((start, end), lag)
    lags = SHORT_LAGS
    spans = Spans(words.astype(np.uint64) + np.uint64(1)) if 2 * lags <= len(words) else None
    while 2 * lags <= len(words):
        places, distances = equal_blocks(words, spans, lags)
        reach = np.zeros(len(words), np.int64)
        for (start, end), period in found.items():
            if period <= lags // 2:
                reach[start] = max(reach[start], end)
        new = np.maximum.accumulate(reach)[places] < places + distances + lags // 2
        seen: dict[int, int] = {}
        for place, lag in zip(places[new].tolist(), distances[new].tolist(), strict=True):
            if seen.get(lag, 0) <= place:
                start, end = extent(words, place, lag)
                seen[lag] = max(place, end - lag)
                if end - start >= max(2 * lag, min_length) and found.get((start, end), lag) >= lag:
                    found[start, end] = lag
        lags *= 2
    return [(start, end, period) for (start, end), period in found.items()]


def periodic_runs_of(words: list[str], min_length: int = MIN_LENGTH) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of a word sequence, by start, then period."""
    names: dict[str, int] = {}
    numbers = np.fromiter((names.setdefault(w, len(names)) for w in words), np.int64, len(words))
    found = [(first + start, end - start, period) for first, last in segments(numbers, min_length) for start, end, period in runs_within(numbers[first:last], min_length)]
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    """The words without those that any run repeats, joined by one space."""
    if not runs:
        return " ".join(words)
    change = np.zeros(len(words) + 1, np.int64)
    start, length, period = np.array(runs).T
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    return " ".join([words[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0)])


def periodic_runs(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """The documents with n_words, their periodic runs, and their text with one period left of each.

    A run is a stretch of at least `min_length` words, and of two periods, in which words one period apart are
    identical; it reaches as far as that holds, and the period is its smallest. `runs` lists start (a word
    number from 0), length and period by start, then period. `collapsed` drops the words of a run behind its
    first period, and joins the rest by one space. Words are runs of anything but white space, compared
    exactly. A null or empty text has no words, no runs and an empty `collapsed`. Each row is judged by
    itself, so repeated rows and ids, null ones too, don't matter. Other columns stay; those named like the
    results are replaced.
    """

    def find(texts: pa.Array) -> pa.Array:
        counts, runs, left = [], [], []
        for text in texts:
            words = [w.decode() for w in (text.as_py() or "").encode().split()]
            own = periodic_runs_of(words, min_length) if len(words) >= min_length else []
            counts.append(len(words))
            runs.append([dict(zip(("start", "length", "period"), r, strict=True)) for r in own])
            left.append(collapsed(words, own))
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(runs, pa.list_(RUN)), pa.array(left, pa.string())], ["n_words", "runs", "collapsed"])

    found = docs.withColumn("runs", F.arrow_udf(find, FOUND)(F.col("text").cast("string")))
    return found.withColumns({"n_words": F.col("runs.n_words"), "collapsed": F.col("runs.collapsed"), "runs": F.col("runs.runs")})
