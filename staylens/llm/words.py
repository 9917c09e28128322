"""Vectorised word and word-sequence hashing over Arrow text columns.

Texts are hashed whole, straight from the column's UTF-8 buffer, in slices of a few megabytes, so
that no Python string is made per word. Equal words have equal 64-bit hashes everywhere, which
makes the hashes usable as names across tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21

#: Bytes that end a word: white space only, or everything but ASCII digits, letters and non-ASCII.
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
PUNCTUATION = np.isin(np.arange(256), [*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


class Spans:
    """Hashes of arbitrary spans of a value sequence from one prefix sum, modulo 2**64."""

    _powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def __init__(self, values: np.ndarray, base: int = 0x9E3779B97F4A7C15) -> None:
        powers, self.inverse = self._table(base, len(values))
        self.prefix = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers[: len(values)], out=self.prefix[1:])

    @classmethod
    def _table(cls, base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
        if base not in cls._powers or len(cls._powers[base][0]) <= n:
            size = max(n + 1, SLICE_BYTES)
            cls._powers[base] = tuple(
                np.cumprod(np.r_[np.uint64(1), np.full(size, b % 2**64, np.uint64)]) for b in (base, pow(base, -1, 2**64))
            )
        return cls._powers[base]

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.prefix[end] - self.prefix[start]) * self.inverse[start])

    def every(self, n: int) -> np.ndarray:
        """Hash of the n values from each position on; the last n - 1 positions have none."""
        count = max(0, len(self.prefix) - n)
        return mix((self.prefix[n:] - self.prefix[:count]) * self.inverse[:count])


def byte_values(fold_case: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x2545F4914F6CDD1D))
    if fold_case:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


class Words:
    """Words of a slice of texts: their hashes, and where each text's words begin and end.

    `bounds[i]:bounds[i + 1]` are the words of text i; `starts` and `ends` are byte positions in `data`.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, ends_word: np.ndarray, fold_case: bool) -> None:
        self.data = data
        inside = ~ends_word[data]
        text_starts = offsets[:-1][offsets[:-1] < offsets[1:]]
        before = np.zeros(len(data), bool)
        before[1:] = inside[:-1]
        before[text_starts] = False
        after = np.zeros(len(data), bool)
        after[:-1] = inside[1:]
        after[text_starts[text_starts > 0] - 1] = False
        self.starts = np.flatnonzero(inside & ~before)
        self.ends = np.flatnonzero(inside & ~after) + 1
        self.hashes = Spans(byte_values(fold_case)[data])(self.starts, self.ends)
        self.bounds = np.searchsorted(self.starts, offsets)

    def text_of(self) -> np.ndarray:
        """Index of each word's text in the slice."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def sliced_words(column: pa.Array | pa.ChunkedArray, ends_word: np.ndarray = WHITE_SPACE, fold_case: bool = False) -> Iterator[tuple[int, int, Words]]:
    """(first row, end row, words) for slices of the column; a null text has no words."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        part = offsets[first : end + 1]
        yield first, end, Words(data[part[0] : part[-1]], part - part[0], ends_word, fold_case)
        first = end
