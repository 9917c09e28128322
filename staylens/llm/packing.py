"""Packing of tokenized documents into training windows of fixed length.

Each task packs its documents as they come, with a fixed number of open windows: a document goes
where it fits most tightly; when it fits nowhere, its head fills up the fullest window, which is then
finished. What is left open at the end is laid end to end, first within the task and then across
tasks, so that one incomplete window remains for the whole corpus. That one is divided into lengths
that are powers of two, which need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.frames import stored
from staylens.llm.tokens import encoded

LENGTH = 2048
OPEN_WINDOWS = 64
ROWS = 20_000

PIECES_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, task int, ids binary"

Piece = tuple[object, int, bytes, int]  # document, start in it, ids, tokens of the document


class OpenWindows:
    """Best-fit placement into a bounded number of windows."""

    def __init__(self, length: int, most: int) -> None:
        self.length, self.most = length, most
        self.windows: list[list[Piece]] = []
        self.free: list[int] = []

    def place(self, doc_id: object, ids: bytes) -> Iterator[list[Piece]]:
        """Put a document in; yields the windows that this finishes."""
        tokens, start = len(ids) // 4, 0
        while start < tokens:
            left = tokens - start
            fits = [i for i, free in enumerate(self.free) if free >= left]
            if left >= self.length:
                at = len(self.free)
            elif fits:
                at = min(fits, key=self.free.__getitem__)
            elif len(self.free) < self.most:
                at = len(self.free)
            else:
                at = min(range(self.most), key=self.free.__getitem__)
            if at == len(self.free):
                self.windows.append([])
                self.free.append(self.length)
            taken = min(left, self.free[at])
            self.windows[at].append((doc_id, start, ids[4 * start : 4 * (start + taken)], tokens))
            self.free[at] -= taken
            start += taken
            if not self.free[at]:
                self.free.pop(at)
                yield self.windows.pop(at)


def end_to_end(pieces: Iterator[Piece], length: int) -> Iterator[list[Piece]]:
    """Lay pieces one after the other and cut at every `length` tokens; the last list may be shorter."""
    window: list[Piece] = []
    free = length
    for doc_id, start, ids, tokens in pieces:
        while ids:
            window.append((doc_id, start, ids[: 4 * free], tokens))
            taken = len(window[-1][2]) // 4
            start, ids, free = start + taken, ids[4 * taken :], free - taken
            if not free:
                yield window
                window, free = [], length
    if window:
        yield window


def pack(docs: DataFrame, tokenizer: str, end_id: int = 1, length: int = LENGTH, open_windows: int = OPEN_WINDOWS) -> DataFrame:
    """Pieces of all documents, placed into sequences of at most `length` tokens.

    Returns doc_id, start (the document's ids before the piece), length, ids_crc32, doc_tokens,
    sequence_id and offset. Every id, each document's end id included, lies in exactly one piece.
    A null or empty text is its end id alone; rows with equal or null ids are separate documents.
    Other columns are ignored, and an empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        rows: list[tuple] = []
        number = 0

        def finish(window: list[Piece]) -> None:
            nonlocal number
            offset = 0
            for doc_id, start, ids, tokens in window:
                rows.append((doc_id, start, len(ids) // 4, crc32(ids), tokens, (task << 32) + number, offset, task, None))
                offset += len(ids) // 4
            number += 1

        def taken() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)
            rows.clear()
            return out

        opened = OpenWindows(length, open_windows)
        for doc_id, ids in encoded(batches, tokenizer, end_id):
            for window in opened.place(doc_id, ids):
                finish(window)
            if len(rows) >= ROWS:
                yield taken()
        fullest_first = sorted(opened.windows, key=lambda w: -sum(len(p[2]) for p in w))
        for window in end_to_end((p for w in fullest_first for p in w), length):
            if sum(len(p[2]) for p in window) == 4 * length:
                finish(window)
            else:
                offset = 0
                for doc_id, start, ids, tokens in window:
                    rows.append((doc_id, start, len(ids) // 4, None, tokens, None, offset, task, ids))
                    offset += len(ids) // 4
        if rows:
            yield taken()

    names = [c.split()[0] for c in PIECES_SCHEMA.split(", ")]
    types = [{"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}[c.split()[1]] for c in PIECES_SCHEMA.split(", ")]
    placed = stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, PIECES_SCHEMA), "packed")
    done = placed.where(F.col("ids").isNull())
    return done.unionByName(merged(placed.where(F.col("ids").isNotNull()), length)).drop("task", "ids")


def merged(left: DataFrame, length: int) -> DataFrame:
    """Lay the tasks' last windows, each shorter than `length`, end to end and cut them anew.

    Only one total per task is summed in order; the pieces themselves are cut where they are.
    """
    totals = left.groupBy("task").agg(F.sum("length").alias("total"))
    order = Window.orderBy("task")
    before = totals.select(
        "task",
        (F.sum("total").over(order) - F.col("total")).alias("before"),
        F.sum("total").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("all"),
    )
    fields = [c for c in left.columns if c not in ("task", "ids")]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            out = []
            for r in rows.to_pylist():
                at, begin = r["before"] + r["offset"], 0
                while begin < r["length"]:
                    number, first, end = sequence_at(at + begin, r["all"], length)
                    take = min(r["length"] - begin, end - at - begin)
                    ids = r["ids"][4 * begin : 4 * (begin + take)]
                    out.append((r["doc_id"], r["start"] + begin, take, crc32(ids), r["doc_tokens"], (1 << 62) + number, at + begin - first, r["task"], None))
                    begin += take
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int32() if n == "task" else pa.binary() if n == "ids" else pa.int64()) for c, n in zip(zip(*out, strict=True), [*fields, "task", "ids"], strict=True)],
                    [*fields, "task", "ids"])

    return left.join(before, "task").mapInArrow(cut, PIECES_SCHEMA)


def sequence_at(position: int, total: int, length: int) -> tuple[int, int, int]:
    """Number, first and end position of the sequence that holds a position of the merged stream."""
    number, first = divmod(position, length)
    whole = total // length
    if number < whole:
        return number, number * length, (number + 1) * length
    first, number = whole * length, whole
    for bit in reversed(range(length.bit_length())):
        size = total % length & 1 << bit
        if size and position < first + size:
            return number, first, first + size
        first, number = first + size, number + bool(size)
    raise ValueError(f"position {position} lies beyond {total}")
