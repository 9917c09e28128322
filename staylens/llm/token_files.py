"""Compressed files of token ids that give back single documents without reading the rest.

A file is a row of independent zstandard frames. The first ones hold the ids of whole documents, one
after the other; the last one holds the index: ids and token counts of the documents. A seek table in
the public seekable format ends the file, inside a skippable frame: compressed size, plain size and
checksum of every frame. Any zstandard tool can still decompress the file as a whole.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.files import create, open_file
from staylens.llm.frames import stored
from staylens.llm.tokens import encoded
from staylens.session import new_run_dir

FRAME_BYTES = 1 << 20
#: Most memory in which a Python worker keeps the ids of words for the files it writes next.
KEPT_BYTES = 320 << 20
SKIPPABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1
ENTRY = struct.Struct("<III")
FOOTER = struct.Struct("<IBI")
HAS_CHECKSUMS = 0x80


def checksum(plain: bytes) -> int:
    return xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF


class TokenFileWriter:
    """Writes documents in the order given. The ids' width in bytes is 2 or 4."""

    def __init__(self, out: pa.NativeFile, width: int, frame_bytes: int = FRAME_BYTES) -> None:
        self.out, self.width, self.frame_bytes = out, width, frame_bytes
        self.entries: list[tuple[int, int, int]] = []
        self.waiting: list[bytes] = []
        self.size = 0
        self.docs: list[int] = []
        self.tokens: list[int] = []
        self.compressor = zstandard.ZstdCompressor(level=3)

    def _frame(self, plain: bytes) -> None:
        packed = self.compressor.compress(plain)
        self.out.write(packed)
        self.entries.append((len(packed), len(plain), checksum(plain)))

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        own = ids.astype(f"<u{self.width}").tobytes()
        if self.waiting and self.size + len(own) > self.frame_bytes:
            self._flush()
        self.waiting.append(own)
        self.size += len(own)
        self.docs.append(doc_id)
        self.tokens.append(len(ids))

    def _flush(self) -> None:
        if self.waiting:
            self._frame(b"".join(self.waiting))
        self.waiting, self.size = [], 0

    def close(self) -> None:
        self._flush()
        self._frame(struct.pack("<II", self.width, len(self.docs)) + np.array(self.docs, "<i8").tobytes() + np.array(self.tokens, "<i8").tobytes())
        table = b"".join(ENTRY.pack(*e) for e in self.entries) + FOOTER.pack(len(self.entries), HAS_CHECKSUMS, SEEKABLE_MAGIC)
        self.out.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table)) + table)
        self.out.close()


class TokenFile:
    """Random access to the documents of one file; every frame read is checked."""

    def __init__(self, file: pa.NativeFile) -> None:
        self.file = file
        size = file.size()
        count, _, magic = FOOTER.unpack(file.read_at(FOOTER.size, size - FOOTER.size))
        if magic != SEEKABLE_MAGIC:
            raise ValueError("no seek table at the end of the token file")
        table = file.read_at(ENTRY.size * count, size - FOOTER.size - ENTRY.size * count)
        self.entries = list(ENTRY.iter_unpack(table))
        self.at = np.cumsum([0, *(e[0] for e in self.entries)])
        index = self.frame(count - 1)
        self.width, docs = struct.unpack_from("<II", index)
        self.docs = np.frombuffer(index, "<i8", docs, 8)
        self.tokens = np.frombuffer(index, "<i8", docs, 8 + 8 * docs)
        self.starts = np.concatenate([[0], np.cumsum(self.tokens)]).astype(np.int64)
        self.frame_starts = np.cumsum([0, *(e[1] for e in self.entries[:-1])]) // self.width

    def frame(self, number: int) -> bytes:
        packed, size, expected = self.entries[number]
        plain = zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, int(self.at[number])), max_output_size=size)
        if checksum(plain) != expected:
            raise ValueError(f"frame {number} of the token file fails its checksum")
        return plain

    def read(self, positions: Iterator[int]) -> Iterator[tuple[int, int, np.ndarray]]:
        """(document id, tokens before it in the file, its ids) for documents by their place in the file."""
        held, plain = -1, b""
        for i in positions:
            number = int(np.searchsorted(self.frame_starts, self.starts[i], "right")) - 1
            if number != held:
                held, plain = number, self.frame(number)
            begin = int(self.starts[i] - self.frame_starts[number])
            yield int(self.docs[i]), int(self.starts[i]), np.frombuffer(plain, f"<u{self.width}", int(self.tokens[i]), begin * self.width)


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, folder: str | None = None, vocabulary: int = 1 << 16) -> DataFrame:
    """Write every document's ids, each ended by `end_id`, in ascending doc_id order; returns the list of files.

    One file per range of doc_id: file, path, docs, tokens and first_token, the ids in the files before.
    Null and empty texts are their end id alone. Rows with equal doc_id follow each other in any
    order. A row without doc_id raises an error, as it could not be found again. Other columns are
    ignored.
    """
    folder = folder or new_run_dir(docs.sparkSession, "tokens")
    width = 2 if vocabulary <= 1 << 16 else 4

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        path = f"{folder}/tokens-{task.partitionId():06d}-{task.taskAttemptId()}.zst"
        writer = None
        for doc_id, ids in encoded(batches, tokenizer, end_id, KEPT_BYTES):
            if doc_id is None:
                raise ValueError("a document without doc_id cannot be written to a token file")
            writer = writer or TokenFileWriter(create(path), width)
            writer.add(doc_id, np.frombuffer(ids, "<u4"))
        if writer:
            writer.close()
            yield pa.RecordBatch.from_pylist([{"file": task.partitionId(), "path": path, "docs": len(writer.docs), "tokens": sum(writer.tokens)}])

    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = stored(ordered.mapInArrow(write, "file long, path string, docs long, tokens long"), "token-files")
    return files.withColumn("first_token", F.sum("tokens").over(Window.orderBy("file")) - F.col("tokens"))


def read_token_files(files: DataFrame) -> DataFrame:
    """Every document of the listed files: doc_id, start (all ids before it), n_tokens and ids as little-endian 32-bit integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for row in rows.to_pylist():
                with open_file(row["path"]) as source:
                    tokens = TokenFile(source)
                    for first in range(0, len(tokens.docs), 500):
                        part = [(d, row["first_token"] + s, len(ids), ids.astype("<u4").tobytes()) for d, s, ids in tokens.read(range(first, min(first + 500, len(tokens.docs))))]
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*part, strict=True)], ["doc_id", "start", "n_tokens", "ids"])

    spread = files.select("path", "first_token").repartition(files.sparkSession.sparkContext.defaultParallelism * 4, "path")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
