"""Fill-in-middle training texts: documents with a part moved to the end, to be predicted from what surrounds it.

A text is cut into pieces of whole units (words, and single other characters), and each piece is keyed by its
document and its place in the output. Spark deals the pieces by document and sorts them within each partition
(the DataFrame form of repartitionAndSortWithinPartitions), so a document streams by in its new order and is
never held whole. Putting the original text back together is one more sort of the same partitions.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256
from itertools import groupby
from operator import itemgetter
from struct import unpack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"

#: Place in the original text of what follows a marker.
SECTIONS = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}
PIECE_UNITS = 1 << 14
BATCH_BYTES = 1 << 22

LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])

ARRANGED = "n_units long, form string, prefix_chars long, middle_chars long"
PIECES = f"doc_id long, text_key binary, position long, piece binary, {ARRANGED}"
RESTORING = f"doc_id long, text_key binary, section long, position long, piece binary, copies long, {ARRANGED}, output_sha256 string"

ARROW_TYPES = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}


def unit_starts(text: bytes) -> np.ndarray:
    """Where the units of a UTF-8 text begin: runs of ASCII letters, and each other character."""
    data = np.frombuffer(text, np.uint8)
    letter = LETTER[data]
    within = letter.copy()
    within[1:] &= letter[:-1]
    within[:1] = False
    return np.flatnonzero(((data & 0xC0) != 0x80) & ~within)


def draws(seed: int, doc_id: int | None) -> tuple[int, ...]:
    """Four fixed numbers of a document, for its two cuts, whether it is changed, and its form."""
    return unpack(">4I", sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()[:16])


def arrangement(text: bytes, doc_id: int | None, seed: int, changed: int, suffix_first: int) -> tuple[dict, list[bytes]]:
    """How a text is arranged, and its pieces in the order of the output."""
    starts = unit_starts(text)
    n = len(starts)
    one, two, three, four = draws(seed, doc_id)
    bounds = np.append(starts, len(text))

    def pieces(first: int, end: int) -> list[bytes]:
        cuts = bounds[[*range(first, end, PIECE_UNITS), end]].tolist()
        return [text[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]

    if not text or three % 100 >= changed or any(m in text for m in SECTIONS):
        return {"n_units": n, "form": "plain", "prefix_chars": None, "middle_chars": None}, pieces(0, n)
    low, high = sorted((one % (n + 1), two % (n + 1)))
    parts = {PREFIX: pieces(0, low), MIDDLE: pieces(low, high), SUFFIX: pieces(high, n)}
    form, order = ("spm", (SUFFIX, PREFIX, MIDDLE)) if four % 100 < suffix_first else ("psm", (PREFIX, SUFFIX, MIDDLE))
    chars = {m: sum(len(p.decode()) for p in parts[m]) for m in (PREFIX, MIDDLE)}
    return {"n_units": n, "form": form, "prefix_chars": chars[PREFIX], "middle_chars": chars[MIDDLE]}, [x for m in order for x in (m, *parts[m])]


def batches_of(rows: Iterator[dict], columns: str) -> Iterator[pa.RecordBatch]:
    """Rows in batches of a few megabytes; columns that a row leaves out are null."""
    schema = pa.schema([(name, ARROW_TYPES[kind]) for name, kind in (c.split() for c in columns.split(", "))])
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 100 + len(row.get("piece") or row.get("text") or "")
        if size >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def documents_of(batches: Iterator[pa.RecordBatch], *place: str) -> Iterator[tuple[dict, int, Iterator[bytes]]]:
    """(head, copies, pieces) of each document in a stream of rows sorted by document and place.

    Equal rows of the input give equal pieces side by side. They pass once, with the number of copies.
    """
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, own in groupby(rows, itemgetter("doc_id", "text_key")):
        places = groupby(own, itemgetter(*place))
        heads = list(next(places)[1])
        yield heads[0], len(heads), (next(same) for _, same in places)


def arranged_pieces(docs: DataFrame, seed: int = 1, changed: int = 90, suffix_first: int = 20) -> DataFrame:
    """The pieces of all output texts, in order within each partition, no document in two of them.

    Each document begins with a row without a piece that tells how it is arranged.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for rows in batches:
            for doc_id, text in zip(*rows.columns, strict=True):
                text, doc_id = (text.as_py() or "").encode(), doc_id.as_py()
                key = {"doc_id": doc_id, "text_key": blake2b(text, digest_size=16).digest()}
                how, pieces = arrangement(text, doc_id, seed, changed, suffix_first)
                yield key | how | {"position": 0}
                yield from (key | {"position": i, "piece": p} for i, p in enumerate(pieces, 1))

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    pieces = texts.mapInArrow(lambda batches: batches_of(cut(batches), PIECES), PIECES)
    return pieces.repartition("doc_id", "text_key").sortWithinPartitions("doc_id", "text_key", "position")


def fill_in_middle(docs: DataFrame, seed: int = 1, changed: int = 90, suffix_first: int = 20) -> DataFrame:
    """Per document: doc_id, n_units, form, prefix_chars, middle_chars and the output text.

    Two places drawn by seed and doc_id divide a text into prefix, middle and suffix; any part may be empty.
    `changed` percent of texts become `psm`, `<P>`prefix`<S>`suffix`<M>`middle, or, in `suffix_first` percent
    of cases, `spm`, `<S>`suffix`<P>`prefix`<M>`middle. The others stay `plain`, as do empty texts and those
    that hold a marker; their prefix_chars and middle_chars are null. A null text is empty. Documents without
    an id are drawn for alike. Rows that repeat an id or a whole document give a row each. Other columns are
    ignored.
    """
    columns = f"doc_id long, {ARRANGED}, text string"

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for head, copies, pieces in documents_of(batches, "position"):
            text = b"".join(row["piece"] for row in pieces).decode()
            yield from (head | {"text": text} for _ in range(copies))

    return arranged_pieces(docs, seed, changed, suffix_first).mapInArrow(lambda batches: batches_of(join(batches), columns), columns)


def output_digests(pieces: DataFrame) -> DataFrame:
    """Per document of `arranged_pieces`: how it is arranged, and the SHA-256 of its output and of the text restored from that.

    Both are taken while the pieces stream by. Restoring reads the output's markers to tell what each piece
    belongs to, and sorts the pieces back within their partition.
    """
    columns = f"doc_id long, {ARRANGED}, output_sha256 string, restored_sha256 string"

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for head, copies, pieces in documents_of(batches, "position"):
            digest, section = sha256(), 0
            for row in pieces:
                digest.update(row["piece"])
                if head["form"] != "plain" and row["piece"] in SECTIONS:
                    section = SECTIONS[row["piece"]]
                else:
                    yield row | {"section": section}
            yield head | {"section": -1, "copies": copies, "output_sha256": digest.hexdigest()}

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for head, _, pieces in documents_of(batches, "section", "position"):
            digest = sha256()
            for row in pieces:
                digest.update(row["piece"])
            yield from (head | {"restored_sha256": digest.hexdigest()} for _ in range(head["copies"]))

    restoring = pieces.mapInArrow(lambda batches: batches_of(restore(batches), RESTORING), RESTORING)
    back = restoring.sortWithinPartitions("doc_id", "text_key", "section", "position")
    return back.mapInArrow(lambda batches: batches_of(check(batches), columns), columns)
