"""Round trips of tokens, packed sequences, token files and web archives."""

from __future__ import annotations

import io
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from staylens.llm import warc
from staylens.llm.packing import pack, sequence_at
from staylens.llm.token_files import TokenFile, TokenFileWriter, read_token_files, write_token_files
from staylens.llm.tokens import PieceEncoder, encoded, encoder, tokenizer_path
from tests.llm.rows import DOCUMENTS, ODD_TEXTS, document_rows, prose

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs vocabulary files")

TEXTS = [*ODD_TEXTS, *(" ".join(prose(s, 40 * s)) for s in range(30, 60)), "a  b", "a \n b", " lead", "trail ", "it's, ok\n\nx", "<|endoftext|> x"]


def ids_of(name: str, end: int) -> list[np.ndarray]:
    encoder = PieceEncoder(tokenizer_path(name))
    return [np.array([*e.ids, end], "<u4") for e in encoder.tokenizer.encode_batch([t or "" for t in TEXTS], add_special_tokens=False)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_encode_like_whole_texts(name):
    found = PieceEncoder(tokenizer_path(name)).encode([t or "" for t in TEXTS])
    assert [f + b"\x09\0\0\0" for f in found] == [i.tobytes() for i in ids_of(name, 9)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_encode_alike_whatever_surrounds_them(name):
    # Made-up texts: letters, marks, digits, breaks and endings next to each other in any order.
    parts = [*"aZéßĀİµº'\"\n\t.,-1²中ñ\u0301\u0085", "'s", "'re", "<|endoftext|>", "word", "The", " ", " ", " "]
    choose = random.Random(3)
    texts = ["".join(choose.choices(parts, k=choose.randint(0, 20))) for _ in range(20_000)]
    encoder = PieceEncoder(tokenizer_path(name))
    whole = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == [e.ids for e in whole]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_each_word_is_encoded_once_until_forgotten(name, monkeypatch):
    encoder, asked = PieceEncoder(tokenizer_path(name)), []
    words = encoder._words
    monkeypatch.setattr(encoder, "_words", lambda new, *more: asked.extend(new := list(new)) or words(new, *more))
    texts = ["", "so one two, two. one", "so (two) one! été two;\nnew one", "so été, two"]
    whole = [np.array(e.ids, "<u4").tobytes() for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [encoder.encode(texts[:2]), encoder.encode(texts[2:])] == [whole[:2], whole[2:]]
    assert sorted(asked) == ["one", "two", "été"]
    encoder.forget()
    assert encoder.encode(texts) == whole and len(asked) == 6


def test_next_task_finds_the_words_of_the_last_one_only_where_asked(monkeypatch):
    path = tokenizer_path("byte_bpe_50k.json")
    own, asked = encoder(path), []
    own.forget()
    words = own._words
    monkeypatch.setattr(own, "_words", lambda new: asked.extend(new := list(new)) or words(new))
    rows = pa.RecordBatch.from_pydict({"doc_id": [1, 2], "text": ["so one two", None]})
    found = [list(encoded(iter([rows]), path, 2, kept)) for kept in (1 << 20, 1 << 20, 0, 0)]
    whole = [np.array([*own.tokenizer.encode(x, add_special_tokens=False).ids, 2], "<u4").tobytes() for x in ("so one two", "")]
    assert found == [[(1, whole[0]), (2, whole[1])]] * 4
    assert sorted(asked) == ["one", "one", "two", "two"] and not own.held_bytes


def test_packing_places_every_id_once(spark):
    rows = pack(spark.createDataFrame(document_rows(TEXTS), DOCUMENTS).repartition(3), tokenizer_path("word_bpe_49k.json")).collect()
    ids, seen, used = ids_of("word_bpe_49k.json", 1), {}, {}
    for r in rows:
        own = ids[r["doc_id"]]
        assert r["doc_tokens"] == len(own) and zlib.crc32(own[r["start"] : r["start"] + r["length"]].tobytes()) == r["ids_crc32"]
        seen.setdefault(r["doc_id"], []).append((r["start"], r["start"] + r["length"]))
        used.setdefault(r["sequence_id"], []).append((r["offset"], r["offset"] + r["length"]))
    for parts, whole in ((seen, {i: len(x) for i, x in enumerate(ids)}), (used, None)):
        for key, spans in parts.items():
            spans.sort()
            assert [a for a, _ in spans] == [0, *(b for _, b in spans[:-1])]
            assert whole is None or spans[-1][1] == whole[key]
    assert len(seen) == len(TEXTS)
    lengths = [spans[-1][1] for spans in used.values()]
    assert max(lengths) <= 2048 and all(n == 2048 or n & (n - 1) == 0 for n in lengths)


def test_last_sequence_is_divided_into_powers_of_two():
    assert [sequence_at(p, 21, 8) for p in (0, 15, 16, 19, 20)] == [(0, 0, 8), (1, 8, 16), (2, 16, 20), (2, 16, 20), (3, 20, 21)]


def test_token_files_give_back_all_documents(spark):
    files = write_token_files(spark.createDataFrame(document_rows(TEXTS), DOCUMENTS), tokenizer_path("byte_bpe_50k.json"), 2)
    rows, before = {r["doc_id"]: r for r in read_token_files(files).collect()}, 0
    for i, ids in enumerate(ids_of("byte_bpe_50k.json", 2)):
        assert (rows[i]["start"], rows[i]["n_tokens"], bytes(rows[i]["ids"])) == (before, len(ids), ids.tobytes())
        before += len(ids)


class Kept(io.BytesIO):
    def close(self) -> None:
        pass


def test_single_documents_are_read_from_their_frame_alone():
    out = Kept()
    writer = TokenFileWriter(out, 2, frame_bytes=64)
    docs = {i: np.arange(i, 3 * i + 1) for i in range(20)}
    for i, ids in docs.items():
        writer.add(i, ids)
    writer.close()
    plain = bytearray(out.getvalue())
    plain[3] ^= 0xFF  # damage made for the test, in the first frame
    file = TokenFile(pa.BufferReader(bytes(plain)))
    assert [ids.tolist() for _, _, ids in file.read([19, 15])] == [docs[19].tolist(), docs[15].tolist()]
    with pytest.raises(Exception):
        list(file.read([0]))


PAGES = [(1, "u1", "<p>a</p>"), (2, None, "<p>a</p>"), (3, "u3", None), (4, "u4", ""), (5, "u5\r\nX: y", "é" * 9000), (6, "u6", "<p>a</p>")]


def test_archives_give_back_all_pages(spark):
    rows = {r["page_id"]: r for r in warc.read_archives(warc.write_archives(spark.createDataFrame(PAGES, "page_id long, url string, html string"))).collect()}
    assert {i: (r["record_type"], r["refers_to"]) for i, r in rows.items()} == {
        1: ("revisit", 6), 2: ("revisit", 6), 3: ("revisit", 4), 4: ("response", None), 5: ("response", None), 6: ("response", None)}
    for i, _, html in PAGES:
        payload = (html or "").encode()
        assert (rows[i]["payload_bytes"], rows[i]["payload_digest"], rows[i]["problem"]) == (len(payload), warc.digest(payload), None)


def test_damaged_archives_lose_only_the_damaged_records():
    """Archives damaged on purpose."""
    made = [warc.record(i, f"u{i}", (f"{i} " * 400).encode(), warc.digest((f"{i} " * 400).encode()), None, "2024-01-01T00:00:00Z") for i in range(6)]
    packed = [warc.gzip_member(m) for m in made]
    broken = bytearray(packed[1])
    broken[len(broken) // 2] ^= 0xFF
    wrong = made[3].replace(b"3 3 3", b"3 4 3", 1)
    whole = packed[0] + bytes(broken) + b"junk" + made[2] + wrong + packed[4] + packed[5][:50]
    found = list(warc.records(pa.BufferReader(whole)))
    assert [r.get("page_id") for r in found] == [0, None, 2, None, 4, None]
    assert [r["offset"] for r in found] + [len(whole)] == [0, *np.cumsum([r["length"] for r in found]).tolist()]
    assert all(r["problem"] for r in found if "page_id" not in r)
