"""Token ids of whole texts by the tokenizers library, remembering the ids of repeated pieces."""

from __future__ import annotations

import os
import re
from array import array
from codecs import charmap_decode
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import batched, chain, compress, count, pairwise, takewhile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
REMEMBERED_BYTES = 128 << 20
ENTRY_BYTES = 170
WORDS_AT_ONCE = 20_000

#: A space before more white space or at the end: only there may a token reach past a space's left side.
_IRREGULAR = re.compile(r" (?:\s|\Z)")

#: Pieces divided behind leading western letters, unless something follows them that could belong to the same word.
_DIVIDED = re.compile(r"(?: |\A)((?:[A-Za-zÀ-ÖØ-öø-ÿ]++(?![^\x00-\x7F]))?+)([^ ]*+)")


class PieceEncoder:
    """Encodes texts piece by piece, a piece being a space and what follows up to the next one.

    The supported vocabularies never join characters across the left side of a single space, so the
    ids of the pieces in a row are those of the text. Other texts are encoded in one go. Strings
    that look like special tokens are ordinary text.

    Every different piece has a number, under which its ids are remembered. Finding the words in a
    piece takes the library longer than encoding them. So a piece that begins with plain letters is
    divided behind them: they go to the vocabulary's model as one word, once for all pieces that
    begin with it.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        #: The vocabulary's model without its search for words: they come spelled its way, in lines, with a comma between them.
        self.model = Tokenizer(self.tokenizer.model)
        self.model.pre_tokenizer = pre_tokenizers.CharDelimiterSplit("\n")
        (self.comma,) = self.model.encode(",").ids
        letters = " " + "".join(map(chr, [*range(0x21, 0x7F), *range(0xC0, 0x100)]))
        spelled = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(letters)[0][0]
        spelling = dict(zip(letters.encode(), spelled, strict=True))
        #: How the vocabulary spells each byte of such a text.
        self.spelling = "".join(spelling.get(byte, chr(byte)) for byte in range(256))
        small, large, spaced = (self._direct([x])[0].tolist() for x in ("a", "A", " a"))
        self.lowers, self.drops_space = small == large, small == spaced
        self.most_bytes = REMEMBERED_BYTES
        self.forget()

    def forget(self) -> None:
        """Drop all remembered pieces."""
        number = count().__next__
        #: Numbers of pieces, without their space, and of text that has none before it.
        self.pieces: defaultdict[str, int] = defaultdict(number)
        self.tails: defaultdict[str, int] = defaultdict(number)
        #: Ids in a row; where those of each number begin, and how many they are.
        self.ids = np.empty(0, "<u4")
        self.starts = np.empty(0, np.int64)
        self.sizes = np.empty(0, np.int64)
        self.held_bytes = 0

    def _direct(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and how many each has."""
        found = self.tokenizer.encode_batch_fast(list(texts), add_special_tokens=False)
        return np.fromiter(chain.from_iterable(x.ids for x in found), "<u4"), np.fromiter(map(len, found), np.int64, len(found))

    def _words(self, words: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for words of western letters that follow a space."""
        before = "" if self.drops_space else " "
        texts = ("".join([f"{before}{w}\n,\n" for w in part]) for part in batched(words, WORDS_AT_ONCE))
        spelled = (charmap_decode(x.encode(), "strict", self.spelling)[0] for x in texts)
        found = [np.array(self.model.encode_batch_fast([x])[0].ids, "<u4") for x in spelled]
        ids = np.concatenate([np.empty(0, "<u4"), *found])
        ends = ids == self.comma
        return ids[~ends], np.diff(np.flatnonzero(ends), prepend=-1) - 1

    def _joined(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of numbered pieces in a row, and how many each has."""
        sizes = self.sizes[numbers]
        at = np.repeat(self.starts[numbers] - np.cumsum(sizes) + sizes, sizes)
        at += np.arange(len(at))
        return self.ids[at], sizes

    def _remember(self, numbers: Iterable[int], ids: np.ndarray, sizes: np.ndarray) -> None:
        at = np.fromiter(numbers, np.int64)
        self.starts[at] = len(self.ids) + np.cumsum(sizes) - sizes
        self.sizes[at] = sizes
        self.ids = np.concatenate([self.ids, ids])

    def _learn(self) -> None:
        """Find the ids of everything that has been numbered since the last time."""
        known, before = len(self.sizes), len(self.ids)
        new = _numbered_since(self.pieces, known)
        words, tails = zip(*_DIVIDED.findall(" ".join(new)), strict=True) if new else ((), ())
        own = np.fromiter(new.values(), np.int64)
        whole = {number: " " + piece for word, (piece, number) in zip(words, new.items(), strict=True) if not word}
        if self.lowers:
            words = [*map(str.lower, words)]
        first = np.fromiter(map(self.pieces.__getitem__, words), np.int64)
        last = np.fromiter((self.tails[tail if word else ""] for word, tail in zip(words, tails, strict=True)), np.int64)
        plain = {number: word for number, word in zip(first.tolist(), words, strict=True) if word and number >= known}
        whole |= {number: tail for tail, number in _numbered_since(self.tails, known).items()}

        more = np.zeros(len(self.pieces) + len(self.tails) - known, np.int64)
        self.starts, self.sizes = np.concatenate([self.starts, more]), np.concatenate([self.sizes, more])
        self._remember(plain, *self._words(plain.values()))
        self._remember(whole, *self._direct(whole.values()))
        divided = (own != first) & np.fromiter(map(bool, words), bool)
        ids, sizes = self._joined(np.column_stack([first, last])[divided].ravel())
        self._remember(own[divided], ids, sizes.reshape(-1, 2).sum(axis=1))
        self.held_bytes += sum(map(len, chain(new, whole.values()))) + ENTRY_BYTES * len(more) + 4 * (len(self.ids) - before)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        if self.held_bytes > self.most_bytes:
            self.forget()
        regular = [not _IRREGULAR.search(x) for x in texts]
        parts = pc.split_pattern(pa.array(compress(texts, regular), pa.large_string()), " ")
        bounds, pieces = parts.offsets.to_numpy(), parts.values
        spaced = np.ones(len(pieces), bool)
        spaced[bounds[:-1]] = False
        numbers = np.empty(len(pieces), np.int64)
        for own, known in ((~spaced, self.tails), (spaced, self.pieces)):
            found = pieces.filter(pa.array(own)).dictionary_encode()
            different = found.dictionary.to_numpy(zero_copy_only=False)
            numbers[own] = np.fromiter(map(known.__getitem__, different), np.int64, len(different))[found.indices.to_numpy()]
        self._learn()
        ids, sizes = self._joined(numbers)
        ends = np.append(0, np.cumsum(sizes))[bounds]
        found = (ids[first:end].tobytes() for first, end in pairwise(ends.tolist()))
        return [next(found) if whole else self._direct([text])[0].tobytes() for text, whole in zip(texts, regular, strict=True)]


def _numbered_since(numbers: dict[str, int], first: int) -> dict[str, int]:
    """The last entries, those with at least the given number, latest first."""
    return dict(takewhile(lambda entry: entry[1] >= first, reversed(numbers.items())))


@lru_cache(maxsize=2)
def encoder(path: str) -> PieceEncoder:
    """One encoder per Python worker and vocabulary."""
    return PieceEncoder(path)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in the given folder, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encoded(batches: Iterator[pa.RecordBatch], path: str, end_id: int, kept_bytes: int = 0) -> Iterator[tuple[object, bytes]]:
    """(doc_id, ids) of every row of doc_id and text, each ended by `end_id`; a null text is empty.

    The Python worker lives on for other tasks. The next one finds the remembered pieces again if they
    take no more than `kept_bytes`; otherwise they go with the last row.
    """
    end = array("I", [end_id]).tobytes()
    own = encoder(path)
    own.most_bytes = max(REMEMBERED_BYTES, kept_bytes)
    for rows in batches:
        ids, texts = rows.column("doc_id").to_pylist(), rows.column("text")
        sizes = texts.cast(pa.large_string()).fill_null("")
        first = size = 0
        lengths = pa.compute.binary_length(sizes).to_numpy(zero_copy_only=False)
        for i, length in enumerate(lengths):
            size += length
            if size >= SLICE_BYTES or i + 1 == len(lengths):
                for doc_id, found in zip(ids[first : i + 1], own.encode(sizes.slice(first, i + 1 - first).to_pylist()), strict=True):
                    yield doc_id, found + end
                first, size = i + 1, 0
    if own.held_bytes > kept_bytes:
        own.forget()
