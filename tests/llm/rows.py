"""Made-up texts for the corpus tests, and plain statements of what the operators compute."""

from __future__ import annotations

import random


def prose(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("aeiou") + rng.choice("bdglmnrst") for _ in range(rng.randint(1, 4))) for _ in range(count)]


#: Rows every operator must take: null and empty texts, white space only, one word, one very long text, repeats of a text.
ODD_TEXTS = [None, "", " \n\t ", "word", " ".join(prose(1, 30_000)), " ".join(prose(2, 80)), " ".join(prose(2, 80)), "ha " * 120, "Ünï ça va 123 !?"]


def document_rows(texts: list[str | None]) -> list[tuple]:
    """Rows of documents, with a column whose name clashes with what operators add."""
    return [(i, t, "en" if i % 2 else None, "kept") for i, t in enumerate(texts)]


DOCUMENTS = "doc_id long, text string, lang string, n_words string"
