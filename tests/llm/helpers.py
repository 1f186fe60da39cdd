"""Small document tables that tests build, and the odd cases every operator has to accept."""

from __future__ import annotations

import random

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def documents(spark, rows):
    """Documents from (doc_id, text) pairs."""
    return spark.createDataFrame(
        [(i, t, "en", "made up", None if t is None else len(t)) for i, t in rows], DOCS)


def invented_text(rng: random.Random, words: int, vocabulary: int = 400) -> str:
    """Invented words, some of them far more frequent than others."""
    return " ".join(f"w{int(vocabulary * rng.random() ** 3)}{'é' if rng.random() < 0.1 else ''}" for _ in range(words))


# NULL ids and texts, empty and blank texts, repeated rows, ties, odd white space and a very long text.
ODD = [(1, None), (2, ""), (3, "  \t\n"), (4, "word"), (4, "word"), (None, "word"), (5, "two words"),
       (6, "two\twords"), (7, "two words"), (8, "a b c d é ü ñ \U0001F600 end"), (9, "long " * 60_000), (10, "\x00\x1c x")]
