"""Small document tables for the corpus operators. All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest

# Extra columns whose names operators use inside.
DOCS = "doc_id long, text string, lang string, source string, score int, host string, fp long, _rank int"


def prose(seed: int, words: int, syllables: str = "ba lo mi tur ken sa pel dor nu vi") -> str:
    rng = random.Random(seed)
    made = ["".join(rng.choices(syllables.split(), k=rng.randint(1, 3))) for _ in range(words)]
    lines = [" ".join(made[i : i + 12]).capitalize() + "." for i in range(0, words, 12)]
    return "\n".join(lines)


def table(spark, rows):
    """Documents from ``(doc_id, text, lang, source)`` rows."""
    return spark.createDataFrame([(*r, 1, "h", 5, 7) for r in rows], DOCS)


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls in every column, empty and long texts, repeated rows and ids."""
    long_text = prose(1, 60_000)
    rows = [(1, None, "xx", "a"), (2, "", None, "a"), (3, " \n\t ", "xx", None), (4, long_text, "xx", "b"), (4, long_text, "xx", "b"),
            (None, "one text without an id", "yy", "b"), (6, "!!! 123", "yy", "b"), (7, "word", "yy", "b"), (8, "été \U0001f600 ﻿", "yy", "b")]
    return table(spark, rows)


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
