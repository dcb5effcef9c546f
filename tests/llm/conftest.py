"""Small documents for the text operators, with the odd rows that real tables hold."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
#: Columns that operators use as names of their own.
CLASHING = ["name", "size", "n", "part", "block", "word", "members", "group", "slot", "score"]


def made_up_words(seed: int, count: int, vocabulary: int = 400) -> list[str]:
    """Invented words, the early ones of the vocabulary more often."""
    draw = random.Random(seed)
    return [f"w{int(vocabulary * draw.random() ** 2)}" for _ in range(count)]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Nulls in every column, empty and very long texts, repeated rows and ids, and extra columns."""
    plain = " ".join(made_up_words(1, 80))
    rows = [(i, " ".join(made_up_words(i, 60)), "en", "a", 1) for i in range(10, 30)]
    rows += [
        (1, plain, "en", "a", 1),
        (1, plain, "en", "a", 1),
        (2, plain, None, None, None),
        (None, plain, "en", "b", 1),
        (None, None, None, None, None),
        (3, None, "en", "a", 0),
        (4, "", "en", "a", 0),
        (5, " \n\t ", "en", "b", 4),
        (6, "one", "en", "b", 3),
        (7, " ".join(made_up_words(7, 60_000)), "en", "b", 1),
        (8, "x" * 300_000, "en", "b", 300_000),
        (9, "ÄÖ ß 漢字 \x00 🙂 " * 30, "de", "b", 1),
    ]
    docs = spark.createDataFrame(rows, SCHEMA)
    return docs.selectExpr("*", *[f"'extra' as `{c}`" for c in CLASHING])


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
