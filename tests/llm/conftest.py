"""Small document tables for the text operators."""

from __future__ import annotations

import random

import pytest

#: Columns whose names also occur inside the operators.
SCHEMA = "doc_id long, text string, lang string, source string, n long, copies long, component string"


def words(seed: int, n: int) -> list[str]:
    """Made-up words, the same for the same seed."""
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Near and exact copies, repeated rows, a long text, odd white space, and empty and null values."""
    base = words(1, 200)
    near = [*base[:100], "changed", *base[101:]]
    texts = [
        (1, " ".join(base)), (2, " ".join(near)), (3, "\n".join(base).upper()), (4, " ".join(words(2, 150))),
        (5, "one two three"), (6, "One  two\tthree"), (7, ""), (8, None), (9, " \n\t "), (10, " ".join(words(3, 60_000))),
        (11, "é ß 漢字 \U0001f600 \x00 x"), (11, "é ß 漢字 \U0001f600 \x00 x"), (None, " ".join(base)), (-5, " ".join(words(4, 90))),
    ]
    rows = [(i, t, None if k % 5 == 0 else "en", None if k % 4 == 0 else f"s{k % 3}", 1, None, "x") for k, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
