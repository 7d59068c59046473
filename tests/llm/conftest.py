"""Rows for the corpus operators; all texts are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest

ODD_TEXTS = [
    None, "", " ", "\n", "a", "\n\nab  cd\t ef \r\n", "x<|endoftext|>y <|endoftext|> z", "  two  spaces ", "É È ñandú ß 東京 tower", "é ́x İ",
    "don't we'll 'S 12 34.5 !!! ??", "tail  ", "tail", " nbsp  　 wide   line \x1c \x85 sep", "a b" * 3000, "word " * 2000,
]


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")


@pytest.fixture(scope="session")
def prose():
    """A function that makes up a text of n words; the same seed gives the same text."""
    vocabulary = ["".join(random.Random(i).choices("abcdefghinorst", k=random.Random(-i - 1).randint(1, 9))) for i in range(3000)]

    def text(n: int, seed: int) -> str:
        return " ".join(random.Random(seed).choices(vocabulary, k=n))

    return text


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Odd texts, two rows that are equal, and extra columns named like those that operators use inside."""
    rows = [(i, t, i, "x") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, row int, length string").repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], "doc_id long, text string")
