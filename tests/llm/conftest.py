"""Small made-up corpora with odd rows: nulls, empty texts, copies, repeated lines and clashing column names."""

from __future__ import annotations

import random

import pytest

TYPES = "doc_id long, text string, lang string, source string, n_chars long, block int, id string"


def made_up_rows() -> list[tuple]:
    rng = random.Random(5)
    stock = [f"w{i}" for i in range(400)] + ["the", "of", "Ändern", "été"] * 20
    passage = " ".join(rng.choice(stock) for _ in range(60))
    texts = [None, "", "   \n\t ", "one", "One", "a b c", "x" * 5000, "ha " * 400]
    for i in range(70):
        words = [rng.choice(stock) for _ in range(rng.choice([3, 18, 45, 150, 400]))]
        if i % 3 == 0:
            words.insert(rng.randrange(len(words)), passage)
        texts.append(" ".join(words))
    longest = max(texts[8:], key=len)
    for i in range(20, 40):  # near copies
        words = longest.split()
        words[rng.randrange(len(words))] = f"new{i}"
        texts.append("  ".join(words))
    texts += [texts[25]] * 6
    return [(i, t, None if i % 7 == 0 else "en", None if i % 11 == 0 else f"s{i % 4}", 1, i, "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="session")
def rows():
    return made_up_rows()


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, TYPES)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], TYPES)
