"""Small tables for the text corpus tests; all texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

WORDS = "the of and to in a is that for it as was with be by on not he his but at are this have from".split()


def made_up_texts(seed: int = 1) -> list[tuple[int | None, str | None]]:
    """Random texts with exact and near copies, shared passages, repeats, odd and missing rows."""
    r = random.Random(seed)

    def prose(n: int) -> str:
        return " ".join(r.choice(WORDS) + r.choice("aeiou") * r.randrange(4) for _ in range(n))

    shared = prose(40)
    rows: list[tuple[int | None, str | None]] = []
    for i in range(60):
        text = prose(r.choice([3, 12, 80, 300]))
        if i % 5 == 0:
            text = prose(20) + "\n" + shared + "\n" + prose(15)
        if i % 7 == 0 and rows:
            words = (rows[-1][1] or "x").split(" ")
            words[len(words) // 2] = "changed"
            text = " ".join(words)
        if i % 11 == 0 and rows:
            text = rows[0][1]
        rows.append((i * 37, text))
    twice = prose(30)
    return rows + [
        (5000, None), (5001, ""), (5002, " \t\n "), (5003, "one"), (5004, "ONE"), (5005, f"{twice} {twice}"),
        (5006, "é" * 300), (5007, "a" * 5000), (5008, prose(4000)), (-3, shared), (None, shared), (5003, "one"),
    ]


@pytest.fixture(scope="session")
def texts() -> list[tuple[int | None, str | None]]:
    return made_up_texts()


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with columns whose names the operators use themselves."""
    rows = [(i, t, "x", 7, 1.5) for i, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, block string, keys long, size double").repartition(3)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("false")
