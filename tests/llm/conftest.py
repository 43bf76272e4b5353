"""Rows that every operator meets: nulls, empty and long texts, ties, repeated rows, clashing columns."""

from __future__ import annotations

import random

import pytest

WORDS = "the of and to in is was for with that tion ment ea ou ß été ñandú 中文 x1 don't end. | ### (a) 7".split()


def make_text(seed: int, words: int) -> str:
    """A text made up for tests, the same for the same seed."""
    pick = random.Random(seed)
    words = [pick.choice(WORDS) + str(pick.randrange(60)) * (pick.random() < 0.6) for _ in range(words)]
    return "".join(word + pick.choice([" ", " ", " ", "\n", "\t ", "  "]) for word in words[:-1]) + words[-1].title()


def rows() -> list[tuple[int | None, str | None]]:
    texts = {at: make_text(at, 5 + at * 7 % 140) for at in range(60)}
    shared = make_text(1000, 30)
    for at in range(40, 50):
        texts[at] = f"{make_text(2000 + at, 20)}\n{shared}\n{make_text(3000 + at, 9)}"
    for at in range(50, 56):
        texts[at] = texts[7]
    texts[56] = texts[19].replace("the", "a", 1)
    texts[57], texts[58], texts[59] = "", " \n\t", None
    texts[60] = make_text(60, 9000)
    texts[61] = "again " * 400
    texts[62] = "Straße ΣΑΣ İ\x1c\x85   <|endoftext|> it's 'll 12½ \U0001f389"
    return [*texts.items()]


@pytest.fixture(scope="session")
def corpus(spark):
    """Documents with unique ids, and columns named as results are."""
    extra = "score double, label string, items string, shard int, chunks string, n_words string, hits string, bits int"
    data = [(i, t, 0.5, "x", "x", 9, "x", "x", "x", 1) for i, t in rows()]
    return spark.createDataFrame(data, f"doc_id long, text string, {extra}").repartition(5)


@pytest.fixture(scope="session")
def odd_corpus(spark):
    """The same texts with repeated rows, repeated ids and rows without an id."""
    data = [*rows(), *rows()[:9], (3, "another text under the same id"), (None, rows()[7][1]), (None, None), (None, "")]
    return spark.createDataFrame(data, "doc_id long, text string").repartition(4)


@pytest.fixture(scope="session")
def empty_corpus(spark):
    return spark.createDataFrame([], "doc_id long, text string")
