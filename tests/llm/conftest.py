"""Small document tables with odd rows, all made up for the tests."""

from __future__ import annotations

import random

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size string, row int, word string"


def sentence(rng: random.Random, n: int, lang: str = "en") -> str:
    parts = {"en": ["the", "ing", "tion", "er", "and"], "de": ["sch", "ung", "ein", "ver", "heit"]}[lang]
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Ordinary texts, then null, blank, very long, repeated and clashing rows."""
    rng = random.Random(3)
    passage = sentence(rng, 70)
    rows = [(i, sentence(rng, 30 + i, "de" if i % 3 else "en"), "de" if i % 3 else "en", f"s{i % 4}")
            for i in range(40)]
    rows += [
        (100, None, "en", "s0"), (101, "", None, None), (102, " \n\t ", "en", "s1"), (103, "12 34 !?", "en", "s1"),
        (None, "A text without an id, MIT License", "en", None), (104, "Apache  License, Version 2.0", "en", "s2"),
        (104, "Apache  License, Version 2.0", "en", "s2"), (104, "the same id with another text", "en", "s2"),
        (105, f"{sentence(rng, 20)} {passage} {sentence(rng, 9)}", "en", "s0"),
        (106, f"{sentence(rng, 3)} {passage}", "en", "s0"), (107, passage.upper(), "en", "s0"),
        (108, sentence(rng, 60_000), "en", "s3"), (109, "licensed under CC BY-NC 4.0; cc-by", None, "s0"),
    ]
    return spark.createDataFrame([(*row, 1, "x", 2, "y") for row in rows], DOCS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
