"""Small document tables made up for the tests, with the odd rows that every operator must take."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, size string, kept string, score string"


def prose(seed: int, words: int) -> str:
    """Invented sentences; the same seed gives the same text."""
    rng = random.Random(seed)
    return " ".join(rng.choice(["the", "of", "river", "stone", "walks", "seven", "quiet", "lamp", "under", "green"]) + rng.choice("aeiou") * rng.randrange(2) for _ in range(words))


def odd_texts() -> list[str | None]:
    long_text = prose(1, 30_000)
    return [
        None, "", " \t\n", "x", "Ärger über Öl 日本語 ✓", prose(2, 120), prose(2, 120), prose(2, 120).upper(), prose(2, 119) + " other",
        prose(3, 60) + "\n" + prose(2, 120), long_text, long_text + " end", "!!! ### 123", "a\\b </s> [INST] <<x>>", prose(4, 8) * 5,
    ]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts with null labels, a repeated source, and columns named like results."""
    rows = [(i, t, ["en", None][i % 2], ["b", "a", None][i % 3], "size", None, "score") for i, t in enumerate(odd_texts())]
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
