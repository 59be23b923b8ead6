"""Rows that the tests of these operators share. All texts are made up."""

from __future__ import annotations

import random

import pytest

WORDS = [a + b for a in ("ba", "do", "ki", "lu", "me", "no", "ra", "si", "tu", "ve") for b in ("lan", "mer", "nok", "pis", "rud", "sot", "tal")]


def sentence(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(words))


@pytest.fixture()
def rng() -> random.Random:
    return random.Random(4)


@pytest.fixture(scope="session")
def documents(spark):
    """Build a table like ``documents``, with a column whose name an operator might use itself."""

    def build(rows):
        full = [(i, text, "en", source, len(text or ""), "kept") for i, text, source in rows]
        return spark.createDataFrame(
            full, "doc_id bigint, text string, lang string, source string, n_chars bigint, score string"
        )

    return build
