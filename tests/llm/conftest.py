"""Rows that the tests of the corpus operators share."""

from __future__ import annotations

import random

import pytest

SYLLABLES = ["ka", "lo", "mi", "ru", "te", "san", "dor", "vel", "é", "ß"]


@pytest.fixture()
def prose():
    """Makes up prose: ``prose(words, seed)``."""

    def make(words: int, seed: int) -> str:
        pick = random.Random(seed)
        return " ".join("".join(pick.choices(SYLLABLES, k=pick.randint(1, 3))) for _ in range(words))

    return make
