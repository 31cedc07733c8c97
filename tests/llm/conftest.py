"""Small made-up tables for the corpus operators."""

from __future__ import annotations

import random

import pytest

from peerlink.storage import Outputs


def invented_text(seed: int, words: int) -> str:
    """Made-up words in lines of ten; few syllables, so that texts share many words."""
    pick = random.Random(seed)
    made = ["".join(pick.choice(("ka", "ro", "mi", "ten", "su", "al")) for _ in range(pick.randint(1, 4))) for _ in range(words)]
    return "\n".join(" ".join(made[i : i + 10]) for i in range(0, words, 10))


@pytest.fixture
def out(spark) -> Outputs:
    return Outputs(spark, None, "test")


@pytest.fixture
def make_docs(spark):
    """Rows (doc_id, text) as a table with further columns whose names operators use inside."""

    def make(rows):
        data = [(i, t, "x", 1, "y", None, 2) for i, t in rows]
        schema = "doc_id long, text string, id string, row int, kind string, component string, fingerprint int"
        return spark.createDataFrame(data, schema).repartition(3)

    return make


ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (None, "no id here"), (5, "twice the same row"), (5, "twice the same row")]
