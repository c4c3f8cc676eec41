import os
import random

import pytest

SCHEMA = "doc_id bigint, text string, length int, score string, spans string"


@pytest.fixture(scope="session")
def make(spark):
    """Documents from texts; the further columns bear names that operators use for their own."""
    return lambda texts, first=1: spark.createDataFrame(
        [(first + k, t, 7, "x", None) for k, t in enumerate(texts)], SCHEMA
    )


@pytest.fixture(scope="session")
def odd_texts():
    """Texts made up for the tests: null, empty, blank, very long, repeated, and in several scripts."""
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdefgh", k=draw.randint(1, 7))) for _ in range(400)]
    prose = [" ".join(draw.choices(words, k=draw.randint(8, 90))) for _ in range(40)]
    return [None, "", " \n\t ", "a", "Ünïcode ß Σίσυφος İstanbul 漢字 🙂 don't\x85\xa0end", "x" * 5000, "it's\n\n\n  so   \n",
            *prose, *prose[:5], " ".join(draw.choices(words, k=9000))]


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
