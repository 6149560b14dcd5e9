import os

import pytest

TEXTS = "doc_id long, text string, spans string, label int"


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_texts(spark):
    """Rows made up for the tests: null, empty, white-space-only, repeated and very long
    texts, with further columns whose names clash with those of the operators' results."""
    words = "alpha beta. gamma, DELTA! été 'll x1 naïve token"
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "Same text, twice over, in here."),
            (6, "same TEXT, twice over, in here."), (7, words * 3000), (8, "z" * 40_000), (9, "a\0b \0 c"),
            (10, "日本語のテキスト。 Ελληνικά ΣΟΦΟΣ \U0001F600"), (11, "5 " * 5000)]
    return spark.createDataFrame([(i, t, "clash", 0) for i, t in rows], TEXTS).repartition(3)


@pytest.fixture(scope="session")
def no_texts(odd_texts):
    return odd_texts.limit(0)
