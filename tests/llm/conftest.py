import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Small documents made up for the tests: nulls, repeats, ties and a long text."""
    long_text = " ".join(f"w{i % 977}" for i in range(30_000))
    rows = [(1, None, "en"), (2, "", "en"), (3, " \n\t ", None), (4, "one two three", "en"),
            (5, "One TWO three", "en"), (6, "a b c d e f g h i j " * 3, "en"), (6, "a b c d e f g h i j " * 3, "en"),
            (7, long_text, "en"), (8, long_text + " tail", "en"), (9, "é ß x \U0001f600 y", "fr"),
            (None, "no id here at all", "en")]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
