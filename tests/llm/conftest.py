import os

import pytest

from parcelflow.llm.queries import RANK_FILE, TOKENIZER_FILE


@pytest.fixture(scope="session")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


@pytest.fixture(scope="session")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text) rows, with a column whose name the operators use themselves."""

    def make(rows):
        return spark.createDataFrame([(i, t, f"row {k}") for k, (i, t) in enumerate(rows)], "doc_id long, text string, row string")

    return make


# Made up for the tests: NULLs, empty and blank texts, repeated rows, one id with two texts.
ODD_ROWS = [(1, "one two"), (1, "one two"), (1, "other"), (None, "no id"), (2, None), (3, ""), (4, " \n\n "), (5, "é🙂 <|endoftext|>\x1f")]


@pytest.fixture(scope="session")
def odd_rows():
    return ODD_ROWS
