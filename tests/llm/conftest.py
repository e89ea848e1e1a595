import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture
def documents(spark):
    """Documents from (doc_id, text) or (doc_id, text, source) rows, with columns that operators don't know."""

    def build(rows, lang="en"):
        full = [(r[0], r[1], r[2] if len(r) > 2 else "a", lang, 1, "x", "y") for r in rows]
        return spark.createDataFrame(full, "doc_id long, text string, source string, lang string, size long, row string, node string")

    return build
