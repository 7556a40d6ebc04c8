"""Small made-up corpora for the corpus operators."""

from __future__ import annotations

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars int, kept_id int, Row string"


@pytest.fixture(scope="session")
def corpus(spark):
    """A function that makes a document table, with extra columns whose names the operators use themselves."""
    def make(*rows):
        full = [(doc_id, text, "en", "made-up", None if text is None else len(text), 7, "x") for doc_id, text in rows]
        return spark.createDataFrame(full, DOCS)

    return make
