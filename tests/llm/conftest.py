"""Helpers for tests that build their own small tables."""

import pytest


@pytest.fixture()
def make_docs(spark):
    """A documents table of (doc_id, text) rows, with columns that clash with
    names the operators use themselves."""

    def make(rows):
        schema = "doc_id long, text string, ids string, body string, words string, n_words string"
        return spark.createDataFrame([(key, text, "x", "x", None, "x") for key, text in rows], schema)

    return make
