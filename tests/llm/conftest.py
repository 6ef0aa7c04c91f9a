"""Small document tables with odd rows, made up for these tests."""

from __future__ import annotations

import os

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, kept string, digest string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null and empty texts, copies, repeated rows, null ids, a long word and clashing column names."""
    rows = [(1, "The quick brown fox jumps over the lazy dog", "en"), (2, "The quick brown fox jumps over the lazy dog", "en"),
            (3, None, None), (4, "", "en"), (5, "a" * 50_000, None), (6, " \n\t ", "de"), (6, " \n\t ", "de"),
            (None, "text without an id", "en"), (7, "<|endoftext|> 日本語 🙂 É\x00", "ja"), (8, "42", None)]
    return spark.createDataFrame([(i, t, lang, "s", "x", "y") for i, t, lang in rows], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def vocabularies():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder
