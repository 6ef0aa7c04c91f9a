"""The queries over whole tables: held-out folds and results stated plainly."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from daystar.llm import queries


@pytest.fixture(scope="module")
def texts(spark, sf0001):
    return {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}


def _by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_plain_measures_of_text_quality(spark, sf0001, texts, vocabularies):
    found = _by_id(queries.text_quality(spark, sf0001))
    assert set(found) == set(texts)
    for doc_id, text in texts.items():
        words, row = re.findall(r"[^\x20\x09-\x0D]+", text), found[doc_id]
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        again = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if again[w] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (row["n_words"], row["word_chars"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        assert row["base_failed"] == failed and not (failed and row["kept"])


def test_languages_hold_out_their_fold(spark, sf0001, texts):
    found = _by_id(queries.document_languages(spark, sf0001))
    assert {i: r["held_out"] for i, r in found.items()} == {i: zlib.crc32(str(i).encode()) % 4 == 2 for i in texts}


def test_token_totals_of_live_documents(spark, sf0001, texts, vocabularies):
    rows = queries.live_token_totals(spark, sf0001).collect()
    assert sum(r["documents"] for r in rows) == len(set(texts.values()))
    assert sum(r["characters"] for r in rows) == sum(map(len, set(texts.values())))
    assert {(r["lang"] == "en", r["tokenizer_version"]) for r in rows} == {(True, "byte_bpe_50k"), (False, "byte_bpe_multi_50k")}


def test_benchmark_leaks_name_their_items(spark, sf0001, texts):
    found = queries.benchmark_leaks(spark, sf0001).collect()
    assert {r["doc_id"] for r in found} == set(texts) and any(r["contaminated"] for r in found)
    nothing = hashlib.sha256(b"").hexdigest()
    assert all(r["contaminated"] == (r["n_hit"] > 0) == (r["n_items"] > 0) == (r["items_sha256"] != nothing) for r in found)
