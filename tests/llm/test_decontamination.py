"""Benchmark decontamination against a plain search of every window."""

from __future__ import annotations

import random
import re

import numpy as np

from daystar.llm import decontamination as dc

DOCS, ITEMS = "doc_id bigint, text string", "item_id bigint, text string"


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _brute_force(docs, items, window):
    """Hit words and items of each document, and the longest match of each item."""
    found, longest = {}, {}
    for doc_id, text in docs:
        words, hit, names = _words(text), set(), set()
        for item, test in items:
            test = _words(test)
            size = min(len(test), window)
            for i in range(len(test) - size + 1 if test else 0):
                for p in range(len(words) - size + 1):
                    if words[p:p + size] == test[i:i + size]:
                        hit.update(range(p, p + size))
                        names.add(item)
                        length = size
                        while p + length < len(words) and i + length < len(test) and words[p + length] == test[i + length]:
                            length += 1
                        longest[item] = max(longest.get(item, 0), length)
        found[doc_id] = (len(words), len(hit), sorted(names))
    return found, longest


def _found(spark, docs, items, **options):
    found = dc.find_matches(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS), **options)
    rows = found.withColumn("n_hit", dc.matched_words("spans")).collect()
    longest = {r["item"]: r["length"] for r in dc.longest_matches(found).collect()}
    return {r["doc_id"]: (r["n_words"], r["n_hit"], sorted(r["items"])) for r in rows}, longest


def test_matches_equal_those_of_a_plain_search(spark):
    draw = random.Random(5)
    text = lambda most: " ".join(draw.choice(["a", "B", "c-d", "é", "x9"]) for _ in range(draw.randint(0, most)))
    docs = [(i, text(40)) for i in range(60)] + [(60, None), (61, "a " * 300), (62, "other words only"), (63, "A;b")]
    items = [(i, text(12)) for i in range(25)] + [(30, None), (31, "a " * 20), (32, ""), (33, "B"), (34, docs[3][1])]
    for window in (4, 7):
        expected = _brute_force(docs, items, window)
        assert _found(spark, docs, items, window=window) == expected
    found, longest = _found(spark, docs, items, window=4, block_bytes=40)
    assert (found, longest) == _brute_force(docs, items, 4)


def test_suffixes_are_ordered_by_all_their_words():
    draw = random.Random(2)
    words = np.array([draw.choice([0, 1, 1, 1, 2, 3]) for _ in range(500)] + [0], np.int32)
    starts = np.flatnonzero(words)
    texts = {s: words[s:s + np.flatnonzero(words[s:] == 0)[0]].tolist() for s in starts.tolist()}
    order = dc.suffix_array(words, starts, 64)
    assert sorted(order.tolist()) == starts.tolist()
    assert [texts[s] for s in order.tolist()] == sorted(texts.values())


def test_contaminated_documents_are_dropped(spark, odd_docs, no_docs):
    items = spark.createDataFrame([(1, "brown fox, jumps over: the LAZY dog"), (None, "日本語")], ITEMS)
    kept = dc.drop_contaminated(odd_docs, items)
    assert kept.columns == odd_docs.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 3, 4, 5, 6, 6, 8]
    assert dc.drop_contaminated(odd_docs, items.limit(0)).count() == odd_docs.count()
    assert dc.drop_contaminated(no_docs, items).count() == 0
