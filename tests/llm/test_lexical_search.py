"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from daystar.llm.lexical_search import rank_documents

DOCS, ITEMS = "doc_id bigint, text string", "item_id bigint, text string"


def _terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _score_all(docs, items, best):
    counted = [(doc_id, Counter(_terms(text))) for doc_id, text in docs]
    counted = [(doc_id, counts) for doc_id, counts in counted if counts]
    number, total = len(counted), sum(c.total() for _, c in counted)
    holding = Counter(term for _, counts in counted for term in counts)
    out = []
    for item, text in items:
        scores = []
        for doc_id, counts in counted:
            norm = 75 + 25 * counts.total() * number // total
            score = sum(math.floor(1000 * math.log((2 * number + 2) / (2 * holding[t] + 1)))
                        * (10**9 * counts[t] // (1000 * counts[t] + 12 * norm)) for t in _terms(text))
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        out += [(item, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scores)[:best], 1)]
    return sorted(out, key=str)


def test_ranks_equal_those_of_scoring_everything(spark):
    draw = random.Random(8)
    words = [f"w{i}" for i in range(80)] + ["Élan", "日本", "X"]
    text = lambda most: " ".join(draw.choices(words, [1 / (i + 1) for i in range(83)], k=draw.randint(0, most)))
    docs = [(i, text(60)) for i in range(400)] + [(900, None), (None, "w70 w71"), (901, "w5;w6 " * 400)]
    docs += [(1000 + i, docs[7][1]) for i in range(50)] + [(3, docs[3][1])]
    items = [(i, text(15)) for i in range(30)] + [(40, None), (41, "unheard-of"), (42, docs[7][1]), (2, "w1 w1 w2"), (None, "x")]
    docs_df, items_df = spark.createDataFrame(docs, DOCS).repartition(5), spark.createDataFrame(items, ITEMS)
    for best, block_bytes in ((20, 10_000), (3, 200)):
        found = rank_documents(docs_df, items_df, best, block_bytes=block_bytes)
        assert found.columns == ["item_id", "rank", "doc_id", "score"]
        assert sorted(map(tuple, found.collect()), key=str) == _score_all(docs, items, best)


def test_odd_and_empty_tables(spark, odd_docs, no_docs):
    items = spark.createDataFrame([(1, "fox 日本語")], ITEMS)
    assert [(r["rank"], r["doc_id"]) for r in rank_documents(odd_docs, items).orderBy("rank").collect()] == [(1, 7), (2, 1), (3, 2)]
    assert rank_documents(no_docs, items).count() == 0
    assert rank_documents(odd_docs, items.limit(0)).count() == 0
