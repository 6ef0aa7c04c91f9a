"""Exact and near-copies against brute force."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from daystar.llm import exact_dedup, simhash
from daystar.llm.components import connected_components
from daystar.llm.cuckoo import CuckooFilter, FilterFull


def test_cuckoo_filter_never_misses_a_live_key():
    draw = random.Random(0)
    keys = [draw.getrandbits(64) for _ in range(3000)]
    made = CuckooFilter.holding(keys)
    for key in keys[:1500]:
        made.delete(key)
    restored = CuckooFilter(cells=made.to_bytes())
    assert all(key in restored for key in keys[1500:])
    assert sum(key in restored for key in keys[:1500]) < 30
    small = CuckooFilter(2)
    try:
        for key in keys:
            small.insert(key)
        raise AssertionError("a full filter took more keys")
    except FilterFull:
        pass


def test_marking_exact_copies(odd_docs, no_docs):
    rows = [(r["doc_id"], r["text"] or "") for r in odd_docs.collect()]
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(text, []).append(doc_id)
    expected = []
    for doc_id, text in rows:
        keep = max(groups[text], key=lambda i: -1 if i is None else i)
        expected.append((doc_id, keep, len(groups[text]), doc_id == keep, hashlib.sha256(text.encode()).hexdigest()))
    assert sorted(map(tuple, exact_dedup.mark_copies(odd_docs, buckets=4).collect()), key=str) == sorted(expected, key=str)
    kept = exact_dedup.drop_copies(odd_docs, buckets=4)
    assert kept.columns == odd_docs.columns
    assert sorted((r["text"] or "") for r in kept.collect()) == sorted(groups)
    assert exact_dedup.drop_copies(no_docs).count() == 0


def test_index_takes_and_withdraws_texts(spark):
    def docs(start, stop):
        return spark.createDataFrame([(i, f"text {i % 500}") for i in range(start, stop)], "doc_id bigint, text string")

    index = exact_dedup.update_index(None, docs(0, 400), buckets=2)
    index = exact_dedup.update_index(index, docs(400, 1000), docs(0, 100), buckets=2)
    live = {r["text_sha256"]: (r["keep_id"], r["group_size"]) for r in exact_dedup.live_texts(index).collect()}
    expected = {}
    for i in [*range(100, 400), *range(400, 1000)]:
        digest = hashlib.sha256(f"text {i % 500}".encode()).hexdigest()
        expected[digest] = (i, expected.get(digest, (0, 0))[1] + 1)
    assert live == expected


def _components(ids, links):
    above = {i: i for i in ids}

    def top(i):
        while above[i] != i:
            i = above[i]
        return i

    for a, b in links:
        a, b = top(a), top(b)
        above[max(a, b)] = min(a, b)
    return {i: top(i) for i in ids}


def test_near_links_find_all_within_four_bits(spark):
    draw = random.Random(3)
    marks = {0, 1 << 63}
    for _ in range(60):
        mark = draw.getrandbits(64)
        for _ in range(8):
            marks.add(mark)
            for bit in draw.sample(range(64), draw.randint(1, 5)):
                mark ^= 1 << bit
    marks = sorted(np.array(sorted(marks), "<u8").view("<i8").tolist())
    near = [(a, b) for i, a in enumerate(marks) for b in marks[i + 1:] if ((a ^ b) & 2**64 - 1).bit_count() <= 4]
    links = simhash.near_links(spark.createDataFrame([(m,) for m in marks], "fingerprint bigint"))
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert {m: found.get(m, m) for m in marks} == _components(marks, near)


def test_crowded_places_give_the_same_groups():
    draw = random.Random(9)
    marks = set()
    for _ in range(25):  # variants of one fingerprint, and some on their own
        middle = draw.getrandbits(64)
        marks |= {middle ^ sum(1 << bit for bit in draw.sample(range(64), draw.randint(0, 3))) for _ in range(60)}
        marks |= {draw.getrandbits(64) for _ in range(10)}
    marks = np.array(sorted(marks), "<u8")
    near = [(int(marks[a]), int(marks[b])) for a, b in zip(*np.nonzero(np.triu(np.bitwise_count(marks[:, None] ^ marks) <= 4, 1)))]
    links = simhash._crowd_stars(marks)
    assert len(links) < len(marks)
    assert _components(marks.tolist(), links) == _components(marks.tolist(), near)


def test_components_of_chains_and_stars(spark):
    draw = random.Random(1)
    links = [(draw.randrange(900), draw.randrange(900)) for _ in range(400)] + [(1000 + i, 1001 + i) for i in range(200)]
    links += [(3000, 2000 + i) for i in range(300)] + [(5, 5)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "x long, y long")).collect()}
    expected = _components({i for link in links for i in link}, links)
    assert found == {node: root for node, root in expected.items() if node != root}


def test_near_groups_of_odd_documents(odd_docs, no_docs):
    groups = {(r["doc_id"], r["fingerprint"]): r["component_id"] for r in simhash.near_groups(odd_docs).collect()}
    assert groups[3, "0" * 16] == groups[4, "0" * 16] == groups[6, "0" * 16] == 3
    assert sum(component == 1 for component in groups.values()) == 2
    assert simhash.near_groups(no_docs).count() == 0
    kept = simhash.drop_near_copies(odd_docs)
    assert kept.columns == odd_docs.columns and {r["doc_id"] for r in kept.collect()} == {1, 3, 5, None, 7, 8}


def test_fingerprint_of_repeated_shingles():
    from xxhash import xxh64_intdigest

    assert simhash.fingerprint("A b c") == xxh64_intdigest("a b c", 42)
    assert simhash.fingerprint("x " * 50) == xxh64_intdigest("x x x x", 42)
