"""Near-duplicate detection by SimHash and multi-index hashing.

A text's 64-bit fingerprint has a bit set where over half of its shingles'
hashes have it.  Two fingerprints within ``MAX_BITS`` = 4 bits of each other
are linked.  They are found by segments of 32 bits: of 4 differing bits, either
at most 2 lie in the lower segment or at most 1 lies in the upper one.

* Lower segment: every fingerprint is filed under the 33 values within one bit
  of its own; two segments within 2 bits share such a value.
* Upper segment: every fingerprint is filed under its own value and looks up
  the 33 values within one bit.

Rows that meet under a value are compared in full, in blocks; in crowded places
groups grow one after the other and leave the comparison.  Equal
fingerprints are one entry from the start, and a group of linked entries leaves
as a star of links, so neither copies nor dense groups are written out as pairs.

Null texts count as empty; texts without words have fingerprint zero and are
linked like any others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daystar.llm.batches import map_texts
from daystar.llm.components import connected_components
from daystar.session import new_run_folder

SHINGLE_WORDS = 4
MAX_BITS = 4

# Bytes with A-Z in lower case; bytes.split() without arguments cuts at
# exactly the blanks \x20 and \x09-\x0D.
_LOWER = bytes(range(256)).lower()

_ONE_BIT = np.array([0, *(1 << bit for bit in range(32))], "<u8")
_HALF = np.uint64(32)
_BLOCK = 2048  # entries compared at once with all later ones of their group


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of one text over XXH64 hashes (seed 42) of its word shingles."""
    from xxhash import xxh64_intdigest

    words = text.encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])[:max(1, len(words) - shingle_words + 1)]
    stops = ends[min(shingle_words, len(words)) - 1:] - 1
    hashes = np.array([xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts.tolist(), stops.tolist())], "<u8")
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 65536):
        bits = np.unpackbits(hashes[part:part + 65536].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, id_column: str = "doc_id", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per input row: the id column and ``fingerprint`` (bigint, the 64 bits)."""

    def make():
        def work(part: pa.RecordBatch) -> dict:
            marks = [fingerprint(text or "", shingle_words) for text in part.column("text").to_pylist()]
            return {"id": part.column("id"), "fingerprint": np.array(marks, "<u8").view("<i8")}

        return work

    kind = docs.schema[id_column].dataType.simpleString()
    picked = docs.select(F.col(id_column).alias("id"), F.col("text"))
    return map_texts(picked, make, f"id {kind}, fingerprint bigint").withColumnRenamed("id", id_column)


def _file_under(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Entries (place, mark, probe) for every fingerprint: ``place`` is a segment
    and a value near the fingerprint's own; ``probe`` entries only look up."""
    for batch in batches:
        marks = np.asarray(batch.column(0)).view("<u8")
        low, high = marks & np.uint64(0xFFFFFFFF), marks >> _HALF
        lower = (low[:, None] ^ _ONE_BIT).ravel()
        upper = (high[:, None] ^ _ONE_BIT).ravel()
        segment = np.repeat(np.array([0, 1], np.int8), len(lower))
        probe = np.concatenate([np.zeros(len(lower), bool), np.tile(_ONE_BIT != 0, len(marks))])
        yield pa.RecordBatch.from_arrays(
            [pa.array(segment), pa.array(np.concatenate([lower, upper]).astype("<i8")),
             pa.array(np.tile(np.repeat(marks, 33), 2).view("<i8")), pa.array(probe)],
            names=["segment", "place", "mark", "probe"])


def _stars(marks: np.ndarray, probe: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect what is within ``MAX_BITS`` among entries of one place:
    each connected group as a star around its smallest mark, not as pairs."""
    above = list(range(len(marks)))

    def top(node: int) -> int:
        while above[node] != node:
            above[node] = node = above[above[node]]
        return node

    for start in range(0, len(marks), _BLOCK):
        for other in range(start, len(marks), _BLOCK):
            near = np.bitwise_count(marks[start:start + _BLOCK, None] ^ marks[None, other:other + _BLOCK]) <= MAX_BITS
            near &= ~(probe[start:start + _BLOCK, None] & probe[None, other:other + _BLOCK])
            for a, b in zip(*(x.tolist() for x in np.nonzero(near))):
                a, b = top(a + start), top(b + other)
                if a != b:
                    above[max(a, b)] = min(a, b)
    return [(int(marks[a]), int(marks[top(a)])) for a in range(len(marks)) if above[a] != a]


def _crowd_stars(marks: np.ndarray) -> list[tuple[int, int]]:
    """The same links for a crowded place, whose ``marks`` are sorted.

    Each group grows from its smallest mark, and what has joined a group is not
    compared with later marks again.  So thousands of variants of one text cost
    little more than one look at each.
    """
    links, left = [], np.arange(len(marks))
    while len(left):
        root, left = left[0], left[1:]
        waiting = np.array([root])
        while len(waiting) and len(left):
            some = max(1, _BLOCK * _BLOCK // len(left))
            near = (np.bitwise_count(marks[waiting[:some], None] ^ marks[None, left]) <= MAX_BITS).any(0)
            links += [(int(mark), int(marks[root])) for mark in marks[left[near]]]
            waiting, left = np.concatenate([waiting[some:], left[near]]), left[~near]
    return links


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the entries of each place; they arrive sorted by place."""

    def links(table: pa.Table) -> pa.RecordBatch:
        segment, place, marks, probe = (table.column(c).to_numpy() for c in ("segment", "place", "mark", "probe"))
        changed = np.flatnonzero((place[1:] != place[:-1]) | (segment[1:] != segment[:-1])) + 1
        starts, ends = np.concatenate([[0], changed]), np.concatenate([changed, [len(place)]])
        found = []
        for a, b in zip(*(x[ends - starts > 1].tolist() for x in (starts, ends))):
            own = marks[a:b].view("<u8")
            if b - a > _BLOCK:
                found += _crowd_stars(np.unique(own))
                continue
            order = np.argsort(marks[a:b])
            found += _stars(own[order], probe[a:b][order])
        pairs = np.array(found, "<u8").reshape(-1, 2).view("<i8")
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0].copy()), pa.array(pairs[:, 1].copy())], names=["a", "b"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        place, segment = batch.column("place").to_numpy(), batch.column("segment").to_numpy()
        last = np.flatnonzero((place != place[-1]) | (segment != segment[-1]))
        cut = int(last[-1]) + 1 if len(last) else 0  # the last place may go on in the next batch
        same = held and (held[-1].column("place")[-1].as_py(), held[-1].column("segment")[-1].as_py()) == (
            int(place[-1]), int(segment[-1]))
        if cut or not same:
            yield links(pa.Table.from_batches([*held, batch.slice(0, cut)]))
            held = []
        held.append(batch.slice(cut))
    if held:
        yield links(pa.Table.from_batches(held))


def near_links(marks: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``MAX_BITS`` bits.

    ``marks`` has one column of distinct fingerprints.
    """
    entries = marks.mapInArrow(_file_under, "segment tinyint, place bigint, mark bigint, probe boolean")
    met = entries.repartition("segment", "place").sortWithinPartitions("segment", "place")
    return met.mapInArrow(_meet, "a bigint, b bigint")


def near_groups(docs: DataFrame, id_column: str = "doc_id", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The group of near-duplicates of every document.

    Returns one row per input row: the id column, ``fingerprint`` (16 hex
    digits) and ``component_id``, the smallest id reachable over links (null
    ids are ignored there, so a group of null ids alone has none).
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "simhash")
    fingerprints(docs, id_column, shingle_words).write.parquet(f"{folder}/fingerprints")
    marked = spark.read.parquet(f"{folder}/fingerprints")
    entries = marked.groupBy("fingerprint").agg(F.min(id_column).alias("first_id"))
    entries.write.parquet(f"{folder}/entries")
    entries = spark.read.parquet(f"{folder}/entries")
    reached = connected_components(near_links(entries.select("fingerprint")))
    grouped = entries.join(reached, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(smallest, "component").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(
        id_column, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, id_column: str = "doc_id", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with the document of smallest id of each group, all columns kept.

    Documents without an id stay, as no group can name them.
    """
    groups = near_groups(docs, id_column, shingle_words)
    gone = groups.where(F.col(id_column) != F.col("component_id")).select(id_column).distinct()
    return docs.join(gone, id_column, "left_anti")
