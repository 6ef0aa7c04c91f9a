"""Exact de-duplication on a cuckoo-filter index of live text digests.

The index has one row per bucket of the digest space: a cuckoo filter and,
as the bucket's content, the full SHA-256 digests with the kept document and
the number of copies of each.  A digest that the filter has not seen is new
without a further look; a hit is checked against the stored digests.  A filter
that overflows is rebuilt, larger, from them.

Texts are equal when they are identical; null counts as empty.  Of equal texts
the largest id stays; a null id counts as the smallest.  Where rows repeat both
id and text, all of them are marked as kept, and ``drop_copies`` leaves one.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daystar.llm.cuckoo import CuckooFilter, FilterFull

# A bucket holds the digests of its share of the corpus, at most about so many.
# Small indexes have the least number of buckets.
BUCKET_TEXTS = 100_000
LEAST_BUCKETS = 512

INDEX = "bucket int, cells binary, digests binary, keep_ids array<bigint>, sizes array<bigint>"
NO_ID = -2**63  # stands for a null id
_WIDTH = 32  # bytes of a digest


def _combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Collapse equal digests of a batch, so that a text that fills the corpus
    leaves one row per batch before the shuffle."""
    for batch in batches:
        groups = pa.Table.from_batches([batch]).group_by("digest").aggregate([("doc_id", "max"), ([], "count_all")])
        yield from groups.select(["digest", "doc_id_max", "count_all"]).rename_columns(
            ["digest", "keep_id", "size"]).to_batches()


class _Bucket:
    """One row of the index, open for changes."""

    def __init__(self, stored: pd.DataFrame):
        self.content: dict[bytes, list[int]] = {}
        self.filter = CuckooFilter()
        for row in stored.itertuples():
            digests = [row.digests[i:i + _WIDTH] for i in range(0, len(row.digests), _WIDTH)]
            self.content = {d: [int(k), int(n)] for d, k, n in zip(digests, row.keep_ids, row.sizes)}
            self.filter = CuckooFilter(cells=row.cells)

    @staticmethod
    def _key(digest: bytes) -> int:
        return int.from_bytes(digest[-8:], "little")

    def insert(self, digest: bytes, keep_id: int, size: int) -> None:
        key = self._key(digest)
        if key in self.filter and digest in self.content:
            held = self.content[digest]
            held[0] = max(held[0], keep_id)
            held[1] += size
            return
        self.content[digest] = [keep_id, size]
        try:
            self.filter.insert(key)
        except FilterFull:
            self.filter = CuckooFilter.holding([self._key(d) for d in self.content])

    def delete(self, digest: bytes) -> None:
        key = self._key(digest)
        if key in self.filter and self.content.pop(digest, None):
            self.filter.delete(key)

    def row(self, bucket: int) -> pd.DataFrame:
        return pd.DataFrame({
            "bucket": [bucket], "cells": [self.filter.to_bytes()], "digests": [b"".join(self.content)],
            "keep_ids": [[k for k, _ in self.content.values()]], "sizes": [[n for _, n in self.content.values()]]})


def _known_id(id_column: str):
    return F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID))


def digest_column(text: str = "text"):
    """SHA-256 of the text in UTF-8, as lowercase hex; null counts as empty."""
    return F.sha2(F.coalesce(F.col(text), F.lit("")), 256)


def _bucketed(digests: DataFrame, buckets: int) -> DataFrame:
    return digests.withColumn("bucket", F.pmod(F.xxhash64("digest"), F.lit(buckets)).cast("int"))


def buckets_for(texts: int) -> int:
    """Buckets for an index that will hold up to so many texts."""
    return max(LEAST_BUCKETS, texts // BUCKET_TEXTS)


def update_index(index: DataFrame | None, inserts: DataFrame, deletes: DataFrame | None = None,
                 buckets: int = LEAST_BUCKETS, id_column: str = "doc_id") -> DataFrame:
    """The index after withdrawing the texts of ``deletes`` and adding ``inserts``.

    ``index`` is an earlier result with the same number of ``buckets``, or None
    for a new one; ``deletes`` withdraws texts with all their copies.  Both
    tables need a ``text`` column, ``inserts`` also the id column (integer).
    A batch without rows leaves the index as it is.
    """
    added = inserts.select(F.unhex(digest_column()).alias("digest"),
                           _known_id(id_column).alias("doc_id"))
    changes = _bucketed(added.mapInArrow(_combine, "digest binary, keep_id bigint, size bigint"), buckets)
    if deletes is not None:
        gone = deletes.select(F.unhex(digest_column()).alias("digest"), F.lit(0).alias("keep_id"), F.lit(0).alias("size"))
        changes = changes.unionByName(_bucketed(gone.distinct(), buckets))
    if index is None:
        index = changes.sparkSession.createDataFrame([], INDEX)

    def change(key: tuple, stored: pd.DataFrame, batch: pd.DataFrame) -> pd.DataFrame:
        bucket = _Bucket(stored)
        batch = batch.sort_values("size", kind="stable")  # withdrawals, of size 0, come first
        for digest, keep_id, size in zip(batch["digest"], batch["keep_id"], batch["size"]):
            if size:
                bucket.insert(bytes(digest), int(keep_id), int(size))
            else:
                bucket.delete(bytes(digest))
        return bucket.row(int(key[0]))

    return index.groupBy("bucket").cogroup(changes.groupBy("bucket")).applyInPandas(change, INDEX)


def live_texts(index: DataFrame) -> DataFrame:
    """One row per live text: ``text_sha256`` (hex), ``keep_id`` and ``group_size``."""
    entry = F.posexplode(F.arrays_zip("keep_ids", "sizes"))
    rows = index.select("digests", entry.alias("at", "entry"))
    digest = F.expr(f"substring(digests, at * {_WIDTH} + 1, {_WIDTH})")
    return rows.select(F.lower(F.hex(digest)).alias("text_sha256"), F.col("entry.keep_ids").alias("keep_id"),
                       F.col("entry.sizes").alias("group_size"))


def mark_copies(docs: DataFrame, id_column: str = "doc_id", buckets: int | None = None) -> DataFrame:
    """Say for every document which row of its equal texts stays.

    Returns one row per input row: the id column, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256``.  Only texts with copies are joined back, as
    a left join whose hot texts adaptive execution splits.
    """
    buckets = buckets or buckets_for(docs.count())
    copied = live_texts(update_index(None, docs, buckets=buckets, id_column=id_column)).where("group_size > 1")
    marked = docs.select(F.col(id_column), _known_id(id_column).alias("own_id"), digest_column().alias("text_sha256"))
    marked = marked.join(copied, "text_sha256", "left")
    keep_id = F.coalesce("keep_id", "own_id")
    return marked.select(id_column, F.nullif(keep_id, F.lit(NO_ID)).alias("keep_id"),
                         F.coalesce("group_size", F.lit(1)).alias("group_size"),
                         (keep_id == F.col("own_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, id_column: str = "doc_id", buckets: int | None = None) -> DataFrame:
    """``docs`` with one row of each text, all columns kept; see ``mark_copies``.

    Rows meet the index by id and digest together, so the copies of one text
    spread over all tasks.
    """
    keys, buckets = ["__own_id", "__digest"], buckets or buckets_for(docs.count())
    kept = live_texts(update_index(None, docs, buckets=buckets, id_column=id_column)).select(
        F.col("keep_id").alias(keys[0]), F.col("text_sha256").alias(keys[1]))
    rows = docs.withColumns({keys[0]: _known_id(id_column), keys[1]: digest_column()})
    return rows.join(kept, keys, "left_semi").dropDuplicates(keys).drop(*keys)
