"""Keyed state: keep the newest row of each key.

Merging is taking the row with the greatest ordering value per key, which is
associative, commutative and idempotent: merging a batch twice, or batches in
any order, gives the same state, and an older row never replaces a newer one.
Rows tied on key and ordering value must be copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order_col``.

    A single aggregation whose partial step runs before the shuffle, so
    repeated fetches of a request collapse map-side.
    """
    others = [c for c in df.columns if c not in (key, order_col)]
    latest = F.max(F.struct(F.col(order_col).alias("_order"), *[F.col(c) for c in others]))
    return (df.groupBy(key).agg(latest.alias("_s"))
            .select(key, *[F.col(f"_s.{c}").alias(c) for c in others], F.col("_s._order").alias(order_col))
            .select(*df.columns))


def merge_latest(state: DataFrame | None, batch: DataFrame, key: str, order_col: str) -> DataFrame:
    """The state after merging ``batch``: newest row per key over both."""
    rows = batch if state is None else state.select(*batch.columns).unionByName(batch)
    return latest_per_key(rows, key, order_col)
