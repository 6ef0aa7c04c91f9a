"""Fact enrichment: attach dimension surrogate keys to fact rows.

A lookup is a left join from fact rows to dimension versions on the code, so a
NULL or unknown code keeps its row with a NULL key.  Two forms exist:

* current lookup: the open version of each code (``is_current = 1``);
* as-of lookup: the version valid at an instant carried by each fact row,
  ``valid_from <= at < valid_to`` (open meaning unbounded).

Dimensions hold one row per code version, a few thousand rows, while facts
are the big side.  Give stored dimensions: Spark knows their size, and
broadcasts them as long as they are small.  Then the fact is never shuffled and
a code holding a third of all facts costs nothing extra; larger dimensions get
a shuffled join, whose skewed partitions adaptive execution splits.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daystar.functions.dates import instant


def lookup_key(fact: DataFrame, dim: DataFrame, code: str, dim_id: str, sk: str,
               at: Column | dt.datetime | None = None) -> DataFrame:
    """Left-join ``fact`` to ``dim`` on ``fact[code] = dim[dim_id]`` and add ``sk``.

    ``at=None`` joins to current versions; otherwise to the version valid at
    ``at`` (a column of the fact or a fixed instant).  ``dim`` needs
    ``dim_id``, ``sk``, ``valid_from``, ``valid_to`` (and ``is_current`` for
    current lookups).  Each fact row matches at most one version when the
    history is well formed, so the row count is kept.
    """
    if at is None:
        side = dim.where(F.col("is_current") == 1).select(F.col(dim_id).alias("_lk_id"), F.col(sk).alias("_lk_sk"))
        cond = F.col(code) == F.col("_lk_id")
        joined = fact.join(side, cond, "left")
    else:
        at_col = at if isinstance(at, Column) else instant(at)
        side = dim.select(F.col(dim_id).alias("_lk_id"), F.col(sk).alias("_lk_sk"),
                          F.col("valid_from").alias("_lk_from"), F.col("valid_to").alias("_lk_to"))
        fact = fact.withColumn("_lk_at", at_col)
        cond = ((F.col(code) == F.col("_lk_id")) & (F.col("_lk_from") <= F.col("_lk_at"))
                & (F.col("_lk_to").isNull() | (F.col("_lk_at") < F.col("_lk_to"))))
        joined = fact.join(side, cond, "left").drop("_lk_at", "_lk_from", "_lk_to")
    return joined.drop("_lk_id").withColumnRenamed("_lk_sk", sk)


def enrich(fact: DataFrame, lookups: Sequence[tuple[DataFrame, str, str, str]],
           at: Column | dt.datetime | None = None) -> DataFrame:
    """Chain independent lookups; ``lookups`` holds (dim, code, dim_id, sk).

    Either lookup can miss without affecting the other.
    """
    for dim, code, dim_id, sk in lookups:
        fact = lookup_key(fact, dim, code, dim_id, sk, at=at)
    return fact
