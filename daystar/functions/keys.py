"""Surrogate keys and version flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for a NULL part inside a hashed surrogate key, so that
# (NULL, 'a') and ('a', NULL) hash differently.  It is the value the common
# dbt surrogate-key macro writes, kept so keys match warehouses built with it.
NULL_KEY_TEXT = "_dbt_utils_surrogate_key_null_"


def timestamp_text(c: str | Column) -> Column:
    """A timestamp as ``YYYY-MM-DD HH:MM:SS`` text, the form hashed into keys."""
    c = F.col(c) if isinstance(c, str) else c
    return F.date_format(c, "yyyy-MM-dd HH:mm:ss")


def surrogate_key(*parts: str | Column) -> Column:
    """Lower-case hex MD5 of the parts as text joined by ``-``.

    Timestamps are written ``YYYY-MM-DD HH:MM:SS``; NULL parts become
    ``NULL_KEY_TEXT``.
    """
    texts = []
    for p in parts:
        c = F.col(p) if isinstance(p, str) else p
        texts.append(F.coalesce(c.cast("string"), F.lit(NULL_KEY_TEXT)))
    return F.md5(F.concat_ws("-", *texts))


def version_key(code: str | Column, valid_from: str | Column) -> Column:
    """Surrogate key of a dimension version: code and its start time."""
    return surrogate_key(code, timestamp_text(valid_from))


def open_flag(valid_to: str | Column) -> Column:
    """1 for an open version (no end time), else 0."""
    c = F.col(valid_to) if isinstance(valid_to, str) else valid_to
    return F.when(c.isNull(), F.lit(1)).otherwise(F.lit(0)).cast("int")
