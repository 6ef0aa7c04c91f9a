"""Route arrest records between the archive feed and the current-year feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daystar.functions.dates import as_day
from daystar.operators.schema import align_to


class FutureYearError(ValueError):
    """A day was asked for in a year after the as-of year."""


def check_requested_days(days: list[dt.date], as_of: dt.date) -> None:
    """Refuse days in a year after ``as_of``'s year."""
    late = [d for d in days if d.year > as_of.year]
    if late:
        raise FutureYearError(f"days after {as_of.year} cannot be loaded yet: {late[:5]}")


def route_by_year(archive: DataFrame, current: DataFrame, as_of: dt.date,
                  target: T.StructType | None = None, day_col: str = "partition_date",
                  days: list[dt.date] | None = None) -> DataFrame:
    """Earlier years from the archive, the as-of year from the current feed.

    ``days`` asks for these days only; one in a year after the as-of year is
    refused with ``FutureYearError``.  Rows that have landed in later years are
    left out.  Archive rows are aligned to the current feed's layout by column
    name; ``target`` overrides that layout.
    """
    check_requested_days(days or [], as_of)
    jan1 = dt.date(as_of.year, 1, 1)
    layout = target or current.schema
    day = as_day(day_col)
    old = align_to(archive.where(day < F.lit(jan1)), layout)
    new = align_to(current.where(F.year(day) == as_of.year), layout)
    routed = old.unionByName(new)
    return routed if days is None else routed.where(day.isin(days))
