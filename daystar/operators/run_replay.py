"""Histories as loads at recorded times left them, out of order or repeated.

A snapshot run of day D at time R sees the landing days up to D that had been
landed by R.  Runs are not ordered by day, so what one run sees is no part of
what the next one sees.  For each code, rows and runs are gone through together
in time order: rows enter a tree of maxima over landing days as soon as they
are landed, and a run asks it for the latest row up to its day.
"""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RunLog:
    """Successful runs: snapshots as (time, day) in order, and when each landing day was first landed.

    Both grow by a few rows a calendar day, not with the feeds.
    """

    snapshots: Sequence[tuple[dt.datetime, dt.date]]
    landed: dict[dt.date, dt.datetime]


def sweep(rows: Iterable[tuple[dt.date, tuple]], log: RunLog) -> Iterator[tuple[dt.datetime, tuple]]:
    """For every snapshot that sees any of ``rows`` (landing day, ranked value): its time and the greatest it sees."""
    rows = [row for row in rows if row[0] in log.landed]
    days = sorted({day for day, _ in rows})
    waiting = sorted(rows, key=lambda row: log.landed[row[0]], reverse=True)
    # Place i holds the greatest value of the last (i & -i) days up to the i-th.
    greatest: list[tuple | None] = [None] * (len(days) + 1)
    for time, day in log.snapshots:
        while waiting and log.landed[waiting[-1][0]] <= time:
            landed, value = waiting.pop()
            place = bisect_left(days, landed) + 1
            while place < len(greatest):
                greatest[place] = max(greatest[place] or value, value)
                place += place & -place
        place, seen = bisect_right(days, day), None
        while place:
            if greatest[place] and (seen is None or greatest[place] > seen):
                seen = greatest[place]
            place &= place - 1
        if seen:
            yield time, seen


def replay_runs(daily: DataFrame, log: RunLog, code: str, desc: str, day: str, order_by: Sequence[str],
                id_name: str, desc_name: str) -> DataFrame:
    """History of the codes of ``daily`` (one row per code and landing day) after all runs of ``log``."""

    def ranked(value):
        return value is not None, value

    def change(rows: pa.Table) -> pa.Table:
        columns = [rows.column(c).to_pylist() for c in (*order_by, desc)]
        values = [(*map(ranked, row[:-1]), ranked(row[-1])) for row in zip(*columns)]
        starts, last = [], None
        for time, value in sweep(zip(rows.column(day).to_pylist(), values), log):
            if value[-1] != last:
                starts.append((time, value[-1][1]))
                last = value[-1]
        return pa.table({id_name: pa.array([rows.column(code)[0].as_py()] * len(starts), pa.string()),
                         desc_name: pa.array([text for _, text in starts], pa.string()),
                         "valid_from": pa.array([time for time, _ in starts], pa.timestamp("us"))})

    starts = daily.groupBy(code).applyInArrow(change, f"{id_name} string, {desc_name} string, valid_from timestamp_ntz")
    return starts.withColumn("valid_to", F.lead("valid_from").over(Window.partitionBy(id_name).orderBy("valid_from")))
