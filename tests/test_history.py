"""Type-2 history: snapshot steps, set-based replays and the daily star load."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from daystar.functions.keys import surrogate_key
from daystar.operators import dimensions as dims
from daystar.sources.feeds import ARREST_RECORD_SCHEMA

D = dt.date
T = dt.datetime


def _arrests(spark, rows):
    """Landed arrest rows from (key, day, pd_cd, pd_desc, ky_cd, ofns_desc); the
    records are made up for the test."""
    full = []
    for key, day, pd_cd, pd_desc, ky_cd, ofns in rows:
        rec = {f.name: None for f in ARREST_RECORD_SCHEMA.fields}
        rec.update(arrest_key=key, arrest_date=f"{day}T00:00:00.000", pd_cd=pd_cd, pd_desc=pd_desc,
                   ky_cd=ky_cd, ofns_desc=ofns)
        rec["partition_date"] = day
        rec["fetched_at"] = T.fromisoformat(day) + dt.timedelta(hours=25)
        full.append(rec)
    schema = StructType(ARREST_RECORD_SCHEMA.fields + [
        StructField("partition_date", StringType()), StructField("fetched_at", TimestampType())])
    return spark.createDataFrame([tuple(r[f] for f in schema.fieldNames()) for r in full], schema)


def _order(row):
    return tuple((v is None, v if v is not None else 0) for v in row)


def _history_rows(spark, history):
    return sorted(((r[0], r[1], r.valid_from, r.valid_to) for r in history.collect()), key=_order)


def test_snapshot_sequences(spark):
    src = lambda v: spark.createDataFrame([("c", v)], "code string, d string")
    h = None
    for i, value in enumerate(["A", "B", "A"]):
        h = dims.snapshot(h, src(value), "code", ["d"], T(2025, 1, 1 + i))
    assert len(_history_rows(spark, h)) == 3
    h = None
    for i, value in enumerate([None, None, "A"]):
        h = dims.snapshot(h, src(value), "code", ["d"], T(2025, 1, 1 + i))
    assert {(r[1], r[2], r[3]) for r in _history_rows(spark, h)} == {
        (None, T(2025, 1, 1), T(2025, 1, 3)), ("A", T(2025, 1, 3), None)}


def test_snapshot_absent_codes_and_bad_sources(spark):
    first = dims.snapshot(None, spark.createDataFrame([("a", "x"), ("b", "y")], "code string, d string"),
                          "code", ["d"], T(2025, 1, 1))
    only_a = spark.createDataFrame([("a", "x")], "code string, d string")
    kept = dims.snapshot(first, only_a, "code", ["d"], T(2025, 1, 2))
    assert {r.code: r.valid_to for r in kept.collect()} == {"a": None, "b": None}
    closed = dims.snapshot(first, only_a, "code", ["d"], T(2025, 1, 2), close_missing=True)
    assert {r.code: r.valid_to for r in closed.collect()} == {"a": None, "b": T(2025, 1, 2)}
    for bad in ([("a", "x"), ("a", "y")], [(None, "x")]):
        with pytest.raises(dims.SnapshotSourceError):
            dims.snapshot(first, spark.createDataFrame(bad, "code string, d string"), "code", ["d"], T(2025, 1, 2))


def _model_daily(rows, start, end):
    """Brute force: run every daily snapshot in Python."""
    open_, hist = {}, []
    day = start
    while day <= end:
        latest = {}
        for code, desc, d, order in rows:
            if code is not None and d <= day and (code not in latest or order > latest[code][0]):
                latest[code] = (order, desc)
        t = T.combine(day + dt.timedelta(days=1), dt.time())
        for code, (_, desc) in latest.items():
            if code not in open_:
                open_[code] = [code, desc, t, None]
            elif open_[code][1] != desc:
                open_[code][3] = t
                hist.append(tuple(open_[code]))
                open_[code] = [code, desc, t, None]
        day += dt.timedelta(days=1)
    return sorted(hist + [tuple(v) for v in open_.values()], key=_order)


row = st.tuples(st.sampled_from(["a", "b", None]), st.sampled_from(["X", "Y", None]),
                st.integers(0, 4), st.integers(0, 50))


@settings(max_examples=8, deadline=None)
@given(st.lists(row, min_size=1, max_size=12, unique_by=lambda r: r[3]))
def test_daily_replay_equals_iterated_snapshots(spark, rows):
    start = D(2025, 6, 1)
    data = [(c, v, start + dt.timedelta(days=d), o) for c, v, d, o in rows]
    df = spark.createDataFrame(data, "code string, descr string, day date, ord int")
    got = dims.replay_daily_history(df, "code", "descr", "day", ["ord"], start, start + dt.timedelta(days=3))
    expected = _model_daily([r for r in data if r[2] <= start + dt.timedelta(days=3)], start,
                            start + dt.timedelta(days=3))
    assert sorted(((r.code, r.descr, r.valid_from, r.valid_to) for r in got.collect()), key=_order) == expected


def test_surrogate_key_null_positions(spark):
    df = spark.createDataFrame([(None, "a"), ("a", None)], "x string, y string")
    keys = [r[0] for r in df.select(surrogate_key("x", "y")).collect()]
    assert keys[0] != keys[1]


def test_interval_violations(spark):
    # A made-up broken history: overlap, empty version, two open, and a code with none open.
    hist = spark.createDataFrame([
        ("a", T(2025, 1, 1), T(2025, 1, 5)), ("a", T(2025, 1, 3), None),
        ("b", T(2025, 1, 4), T(2025, 1, 4)), ("b", T(2025, 1, 5), None), ("b", T(2025, 1, 6), None),
        ("c", T(2025, 1, 1), T(2025, 1, 2)),
    ], "id string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    got = {(r.id, r.valid_from, r.problem) for r in dims.interval_violations(hist, "pd", "id").collect()}
    assert ("a", T(2025, 1, 1), "overlap") in got and ("a", T(2025, 1, 3), "overlap") in got
    assert ("b", T(2025, 1, 4), "empty") in got
    assert ("b", T(2025, 1, 5), "many_open") in got and ("b", T(2025, 1, 6), "overlap") in got
    assert ("c", T(2025, 1, 1), "none_open") in got
