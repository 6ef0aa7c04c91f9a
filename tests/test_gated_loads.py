"""Failed checks hold dependent tables back; tables that grow or keep their columns."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os

import pytest
from pyspark.sql import functions as F
from daystar.operators.writers import UnfitValueError, append_following, read_growing, reload, replace_table
from daystar.plans.page_loads import load_from_pages
from daystar.plans.settings import PD
from daystar.plans.star import Warehouse, latest_through, snapshot_dimensions
from daystar.sources.feeds import  REQUEST_FIELD_TYPES
from tests.test_landing import PAYLOAD_SCHEMA


def _key(code, start):
    return hashlib.md5(f"{code}-{start}".encode()).hexdigest()


def test_days_with_failures_are_held_back(spark, scratch):
    # Made-up arrest pages of four days: the second lacks a date, the third is cut short.
    def page(number, day, body):
        return number, "arrests", day, 0, 100, dt.datetime(2025, 6, 10, number), 200, "application/json", body

    def record(key, date, code="101", text="THEFT"):
        return {"arrest_key": key, "arrest_date": date, "pd_cd": code, "pd_desc": text}

    pages = [
        page(1, "2025-06-01", json.dumps([record("a", "2025-06-01"), record("b", "2025-06-01", None)])),
        page(2, "2025-06-02", json.dumps([record("c", "2025-06-02"), record("d", None, "102")])),
        page(3, "2025-06-03", '[{"arrest_key": "e"'),
        page(4, "2025-06-04", json.dumps([record("f", "2025-06-04", text="LARCENY"), record("g", "2025-06-01"),
                                          record("h", "2025-06-04T10:00:00", "102")])),
    ]
    wh = Warehouse(scratch)
    fact = load_from_pages(spark, wh, spark.createDataFrame(pages, PAYLOAD_SCHEMA))
    # "g" landed after its day was loaded.  "d" is held back, yet its code opened that day.  The latest row of code
    # 101 is "g", which kept the first wording.
    got = {r.arrest_key: (str(r.partition_date), r.pd_sk) for r in fact.collect()}
    assert got == {"a": ("2025-06-01", _key("101", "2025-06-02 00:00:00")), "b": ("2025-06-01", None),
                   "f": ("2025-06-04", _key("101", "2025-06-02 00:00:00")),
                   "h": ("2025-06-04", _key("102", "2025-06-03 00:00:00"))}
    held = {str(r.partition_date): r.reason for r in spark.read.parquet(wh.table("reports", "held_days")).collect()}
    assert held == {"2025-06-02": "missing arrest_date", "2025-06-03": "unreadable page"}


def test_no_pages_give_an_empty_fact(spark, scratch):
    assert load_from_pages(spark, Warehouse(scratch), spark.createDataFrame([], PAYLOAD_SCHEMA)).count() == 0


def test_table_follows_its_newest_columns(spark, scratch):
    append_following(spark.createDataFrame([(1, "old", "2025-06-01")], "k int, gone string, day string"), scratch, ["day"])
    append_following(spark.createDataFrame([("new", 2, "2025-06-01")], "added string, k int, day string"), scratch, ["day"])
    table = read_growing(spark, scratch)
    assert sorted(table.columns) == ["added", "day", "k"]
    assert sorted(tuple(r) for r in table.select("k", "added", "day").collect()) == [
        (1, None, "2025-06-01"), (2, "new", "2025-06-01")]


def test_table_follows_changed_types(spark, scratch):
    append_following(spark.createDataFrame([("1.5", 7, True), (None, None, None)], "a string, b int, c boolean"), scratch)
    append_following(spark.createDataFrame([(2.0, "x", None)], "a double, b string, c boolean"), scratch)
    append_following(spark.createDataFrame([("y", 3.0)], "b string, a double"), scratch)
    append_following(spark.createDataFrame([(4.0, "z", False)], "a double, b string, c boolean"), scratch)
    table = read_growing(spark, scratch)
    assert dict(table.dtypes) == {"a": "double", "b": "string", "c": "boolean"}
    # "c" went with the third batch; the fourth brings a new one.
    assert sorted((tuple(r) for r in table.select("a", "b", "c").collect()), key=str) == [
        (1.5, "7", None), (2.0, "x", None), (3.0, "y", None), (4.0, "z", False), (None, None, None)]


@pytest.mark.parametrize("value, kind, new", [("x", "string", "double"), ("1.5", "string", "bigint"), (1.5, "double", "int"),
                                              (2**40, "bigint", "int"), (2**53 + 1, "bigint", "double")])
def test_a_type_that_a_stored_value_does_not_fit_is_refused(spark, scratch, value, kind, new):
    append_following(spark.createDataFrame([(value, 1)], f"v {kind}, k int"), scratch)
    with pytest.raises(UnfitValueError, match=rf"of v \({new}\)$"):
        append_following(spark.createDataFrame([(None, 2)], f"v {new}, k int"), scratch)
    assert [tuple(r) for r in read_growing(spark, scratch).collect()] == [(value, 1)]


def test_a_daily_load_reads_its_own_landing_day(spark, sf0001, scratch):
    rows = spark.read.parquet(f"{sf0001}/arrest_feed.parquet")
    days = [dt.date(2025, 6, d) for d in (10, 11, 12)]
    whole, daily = Warehouse(f"{scratch}/whole"), Warehouse(f"{scratch}/daily")
    for day in [*days, days[-1]]:  # the last day is loaded twice
        at = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
        known = rows if day == days[0] else rows.where(F.col("partition_date") == day.isoformat())
        latest = latest_through(spark, daily, known, day, PD)
        expected = latest_through(spark, Warehouse(f"{scratch}/fresh-{day}"), rows, day, PD)
        assert latest.exceptAll(expected).isEmpty() and latest.count() == expected.count() > 0
        for wh, source in ((whole, rows), (daily, known)):
            snapshot_dimensions(spark, wh, source, day, at)
    histories = [spark.read.parquet(wh.latest_version(spark, "history", "pd")) for wh in (whole, daily)]
    assert histories[0].exceptAll(histories[1]).isEmpty() and histories[0].count() == histories[1].count()


def test_reload_keeps_the_tables_own_columns(spark, scratch):
    replace_table(spark.createDataFrame([(1, "x")], "k int, kept string"), scratch)
    for _ in range(2):
        reload(spark.createDataFrame([("y", 2)], "other string, k int"), scratch)
        assert [r.asDict() for r in spark.read.parquet(scratch).collect()] == [{"k": 2, "kept": None}]


def _requests(spark, folder, rows):
    """A request feed with the given keys, fetch hours, statuses and closing times; other columns are NULL."""
    given = spark.createDataFrame(rows, "unique_key long, hour int, status string, closed_date string")
    fixed = {"agency": "A", "complaint_type": "Noise", "created_date": "2025-06-01T00:00:00.000"}
    columns = [F.col(n) if n in given.columns else F.lit(fixed.get(n)).cast(t).alias(n) for n, t in REQUEST_FIELD_TYPES]
    at = F.make_timestamp(*map(F.lit, (2025, 6, 5)), F.col("hour"), F.lit(0), F.lit(0))
    given.select(*columns, F.lit("2025-06-05").alias("partition_date"), at.alias("fetched_at")) \
        .write.parquet(f"{folder}/request_feed.parquet")
