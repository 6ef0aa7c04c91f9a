"""Raw pages, load strategies, routing, schema alignment and streaming restarts."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os

import pytest
from pyspark.sql import functions as F
from daystar.operators.schema import align_to
from daystar.operators.writers import append_increment, replace_partition, replace_partitions
from daystar.sources.routing import FutureYearError, route_by_year
from daystar.streaming import land_stream, read_state, upsert_stream

PAYLOAD_SCHEMA = ("payload_id bigint, feed string, partition_key string, page_offset bigint, page_limit int, "
                  "requested_at timestamp, http_status int, content_type string, body string")


def _pages(spark, rows):
    return spark.createDataFrame(rows, PAYLOAD_SCHEMA)


def _at(h):
    return dt.datetime(2025, 6, 2, h)


def _days(spark, path):
    return sorted((str(r.partition_date), r.n) for r in spark.read.parquet(path).groupBy("partition_date")
                  .agg(F.count(F.lit(1)).alias("n")).collect())


def test_load_strategies(spark, scratch):
    path = os.path.join(scratch, "t")
    day1 = dt.date(2025, 6, 1)
    day2 = dt.date(2025, 6, 2)
    batch = spark.createDataFrame([(1, day1), (2, day1), (3, day2)], "v int, partition_date date")
    replace_partitions(batch, path, ["partition_date"])
    replace_partitions(batch, path, ["partition_date"])
    assert _days(spark, path) == [("2025-06-01", 2), ("2025-06-02", 1)]
    empty = batch.limit(0)
    replace_partitions(empty, path, ["partition_date"])
    assert _days(spark, path) == [("2025-06-01", 2), ("2025-06-02", 1)]
    replace_partition(empty, path, "partition_date", day2)
    assert _days(spark, path) == [("2025-06-01", 2)]
    append_increment(batch.where(F.col("partition_date") == day1), path, ["partition_date"])
    assert _days(spark, path) == [("2025-06-01", 4)]


def test_align_to_adds_drops_and_casts(spark):
    old = spark.createDataFrame([("1", "x", "5")], "a string, gone string, n string")
    new = spark.createDataFrame([("2", None, 7)], "a string, added string, n int")
    out = align_to(old, new.schema)
    assert out.columns == ["a", "added", "n"]
    assert out.collect()[0].asDict() == {"a": "1", "added": None, "n": 5}


def test_route_by_year_refuses_requests_for_later_years(spark):
    cur = spark.createDataFrame([("1", "2025-03-01"), ("2", "2026-01-01")], "arrest_key string, partition_date string")
    old = spark.createDataFrame([("3", "2024-03-01"), ("4", "2025-02-01")], "arrest_key string, partition_date string")
    as_of = dt.date(2025, 7, 31)
    with pytest.raises(FutureYearError):
        route_by_year(old, cur, as_of, days=[dt.date(2025, 3, 1), dt.date(2026, 1, 1)])
    # A row that has landed in a later year does not keep the others back.
    assert sorted(r.arrest_key for r in route_by_year(old, cur, as_of).collect()) == ["1", "3"]
    assert [r.arrest_key for r in route_by_year(old, cur, as_of, days=[dt.date(2024, 3, 1)]).collect()] == ["3"]
    assert route_by_year(old, cur, as_of, days=[]).isEmpty()


def test_streams_survive_restart(spark, scratch):
    src = os.path.join(scratch, "src")
    rows = lambda lo, hi: spark.createDataFrame(
        [(i, f"2025-06-0{1 + i % 3}", dt.datetime(2025, 6, 5, i % 24)) for i in range(lo, hi)],
        "k long, partition_date string, fetched_at timestamp")
    rows(0, 10).coalesce(1).write.mode("append").parquet(src)
    schema = spark.read.parquet(src).schema
    target, ckpt = os.path.join(scratch, "landed"), os.path.join(scratch, "ckpt")
    land_stream(spark, src, schema, target, ckpt, files_per_trigger=1)
    rows(10, 25).coalesce(1).write.mode("append").parquet(src)
    land_stream(spark, src, schema, target, ckpt, files_per_trigger=1)
    land_stream(spark, src, schema, target, ckpt, files_per_trigger=1)
    assert sorted(r.k for r in spark.read.parquet(target).collect()) == list(range(25))

    state, sckpt = os.path.join(scratch, "state"), os.path.join(scratch, "sckpt")
    upsert_stream(spark, src, schema, state, sckpt, "partition_date", "fetched_at", files_per_trigger=1)
    # A late row with an older fetch time must not replace the newer state.
    spark.createDataFrame([(99, "2025-06-01", dt.datetime(2000, 1, 1))], schema).coalesce(1) \
        .write.mode("append").parquet(src)
    before = set(glob.glob(f"{state}/epoch=*/_part=*"))
    upsert_stream(spark, src, schema, state, sckpt, "partition_date", "fetched_at", files_per_trigger=1)
    assert len(set(glob.glob(f"{state}/epoch=*/_part=*")) - before) == 1, "one key touches one part"
    final = {r.partition_date: r.k for r in read_state(spark, state).collect()}
    expected = {}
    for i in range(25):
        day, at = f"2025-06-0{1 + i % 3}", dt.datetime(2025, 6, 5, i % 24)
        if day not in expected or at > expected[day][0]:
            expected[day] = (at, i)
    assert final == {d: v[1] for d, v in expected.items()}


def test_feed_file_readers(spark, scratch):
    from daystar.sources.files import read_csv_feed, read_json_feed

    # Made-up feed files: a quoted multi-line CSV field and JSON objects with keys in any order.
    csv_path = os.path.join(scratch, "day.csv")
    with open(csv_path, "w") as f:
        f.write('incident_zip,unique_key,resolution_description\n07030,5,"a, ""b""\nc"\nN/A,6,\n')
    got = read_csv_feed(spark, csv_path, [("unique_key", "bigint"), ("incident_zip", "string"),
                                          ("resolution_description", "string"), ("city", "string")],
                        null_tokens=["N/A"]).orderBy("unique_key").collect()
    assert [tuple(r) for r in got] == [(5, "07030", 'a, "b"\nc', None), (6, None, None, None)]
    json_path = os.path.join(scratch, "day.json")
    with open(json_path, "w") as f:
        json.dump([{"pd_cd": "1", "arrest_key": "9", "x": 1}, {"arrest_key": "8"}], f)
    rows = sorted((r.arrest_key, r.pd_cd) for r in read_json_feed(spark, json_path).collect())
    assert rows == [("8", None), ("9", "1")]
    bad_path = os.path.join(scratch, "bad.json")
    with open(bad_path, "w") as f:
        f.write('[{"arrest_key": "1"')
    with pytest.raises(Exception):
        read_json_feed(spark, bad_path).collect()
