"""Tables as folders of part files, page bodies as they arrive, and machine time zones."""

from __future__ import annotations

import datetime as dt
import io
import os
import subprocess
import sys

import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from daystar.operators.schema import align_to
from daystar.operators.writers import replace_table
from daystar.plans import stream_queries
from daystar.plans.settings import CURRENT_SPAN
from daystar.plans.star import Warehouse, backfill, read_fact
from daystar.sources.feeds import ARREST_RECORD_SCHEMA
from daystar.sources.files import read_csv_feed
from daystar.streaming import fact_day_stream


@pytest.mark.parametrize("query", ["stream_land_arrests", "stream_request_state"])
def test_streams_read_tables_in_part_files(spark, sf0001, scratch, query):
    for table in ("arrest_feed", "request_feed"):
        spark.read.parquet(f"{sf0001}/{table}.parquet").repartition(3).write.parquet(f"{scratch}/{table}.parquet")
    run = getattr(stream_queries, query)
    parts, single = run(spark, scratch), run(spark, sf0001)
    assert parts.count() == single.count() > 0
    assert parts.exceptAll(single).isEmpty()


def test_fact_stream_of_part_days_equals_range_load(spark, sf0001, scratch):
    arrests = spark.read.parquet(f"{sf0001}/arrest_feed.parquet")
    arrests.repartition(3, "arrest_key").write.parquet(f"{scratch}/arrests")
    streamed, loaded = Warehouse.fresh(spark, "streamed"), Warehouse.fresh(spark, "loaded")
    fact_day_stream(spark, f"{scratch}/arrests", arrests.schema, streamed, f"{scratch}/checkpoint", CURRENT_SPAN,
                    files_per_trigger=1)
    fact = read_fact(spark, streamed.fact).drop("_loaded_at")
    expected = backfill(spark, loaded, arrests, CURRENT_SPAN).drop("_loaded_at")
    assert spark.read.parquet(streamed.table("state", "pd")).select("_batch").distinct().count() > 1
    assert fact.count() == expected.count() > 0
    assert fact.exceptAll(expected).isEmpty()


def test_a_late_row_rebuilds_only_the_days_it_changes(spark, scratch):
    # Made-up landed rows: code 1 on ten days, then a late row of day 3 that rewords it from day 8 on.
    schema = StructType([*ARREST_RECORD_SCHEMA, StructField("partition_date", StringType()), StructField("fetched_at", TimestampType())])
    day = lambda n: f"2025-06-{n:02d}"

    def land(name, rows):
        given = spark.createDataFrame(rows, "arrest_key string, arrest_date string, pd_cd string, pd_desc string, "
                                            "partition_date string, fetched_at timestamp")
        align_to(given, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/{name}")

    wh = Warehouse(f"{scratch}/wh")
    stream = lambda: fact_day_stream(spark, f"{scratch}/feed", schema, wh, f"{scratch}/checkpoint", CURRENT_SPAN)
    land("feed", [(str(n), day(n), "1", "OLD", day(n), dt.datetime(2025, 6, n, 12)) for n in range(1, 11)]
         + [("x", day(9), "2", "OTHER", day(9), dt.datetime(2025, 6, 9))])
    stream()
    land("feed", [("late", day(3), "1", "NEW", day(8), dt.datetime(2025, 6, 20))])
    stream()
    rebuilt = spark.read.parquet(wh.table("reports", "rebuilt_days")).where("_batch = 1").collect()
    assert sorted(r["day"].day for r in rebuilt) == [3, 8, 9, 10]
    expected = backfill(spark, Warehouse(f"{scratch}/whole"), spark.read.parquet(f"{scratch}/feed"), CURRENT_SPAN)
    assert read_fact(spark, wh.fact).exceptAll(expected).isEmpty() and expected.count() == 12


def test_times_do_not_depend_on_the_machines_zone(scratch):
    code = """
import datetime as dt
from daystar.functions.dates import instant
from daystar.operators.writers import with_audit
from daystar.session import build_session
spark = build_session("local[1]")
at = dt.datetime(2025, 7, 16)
row = with_audit(spark.range(1), at).select(instant(at).cast("string"), "_loaded_at").selectExpr("*", "string(_loaded_at)").first()
print("TIMES", row[0], row[2])
"""
    done = subprocess.run([sys.executable, "-c", code], env=os.environ | {"TZ": "America/New_York", "PYTHONPATH": os.getcwd()},
                          capture_output=True, text=True, timeout=300)
    assert "TIMES 2025-07-16 00:00:00 2025-07-16 00:00:00" in done.stdout, done.stderr[-2000:]


def test_csv_files_bind_by_their_own_header_and_refuse_bad_numbers(spark, scratch):
    # Made-up feed files with the same columns in different order.
    for name, text in (("a", "unique_key,city\n1,NY\n"), ("b", "city,unique_key\nLA,2\n")):
        with open(f"{scratch}/{name}.csv", "w") as file:
            file.write(text)
    types = [("unique_key", "bigint"), ("city", "string")]
    rows = read_csv_feed(spark, f"{scratch}/*.csv", types).collect()
    assert sorted(map(tuple, rows)) == [(1, "NY"), (2, "LA")]
    with open(f"{scratch}/c.csv", "w") as file:
        file.write("unique_key,city\nnone,SF\n")
    with pytest.raises(PySparkException):
        read_csv_feed(spark, f"{scratch}/c.csv", types).collect()


def test_replacing_a_table_drops_old_days_in_a_dynamic_session(spark, scratch):
    rows = spark.createDataFrame([(1, dt.date(2025, 1, 1)), (2, dt.date(2025, 1, 2))], "n int, day date")
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        replace_table(rows, f"{scratch}/t", ["day"])
        replace_table(rows.where("n = 2"), f"{scratch}/t", ["day"])
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)
    assert [r["n"] for r in spark.read.parquet(f"{scratch}/t").collect()] == [2]
