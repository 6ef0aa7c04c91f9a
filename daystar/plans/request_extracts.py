"""A stored feed of service requests by created day, and extracts of some of its days in pages."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daystar.functions.dates import event_day
from daystar.operators.state import latest_per_key
from daystar.operators.writers import read_stored, replace_table
from daystar.plans.star import Warehouse, day_range
from daystar.session import new_run_folder
from daystar.sources.feeds import REQUEST_FIELDS, read_table

DAY = "created_day"
PAGE_ROWS = 100


def file_by_created_day(wh: Warehouse, fetches: DataFrame) -> str:
    """Store each request once, in its newest state, under the day it was created; the table's path.

    A request whose creation time cannot be read belongs to no day and is left out.
    """
    newest = latest_per_key(fetches.select(*REQUEST_FIELDS, "fetched_at"), "unique_key", "fetched_at")
    created = F.when(F.col("created_date").contains("T"), event_day("created_date"))
    path = wh.table("feed", "requests_by_day")
    replace_table(newest.withColumn(DAY, created).where(F.col(DAY).isNotNull()), path, [DAY])
    return path


def numbered(df: DataFrame, group: str, order: str) -> DataFrame:
    """``df`` with ``number``: how many rows of the same ``group`` come before, by ``order``.

    Rows are cut into ranges that many tasks share, however large a group is.
    Each row is counted within its range; what lies in earlier ranges is added.
    """
    spark, path = df.sparkSession, f"{new_run_folder(df.sparkSession, 'numbered')}/ranges"
    df.repartitionByRange(group, order).withColumn("_range", F.spark_partition_id()).write.parquet(path)
    ranges = spark.read.parquet(path)
    sizes = ranges.groupBy(group, "_range").agg(F.count(F.lit(1)).alias("_rows"))
    before = F.sum("_rows").over(Window.partitionBy(group).orderBy("_range")) - F.col("_rows")
    within = F.row_number().over(Window.partitionBy(group, "_range").orderBy(order)) - 1
    return ranges.withColumn("_within", within).join(
        sizes.select(group, "_range", before.alias("_before")), [group, "_range"]).withColumn(
        "number", F.col("_before") + F.col("_within")).select(*df.columns, "number")


def extract_days(spark: SparkSession, path: str, days: Sequence[dt.date], page_rows: int = PAGE_ROWS) -> DataFrame:
    """All requests created on ``days``, in pages by ascending key; only these days' files are read.

    ``page_offset`` is the number of the day's requests on earlier pages.  Days without requests give no rows.
    """
    asked = read_stored(spark, path).where(F.col(DAY).isin([F.lit(day) for day in days]))
    offset = (F.floor(F.col("number") / page_rows) * page_rows).cast("bigint")
    return numbered(asked.select(*REQUEST_FIELDS, DAY), DAY, "unique_key").select(
        *REQUEST_FIELDS, F.col(DAY).alias("partition_date"), offset.alias("page_offset"))


EXTRACT_SPAN = (dt.date(2025, 7, 1), dt.date(2025, 7, 7))


def extract_request_days(spark: SparkSession, folder: str, span: tuple[dt.date, dt.date] = EXTRACT_SPAN) -> DataFrame:
    """The requests created in one week, in pages, from a feed stored by created day."""
    path = file_by_created_day(Warehouse.fresh(spark, "request_extract"), read_table(spark, folder, "request_feed"))
    return extract_days(spark, path, day_range(span))


__all__ = ["extract_request_days"]
