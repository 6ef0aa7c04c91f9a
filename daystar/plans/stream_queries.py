"""Named queries fed by Structured Streaming over the landed feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daystar.functions.dates import as_day
from daystar.plans.settings import CURRENT_SPAN
from daystar.plans.star import Warehouse, read_fact
from daystar.sources.feeds import ARREST_FIELDS, REQUEST_FIELDS
from daystar.streaming import fact_day_stream, land_stream, read_state, upsert_stream


def _source(folder: str, table: str) -> str:
    """The path of one table for a stream.

    A table is a single file or a folder of part files.  Streams read folders
    only; a pattern that matches the table's name alone serves both.
    """
    return f"{folder.rstrip('/')}/{table}.parque[t]"


def _day_as_date(df: DataFrame) -> DataFrame:
    return df.withColumn("partition_date", as_day("partition_date"))


def stream_land_arrests(spark: SparkSession, folder: str) -> DataFrame:
    """Land arrest records read as a stream into the day-partitioned landing
    table; progress is saved, so a restart neither loses nor doubles rows."""
    wh = Warehouse.fresh(spark, "arrest_stream")
    source = _source(folder, "arrest_feed")
    target = wh.table("raw", "arrests")
    landed = spark.read.parquet(source)
    land_stream(spark, source, landed.schema, target, wh.table("checkpoints", "arrests"), transform=_day_as_date)
    return spark.read.schema(_day_as_date(landed).schema).parquet(target).select(*ARREST_FIELDS, "partition_date", "fetched_at")


def stream_land_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Land service requests read as a stream into the day-partitioned staged
    table, exactly once across restarts."""
    wh = Warehouse.fresh(spark, "request_stream")
    source = _source(folder, "request_feed")
    target = wh.table("staging", "requests")
    landed = spark.read.parquet(source)
    land_stream(spark, source, landed.schema, target, wh.table("checkpoints", "requests"), transform=_day_as_date)
    return spark.read.schema(_day_as_date(landed).schema).parquet(target).select(*REQUEST_FIELDS, "partition_date", "fetched_at")


def stream_request_state(spark: SparkSession, folder: str) -> DataFrame:
    """Current state of each request maintained from the request feed read as
    a stream: the newest fetch per request, late rows never winning."""
    wh = Warehouse.fresh(spark, "request_state_stream")
    source = _source(folder, "request_feed")
    root = wh.table("state", "requests")
    columns = [*REQUEST_FIELDS, "partition_date", "fetched_at"]
    upsert_stream(spark, source, spark.read.parquet(source).schema, root, wh.table("checkpoints", "state"),
                  "unique_key", "fetched_at", transform=lambda df: _day_as_date(df).select(*columns))
    state = read_state(spark, root)
    if state is None:
        state = _day_as_date(spark.read.parquet(source)).limit(0)
    return state.select(*columns)


def stream_fact_days(spark: SparkSession, folder: str) -> DataFrame:
    """The arrest fact fed from landed rows read as a stream, each batch
    rebuilding the fact days it touches."""
    wh = Warehouse.fresh(spark, "fact_stream")
    source = _source(folder, "arrest_feed")
    fact_day_stream(spark, source, spark.read.parquet(source).schema, wh, wh.table("checkpoints", "fact"),
                    CURRENT_SPAN)
    return read_fact(spark, wh.fact)


__all__ = ["stream_land_arrests", "stream_land_requests", "stream_request_state", "stream_fact_days"]
