"""Named queries over landing: raw pages, landed feeds, staging and run logs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daystar.functions.dates import as_day, closed_day_bounds, event_day, instant, is_valid_iso_datetime
from daystar.operators.staging import (
    ARREST_STAGE_RENAMES,
    arrests_of_event_day,
    increment,
    stage_arrests,
    stage_requests,
)
from daystar.operators.writers import (
    append_following,
    append_increment,
    ensure_table,
    read_growing,
    read_stored,
    reload,
    replace_partition,
    replace_partitions,
    replace_table,
    with_audit,
)
from daystar.operators.schema import align_to
from daystar.operators.state import latest_per_key
from daystar.plans.landing import arrest_batch, land_arrest_pages, land_request_pages
from daystar.plans.settings import CURRENT_SPAN, DAILY_JOBS
from daystar.plans.star import Warehouse
from daystar.session import list_subfolders
from daystar.sources import payloads as pg
from daystar.sources.feeds import (
    ARREST_FIELDS,
    ARREST_LANDED_SCHEMA,
    REQUEST_FIELDS,
    REQUEST_PAGE_FIELD_TYPES,
    read_table,
)
from daystar.sources.routing import route_by_year


def _payloads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_payloads")


def _span_days(spark: SparkSession, span: tuple[dt.date, dt.date]) -> DataFrame:
    """One row per day of ``span`` (a list bounded by the span's length)."""
    return spark.range(1).select(F.explode(F.sequence(F.lit(span[0]), F.lit(span[1]))).alias("partition_date"))


# ---------------------------------------------------------------- raw pages

def land_arrest_days(spark: SparkSession, folder: str) -> DataFrame:
    """Land the arrest feed's JSON pages into the day-partitioned landing table;
    days with an unreadable counting page write nothing."""
    wh = Warehouse.fresh(spark, "arrest_landing")
    path, _ = land_arrest_pages(spark, wh, _payloads(spark, folder))
    return spark.read.schema(ARREST_LANDED_SCHEMA).parquet(path).select(*ARREST_FIELDS, "partition_date")


def land_request_days(spark: SparkSession, folder: str) -> DataFrame:
    """Land the request feed's CSV pages and add each loaded day to the staged
    request table, replacing that day on reruns."""
    wh = Warehouse.fresh(spark, "request_landing")
    staged, _ = land_request_pages(spark, wh, _payloads(spark, folder))
    return read_stored(spark, staged).select(*[n for n, _ in REQUEST_PAGE_FIELD_TYPES], "partition_date")


def malformed_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Counting attempts whose body cannot be read, to quarantine and refetch."""
    counting = pg.counting_attempts(_payloads(spark, folder)).where(F.col("body").isNotNull())
    readable = (F.when(F.col("feed") == pg.ARRESTS, pg.arrest_page_readable(F.col("body")))
                .when(F.col("feed") == pg.REQUESTS, pg.request_page_readable(F.col("body")))
                .otherwise(F.lit(True)))
    return counting.where(~readable).select("payload_id", "feed", "partition_key", "page_offset", "requested_at")


def page_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """Every requested page: attempts, the attempt that counts, last status."""
    return pg.page_attempts(_payloads(spark, folder)).select(
        "feed", "partition_key", "page_offset", F.col("attempts").cast("bigint"),
        "counting_payload_id", "last_status")


def page_load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed and requested day: records its counting pages deliver and
    whether the day loads, is skipped as empty, or fails."""
    payloads = _payloads(spark, folder)
    counting = pg.counting_attempts(payloads)
    arrests = (pg.read_arrest_pages(counting.where(F.col("feed") == pg.ARRESTS))
               .select("feed", "partition_key", F.size("records").alias("_n"), "readable"))
    requests = (pg.read_request_pages(counting.where(F.col("feed") == pg.REQUESTS), REQUEST_PAGE_FIELD_TYPES)
                .select("feed", "partition_key", F.size("rows").alias("_n"), F.lit(True).alias("readable")))
    per_day = (arrests.unionByName(requests).groupBy("feed", "partition_key")
               .agg(F.sum("_n").alias("_n"), F.bool_and("readable").alias("_ok")))
    days = payloads.select("feed", "partition_key").distinct().join(per_day, ["feed", "partition_key"], "left")
    ok = F.coalesce("_ok", F.lit(True))
    n = F.when(ok, F.coalesce("_n", F.lit(0))).otherwise(F.lit(0)).cast("bigint")
    status = F.when(~ok, "failed").when(n == 0, "skipped_no_data").otherwise("loaded")
    return days.select("feed", "partition_key", n.alias("records_processed"), status.alias("status"))


# Days reloaded from fresh pages.
RELOAD_SPAN = (dt.date(2025, 7, 1), dt.date(2025, 7, 7))


def replace_loaded_days(spark: SparkSession, folder: str, span: tuple[dt.date, dt.date] = RELOAD_SPAN) -> DataFrame:
    """Reload some days of the landing table from fresh arrest pages.

    The landed feed is the existing table; the pages of ``span`` replace the
    days they have records for, every other day is kept, and the per-day
    report (records processed, skipped empty days) is stored.
    """
    wh = Warehouse.fresh(spark, "reload_days")
    path = wh.table("raw", "arrests")
    existing = read_table(spark, folder, "arrest_feed").withColumn("partition_date", as_day("partition_date"))
    replace_table(existing, path, ["partition_date"])
    payloads = _payloads(spark, folder).where(
        as_day("partition_key").between(F.lit(span[0]), F.lit(span[1])))
    records, report = arrest_batch(wh, payloads, with_fetch_time=True)
    replace_partitions(records, path, ["partition_date"])
    replace_table(report, wh.table("reports", "arrest_reload"))
    return read_stored(spark, path).select(*ARREST_FIELDS, "partition_date", "fetched_at")


# ---------------------------------------------------------------- landed feeds

AS_OF = dt.date(2025, 7, 31)


def route_arrests_by_year(spark: SparkSession, folder: str, as_of: dt.date = AS_OF,
                          days: list[dt.date] | None = None) -> DataFrame:
    """Archive rows of earlier years and current-feed rows of the as-of year,
    in the current layout, of all days or of ``days``; asking for a day in a
    later year is refused."""
    current = read_table(spark, folder, "arrest_feed").drop("fetched_at")
    archive = read_table(spark, folder, "arrest_archive")
    return route_by_year(archive, current, as_of, days=days).select(
        *ARREST_FIELDS, as_day("partition_date").alias("partition_date"))


def sync_archive_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Archive rows in the current feed's schema, matched by column name."""
    current = read_table(spark, folder, "arrest_feed")
    return align_to(read_table(spark, folder, "arrest_archive"), current.schema)


def invalid_arrest_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Landed arrest rows whose arrest date is missing or not a real date."""
    parts = []
    for feed, table in (("current", "arrest_feed"), ("archive", "arrest_archive")):
        rows = read_table(spark, folder, table)
        parts.append(rows.where(~is_valid_iso_datetime("arrest_date"))
                     .select(F.lit(feed).alias("feed"), "arrest_key", "partition_date", "arrest_date"))
    return parts[0].unionByName(parts[1])


def day_coverage(spark: SparkSession, folder: str, span: tuple[dt.date, dt.date] = CURRENT_SPAN) -> DataFrame:
    """Rows per feed and day of the span, and which days are missing."""
    days = _span_days(spark, span)
    parts = []
    for feed, table in (("arrests", "arrest_feed"), ("requests", "request_feed")):
        counts = (read_table(spark, folder, table).groupBy(as_day("partition_date").alias("partition_date"))
                  .agg(F.count(F.lit(1)).alias("records")))
        parts.append(days.join(counts, "partition_date", "left").select(
            F.lit(feed).alias("feed"), "partition_date", F.coalesce("records", F.lit(0)).cast("bigint").alias("records")))
    out = parts[0].unionByName(parts[1])
    return out.withColumn("status", F.when(F.col("records") > 0, "loaded").otherwise("missing"))


def days_to_rerun(spark: SparkSession, folder: str, span: tuple[dt.date, dt.date] = CURRENT_SPAN) -> DataFrame:
    """Days each daily job must run again: latest run not successful, or none."""
    runs = read_table(spark, folder, "load_runs")
    latest = (runs.withColumn("_n", F.row_number().over(
        Window.partitionBy("job_name", "partition_key").orderBy(F.col("run_ts").desc(), F.col("run_id").desc())))
        .where("_n = 1").select("job_name", "partition_key", F.col("status").alias("last_status"),
                                F.col("run_id").alias("last_run_id")))
    grid = _span_days(spark, span).select(
        F.explode(F.array(*[F.lit(j) for j in DAILY_JOBS])).alias("job_name"),
        F.date_format("partition_date", "yyyy-MM-dd").alias("partition_key"))
    return (grid.join(latest, ["job_name", "partition_key"], "left")
            .where(F.col("last_status").isNull() | (F.col("last_status") != "SUCCESS")))


def late_arrest_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing day, rows belonging to an earlier event day and the largest lag."""
    rows = read_table(spark, folder, "arrest_feed").select(
        as_day("partition_date").alias("partition_date"), event_day("arrest_date").alias("_event"))
    late = rows.where(F.col("_event") < F.col("partition_date"))
    return late.groupBy("partition_date").agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.max(F.datediff("partition_date", "_event")).cast("int").alias("max_lag_days"))


def duplicate_landed_arrests(spark: SparkSession, folder: str) -> DataFrame:
    """Arrest records delivered more than once within one fetch."""
    return (read_table(spark, folder, "arrest_feed").groupBy("arrest_key", "fetched_at")
            .agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1))


def request_key_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Requests landed more than once, with their number of distinct fetches."""
    return (read_table(spark, folder, "request_feed").groupBy("unique_key")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("fetched_at").alias("fetches"))
            .where(F.col("rows") > 1))


# ---------------------------------------------------------------- staging

STAGE_DAY = dt.date(2025, 7, 15)


def stage_arrest_day(spark: SparkSession, folder: str, day: dt.date = STAGE_DAY) -> DataFrame:
    """Stage one event day of arrests: the staged table is emptied and
    refilled with the day, keeping its own columns, with audit columns."""
    wh = Warehouse.fresh(spark, "stage_arrests")
    staged = with_audit(stage_arrests(arrests_of_event_day(read_table(spark, folder, "arrest_feed"), day)))
    path = wh.table("staging", "arrests")
    ensure_table(spark, staged, path)
    reload(staged, path)
    return spark.read.parquet(path).drop("_loaded_at", "_loaded_by")


def stage_request_day(spark: SparkSession, folder: str, day: dt.date = STAGE_DAY) -> DataFrame:
    """Replace one landed day in the staged request table; other days are neither read nor written."""
    wh = Warehouse.fresh(spark, "stage_requests")
    path = wh.table("staging", "requests")
    staged = with_audit(stage_requests(increment(read_table(spark, folder, "request_feed"), day, incremental=True)))
    ensure_table(spark, staged, path, ["partition_date"])
    replace_partition(staged, path, "partition_date", day)
    table = read_stored(spark, path)
    return table.where(F.col("partition_date") == F.lit(day)).select(*REQUEST_FIELDS, "partition_date")


def stage_requests_append(spark: SparkSession, folder: str) -> DataFrame:
    """The staged request table built by appending landed rows, duplicates kept.

    The first run appends every landed row; later runs would append one day
    each.
    """
    wh = Warehouse.fresh(spark, "append_requests")
    path = wh.table("staging", "requests")
    append_increment(with_audit(stage_requests(read_table(spark, folder, "request_feed"))), path, ["partition_date"])
    return read_stored(spark, path).select(*REQUEST_FIELDS, "partition_date")


def extend_staged_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Grow the staged request table over many runs while the feed's columns change.

    The table starts with the days landed from pages, in the pages' columns;
    each later run appends one landed day of the full feed, reading that day's
    files alone, and the table follows the feed's columns.  Nothing is deduplicated.
    """
    path = Warehouse.fresh(spark, "growing_requests").table("staging", "requests")
    append_following(with_audit(land_request_days(spark, folder)), path, ["partition_date"])
    landed = Warehouse.fresh(spark, "landed_requests").table("raw", "requests")
    replace_table(read_table(spark, folder, "request_feed"), landed, ["partition_date"])
    feed = read_stored(spark, landed)
    append_following(with_audit(stage_requests(feed.limit(0))), path, ["partition_date"])  # also where no day landed
    for day in [name.split("=")[1] for name in list_subfolders(spark, landed) if "=" in name]:
        append_following(with_audit(stage_requests(increment(feed, day, incremental=True))), path, ["partition_date"])
    return read_growing(spark, path).select(*REQUEST_FIELDS, "partition_date")


def reload_fixed_stage(spark: SparkSession, folder: str, day: dt.date = STAGE_DAY) -> DataFrame:
    """Refill a staged table made in the archive's columns with one event day of
    the current feed; the table keeps its own columns."""
    path = Warehouse.fresh(spark, "fixed_stage").table("staging", "arrests")
    archive = read_table(spark, folder, "arrest_archive").drop("partition_date", "fetched_at")
    replace_table(with_audit(archive.withColumnsRenamed(ARREST_STAGE_RENAMES)), path)
    reload(with_audit(stage_arrests(arrests_of_event_day(read_table(spark, folder, "arrest_feed"), day))), path)
    return spark.read.parquet(path).drop("_loaded_at", "_loaded_by")


WINDOW_DAY = dt.date(2025, 7, 15)


def request_day_windows(spark: SparkSession, folder: str, day: dt.date = WINDOW_DAY) -> DataFrame:
    """Requests created on a day, flagged by the closed fetch window (ending at
    23:59:59) and the half-open day window."""
    rows = read_table(spark, folder, "request_feed")
    created = F.try_to_timestamp(F.col("created_date"), F.lit("yyyy-MM-dd'T'HH:mm:ss.SSS")).cast("timestamp_ntz")
    start, end = instant(day), instant(day + dt.timedelta(days=1))
    closed = [F.to_timestamp_ntz(bound) for bound in closed_day_bounds(F.lit(day.isoformat()))]
    in_day = rows.withColumn("_created", created).where((F.col("_created") >= start) & (F.col("_created") < end))
    return in_day.select(
        "unique_key", "created_date", as_day("partition_date").alias("partition_date"),
        F.col("_created").between(*closed).alias("in_closed_window"),
        F.lit(True).alias("in_half_open_window"))


def upsert_request_state(spark: SparkSession, folder: str) -> DataFrame:
    """Current state of each request: its newest fetch, stored as a table."""
    wh = Warehouse.fresh(spark, "request_state")
    rows = read_table(spark, folder, "request_feed").withColumn("partition_date", as_day("partition_date"))
    state = latest_per_key(rows.select(*REQUEST_FIELDS, "partition_date", "fetched_at"), "unique_key", "fetched_at")
    path = wh.table("state", "requests")
    replace_table(state, path)
    return spark.read.parquet(path)


__all__ = [
    "land_arrest_days", "land_request_days", "malformed_pages", "page_attempts", "page_load_report",
    "replace_loaded_days", "route_arrests_by_year", "sync_archive_schema", "invalid_arrest_dates",
    "day_coverage", "days_to_rerun", "late_arrest_rows", "duplicate_landed_arrests", "request_key_duplicates",
    "extend_staged_requests", "reload_fixed_stage", "stage_arrest_day", "stage_request_day", "stage_requests_append", "request_day_windows",
    "upsert_request_state",
]
