"""Stream runners: landing, keyed-state upserts and fact-day rebuilds."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daystar.functions.dates import event_day, next_midnight
from daystar.operators.dimensions import latest_by_day
from daystar.operators.state import merge_latest
from daystar.operators.writers import replace_partitions, replace_table
from daystar.plans.settings import DIMENSIONS, LATEST_ROW_ORDER, DimensionSpec
from daystar.plans.star import (
    Warehouse,
    as_of_event_day,
    daily_history,
    versioned,
    write_fact_days,
)
from daystar.session import list_subfolders, path_exists
from daystar.sources.feeds import ARREST_FIELDS

BATCH_COLUMN = "_batch"
PART_COLUMN = "_part"

# Parts of a keyed state.  Fixed for the life of a state: keys keep their part.
STATE_PARTS = 64


def _reader(spark: SparkSession, source: str, schema: T.StructType, files_per_trigger: int | None):
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


def land_stream(spark: SparkSession, source: str, schema: T.StructType, target: str, checkpoint: str,
                transform: Callable[[DataFrame], DataFrame] = lambda df: df,
                partition_by: Sequence[str] = ("partition_date",),
                files_per_trigger: int | None = None) -> None:
    """Land every Parquet file that ``source`` (a path or pattern) matches into ``target`` and stop.

    Runs with ``availableNow``: all input present at start is processed in
    micro-batches, then the query ends.  Rerunning with the same checkpoint
    after a stop continues where it left off; the file sink's commit log
    keeps every row exactly once.
    """
    stream = transform(_reader(spark, source, schema, files_per_trigger))
    query = (stream.writeStream.format("parquet").option("checkpointLocation", checkpoint)
             .partitionBy(*partition_by).trigger(availableNow=True).start(target))
    query.awaitTermination()


def _epoch_folder(root: str, epoch: int) -> str:
    return f"{root.rstrip('/')}/epoch={epoch:020d}"


def _newest_parts(spark: SparkSession, root: str, before: int | None = None) -> dict[str, str]:
    """The newest complete folder of each part of the state (optionally older than batch ``before``)."""
    newest: dict[str, str] = {}
    for name in reversed([n for n in list_subfolders(spark, root) if n.startswith("epoch=")]):
        folder = f"{root.rstrip('/')}/{name}"
        if (before is None or int(name.split("=", 1)[1]) < before) and path_exists(spark, f"{folder}/_SUCCESS"):
            for part in list_subfolders(spark, folder):
                newest.setdefault(part, f"{folder}/{part}")
        if len(newest) == STATE_PARTS:
            break
    return newest


def read_state(spark: SparkSession, root: str) -> DataFrame | None:
    """The state that ``upsert_stream`` keeps under ``root``; None before its first row."""
    parts = _newest_parts(spark, root)
    return spark.read.parquet(*parts.values()) if parts else None


def upsert_stream(spark: SparkSession, source: str, schema: T.StructType, state_root: str, checkpoint: str,
                  key: str, order_col: str, transform: Callable[[DataFrame], DataFrame] = lambda df: df,
                  files_per_trigger: int | None = None) -> None:
    """Maintain the newest row per ``key`` from a stream of rows.

    The state is split into parts by a hash of the key.  Each micro-batch is
    merged with the parts its keys fall in, as earlier batches left them, and
    only these are written, to a folder named after the batch id.  A batch
    replayed after a failure reads the same previous parts and rewrites the
    same folder, and the merge keeps the greatest ``order_col`` per key, so
    late rows never replace newer ones and no batch counts twice.
    """
    part = F.pmod(F.xxhash64(key), F.lit(STATE_PARTS)).alias(PART_COLUMN)

    def merge(batch: DataFrame, epoch: int) -> None:
        rows = transform(batch)
        touched = [f"{PART_COLUMN}={r[0]}" for r in rows.select(part).distinct().collect()]
        stored = _newest_parts(spark, state_root, before=epoch)
        previous = [stored[name] for name in touched if name in stored]
        merged = merge_latest(spark.read.parquet(*previous) if previous else None, rows, key, order_col)
        replace_table(merged.select("*", part), _epoch_folder(state_root, epoch), [PART_COLUMN])

    stream = _reader(spark, source, schema, files_per_trigger)
    query = (stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def rekeyed_days(days: DataFrame, old: DataFrame, new: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Event days on which a code has another key in the ``new`` history than in the ``old`` one.

    ``days`` holds the codes and event days of the fact (the code's column named
    as in the dimension, and ``_event_day``).  A version's key names its code and
    start, so a version in both histories can differ by its end alone.
    """
    far = F.lit("9999-12-31 00:00:00").cast("timestamp_ntz")
    ends = lambda dim: dim.select(spec.id_name, spec.sk_name, "valid_from", F.coalesce("valid_to", far).alias("_end"))
    both = [spec.id_name, spec.sk_name, "valid_from"]
    versions = ends(old).join(ends(new).withColumnRenamed("_end", "_new_end"), both, "full_outer")
    in_both = F.col("_end").isNotNull() & F.col("_new_end").isNotNull()
    spans = versions.select(
        spec.id_name, F.when(in_both, F.least("_end", "_new_end")).otherwise(F.col("valid_from")).alias("_from"),
        F.greatest("_end", "_new_end").alias("_to")).where("_from < _to")
    keyed_at = next_midnight("_event_day")
    return days.join(spans, spec.id_name).where((keyed_at >= F.col("_from")) & (keyed_at < F.col("_to"))).select(
        "_event_day").distinct()


def fact_day_stream(spark: SparkSession, source: str, schema: T.StructType, wh: Warehouse, checkpoint: str,
                    span: tuple[dt.date, dt.date], order_by: Sequence[str] = LATEST_ROW_ORDER,
                    files_per_trigger: int | None = None) -> None:
    """Feed the arrest star from landed rows read as a stream.

    Each micro-batch is appended to the landing table (``raw/arrests``, by
    landing day) and to staged arrests by event day (``staging/arrests_by_day``),
    both under the batch id so a replay rewrites rather than doubles.  Of each
    offence code it also stores the latest row a landing day (``state``) and the
    event days it occurs on (``state_days``).  Histories are replayed from these
    rows, not from everything landed, and compared with those that the batch
    before left.  Only the event days of the batch's rows and the days on which
    a code's key has changed are rebuilt; ``reports/rebuilt_days`` lists them.
    """
    landing = wh.table("raw", "arrests")
    staged = wh.table("staging", "arrests_by_day")

    def rebuild(batch: DataFrame, epoch: int) -> None:
        rows = batch.withColumn(BATCH_COLUMN, F.lit(epoch))
        replace_partitions(rows, landing, ["partition_date", BATCH_COLUMN])
        by_day = rows.withColumn("_event_day", event_day("arrest_date")).where(F.col("_event_day").isNotNull())
        replace_partitions(by_day, staged, ["_event_day", BATCH_COLUMN])
        touched = {r[0] for r in by_day.select("_event_day").distinct().collect()}
        built = {}
        for s in DIMENSIONS:
            state, days = wh.table("state", s.name), wh.table("state_days", s.name)
            replace_table(latest_by_day(batch, s.code, s.desc, "partition_date", order_by), f"{state}/{BATCH_COLUMN}={epoch}")
            replace_table(by_day.select(F.col(s.code).alias(s.id_name), "_event_day").distinct(), f"{days}/{BATCH_COLUMN}={epoch}")
            before = [v for v in list_subfolders(spark, wh.table("history", s.name)) if v < f"v{epoch:020d}"]
            path = wh.table("history", s.name, f"v{epoch:020d}")
            replace_table(versioned(daily_history(spark.read.parquet(state), s, span, order_by), s), path)
            built[s.name] = spark.read.parquet(path)
            if before:
                old = spark.read.parquet(wh.table("history", s.name, before[-1]))
                touched |= {r[0] for r in rekeyed_days(spark.read.parquet(days), old, built[s.name], s).collect()}
        touched = sorted(d for d in touched if span[0] <= d <= span[1])
        replace_table(spark.createDataFrame([(d,) for d in touched], "day date"),
                      f"{wh.table('reports', 'rebuilt_days')}/{BATCH_COLUMN}={epoch}")
        if touched:
            day_rows = (spark.read.parquet(staged).where(F.col("_event_day").isin(touched))
                        .select(*ARREST_FIELDS, F.col("_event_day").alias("partition_date")))
            write_fact_days(spark, as_of_event_day(day_rows, built), wh.fact, touched)

    stream = _reader(spark, source, schema, files_per_trigger)
    query = (stream.writeStream.foreachBatch(rebuild).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
