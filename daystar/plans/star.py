"""Star-schema jobs: dimension histories, fact builds, reloads and backfills.

The warehouse keeps five kinds of stored tables under one root folder:

* ``history/<dim>/<version>``: each dimension history is written to a new
  folder on every build, never over the folder a plan is reading;
* ``fact/arrests``: the arrest fact, partitioned by event day;
* ``latest/<dim>/<day>``: the latest row of each code, from which the next
  day's load goes on;
* ``releases/arrests``: what readers see of the fact, after its checks;
* ``reports/...``: quality reports.

Histories are always written before the facts that reference them.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daystar.functions.dates import as_day, event_day, instant, next_midnight
from daystar.operators import dimensions as dims
from daystar.operators.facts import enrich
from daystar.operators.writers import replace_partition, replace_partitions, replace_table, with_audit
from daystar.plans.settings import DIMENSIONS, LATEST_ROW_ORDER, DimensionSpec
from daystar.session import list_subfolders, new_run_folder, path_exists
from daystar.sources.feeds import ARREST_FACT_ATTRIBUTES, ARREST_FACT_SCHEMA, ARREST_FIELDS

LANDING_DAY = "_landing_day"


@dataclass(frozen=True)
class Warehouse:
    """Locations of the warehouse's stored tables under one root folder."""
    root: str

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> Warehouse:
        """A new, empty warehouse folder under the session's shared root."""
        return cls(new_run_folder(spark, label))

    def table(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    def new_version(self, *parts: str) -> str:
        """A folder for a new version of a table; names sort by creation time."""
        return self.table(*parts, f"v{time.time_ns():020d}")

    def latest_version(self, spark: SparkSession, *parts: str) -> str | None:
        versions = [v for v in list_subfolders(spark, self.table(*parts)) if v.startswith("v")]
        return self.table(*parts, versions[-1]) if versions else None

    @property
    def fact(self) -> str:
        return self.table("fact", "arrests")

    @property
    def releases(self) -> str:
        """Checked releases of the fact, for readers of other sessions."""
        return self.table("releases", "arrests")


def with_landing_day(rows: DataFrame) -> DataFrame:
    """Landed rows with their landing day parsed to a date."""
    return rows.withColumn(LANDING_DAY, as_day("partition_date"))


def daily_history(rows: DataFrame, spec: DimensionSpec, span: tuple[dt.date, dt.date],
                  order_by: Sequence[str] = LATEST_ROW_ORDER) -> DataFrame:
    """History of one dimension after daily snapshots over ``span`` (see
    ``replay_daily_history``); ``rows`` are landed arrest records."""
    return dims.replay_daily_history(
        with_landing_day(rows), spec.code, spec.desc, LANDING_DAY, order_by, span[0], span[1],
        id_name=spec.id_name, desc_name=spec.desc_name)


def versioned(history: DataFrame, spec: DimensionSpec) -> DataFrame:
    """History with surrogate keys and the current flag."""
    return dims.versioned_dimension(history, spec.id_name, spec.desc_name, spec.sk_name)


def write_dimension(spark: SparkSession, wh: Warehouse, dim: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Write a versioned dimension to a new folder and return it read back."""
    path = wh.new_version("history", spec.name)
    replace_table(dim, path)
    return spark.read.parquet(path)


def refresh_dimensions(spark: SparkSession, wh: Warehouse, rows: DataFrame, span: tuple[dt.date, dt.date],
                       order_by: Sequence[str] = LATEST_ROW_ORDER,
                       specs: Sequence[DimensionSpec] = DIMENSIONS) -> dict[str, DataFrame]:
    """Build, version and store every dimension; publish current views.

    Returns the stored dimensions by short name.  Views ``dim_<name>_current``
    expose the open versions without storing rows.
    """
    built = {}
    for spec in specs:
        dim = write_dimension(spark, wh, versioned(daily_history(rows, spec, span, order_by), spec), spec)
        dims.current_versions(dim).createOrReplaceTempView(f"{spec.model}_current")
        built[spec.name] = dim
    return built


def fact_rows(rows: DataFrame, span: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """Arrest records keyed by event day: ``partition_date`` becomes the date of
    ``arrest_date``; records without a valid one, or outside ``span``, drop."""
    staged = rows.select(*ARREST_FIELDS, event_day("arrest_date").alias("_event_day"))
    staged = staged.where(F.col("_event_day").isNotNull())
    if span is not None:
        staged = staged.where(F.col("_event_day").between(F.lit(span[0]), F.lit(span[1])))
    return staged.withColumnRenamed("_event_day", "partition_date")


def project_fact(enriched: DataFrame) -> DataFrame:
    """The fact's columns: natural and surrogate keys, attributes, event day."""
    return enriched.select(
        "arrest_key", "arrest_date", "pd_sk", "ky_sk",
        F.col("pd_cd").alias("pd_id"), F.col("ky_cd").alias("ky_id"),
        *ARREST_FACT_ATTRIBUTES, "partition_date")


def key_facts(facts: DataFrame, built: dict[str, DataFrame], at: Column | dt.datetime | None,
              specs: Sequence[DimensionSpec] = DIMENSIONS) -> DataFrame:
    """Attach every dimension's surrogate key to fact rows.

    ``at`` is the lookup instant (a column or fixed time), or None for the
    current versions.
    """
    lookups = [(built[s.name], s.code, s.id_name, s.sk_name) for s in specs]
    return project_fact(enrich(facts, lookups, at=at))


def as_of_event_day(facts: DataFrame, built: dict[str, DataFrame]) -> DataFrame:
    """Key each fact row to the versions valid when its day was loaded, the
    day after its event day."""
    return key_facts(facts, built, at=next_midnight("partition_date"))


def write_fact_days(spark: SparkSession, fact: DataFrame, path: str, days: Sequence[dt.date],
                    loaded_at: dt.datetime | None = None) -> None:
    """Replace the named days of the fact table with ``fact``'s rows for them.

    Days in ``fact`` are replaced through dynamic partition overwrite; named
    days without rows are cleared, so the table matches the batch exactly on
    those days.  Days not named stay untouched.
    """
    stored = with_audit(fact, loaded_at)
    existing = {name.split("=", 1)[1] for name in list_subfolders(spark, path) if name.startswith("partition_date=")}
    stale = [d for d in days if d.isoformat() in existing]
    # Only days already in the table can need clearing; on a first load the
    # extra pass over the batch's days is skipped.
    present = {r[0] for r in fact.select("partition_date").distinct().collect()} if stale else set()
    replace_partitions(stored, path, ["partition_date"])
    for day in stale:
        if day not in present:
            replace_partition(stored.limit(0), path, "partition_date", day)


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    """The fact table in its published column order.

    The schema is given, as a first load without rows leaves no file to read it from, or no table at all.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], ARREST_FACT_SCHEMA)
    return spark.read.schema(ARREST_FACT_SCHEMA).option("basePath", path).parquet(path)


def fact_orphan_rows(fact: DataFrame, built: dict[str, DataFrame],
                     specs: Sequence[DimensionSpec] = DIMENSIONS) -> DataFrame:
    """Fact rows with a surrogate key that its dimension does not hold, each once; missing keys are no orphans."""
    orphan = F.lit(False)
    for s in specs:
        known = built[s.name].select(F.col(s.sk_name).alias(f"_{s.sk_name}")).distinct()
        fact = fact.join(known, F.col(s.sk_name) == F.col(f"_{s.sk_name}"), "left")
        orphan = orphan | (F.col(s.sk_name).isNotNull() & F.col(f"_{s.sk_name}").isNull())
    return fact.where(orphan)


def day_range(span: tuple[dt.date, dt.date]) -> list[dt.date]:
    start, end = span
    return [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]


def backfill(spark: SparkSession, wh: Warehouse, rows: DataFrame, span: tuple[dt.date, dt.date],
             order_by: Sequence[str] = LATEST_ROW_ORDER, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Load the fact for every day of ``span`` in one set-based job.

    Histories are replayed for the span and written first; each event day d is
    then keyed to the versions valid at d+1 00:00:00, the time its daily load
    would have run.  The span's days are replaced in the fact table and span
    days without rows are cleared, so a rerun after a stop gives the same
    table, never doubled days.
    """
    built = refresh_dimensions(spark, wh, rows, span, order_by)
    fact = as_of_event_day(fact_rows(rows, span), built)
    write_fact_days(spark, fact, wh.fact, day_range(span), loaded_at)
    return read_fact(spark, wh.fact)


def reload_fact_day(spark: SparkSession, wh: Warehouse, rows: DataFrame, day: dt.date,
                    built: dict[str, DataFrame], loaded_at: dt.datetime | None = None) -> DataFrame:
    """Reload one day of the fact keyed to the current dimension versions.

    Only ``day`` is replaced; when no rows belong to it the day is cleared.
    """
    fact = key_facts(fact_rows(rows, (day, day)), built, at=None)
    write_fact_days(spark, fact, wh.fact, [day], loaded_at)
    return read_fact(spark, wh.fact)


def latest_through(spark: SparkSession, wh: Warehouse, rows: DataFrame, through: dt.date, spec: DimensionSpec,
                   order_by: Sequence[str] = LATEST_ROW_ORDER) -> DataFrame:
    """The latest row of each code among those landed through a day, stored for later days.

    Starts from what the last day before it has stored and reads only the
    landing days since then; a first load reads them all.  Loading a day again
    gives the same rows.  When a landing day is replaced that later loads have
    read, load the days from it on again, in order.
    """
    folder = wh.table("latest", spec.name)
    stored = [name for name in list_subfolders(spark, folder) if name.startswith("day=")
              and name < f"day={through}" and path_exists(spark, f"{folder}/{name}/_SUCCESS")]
    day = F.col("partition_date").cast("string")
    fresh = rows.where(day <= through.isoformat())
    if stored:
        fresh = fresh.where(day > stored[-1].removeprefix("day="))
    fresh = fresh.select(spec.code, spec.desc, *order_by)
    if stored:
        fresh = fresh.unionByName(spark.read.parquet(f"{folder}/{stored[-1]}").select(*fresh.columns))
    latest = dims.latest_by_day(fresh.withColumn(LANDING_DAY, F.lit(through)), spec.code, spec.desc, LANDING_DAY, order_by)
    replace_table(latest, f"{folder}/day={through}")
    return spark.read.parquet(f"{folder}/day={through}")


def snapshot_dimensions(spark: SparkSession, wh: Warehouse, rows: DataFrame, through: dt.date,
                        run_ts: dt.datetime, order_by: Sequence[str] = LATEST_ROW_ORDER,
                        specs: Sequence[DimensionSpec] = DIMENSIONS) -> dict[str, DataFrame]:
    """One daily snapshot step of every dimension, on top of its stored history.

    The source is each code's latest description among rows landed through
    ``through``, found by ``latest_through``; the step runs at ``run_ts``.  The previous history is the
    newest version folder (none on a first load); the new history goes to a
    new folder and is returned, versioned, by short name.
    """
    built = {}
    for spec in specs:
        latest = latest_through(spark, wh, rows, through, spec, order_by)
        source = latest.select(F.col(spec.code).alias(spec.id_name), F.col(spec.desc).alias(spec.desc_name))
        previous = wh.latest_version(spark, "history", spec.name)
        history = None
        if previous:
            history = spark.read.parquet(previous).select(spec.id_name, spec.desc_name, "valid_from", "valid_to")
        # The source is grouped by non-NULL code, so it is valid by construction.
        step = dims.snapshot(history, source, spec.id_name, [spec.desc_name],
                             instant(run_ts), validate=False)
        built[spec.name] = write_dimension(spark, wh, versioned(step, spec), spec)
        dims.current_versions(built[spec.name]).createOrReplaceTempView(f"{spec.model}_current")
    return built


def load_star_day(spark: SparkSession, wh: Warehouse, rows: DataFrame, day: dt.date, run_ts: dt.datetime,
                  order_by: Sequence[str] = LATEST_ROW_ORDER) -> dict[str, DataFrame]:
    """The daily star load of ``day``: snapshot both dimensions, then write the
    fact rows whose event day is ``day`` keyed to the current versions.

    Histories are written before the fact; only ``day`` of the fact table is
    replaced (cleared when it has no rows).  Returns the built dimensions.
    """
    built = snapshot_dimensions(spark, wh, rows, day, run_ts, order_by)
    fact = key_facts(fact_rows(rows, (day, day)), built, at=None)
    write_fact_days(spark, fact, wh.fact, [day], loaded_at=run_ts)
    return built
