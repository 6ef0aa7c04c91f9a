"""Named queries over the offence dimensions.

Each query takes a session and the folder of landed tables, builds what it
needs with the operators, stores tables where its job stores them, and
returns the result as a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daystar.functions.dates import instant, next_midnight
from daystar.operators import dimensions as dims
from daystar.operators.writers import publish_view, replace_table, with_audit
from daystar.plans.settings import CURRENT_SPAN, DIMENSIONS, KY, LATEST_ROW_ORDER, PD, DimensionSpec
from daystar.plans.star import (
    LANDING_DAY,
    Warehouse,
    daily_history,
    refresh_dimensions,
    versioned,
    with_landing_day,
    write_dimension,
)
from daystar.sources.feeds import read_table

DIM_COLUMNS = ("valid_from", "valid_to", "is_current")


def _arrests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "arrest_feed")


def _dimension_columns(spec: DimensionSpec) -> list[str]:
    return [spec.sk_name, spec.id_name, spec.desc_name, *DIM_COLUMNS]


def build_dimension(spark: SparkSession, folder: str, spec: DimensionSpec) -> DataFrame:
    """Rebuild one versioned dimension from all landed arrests and store it."""
    wh = Warehouse.fresh(spark, spec.model)
    dim = versioned(daily_history(_arrests(spark, folder), spec, CURRENT_SPAN), spec)
    return write_dimension(spark, wh, dim, spec).select(*_dimension_columns(spec))


def versioned_pd_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every detailed offence code, with key, interval and flag."""
    return build_dimension(spark, folder, PD)


def versioned_ky_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every offence category, with key, interval and flag."""
    return build_dimension(spark, folder, KY)


def current_dimension(spark: SparkSession, folder: str, spec: DimensionSpec) -> DataFrame:
    """The open version of every code, published as a view over the stored history."""
    dim = build_dimension(spark, folder, spec)
    return publish_view(dims.current_versions(dim), f"{spec.model}_current")


def current_pd_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """View ``dim_pd_current``: the open version of each detailed offence code."""
    return current_dimension(spark, folder, PD)


def current_ky_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """View ``dim_ky_current``: the open version of each offence category."""
    return current_dimension(spark, folder, KY)


def history_by_day(spark: SparkSession, folder: str, spec: DimensionSpec) -> DataFrame:
    hist = daily_history(_arrests(spark, folder), spec, CURRENT_SPAN)
    return hist.select(spec.id_name, spec.desc_name, "valid_from", "valid_to")


def pd_history_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Full version history of each detailed offence code after daily snapshots."""
    return history_by_day(spark, folder, PD)


def ky_history_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Full version history of each offence category after daily snapshots."""
    return history_by_day(spark, folder, KY)


def snapshot_close_missing(spark: SparkSession, folder: str) -> DataFrame:
    """pd history when each day's snapshot sees only that day's batch and
    closes codes absent from it (the documented hard-delete behaviour)."""
    rows = with_landing_day(_arrests(spark, folder))
    hist = dims.replay_batch_history(rows, PD.code, PD.desc, LANDING_DAY, LATEST_ROW_ORDER,
                                     CURRENT_SPAN[0], CURRENT_SPAN[1], PD.id_name, PD.desc_name)
    return hist.select(PD.id_name, PD.desc_name, "valid_from", "valid_to")


def pd_description_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Each change of a detailed offence code's description and when it took effect."""
    hist = daily_history(_arrests(spark, folder), PD, CURRENT_SPAN)
    return dims.description_changes(hist, PD.id_name, PD.desc_name)


# Moment at which the as-of view of the pd dimension is taken.
PD_AS_OF = dt.datetime(2025, 7, 1, 12, 0, 0)


def pd_dimension_as_of(spark: SparkSession, folder: str, at: dt.datetime = PD_AS_OF) -> DataFrame:
    """The detailed offence dimension as it stood at ``at``."""
    dim = versioned(daily_history(_arrests(spark, folder), PD, CURRENT_SPAN), PD)
    return dims.versions_valid_at(dim, at).select(PD.sk_name, PD.id_name, PD.desc_name)


def stage_pairs(spark: SparkSession, folder: str, spec: DimensionSpec) -> DataFrame:
    """Rebuild the staged dimension: distinct (code, description) pairs with audit columns."""
    wh = Warehouse.fresh(spark, f"stg_{spec.name}")
    pairs = dims.extract_pairs(_arrests(spark, folder), spec.code, spec.desc, spec.id_name, spec.desc_name)
    path = wh.table("staging", f"stg_dim_{spec.name}")
    replace_table(with_audit(pairs), path)
    return spark.read.parquet(path).select(spec.id_name, spec.desc_name)


def stage_pd_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Staged pd dimension: distinct (pd_cd, pd_desc) pairs of rows with a code."""
    return stage_pairs(spark, folder, PD)


def stage_ky_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Staged ky dimension: distinct (ky_cd, ofns_desc) pairs of rows with a code."""
    return stage_pairs(spark, folder, KY)


def latest_pd_description(spark: SparkSession, folder: str) -> DataFrame:
    """Each pd code with the description of its most recently landed row."""
    return dims.latest_description(_arrests(spark, folder), PD.code, PD.desc, LATEST_ROW_ORDER,
                                   PD.id_name, PD.desc_name)


def latest_ky_description(spark: SparkSession, folder: str) -> DataFrame:
    """Each ky code with the description of its most recently landed row."""
    return dims.latest_description(_arrests(spark, folder), KY.code, KY.desc, LATEST_ROW_ORDER,
                                   KY.id_name, KY.desc_name)


# The single snapshot step: history as of the end of June, then July's source.
STEP_HISTORY_THROUGH = dt.date(2025, 6, 30)
STEP_SOURCE_THROUGH = dt.date(2025, 7, 30)


def snapshot_pd_step(spark: SparkSession, folder: str) -> DataFrame:
    """Apply one type-2 snapshot of pd codes to a stored history.

    The existing history is a first snapshot of the codes landed through
    ``STEP_HISTORY_THROUGH``; the step's source is the latest description of
    each code landed through ``STEP_SOURCE_THROUGH``.  The new history goes to
    a new folder.
    """
    wh = Warehouse.fresh(spark, "pd_step")
    rows = with_landing_day(_arrests(spark, folder))

    def source_through(day: dt.date) -> DataFrame:
        return dims.latest_description(rows.where(F.col(LANDING_DAY) <= F.lit(day)), PD.code, PD.desc,
                                       LATEST_ROW_ORDER, PD.id_name, PD.desc_name)

    first = dims.snapshot(None, source_through(STEP_HISTORY_THROUGH), PD.id_name, [PD.desc_name],
                          instant(STEP_HISTORY_THROUGH + dt.timedelta(days=1)))
    before = wh.new_version("history", "pd")
    replace_table(first, before)
    step = dims.snapshot(spark.read.parquet(before), source_through(STEP_SOURCE_THROUGH), PD.id_name,
                         [PD.desc_name], next_midnight(F.lit(STEP_SOURCE_THROUGH)))
    after = wh.new_version("history", "pd")
    replace_table(step, after)
    return spark.read.parquet(after).select(PD.id_name, PD.desc_name, "valid_from", "valid_to")


def refresh_offence_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Both offence dimensions as stored versioned histories, in one table.

    Each history is written to a new folder and current views are published.
    """
    wh = Warehouse.fresh(spark, "dimensions")
    built = refresh_dimensions(spark, wh, _arrests(spark, folder), CURRENT_SPAN)
    parts = [built[s.name].select(
        F.lit(s.name).alias("dim"), F.col(s.sk_name).alias("sk"), F.col(s.id_name).alias("id"),
        F.col(s.desc_name).alias("description"), *DIM_COLUMNS) for s in DIMENSIONS]
    return parts[0].unionByName(parts[1])


def history_interval_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Versions breaking the history laws (empty, overlapping, open count) in
    either dimension; a correct history gives no rows."""
    rows = _arrests(spark, folder)
    parts = [dims.interval_violations(daily_history(rows, s, CURRENT_SPAN), s.name, s.id_name)
             for s in DIMENSIONS]
    return parts[0].unionByName(parts[1])


__all__ = [
    "versioned_pd_dimension", "versioned_ky_dimension", "current_pd_dimension", "current_ky_dimension",
    "pd_history_by_day", "ky_history_by_day", "snapshot_close_missing", "pd_description_changes",
    "pd_dimension_as_of", "stage_pd_pairs", "stage_ky_pairs", "latest_pd_description",
    "latest_ky_description", "snapshot_pd_step", "refresh_offence_dimensions", "history_interval_violations",
]
