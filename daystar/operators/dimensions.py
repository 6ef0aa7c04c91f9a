"""Offence dimensions: extraction, type-2 history and versioned views.

A dimension is built from the (code, description) pairs of landed records.  Its
history holds one row per version of a code: ``valid_from`` when the version
opened and ``valid_to`` when it closed (NULL while open).

Two ways to build history are offered:

* ``snapshot`` applies one type-2 step to an existing history, the daily
  incremental operation;
* ``replay_daily_history`` and ``replay_batch_history`` compute, in one
  set-based job, the history that a daily series of snapshots would produce.
  They pre-aggregate to one row per code and day (map-side, so a code that
  holds a third of all rows costs no more than any other), then walk each
  code's days with window functions.  No step loops on the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daystar.functions.dates import instant, next_midnight
from daystar.functions.keys import open_flag, version_key

HISTORY_COLUMNS = ("valid_from", "valid_to")


class SnapshotSourceError(ValueError):
    """A snapshot source holds NULL or repeated codes."""


def drop_null_codes(df: DataFrame, code: str) -> DataFrame:
    """Rows that carry a code; NULL descriptions stay."""
    return df.where(F.col(code).isNotNull())


def extract_pairs(df: DataFrame, code: str, desc: str, id_name: str, desc_name: str) -> DataFrame:
    """Distinct (code, description) pairs of rows with a code.

    A code with two descriptions yields two rows; a NULL description is a pair
    of its own.  Text is compared exactly as stored.
    """
    return (drop_null_codes(df, code)
            .select(F.col(code).alias(id_name), F.col(desc).alias(desc_name))
            .distinct())


def _latest_struct(order_by: Sequence[str], value: str) -> Column:
    # Structs compare field by field, so the greatest struct is the row with
    # the greatest ordering columns; the value rides along as the last field.
    return F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_by)],
                    F.col(value).alias("_v"))


def latest_description(df: DataFrame, code: str, desc: str, order_by: Sequence[str],
                       id_name: str, desc_name: str) -> DataFrame:
    """One row per non-NULL code with the description of its latest row.

    ``order_by`` names the columns that rank rows (greatest wins), e.g.
    ``["fetched_at", "arrest_key"]``.  Rows tied on all of them must be copies.
    """
    return (drop_null_codes(df, code)
            .groupBy(F.col(code).alias(id_name))
            .agg(F.max(_latest_struct(order_by, desc)).alias("_latest"))
            .select(id_name, F.col("_latest._v").alias(desc_name)))


def latest_by_day(rows: DataFrame, code: str, desc: str, day: str, order_by: Sequence[str]) -> DataFrame:
    """The latest row of each non-NULL code and day, in the columns a daily replay reads.

    A replay of these rows gives the same history as one of all rows, also
    when they come from several batches that share days.
    """
    return (drop_null_codes(rows, code)
            .groupBy(code, day)
            .agg(F.max(_latest_struct(order_by, desc)).alias("_latest"))
            .select(code, day, *[F.col(f"_latest._o{i}").alias(c) for i, c in enumerate(order_by)],
                    F.col("_latest._v").alias(desc)))


def validate_snapshot_source(source: DataFrame, key: str) -> None:
    """Refuse a snapshot source with NULL or repeated codes.

    Runs one small aggregation; raises ``SnapshotSourceError`` naming a few
    offending codes.
    """
    bad = (source.groupBy(key).count()
           .where(F.col(key).isNull() | (F.col("count") > 1))
           .limit(5).collect())
    if bad:
        listed = ", ".join(f"{r[key]!r} x{r['count']}" for r in bad)
        raise SnapshotSourceError(f"snapshot source has NULL or repeated {key}: {listed}")


def snapshot(history: DataFrame | None, source: DataFrame, key: str, check_cols: Sequence[str],
             run_ts: dt.datetime | Column, close_missing: bool = False,
             validate: bool = True) -> DataFrame:
    """Apply one type-2 snapshot to ``history`` and return the whole new history.

    ``history`` has ``key``, ``check_cols``, ``valid_from`` and ``valid_to``
    (or is None for a first snapshot).  For each source row:

    * no open version: open one at ``run_ts``;
    * open version with equal values (NULL equals NULL): unchanged;
    * open version with other values: close it at ``run_ts`` and open a new one.

    Open versions whose code is absent from the source stay open, or are
    closed at ``run_ts`` when ``close_missing`` is set.  The step is a full
    outer join of open versions to the source on the code.
    """
    if validate:
        validate_snapshot_source(source, key)
    ts = run_ts if isinstance(run_ts, Column) else instant(run_ts)
    cols = [key, *check_cols]
    src = source.select(*cols)
    if history is None:
        return src.select(*cols, ts.alias("valid_from"), F.lit(None).cast("timestamp_ntz").alias("valid_to"))

    closed = history.where(F.col("valid_to").isNotNull()).select(*cols, *HISTORY_COLUMNS)
    open_ = history.where(F.col("valid_to").isNull()).select(*cols, "valid_from")

    o = open_.alias("o")
    s = src.alias("s")
    joined = o.join(s, F.col(f"o.{key}") == F.col(f"s.{key}"), "full_outer")
    in_open = F.col(f"o.{key}").isNotNull()
    in_src = F.col(f"s.{key}").isNotNull()
    same = F.lit(True)
    for c in check_cols:
        same = same & F.col(f"o.{c}").eqNullSafe(F.col(f"s.{c}"))
    null_ts = F.lit(None).cast("timestamp_ntz")

    # Open versions after the step: kept as they are, or closed at run_ts.
    keep_end = F.when(in_src & ~same, ts).when(~in_src & F.lit(close_missing), ts).otherwise(null_ts)
    old_rows = joined.where(in_open).select(
        *[F.col(f"o.{c}").alias(c) for c in cols], F.col("o.valid_from"), keep_end.alias("valid_to"))
    # New versions: codes without an open version, and changed codes.
    new_rows = joined.where(in_src & (~in_open | ~same)).select(
        *[F.col(f"s.{c}").alias(c) for c in cols], ts.alias("valid_from"), null_ts.alias("valid_to"))
    return closed.unionByName(old_rows).unionByName(new_rows)


def replay_daily_history(rows: DataFrame, code: str, desc: str, day: str, order_by: Sequence[str],
                         start: dt.date, end: dt.date, id_name: str | None = None,
                         desc_name: str | None = None) -> DataFrame:
    """History produced by daily snapshots over ``start``..``end``.

    For each day d of the span a snapshot runs at d+1 00:00:00.  Its source
    gives every non-NULL code seen on rows with ``day <= d`` the description
    of its latest such row (greatest ``order_by``).  New codes open, changed
    descriptions (NULL equals NULL) close and reopen, absent codes stay open.

    The source of day d only differs from day d-1 for codes that have rows on
    day d, so the history is computed from one row per (code, day): a running
    maximum over each code's days gives the description in force after each
    snapshot, and each change starts a version.  Rows landed before ``start``
    count towards the first snapshot; rows after ``end`` are ignored.
    """
    id_name = id_name or code
    desc_name = desc_name or desc
    d = F.col(day)
    daily = (rows.where(F.col(code).isNotNull() & (d <= F.lit(end)))
             .select(F.col(code).alias(id_name), F.greatest(d, F.lit(start)).alias("_day"),
                     *order_by, F.col(desc).alias("_desc"))
             .groupBy(id_name, "_day")
             .agg(F.max(_latest_struct(order_by, "_desc")).alias("_latest")))
    by_code = Window.partitionBy(id_name).orderBy("_day")
    in_force = daily.select(
        id_name, "_day",
        F.max("_latest").over(by_code.rowsBetween(Window.unboundedPreceding, Window.currentRow))["_v"]
        .alias(desc_name))
    changed = (F.row_number().over(by_code) == 1) | ~F.col(desc_name).eqNullSafe(
        F.lag(desc_name).over(by_code))
    starts = (in_force.withColumn("_changed", changed).where("_changed")
              .select(id_name, desc_name, next_midnight("_day").alias("valid_from")))
    return starts.withColumn(
        "valid_to", F.lead("valid_from").over(Window.partitionBy(id_name).orderBy("valid_from")))


def replay_batch_history(rows: DataFrame, code: str, desc: str, day: str, order_by: Sequence[str],
                         start: dt.date, end: dt.date, id_name: str | None = None,
                         desc_name: str | None = None) -> DataFrame:
    """History produced by snapshots of each day's own batch, closing absent codes.

    Each day of ``start``..``end`` that has rows takes a snapshot at d+1
    00:00:00 whose source is every non-NULL code of that day's rows with its
    latest description.  A code absent from a snapshot's source is closed at
    that snapshot; days without rows take no snapshot.

    Set-based: the snapshot days are numbered (a table bounded by the span's
    length), each (code, day) row learns the next snapshot day, and a version
    ends at the next snapshot after its last day.
    """
    id_name = id_name or code
    desc_name = desc_name or desc
    d = F.col(day)
    in_span = rows.where((d >= F.lit(start)) & (d <= F.lit(end)))
    snapshot_days = (in_span.select(d.alias("_day")).distinct()
                     .withColumn("_next_day", F.lead("_day").over(Window.orderBy("_day"))))
    daily = (in_span.where(F.col(code).isNotNull())
             .select(F.col(code).alias(id_name), d.alias("_day"), *order_by, F.col(desc).alias("_desc"))
             .groupBy(id_name, "_day")
             .agg(F.max(_latest_struct(order_by, "_desc")).alias("_latest"))
             .select(id_name, "_day", F.col("_latest._v").alias(desc_name))
             .join(F.broadcast(snapshot_days), "_day"))
    by_code = Window.partitionBy(id_name).orderBy("_day")
    starts_version = (
        (F.row_number().over(by_code) == 1)
        | ~F.lag("_next_day").over(by_code).eqNullSafe(F.col("_day"))
        | ~F.lag(desc_name).over(by_code).eqNullSafe(F.col(desc_name)))
    numbered = daily.withColumn("_version", F.sum(starts_version.cast("int")).over(
        by_code.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    versions = (numbered.groupBy(id_name, "_version")
                .agg(F.min("_day").alias("_first"),
                     F.max(F.struct("_day", "_next_day", desc_name)).alias("_last")))
    return versions.select(
        id_name, F.col(f"_last.{desc_name}").alias(desc_name),
        next_midnight("_first").alias("valid_from"),
        next_midnight(F.col("_last._next_day")).alias("valid_to"))


def versioned_dimension(history: DataFrame, id_name: str, desc_name: str, sk_name: str) -> DataFrame:
    """Add the version surrogate key and the current flag to a history."""
    return history.select(
        version_key(id_name, "valid_from").alias(sk_name), id_name, desc_name,
        "valid_from", "valid_to", open_flag("valid_to").alias("is_current"))


def current_versions(dim: DataFrame) -> DataFrame:
    """The open version of every code."""
    return dim.where(F.col("is_current") == 1)


def versions_valid_at(history: DataFrame, at: dt.datetime | Column) -> DataFrame:
    """Versions valid at an instant: ``valid_from <= at < valid_to`` or open."""
    t = at if isinstance(at, Column) else instant(at)
    return history.where((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (t < F.col("valid_to"))))


def description_changes(history: DataFrame, id_name: str, desc_name: str) -> DataFrame:
    """One row per pair of consecutive versions of a code: when the change took
    effect, and the description before and after."""
    w = Window.partitionBy(id_name).orderBy("valid_from")
    return (history.select(id_name, "valid_from", desc_name,
                           F.lag(desc_name).over(w).alias("old_desc"),
                           F.lag("valid_to").over(w).alias("changed_at"),
                           F.row_number().over(w).alias("_n"))
            .where(F.col("_n") > 1)
            .select(id_name, "changed_at", "old_desc", F.col(desc_name).alias("new_desc")))


def interval_violations(history: DataFrame, dim_name: str, id_name: str) -> DataFrame:
    """Versions that break the history laws, one row per version and problem.

    ``empty``: ``valid_to <= valid_from``.  ``overlap``: another version of the
    code intersects it (open means unbounded).  ``many_open``: each open
    version of a code with more than one.  ``none_open``: a code without an
    open version, reported at its latest ``valid_from``.

    Overlaps are found by ordering each code's versions by start: a version
    overlaps an earlier one exactly when it starts before the greatest end
    seen so far, and a later one when the next start falls before its end.
    No pairs are formed.
    """
    far = F.lit(dt.datetime(9999, 12, 31)).cast("timestamp_ntz")
    end = F.coalesce(F.col("valid_to"), far)
    h = history.select(
        F.col(id_name).alias("id"), "valid_from", "valid_to", end.alias("_end"))
    w = Window.partitionBy("id").orderBy("valid_from", "_end")
    code_w = Window.partitionBy("id")
    # Empty versions intersect nothing, so they are left out of the running bounds.
    nonempty = F.col("_end") > F.col("valid_from")
    h = h.select(
        "*",
        F.max(F.when(nonempty, F.col("_end"))).over(
            w.rowsBetween(Window.unboundedPreceding, -1)).alias("_prev_end"),
        F.min(F.when(nonempty, F.col("valid_from"))).over(
            w.rowsBetween(1, Window.unboundedFollowing)).alias("_next_start"),
        F.sum(F.col("valid_to").isNull().cast("int")).over(code_w).alias("_open"),
        F.max("valid_from").over(code_w).alias("_latest_start"),
        F.row_number().over(w.orderBy(F.col("valid_from").desc(), F.col("_end").desc())).alias("_rev"),
    )
    problems = F.array(
        F.when(F.col("_end") <= F.col("valid_from"), F.lit("empty")),
        F.when(nonempty & (((F.col("_prev_end") > F.col("valid_from")))
                           | (F.col("_next_start") < F.col("_end"))), F.lit("overlap")),
        F.when(F.col("valid_to").isNull() & (F.col("_open") > 1), F.lit("many_open")),
        F.when((F.col("_open") == 0) & (F.col("_rev") == 1), F.lit("none_open")),
    )
    return (h.select(F.lit(dim_name).alias("dim"), "id", "valid_from",
                     F.explode(F.array_compact(problems)).alias("problem")))
