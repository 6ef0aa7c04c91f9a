"""Table writers: the load strategies of the warehouse over Spark's Parquet sink.

Each writer is a thin, named use of ``DataFrameWriter`` so jobs say which
strategy they use:

==========================  ===================================================
``replace_table``           drop and refill the whole table (static overwrite)
``ensure_table``            create the table empty, with the batch's schema, if absent
``replace_partitions``      replace only the days present in the batch (dynamic
                            overwrite); an empty batch changes nothing
``replace_partition``       replace one named day; an empty batch clears it
``append_increment``        append the batch, never touching earlier rows
``append_following``        append the batch; the table takes on the batch's columns
``reload``                  empty the table and refill it, keeping its own columns
==========================  ===================================================

Partitioned writes ask for a rebalance on the partition column first, so each
day lands in a few well-sized files rather than one file per task, and a
crowded day is split by adaptive execution instead of landing in one task.

Rows of a partitioned table tell its columns.  While it has none, they are kept
in a hidden folder beside them, and ``read_stored`` reads both kinds.

A table path is never both read and overwritten by the same plan: Spark would
delete the input before reading it.  Jobs write new versions to new folders.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daystar.operators.schema import align_to, unfit_columns
from daystar.session import list_subfolders, path_exists

EMPTY_LAYOUT = "_layout"


class UnfitValueError(ValueError):
    """A stored value does not fit the type that a new batch gives its column."""


def _has_partitions(spark: SparkSession, path: str) -> bool:
    return any("=" in name for name in list_subfolders(spark, path))


def _keep_columns(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Store the columns of a partitioned table that has no rows."""
    if partition_by and not _has_partitions(df.sparkSession, path):
        df.limit(0).write.mode("overwrite").parquet(f"{path}/{EMPTY_LAYOUT}")


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """A table written by this module, with or without rows."""
    reader, layout = spark.read, f"{path}/{EMPTY_LAYOUT}"
    if path_exists(spark, layout) and not _has_partitions(spark, path):
        reader = reader.schema(spark.read.parquet(layout).schema)
    return reader.parquet(path)


def _balanced(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    return df.hint("rebalance", *partition_by) if partition_by else df


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace the whole table with ``df``: only this batch's rows and schema survive."""
    writer = _balanced(df, partition_by).write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    _keep_columns(df, path, partition_by)


def ensure_table(spark: SparkSession, df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> bool:
    """Create an empty table with ``df``'s schema if none exists; True if created."""
    if path_exists(spark, path):
        return False
    writer = df.limit(0).write.mode("ignore")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    _keep_columns(df, path, partition_by)
    return True


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace the partitions present in ``df`` and keep every other one.

    Uses dynamic partition overwrite, so a rerun of the same batch changes
    nothing and an empty batch writes nothing (earlier rows of its days stay).
    """
    (_balanced(df, partition_by).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))
    _keep_columns(df, path, partition_by)


def _partition_folder(path: str, column: str, value: dt.date | str) -> str:
    text = value.isoformat() if isinstance(value, dt.date) else str(value)
    return f"{path.rstrip('/')}/{column}={text}"


def replace_partition(df: DataFrame, path: str, column: str, value: dt.date | str) -> None:
    """Replace one named partition with the rows of ``df`` for it.

    Unlike ``replace_partitions`` the day is named, so an empty ``df`` clears
    that day.  Rows of other days in ``df`` are ignored.
    """
    day_rows = df.where(F.col(column) == F.lit(value)).drop(column)
    day_rows.write.mode("overwrite").parquet(_partition_folder(path, column, value))


def append_increment(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append ``df``; earlier rows are never rewritten and nothing is deduplicated."""
    writer = _balanced(df, partition_by).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    _keep_columns(df, path, partition_by)


def reload(df: DataFrame, path: str) -> None:
    """Empty the stored table at ``path`` and refill it with ``df`` in the table's own columns.

    Columns of ``df`` the table lacks are dropped; table columns ``df`` lacks
    are NULL.  Matching is by name.
    """
    replace_table(align_to(df, df.sparkSession.read.parquet(path).schema), path)


def _layouts(spark: SparkSession, path: str) -> list[tuple[str, T.StructType]]:
    """Names and columns of a growing table's layouts, oldest first."""
    names = [n for n in list_subfolders(spark, f"{path}/layouts") if path_exists(spark, f"{path}/layouts/{n}/_SUCCESS")]
    return [(name, spark.read.parquet(f"{path}/layouts/{name}").schema) for name in names]


def _read_layouts(spark: SparkSession, path: str, layouts: list[tuple[str, T.StructType]]) -> DataFrame:
    table = None
    for name, schema in layouts:
        rows = spark.read.schema(schema).parquet(f"{path}/rows/{name}")
        table = rows if table is None else align_to(table, schema).unionByName(rows)
    return table


def read_growing(spark: SparkSession, path: str) -> DataFrame:
    """A table written by ``append_following``, in its present columns and types."""
    return _read_layouts(spark, path, _layouts(spark, path))


def append_following(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append ``df`` to a table that takes on the columns and types of its newest batch.

    Rows lie under the layout they were written in, and a batch with another
    layout starts a new one.  Earlier rows are never rewritten: they are read in
    their own types and brought into each later layout in turn.  They have NULL
    in new columns, lose removed ones and follow changed types.  A type that
    some stored value doesn't fit is refused before anything is written.

    A layout counts once its first batch is complete, so a batch that stopped
    half-way can be appended again.
    """
    spark, layouts = df.sparkSession, _layouts(df.sparkSession, path)
    if layouts and {f.name: f.dataType for f in layouts[-1][1]} == {f.name: f.dataType for f in df.schema}:
        append_increment(df, f"{path}/rows/{layouts[-1][0]}", partition_by)
        return
    if layouts:
        unfit = unfit_columns(_read_layouts(spark, path, layouts), df.schema)
        if unfit:
            raise UnfitValueError("stored values do not fit the new type of " + ", ".join(unfit))
    name = f"v{len(layouts) + 1:06d}"
    replace_table(df, f"{path}/rows/{name}", partition_by)
    replace_table(df.limit(0), f"{path}/layouts/{name}")


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Name a query without storing rows; returns the view as a DataFrame."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def with_audit(df: DataFrame, loaded_at: dt.datetime | None = None, loaded_by: str = "daystar") -> DataFrame:
    """Add ``_loaded_at`` (the run time in the session's time zone, or now) and a constant ``_loaded_by``."""
    at = F.lit(loaded_at.isoformat(sep=" ")).cast("timestamp") if loaded_at is not None else F.current_timestamp()
    return df.withColumns({"_loaded_at": at, "_loaded_by": F.lit(loaded_by)})
