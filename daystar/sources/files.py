"""Readers for feed files: CSV with a header, JSON arrays of objects.

Both read every column as declared (text by default), so identifiers such as
ZIP codes keep leading zeros and no type is guessed per batch.  Columns are
bound by name: a CSV header or JSON key missing from a file gives NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daystar.sources.feeds import ARREST_RECORD_SCHEMA
from daystar.sources.payloads import read_request_pages, request_records


def csv_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """CSV files as pages: one row per file with its ``path`` and ``body``.

    One scan reads them all, whatever their headers.  A file is read as a
    whole, as a delivery of one day or less is meant to be.
    """
    files = spark.read.text([paths] if isinstance(paths, str) else list(paths), wholetext=True)
    return files.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("body"))


def read_csv_feed(spark: SparkSession, paths: str | Sequence[str], field_types: Sequence[tuple[str, str]],
                  null_tokens: Sequence[str] = ()) -> DataFrame:
    """CSV files with a header, each bound by its own; quoted fields may hold
    commas, doubled quotes and line breaks.  Empty fields are NULL, and so is text
    equal to one of ``null_tokens``.

    A value that is no such number fails the read, and so does a file that
    ends inside quotes.
    """
    pages = read_request_pages(csv_files(spark, paths), field_types)
    whole = F.when(F.col("readable"), F.col("rows")).otherwise(F.raise_error(F.concat(F.lit("unreadable file "), "path")))
    if null_tokens:
        whole = F.transform(whole, lambda row: F.transform(row, lambda v: F.when(~v.isin(list(null_tokens)), v)))
    records = request_records(pages.select("path", whole.alias("rows")), field_types, extra=["path"])
    checked = F.when(F.col("bad_values") == 0, F.col(field_types[0][0])).otherwise(
        F.raise_error(F.concat(F.lit("a value has the wrong type in "), "path")))
    return records.withColumn(field_types[0][0], checked).select(*[name for name, _ in field_types])


def read_json_feed(spark: SparkSession, paths: str | Sequence[str],
                   schema: T.StructType = ARREST_RECORD_SCHEMA, fail_fast: bool = True) -> DataFrame:
    """JSON files each holding an array of objects, one row per object.

    Fields bind by key name with the explicit ``schema``; missing keys are
    NULL, other keys are ignored.  With ``fail_fast`` an unparseable file
    fails the read instead of yielding partial rows.
    """
    return (spark.read.schema(schema).option("multiLine", True)
            .option("mode", "FAILFAST" if fail_fast else "PERMISSIVE")
            .json(list(paths) if not isinstance(paths, str) else paths))
