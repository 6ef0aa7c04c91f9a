"""The daily arrest load from raw pages to the fact, held back where a day's data fails.

Days depend on earlier ones only through the dimension histories, which a set-based replay gives for all days at
once.  So each step runs for all days together, in the order in which one day needs them: landing, dimensions,
checks, fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daystar.functions.dates import event_day
from daystar.operators.writers import replace_table
from daystar.plans.landing import land_arrest_pages
from daystar.plans.settings import CURRENT_SPAN
from daystar.plans.star import Warehouse, as_of_event_day, fact_rows, read_fact, refresh_dimensions, write_fact_days
from daystar.sources.feeds import ARREST_LANDED_SCHEMA, read_table

# Missing values that hold a day's fact back, and those that only warn.
REQUIRED = ("arrest_key", "arrest_date")
WANTED = ("pd_cd", "ky_cd", "pd_desc", "ofns_desc")


def check_landed_days(landed: DataFrame) -> DataFrame:
    """Missing values per landed day and column: pass, warn, or fail where the column is required."""
    columns = [*REQUIRED, *WANTED]
    counts = landed.groupBy("partition_date").agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    severity = F.when(F.col("column_name").isin(*REQUIRED), "fail").otherwise("warn")
    return (counts.unpivot("partition_date", columns, "column_name", "failures")
            .withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise(severity)))


def load_from_pages(spark: SparkSession, wh: Warehouse, payloads: DataFrame) -> DataFrame:
    """Land all arrest pages, then load the fact of each landed day whose checks pass; the fact.

    A day's fact holds the rows landed by that day, keyed to the versions open after its snapshot.  The checks are
    stored in ``reports/arrest_checks`` before the fact is written.  ``reports/held_days`` names the days held back
    and why; their fact stays as it was.
    """
    path, landing = land_arrest_pages(spark, wh, payloads, with_fetch_time=True)
    schema = T.StructType([*ARREST_LANDED_SCHEMA, T.StructField("fetched_at", T.TimestampType())])
    landed = spark.read.schema(schema).parquet(path)

    # Calendar days: one row each, however many records they hold.
    days = sorted(r[0] for r in landed.select("partition_date").distinct().collect())
    built = refresh_dimensions(spark, wh, landed, (days[0], days[-1]) if days else CURRENT_SPAN)

    replace_table(check_landed_days(landed), wh.table("reports", "arrest_checks"))
    failed = spark.read.parquet(wh.table("reports", "arrest_checks")).where("status = 'fail'")
    missing = failed.groupBy("partition_date").agg(
        F.concat(F.lit("missing "), F.array_join(F.sort_array(F.collect_list("column_name")), ", ")).alias("reason"))
    unreadable = landing.where("status = 'failed'").select("partition_date", F.lit("unreadable page").alias("reason"))
    replace_table(missing.unionByName(unreadable), wh.table("reports", "held_days"))

    held = {r[0] for r in spark.read.parquet(wh.table("reports", "held_days")).select("partition_date").collect()}
    open_days = [day for day in days if day not in held]
    in_time = landed.where(F.col("partition_date") <= event_day("arrest_date"))
    fact = fact_rows(in_time).where(F.col("partition_date").isin(open_days))
    write_fact_days(spark, as_of_event_day(fact, built), wh.fact, open_days)
    return read_fact(spark, wh.fact)


def load_star_from_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The arrest fact loaded from the stored pages; days with unreadable pages or missing ids and dates are held back."""
    return load_from_pages(spark, Warehouse.fresh(spark, "page_star"), read_table(spark, folder, "feed_payloads"))


__all__ = ["load_star_from_pages"]
