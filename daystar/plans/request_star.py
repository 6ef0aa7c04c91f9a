"""The service requests as a star: versioned agencies and places, and one fact row per request."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daystar.functions.dates import as_day, next_midnight
from daystar.operators.facts import enrich
from daystar.operators.state import latest_per_key
from daystar.operators.writers import read_stored, replace_table, with_audit
from daystar.plans.settings import CURRENT_SPAN, DimensionSpec
from daystar.plans.star import Warehouse, refresh_dimensions
from daystar.sources.feeds import read_table

AGENCY = DimensionSpec("agency", "agency", "agency_name", "agency", "agency_name", "agency_sk")
PLACE = DimensionSpec("place", "bbl", "incident_address", "bbl", "incident_address", "place_sk")

ROW_ORDER = ("fetched_at", "unique_key")

FACT_COLUMNS = (
    "unique_key", "created_date", "closed_date", "agency", "agency_sk", "bbl", "place_sk", "complaint_type", "descriptor",
    "status", "borough", "incident_zip", "latitude", "longitude", "partition_date",
)


def load_request_star(spark: SparkSession, folder: str) -> DataFrame:
    """Load the request star of all landed days.

    Histories are replayed and stored first.  Each request then gets the keys
    valid when the day of its newest fetch was loaded.  Places are many: Spark
    joins them by shuffle once they outgrow a broadcast.
    """
    wh = Warehouse.fresh(spark, "request_star")
    rows = read_table(spark, folder, "request_feed")
    built = refresh_dimensions(spark, wh, rows, CURRENT_SPAN, ROW_ORDER, (AGENCY, PLACE))
    taken = [c for c in FACT_COLUMNS if not c.endswith("_sk")]
    requests = latest_per_key(rows.select(*taken, "fetched_at"), "unique_key", "fetched_at").withColumn(
        "partition_date", as_day("partition_date"))
    lookups = [(built[s.name], s.code, s.id_name, s.sk_name) for s in (AGENCY, PLACE)]
    fact = enrich(requests, lookups, at=next_midnight("partition_date")).select(*FACT_COLUMNS)
    path = wh.table("fact", "requests")
    replace_table(with_audit(fact), path, ["partition_date"])
    return read_stored(spark, path).select(*FACT_COLUMNS)


__all__ = ["load_request_star"]
