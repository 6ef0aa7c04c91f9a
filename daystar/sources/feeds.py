"""Column layouts of the two city feeds and readers for landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Point geometry of an arrest: GeoJSON type and [longitude, latitude].
GEOCODE_TYPE = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("coordinates", T.ArrayType(T.DoubleType())),
])

# The arrest feed's text fields, in feed order, followed by its point.
ARREST_TEXT_FIELDS = [
    "arrest_key", "arrest_date", "pd_cd", "pd_desc", "ky_cd", "ofns_desc",
    "law_code", "law_cat_cd", "arrest_boro", "arrest_precinct", "jurisdiction_code",
    "age_group", "perp_sex", "perp_race", "x_coord_cd", "y_coord_cd", "latitude", "longitude",
]
ARREST_FIELDS = ARREST_TEXT_FIELDS + ["geocoded_column"]

ARREST_RECORD_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in ARREST_TEXT_FIELDS]
    + [T.StructField("geocoded_column", GEOCODE_TYPE)]
)

# Columns of an arrest after landing: the record plus its landing day.
ARREST_LANDED_COLUMNS = ARREST_FIELDS + ["partition_date"]

ARREST_LANDED_SCHEMA = T.StructType([*ARREST_RECORD_SCHEMA, T.StructField("partition_date", T.DateType())])

# The 13 descriptive arrest columns a fact row copies unchanged.
ARREST_FACT_ATTRIBUTES = [
    "law_code", "law_cat_cd", "arrest_boro", "arrest_precinct", "jurisdiction_code",
    "age_group", "perp_sex", "perp_race", "x_coord_cd", "y_coord_cd", "latitude", "longitude",
    "geocoded_column",
]

# Fact columns: natural and surrogate keys, the attributes, the event day.
ARREST_FACT_COLUMNS = (
    ["arrest_key", "arrest_date", "pd_sk", "ky_sk", "pd_id", "ky_id"]
    + ARREST_FACT_ATTRIBUTES + ["partition_date"]
)

ARREST_FACT_SCHEMA = T.StructType([
    T.StructField(name, GEOCODE_TYPE if name == "geocoded_column" else
                  T.DateType() if name == "partition_date" else T.StringType()) for name in ARREST_FACT_COLUMNS])

# The service-request feed's 41 columns, in feed order, with their types.
REQUEST_FIELD_TYPES = [
    ("unique_key", "bigint"), ("created_date", "string"), ("closed_date", "string"),
    ("agency", "string"), ("agency_name", "string"), ("complaint_type", "string"),
    ("descriptor", "string"), ("location_type", "string"), ("incident_zip", "string"),
    ("incident_address", "string"), ("street_name", "string"), ("cross_street_1", "string"),
    ("cross_street_2", "string"), ("intersection_street_1", "string"),
    ("intersection_street_2", "string"), ("address_type", "string"), ("city", "string"),
    ("landmark", "string"), ("facility_type", "string"), ("status", "string"),
    ("due_date", "string"), ("resolution_description", "string"),
    ("resolution_action_updated_date", "string"), ("community_board", "string"),
    ("bbl", "string"), ("borough", "string"), ("x_coordinate_state_plane", "double"),
    ("y_coordinate_state_plane", "double"), ("open_data_channel_type", "string"),
    ("park_facility_name", "string"), ("park_borough", "string"), ("vehicle_type", "string"),
    ("taxi_company_borough", "string"), ("taxi_pick_up_location", "string"),
    ("bridge_highway_name", "string"), ("bridge_highway_direction", "string"),
    ("road_ramp", "string"), ("bridge_highway_segment", "string"), ("latitude", "double"),
    ("longitude", "double"), ("location", "string"),
]
REQUEST_FIELDS = [name for name, _ in REQUEST_FIELD_TYPES]

# Columns carried by the raw CSV pages of the request feed.
REQUEST_PAGE_FIELD_TYPES = [
    ("unique_key", "bigint"), ("created_date", "string"), ("closed_date", "string"),
    ("agency", "string"), ("complaint_type", "string"), ("descriptor", "string"),
    ("incident_zip", "string"), ("incident_address", "string"), ("city", "string"),
    ("status", "string"), ("resolution_description", "string"), ("borough", "string"),
    ("latitude", "double"), ("longitude", "double"),
]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a landed or built table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
