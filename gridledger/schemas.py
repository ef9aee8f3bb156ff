"""Column names and schemas of the feed, the raw table and the model."""

from __future__ import annotations

from pyspark.sql import types as T

# The seven fields every feed record must carry, in the order they are reported.
RAW_FIELDS = (
    "period",
    "facility",
    "facilityName",
    "generator",
    "capacity",
    "outage",
    "percentOutage",
)
# A raw record is identified by these untrimmed fields.
RAW_KEY = ("period", "facility", "generator")
# Measures parsed as doubles, in reporting order.
MEASURE_FIELDS = ("capacity", "outage", "percentOutage")

BASE_COLUMNS = (
    "period_date",
    "facility_id",
    "facility_name",
    "generator_code",
    "generator_id",
    "capacity_mw",
    "outage_mw",
    "percent_outage",
)

FACILITY_COLUMNS = ("facility_id", "facility_name")
GENERATOR_COLUMNS = ("generator_id", "facility_id", "generator_code")
OUTAGE_COLUMNS = ("period_date", "generator_id", "capacity_mw", "outage_mw", "percent_outage")

GENERATOR_VIEW_COLUMNS = (
    "period_date",
    "generator_id",
    "generator_code",
    "facility_id",
    "facility_name",
    "capacity_mw",
    "outage_mw",
    "percent_outage",
)
FACILITY_VIEW_COLUMNS = (
    "period_date",
    "facility_id",
    "facility_name",
    "total_capacity_mw",
    "total_outage_mw",
    "percent_outage",
)

RAW_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType()) for f in RAW_FIELDS]
    + [T.StructField("load_id", T.LongType()), T.StructField("seq", T.LongType())]
)

FEED_PAGES_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("page_offset", T.LongType()),
        T.StructField("page_length", T.IntegerType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)
