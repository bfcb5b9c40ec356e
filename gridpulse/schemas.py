"""Explicit schemas and column lists shared by the jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# The six weather metrics, in table order.
METRICS = [
    "temperature_c",
    "windspeed_kph",
    "precip_mm",
    "apparent_temp_c",
    "humidity_pct",
    "pressure_hpa",
]

# Attributes of one feed feature, named as the feature service sends them.
FEED_ATTRIBUTES = T.StructType([
    T.StructField("OBJECTID", T.LongType()),
    T.StructField("IncidentId", T.StringType()),
    T.StructField("UtilityCompany", T.StringType()),
    T.StructField("StartDate", T.LongType()),
    T.StructField("EstimatedRestoreDate", T.LongType()),
    T.StructField("Cause", T.StringType()),
    T.StructField("ImpactedCustomers", T.StringType()),
    T.StructField("County", T.StringType()),
    T.StructField("OutageStatus", T.StringType()),
    T.StructField("OutageType", T.StringType()),
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
])

POINT = T.StructType([
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
])

# One row per feature per landed poll.
OUTAGE_FEED = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("polled_at", T.TimestampType()),
    T.StructField("attributes", FEED_ATTRIBUTES),
    T.StructField("geometry", POINT),
])

# Raw landed response files of a feed.
FEED_PAGES = T.StructType([
    T.StructField("body_id", T.LongType()),
    T.StructField("poll_id", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("body", T.StringType()),
])

# How a feature of a response body is parsed.  Every leaf is read as text so that numbers
# sent as quoted text parse the same way as JSON numbers; the cleaning step casts them.
_TEXT_ATTRIBUTES = T.StructType([T.StructField(f.name, T.StringType()) for f in FEED_ATTRIBUTES])
_TEXT_POINT = T.StructType([T.StructField("x", T.StringType()), T.StructField("y", T.StringType())])
PAGE_FEATURE = T.StructType([
    T.StructField("attributes", _TEXT_ATTRIBUTES),
    T.StructField("geometry", _TEXT_POINT),
])

_METRIC_FIELDS = [T.StructField(m, T.DoubleType()) for m in METRICS]

# Hourly weather per 0.1-degree cell.
WEATHER_OBS = T.StructType([
    T.StructField("cell_lat", T.LongType()),
    T.StructField("cell_lon", T.LongType()),
    T.StructField("hour", T.TimestampNTZType()),
    *_METRIC_FIELDS,
    T.StructField("weather_source", T.StringType()),
])

# Forecast weather: one row per run, cell and hour.
WEATHER_FORECAST = T.StructType([T.StructField("issued_at", T.TimestampNTZType()), *WEATHER_OBS.fields])

# Weather attached to outage records (the models' weather table).
OUTAGE_WEATHER = T.StructType([
    T.StructField("objectid", T.LongType()),
    T.StructField("incident_id", T.StringType()),
    T.StructField("start_time", T.TimestampNTZType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    *_METRIC_FIELDS,
    T.StructField("weather_source", T.StringType()),
    T.StructField("enriched_at", T.TimestampNTZType()),
])

# The cleaned state of one outage record: the keyed table's columns.
STATE_COLUMNS = [
    "objectid",
    "incident_id",
    "utility_company",
    "start_time",
    "end_time",
    "cause",
    "customers_affected",
    "county",
    "status",
    "outage_type",
    "latitude",
    "longitude",
]

OUTAGE_STATE = T.StructType([
    T.StructField("objectid", T.LongType()),
    T.StructField("incident_id", T.StringType()),
    T.StructField("utility_company", T.StringType()),
    T.StructField("start_time", T.TimestampNTZType()),
    T.StructField("end_time", T.TimestampNTZType()),
    T.StructField("cause", T.StringType()),
    T.StructField("customers_affected", T.LongType()),
    T.StructField("county", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("outage_type", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

OUTAGE_TABLE = T.StructType(OUTAGE_STATE.fields + [T.StructField("last_poll_id", T.LongType())])

# Columns of the models.
STG_OUTAGE_COLUMNS = [
    "incident_id", "start_time", "county", "latitude", "longitude",
    "utility_company", "customers_affected", "outage_type", "status",
]
STG_WEATHER_COLUMNS = ["incident_id", "latitude", "longitude", *METRICS]
JOINED_COLUMNS = [
    "incident_id", "latitude", "longitude", "outage_type", "start_time", "county",
    "utility_company", "customers_affected", *METRICS,
]
FORECAST_COLUMNS = ["ds", "county", *METRICS, "forecast_outage"]
