"""Cleaning of feed features into the typed columns of the keyed outage table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpulse.functions import (axis_from_geometry, coerce_count, epoch_ms_to_utc,
                                 mercator_to_lonlat, pick_axis)

UNKNOWN = "Unknown"

# How a record's coordinates were obtained, as a small code (kept numeric so
# aggregations over it stay hash-based) and its label.
COORD_SOURCES = ["geometry", "attributes", "none"]


def coord_source_label(code_col) -> F.Column:
    return F.element_at(F.array(*[F.lit(s) for s in COORD_SOURCES]), code_col + F.lit(1))


def clean_features(features: DataFrame, keep: tuple[str, ...] = ("poll_id",)) -> DataFrame:
    """One cleaned row per feature row.

    Input has the landed-feed shape (``attributes`` struct and ``geometry``
    point).  Output: the ``keep`` columns, the twelve state columns and
    ``coord_code`` (index into ``COORD_SOURCES``).  Text fields are kept as
    sent except that NULL utility, cause, county and status become 'Unknown';
    times are UTC wall time floored to the second; the customer count is read
    as a decimal number truncated toward zero, anything unreadable giving 0;
    each coordinate axis comes from the geometry unless that value is NULL or
    0, then from the attributes, and is converted from Web Mercator metres to
    degrees (both NULL if either axis is missing).
    """
    def a(field):
        return F.col(f"attributes.{field}")

    gx, gy = F.col("geometry.x"), F.col("geometry.y")
    x = pick_axis(gx, a("x"))
    y = pick_axis(gy, a("y"))
    lon, lat = mercator_to_lonlat(x, y)
    code = (F.when(lat.isNull(), F.lit(2))
            .when(axis_from_geometry(gx) & axis_from_geometry(gy), F.lit(0))
            .otherwise(F.lit(1)))
    return features.select(
        *keep,
        a("OBJECTID").alias("objectid"),
        a("IncidentId").alias("incident_id"),
        F.coalesce(a("UtilityCompany"), F.lit(UNKNOWN)).alias("utility_company"),
        epoch_ms_to_utc(a("StartDate")).alias("start_time"),
        epoch_ms_to_utc(a("EstimatedRestoreDate")).alias("end_time"),
        F.coalesce(a("Cause"), F.lit(UNKNOWN)).alias("cause"),
        coerce_count(a("ImpactedCustomers")).alias("customers_affected"),
        F.coalesce(a("County"), F.lit(UNKNOWN)).alias("county"),
        F.coalesce(a("OutageStatus"), F.lit(UNKNOWN)).alias("status"),
        a("OutageType").alias("outage_type"),
        lat.alias("latitude"),
        lon.alias("longitude"),
        code.alias("coord_code"),
    )
