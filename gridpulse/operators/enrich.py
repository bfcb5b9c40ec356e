"""Attaching observed cell-hour weather to outage records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpulse.functions import cell_index, floor_hour
from gridpulse.schemas import METRICS

# Default enrichment stamp of a run (a parameter, never the wall clock).
DEFAULT_ENRICHED_AT = "2026-03-01 00:00:00"


def dedup_observations(obs: DataFrame) -> DataFrame:
    """One row per cell and hour.  Rows equal in (cell, hour) are copies, so
    dropping exact repeats (a hash aggregate on all columns, NaN already NULL)
    leaves one row per key."""
    return obs.dropDuplicates()


def outage_cells(outages: DataFrame) -> DataFrame:
    """Outage records with a place and start time, keyed by cell and start hour."""
    located = outages.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                            & F.col("start_time").isNotNull())
    return located.withColumns({
        "cell_lat": cell_index("latitude"),
        "cell_lon": cell_index("longitude"),
        "hour": floor_hour("start_time"),
    })


def enrich(outages: DataFrame, obs: DataFrame,
           enriched_at: str = DEFAULT_ENRICHED_AT) -> DataFrame:
    """Inner match of each outage record to its cell-hour observation.

    One row per matched objectid (observations are unique per cell-hour);
    records without an observation are absent.  ``enriched_at`` is the run's
    stamp, the same in every row.
    """
    stamp = F.lit(enriched_at).cast("timestamp_ntz")
    keyed = outage_cells(outages).select("objectid", "incident_id", "start_time", "latitude",
                                         "longitude", "cell_lat", "cell_lon", "hour")
    weather = obs.select("cell_lat", "cell_lon", "hour", *METRICS, "weather_source")
    return (keyed.join(weather, ["cell_lat", "cell_lon", "hour"], "inner")
            .select("objectid", "incident_id", "start_time", "latitude", "longitude",
                    *METRICS, "weather_source", stamp.alias("enriched_at")))
