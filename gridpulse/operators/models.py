"""The staging relations and the outage-weather join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpulse.schemas import JOINED_COLUMNS, METRICS, STG_OUTAGE_COLUMNS, STG_WEATHER_COLUMNS
from gridpulse.sources.weather import nan_to_null


def unplanned(outages: DataFrame) -> DataFrame:
    """Outage rows whose type is known and not exactly 'Planned' (so 'planned' stays)."""
    t = F.col("outage_type")
    return outages.where(t.isNotNull() & (t != F.lit("Planned")))


def stg_outages(outages: DataFrame) -> DataFrame:
    """The unplanned-outage staging relation (nine columns)."""
    return unplanned(outages).select(*STG_OUTAGE_COLUMNS)


def stg_weather(weather: DataFrame) -> DataFrame:
    """The weather staging relation: every row, repeats included, NaN as NULL."""
    return nan_to_null(weather.select(*STG_WEATHER_COLUMNS))


def join_outage_weather(stg_o: DataFrame, stg_w: DataFrame) -> DataFrame:
    """Left join of outage rows to weather rows on exactly equal incident_id.

    Many-to-many: an outage row pairs with every weather row of its incident;
    rows without a partner (or without an incident id) appear once with NULL
    metrics.  An outage row with a NULL id gets a surrogate join key (a hash
    of the row) flagged so it can never match: NULL ids then spread over the
    shuffle like any other key instead of piling into one partition, however
    many there are.  The weather side grows with the outages and is not
    broadcast by force; the planner and adaptive execution choose the
    strategy from measured sizes and split skewed partitions.
    """
    outage_cols = [c for c in JOINED_COLUMNS if c not in METRICS]
    missing = F.col("incident_id").isNull()
    surrogate = F.xxhash64(*[F.col(c) for c in outage_cols]).cast("string")
    outages = stg_o.select(*outage_cols,
                           F.when(missing, surrogate).otherwise(F.col("incident_id")).alias("_key"),
                           missing.alias("_surrogate"))
    weather = stg_w.where(F.col("incident_id").isNotNull()).select(
        F.col("incident_id").alias("_key"), F.lit(False).alias("_surrogate"), *METRICS)
    return outages.join(weather, ["_key", "_surrogate"], "left").select(*JOINED_COLUMNS)
