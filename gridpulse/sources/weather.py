"""Readers of the weather tables; NaN metric values are read as NULL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.schemas import METRICS, OUTAGE_WEATHER, WEATHER_FORECAST, WEATHER_OBS


def nan_to_null(df: DataFrame, columns=tuple(METRICS)) -> DataFrame:
    """Replace NaN with NULL in the given DOUBLE columns."""
    return df.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast("double")) for c in columns})


def read_weather_obs(spark: SparkSession, path: str) -> DataFrame:
    """Hourly observations per 0.1-degree cell, metrics with NaN as NULL."""
    return nan_to_null(spark.read.schema(WEATHER_OBS).parquet(path))


def read_weather_forecast(spark: SparkSession, path: str) -> DataFrame:
    """Forecast weather per run, cell and hour, metrics with NaN as NULL."""
    return nan_to_null(spark.read.schema(WEATHER_FORECAST).parquet(path))


def read_outage_weather(spark: SparkSession, path: str) -> DataFrame:
    """Weather attached to outage records by the enrichment run, NaN as NULL."""
    return nan_to_null(spark.read.schema(OUTAGE_WEATHER).parquet(path))
