"""Access to the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridpulse.sources import (read_outage_feed, read_outage_weather, read_weather_forecast,
                               read_weather_obs, table_path)
from gridpulse.schemas import FEED_PAGES


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_outage_feed(spark, table_path(data_dir, "outage_feed"))


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(FEED_PAGES).parquet(table_path(data_dir, "feed_pages"))


def weather_obs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_weather_obs(spark, table_path(data_dir, "weather_obs"))


def weather_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_weather_forecast(spark, table_path(data_dir, "weather_forecast"))


def outage_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_outage_weather(spark, table_path(data_dir, "outage_weather"))
