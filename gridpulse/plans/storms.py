"""Storms traced through the weather grid, and what they did to the network."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridpulse.functions import DEFAULT_RULES, RiskRules, factor_conditions, interval
from gridpulse.operators.components import connected_components
from gridpulse.operators.enrich import outage_cells
from gridpulse.operators.models import unplanned
from gridpulse.plans.ingest import valid_feed_rows
from gridpulse.plans.weather import clean_observations
from gridpulse.session import materialize

CELL_HOUR = ["hour", "cell_lat", "cell_lon"]


def severe_hours(obs: DataFrame, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Cell-hours with storm or heavy rain; ``spell`` is the first one of the cell's unbroken hours."""
    severe = factor_conditions(rules)
    hours = Window.partitionBy("cell_lat", "cell_lon").orderBy("hour")
    begins = ~F.lag("hour").over(hours).eqNullSafe(F.col("hour") - interval("1 HOUR"))
    return (obs.where(severe["wind"] | severe["precipitation"])
            .select(*CELL_HOUR, "windspeed_kph", "precip_mm", F.when(begins, F.struct(*CELL_HOUR)).alias("begin"))
            .withColumn("spell", F.last("begin", ignorenulls=True).over(hours)).drop("begin"))


def trace_storms(severe: DataFrame) -> DataFrame:
    """``severe`` with ``storm``, the first cell-hour of everything it touches, however far.

    Hours of one cell touch if they follow each other, cells in the same hour if they share a
    side.  As spells already join the hours of a cell, only spells are linked, and each link
    needs no more than equal keys.
    """
    def beside(lat: int, lon: int) -> Column:
        return F.struct((F.col("cell_lat") + lat).alias("cell_lat"), (F.col("cell_lon") + lon).alias("cell_lon"))
    near = (severe.select("hour", F.col("spell").alias("a"), F.explode(F.array(beside(1, 0), beside(0, 1))).alias("c"))
            .select("hour", "c.*", "a"))
    links = near.join(severe.select(*CELL_HOUR, F.col("spell").alias("b")), CELL_HOUR).select("a", "b")
    storms = connected_components(links)
    return (severe.join(storms, severe["spell"] == storms["node"], "left")
            .select(*severe.columns, F.coalesce("component", "spell").alias("storm")))


def outage_starts(rows: DataFrame) -> DataFrame:
    """Unplanned outages and their customers by cell and hour of start, from all valid feed rows.

    Each record counts once, where its latest state puts it and with its most customers ever.
    """
    latest = F.max_by(F.struct("outage_type", "start_time", "latitude", "longitude"), "poll_id")
    records = rows.groupBy("objectid").agg(latest.alias("s"), F.max("customers_affected").alias("customers"))
    return (outage_cells(unplanned(records.select("s.*", "customers"))).groupBy(*CELL_HOUR)
            .agg(F.count(F.lit(1)).alias("outages"), F.sum("customers").alias("customers")))


def impacts(severe: DataFrame, starts: DataFrame) -> DataFrame:
    """One row per storm: when and where it began, its reach, its worst values and its outages."""
    def total(column: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0)).cast("bigint").alias(column)
    return (trace_storms(severe).join(starts, CELL_HOUR, "left").groupBy("storm")
            .agg(F.max("hour").alias("end_hour"), F.count_distinct("cell_lat", "cell_lon").alias("cells"),
                 F.count(F.lit(1)).alias("cell_hours"), F.max("windspeed_kph").alias("max_windspeed_kph"),
                 F.max("precip_mm").alias("max_precip_mm"), total("outages"), total("customers"))
            .select(F.col("storm.hour").alias("start_hour"), "storm.cell_lat", "storm.cell_lon", "end_hour", "cells",
                    "cell_hours", "max_windspeed_kph", "max_precip_mm", "outages", "customers"))


def storm_impacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every storm of the observed weather with the outages that began in it."""
    severe = materialize(spark, severe_hours(clean_observations(spark, data_dir)))
    return impacts(severe, outage_starts(valid_feed_rows(spark, data_dir)))
