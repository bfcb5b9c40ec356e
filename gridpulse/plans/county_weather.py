"""Customers without power per county and hour beside the weather, quiet hours included.

Input for models of a whole county: outages and weather stand in the same row, and hours
without any outage are there too, so a model can learn what harmless weather looks like.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.functions import cell_index, floor_hour, interval, poll_slot_start
from gridpulse.operators.models import unplanned
from gridpulse.plans import inputs
from gridpulse.plans.ingest import FEED_VALID_CTE, valid_feed_rows
from gridpulse.plans.weather import WEATHER_OBS_DEDUP_SQL, clean_observations
from gridpulse.schemas import METRICS
from gridpulse.session import materialize

RESTORED = "Restored"


def polled_hours(polls: DataFrame) -> DataFrame:
    """Hours in which a poll was due and landed."""
    return polls.select(floor_hour(poll_slot_start(F.col("poll_id"))).alias("hour")).distinct()


def calendar(counties: DataFrame, hours: DataFrame) -> DataFrame:
    """Every county in every one of ``hours``."""
    first, last = hours.agg(F.min("hour"), F.max("hour")).first()
    first, last = (F.lit(x).cast("timestamp_ntz") for x in (first, last))
    every = F.explode(F.sequence(first, last, interval("1 HOUR"))).alias("hour")
    return counties.select("county", every).join(hours, "hour", "left_semi")


def county_weather(cells: DataFrame, weather: DataFrame) -> DataFrame:
    """Per county and hour: how many of its cells have weather, and the mean of each metric."""
    return (cells.select("county", "cell_lat", "cell_lon").distinct()
            .join(weather, ["cell_lat", "cell_lon"]).groupBy("county", "hour")
            .agg(F.count(F.lit(1)).alias("cells"), *[F.avg(m).alias(m) for m in METRICS]))


def county_hours(rows: DataFrame, polls: DataFrame, obs: DataFrame) -> DataFrame:
    """``rows`` are all valid unplanned feed rows, ``polls`` all landed ones, ``obs`` clean observations.

    A county's weather is that of all cells its outages ever lay in, whether or not there is an
    outage now, and each cell counts once.
    """
    hour = floor_hour(poll_slot_start(F.col("poll_id"))).alias("hour")
    rows = materialize(rows.sparkSession, rows.select(
        "county", "poll_id", "objectid", "status", F.greatest("customers_affected", F.lit(0)).alias("customers"),
        cell_index("latitude").alias("cell_lat"), cell_index("longitude").alias("cell_lon")))
    still_out = rows.where(~F.col("status").eqNullSafe(RESTORED))
    customers = (still_out.groupBy("county", "poll_id").agg(F.sum("customers").alias("customers"))
                 .groupBy("county", hour).agg(F.max("customers").alias("customers")))
    records = (still_out.select("county", hour, "objectid").distinct()
               .groupBy("county", "hour").agg(F.count(F.lit(1)).alias("records")))
    return (calendar(rows.select("county").distinct(), polled_hours(polls))
            .join(customers, ["county", "hour"], "left").join(records, ["county", "hour"], "left")
            .join(county_weather(rows, obs), ["county", "hour"], "left")
            .select("county", "hour", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                        for c in ("customers", "records", "cells")], *METRICS))


def county_hourly_customers_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers out, open records and mean weather per county and polled hour."""
    return county_hours(unplanned(valid_feed_rows(spark, data_dir)),
                        inputs.feed(spark, data_dir).select("poll_id").distinct(),
                        clean_observations(spark, data_dir))


# --- reference SQL (DuckDB dialect) --------------------------------------------

COUNTY_HOURS_SQL = "WITH " + FEED_VALID_CTE + r""",
obs AS (""" + WEATHER_OBS_DEDUP_SQL + r"""),
rows AS (
  SELECT *, date_trunc('hour', TIMESTAMP '2026-02-01 00:00:00' + poll_id * INTERVAL 15 MINUTE) AS hour
  FROM feed_valid WHERE outage_type IS NOT NULL AND outage_type <> 'Planned'),
still_out AS (SELECT * FROM rows WHERE status IS DISTINCT FROM 'Restored'),
hours AS (SELECT DISTINCT date_trunc('hour', TIMESTAMP '2026-02-01 00:00:00' + poll_id * INTERVAL 15 MINUTE)
            AS hour FROM outage_feed),
sums AS (SELECT county, hour, poll_id, sum(greatest(customers_affected, 0)) AS customers
         FROM still_out GROUP BY ALL),
customers AS (SELECT county, hour, max(customers)::BIGINT AS customers FROM sums GROUP BY ALL),
records AS (SELECT county, hour, count(DISTINCT objectid) AS records FROM still_out GROUP BY ALL),
cells AS (SELECT DISTINCT county, CAST(floor(latitude * 10) AS BIGINT) AS cell_lat,
            CAST(floor(longitude * 10) AS BIGINT) AS cell_lon FROM rows),
weather AS (SELECT county, hour, count(*) AS cells,
  """ + ", ".join(f"avg({m}) AS {m}" for m in METRICS) + r"""
  FROM cells JOIN obs USING (cell_lat, cell_lon) GROUP BY ALL)
SELECT county, hour, coalesce(customers, 0) AS customers, coalesce(records, 0) AS records,
  coalesce(cells, 0) AS cells, """ + ", ".join(METRICS) + r"""
FROM (SELECT DISTINCT county FROM rows) CROSS JOIN hours
LEFT JOIN customers USING (county, hour) LEFT JOIN records USING (county, hour)
LEFT JOIN weather USING (county, hour)
"""
