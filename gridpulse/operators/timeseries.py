"""Per-county hourly series of the weather seen at outage times.

All steps work on the sparse series (one row per county and hour that has
rows), whose size is bounded by the number of hours, not by the data.  The
dense grid and the forward fill are produced by exploding each sparse row over
the hours up to the next one -- a narrow step -- rather than by joining a
generated calendar, so a stray 1970 start time widens the output but adds no
shuffle of the widened data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridpulse.functions import floor_hour, interval
from gridpulse.schemas import METRICS
from gridpulse.sources.weather import nan_to_null


def forecast_input(joined: DataFrame) -> DataFrame:
    """ds = start_time, county and the metrics, for rows with a start time; NaN as NULL."""
    return nan_to_null(joined.where(F.col("start_time").isNotNull())
                       .select(F.col("start_time").alias("ds"), "county", *METRICS))


def hourly_first(rows: DataFrame, time_col: str = "ds") -> DataFrame:
    """One row per county and hour with rows; each metric separately is the value
    of the earliest row of the hour where it is non-NULL (ties: smallest value).

    Three hash aggregations with map-side combining: per (county, time) the
    smallest value, then per (county, hour) the value at the earliest time.
    """
    t = F.col(time_col)
    per_time = (rows.groupBy("county", t.alias("_t"))
                .agg(*[F.min(m).alias(m) for m in METRICS]))
    return (per_time.groupBy("county", floor_hour("_t").alias("ds"))
            .agg(*[F.min_by(m, F.when(F.col(m).isNotNull(), F.col("_t"))).alias(m)
                   for m in METRICS]))


def _spans(first: DataFrame) -> DataFrame:
    """Each sparse row with ``_next``, the county's next sparse hour (NULL for the last)."""
    w = Window.partitionBy("county").orderBy("ds")
    nxt = F.lead("ds").over(w)
    return first.withColumn("_next", nxt)


def _explode_span(df: DataFrame) -> DataFrame:
    last_hour = F.coalesce(F.col("_next") - interval("1 HOUR"), F.col("ds"))
    return df.select("*", F.posexplode(F.sequence(F.col("ds"), last_hour, interval("1 HOUR")))
                     .alias("_pos", "_hour"))


def hourly_grid(first: DataFrame) -> DataFrame:
    """Dense series: every hour from each county's first to last hour; gaps NULL."""
    exploded = _explode_span(_spans(first))
    return exploded.select(
        "county", F.col("_hour").alias("ds"),
        *[F.when(F.col("_pos") == 0, F.col(m)).alias(m) for m in METRICS])


def forward_fill(first: DataFrame) -> DataFrame:
    """Dense series with each metric carried forward from its last non-NULL hour."""
    w = (Window.partitionBy("county").orderBy("ds")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    filled = _spans(first).select(
        "county", "ds", "_next",
        *[F.last(m, ignorenulls=True).over(w).alias(m) for m in METRICS])
    return _explode_span(filled).select("county", F.col("_hour").alias("ds"), *METRICS)


def last_observation(first: DataFrame) -> DataFrame:
    """Per county: its last hour and, per metric, the hourly-first value of the
    latest hour in which that metric is non-NULL (the last filled row)."""
    return latest_values(first, ["county"], "ds")


def latest_values(rows: DataFrame, keys: list[str], time_col: str) -> DataFrame:
    """Per key: its latest time and, however old, the latest non-NULL value of each metric."""
    return (rows.groupBy(*keys)
            .agg(F.max(time_col).alias(time_col),
                 *[F.max_by(m, F.when(F.col(m).isNotNull(), F.col(time_col))).alias(m)
                   for m in METRICS]))


def last_filled_row(filled: DataFrame) -> DataFrame:
    """The filled series' row with the latest ds per county (long form of
    ``last_observation``)."""
    w = Window.partitionBy("county").orderBy(F.col("ds").desc())
    return (filled.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))
