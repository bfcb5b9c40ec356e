"""How many customers each county will have without power: a likely and a bad case per hour.

Counties differ in size by orders of magnitude, but the same weather is harmless or bad in all
of them.  So a regression tree learns from the weather how high an hour stands among all hours
of its county, from 0 (fewest customers out) to 1 (most).  Each leaf of the tree is a kind of
weather; the levels of its hours are then read off each county's own past.  Where the weather
tells nothing, or a kind of weather was seen only briefly, that is the county's plain quantile.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from itertools import chain

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridpulse.functions import cell_index, floor_hour, poll_slot_start
from gridpulse.operators.models import unplanned
from gridpulse.plans import inputs
from gridpulse.plans.cell_forecast import forecast_weather, newest_runs
from gridpulse.plans.county_weather import calendar, county_hours, county_weather
from gridpulse.plans.ingest import valid_feed_rows
from gridpulse.plans.risk_model import TRAIN_SHARE
from gridpulse.plans.weather import clean_observations
from gridpulse.schemas import METRICS
from gridpulse.session import materialize, run_dir
from gridpulse.sources.tables import TableStore

FORECAST = "customers_out_forecast"
SCORES = "customers_out_scores"
CASES = {"likely_customers": 0.5, "high_customers": 0.9}
PRIOR_HOURS = 72  # of a kind of weather, before its own levels count as much as the plain ones


class CustomerLevels:
    """Levels that a county's customers out stay below with the chances of ``CASES``, by its weather."""

    def __init__(self, examples: DataFrame):
        order = Window.partitionBy("county").orderBy("customers", F.xxhash64("hour"))
        place = (F.row_number().over(order) - 0.5) / F.count(F.lit(1)).over(Window.partitionBy("county"))
        self.means = examples.agg(*[F.coalesce(F.avg(m), F.lit(0.0)).alias(m) for m in METRICS]).first().asDict()
        lessons = materialize(examples.sparkSession, self._features(examples.withColumn("place", place)))
        self.tree, self.own = None, None
        if lessons.isEmpty():
            return
        self.tree = DecisionTreeRegressor(labelCol="place", leafCol="leaf", maxDepth=3,
                                          minWeightFractionPerNode=0.05, seed=1).fit(lessons)
        chances = list(CASES.values())
        kinds = self.tree.transform(lessons).groupBy("leaf").agg(
            F.countDistinct("hour").alias("hours"), F.percentile_approx("place", chances).alias("levels")).collect()
        levels = {k["leaf"]: [q + (own - q) * k["hours"] / (k["hours"] + PRIOR_HOURS)
                              for q, own in zip(chances, k["levels"])] for k in kinds}
        self.own = examples.groupBy("county").agg(F.create_map(*chain.from_iterable(
            (F.lit(leaf), F.percentile_approx("customers", at)) for leaf, at in levels.items())).alias("levels"))

    def _features(self, rows: DataFrame) -> DataFrame:
        filled = {f"x_{m}": F.coalesce(F.col(m), F.lit(mean)) for m, mean in self.means.items()}
        return VectorAssembler(inputCols=list(filled), outputCol="features").transform(rows.withColumns(filled))

    def predict(self, rows: DataFrame) -> DataFrame:
        """``rows`` of known counties with a column for each case."""
        if self.tree is None:
            return rows.withColumns({name: F.lit(0.0) for name in CASES}).where("false")
        found = self.tree.transform(self._features(rows)).join(self.own, "county")
        return found.select(*rows.columns, *[F.col("levels")[F.col("leaf")][i].cast("double").alias(name)
                                             for i, name in enumerate(CASES)])


def quantile_loss(chance: float, predicted: Column, true: Column) -> Column:
    """Cost of a predicted level: what it misses counts ``chance``, what it adds the rest."""
    return F.greatest(chance * (true - predicted), (chance - 1) * (true - predicted))


def held_out_losses(examples: DataFrame, share: float = TRAIN_SHARE) -> DataFrame:
    """Mean loss of each case on later hours, and that of the county's plain quantile."""
    first, last = examples.agg(F.min("hour"), F.max("hour")).first()
    hours = 0 if first is None else (last - first) // timedelta(hours=1) + 1
    cut = F.lit(first and first + timedelta(hours=int(hours * share))).cast("timestamp_ntz")
    earlier = examples.where(F.col("hour") < cut)
    plain = earlier.groupBy("county").agg(F.percentile_approx("customers", list(CASES.values())).alias("plain"))
    scored = CustomerLevels(earlier).predict(examples.where(F.col("hour") >= cut)).join(plain, "county")
    return scored.agg(F.array(*[F.struct(
        F.lit(name).alias("forecast"), F.count(F.lit(1)).alias("rows"),
        F.avg(quantile_loss(chance, F.col(name), F.col("customers"))).alias("loss"),
        F.avg(quantile_loss(chance, F.col("plain")[i], F.col("customers"))).alias("plain_loss"))
        for i, (name, chance) in enumerate(CASES.items())]).alias("s")).select(F.inline("s"))


def run_customers_forecast(rows: DataFrame, polls: DataFrame, obs: DataFrame, forecast: DataFrame,
                           store: TableStore) -> DataFrame:
    """Replace the forecast table by the newest run's levels, and the table of losses beside it.

    ``rows``, ``polls`` and ``obs`` are as for ``county_hours``; only what is earlier than the run is used.
    """
    issued_at: datetime | None = newest_runs(forecast)[0]
    start = F.lit(issued_at).cast("timestamp_ntz")
    earlier = floor_hour(poll_slot_start(F.col("poll_id"))) < start
    rows = materialize(store.spark, rows.where(earlier))
    examples = materialize(store.spark, county_hours(rows, polls.where(earlier), obs.where(F.col("hour") < start)))
    store.publish(held_out_losses(examples), SCORES)
    run = forecast.where(F.col("issued_at") == start)
    cells = rows.select("county", cell_index("latitude").alias("cell_lat"), cell_index("longitude").alias("cell_lon"))
    ahead = (calendar(rows.select("county").distinct(), run.select("hour").distinct())
             .join(county_weather(cells, run), ["county", "hour"], "left"))
    store.publish(CustomerLevels(examples).predict(ahead).select(
        "county", F.col("hour").alias("ds"), *CASES), FORECAST)
    return store.read(FORECAST)


def customers_out_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likely and high customers out per county and hour of the newest weather forecast."""
    return run_customers_forecast(unplanned(valid_feed_rows(spark, data_dir)),
                                  inputs.feed(spark, data_dir).select("poll_id").distinct(),
                                  clean_observations(spark, data_dir), forecast_weather(spark, data_dir),
                                  TableStore(spark, run_dir(spark, "customers-forecast")))
