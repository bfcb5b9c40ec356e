"""Forecast of customers out, on the given feed and on hours made for the tests."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from gridpulse.plans import customers_forecast, inputs
from gridpulse.plans.cell_forecast import forecast_weather
from gridpulse.plans.county_weather import county_hourly_customers_weather
from gridpulse.plans.ingest import valid_feed_rows
from gridpulse.operators.models import unplanned
from gridpulse.plans.weather import clean_observations
from gridpulse.schemas import METRICS
from gridpulse.sources.tables import TableStore

HOURS = "county string, hour timestamp_ntz, customers long, " + ", ".join(f"{m} double" for m in METRICS)
START = dt.datetime(2026, 2, 1)


def made_hours(spark, hours):
    """Two made-up counties; every fifth day is a storm in both, with a hundred times the customers."""
    rows = []
    for i in range(hours):
        storm = i // 24 % 5 == 4
        for county, size in (("big", 1000), ("small", 10)):
            rows.append((county, START + dt.timedelta(hours=i), size * (100 if storm else 1) + i % 7,
                         5.0, 90.0 if storm else 10.0, *[None] * (len(METRICS) - 2)))
    return spark.createDataFrame(rows, HOURS)


def test_storms_raise_each_county_by_its_own_measure(spark):
    hours = made_hours(spark, 960)
    weather = hours.where("hour IN (timestamp_ntz'2026-02-01 00:00:00', timestamp_ntz'2026-02-05 00:00:00')")
    found = {(r["county"], r["windspeed_kph"]): (r["likely_customers"], r["high_customers"])
             for r in customers_forecast.CustomerLevels(hours).predict(weather).collect()}
    for county, size in (("big", 1000), ("small", 10)):
        calm, storm = found[county, 10.0], found[county, 90.0]
        assert size <= calm[0] <= calm[1] < size + 7
        assert storm[0] <= storm[1] and storm[1] >= 100 * size
    losses = customers_forecast.held_out_losses(hours).collect()
    assert [r["rows"] for r in losses] == [480, 480]
    assert all(r["loss"] <= r["plain_loss"] for r in losses)


def test_without_hours_or_weather(spark):
    hours = made_hours(spark, 48)
    assert customers_forecast.CustomerLevels(hours.where("false")).predict(hours).count() == 0
    assert [r["rows"] for r in customers_forecast.held_out_losses(hours.where("false")).collect()] == [0, 0]
    blank = hours.withColumns({m: F.lit(None).cast("double") for m in METRICS})
    found = customers_forecast.CustomerLevels(blank).predict(blank)
    assert found.count() == found.where("likely_customers <= high_customers").count() == 96


def test_quantile_loss(spark):
    rows = spark.createDataFrame([(10.0, 4.0), (4.0, 10.0)], "p double, y double")
    loss = customers_forecast.quantile_loss(0.9, F.col("p"), F.col("y"))
    assert [r[0] for r in rows.select(loss).collect()] == pytest.approx([0.6, 5.4])


def test_near_the_plain_quantile_or_better_and_blind_to_later_hours(spark, medium):
    forecast = forecast_weather(spark, medium)
    issued = forecast.agg(F.max("issued_at")).first()[0]
    start = F.lit(issued).cast("timestamp_ntz")
    rows, polls = unplanned(valid_feed_rows(spark, medium)), inputs.feed(spark, medium).select("poll_id").distinct()
    obs = clean_observations(spark, medium)

    def run(rows, polls, obs):
        store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
        return customers_forecast.run_customers_forecast(rows, polls, obs, forecast, store), store
    found, store = run(rows, polls, obs)
    assert found.count() == found.dropDuplicates(["county", "ds"]).dropna().count()
    assert found.where("0 <= likely_customers AND likely_customers <= high_customers").count() == found.count()
    assert store.read(customers_forecast.SCORES).count() == 2

    truth = county_hourly_customers_weather(spark, medium).select("county", F.col("hour").alias("ds"), "customers")
    plain = truth.where(F.col("ds") < start).groupBy("county").agg(*[
        F.expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY customers)").alias(f"plain_{name}")
        for name, q in customers_forecast.CASES.items()])
    judged = found.join(truth, ["county", "ds"]).join(plain, "county")
    for name, q in customers_forecast.CASES.items():
        own, other = judged.agg(*[F.avg(customers_forecast.quantile_loss(q, F.col(c), F.col("customers")))
                                  for c in (name, f"plain_{name}")]).first()
        assert own <= 1.05 * other

    first_later = (issued - START) // dt.timedelta(minutes=15)
    again, _ = run(rows.where(F.col("poll_id") < first_later), polls.where(F.col("poll_id") < first_later),
                   obs.where(F.col("hour") < start))
    total = [df.agg(F.sum("likely_customers"), F.sum("high_customers")).first() for df in (found, again)]
    assert tuple(total[0]) == pytest.approx(tuple(total[1]))
