"""Weather forecasts per cell, alerts and learned risks, on given tables and on rows made for the tests."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from gridpulse.plans import cell_forecast, county_weather, learned_forecast
from gridpulse.schemas import METRICS, WEATHER_FORECAST, WEATHER_OBS
from gridpulse.sources.tables import TableStore
from tests.oracle import assert_same, duck

CASES = [(cell_forecast.cell_risk_forecast, cell_forecast.CELL_RISK_FORECAST_SQL),
         (cell_forecast.weather_forecast_comparison, cell_forecast.FORECAST_COMPARISON_SQL),
         (cell_forecast.risk_alerts, cell_forecast.RISK_ALERTS_SQL),
         (county_weather.county_hourly_customers_weather, county_weather.COUNTY_HOURS_SQL),
         (learned_forecast.risk_rule_accuracy, learned_forecast.RULE_ACCURACY_SQL)]
DAY = dt.datetime(2026, 2, 3)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, small, odd, query, sql, folder):
    data = odd if folder == "odd" else small
    assert_same(query(spark, data), duck(data), sql)


def weather(spark, rows):
    """Made-up forecast rows: run, cell, hour after the run's day, wind; the other metrics are harmless."""
    calm = {"temperature_c": 15.0, "precip_mm": 0.0, "apparent_temp_c": 15.0, "humidity_pct": 50.0,
            "pressure_hpa": 1005.0}
    return spark.createDataFrame(
        [(DAY + dt.timedelta(days=run), cell, 0, DAY + dt.timedelta(hours=hour),
          *[({"windspeed_kph": wind} | calm)[m] for m in METRICS], "made up")
         for run, cell, hour, wind in rows], WEATHER_FORECAST)


def test_alert_spells(spark):
    storm, calm = 50.0, 10.0
    rows = [(1, 1, h, storm) for h in (46, 47, 48, 49)]          # across midnight: one spell
    rows += [(1, 1, 50, calm), (1, 1, 51, storm), (1, 1, 53, storm)]     # calm and missing hours end one
    rows += [(1, 2, 30, storm), (1, 3, 30, float("nan")), (1, 4, 30, None)]
    rows += [(0, 1, 49, storm), (0, 2, 31, storm), (0, 9, 1, storm)]      # the run before
    forecast = weather(spark, rows * 2)                          # delivered twice
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    got = {(r["cell_lat"], (r["start_hour"] - DAY) // dt.timedelta(hours=1)): (r["hours"], r["factors"], r["is_new"])
           for r in cell_forecast.run_alerts(forecast, store).collect()}
    assert got == {(1, 46): (4, "wind", False), (1, 51): (1, "wind", True), (1, 53): (1, "wind", True),
                   (2, 30): (1, "wind", True)}

    def sent():
        return sorted((r["issued_at"].day, r["cell_lat"]) for r in store.read_all(
            cell_forecast.ALERTS, cell_forecast._ALERT_SCHEMA).collect())
    assert sent() == [(4, 1), (4, 1), (4, 2)]
    cell_forecast.run_alerts(forecast, store)                    # the same run again
    assert sent() == [(4, 1), (4, 1), (4, 2)]
    cell_forecast.run_alerts(forecast.unionByName(weather(spark, [(2, 1, 53, storm), (2, 7, 60, storm)])), store)
    assert sent() == [(4, 1), (4, 1), (4, 2), (5, 7)]


def test_alerts_without_forecast(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    assert cell_forecast.run_alerts(weather(spark, []), store).count() == 0


def test_persisted_values_are_older_than_the_run(spark):
    # Made-up observations: the value at the run's own hour is not known yet; NULL does not hide older ones.
    obs = spark.createDataFrame(
        [(1, 0, DAY + dt.timedelta(hours=h), None, wind, None, None, None, None, "") for h, wind in
         ((-3, 7.0), (-1, None), (0, 9.0))], WEATHER_OBS)
    runs = spark.createDataFrame([(1, 0, DAY), (1, 0, DAY + dt.timedelta(hours=1)), (2, 0, DAY)],
                                 "cell_lat long, cell_lon long, issued_at timestamp_ntz")
    got = {(r["cell_lat"], r["issued_at"]): (r["observed"], r["windspeed_kph"], r["precip_mm"])
           for r in cell_forecast.persisted_values(obs, runs).collect()}
    assert got == {(1, DAY): (True, 7.0, None), (1, DAY + dt.timedelta(hours=1)): (True, 9.0, None),
                   (2, DAY): (False, None, None)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_learned_forecast(spark, small, odd, folder):
    data = odd if folder == "odd" else small
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    examples = learned_forecast.labelled_cell_hours(spark, data).cache()
    forecast = cell_forecast.forecast_weather(spark, data)
    rows = learned_forecast.run_learned_forecast(examples, forecast, store)
    issued_at = forecast.agg(F.max("issued_at")).first()[0]
    figures = rows.agg(F.count(F.lit(1)), F.count("probability"), F.min("probability"), F.max("probability"),
                       F.count_distinct("probability")).first()
    assert figures[0] == figures[1] == forecast.where(F.col("issued_at") == F.lit(issued_at)).count()
    assert 0 <= figures[2] < figures[3] <= 1 and figures[4] > 10
    assert {r["model"] for r in store.read(learned_forecast.SCORES).collect()} == {"learned", "rule"}
    # Against always predicting the share of outages in the examples.
    past = examples.where(F.col("hour") < F.lit(issued_at))
    share = past.agg(F.avg("label")).first()[0]
    seen = rows.join(examples.select("cell_lat", "cell_lon", F.col("hour").alias("ds"), "label"),
                     ["cell_lat", "cell_lon", "ds"])

    def loss(p):
        return F.avg(-F.log(F.when(F.col("label") == 1, p).otherwise(1 - p)))
    n, learned, constant = seen.agg(F.count(F.lit(1)), loss(F.col("probability")), loss(F.lit(share))).first()
    assert n and learned <= 1.05 * constant


def test_no_later_hour_trains_the_model(spark, small):
    examples = learned_forecast.labelled_cell_hours(spark, small)
    forecast = cell_forecast.forecast_weather(spark, small)
    issued_at = F.lit(forecast.agg(F.max("issued_at")).first()[0])
    # Made up: an outage in every cell-hour from the run on.
    changed = examples.withColumn("label", F.when(F.col("hour") >= issued_at, 1.0).otherwise(F.col("label")))

    def total(rows):
        store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
        return learned_forecast.run_learned_forecast(rows, forecast, store).agg(F.sum("probability")).first()[0]
    assert total(examples) == pytest.approx(total(changed), rel=1e-6)
