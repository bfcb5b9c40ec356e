import datetime as dt

from pyspark.sql import functions as F

from gridpulse.operators import timeseries as ts
from gridpulse.operators.forecast import forecast_table
from gridpulse.schemas import METRICS


def _rows(spark):
    # Hand-built outage-time weather: two counties, ties, gaps and a NULL time.
    def t(h, m):
        return dt.datetime(2025, 5, 1, h, m)
    data = [("A", t(10, 5), None, 10.0), ("A", t(10, 40), 20.0, 40.0),
            ("A", t(13, 10), None, 14.0), ("A", t(13, 10), None, 12.0),
            ("A", t(13, 50), None, 50.0), ("A", None, 99.0, 99.0),
            ("B", t(8, 30), None, None), (None, t(9, 0), 5.0, 5.0)]
    df = spark.createDataFrame(data, "county string, start_time timestamp_ntz, "
                                     "temperature_c double, windspeed_kph double")
    others = [m for m in METRICS if m not in ("temperature_c", "windspeed_kph")]
    return df.select("county", "start_time", "temperature_c", "windspeed_kph",
                     *[F.lit(None).cast("double").alias(m) for m in others])


def test_hourly_series_and_forecast(spark):
    first = ts.hourly_first(ts.forecast_input(_rows(spark)).where(F.col("county").isNotNull()))
    filled = {(r["county"], r["ds"].hour): (r["temperature_c"], r["windspeed_kph"])
              for r in ts.forward_fill(first).collect()}
    assert filled[("A", 10)] == (20.0, 10.0)
    assert filled[("A", 11)] == (20.0, 10.0)
    assert filled[("A", 12)] == (20.0, 10.0)
    assert filled[("A", 13)] == (20.0, 12.0)
    assert filled[("B", 8)] == (None, None)
    assert len(filled) == 5
    grid = {(r["county"], r["ds"].hour): r["windspeed_kph"] for r in ts.hourly_grid(first).collect()}
    assert grid[("A", 11)] is None and grid[("A", 13)] == 12.0
    short = ts.last_observation(first)
    long = ts.last_filled_row(ts.forward_fill(first))
    assert sorted(map(tuple, short.select("county", "ds", *METRICS).collect())) == \
        sorted(map(tuple, long.select("county", "ds", *METRICS).collect()))
    fc = forecast_table(short).collect()
    assert len(fc) == 48
    assert not any(r["forecast_outage"] for r in fc)
    a = sorted(r["ds"] for r in fc if r["county"] == "A")
    assert a[0] == dt.datetime(2025, 5, 1, 14) and a[-1] == dt.datetime(2025, 5, 2, 13)
    assert all(r["windspeed_kph"] == 12.0 for r in fc if r["county"] == "A")


def test_empty_input_gives_empty_forecast(spark):
    empty = _rows(spark).limit(0)
    assert forecast_table(ts.last_observation(ts.hourly_first(ts.forecast_input(empty)))).count() == 0
