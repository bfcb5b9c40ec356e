import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridpulse.functions import (coerce_count, epoch_ms_to_utc, floor_hour, format_timestamp,
                                 mercator_to_lonlat, parse_timestamp, pick_axis, risk_flag)
from gridpulse.operators import checks
from gridpulse.operators.models import join_outage_weather, stg_outages
from gridpulse.operators.upsert import upsert_by_version
from gridpulse.schemas import METRICS


def test_coordinates(spark):
    rows = [(-13627361.0, 4544761.0, None, None), (None, None, -13162828.0, 4035813.0),
            (0.0, 4544761.0, None, None), (None, None, 0.0, 0.0)]
    df = spark.createDataFrame(rows, "gx double, gy double, ax double, ay double")
    lon, lat = mercator_to_lonlat(pick_axis("gx", "ax"), pick_axis("gy", "ay"))
    got = [(r[0], r[1]) for r in df.select(lon, lat).collect()]
    assert got[0][0] == pytest.approx(-122.416667, abs=1e-6)
    assert got[0][1] == pytest.approx(37.754204, abs=1e-6)
    assert got[1][0] == pytest.approx(-118.243696, abs=1e-6)
    assert got[1][1] == pytest.approx(34.052197, abs=1e-6)
    assert got[2] == (None, None)
    assert got[3] == (0.0, 0.0)


def test_epoch_ms(spark):
    df = spark.createDataFrame([(1746100800999,), (-1,), (None,)], "ms long")
    got = [r[0] for r in df.select(epoch_ms_to_utc("ms")).collect()]
    assert got == [dt.datetime(2025, 5, 1, 12, 0, 0), dt.datetime(1969, 12, 31, 23, 59, 59), None]


@pytest.mark.parametrize("raw,want", [
    ("12.7", 12), ("-3.9", -3), ("1e3", 1000), (" 45 ", 45), ("12.0", 12), ("-1", -1),
    ("0.9999999999", 0), ("n/a", 0), ("1,200", 0), ("12d", 0), ("inf", 0), ("", 0),
    (None, 0), ("TBD", 0), ("NaN", 0), ("1e40", 0)])
def test_coerce_count(spark, raw, want):
    df = spark.createDataFrame([(raw,)], "raw string")
    assert df.select(coerce_count("raw")).first()[0] == want


def test_parse_and_format(spark):
    df = spark.createDataFrame([("NaT",), ("2025-05-01",)], "s string")
    got = [r[0] for r in df.select(parse_timestamp("s")).collect()]
    assert got == [None, dt.datetime(2025, 5, 1)]
    ts = spark.createDataFrame([(dt.datetime(2025, 5, 1, 7, 5, 9),)], "t timestamp_ntz")
    assert ts.select(format_timestamp("t")).first()[0] == "2025-05-01 07:05:09"


def test_time_helpers_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.sql("SELECT TIMESTAMP_NTZ'2026-03-08 02:30:00' AS t, 1772937000000 AS ms")
        row = df.select(floor_hour("t"), epoch_ms_to_utc("ms")).first()
        assert row[0] == dt.datetime(2026, 3, 8, 2, 0)
        assert row[1] == dt.datetime(2026, 3, 8, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_upsert_replaces_inserts_and_keeps(spark):
    schema = "objectid long, cause string, last_poll_id long"
    target = spark.createDataFrame([(1, "wind", 1), (2, "tree", 1)], schema)
    src = spark.createDataFrame([(2, None, 2), (3, "ice", 2)], schema)
    once = upsert_by_version(target, src)
    assert sorted(map(tuple, once.collect())) == [(1, "wind", 1), (2, None, 2), (3, "ice", 2)]
    twice = upsert_by_version(once, src)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))
    older = spark.createDataFrame([(2, "old", 0)], schema)
    assert sorted(map(tuple, upsert_by_version(once, older).collect())) == \
        sorted(map(tuple, once.collect()))


def _outages(spark, ids):
    cols = ["incident_id", "start_time", "county", "latitude", "longitude", "utility_company",
            "customers_affected", "outage_type", "status"]
    rows = [(i, None, "A", 1.0, 2.0, "U", 1, "Not Planned", "Active") for i in ids]
    return spark.createDataFrame(rows, "incident_id string, start_time timestamp_ntz, "
                                       "county string, latitude double, longitude double, "
                                       "utility_company string, customers_affected long, "
                                       "outage_type string, status string").select(*cols)


def test_join_fanout_and_checks(spark):
    o = _outages(spark, ["A", "A", "B", None])
    wrows = [(k, 0.0, 0.0, *([1.0] * 6)) for k in ["A", "A", "A", "C", None]]
    w = spark.createDataFrame(wrows, "incident_id string, latitude double, longitude double, "
                                     + ", ".join(f"{m} double" for m in METRICS))
    joined = join_outage_weather(o, w)
    got = sorted((r["incident_id"] or "", r["temperature_c"]) for r in joined.collect())
    assert len(got) == 8
    assert got.count(("A", 1.0)) == 6
    assert ("B", None) in got and ("", None) in got
    keys = _outages(spark, ["A", "A", "A", "B", None, None])
    assert checks.summarize(checks.not_null_failures(keys, "incident_id"), "not_null",
                            "m").first()["failures"] == 2
    dup = checks.unique_failures(keys, "incident_id").collect()
    assert [(r["unique_field"], r["n_records"]) for r in dup] == [("A", 3)]


def test_planned_filter(spark):
    types = ["Planned", None, "planned", "Not Planned"]
    rows = [(i, t) for i, t in enumerate(types)]
    df = spark.createDataFrame(rows, "objectid long, outage_type string")
    df = df.select("objectid", "outage_type", *[F.lit(None).cast(c).alias(n) for n, c in [
        ("incident_id", "string"), ("start_time", "timestamp_ntz"), ("county", "string"),
        ("latitude", "double"), ("longitude", "double"), ("utility_company", "string"),
        ("customers_affected", "long"), ("status", "string")]])
    kept = sorted(r["outage_type"] for r in stg_outages(df).collect())
    assert kept == ["Not Planned", "planned"]


BASE = {"windspeed_kph": 10.0, "precip_mm": 0.0, "temperature_c": 20.0, "humidity_pct": 50.0,
        "pressure_hpa": 1005.0, "apparent_temp_c": 20.0}
NAN = float("nan")


@pytest.mark.parametrize("metric,value,flagged", [
    ("windspeed_kph", 35.0, False), ("windspeed_kph", None, False), ("windspeed_kph", NAN, False),
    ("windspeed_kph", 35.1, True), ("precip_mm", 0.5, False), ("precip_mm", NAN, False),
    ("precip_mm", 0.51, True), ("temperature_c", 0.0, False), ("temperature_c", 30.0, False),
    ("temperature_c", None, False), ("temperature_c", -0.1, True), ("temperature_c", 30.1, True),
    ("humidity_pct", 30.0, False), ("humidity_pct", 70.0, False), ("humidity_pct", NAN, False),
    ("humidity_pct", 29.9, True), ("humidity_pct", 70.1, True), ("pressure_hpa", 1000.0, False),
    ("pressure_hpa", 1010.0, False), ("pressure_hpa", None, False), ("pressure_hpa", 999.9, True),
    ("pressure_hpa", 1010.1, True), ("pressure_hpa", 1013.25, True),
    ("apparent_temp_c", -50.0, False), ("apparent_temp_c", 99.0, False)])
def test_risk_boundaries(spark, metric, value, flagged):
    row = dict(BASE, **{metric: value})
    schema = T.StructType([T.StructField(k, T.DoubleType()) for k in row])
    df = spark.createDataFrame([tuple(row.values())], schema)
    assert df.select(risk_flag()).first()[0] is flagged
