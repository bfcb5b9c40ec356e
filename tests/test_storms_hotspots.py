"""Storms, hotspots and threshold search, against plain versions and on rows made for the tests."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gridpulse.functions import DEFAULT_RULES
from gridpulse.operators.components import connected_components
from gridpulse.operators.running import running_totals
from gridpulse.plans import hotspots, storms, thresholds
from gridpulse.plans.history import OUTAGE_LIFECYCLE_SQL
from gridpulse.plans.ingest import OUTAGE_TABLE_SQL
from gridpulse.plans.weather import WEATHER_OBS_DEDUP_SQL
from gridpulse.schemas import METRICS
from tests.oracle import assert_same, duck, normalize

DAY = dt.datetime(2026, 2, 3)
HOUR = dt.timedelta(hours=1)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", [(hotspots.outage_hotspots, hotspots.HOTSPOTS_SQL),
                                       (thresholds.best_risk_thresholds, thresholds.BEST_THRESHOLDS_SQL)],
                         ids=["outage_hotspots", "best_risk_thresholds"])
def test_matches_sql(spark, small, odd, query, sql, folder):
    data = odd if folder == "odd" else small
    assert_same(query(spark, data), duck(data), sql)


def plain_storms(severe, starts):
    """Flood fill over ``{(hour, lat, lon): (wind, rain)}``; ``starts`` are (hour, lat, lon, customers)."""
    left, out = set(severe), []
    while left:
        first = min(left)
        left.remove(first)
        storm, edge = {first}, [first]
        while edge:
            hour, lat, lon = edge.pop()
            for near in ((hour - HOUR, lat, lon), (hour + HOUR, lat, lon), (hour, lat - 1, lon), (hour, lat + 1, lon),
                         (hour, lat, lon - 1), (hour, lat, lon + 1)):
                if near in left:
                    left.remove(near)
                    storm.add(near)
                    edge.append(near)
        worst = [max((severe[x][i] for x in storm if severe[x][i] is not None), default=None) for i in (0, 1)]
        hit = [s[3] for s in starts if s[:3] in storm]
        out.append((*first, max(storm)[0], len({x[1:] for x in storm}), len(storm), *worst, len(hit), sum(hit)))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_storms_match_a_flood_fill(spark, small, odd, folder):
    data = odd if folder == "odd" else small
    con = duck(data)
    severe = {r[:3]: r[3:] for r in con.sql(
        f"SELECT hour, cell_lat, cell_lon, windspeed_kph, precip_mm FROM ({WEATHER_OBS_DEDUP_SQL}) "
        "WHERE windspeed_kph > 35 OR precip_mm > 0.5").fetchall()}
    starts = con.sql(
        "SELECT date_trunc('hour', start_time), floor(latitude * 10)::BIGINT, floor(longitude * 10)::BIGINT, "
        f"max_customers FROM ({OUTAGE_TABLE_SQL}) JOIN ({OUTAGE_LIFECYCLE_SQL}) USING (objectid) "
        "WHERE outage_type IS NOT NULL AND outage_type <> 'Planned'").fetchall()
    want = plain_storms(severe, starts)
    assert want and normalize(storms.storm_impacts(spark, data).collect()) == normalize(want)


def test_storm_shapes(spark):
    # Made-up weather: a chain over cells and hours, a corner that doesn't touch, a gap in time.
    hours = [(0, 5, 5), (1, 5, 5), (1, 5, 6), (2, 5, 6), (2, 6, 6), (1, 4, 4), (4, 5, 5), (9, 0, 0), (9, -1, 0)]
    obs = spark.createDataFrame([(DAY + h * HOUR, lat, lon, 50.0, None) for h, lat, lon in hours]
                                + [(DAY + 3 * HOUR, 5, 5, 35.0, 0.5), (DAY + 3 * HOUR, 5, 6, None, None)],
                                "hour timestamp_ntz, cell_lat long, cell_lon long, windspeed_kph double, "
                                "precip_mm double").withColumns(
        {m: F.lit(None).cast("double") for m in METRICS if m not in ("windspeed_kph", "precip_mm")})
    found = storms.trace_storms(storms.severe_hours(obs)).groupBy("storm").count().collect()
    assert {((r["storm"]["hour"] - DAY) // HOUR, r["storm"]["cell_lat"], r["storm"]["cell_lon"]): r["count"]
            for r in found} == {(0, 5, 5): 5, (1, 4, 4): 1, (4, 5, 5): 1, (9, -1, 0): 2}
    assert storms.trace_storms(storms.severe_hours(obs.where("false"))).count() == 0


def test_components(spark):
    chain = [(i, i + 1) for i in range(50)] + [(100, 101), (101, 100), (7, 7)]
    found = connected_components(spark.createDataFrame(chain, "a long, b long"))
    assert Counter(r["component"] for r in found.collect() if r["node"] != r["component"]) == {0: 50, 100: 1}


def test_running_totals(spark):
    rows = spark.range(1000).select((F.col("id") % 2).cast("string").alias("s"), F.col("id").alias("at"),
                                    F.lit(1).alias("n"))
    found = running_totals(rows, "s", "at", ["n"])
    assert found.count() == 1000 and found.where("upto_n != at DIV 2 + 1").count() == 0


def test_thresholds_prefer_fewer_flags_and_keep_missing_cases(spark):
    # Made-up cases: wind tells outages apart at any value from 20 up to 40; one metric is always missing.
    cases = spark.createDataFrame([(10.0, 0.0), (20.0, 0.0), (40.0, 1.0), (None, 0.0), (None, 1.0)],
                                  "windspeed_kph double, label double").withColumns(
        {m: F.lit(None if m == "precip_mm" else 5.0).cast("double") for m in METRICS if m != "windspeed_kph"})
    best = thresholds.best_thresholds(cases)
    rows = {(r["metric"], r["side"]): tuple(r)[2:] for r in best.collect()}
    assert len(rows) == 8
    assert rows["windspeed_kph", "above"] == (20.0, 1, 1, 0.5, 0.5)
    assert rows["precip_mm", "above"] == (None,) * 5
    assert rows["temperature_c", "below"] == (5.0, 0, 0, 0.0, 0.0)
    rules = thresholds.learned_rules(best)
    assert (rules.wind_above, rules.precip_above) == (20.0, DEFAULT_RULES.precip_above)
    assert {tuple(r)[2:] for r in thresholds.best_thresholds(cases.where("label = 0")).collect()} == {(None,) * 5}


def test_hotspots_without_spread(spark):
    cells = spark.createDataFrame([(0, 0), (0, 1), (5, 5)], "cell_lat long, cell_lon long")
    none = spark.createDataFrame([], "latitude double, longitude double")
    assert {tuple(r) for r in hotspots.hotspots(cells, none).collect()} == {
        (0, 0, 0, 2, 0, None), (0, 1, 0, 2, 0, None), (5, 5, 0, 1, 0, None)}
    assert hotspots.hotspots(cells.limit(1), none).first()["z_score"] is None
    assert hotspots.hotspots(cells.limit(0), none).count() == 0
