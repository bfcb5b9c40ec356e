"""Risk forecasts per 0.1-degree grid cell: persistence, real weather forecasts, and alerts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridpulse.functions import (DEFAULT_RULES, FACTORS, RiskRules, factor_conditions, hour_sequence,
                                 risk_flag)
from gridpulse.functions.times import floor_hours_between, utc_seconds
from gridpulse.operators.forecast import flag_risk
from gridpulse.operators.timeseries import latest_values
from gridpulse.plans import inputs
from gridpulse.plans.weather import WEATHER_OBS_DEDUP_SQL, clean_observations
from gridpulse.schemas import METRICS
from gridpulse.session import materialize, run_dir
from gridpulse.sources.tables import TableStore

CELL = ["cell_lat", "cell_lon"]
CELL_FORECAST = "cell_weather_forecasts"
ALERTS = "risk_alerts"

_ALERT_SCHEMA = T.StructType([
    T.StructField("issued_at", T.TimestampNTZType()), T.StructField("cell_lat", T.LongType()),
    T.StructField("cell_lon", T.LongType()), T.StructField("start_hour", T.TimestampNTZType()),
    T.StructField("end_hour", T.TimestampNTZType()), T.StructField("hours", T.LongType()),
    T.StructField("factors", T.StringType())])


def forecast_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast rows with repeated deliveries removed, NaN read as NULL."""
    return inputs.weather_forecast(spark, data_dir).dropDuplicates()


# --- persistence per cell -----------------------------------------------------------

def build_cell_forecast(obs: DataFrame, horizon: int = 24, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Each cell's latest value of every metric, repeated for ``horizon`` hours and flagged."""
    last = latest_values(obs, CELL, "hour")
    rows = last.select(*CELL, F.explode(hour_sequence("hour", 1, horizon)).alias("ds"), *METRICS)
    return flag_risk(rows, rules)


def cell_risk_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the forecast table of all observed cells in full and return it."""
    store = TableStore(spark, run_dir(spark, "cell-forecast"))
    store.publish(build_cell_forecast(inputs.weather_obs(spark, data_dir)), CELL_FORECAST)
    return store.read(CELL_FORECAST)


# --- persistence against real forecasts ----------------------------------------------

def persisted_values(obs: DataFrame, runs: DataFrame) -> DataFrame:
    """Per cell and run, the latest non-NULL value of each metric from before the run.

    Observations and runs are merged into one series per cell, so a single ordered pass finds
    all values; no join compares times.  ``observed`` tells whether there was any row before.
    """
    none = [F.lit(None).cast("double").alias(m) for m in METRICS]
    series = (obs.select(*CELL, F.col("hour").alias("at"), F.lit(True).alias("observed"), *METRICS)
              .unionByName(runs.select(*CELL, F.col("issued_at").alias("at"),
                                       F.lit(None).cast("boolean").alias("observed"), *none)))
    # At the same time the run comes first: what is observed then is not known yet.
    before = (Window.partitionBy(*CELL).orderBy("at", F.col("observed").asc_nulls_first())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (series.select(*CELL, "at", F.col("observed").isNull().alias("is_run"),
                          F.last("observed", ignorenulls=True).over(before).alias("observed"),
                          *[F.last(m, ignorenulls=True).over(before).alias(m) for m in METRICS])
            .where("is_run")
            .select(*CELL, F.col("at").alias("issued_at"), F.coalesce("observed", F.lit(False)).alias("observed"),
                    *METRICS))


def compare_forecasts(forecast: DataFrame, obs: DataFrame, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Mean absolute error of forecast and persistence per metric and lead time."""
    def named(df: DataFrame, prefix: str, *keys: str) -> DataFrame:
        return df.select(*keys, *[F.col(m).alias(f"{prefix}_{m}") for m in METRICS],
                         risk_flag(rules).cast("double").alias(f"{prefix}_forecast_outage"))
    runs = forecast.select(*CELL, "issued_at").distinct()
    known = persisted_values(obs, runs).where("observed")
    rows = (named(forecast, "f", *CELL, "issued_at", "hour")
            .join(named(obs, "t", *CELL, "hour"), [*CELL, "hour"])
            .join(named(known, "p", *CELL, "issued_at"), [*CELL, "issued_at"]))
    names = [*METRICS, "forecast_outage"]
    figures = []
    for name in names:
        f, t, p = (F.col(f"{side}_{name}") for side in "ftp")
        whole = f.isNotNull() & t.isNotNull() & p.isNotNull()
        figures.append(F.struct(
            F.lit(name).alias("metric"), F.count_if(whole).alias("pairs"),
            F.avg(F.when(whole, F.abs(f - t))).alias("forecast_mae"),
            F.avg(F.when(whole, F.abs(p - t))).alias("persistence_mae")))
    # All metrics in one pass; the few rows per lead time are unfolded afterwards.
    return (rows.groupBy(floor_hours_between("issued_at", "hour").alias("lead_hours"))
            .agg(F.array(*figures).alias("figures"))
            .select("lead_hours", F.explode("figures").alias("x"))
            .where("x.pairs > 0")
            .select("x.metric", "lead_hours", "x.pairs", "x.forecast_mae", "x.persistence_mae"))


def weather_forecast_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of the two should feed the risk forecast, by lead time."""
    return compare_forecasts(forecast_weather(spark, data_dir), clean_observations(spark, data_dir))


# --- alerts ------------------------------------------------------------------------------

def newest_runs(forecast: DataFrame) -> tuple[dt.datetime | None, dt.datetime | None]:
    """Issue times of the newest run and of the one before."""
    newest = forecast.agg(F.max("issued_at")).first()[0]
    if newest is None:
        return None, None
    return newest, forecast.where(F.col("issued_at") < F.lit(newest).cast("timestamp_ntz")).agg(
        F.max("issued_at")).first()[0]


def build_alerts(forecast: DataFrame, newest: dt.datetime | None, before: dt.datetime | None,
                 rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """One row per cell and unbroken spell of risky hours in the run ``newest``.

    ``is_new`` is false where the run ``before`` flags one of the spell's hours for the cell.
    """
    def flagged(issued_at: dt.datetime | None) -> DataFrame:
        return forecast.where((F.col("issued_at") == F.lit(issued_at).cast("timestamp_ntz")) & risk_flag(rules))
    conditions = factor_conditions(rules)
    rows = (flagged(newest).select(*CELL, "hour", *[conditions[f].alias(f) for f in FACTORS])
            .groupBy(*CELL, "hour").agg(*[F.bool_or(f).alias(f) for f in FACTORS]))
    announced = flagged(before).select(*CELL, "hour").distinct().withColumn("announced", F.lit(True))
    # Hours and their numbers grow alike within a spell, so their difference names it.
    number = F.row_number().over(Window.partitionBy(*CELL).orderBy("hour"))
    spell = utc_seconds("hour") / 3600 - number
    factors = F.array_join(F.array_compact(F.array(
        *[F.when(F.bool_or(f), F.lit(f)) for f in sorted(FACTORS)])), ",")
    return (rows.join(announced, [*CELL, "hour"], "left").withColumn("spell", spell)
            .groupBy(*CELL, "spell")
            .agg(F.min("hour").alias("start_hour"), F.max("hour").alias("end_hour"),
                 F.count(F.lit(1)).alias("hours"), factors.alias("factors"),
                 F.bool_or("announced").isNull().alias("is_new"))
            .drop("spell"))


def send_alerts(store: TableStore, alerts: DataFrame, issued_at: dt.datetime) -> int:
    """Add the new alerts of a run to the alert table; returns how many were added.

    A run's alerts that the table already holds are not added again.
    """
    stamp = F.lit(issued_at).cast("timestamp_ntz")
    fresh = alerts.where("is_new").withColumn("issued_at", stamp)
    sent = store.read_all(ALERTS, _ALERT_SCHEMA)
    if sent is not None:
        fresh = fresh.join(sent.where(F.col("issued_at") == stamp), ["issued_at", *CELL, "start_hour"],
                           "left_anti")
    fresh = materialize(store.spark, fresh.select(*_ALERT_SCHEMA.fieldNames()))
    added = fresh.count()
    if added:
        store.publish(fresh, ALERTS)
    return added


def run_alerts(forecast: DataFrame, store: TableStore) -> DataFrame:
    """All alerts of the newest run, after the new ones have been added to the alert table."""
    newest, before = newest_runs(forecast)
    alerts = materialize(store.spark, build_alerts(forecast, newest, before))
    if newest is not None:
        send_alerts(store, alerts, newest)
    return alerts


def risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alerts of the newest forecast run."""
    return run_alerts(inputs.weather_forecast(spark, data_dir),
                      TableStore(spark, run_dir(spark, "risk-alerts")))


# --- reference SQL (DuckDB dialect) --------------------------------------------------------

RISK_SQL = {
    "wind": "coalesce({0}windspeed_kph > 35, false)",
    "precipitation": "coalesce({0}precip_mm > 0.5, false)",
    "temperature": "coalesce({0}temperature_c < 0 OR {0}temperature_c > 30, false)",
    "humidity": "coalesce({0}humidity_pct < 30 OR {0}humidity_pct > 70, false)",
    "pressure": "coalesce({0}pressure_hpa < 1000 OR {0}pressure_hpa > 1010, false)",
}


def _flag_sql(table: str = "") -> str:
    return "(" + " OR ".join(rule.format(table) for rule in RISK_SQL.values()) + ")"


FORECAST_CTE = "fc AS (" + WEATHER_OBS_DEDUP_SQL.replace("DISTINCT", "DISTINCT issued_at,").replace(
    "FROM weather_obs", "FROM weather_forecast") + ")"
OBS_CTE = "obs AS (" + WEATHER_OBS_DEDUP_SQL + ")"

CELL_RISK_FORECAST_SQL = f"WITH {OBS_CTE}," + """
last AS (SELECT cell_lat, cell_lon, max(hour) AS l,
  """ + ", ".join(f"arg_max({m}, hour) FILTER ({m} IS NOT NULL) AS {m}" for m in METRICS) + f"""
  FROM obs GROUP BY ALL)
SELECT cell_lat, cell_lon, l + h * INTERVAL 1 HOUR AS ds, {", ".join(METRICS)}, {_flag_sql()} AS forecast_outage
FROM last, range(1, 25) t(h)
"""

_METRIC_COMPARISONS = "\nUNION ALL\n".join(f"""
SELECT '{m}' AS metric, lead_hours, count(*) AS pairs, avg(abs(f.{m} - t.{m})) AS forecast_mae,
  avg(abs(p.v - t.{m})) AS persistence_mae
FROM f JOIN obs t USING (cell_lat, cell_lon, hour)
ASOF JOIN (SELECT cell_lat, cell_lon, hour, {m} AS v FROM obs WHERE {m} IS NOT NULL) p
  ON p.cell_lat = f.cell_lat AND p.cell_lon = f.cell_lon AND f.issued_at > p.hour
WHERE f.{m} IS NOT NULL AND t.{m} IS NOT NULL GROUP BY lead_hours""" for m in METRICS)

FORECAST_COMPARISON_SQL = f"""WITH {FORECAST_CTE}, {OBS_CTE},
f AS (SELECT *, CAST(floor(epoch(hour - issued_at) / 3600) AS BIGINT) AS lead_hours FROM fc),
runs AS (SELECT DISTINCT cell_lat, cell_lon, issued_at FROM fc),
known AS (SELECT r.cell_lat, r.cell_lon, r.issued_at,
  {", ".join(f"arg_max(o.{m}, o.hour) FILTER (o.{m} IS NOT NULL) AS {m}" for m in METRICS)}
  FROM runs r JOIN obs o ON o.cell_lat = r.cell_lat AND o.cell_lon = r.cell_lon AND o.hour < r.issued_at
  GROUP BY ALL)
SELECT 'forecast_outage' AS metric, lead_hours, count(*) AS pairs,
  avg(abs({_flag_sql("f.")}::INT - {_flag_sql("t.")}::INT)) AS forecast_mae,
  avg(abs({_flag_sql("p.")}::INT - {_flag_sql("t.")}::INT)) AS persistence_mae
FROM f JOIN obs t USING (cell_lat, cell_lon, hour)
JOIN known p ON p.cell_lat = f.cell_lat AND p.cell_lon = f.cell_lon AND p.issued_at = f.issued_at
GROUP BY lead_hours
UNION ALL
{_METRIC_COMPARISONS}
"""

RISK_ALERTS_SQL = f"""WITH {FORECAST_CTE},
runs AS (SELECT DISTINCT issued_at FROM fc ORDER BY issued_at DESC LIMIT 2),
flagged AS (SELECT *, {", ".join(f"{rule.format('')} AS {name}" for name, rule in RISK_SQL.items())}
            FROM fc WHERE {_flag_sql()}),
now AS (SELECT *, hour - row_number() OVER (PARTITION BY cell_lat, cell_lon ORDER BY hour) * INTERVAL 1 HOUR
          AS spell FROM flagged WHERE issued_at = (SELECT max(issued_at) FROM runs)),
before AS (SELECT * FROM flagged WHERE issued_at = (SELECT min(issued_at) FROM runs HAVING count(*) = 2))
SELECT n.cell_lat, n.cell_lon, min(n.hour) AS start_hour, max(n.hour) AS end_hour, count(*) AS hours,
  concat_ws(',', {", ".join(f"CASE WHEN bool_or(n.{f}) THEN '{f}' END" for f in sorted(RISK_SQL))}) AS factors,
  count(b.hour) = 0 AS is_new
FROM now n LEFT JOIN before b
  ON b.cell_lat = n.cell_lat AND b.cell_lon = n.cell_lon AND b.hour = n.hour
GROUP BY n.cell_lat, n.cell_lon, n.spell
"""
