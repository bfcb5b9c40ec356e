"""County hourly series, the persistence forecast and the reports built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridpulse.functions import (DEFAULT_RULES, FACTORS, RiskRules, factor_conditions,
                                 format_timestamp, risk_flag, utc_day)
from gridpulse.operators import timeseries as ts
from gridpulse.operators.forecast import forecast_table
from gridpulse.plans.models import MODELS_CTE, build_models, run_models
from gridpulse.plans.weather import WEATHER_ENRICH_SQL, run_enrich
from gridpulse.schemas import FORECAST_COLUMNS, METRICS
from gridpulse.session import materialize, run_dir
from gridpulse.sources.tables import TableStore
from gridpulse.sources.weather import nan_to_null

FORECAST = "county_weather_forecasts"
EXPORT = "county_weather_forecasts_text"


def _first(spark: SparkSession, data_dir: str, weather: DataFrame | None = None) -> DataFrame:
    joined = build_models(spark, data_dir, weather).joined
    return ts.hourly_first(ts.forecast_input(joined))


def county_hourly_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per county and hour with rows: each metric's earliest non-NULL value."""
    return _first(spark, data_dir).select("county", "ds", *METRICS)


def county_hourly_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense hourly series per county, gaps NULL."""
    return ts.hourly_grid(_first(spark, data_dir))


def county_filled_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense hourly series per county with every metric carried forward."""
    return ts.forward_fill(_first(spark, data_dir))


def county_last_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each county's last filled hourly row (the state the forecast repeats)."""
    return ts.last_observation(_first(spark, data_dir)).select("county", "ds", *METRICS)


def build_forecast(spark: SparkSession, data_dir: str, horizon: int = 24,
                   rules: RiskRules = DEFAULT_RULES,
                   weather: DataFrame | None = None) -> DataFrame:
    """The flagged persistence forecast, computed without writing anything."""
    return forecast_table(ts.last_observation(_first(spark, data_dir, weather)), horizon, rules)


def run_forecast(joined: DataFrame, store: TableStore, horizon: int = 24,
                 rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Forecast from a joined model table and replace the forecast table in full."""
    fc = forecast_table(ts.last_observation(ts.hourly_first(ts.forecast_input(joined))),
                        horizon, rules)
    store.publish(fc, FORECAST)
    return store.read(FORECAST)


def county_risk_forecast(spark: SparkSession, data_dir: str, horizon: int = 24,
                         rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """For each county, its last hourly weather repeated for ``horizon`` hours after
    its latest outage hour, with the risk flag; published as the forecast table."""
    store = TableStore(spark, run_dir(spark, "forecast"))
    return run_forecast(build_models(spark, data_dir).joined, store, horizon, rules)


def observed_weather_forecast(spark: SparkSession, data_dir: str, horizon: int = 24) -> DataFrame:
    """The county forecast with weather taken from the observation grid.

    In order: enrich outage records from the observations, build and check the
    models over that weather, then forecast and replace the forecast table.
    """
    store = TableStore(spark, run_dir(spark, "observed-forecast"))
    enriched = run_enrich(spark, data_dir, store)
    joined = run_models(spark, data_dir, store, weather=enriched)
    return run_forecast(joined, store, horizon)


def forecast_outage_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged forecast hours per county."""
    return (build_forecast(spark, data_dir).groupBy("county")
            .agg(F.count_if("forecast_outage").alias("hours")))


def top_counties(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` counties with the most flagged forecast hours (ties by name)."""
    hours = forecast_outage_hours(spark, data_dir)
    w = Window.orderBy(F.desc("hours"), F.asc("county"))
    # Input is one row per county, so the global ordering sorts a bounded set.
    return (hours.orderBy(F.desc("hours"), F.asc("county")).limit(k)
            .select(F.row_number().over(w).cast("int").alias("place"), "county", "hours"))


def risk_factor_impact(spark: SparkSession, data_dir: str,
                       rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Forecast hours in which each weather rule fires (rules overlap)."""
    conds = factor_conditions(rules)
    counts = build_forecast(spark, data_dir, rules=rules).agg(
        *[F.count_if(conds[f]).alias(f) for f in FACTORS])
    stack = ", ".join(f"'{f}', `{f}`" for f in FACTORS)
    return counts.select(F.expr(f"stack({len(FACTORS)}, {stack}) AS (factor, hours)"))


def forecast_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast with ds rendered as 'yyyy-MM-dd HH:mm:ss', replaced in full."""
    store = TableStore(spark, run_dir(spark, "forecast-export"))
    text = build_forecast(spark, data_dir).withColumn("ds", format_timestamp("ds"))
    store.publish(text.select(*FORECAST_COLUMNS), EXPORT)
    return store.read(EXPORT)


def historical_risk_flags(spark: SparkSession, data_dir: str,
                          rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """The forecast's risk rules applied to the weather at past outages, per county."""
    joined = nan_to_null(build_models(spark, data_dir).joined)
    flag = risk_flag(rules)
    any_weather = F.greatest(*[F.col(m).isNotNull() for m in METRICS])
    return joined.groupBy("county").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(flag).alias("flagged"),
        F.count_if(any_weather).alias("with_weather"),
        F.count_distinct(F.when(flag, F.col("incident_id"))).alias("flagged_incidents"))


def county_daily_weather_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per county and UTC day: distinct incidents, joined rows and mean weather."""
    joined = nan_to_null(build_models(spark, data_dir).joined)
    rows = joined.where(F.col("start_time").isNotNull())
    return rows.groupBy("county", utc_day("start_time").alias("day")).agg(
        F.count_distinct("incident_id").alias("incidents"),
        F.count(F.lit(1)).alias("row_count"),
        *[F.avg(m).alias(m) for m in METRICS])


CORR_METRICS = ["windspeed_kph", "temperature_c", "pressure_hpa", "humidity_pct"]


def weather_outage_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population Pearson r between each daily mean metric and daily incidents.

    Conditional on a county-day having an outage; NULL when fewer than two
    pairs or either side is constant.
    """
    daily = county_daily_weather_outages(spark, data_dir)
    y = F.col("incidents").cast("double")
    aggs = []
    for m in CORR_METRICS:
        x = F.col(m)
        y_m = F.when(x.isNotNull(), y)
        aggs += [F.count(x).alias(f"{m}__n"),
                 F.covar_pop(x, y_m).alias(f"{m}__cov"),
                 F.stddev_pop(x).alias(f"{m}__sx"),
                 F.stddev_pop(y_m).alias(f"{m}__sy")]
    stats = daily.agg(*aggs)
    rows = []
    for m in CORR_METRICS:
        n, cov, sx, sy = (F.col(f"{m}__{s}") for s in ("n", "cov", "sx", "sy"))
        r = F.when(n >= 2, F.try_divide(cov, sx * sy))
        rows.append(F.struct(F.lit(m).alias("metric"), n.alias("pairs"), r.alias("r")))
    return stats.select(F.explode(F.array(*rows)).alias("s")).select("s.*")


def persistence_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the persistence forecast at each UTC midnight and score it.

    For a county and day D the forecast is the county's last observation from
    rows before D -- per metric, the hourly-first value of the latest hour
    before D where it is non-NULL -- and the truth is the hourly-first rows of
    day D.  Day markers are merged into each county's sparse hourly series and
    a running last-non-NULL window reads the forecast at each marker, so no
    per-day recomputation and no pairing of hours is needed.
    """
    first = materialize(spark, _first(spark, data_dir))  # read three times below
    markers = (first.select("county", utc_day("ds").alias("day")).distinct()
               .select("county", "day", F.col("day").cast("timestamp_ntz").alias("ds"),
                       F.lit(True).alias("_marker"),
                       *[F.lit(None).cast("double").alias(m) for m in METRICS]))
    hours = first.select("county", F.lit(None).cast("date").alias("day"), "ds",
                         F.lit(False).alias("_marker"), *METRICS)
    w = (Window.partitionBy("county").orderBy(F.col("ds"), F.col("_marker").desc())
         .rowsBetween(Window.unboundedPreceding, -1))
    seen = markers.unionByName(hours).select(
        "county", "day", "_marker",
        F.sum(F.when(~F.col("_marker"), 1).otherwise(0)).over(w).alias("_before"),
        *[F.last(m, ignorenulls=True).over(w).alias(f"{m}__fc") for m in METRICS])
    forecasts = seen.where(F.col("_marker") & (F.col("_before") > 0)).drop("_marker", "_before")
    truth = first.withColumn("day", utc_day("ds"))
    paired = truth.join(forecasts, ["county", "day"])
    stack = ", ".join(f"'{m}', `{m}`, `{m}__fc`" for m in METRICS)
    long = paired.select("county", "day",
                         F.expr(f"stack({len(METRICS)}, {stack}) AS (metric, truth, fc)"))
    scored = long.where(F.col("truth").isNotNull() & F.col("fc").isNotNull())
    return (scored.groupBy("county", "day", "metric")
            .agg(F.count(F.lit(1)).alias("hours"),
                 F.avg(F.abs(F.col("truth") - F.col("fc"))).alias("mae")))


# --- reference SQL (DuckDB dialect) --------------------------------------------

_METRIC_LIST = ", ".join(METRICS)

HOURLY_CTE = MODELS_CTE + r""",
forecast_rows AS (
  SELECT start_time AS ds, county, """ + _METRIC_LIST + r"""
  FROM int_outage_weather_joined WHERE start_time IS NOT NULL
),
hourly_first AS (
  SELECT county, date_trunc('hour', ds) AS ds,
""" + ",\n".join(
    f"    (min({{'t': ds, 'v': {m}}}) FILTER (WHERE {m} IS NOT NULL)).v AS {m}" for m in METRICS
) + r"""
  FROM forecast_rows GROUP BY county, date_trunc('hour', ds)
),
grid AS (
  SELECT g.county, g.ds, """ + ", ".join(f"h.{m}" for m in METRICS) + r"""
  FROM (SELECT county, unnest(generate_series(min(ds), max(ds), INTERVAL 1 HOUR)) AS ds
        FROM hourly_first GROUP BY county) g
  LEFT JOIN hourly_first h ON h.county = g.county AND h.ds = g.ds
),
filled AS (
  SELECT county, ds,
""" + ",\n".join(
    f"    last_value({m} IGNORE NULLS) OVER (PARTITION BY county ORDER BY ds "
    f"ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS {m}" for m in METRICS
) + r"""
  FROM grid
),
last_obs AS (
  SELECT * FROM filled QUALIFY row_number() OVER (PARTITION BY county ORDER BY ds DESC) = 1
),
forecast AS (
  SELECT unnest(generate_series(ds + INTERVAL 1 HOUR, ds + INTERVAL 24 HOUR, INTERVAL 1 HOUR))
           AS ds, county, """ + _METRIC_LIST + r"""
  FROM last_obs
),
flagged AS (
  SELECT *,
    coalesce(windspeed_kph > 35, false) AS f_wind,
    coalesce(precip_mm > 0.5, false) AS f_precipitation,
    coalesce(temperature_c < 0 OR temperature_c > 30, false) AS f_temperature,
    coalesce(humidity_pct < 30 OR humidity_pct > 70, false) AS f_humidity,
    coalesce(pressure_hpa < 1000 OR pressure_hpa > 1010, false) AS f_pressure
  FROM forecast
),
county_weather_forecasts AS (
  SELECT ds, county, """ + _METRIC_LIST + r""",
    f_wind OR f_precipitation OR f_temperature OR f_humidity OR f_pressure AS forecast_outage
  FROM flagged
)"""

HOURLY_FIRST_SQL = "WITH " + HOURLY_CTE + "\nSELECT county, ds, " + _METRIC_LIST + " FROM hourly_first"
HOURLY_GRID_SQL = "WITH " + HOURLY_CTE + "\nSELECT * FROM grid"
FILLED_SERIES_SQL = "WITH " + HOURLY_CTE + "\nSELECT * FROM filled"
LAST_OBSERVATION_SQL = "WITH " + HOURLY_CTE + "\nSELECT * FROM last_obs"
COUNTY_RISK_FORECAST_SQL = "WITH " + HOURLY_CTE + "\nSELECT * FROM county_weather_forecasts"

FORECAST_OUTAGE_HOURS_SQL = "WITH " + HOURLY_CTE + r"""
SELECT county, count(*) FILTER (WHERE forecast_outage) AS hours
FROM county_weather_forecasts GROUP BY county
"""

TOP_COUNTIES_SQL = "WITH " + HOURLY_CTE + r""",
h AS (SELECT county, count(*) FILTER (WHERE forecast_outage) AS hours
      FROM county_weather_forecasts GROUP BY county)
SELECT CAST(row_number() OVER (ORDER BY hours DESC, county COLLATE "C" ASC) AS INTEGER) AS place,
  county, hours
FROM h ORDER BY hours DESC, county COLLATE "C" ASC LIMIT 10
"""

RISK_FACTOR_IMPACT_SQL = "WITH " + HOURLY_CTE + r"""
SELECT 'wind' AS factor, count(*) FILTER (WHERE f_wind) AS hours FROM flagged
UNION ALL SELECT 'precipitation', count(*) FILTER (WHERE f_precipitation) FROM flagged
UNION ALL SELECT 'temperature', count(*) FILTER (WHERE f_temperature) FROM flagged
UNION ALL SELECT 'humidity', count(*) FILTER (WHERE f_humidity) FROM flagged
UNION ALL SELECT 'pressure', count(*) FILTER (WHERE f_pressure) FROM flagged
"""

FORECAST_TEXT_EXPORT_SQL = "WITH " + HOURLY_CTE + r"""
SELECT strftime(ds, '%Y-%m-%d %H:%M:%S') AS ds, county, """ + _METRIC_LIST + r""", forecast_outage
FROM county_weather_forecasts
"""

HISTORICAL_RISK_FLAGS_SQL = "WITH " + MODELS_CTE + r""",
f AS (
  SELECT county, incident_id,
    coalesce(windspeed_kph > 35, false) OR coalesce(precip_mm > 0.5, false)
      OR coalesce(temperature_c < 0 OR temperature_c > 30, false)
      OR coalesce(humidity_pct < 30 OR humidity_pct > 70, false)
      OR coalesce(pressure_hpa < 1000 OR pressure_hpa > 1010, false) AS flag,
    (temperature_c IS NOT NULL OR windspeed_kph IS NOT NULL OR precip_mm IS NOT NULL
      OR apparent_temp_c IS NOT NULL OR humidity_pct IS NOT NULL OR pressure_hpa IS NOT NULL)
      AS any_weather
  FROM int_outage_weather_joined
)
SELECT county, count(*) AS row_count, count(*) FILTER (WHERE flag) AS flagged,
  count(*) FILTER (WHERE any_weather) AS with_weather,
  count(DISTINCT incident_id) FILTER (WHERE flag) AS flagged_incidents
FROM f GROUP BY county
"""

COUNTY_DAILY_SQL = "WITH " + MODELS_CTE + r"""
SELECT county, CAST(start_time AS DATE) AS day, count(DISTINCT incident_id) AS incidents,
  count(*) AS row_count, """ + ", ".join(f"avg({m}) AS {m}" for m in METRICS) + r"""
FROM int_outage_weather_joined WHERE start_time IS NOT NULL GROUP BY ALL
"""

WEATHER_OUTAGE_CORR_SQL = "WITH " + MODELS_CTE + r""",
daily AS (
  SELECT county, CAST(start_time AS DATE) AS day,
    CAST(count(DISTINCT incident_id) AS DOUBLE) AS incidents,
    avg(windspeed_kph) AS windspeed_kph, avg(temperature_c) AS temperature_c,
    avg(pressure_hpa) AS pressure_hpa, avg(humidity_pct) AS humidity_pct
  FROM int_outage_weather_joined WHERE start_time IS NOT NULL GROUP BY ALL
)
""" + "\nUNION ALL\n".join(
    f"SELECT '{m}' AS metric, count({m}) AS pairs, CASE WHEN count({m}) >= 2 "
    f"AND stddev_pop({m}) > 0 AND stddev_pop(CASE WHEN {m} IS NOT NULL THEN incidents END) > 0 "
    f"THEN covar_pop({m}, incidents) / (stddev_pop({m}) * stddev_pop(CASE WHEN {m} IS NOT NULL "
    f"THEN incidents END)) END AS r FROM daily" for m in CORR_METRICS)

PERSISTENCE_BACKTEST_SQL = "WITH " + HOURLY_CTE + r""",
days AS (SELECT DISTINCT county, CAST(ds AS DATE) AS day FROM hourly_first),
fc AS (
  SELECT d.county, d.day,
    (SELECT count(*) FROM hourly_first h WHERE h.county = d.county AND h.ds < d.day) AS n_before,
""" + ",\n".join(
    f"    (SELECT arg_max(h.{m}, h.ds) FROM hourly_first h WHERE h.county = d.county "
    f"AND h.ds < d.day AND h.{m} IS NOT NULL) AS {m}" for m in METRICS
) + r"""
  FROM days d
),
pairs AS (
""" + "\n  UNION ALL\n".join(
    f"  SELECT t.county, f.day, '{m}' AS metric, t.{m} AS truth, f.{m} AS fc FROM hourly_first t "
    f"JOIN fc f ON t.county = f.county AND CAST(t.ds AS DATE) = f.day WHERE f.n_before > 0"
    for m in METRICS
) + r"""
)
SELECT county, day, metric, count(*) AS hours, avg(abs(truth - fc)) AS mae
FROM pairs WHERE truth IS NOT NULL AND fc IS NOT NULL GROUP BY ALL
"""

# The forecast over weather enriched from the observation grid.
OBSERVED_WEATHER_FORECAST_SQL = "WITH " + HOURLY_CTE.replace(
    "  FROM outage_weather\n", "  FROM (\n" + WEATHER_ENRICH_SQL + ")\n", 1) + \
    "\nSELECT * FROM county_weather_forecasts"
