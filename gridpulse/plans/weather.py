"""Weather observation jobs: quality profile, cleaned grid and enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.operators.enrich import DEFAULT_ENRICHED_AT, dedup_observations, enrich
from gridpulse.plans import inputs
from gridpulse.functions import cell_index, floor_hour, poll_slot_start, risk_flag
from gridpulse.plans.ingest import FEED_VALID_CTE, OUTAGE_DATA_CTE, outage_table, valid_feed_rows
from gridpulse.schemas import METRICS, WEATHER_OBS
from gridpulse.session import materialize, run_dir
from gridpulse.sources.feed import table_path
from gridpulse.sources.tables import TableStore

OBS_CLEAN = "weather_obs_clean"
ENRICHED = "weather_data"

SPAN_START = "2026-02-01 00:00:00"
SPAN_END = "2026-02-28 23:00:00"


def weather_obs_quality(spark: SparkSession, data_dir: str, span_start: str = SPAN_START,
                        span_end: str = SPAN_END) -> DataFrame:
    """Per cell: rows, repeated deliveries, hours of the span with no row, and
    NULL or NaN metric values (counted over all rows)."""
    # Raw rows: NaN must still be visible here to be counted.
    obs = spark.read.schema(WEATHER_OBS).parquet(table_path(data_dir, "weather_obs"))
    missing = sum((F.col(m).isNull() | F.isnan(F.col(m))).cast("int") for m in METRICS)
    lo = F.lit(span_start).cast("timestamp_ntz")
    hi = F.lit(span_end).cast("timestamp_ntz")
    per_hour = obs.groupBy("cell_lat", "cell_lon", "hour").agg(
        F.count(F.lit(1)).alias("n"), F.sum(missing).alias("nulls"))
    span_hours = F.expr(
        f"cast(cast(TIMESTAMP_NTZ'{span_end}' - TIMESTAMP_NTZ'{span_start}' AS INTERVAL HOUR)"
        " AS BIGINT) + 1")
    return per_hour.groupBy("cell_lat", "cell_lon").agg(
        F.sum("n").cast("bigint").alias("row_count"),
        (F.sum("n") - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
        (span_hours - F.count_if(F.col("hour").between(lo, hi))).cast("bigint")
        .alias("missing_hours"),
        F.sum("nulls").cast("bigint").alias("null_values"))


def clean_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations with one row per cell and hour, NaN read as NULL."""
    return dedup_observations(inputs.weather_obs(spark, data_dir))


def weather_obs_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned observation table and return it."""
    store = TableStore(spark, run_dir(spark, "weather-obs"))
    store.publish(clean_observations(spark, data_dir), OBS_CLEAN)
    return store.read(OBS_CLEAN)


def build_enrichment(spark: SparkSession, data_dir: str,
                     enriched_at: str = DEFAULT_ENRICHED_AT) -> DataFrame:
    """Each located outage record with the observed weather of its cell and start hour."""
    return enrich(outage_table(spark, data_dir), clean_observations(spark, data_dir), enriched_at)


def run_enrich(spark: SparkSession, data_dir: str, store: TableStore,
               enriched_at: str = DEFAULT_ENRICHED_AT) -> DataFrame:
    """Replace the enriched weather table in ``store`` in full and return it."""
    store.publish(build_enrichment(spark, data_dir, enriched_at), ENRICHED)
    return store.read(ENRICHED)


def weather_enrich(spark: SparkSession, data_dir: str,
                   enriched_at: str = DEFAULT_ENRICHED_AT) -> DataFrame:
    """Produce the weather table the models read from the observation grid."""
    return run_enrich(spark, data_dir, TableStore(spark, run_dir(spark, "enrich")), enriched_at)


# --- reference SQL (DuckDB dialect) --------------------------------------------

WEATHER_OBS_QUALITY_SQL = r"""
WITH per_hour AS (
  SELECT cell_lat, cell_lon, hour, count(*) AS n,
    sum((temperature_c IS NULL OR isnan(temperature_c))::INT
      + (windspeed_kph IS NULL OR isnan(windspeed_kph))::INT
      + (precip_mm IS NULL OR isnan(precip_mm))::INT
      + (apparent_temp_c IS NULL OR isnan(apparent_temp_c))::INT
      + (humidity_pct IS NULL OR isnan(humidity_pct))::INT
      + (pressure_hpa IS NULL OR isnan(pressure_hpa))::INT) AS nulls
  FROM weather_obs GROUP BY ALL)
SELECT cell_lat, cell_lon, sum(n)::BIGINT AS row_count, (sum(n) - count(*))::BIGINT AS repeated_rows,
  (672 - count(*) FILTER (WHERE hour BETWEEN TIMESTAMP '2026-02-01 00:00:00'
                                         AND TIMESTAMP '2026-02-28 23:00:00'))::BIGINT
    AS missing_hours,
  sum(nulls)::BIGINT AS null_values
FROM per_hour GROUP BY cell_lat, cell_lon
"""

_CLEAN_METRICS = ",\n  ".join(f"CASE WHEN isnan({m}) THEN NULL ELSE {m} END AS {m}" for m in METRICS)

WEATHER_OBS_DEDUP_SQL = r"""
SELECT DISTINCT cell_lat, cell_lon, hour,
  """ + _CLEAN_METRICS + r""",
  weather_source
FROM weather_obs
"""

WEATHER_ENRICH_SQL = "WITH " + OUTAGE_DATA_CTE + r""",
obs AS (""" + WEATHER_OBS_DEDUP_SQL + r""")
SELECT o.objectid, o.incident_id, o.start_time, o.latitude, o.longitude,
  """ + ", ".join(f"w.{m}" for m in METRICS) + r""", w.weather_source,
  TIMESTAMP '2026-03-01 00:00:00' AS enriched_at
FROM outage_data o JOIN obs w
  ON w.cell_lat = CAST(floor(o.latitude * 10) AS BIGINT)
 AND w.cell_lon = CAST(floor(o.longitude * 10) AS BIGINT)
 AND w.hour = date_trunc('hour', o.start_time)
WHERE o.latitude IS NOT NULL AND o.longitude IS NOT NULL AND o.start_time IS NOT NULL
"""


def incident_weather_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per incident, the worst observed weather where and while its records were open.

    A record is open at every poll that carries an accepted row not yet restored; the
    place is that row's 0.1-degree cell and the time the hour of the poll's
    scheduled slot.  The (incident, cell, hour) triples are made distinct
    before they meet the observations, so a long-lived record adds one row per
    hour, not one per poll.  Incidents without any observed cell-hour are
    left out.  risky_hours counts cell-hours where a risk rule fires.
    """
    rows = materialize(spark, valid_feed_rows(spark, data_dir)
                       .where(F.col("incident_id").isNotNull() & F.col("latitude").isNotNull()
                              & F.col("longitude").isNotNull()
                              & ~F.col("status").eqNullSafe("Restored"))
                       .select("incident_id", "objectid", "poll_id", "latitude", "longitude"))
    exposure = rows.select(
        "incident_id", cell_index("latitude").alias("cell_lat"),
        cell_index("longitude").alias("cell_lon"),
        floor_hour(poll_slot_start(F.col("poll_id"))).alias("hour")).distinct()
    records = rows.groupBy("incident_id").agg(F.count_distinct("objectid").alias("records"))
    seen = exposure.join(clean_observations(spark, data_dir), ["cell_lat", "cell_lon", "hour"])
    return (seen.groupBy("incident_id").agg(
        F.count(F.lit(1)).alias("cell_hours"),
        F.max("windspeed_kph").alias("max_windspeed_kph"),
        F.max("precip_mm").alias("max_precip_mm"),
        F.min("temperature_c").alias("min_temperature_c"),
        F.max("temperature_c").alias("max_temperature_c"),
        F.count_if(risk_flag()).alias("risky_hours"))
        .join(records, "incident_id")
        .select("incident_id", "records", "cell_hours", "max_windspeed_kph", "max_precip_mm",
                "min_temperature_c", "max_temperature_c", "risky_hours"))


INCIDENT_WEATHER_EXPOSURE_SQL = "WITH " + FEED_VALID_CTE + r""",
obs AS (""" + WEATHER_OBS_DEDUP_SQL + r"""),
rows AS (SELECT * FROM feed_valid
         WHERE incident_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
           AND status IS DISTINCT FROM 'Restored'),
exposure AS (
  SELECT DISTINCT incident_id, CAST(floor(latitude * 10) AS BIGINT) AS cell_lat,
    CAST(floor(longitude * 10) AS BIGINT) AS cell_lon,
    date_trunc('hour', TIMESTAMP '2026-02-01 00:00:00' + poll_id * INTERVAL 15 MINUTE) AS hour
  FROM rows),
seen AS (SELECT e.incident_id, o.* FROM exposure e JOIN obs o USING (cell_lat, cell_lon, hour))
SELECT s.incident_id, any_value(r.records) AS records, count(*) AS cell_hours,
  max(windspeed_kph) AS max_windspeed_kph, max(precip_mm) AS max_precip_mm,
  min(temperature_c) AS min_temperature_c, max(temperature_c) AS max_temperature_c,
  count(*) FILTER (WHERE coalesce(windspeed_kph > 35, false) OR coalesce(precip_mm > 0.5, false)
    OR coalesce(temperature_c < 0 OR temperature_c > 30, false)
    OR coalesce(humidity_pct < 30 OR humidity_pct > 70, false)
    OR coalesce(pressure_hpa < 1000 OR pressure_hpa > 1010, false)) AS risky_hours
FROM seen s JOIN (SELECT incident_id, count(DISTINCT objectid) AS records FROM rows
                  GROUP BY incident_id) r USING (incident_id)
GROUP BY s.incident_id
"""
