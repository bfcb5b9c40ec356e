"""The outage and weather models: staging views, their join, and the checks."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.operators import checks
from gridpulse.operators.models import join_outage_weather, stg_outages, stg_weather, unplanned
from gridpulse.plans import inputs
from gridpulse.plans.ingest import OUTAGE_DATA_CTE, outage_table
from gridpulse.session import materialize, run_dir
from gridpulse.sources.tables import TableStore

JOINED = "int_outage_weather_joined"
CHECKS = "incident_checks"


@dataclass
class Models:
    outages: DataFrame   # the keyed outage table
    stg_o: DataFrame     # stg_outage_data
    stg_w: DataFrame     # stg_weather_data
    joined: DataFrame    # int_outage_weather_joined


def build_models(spark: SparkSession, data_dir: str, weather: DataFrame | None = None,
                 outages: DataFrame | None = None) -> Models:
    """The three model relations over the keyed outage table and a weather table.

    ``outages`` is the keyed table as the ingest job publishes it; without it
    the table is computed from the feed in ``data_dir``.  ``weather`` defaults
    to the enrichment service's ``outage_weather``.
    """
    outages = outage_table(spark, data_dir) if outages is None else outages
    w = inputs.outage_weather(spark, data_dir) if weather is None else weather
    stg_o = stg_outages(outages)
    stg_w = stg_weather(w)
    return Models(outages, stg_o, stg_w, join_outage_weather(stg_o, stg_w))


def run_models(spark: SparkSession, data_dir: str, store: TableStore,
               weather: DataFrame | None = None) -> DataFrame:
    """Build the models into ``store``: publish the staging views, replace the
    joined table in full, then run the checks against what was built and keep
    their outcomes and failing rows.  Checks never withhold the data."""
    m = build_models(spark, data_dir, weather)
    # The outage side feeds the join and two checks: compute it once per run.
    stg_o = m.stg_o.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stg_o.createOrReplaceTempView("stg_outage_data")
        m.stg_w.createOrReplaceTempView("stg_weather_data")
        store.publish(join_outage_weather(stg_o, m.stg_w), JOINED)
        joined = store.read(JOINED)
        run_checks(store, stg_o, m.stg_w, joined)
    finally:
        stg_o.unpersist()
    return joined


def failing_rows(check_name: str, model: str) -> str:
    """Name of the table with the rows that fail a check."""
    return f"failures_{check_name}_{model}"


def run_checks(store: TableStore, stg_o: DataFrame, stg_w: DataFrame, joined: DataFrame) -> DataFrame:
    """Write the failing rows of every incident-id check, and one outcome row for each.

    The outcomes count the rows written, which Parquet keeps in its file footers, so no
    model is read a second time for them.
    """
    outcomes = []
    for (check_name, model), rows in checks.incident_id_failures(stg_o, stg_w, joined).items():
        name = failing_rows(check_name, model)
        store.publish(rows, name)
        outcomes.append(checks.summarize(store.read(name), check_name, model))
    store.publish(reduce(DataFrame.unionByName, outcomes), CHECKS)
    return store.read(CHECKS)


def outage_weather_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and check the models in a fresh folder; return the joined table."""
    return run_models(spark, data_dir, TableStore(spark, run_dir(spark, "models")))


def incident_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four incident-id outcomes (not_null x3, unique on the outage view)."""
    m = build_models(spark, data_dir)
    # Three of the checks read the outage view: derive it once.
    stg_o = materialize(spark, m.stg_o)
    return run_checks(TableStore(spark, run_dir(spark, "checks")), stg_o, m.stg_w,
                      join_outage_weather(stg_o, m.stg_w))


def incident_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident ids carried by more than one unplanned outage record."""
    return checks.unique_failures(build_models(spark, data_dir).stg_o, "incident_id")


def null_incident_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unplanned outage records without an incident id."""
    rows = unplanned(outage_table(spark, data_dir))
    return (checks.not_null_failures(rows, "incident_id")
            .select("objectid", "county", "utility_company", "start_time", "customers_affected"))


def join_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per incident: outage rows, weather rows and the joined rows they make."""
    m = build_models(spark, data_dir)
    o = (m.stg_o.where(F.col("incident_id").isNotNull())
         .groupBy("incident_id").agg(F.count(F.lit(1)).alias("outage_rows")))
    w = (m.stg_w.where(F.col("incident_id").isNotNull())
         .groupBy("incident_id").agg(F.count(F.lit(1)).alias("weather_rows")))
    out = o.join(w, "incident_id", "left").fillna(0, ["weather_rows"])
    return out.select("incident_id", "outage_rows", "weather_rows",
                      (F.col("outage_rows") * F.greatest(F.col("weather_rows"), F.lit(1)))
                      .alias("joined_rows"))


def orphan_weather_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrichment rows whose objectid never appeared in the feed."""
    seen = (inputs.feed(spark, data_dir)
            .select(F.col("attributes.OBJECTID").alias("objectid"))
            .where(F.col("objectid").isNotNull()).distinct())
    return (inputs.outage_weather(spark, data_dir).select("objectid")
            .join(seen, "objectid", "left_anti")
            .groupBy("objectid").agg(F.count(F.lit(1)).alias("row_count")))


def outages_without_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per county, unplanned records that the incident join leaves without weather."""
    m = build_models(spark, data_dir)
    ids = (inputs.outage_weather(spark, data_dir).select("incident_id")
           .where(F.col("incident_id").isNotNull()).distinct())
    lonely = m.stg_o.join(ids, "incident_id", "left_anti")  # NULL ids never match
    return (lonely.groupBy("county")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.sum("customers_affected").cast("bigint").alias("customers")))


# --- reference SQL (DuckDB dialect) --------------------------------------------

MODELS_CTE = OUTAGE_DATA_CTE + r""",
stg_outage_data AS (
  SELECT incident_id, start_time, county, latitude, longitude, utility_company,
    customers_affected, outage_type, status, objectid
  FROM outage_data WHERE outage_type IS NOT NULL AND outage_type <> 'Planned'
),
stg_weather_data AS (
  SELECT incident_id, latitude, longitude,
    CASE WHEN isnan(temperature_c) THEN NULL ELSE temperature_c END AS temperature_c,
    CASE WHEN isnan(windspeed_kph) THEN NULL ELSE windspeed_kph END AS windspeed_kph,
    CASE WHEN isnan(precip_mm) THEN NULL ELSE precip_mm END AS precip_mm,
    CASE WHEN isnan(apparent_temp_c) THEN NULL ELSE apparent_temp_c END AS apparent_temp_c,
    CASE WHEN isnan(humidity_pct) THEN NULL ELSE humidity_pct END AS humidity_pct,
    CASE WHEN isnan(pressure_hpa) THEN NULL ELSE pressure_hpa END AS pressure_hpa
  FROM outage_weather
),
int_outage_weather_joined AS (
  SELECT o.incident_id, o.latitude, o.longitude, o.outage_type, o.start_time, o.county,
    o.utility_company, o.customers_affected, w.temperature_c, w.windspeed_kph, w.precip_mm,
    w.apparent_temp_c, w.humidity_pct, w.pressure_hpa
  FROM stg_outage_data o LEFT JOIN stg_weather_data w ON o.incident_id = w.incident_id
)"""

JOINED_SQL = "WITH " + MODELS_CTE + "\nSELECT * FROM int_outage_weather_joined"

INCIDENT_CHECKS_SQL = "WITH " + MODELS_CTE + r"""
SELECT 'not_null' AS check_name, 'stg_outage_data' AS model, count(*) AS failures,
  count(*) <> 0 AS should_warn, count(*) <> 0 AS should_error
FROM stg_outage_data WHERE incident_id IS NULL
UNION ALL
SELECT 'not_null', 'stg_weather_data', count(*), count(*) <> 0, count(*) <> 0
FROM stg_weather_data WHERE incident_id IS NULL
UNION ALL
SELECT 'not_null', 'int_outage_weather_joined', count(*), count(*) <> 0, count(*) <> 0
FROM int_outage_weather_joined WHERE incident_id IS NULL
UNION ALL
SELECT 'unique', 'stg_outage_data', count(*), count(*) <> 0, count(*) <> 0 FROM (
  SELECT incident_id FROM stg_outage_data WHERE incident_id IS NOT NULL
  GROUP BY incident_id HAVING count(*) > 1)
"""

INCIDENT_DUPLICATES_SQL = "WITH " + MODELS_CTE + r"""
SELECT incident_id AS unique_field, count(*) AS n_records FROM stg_outage_data
WHERE incident_id IS NOT NULL GROUP BY incident_id HAVING count(*) > 1
"""

NULL_INCIDENT_ROWS_SQL = "WITH " + MODELS_CTE + r"""
SELECT objectid, county, utility_company, start_time, customers_affected
FROM stg_outage_data WHERE incident_id IS NULL
"""

JOIN_FANOUT_SQL = "WITH " + MODELS_CTE + r""",
o AS (SELECT incident_id, count(*) AS outage_rows FROM stg_outage_data
      WHERE incident_id IS NOT NULL GROUP BY incident_id),
w AS (SELECT incident_id, count(*) AS weather_rows FROM stg_weather_data
      WHERE incident_id IS NOT NULL GROUP BY incident_id)
SELECT o.incident_id, outage_rows, coalesce(weather_rows, 0) AS weather_rows,
  outage_rows * greatest(coalesce(weather_rows, 0), 1) AS joined_rows
FROM o LEFT JOIN w USING (incident_id)
"""

ORPHAN_WEATHER_ROWS_SQL = r"""
SELECT objectid, count(*) AS row_count FROM outage_weather
WHERE objectid NOT IN (SELECT attributes.OBJECTID FROM outage_feed
                       WHERE attributes.OBJECTID IS NOT NULL)
GROUP BY objectid
"""

OUTAGES_WITHOUT_WEATHER_SQL = "WITH " + MODELS_CTE + r"""
SELECT county, count(*) AS records, sum(customers_affected)::BIGINT AS customers
FROM stg_outage_data o
WHERE incident_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM outage_weather w WHERE w.incident_id = o.incident_id)
GROUP BY county
"""
