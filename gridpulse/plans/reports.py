"""Reports over the keyed outage table (latest state per record)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridpulse.functions import cell_index, floor_hour, hours_between
from gridpulse.plans import inputs
from gridpulse.plans.ingest import OUTAGE_DATA_CTE, outage_table
from gridpulse.session import materialize

RESTORED = "Restored"


def _table(spark: SparkSession, data_dir: str, outages: DataFrame | None) -> DataFrame:
    """The keyed outage table: the one given (e.g. the ingest job's published
    table), else computed from the feed in ``data_dir``."""
    return outage_table(spark, data_dir) if outages is None else outages


def _is_open():
    return ~F.coalesce(F.col("status") == F.lit(RESTORED), F.lit(False))


def county_outage_summary(spark: SparkSession, data_dir: str,
                          outages: DataFrame | None = None) -> DataFrame:
    """Per county: records, incidents, open records and customers affected."""
    t = _table(spark, data_dir, outages)
    return t.groupBy("county").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("incident_id").alias("incidents"),
        F.count_if(_is_open()).alias("open_records"),
        F.sum("customers_affected").cast("bigint").alias("customers"),
        F.coalesce(F.sum(F.when(_is_open(), F.col("customers_affected"))), F.lit(0))
        .cast("bigint").alias("open_customers"))


def utility_summary(spark: SparkSession, data_dir: str,
                    outages: DataFrame | None = None) -> DataFrame:
    """Per utility company: records, incidents, customers, counties, planned records."""
    t = _table(spark, data_dir, outages)
    return t.groupBy("utility_company").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("incident_id").alias("incidents"),
        F.sum("customers_affected").cast("bigint").alias("customers"),
        F.count_distinct("county").alias("counties"),
        F.count_if(F.coalesce(F.col("outage_type") == "Planned", F.lit(False))).alias("planned"))


def cause_breakdown(spark: SparkSession, data_dir: str,
                    outages: DataFrame | None = None) -> DataFrame:
    """Records and customers per (cause, outage type)."""
    return (_table(spark, data_dir, outages).groupBy("cause", "outage_type")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.sum("customers_affected").cast("bigint").alias("customers")))


def restore_duration_stats(spark: SparkSession, data_dir: str,
                           outages: DataFrame | None = None) -> DataFrame:
    """Estimated outage duration in hours per county and cause: count, mean,
    exact median and maximum.

    The exact median is taken from per-(group, duration) counts: a running
    count over each group's distinct durations finds the middle rank(s).  The
    window holds distinct durations, not records, so a county holding a third
    of all records does not put all of them in one task.
    """
    t = _table(spark, data_dir, outages)
    d = materialize(spark, t.where(F.col("start_time").isNotNull() & F.col("end_time").isNotNull()
                                   & (F.col("end_time") >= F.col("start_time")))
                    .select("county", "cause", hours_between("start_time", "end_time").alias("h")))
    keys = ["county", "cause"]
    counts = d.groupBy(*keys, "h").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy(*keys).orderBy("h")
    ranked = counts.select(
        *keys, "h", "c",
        (F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))).alias("hi"),
        F.sum("c").over(Window.partitionBy(*keys)).alias("n"))
    ranked = ranked.withColumn("lo", F.col("hi") - F.col("c") + 1)
    # Middle ranks: (n+1)/2 rounded down and up (equal when n is odd).
    k1 = F.floor((F.col("n") + 1) / 2)
    k2 = F.ceil((F.col("n") + 1) / 2)
    mid = ranked.select(
        *keys,
        F.when((F.col("lo") <= k1) & (k1 <= F.col("hi")), F.col("h")).alias("m1"),
        F.when((F.col("lo") <= k2) & (k2 <= F.col("hi")), F.col("h")).alias("m2"))
    median = mid.groupBy(*keys).agg(((F.max("m1") + F.max("m2")) / 2).alias("median_hours"))
    stats = d.groupBy(*keys).agg(F.count(F.lit(1)).alias("records"),
                                 F.avg("h").alias("mean_hours"),
                                 F.max("h").alias("max_hours"))
    return stats.join(median, keys).select(*keys, "records", "mean_hours", "median_hours",
                                           "max_hours")


def outage_starts_hourly(spark: SparkSession, data_dir: str,
                         outages: DataFrame | None = None) -> DataFrame:
    """Records, unplanned records and customers by county and start hour."""
    t = _table(spark, data_dir, outages).where(F.col("start_time").isNotNull())
    t_unplanned = F.col("outage_type").isNotNull() & (F.col("outage_type") != "Planned")
    return t.groupBy("county", floor_hour("start_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(t_unplanned).alias("unplanned"),
        F.sum("customers_affected").cast("bigint").alias("customers"))


def enrichment_backlog(spark: SparkSession, data_dir: str,
                       outages: DataFrame | None = None) -> DataFrame:
    """Located outage records that have no weather row yet: the enrichment work list."""
    t = _table(spark, data_dir, outages).where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
        & F.col("start_time").isNotNull())
    done = inputs.outage_weather(spark, data_dir).select("objectid").distinct()
    return (t.join(done, "objectid", "left_anti")
            .select("objectid", "incident_id", cell_index("latitude").alias("cell_lat"),
                    cell_index("longitude").alias("cell_lon"),
                    floor_hour("start_time").alias("hour")))


def approx_records_by_county(spark: SparkSession, data_dir: str, lg_config_k: int = 16) -> DataFrame:
    """Distinct records and incidents per county over the whole feed, estimated
    with mergeable HLL sketches (one pass, map-side combined, no shuffle of keys).

    With ``lg_config_k = 16`` the relative standard error is about 0.4%, and
    small counts are held exactly by the sketch's list mode.
    """
    f = inputs.feed(spark, data_dir)
    county = F.coalesce(F.col("attributes.County"), F.lit("Unknown"))
    sk = f.groupBy(county.alias("county")).agg(
        F.hll_sketch_agg(F.col("attributes.OBJECTID"), lg_config_k).alias("r"),
        # Sketches leave out empty text, which is an incident id of its own here.
        F.hll_sketch_agg(F.concat(F.lit("="), F.col("attributes.IncidentId")), lg_config_k).alias("i"))
    return sk.select("county", F.hll_sketch_estimate("r").alias("records"),
                     F.hll_sketch_estimate("i").alias("incidents"))


def approx_customer_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000,
                              outages: DataFrame | None = None) -> DataFrame:
    """Median, 90th and 99th percentile of customers affected per record, per county,
    from a mergeable quantile sketch (rank error at most n / ``accuracy``)."""
    t = _table(spark, data_dir, outages)
    q = F.percentile_approx("customers_affected", [0.5, 0.9, 0.99], accuracy)
    return (t.groupBy("county").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("county", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


# --- reference SQL (DuckDB dialect) --------------------------------------------

COUNTY_OUTAGE_SUMMARY_SQL = "WITH " + OUTAGE_DATA_CTE + r"""
SELECT county, count(*) AS records, count(DISTINCT incident_id) AS incidents,
  count(*) FILTER (WHERE status IS DISTINCT FROM 'Restored') AS open_records,
  sum(customers_affected)::BIGINT AS customers,
  coalesce(sum(customers_affected) FILTER (WHERE status IS DISTINCT FROM 'Restored'), 0)::BIGINT
    AS open_customers
FROM outage_data GROUP BY county
"""

UTILITY_SUMMARY_SQL = "WITH " + OUTAGE_DATA_CTE + r"""
SELECT utility_company, count(*) AS records, count(DISTINCT incident_id) AS incidents,
  sum(customers_affected)::BIGINT AS customers, count(DISTINCT county) AS counties,
  count(*) FILTER (WHERE outage_type = 'Planned') AS planned
FROM outage_data GROUP BY utility_company
"""

CAUSE_BREAKDOWN_SQL = "WITH " + OUTAGE_DATA_CTE + r"""
SELECT cause, outage_type, count(*) AS records, sum(customers_affected)::BIGINT AS customers
FROM outage_data GROUP BY cause, outage_type
"""

RESTORE_DURATION_STATS_SQL = "WITH " + OUTAGE_DATA_CTE + r"""
SELECT county, cause, count(*) AS records,
  avg(epoch_us(end_time - start_time) / 3600e6) AS mean_hours,
  median(epoch_us(end_time - start_time) / 3600e6) AS median_hours,
  max(epoch_us(end_time - start_time) / 3600e6) AS max_hours
FROM outage_data
WHERE start_time IS NOT NULL AND end_time IS NOT NULL AND end_time >= start_time
GROUP BY county, cause
"""

OUTAGE_STARTS_HOURLY_SQL = "WITH " + OUTAGE_DATA_CTE + r"""
SELECT county, date_trunc('hour', start_time) AS hour, count(*) AS records,
  count(*) FILTER (WHERE outage_type IS NOT NULL AND outage_type <> 'Planned') AS unplanned,
  sum(customers_affected)::BIGINT AS customers
FROM outage_data WHERE start_time IS NOT NULL GROUP BY ALL
"""

ENRICHMENT_BACKLOG_SQL = "WITH " + OUTAGE_DATA_CTE + r"""
SELECT objectid, incident_id, CAST(floor(latitude * 10) AS BIGINT) AS cell_lat,
  CAST(floor(longitude * 10) AS BIGINT) AS cell_lon, date_trunc('hour', start_time) AS hour
FROM outage_data
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND start_time IS NOT NULL
  AND objectid NOT IN (SELECT objectid FROM outage_weather)
"""

# Exact counts; the estimates must lie within 5% of them (exact up to 100).
RECORDS_BY_COUNTY_EXACT_SQL = r"""
SELECT coalesce(attributes.County, 'Unknown') AS county,
  count(DISTINCT attributes.OBJECTID) AS records, count(DISTINCT attributes.IncidentId) AS incidents
FROM outage_feed GROUP BY 1
"""
