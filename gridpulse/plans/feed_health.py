"""Feed-health audits: unreadable values, coordinates, times, polls, repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridpulse.functions import instant_to_utc, is_decimal_text, poll_slot_start
from gridpulse.operators.cleaning import coord_source_label
from gridpulse.operators.sizing import broadcast_if_small
from gridpulse.operators.snapshots import latest_state, valid_rows
from gridpulse.plans import inputs
from gridpulse.plans.ingest import FEED_CLEAN_CTE, OUTAGE_DATA_CTE, feed_versions, outage_table
from gridpulse.session import materialize


def customer_count_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw customer-count texts that do not read as a number (loaded as 0)."""
    f = inputs.feed(spark, data_dir)
    raw = F.col("attributes.ImpactedCustomers")
    return (f.where(~is_decimal_text(raw))
            .groupBy(raw.alias("raw_value"))
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_distinct(F.col("attributes.OBJECTID")).alias("records")))


def coordinate_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each record's latest coordinates were obtained: geometry, attributes, none."""
    state = latest_state(valid_rows(feed_versions(spark, data_dir, with_source=True)),
                         extra=("coord_code",))
    return (state.groupBy("coord_code").agg(F.count(F.lit(1)).alias("records"))
            .select(coord_source_label(F.col("coord_code")).alias("source"), "records"))


def timestamp_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records with impossible or implausible start or restore times, one row per reason."""
    t = outage_table(spark, data_dir)
    landed = broadcast_if_small(inputs.feed(spark, data_dir).groupBy("poll_id")
                                .agg(instant_to_utc(F.min("polled_at")).alias("landed")))
    j = t.join(landed, t["last_poll_id"] == landed["poll_id"], "left")
    reasons = F.array_compact(F.array(
        F.when(F.col("start_time") < F.expr("TIMESTAMP_NTZ'2000-01-01 00:00:00'"),
               F.lit("before_2000")),
        F.when(F.col("start_time") > F.col("landed") + F.expr("INTERVAL '1' DAY"),
               F.lit("after_poll")),
        F.when(F.col("end_time") < F.col("start_time"), F.lit("restore_before_start"))))
    return j.select("objectid", F.explode(reasons).alias("reason"), "start_time", "end_time")


def poll_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll numbers between the first and last landed poll that never landed.

    Each landed poll is paired with the next landed one, and only the numbers
    strictly between them are generated, so the output work is the number of
    missing polls.  The pairing orders the poll list (one row per poll), which
    is bounded by the calendar.
    """
    polls = inputs.feed(spark, data_dir).select("poll_id").distinct()
    nxt = F.lead("poll_id").over(Window.orderBy("poll_id"))
    gaps = (polls.select("poll_id", nxt.alias("_next"))
            .where(F.col("_next") > F.col("poll_id") + 1))
    missing = gaps.select(F.explode(F.sequence(F.col("poll_id") + 1, F.col("_next") - 1))
                          .alias("poll_id"))
    return missing.select("poll_id", poll_slot_start("poll_id").alias("slot_start"))


def late_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polls that landed after a higher-numbered poll, with how many overtook them.

    A running maximum over the polls that landed strictly earlier gives, for
    each poll p, the highest number M that had landed before it; p is late
    when M > p.  Only polls numbered in (p, M] can have overtaken p, so each
    late poll is expanded to that range alone and matched by number to the
    polls' landing times -- work bounded by how late polls are, never by all
    pairs.  The running maximum orders the poll list (one row per poll, 96 a
    day), which is bounded by the calendar, not by the feed's size.
    """
    landed = (inputs.feed(spark, data_dir).groupBy("poll_id")
              .agg(F.min("polled_at").alias("landed_at")))
    earlier = (Window.orderBy(F.unix_micros("landed_at"))
               .rangeBetween(Window.unboundedPreceding, -1))
    late = (landed.withColumn("_max_before", F.max("poll_id").over(earlier))
            .where(F.col("_max_before") > F.col("poll_id")))
    candidates = late.select(
        "poll_id", "landed_at",
        F.explode(F.sequence(F.col("poll_id") + 1, F.col("_max_before"))).alias("_other"))
    others = landed.select(F.col("poll_id").alias("_other"), F.col("landed_at").alias("_other_at"))
    return (candidates.join(others, "_other")
            .where(F.col("_other_at") < F.col("landed_at"))
            .groupBy("poll_id", "landed_at")
            .agg(F.count(F.lit(1)).alias("overtaken")))


def page_overlap_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per poll, feed rows repeated identically (attributes and geometry).

    Whole rows are compared only where a poll holds a hash of them several times.
    """
    f = inputs.feed(spark, data_dir).withColumn("row_hash", F.xxhash64("attributes", "geometry"))
    several = materialize(spark, f.select("poll_id", "row_hash").repartition("row_hash", "poll_id")
                          .groupBy("poll_id", "row_hash").agg(F.count(F.lit(1)).alias("n"))
                          .where("n > 1").select("poll_id", "row_hash"))
    per_row = f.join(broadcast_if_small(several), ["poll_id", "row_hash"], "left_semi").groupBy("poll_id", "attributes", "geometry").agg(F.count(F.lit(1)).alias("c"))
    return (per_row.groupBy("poll_id")
            .agg((F.sum("c") - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"))
            .where(F.col("repeated_rows") > 0))


# --- reference SQL (DuckDB dialect) --------------------------------------------

CUSTOMER_COUNT_REJECTS_SQL = r"""
SELECT attributes.ImpactedCustomers AS raw_value, count(*) AS row_count,
  count(DISTINCT attributes.OBJECTID) AS records
FROM outage_feed
WHERE attributes.ImpactedCustomers IS NULL
   OR NOT regexp_full_match(attributes.ImpactedCustomers,
                            '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
GROUP BY 1
"""

COORDINATE_SOURCES_SQL = "WITH " + FEED_CLEAN_CTE + r""",
v AS (SELECT DISTINCT poll_id, objectid, incident_id, utility_company, start_time, end_time,
        cause, customers_affected, county, status, outage_type, latitude, longitude
      FROM feed_rows WHERE objectid IS NOT NULL),
ok AS (SELECT * FROM v QUALIFY count(*) OVER (PARTITION BY poll_id, objectid) = 1),
latest AS (SELECT poll_id, objectid FROM ok
           QUALIFY row_number() OVER (PARTITION BY objectid ORDER BY poll_id DESC) = 1),
src AS (SELECT l.objectid,
          min(CASE WHEN r.latitude IS NULL THEN 2 WHEN r.both_from_geometry THEN 0 ELSE 1 END) AS c
        FROM latest l JOIN feed_rows r ON r.poll_id = l.poll_id AND r.objectid = l.objectid
        GROUP BY l.objectid)
SELECT CASE c WHEN 0 THEN 'geometry' WHEN 1 THEN 'attributes' ELSE 'none' END AS source,
  count(*) AS records
FROM src GROUP BY 1
"""

TIMESTAMP_ANOMALIES_SQL = "WITH " + OUTAGE_DATA_CTE + r""",
landed AS (SELECT poll_id, CAST(timezone('UTC', min(polled_at)) AS TIMESTAMP) AS landed
           FROM outage_feed GROUP BY poll_id),
j AS (SELECT o.*, l.landed FROM outage_data o LEFT JOIN landed l ON l.poll_id = o.last_poll_id)
SELECT objectid, 'before_2000' AS reason, start_time, end_time FROM j
WHERE start_time < TIMESTAMP '2000-01-01 00:00:00'
UNION ALL
SELECT objectid, 'after_poll', start_time, end_time FROM j
WHERE start_time > landed + INTERVAL 1 DAY
UNION ALL
SELECT objectid, 'restore_before_start', start_time, end_time FROM j
WHERE end_time < start_time
"""

POLL_GAPS_SQL = r"""
SELECT g.poll_id, TIMESTAMP '2026-02-01 00:00:00' + g.poll_id * INTERVAL 15 MINUTE AS slot_start
FROM (SELECT unnest(generate_series(min(poll_id), max(poll_id))) AS poll_id FROM outage_feed) g
WHERE g.poll_id NOT IN (SELECT DISTINCT poll_id FROM outage_feed)
"""

LATE_POLLS_SQL = r"""
WITH l AS (SELECT poll_id, min(polled_at) AS landed_at FROM outage_feed GROUP BY poll_id)
SELECT a.poll_id, a.landed_at, count(*) AS overtaken
FROM l a JOIN l b ON b.poll_id > a.poll_id AND b.landed_at < a.landed_at
GROUP BY a.poll_id, a.landed_at
"""

PAGE_OVERLAP_REPEATS_SQL = r"""
SELECT poll_id, (sum(c) - count(*))::BIGINT AS repeated_rows FROM (
  SELECT poll_id, attributes, geometry, count(*) AS c FROM outage_feed GROUP BY ALL)
GROUP BY poll_id HAVING sum(c) - count(*) > 0
"""
