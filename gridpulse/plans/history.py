"""Queries over the feed's history: every accepted (poll, record) row.

They all start from ``valid_feed_rows``, whose rows are hash-partitioned by
objectid; per-record windows (lifecycle, revisions) reuse that partitioning,
so they add no shuffle.  Per-poll and per-county rollups use map-side
combining, so a county holding a large share of rows cannot overload a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridpulse.operators.sizing import broadcast_if_small
from gridpulse.functions import hours_between, poll_slot_start
from gridpulse.plans import inputs
from gridpulse.session import materialize
from gridpulse.plans.ingest import FEED_VALID_CTE, OUTAGE_DATA_CTE, outage_table, valid_feed_rows
from gridpulse.schemas import STATE_COLUMNS

PLANNED = "Planned"
RESTORED = "Restored"


def _is(col: str, value: str):
    # Exact text comparison that treats NULL as "not equal".
    return F.coalesce(F.col(col) == F.lit(value), F.lit(False))


def customers_out_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per poll and county: records, customers out and planned records."""
    return (valid_feed_rows(spark, data_dir).groupBy("poll_id", "county")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.sum("customers_affected").cast("bigint").alias("customers"),
                 F.count_if(_is("outage_type", PLANNED)).alias("planned")))


def peak_customers_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each county's poll with the most customers out (earliest such poll)."""
    tl = customers_out_timeline(spark, data_dir)
    best = F.max(F.struct(F.col("customers"), (-F.col("poll_id")).alias("neg_poll")))
    return (tl.groupBy("county")
            .agg(best.alias("b"), F.count(F.lit(1)).alias("polls"))
            .select("county", F.col("b.customers").alias("peak_customers"),
                    (-F.col("b.neg_poll")).alias("peak_poll_id"), "polls"))


def customer_outage_minutes(spark: SparkSession, data_dir: str, poll_minutes: int = 15) -> DataFrame:
    """Customer-minutes without power per county and utility: each accepted row of
    an unplanned, not-restored record stands for one poll interval."""
    rows = valid_feed_rows(spark, data_dir).where(
        ~_is("outage_type", PLANNED) & ~_is("status", RESTORED))
    return (rows.groupBy("county", "utility_company")
            .agg((F.sum(F.greatest(F.col("customers_affected"), F.lit(0))) * poll_minutes)
                 .cast("bigint").alias("customer_minutes"),
                 F.count(F.lit(1)).alias("record_polls")))


def incident_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outage records rolled up to incidents: size, span, peak and reach."""
    rows = materialize(spark, valid_feed_rows(spark, data_dir)
                       .where(F.col("incident_id").isNotNull()))  # read twice below
    summary = rows.groupBy("incident_id").agg(
        F.count_distinct("objectid").alias("records"),
        F.min("start_time").alias("first_start"),
        F.max("end_time").alias("last_restore"),
        F.count_distinct("county").alias("counties"),
        F.min("poll_id").alias("first_poll"),
        F.max("poll_id").alias("last_poll"))
    peak = (rows.groupBy("incident_id", "poll_id")
            .agg(F.sum("customers_affected").alias("c"))
            .groupBy("incident_id").agg(F.max("c").cast("bigint").alias("peak_customers")))
    return summary.join(peak, "incident_id").select(
        "incident_id", "records", "first_start", "last_restore", "peak_customers", "counties",
        "first_poll", "last_poll")


def _record_window():
    return Window.partitionBy("objectid").orderBy("poll_id")


def outage_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's life in the feed: first/last poll and status, status changes."""
    rows = valid_feed_rows(spark, data_dir)
    prev = F.lag("status").over(_record_window())
    marked = rows.select("objectid", "poll_id", "status", "customers_affected",
                         F.when(prev.isNotNull() & (prev != F.col("status")), 1)
                         .otherwise(0).alias("_chg"))
    return marked.groupBy("objectid").agg(
        F.min("poll_id").alias("first_poll"),
        F.max("poll_id").alias("last_poll"),
        F.count(F.lit(1)).alias("polls"),
        F.min_by("status", "poll_id").alias("first_status"),
        F.max_by("status", "poll_id").alias("last_status"),
        F.max("customers_affected").alias("max_customers"),
        F.sum("_chg").cast("bigint").alias("status_changes"))


def restore_estimate_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose estimated restore time changed between consecutive polls."""
    rows = valid_feed_rows(spark, data_dir)
    w = _record_window()
    prev = F.lag(F.struct("end_time")).over(w)  # NULL only on a record's first row
    changed = prev.isNotNull() & ~F.col("end_time").eqNullSafe(prev["end_time"])
    marked = rows.select("objectid", "poll_id", "end_time",
                         F.when(changed, 1).otherwise(0).alias("_rev"))
    out = marked.groupBy("objectid").agg(
        F.sum("_rev").cast("bigint").alias("revisions"),
        F.min_by("end_time", "poll_id").alias("first_estimate"),
        F.max_by("end_time", "poll_id").alias("last_estimate"))
    return out.where(F.col("revisions") > 0)


def statewide_customers_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed poll: records, open records, customers out and counties."""
    rows = valid_feed_rows(spark, data_dir)
    is_open = ~_is("status", RESTORED)
    return rows.groupBy("poll_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(is_open).alias("open_records"),
        F.coalesce(F.sum(F.when(is_open, F.col("customers_affected"))), F.lit(0))
        .cast("bigint").alias("customers"),
        F.count_distinct("county").alias("counties"))


def landed_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct landed poll numbers with the next lower and next higher landed poll.

    The list holds one row per poll; polls come from a fixed calendar
    (96 a day), so ordering it in one window is bounded by the span's length,
    not by the data volume.
    """
    polls = inputs.feed(spark, data_dir).select("poll_id").distinct()
    w = Window.orderBy("poll_id")
    return polls.select("poll_id", F.lag("poll_id").over(w).alias("prev_poll"),
                        F.lead("poll_id").over(w).alias("next_poll"))


def poll_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed poll (but the first), records added, dropped, changed and
    unchanged against the previous landed poll.

    No snapshot is joined to the next one.  The accepted rows are already
    partitioned by record, so a per-record window gives each row the
    record's previous and next poll; comparing those with the poll's
    neighbours in the landed list tells whether the record was present in
    the previous landed poll (changed or unchanged, else added) and whether it
    is present in the next one (else it is dropped there).
    """
    polls = broadcast_if_small(landed_polls(spark, data_dir))
    rows = valid_feed_rows(spark, data_dir)
    state = F.struct(*[c for c in STATE_COLUMNS if c != "objectid"])
    w = Window.partitionBy("objectid").orderBy("poll_id")
    seq = rows.select("objectid", "poll_id", state.alias("s"),
                      F.lag("poll_id").over(w).alias("rec_prev"),
                      F.lag(state).over(w).alias("prev_s"),
                      F.lead("poll_id").over(w).alias("rec_next"))
    seq = seq.join(polls, "poll_id")
    kept = F.col("rec_prev").eqNullSafe(F.col("prev_poll")) & F.col("prev_poll").isNotNull()
    here = seq.where(F.col("prev_poll").isNotNull()).select(
        "poll_id",
        F.when(~kept, 1).otherwise(0).alias("added"),
        F.lit(0).alias("dropped"),
        F.when(kept & ~F.col("s").eqNullSafe(F.col("prev_s")), 1).otherwise(0).alias("changed"),
        F.when(kept & F.col("s").eqNullSafe(F.col("prev_s")), 1).otherwise(0).alias("unchanged"))
    gone = seq.where(F.col("next_poll").isNotNull()
                     & ~F.col("rec_next").eqNullSafe(F.col("next_poll"))).select(
        F.col("next_poll").alias("poll_id"), F.lit(0).alias("added"), F.lit(1).alias("dropped"),
        F.lit(0).alias("changed"), F.lit(0).alias("unchanged"))
    counts = here.unionByName(gone).groupBy("poll_id").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("added", "dropped", "changed", "unchanged")])
    zero = F.lit(0).cast("bigint")
    return (polls.where(F.col("prev_poll").isNotNull()).select("poll_id")
            .join(counts, "poll_id", "left")
            .select("poll_id", *[F.coalesce(F.col(c), zero).alias(c)
                                 for c in ("added", "dropped", "changed", "unchanged")]))


def stale_open_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records still open in the keyed table although later polls dropped them."""
    latest = inputs.feed(spark, data_dir).agg(F.max("poll_id")).scalar()
    table = outage_table(spark, data_dir)
    return (table.where(~_is("status", RESTORED) & (F.col("last_poll_id") < latest))
            .select("objectid", "county", "status", "last_poll_id",
                    (latest - F.col("last_poll_id")).alias("polls_missing")))


# --- reference SQL (DuckDB dialect) --------------------------------------------

CUSTOMERS_OUT_TIMELINE_SQL = "WITH " + FEED_VALID_CTE + r"""
SELECT poll_id, county, count(*) AS records, sum(customers_affected)::BIGINT AS customers,
  count(*) FILTER (WHERE outage_type = 'Planned') AS planned
FROM feed_valid GROUP BY poll_id, county
"""

PEAK_CUSTOMERS_SQL = "WITH " + FEED_VALID_CTE + r""",
tl AS (SELECT poll_id, county, sum(customers_affected)::BIGINT AS customers
       FROM feed_valid GROUP BY poll_id, county)
SELECT county, max(customers) AS peak_customers,
  min(poll_id) FILTER (WHERE customers = (SELECT max(customers) FROM tl t2
                                          WHERE t2.county = tl.county)) AS peak_poll_id,
  count(*) AS polls
FROM tl GROUP BY county
"""

CUSTOMER_OUTAGE_MINUTES_SQL = "WITH " + FEED_VALID_CTE + r"""
SELECT county, utility_company, (15 * sum(greatest(customers_affected, 0)))::BIGINT
  AS customer_minutes, count(*) AS record_polls
FROM feed_valid
WHERE outage_type IS DISTINCT FROM 'Planned' AND status IS DISTINCT FROM 'Restored'
GROUP BY ALL
"""

INCIDENT_ROLLUP_SQL = "WITH " + FEED_VALID_CTE + r""",
peaks AS (SELECT incident_id, max(c)::BIGINT AS peak_customers FROM (
  SELECT incident_id, poll_id, sum(customers_affected) AS c FROM feed_valid
  WHERE incident_id IS NOT NULL GROUP BY ALL) GROUP BY incident_id)
SELECT f.incident_id, count(DISTINCT objectid) AS records, min(start_time) AS first_start,
  max(end_time) AS last_restore, any_value(p.peak_customers) AS peak_customers,
  count(DISTINCT county) AS counties, min(poll_id) AS first_poll, max(poll_id) AS last_poll
FROM feed_valid f JOIN peaks p USING (incident_id)
GROUP BY f.incident_id
"""

OUTAGE_LIFECYCLE_SQL = "WITH " + FEED_VALID_CTE + r""",
m AS (SELECT *, CASE WHEN lag(status) OVER (PARTITION BY objectid ORDER BY poll_id) <> status
                THEN 1 ELSE 0 END AS chg FROM feed_valid)
SELECT objectid, min(poll_id) AS first_poll, max(poll_id) AS last_poll, count(*) AS polls,
  arg_min(status, poll_id) AS first_status, arg_max(status, poll_id) AS last_status,
  max(customers_affected) AS max_customers, sum(chg)::BIGINT AS status_changes
FROM m GROUP BY objectid
"""

RESTORE_REVISIONS_SQL = "WITH " + FEED_VALID_CTE + r""",
m AS (SELECT objectid, poll_id, end_time,
        row_number() OVER (PARTITION BY objectid ORDER BY poll_id) AS rn,
        lag(end_time) OVER (PARTITION BY objectid ORDER BY poll_id) AS prev
      FROM feed_valid)
SELECT objectid, sum(CASE WHEN rn > 1 AND end_time IS DISTINCT FROM prev THEN 1 ELSE 0 END)::BIGINT
    AS revisions,
  max(end_time) FILTER (WHERE rn = 1) AS first_estimate,
  max(end_time) FILTER (WHERE rn = (SELECT max(rn) FROM m m2 WHERE m2.objectid = m.objectid))
    AS last_estimate
FROM m GROUP BY objectid HAVING revisions > 0
"""

STATEWIDE_TIMELINE_SQL = "WITH " + FEED_VALID_CTE + r"""
SELECT poll_id, count(*) AS records,
  count(*) FILTER (WHERE status IS DISTINCT FROM 'Restored') AS open_records,
  coalesce(sum(customers_affected) FILTER (WHERE status IS DISTINCT FROM 'Restored'), 0)::BIGINT
    AS customers,
  count(DISTINCT county) AS counties
FROM feed_valid GROUP BY poll_id
"""

POLL_CHANGES_SQL = "WITH " + FEED_VALID_CTE + r""",
polls AS (SELECT poll_id, lag(poll_id) OVER (ORDER BY poll_id) AS prev_poll
          FROM (SELECT DISTINCT poll_id FROM outage_feed)),
v AS (SELECT poll_id, objectid,
        {'a': incident_id, 'b': utility_company, 'c': start_time, 'd': end_time, 'e': cause,
         'f': customers_affected, 'g': county, 'h': status, 'i': outage_type, 'j': latitude,
         'k': longitude} AS s
      FROM feed_valid),
cur AS (SELECT p.poll_id, v.objectid, v.s FROM polls p JOIN v ON v.poll_id = p.poll_id
        WHERE p.prev_poll IS NOT NULL),
prv AS (SELECT p.poll_id, v.objectid, v.s FROM polls p JOIN v ON v.poll_id = p.prev_poll),
j AS (SELECT coalesce(cur.poll_id, prv.poll_id) AS poll_id, cur.s AS c, prv.s AS p,
        cur.objectid AS co, prv.objectid AS po
      FROM cur FULL JOIN prv ON cur.poll_id = prv.poll_id AND cur.objectid = prv.objectid),
agg AS (SELECT poll_id, count(*) FILTER (WHERE po IS NULL) AS added,
          count(*) FILTER (WHERE co IS NULL) AS dropped,
          count(*) FILTER (WHERE co IS NOT NULL AND po IS NOT NULL AND c IS DISTINCT FROM p)
            AS changed,
          count(*) FILTER (WHERE co IS NOT NULL AND po IS NOT NULL AND c IS NOT DISTINCT FROM p)
            AS unchanged
        FROM j GROUP BY poll_id)
SELECT p.poll_id, coalesce(added, 0) AS added, coalesce(dropped, 0) AS dropped,
  coalesce(changed, 0) AS changed, coalesce(unchanged, 0) AS unchanged
FROM polls p LEFT JOIN agg USING (poll_id) WHERE p.prev_poll IS NOT NULL
"""

STALE_OPEN_OUTAGES_SQL = "WITH " + OUTAGE_DATA_CTE + r"""
SELECT objectid, county, status, last_poll_id,
  (SELECT max(poll_id) FROM outage_feed) - last_poll_id AS polls_missing
FROM outage_data
WHERE status IS DISTINCT FROM 'Restored' AND last_poll_id < (SELECT max(poll_id) FROM outage_feed)
"""


def restore_estimate_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good were the first restore estimates, per county and cause?

    For each record: its first estimated restore time (the first end_time that
    is not NULL) and when the feed showed it restored -- the scheduled time of
    the first poll with status 'Restored', or, if it never showed that, of the
    first landed poll after its last one (it left the feed).  Records still
    carried by the last landed poll without being restored, and records
    without an estimate, are left out.  error = observed - estimate, in hours;
    positive means restored later than first promised.  County and cause are
    the record's latest values.
    """
    polls = broadcast_if_small(landed_polls(spark, data_dir))
    rows = valid_feed_rows(spark, data_dir)
    per_record = rows.groupBy("objectid").agg(
        F.min_by("end_time", F.when(F.col("end_time").isNotNull(), F.col("poll_id"))).alias("estimate"),
        F.min(F.when(_is("status", RESTORED), F.col("poll_id"))).alias("restored_poll"),
        F.max("poll_id").alias("last_poll"),
        F.max_by("county", "poll_id").alias("county"),
        F.max_by("cause", "poll_id").alias("cause"))
    after_last = polls.select(F.col("poll_id").alias("last_poll"),
                              F.col("next_poll").alias("left_poll"))
    seen = (per_record.join(after_last, "last_poll", "left")
            .withColumn("observed_poll", F.coalesce("restored_poll", "left_poll"))
            .where(F.col("estimate").isNotNull() & F.col("observed_poll").isNotNull()))
    err = hours_between(F.col("estimate"), poll_slot_start(F.col("observed_poll")))
    scored = seen.select("county", "cause", err.alias("e"))
    return scored.groupBy("county", "cause").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("e") > 0).alias("late_records"),
        F.avg("e").alias("mean_error_hours"),
        F.avg(F.abs("e")).alias("mean_abs_error_hours"),
        F.max(F.abs("e")).alias("max_abs_error_hours"))


RESTORE_ESTIMATE_ACCURACY_SQL = "WITH " + FEED_VALID_CTE + r""",
polls AS (
  SELECT poll_id, lead(poll_id) OVER (ORDER BY poll_id) AS next_poll
  FROM (SELECT DISTINCT poll_id FROM outage_feed)),
rec AS (
  SELECT objectid, (min({'p': poll_id, 'e': end_time}) FILTER (WHERE end_time IS NOT NULL)).e AS estimate,
    min(poll_id) FILTER (WHERE status = 'Restored') AS restored_poll,
    max(poll_id) AS last_poll, (max({'p': poll_id, 'c': county})).c AS county,
    (max({'p': poll_id, 'c': cause})).c AS cause
  FROM feed_valid GROUP BY objectid),
seen AS (
  SELECT r.*, coalesce(r.restored_poll, p.next_poll) AS observed_poll
  FROM rec r LEFT JOIN polls p ON p.poll_id = r.last_poll),
scored AS (
  SELECT s.county, s.cause, epoch_us(TIMESTAMP '2026-02-01 00:00:00'
    + s.observed_poll * INTERVAL 15 MINUTE - s.estimate) / 3600e6 AS e
  FROM seen s
  WHERE s.estimate IS NOT NULL AND s.observed_poll IS NOT NULL)
SELECT county, cause, count(*) AS records, count(*) FILTER (WHERE e > 0) AS late_records,
  avg(e) AS mean_error_hours, avg(abs(e)) AS mean_abs_error_hours, max(abs(e)) AS max_abs_error_hours
FROM scored GROUP BY county, cause
"""
