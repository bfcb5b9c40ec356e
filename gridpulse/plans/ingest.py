"""Feed ingest: the keyed outage table, its staging batch and its refusals.

``IngestJob`` is the incremental job: each run takes landed rows of any polls,
logs those it has not seen, and derives the polls they belong to anew from all
their logged rows.  So it makes no difference whether a poll lands whole or in
parts.  The run reloads the staging table, replaces the polls' refusals and upserts
the keyed target -- newest poll wins, nothing is deleted.  All tables of a run are
committed as one unit: a failed run leaves every table as it was, and a repeated
one finds nothing new.

The batch functions below compute the same results straight from the feed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridpulse.operators.cleaning import clean_features
from gridpulse.operators.sizing import broadcast_if_small, is_small
from gridpulse.operators.snapshots import (accepted_rows, latest_state, poll_versions,
                                           refused_counts, repeated_keys, valid_rows)
from gridpulse.operators.upsert import upsert_by_version
from gridpulse.plans import inputs
from gridpulse.schemas import OUTAGE_TABLE, STATE_COLUMNS
from gridpulse.session import materialize, run_dir
from gridpulse.sources.tables import TableStore

TARGET = "outage_data"
STAGE = "outage_stage"
QUARANTINE = "outage_quarantine"
LANDED = "outage_landed"

_QUARANTINE_SCHEMA = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("reason", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("keys", T.LongType()),
])
_ROW_SCHEMA = T.StructType([T.StructField("poll_id", T.LongType())]
                             + [f for f in OUTAGE_TABLE.fields if f.name != "last_poll_id"])


class IngestJob:
    """Maintains the keyed outage table in ``store`` from landed feed rows."""

    def __init__(self, store: TableStore):
        self.store = store
        self.spark = store.spark

    def create_tables(self) -> None:
        """Create the target and the bookkeeping tables if they are absent."""
        self.store.create_if_absent(TARGET, OUTAGE_TABLE)
        self.store.create_if_absent(QUARANTINE, _QUARANTINE_SCHEMA)

    def target(self) -> DataFrame:
        return self.store.read(TARGET, OUTAGE_TABLE)

    def apply(self, feed_rows: DataFrame) -> bool:
        """Apply the rows that were not applied before; False when there are none."""
        self.create_tables()
        store, unit = self.store, uuid.uuid4().hex

        def write(df: DataFrame, name: str, schema: T.StructType) -> DataFrame:
            path = store.publish(df.select(*schema.fieldNames()), name, unit=unit)
            return self.spark.read.schema(schema).parquet(path)

        landed = store.read_all(LANDED, _ROW_SCHEMA)
        cleaned, again = clean_features(feed_rows), None
        if landed is not None:
            # Only polls that landed before can hold rows that are known or contradicted.
            known, again = self._landed_again(feed_rows, landed)
            if again is not None:
                repeated = cleaned.join(again, "poll_id", "left_semi")
                cleaned = cleaned.join(again, "poll_id", "left_anti").select(*_ROW_SCHEMA.fieldNames()).unionByName(
                    repeated.join(known, [repeated[c].eqNullSafe(known[c]) for c in _ROW_SCHEMA.fieldNames()],
                                  "left_anti").select(*_ROW_SCHEMA.fieldNames()))
        new = write(cleaned, LANDED, _ROW_SCHEMA)
        if new.isEmpty():
            return False
        polls = broadcast_if_small(new.select("poll_id").distinct())
        rows = new if again is None else new.unionByName(known.join(polls, "poll_id", "left_semi"))

        # Stage: the accepted rows of this run's polls, replacing the previous batch.
        several = materialize(self.spark, repeated_keys(rows))
        stage = write(accepted_rows(rows, several), STAGE, _ROW_SCHEMA)
        if stage.isEmpty() and store.exists(STAGE):
            write(store.read(STAGE, _ROW_SCHEMA), STAGE, _ROW_SCHEMA)
        write(store.read(QUARANTINE, _QUARANTINE_SCHEMA).join(polls, "poll_id", "left_anti")
              .unionByName(refused_counts(rows, several)), QUARANTINE, _QUARANTINE_SCHEMA)

        before = self.target()
        newest = materialize(self.spark, stage.groupBy("objectid").agg(F.max("poll_id").alias("last_poll_id")))
        if is_small(newest):
            updates = (stage.join(F.broadcast(newest), "objectid")
                       .where(F.col("poll_id").eqNullSafe(F.col("last_poll_id"))).drop("poll_id"))
        else:
            # A join would shuffle every row; the upsert keeps one per record in each task before it shuffles.
            updates = stage.withColumnRenamed("poll_id", "last_poll_id")
        changed, kept = newest.select("objectid"), before
        if again is not None:
            # A row that a later part of its poll contradicts gives way to the poll before.
            refused = materialize(self.spark, before.join(
                again, F.col("last_poll_id") == F.col("poll_id"), "left_semi").join(
                polls, F.col("last_poll_id") == F.col("poll_id"), "left_semi").join(
                stage.join(again, "poll_id", "left_semi").select("objectid", F.col("poll_id").alias("last_poll_id")),
                ["objectid", "last_poll_id"], "left_anti").select("objectid"))
            if not refused.isEmpty():
                few = broadcast_if_small(refused)
                history = landed.unionByName(new).join(few, "objectid", "left_semi")
                kept = before.join(few, "objectid", "left_anti")
                updates = updates.join(few, "objectid", "left_anti").unionByName(
                    latest_state(valid_rows(poll_versions(history))))
                changed = changed.union(refused).distinct()
        after = write(upsert_by_version(kept, updates), TARGET, OUTAGE_TABLE)
        self.publish_dependents(before, after, broadcast_if_small(changed), rows, stage,
                                new if landed is None else landed.unionByName(new), unit)
        store.commit(unit)
        return True

    def _landed_again(self, feed_rows: DataFrame, landed: DataFrame) -> tuple[DataFrame | None, DataFrame | None]:
        """The logged rows of polls that ``feed_rows`` holds too, and these polls; None without any."""
        polls = materialize(self.spark, feed_rows.select("poll_id").distinct())
        # Literal bounds reach the Parquet reader and skip the other polls' files.
        low, high = polls.agg(F.min("poll_id"), F.max("poll_id")).first()
        known = landed.where(F.col("poll_id").between(low, high)).join(
            broadcast_if_small(polls), "poll_id", "left_semi")
        again = materialize(self.spark, known.select("poll_id").distinct())
        return (None, None) if again.isEmpty() else (known, broadcast_if_small(again))

    def publish_dependents(self, before: DataFrame, after: DataFrame, changed: DataFrame,
                           rows: DataFrame, valid: DataFrame, log: DataFrame, unit: str) -> None:
        """Publish tables derived from the target under ``unit``; there are none here.

        ``changed`` holds the keys whose rows may differ between ``before`` and ``after``,
        ``rows`` all landed rows of this run's polls, ``valid`` the accepted ones among them
        and ``log`` the landed rows of all polls.
        """


# --- batch results computed straight from the feed ---------------------------

def feed_versions(spark: SparkSession, data_dir: str, with_source: bool = False,
                  max_poll: int | None = None) -> DataFrame:
    rows = inputs.feed(spark, data_dir)
    if max_poll is not None:
        rows = rows.where(F.col("poll_id") <= F.lit(max_poll))
    return poll_versions(clean_features(rows), with_source=with_source)


def valid_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accepted (poll_id, record) row of the feed with its cleaned state."""
    return valid_rows(feed_versions(spark, data_dir))


def outage_table(spark: SparkSession, data_dir: str, max_poll: int | None = None) -> DataFrame:
    """Latest cleaned state per record over all polls (optionally up to ``max_poll``)."""
    return latest_state(valid_rows(feed_versions(spark, data_dir, max_poll=max_poll)))


def outage_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest job over every landed poll into a fresh table folder and
    return the keyed outage table it published."""
    job = IngestJob(TableStore(spark, run_dir(spark, "outage-ingest")))
    job.apply(inputs.feed(spark, data_dir))
    return job.target()


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the ingest refused, per poll and reason (null_key, conflicting_key)."""
    cleaned = clean_features(inputs.feed(spark, data_dir))
    return refused_counts(cleaned)


def _latest_poll(feed_rows: DataFrame) -> DataFrame:
    # One row: a proven size bound, so broadcasting it is safe at any scale.
    return F.broadcast(feed_rows.agg(F.max("poll_id").alias("poll_id")))


def stage_latest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned, accepted batch of the highest poll, as staging holds it."""
    rows = inputs.feed(spark, data_dir)
    latest = rows.join(_latest_poll(rows), "poll_id", "left_semi")
    return valid_rows(poll_versions(clean_features(latest))).select(*STATE_COLUMNS)


def outage_stage_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empty and reload the staging table with the latest poll's batch; an empty
    batch leaves the table as it was.  Returns the staging table."""
    store = TableStore(spark, run_dir(spark, "outage-stage"))
    batch = stage_latest_batch(spark, data_dir)
    schema = T.StructType([f for f in OUTAGE_TABLE.fields if f.name != "last_poll_id"])
    store.create_if_absent(STAGE, schema)
    if not batch.isEmpty():
        store.publish(batch, STAGE)
    return store.read(STAGE, schema)


def sample_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview of the latest run: the staged record with the lowest objectid."""
    return stage_latest_batch(spark, data_dir).orderBy("objectid").limit(1)


def outage_state_as_of(spark: SparkSession, data_dir: str, poll: int = 1343) -> DataFrame:
    """The keyed table as it stood after ``poll``.

    Built the way an audit replays it: the ingest job applies the polls before
    ``poll``, then ``poll`` itself.
    """
    store = TableStore(spark, run_dir(spark, "outage-as-of"))
    rows = inputs.feed(spark, data_dir)
    job = IngestJob(store)
    job.apply(rows.where(F.col("poll_id") < F.lit(poll)))
    job.apply(rows.where(F.col("poll_id") == F.lit(poll)))
    return job.target()


# --- reference SQL (DuckDB dialect) used by the tests -------------------------
# Common table expressions that state the cleaning and snapshot rules plainly;
# the queries below compose them.

FEED_CLEAN_CTE = r"""
feed_clean AS (
  SELECT poll_id, polled_at,
    attributes.OBJECTID AS objectid,
    attributes.IncidentId AS incident_id,
    coalesce(attributes.UtilityCompany, 'Unknown') AS utility_company,
    CASE WHEN attributes.StartDate BETWEEN -62135596800000 AND 253402300799999 THEN
      make_timestamp((attributes.StartDate - ((attributes.StartDate % 1000) + 1000) % 1000) * 1000)
    END AS start_time,
    CASE WHEN attributes.EstimatedRestoreDate BETWEEN -62135596800000 AND 253402300799999 THEN
      make_timestamp((attributes.EstimatedRestoreDate
                      - ((attributes.EstimatedRestoreDate % 1000) + 1000) % 1000) * 1000)
    END AS end_time,
    coalesce(attributes.Cause, 'Unknown') AS cause,
    CASE WHEN regexp_full_match(attributes.ImpactedCustomers,
                                '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
      THEN coalesce(TRY_CAST(trunc(TRY_CAST(trim(attributes.ImpactedCustomers, ' \t\n\r')
                                            AS DOUBLE)) AS BIGINT), 0)
      ELSE 0 END AS customers_affected,
    coalesce(attributes.County, 'Unknown') AS county,
    coalesce(attributes.OutageStatus, 'Unknown') AS status,
    attributes.OutageType AS outage_type,
    CASE WHEN geometry.x IS NULL OR geometry.x = 0 THEN attributes.x ELSE geometry.x END AS px,
    CASE WHEN geometry.y IS NULL OR geometry.y = 0 THEN attributes.y ELSE geometry.y END AS py,
    (geometry.x IS NOT NULL AND geometry.x <> 0 AND geometry.y IS NOT NULL AND geometry.y <> 0)
      AS both_from_geometry
  FROM outage_feed
),
feed_rows AS (
  SELECT * EXCLUDE (px, py),
    CASE WHEN px IS NOT NULL AND py IS NOT NULL
      THEN degrees(atan((exp(py / 6378137.0) - exp(-py / 6378137.0)) / 2)) END AS latitude,
    CASE WHEN px IS NOT NULL AND py IS NOT NULL THEN degrees(px / 6378137.0) END AS longitude
  FROM feed_clean
)"""

FEED_VALID_CTE = FEED_CLEAN_CTE + r""",
feed_versions AS (
  SELECT DISTINCT poll_id, objectid, incident_id, utility_company, start_time, end_time, cause,
    customers_affected, county, status, outage_type, latitude, longitude
  FROM feed_rows WHERE objectid IS NOT NULL
),
feed_valid AS (
  SELECT * FROM feed_versions
  QUALIFY count(*) OVER (PARTITION BY poll_id, objectid) = 1
)"""

OUTAGE_DATA_CTE = FEED_VALID_CTE + r""",
outage_data AS (
  SELECT objectid, incident_id, utility_company, start_time, end_time, cause,
    customers_affected, county, status, outage_type, latitude, longitude,
    poll_id AS last_poll_id
  FROM feed_valid
  QUALIFY row_number() OVER (PARTITION BY objectid ORDER BY poll_id DESC) = 1
)"""

OUTAGE_TABLE_SQL = "WITH " + OUTAGE_DATA_CTE + "\nSELECT * FROM outage_data"

FEED_QUARANTINE_SQL = "WITH " + FEED_CLEAN_CTE.replace("polled_at,", "") + r""",
distinct_rows AS (
  SELECT DISTINCT poll_id, objectid, incident_id, utility_company, start_time, end_time, cause,
    customers_affected, county, status, outage_type, latitude, longitude
  FROM feed_rows
),
per_key AS (
  SELECT poll_id, objectid, count(*) AS n FROM distinct_rows
  WHERE objectid IS NOT NULL GROUP BY poll_id, objectid HAVING count(*) > 1
)
SELECT poll_id, 'null_key' AS reason, count(*) AS row_count, 0 AS keys
FROM distinct_rows WHERE objectid IS NULL GROUP BY poll_id
UNION ALL
SELECT poll_id, 'conflicting_key', sum(n)::BIGINT, count(*) FROM per_key GROUP BY poll_id
"""

STAGE_LATEST_SQL = "WITH " + FEED_VALID_CTE + r"""
SELECT * EXCLUDE (poll_id) FROM feed_valid
WHERE poll_id = (SELECT max(poll_id) FROM outage_feed)
"""

SAMPLE_RECORD_SQL = STAGE_LATEST_SQL + "ORDER BY objectid LIMIT 1"

STATE_AS_OF_SQL = ("WITH " + OUTAGE_DATA_CTE.replace("FROM outage_feed",
                                                     "FROM outage_feed WHERE poll_id <= 1343")
                   + "\nSELECT * FROM outage_data")
