"""Feed-health counts per hour of poll time, kept current as polls stream in.

A poll's window is the hour holding its scheduled slot.  Late polls update
their own window; no row is dropped for lateness.  Per batch:

* the distinct rows of each poll and record, as a hash with the number of repeats, go
  to an append-only log, one part per batch id, clustered by hour; rows that count
  nothing name the landed files of each hour there;
* the result rows of the hours the batch touched are recomputed from the log
  and the table is republished, tagged with the batch id.

The log holds all that the counts need, so a poll may be spread over batches: its
rows add up, and versions of a record that contradict each other are found.  A
replayed batch finds its log part committed, and rows of files that are in the log
already are skipped, so nothing is counted twice, even if a new checkpoint reads old files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from gridpulse.functions import floor_hour, poll_slot_start, utc_seconds
from gridpulse.operators.cleaning import clean_features
from gridpulse.operators.sizing import broadcast_if_small
from gridpulse.operators.snapshots import key_partitions
from gridpulse.plans.ingest import FEED_QUARANTINE_SQL
from gridpulse.schemas import OUTAGE_FEED, STATE_COLUMNS
from gridpulse.sources.tables import TableStore
from gridpulse.streaming.common import read_landed, start

ROW_LOG = "poll_row_log"
RESULT = "feed_volume"
FILE = "landed_file"

# Clustered by hour, so a batch reads back only its hours.
_ROW_SCHEMA = T.StructType([T.StructField(c, T.LongType())
                            for c in ("hour_key", "poll_id", "objectid", "version", "n")]
                           + [T.StructField(FILE, T.StringType())])
RESULT_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()), T.StructField("polls", T.LongType()),
    T.StructField("row_count", T.LongType()), T.StructField("records", T.LongType()),
    T.StructField("refused", T.LongType())])


def window_of(poll_id) -> F.Column:
    return floor_hour(poll_slot_start(poll_id))


def hour_key(window_start) -> F.Column:
    """Hours since 1970 of a window start: the log's clustering key."""
    return F.floor(utc_seconds(window_start) / F.lit(3600)).cast("bigint")


def by_record(rows: DataFrame, partitions: int | None) -> DataFrame:
    """``rows`` with each poll's rows of a record in one partition."""
    return rows.repartition(*([partitions] if partitions else []), "poll_id", "objectid")


def hourly_volume(log: DataFrame) -> DataFrame:
    """Polls, rows, distinct records and refused rows per hour of logged rows."""
    window = window_of(F.col("poll_id")).alias("window_start")
    rows = log.where("n > 0")
    per_record = (by_record(rows.select("poll_id", "objectid", "version", "n"), key_partitions(rows))
                  .groupBy("poll_id", "objectid", "version").agg(F.sum("n").alias("n"))
                  .groupBy("poll_id", "objectid").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("versions")))
    refused = F.when(F.col("objectid").isNull() | (F.col("versions") > 1), F.col("versions"))
    per_poll = per_record.groupBy("poll_id").agg(F.sum("n").alias("row_count"), F.sum(refused).alias("refused"))
    records = rows.where("objectid IS NOT NULL").select(window, "objectid").distinct()
    zero = F.lit(0)
    counts = per_poll.select(window, F.col("poll_id").isNotNull().cast("int").alias("polls"), "row_count",
                             zero.alias("records"), F.coalesce("refused", zero).alias("refused"))
    return (counts.unionByName(records.groupBy("window_start").agg(F.count(F.lit(1)).alias("records")).select(
                "window_start", zero.alias("polls"), zero.alias("row_count"), "records", zero.alias("refused")))
            .groupBy("window_start")
            .agg(*[F.sum(c).cast("bigint").alias(c) for c in ("polls", "row_count", "records", "refused")]))


class FeedVolumeJob:
    def __init__(self, store: TableStore):
        self.store = store

    def result(self) -> DataFrame:
        return self.store.read(RESULT, RESULT_SCHEMA)

    def handle(self, rows: DataFrame, epoch_id: int) -> None:
        store = self.store
        store.create_if_absent(RESULT, RESULT_SCHEMA)
        if store.current_epoch(RESULT) >= epoch_id:
            return
        if FILE not in rows.columns:
            rows = rows.withColumn(FILE, F.lit(None).cast("string"))
        hour = hour_key(window_of(F.col("poll_id"))).alias("hour_key")
        # A batch touches a bounded number of hours: list them to prune the log reads.
        hours = [r[0] for r in rows.select(hour).distinct().collect()]
        counted = store.read_log(ROW_LOG, _ROW_SCHEMA).where(F.col("hour_key").isin(hours)).select(FILE).distinct()
        rows = rows.join(broadcast_if_small(counted), FILE, "left_anti")
        # NULLs leave a hash as it is, so which columns are NULL is hashed too.
        version = F.xxhash64(*STATE_COLUMNS, *[F.isnull(c) for c in STATE_COLUMNS])
        versions = (by_record(clean_features(rows).select(hour, "poll_id", "objectid", version.alias("version")),
                              key_partitions(rows)).groupBy("hour_key", "poll_id", "objectid", "version")
                    .agg(F.count(F.lit(1)).alias("n")))
        files = rows.where(F.col(FILE).isNotNull()).select(hour, FILE).distinct().withColumn("n", F.lit(0).cast("long"))
        store.append(versions.unionByName(files, allowMissingColumns=True), ROW_LOG, epoch_id, cluster_by=["hour_key"])
        fresh = hourly_volume(store.read_log(ROW_LOG, _ROW_SCHEMA).where(F.col("hour_key").isin(hours)))
        kept = self.result().where(~hour_key(F.col("window_start")).isin(hours))
        store.publish(kept.unionByName(fresh), RESULT, epoch=epoch_id)

    def start(self, spark: SparkSession, source: str, checkpoint: str,
              available_now: bool = False, max_files_per_trigger: int | None = None,
              processing_time: str = "15 minutes") -> StreamingQuery:
        stream = read_landed(spark, source, OUTAGE_FEED, max_files_per_trigger).select(
            "*", F.col("_metadata.file_path").alias(FILE))
        return start(stream, self.handle, self.store, checkpoint, available_now, processing_time)


STREAM_FEED_VOLUME_SQL = (r"""
WITH rows AS (
  SELECT poll_id, attributes.OBJECTID AS objectid,
    date_trunc('hour', TIMESTAMP '2026-02-01 00:00:00' + poll_id * INTERVAL 15 MINUTE)
      AS window_start
  FROM outage_feed),
volume AS (
  SELECT window_start, count(DISTINCT poll_id) AS polls, count(*) AS row_count,
    count(DISTINCT objectid) AS records
  FROM rows GROUP BY window_start)
SELECT v.window_start, v.polls, v.row_count, v.records,
  coalesce((SELECT sum(q.row_count) FROM (__QUARANTINE__) q
            WHERE date_trunc('hour', TIMESTAMP '2026-02-01 00:00:00' + q.poll_id * INTERVAL 15 MINUTE)
                  = v.window_start), 0)::BIGINT AS refused
FROM volume v
""").replace("__QUARANTINE__", FEED_QUARANTINE_SQL)
