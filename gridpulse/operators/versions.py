"""States of a record over time, as one row per unbroken stretch of equal states.

A stretch starts at the poll of its first row and lasts until the next one starts.
Polls that carry no valid row of a record say nothing about it, so they never end a stretch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridpulse.operators.snapshots import poll_versions, valid_rows
from gridpulse.schemas import OUTAGE_STATE, STATE_COLUMNS
from gridpulse.session import materialize

VERSIONS = T.StructType(OUTAGE_STATE.fields + [
    T.StructField("valid_from", T.LongType()), T.StructField("valid_to", T.LongType()),
    T.StructField("last_seen", T.LongType())])

_VALUES = [c for c in STATE_COLUMNS if c != "objectid"]


def state_versions(rows: DataFrame) -> DataFrame:
    """From valid rows (``poll_id`` and the state columns), the versions of each record.

    ``valid_from`` and ``valid_to`` are polls, ``valid_to`` exclusive and NULL for the newest
    version; ``last_seen`` is the record's last poll.  A record has at most one row per
    poll, which bounds its window.
    """
    in_order = Window.partitionBy("objectid").orderBy("poll_id")
    state = F.struct(*_VALUES)
    numbered = (rows.withColumn("first", F.row_number().over(in_order) == 1)
                .withColumn("same", F.lag(state).over(in_order).eqNullSafe(state))
                .withColumn("last_seen", F.max("poll_id").over(Window.partitionBy("objectid"))))
    return (numbered.where(F.col("first") | ~F.col("same"))
            .select(*STATE_COLUMNS, F.col("poll_id").alias("valid_from"),
                    F.lead("poll_id").over(in_order).alias("valid_to"), "last_seen"))


def extend_versions(history: DataFrame, rows: DataFrame, valid: DataFrame, log: DataFrame) -> DataFrame:
    """``history`` after a run's polls: ``rows`` holds all their landed rows, ``valid`` the accepted
    ones and ``log`` the landed rows of all polls.

    Records whose polls are all newer than what their history covers are continued from
    their newest version.  A poll that comes late, or has changed, may split, join or
    shorten any version: such records are derived anew from the log.
    """
    newest = history.where(F.col("valid_to").isNull())
    keys = materialize(history.sparkSession, rows.where(F.col("objectid").isNotNull()).groupBy("objectid").agg(F.min("poll_id").alias("poll"))
                       .join(newest.select("objectid", "last_seen"), "objectid", "left")
                       .select("objectid", F.coalesce(F.col("poll") <= F.col("last_seen"), F.lit(False)).alias("late")))
    late, on_time = (keys.where(which).select("objectid") for which in ("late", "not late"))
    any_late = not late.isEmpty()
    source = ((valid.join(late, "objectid", "left_anti") if any_late else valid)
              .unionByName(newest.join(on_time, "objectid", "left_semi")
                           .select(F.col("valid_from").alias("poll_id"), *STATE_COLUMNS)))
    kept = history.join(keys, "objectid", "left").where(
        F.col("late").isNull() | (~F.col("late") & F.col("valid_to").isNotNull()))
    if any_late:
        source = source.unionByName(valid_rows(poll_versions(log.join(late, "objectid", "left_semi"))))
    return kept.select(*VERSIONS.fieldNames()).unionByName(state_versions(source))


def state_at(history: DataFrame, poll: int) -> DataFrame:
    """The state of every record as it stood after ``poll``."""
    return history.where((F.col("valid_from") <= poll)
                         & (F.col("valid_to").isNull() | (F.col("valid_to") > poll))).select(*STATE_COLUMNS)
