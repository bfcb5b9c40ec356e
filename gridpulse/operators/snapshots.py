"""Per-poll snapshot rules: identical rows once, refused keys, latest state.

Each poll is a full snapshot of the feed.  Within one poll identical cleaned
rows count once; a NULL key, or a key carrying two or more different cleaned
rows, is refused (quarantined) for that poll.  A record's state is its valid
row of the highest poll number.

Plan shape: keyed rows are hash-partitioned by ``objectid`` once.  The
per-(objectid, poll) consistency check and the latest-state reduction both
require a clustering that this partitioning already satisfies, so the whole
chain runs with a single shuffle.  A key holds at most one row per poll (plus
page repeats), so no key can grow a hot partition beyond the number of polls;
NULL keys are split off before the shuffle and counted per poll instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpulse.operators.sizing import broadcast_if_small, is_small
from gridpulse.schemas import STATE_COLUMNS

ROWS_PER_PARTITION = 1_000_000

_VALUE_COLUMNS = [c for c in STATE_COLUMNS if c != "objectid"]


def key_partitions(rows: DataFrame) -> int | None:
    """Partitions that keep the sorts by key small; None where the session's number does."""
    needed = -(-rows.count() // ROWS_PER_PARTITION)
    return needed if needed > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) else None


def poll_versions(cleaned: DataFrame, with_source: bool = False, partitions: int | None = None) -> DataFrame:
    """One row per (objectid, poll_id) among rows with a key.

    ``consistent`` is true when every cleaned row of the key in that poll is
    identical (the smallest and the largest row are equal), i.e. the key is
    valid in that poll; ``s`` is the smallest row as a struct of the state
    columns.  With ``with_source``, ``coord_code`` carries the smallest
    coordinate-source code of the key's rows (not part of the identity).
    """
    keyed = keyed_rows(cleaned, partitions)
    row = F.struct(*_VALUE_COLUMNS)
    aggs = [F.min(row).alias("s"), F.max(row).alias("_hi")]
    if with_source:
        aggs.append(F.min("coord_code").alias("coord_code"))
    return (keyed.groupBy("objectid", "poll_id").agg(*aggs)
            .withColumn("consistent", F.col("s").eqNullSafe(F.col("_hi")))
            .drop("_hi"))


def valid_rows(versions: DataFrame) -> DataFrame:
    """The accepted row of each key in each poll: poll_id plus the state columns."""
    extra = ["coord_code"] if "coord_code" in versions.columns else []
    return (versions.where(F.col("consistent"))
            .select("poll_id", "objectid", "s.*", *extra))


def accepted_rows(cleaned: DataFrame, several: DataFrame) -> DataFrame:
    """The same rows as ``valid_rows`` of all versions, given the ``repeated_keys``.

    A key's only row in a poll is accepted where it lies; just the others are shuffled and compared.
    With too many of these for a broadcast, all rows are compared, which shuffles them once.
    """
    columns = ["poll_id", *STATE_COLUMNS]
    if not is_small(several):
        return valid_rows(poll_versions(cleaned, partitions=key_partitions(cleaned))).select(*columns)
    keys = F.broadcast(several.select(F.col("poll_id").alias("_poll"), F.col("objectid").alias("_key")))
    repeated = F.col("poll_id").eqNullSafe(F.col("_poll")) & (F.col("objectid") == F.col("_key"))
    alone = cleaned.where(F.col("objectid").isNotNull()).join(keys, repeated, "left_anti")
    compared = poll_versions(cleaned.join(keys, repeated, "left_semi"), partitions=key_partitions(cleaned))
    return alone.select(*columns).unionByName(valid_rows(compared).select(*columns))


def latest_state(valid: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Per objectid, the valid row of its highest poll, with ``last_poll_id``."""
    payload = F.struct(*_VALUE_COLUMNS, *extra, F.col("poll_id").alias("last_poll_id"))
    return (valid.groupBy("objectid")
            .agg(F.max_by(payload, "poll_id").alias("s"))
            .select("objectid", "s.*"))


def keyed_rows(cleaned: DataFrame, partitions: int | None = None) -> DataFrame:
    """Rows with a key, hash-partitioned by it (the one shuffle of the snapshot rules)."""
    keyed = cleaned.where(F.col("objectid").isNotNull())
    return keyed.repartition(partitions, "objectid") if partitions else keyed.repartition("objectid")


def refused_counts(cleaned: DataFrame, versions: DataFrame | None = None) -> DataFrame:
    """Refused rows per poll and reason: poll_id, reason, row_count, keys.

    ``null_key``: distinct cleaned rows without a key (keys = 0).
    ``conflicting_key``: distinct cleaned rows of keys with several versions.

    The keys that ``repeated_keys`` finds do as well, and cost less than versions.

    Without ``versions`` the versions are counted inside the key partitioning
    (no shuffle beyond the one the snapshot rules need).  A job that already
    holds ``versions`` passes them: only the conflicting keys -- rare, and
    broadcast when a count shows them small -- are matched back to their rows.
    """
    null_key = (cleaned.where(F.col("objectid").isNull())
                .select("poll_id", *STATE_COLUMNS).dropDuplicates()
                .groupBy("poll_id")
                .agg(F.count(F.lit(1)).alias("row_count"))
                .select("poll_id", F.lit("null_key").alias("reason"), "row_count",
                        F.lit(0).cast("bigint").alias("keys")))
    if versions is None:
        keyed = keyed_rows(cleaned)
    else:
        conflicts = broadcast_if_small(refused_keys(versions))
        keyed = cleaned.join(conflicts, ["poll_id", "objectid"], "left_semi")
    per_key = (keyed.select("poll_id", *STATE_COLUMNS).dropDuplicates()
               .groupBy("objectid", "poll_id").agg(F.count(F.lit(1)).alias("n")))
    conflicting = (per_key.where(F.col("n") > 1)
                   .groupBy("poll_id")
                   .agg(F.sum("n").cast("bigint").alias("row_count"),
                        F.count(F.lit(1)).alias("keys"))
                   .select("poll_id", F.lit("conflicting_key").alias("reason"), "row_count", "keys"))
    return null_key.unionByName(conflicting)


def refused_keys(versions: DataFrame) -> DataFrame:
    """Keys refused for carrying several versions in a poll: poll_id, objectid."""
    return versions.where(~F.col("consistent")).select("poll_id", "objectid")


def repeated_keys(cleaned: DataFrame) -> DataFrame:
    """Keys with several rows in a poll, the only ones that may be refused there.

    Shaped like ``poll_versions`` with none consistent; only the keys are shuffled.
    """
    return (cleaned.where(F.col("objectid").isNotNull()).select("poll_id", "objectid")
            .repartition("objectid", "poll_id").groupBy("poll_id", "objectid").agg(F.count(F.lit(1)).alias("n"))
            .where("n > 1").select("poll_id", "objectid", F.lit(False).alias("consistent")))
