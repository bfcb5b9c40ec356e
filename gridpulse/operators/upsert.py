"""Keyed upsert: newer polls overwrite, nothing is deleted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert_by_version(target: DataFrame, updates: DataFrame, key: str = "objectid",
                      version: str = "last_poll_id") -> DataFrame:
    """Merge ``updates`` into ``target``: per key, the row with the highest version wins.

    Keys absent from ``updates`` keep their row (no deletes); a key only in
    ``updates`` is inserted.  Applying the same updates twice, or updates older
    than the target's rows, changes nothing, so replays are harmless.  Rows with
    equal versions are the same cleaned row; either may be kept.
    """
    cols = target.columns
    others = [c for c in cols if c != key]
    both = target.select(*cols).unionByName(updates.select(*cols))
    return (both.groupBy(key)
            .agg(F.max_by(F.struct(*others), F.col(version)).alias("s"))
            .select(key, "s.*"))
