"""Parsing of raw landed feed responses (JSON text, one body per landed file).

A body is one response page: a JSON object with ``features[]``, each holding
``attributes`` and a point ``geometry``.  Unusable bodies -- HTML error pages,
truncated text, error objects, empty feature lists -- yield no rows and are
reported with a reason; the other files still load.  A malformed feature reads as
one without attributes, and so has no key; the others of its page still load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpulse.schemas import FEED_ATTRIBUTES, PAGE_FEATURE


def parse_bodies(pages: DataFrame) -> DataFrame:
    """Add ``features`` (the text of each) and ``reason`` (NULL when the file yields features)."""
    # Inside brackets, text after the JSON value makes the whole invalid instead of being ignored.
    alone = F.concat(F.lit("["), F.col("body"), F.lit("]"))
    parsed = pages.withColumn("_docs", F.from_json(alone, "array<struct<features: array<string>>>"))
    features = F.when(F.size("_docs") == 1, F.get("_docs", F.lit(0))["features"])
    # Classification of the rest runs only for non-yielding bodies (CASE is lazy).
    valid_json = F.coalesce(F.size(F.from_json(alone, "array<string>")) == 1, F.lit(False))
    keys = F.json_object_keys("body")
    reason = (F.when(F.coalesce(F.size(features) > 0, F.lit(False)), F.lit(None).cast("string"))
              .when(~valid_json, F.lit("not_json"))
              .when(F.coalesce(F.array_contains(keys, "error"), F.lit(False)), F.lit("error"))
              .otherwise(F.lit("no_features")))
    return parsed.withColumns({"features": features, "reason": reason}).drop("_docs")


def file_rejects(pages: DataFrame) -> DataFrame:
    """Landed files whose body yields no feature: body_id, poll_id, file_name, reason."""
    return (parse_bodies(pages)
            .where(F.col("reason").isNotNull())
            .select("body_id", "poll_id", "file_name", "reason"))


def _typed(field: str, text: Column) -> Column:
    dtype = {f.name: f.dataType for f in FEED_ATTRIBUTES}[field]
    if dtype.simpleString() == "string":
        return text
    # Whole numbers may be written with a fraction of zero or an exponent.
    number = text.try_cast("decimal(38,6)") if dtype.simpleString() == "bigint" else text
    return number.try_cast(dtype)


def page_features(pages: DataFrame) -> DataFrame:
    """Features of usable bodies in the shape of the landed feed.

    Columns: ``body_id``, ``poll_id``, ``polled_at`` (the landing time),
    ``attributes`` and ``geometry`` typed as in the feed.  Numbers sent as text
    are cast; missing fields and ``"geometry": null`` read as NULL.
    """
    feats = (parse_bodies(pages)
             .where(F.col("reason").isNull())
             .select("body_id", "poll_id", F.col("landed_at").alias("polled_at"),
                     F.explode("features").alias("f"))
             .withColumn("f", F.from_json("f", PAGE_FEATURE)))
    attrs = F.struct(*[_typed(f.name, F.col(f"f.attributes.{f.name}")).alias(f.name)
                       for f in FEED_ATTRIBUTES])
    geom = F.when(F.col("f.geometry").isNotNull(),
                  F.struct(F.col("f.geometry.x").try_cast("double").alias("x"),
                           F.col("f.geometry.y").try_cast("double").alias("y")))
    return feats.select("body_id", "poll_id", "polled_at",
                        F.when(F.col("f.attributes").isNotNull(), attrs).alias("attributes"),
                        geom.alias("geometry"))
