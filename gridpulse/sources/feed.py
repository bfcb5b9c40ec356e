"""Readers of the landed outage feed."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from gridpulse.schemas import OUTAGE_FEED


def table_path(data_dir: str, name: str) -> str:
    """Location of a Parquet table ``name`` inside ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_outage_feed(spark: SparkSession, path: str) -> DataFrame:
    """The polled feed with its declared schema (no inference).

    One row per feature per landed poll: ``poll_id``, ``polled_at``, the
    feature's ``attributes`` struct and its point ``geometry``.
    """
    return spark.read.schema(OUTAGE_FEED).parquet(path)
