"""Enriching outage records with observed weather as they arrive on the feed stream."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gridpulse.operators.enrich import DEFAULT_ENRICHED_AT
from gridpulse.sources.tables import TableStore
from gridpulse.streaming.feed_stream import ENRICHED, FeedStreamJob


def weather_enrich_job(store: TableStore, observations: DataFrame,
                       enriched_at: str = DEFAULT_ENRICHED_AT) -> FeedStreamJob:
    """A feed stream that also upserts, by objectid, the enriched weather of every
    record whose state a batch touched (observations: cleaned cell-hour rows)."""
    return FeedStreamJob(store, observations=observations, enriched_at=enriched_at)


def enriched_table(store: TableStore) -> DataFrame:
    return store.read(ENRICHED)
