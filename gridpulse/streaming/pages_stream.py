"""Ingest of raw response files as they land, equal to the batch parse of all files.

Every micro-batch parses its files and gives the features to the batch ingest job.  That job
keeps one log of landed rows for backfills and streams alike, and derives each poll from
all its rows there.  So the pages of a poll may land in any number of batches, and a record
that a later page contradicts falls back to its state of the poll before, also where that
came from a backfill.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from gridpulse.plans.ingest import IngestJob
from gridpulse.schemas import FEED_PAGES
from gridpulse.sources.pages import file_rejects, page_features
from gridpulse.streaming.common import read_landed, start

REJECTS_LOG = "rejected_files_log"

_REJECT_SCHEMA = T.StructType([
    T.StructField("body_id", T.LongType()), T.StructField("poll_id", T.LongType()),
    T.StructField("file_name", T.StringType()), T.StructField("reason", T.StringType())])


class PagesStreamJob(IngestJob):
    """Upserts the features of landed files and reports the files that have none."""

    def rejects(self) -> DataFrame:
        """Every unusable file reported so far."""
        return self.store.read_log(REJECTS_LOG, _REJECT_SCHEMA)

    def handle(self, pages: DataFrame, epoch_id: int) -> None:
        self.store.append(file_rejects(pages), REJECTS_LOG, epoch_id)
        self.apply(page_features(pages).drop("body_id"))

    def start(self, spark: SparkSession, source: str, checkpoint: str,
              available_now: bool = False, max_files_per_trigger: int | None = None,
              processing_time: str = "15 minutes") -> StreamingQuery:
        stream = read_landed(spark, source, FEED_PAGES, max_files_per_trigger)
        return start(stream, self.handle, self.store, checkpoint, available_now, processing_time)
