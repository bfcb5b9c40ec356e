"""Shared pieces of the streaming jobs."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from gridpulse.sources.tables import TableStore

# The feed polls every 15 minutes; a production stream triggers at that pace.
DEFAULT_TRIGGER = "15 minutes"


def read_landed(spark: SparkSession, source: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of landed Parquet files, oldest first, with an explicit schema."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def start(stream: DataFrame, handler, store: TableStore, checkpoint: str, available_now: bool = False,
          processing_time: str = DEFAULT_TRIGGER, name: str | None = None) -> StreamingQuery:
    """Run ``handler(batch_df, epoch_id)`` per micro-batch.

    Spark numbers the batches of every new checkpoint from 0.  The epochs given to
    ``handler`` go on from what ``store`` holds, so a new checkpoint never looks like a replay.

    ``available_now`` processes everything landed so far and stops (backfill);
    otherwise the stream triggers every ``processing_time``.  The checkpoint
    records which files each batch read, so a restart resumes after the last
    committed batch and replays an interrupted one with the same files.
    """
    started, query_id = threading.Event(), []

    def handle(rows: DataFrame, batch_id: int) -> None:
        started.wait()
        handler(rows, store.first_epoch(query_id[0]) + batch_id)

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=processing_time)
    query = writer.start()
    query_id.append(str(query.id))  # stays the same as long as the checkpoint does
    started.set()
    return query


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now stream to finish and surface its failure, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"stream failed: {err}")
