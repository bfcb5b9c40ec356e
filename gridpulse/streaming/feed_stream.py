"""Keeping the keyed outage table current from the feed read as a stream.

Every micro-batch is one run of the batch ingest job, so the result does not depend
on where batches begin and end: a poll may land in parts, late or twice.  The
follow-on tables (county counts, enriched weather) are committed together with the
keyed table.  When something else has changed the keyed table since, such as a
backfill, they are derived from all of it once, and from each batch's keys after that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from gridpulse.operators.enrich import DEFAULT_ENRICHED_AT, enrich
from gridpulse.plans.ingest import OUTAGE_DATA_CTE, TARGET, IngestJob
from gridpulse.schemas import OUTAGE_FEED
from gridpulse.sources.tables import TableStore
from gridpulse.streaming.common import read_landed, start

COUNTY_OPEN = "county_open_outages"
ENRICHED = "weather_data"

RESTORED = "Restored"


_COUNTS = T.StructType([T.StructField("county", T.StringType()),
                        T.StructField("open_records", T.LongType()),
                        T.StructField("open_customers", T.LongType())])


def county_open_counts(table: DataFrame, sign: int = 1) -> DataFrame:
    """Open records and their customers per county of a keyed table (times ``sign``)."""
    is_open = ~F.coalesce(F.col("status") == F.lit(RESTORED), F.lit(False))
    return (table.where(is_open).groupBy("county")
            .agg((F.count(F.lit(1)) * sign).alias("open_records"),
                 (F.sum("customers_affected") * sign).cast("bigint").alias("open_customers")))


def add_counts(counts: DataFrame, delta: DataFrame) -> DataFrame:
    """Counts plus a delta, per county; counties left with no open record drop out."""
    return (counts.unionByName(delta).groupBy("county")
            .agg(F.sum("open_records").cast("bigint").alias("open_records"),
                 F.sum("open_customers").cast("bigint").alias("open_customers"))
            .where(F.col("open_records") != 0))


class FeedStreamJob(IngestJob):
    """Upserts landed polls into ``store``; optional follow-on tables per batch.

    ``county_counts`` keeps a per-county table of open records current;
    ``observations`` (cleaned cell-hour weather) an enriched weather table.  Both
    follow the touched keys only, so a trigger costs what its batch costs.
    """

    def __init__(self, store: TableStore, county_counts: bool = False,
                 observations: DataFrame | None = None,
                 enriched_at: str = DEFAULT_ENRICHED_AT):
        super().__init__(store)
        self.county_counts = county_counts
        self.observations = observations
        self.enriched_at = enriched_at

    def handle(self, rows: DataFrame, epoch_id: int) -> None:
        self.apply(rows)

    def _follows_target(self, name: str) -> bool:
        unit = self.store.current_unit(name)
        return unit is not None and unit == self.store.current_unit(TARGET)

    def publish_dependents(self, before: DataFrame, after: DataFrame, changed: DataFrame,
                           rows: DataFrame, valid: DataFrame, log: DataFrame, unit: str) -> None:
        store = self.store
        new = after.join(changed, "objectid", "left_semi")
        if self.county_counts:
            if self._follows_target(COUNTY_OPEN):
                old = before.join(changed, "objectid", "left_semi")
                counts = add_counts(store.read(COUNTY_OPEN, _COUNTS), county_open_counts(new)
                                    .unionByName(county_open_counts(old, sign=-1)))
            else:
                counts = county_open_counts(after)
            store.publish(counts, COUNTY_OPEN, unit=unit)
        if self.observations is not None:
            if self._follows_target(ENRICHED):
                weather = (store.read(ENRICHED).join(changed, "objectid", "left_anti")
                           .unionByName(enrich(new, self.observations, self.enriched_at)))
            else:
                weather = enrich(after, self.observations, self.enriched_at)
            store.publish(weather, ENRICHED, unit=unit)

    def start(self, spark: SparkSession, source: str, checkpoint: str,
              available_now: bool = False, max_files_per_trigger: int | None = None,
              processing_time: str = "15 minutes") -> StreamingQuery:
        stream = read_landed(spark, source, OUTAGE_FEED, max_files_per_trigger)
        return start(stream, self.handle, self.store, checkpoint, available_now, processing_time)


STREAM_COUNTY_OPEN_OUTAGES_SQL = "WITH " + OUTAGE_DATA_CTE + r"""
SELECT county, count(*) AS open_records, sum(customers_affected)::BIGINT AS open_customers
FROM outage_data WHERE status IS DISTINCT FROM 'Restored' GROUP BY county
"""
