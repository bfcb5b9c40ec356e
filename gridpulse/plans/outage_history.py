"""Every state that each outage record has had, with the polls between which it held.

The keyed outage table only shows the newest state.  This table answers what any record
looked like at any past poll without reading the feed again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridpulse.operators.versions import VERSIONS, extend_versions
from gridpulse.plans import inputs
from gridpulse.plans.ingest import FEED_VALID_CTE, IngestJob
from gridpulse.schemas import STATE_COLUMNS
from gridpulse.session import run_dir
from gridpulse.sources.tables import TableStore

HISTORY = "outage_history"


class HistoryJob(IngestJob):
    """The ingest job with a history table, committed together with the keyed table.

    Polls may land in any order, in parts or again; the table is the same as if all had
    landed at once.
    """

    def create_tables(self) -> None:
        super().create_tables()
        self.store.create_if_absent(HISTORY, VERSIONS)

    def history(self) -> DataFrame:
        return self.store.read(HISTORY, VERSIONS)

    def publish_dependents(self, before: DataFrame, after: DataFrame, changed: DataFrame,
                           rows: DataFrame, valid: DataFrame, log: DataFrame, unit: str) -> None:
        self.store.publish(extend_versions(self.history(), rows, valid, log), HISTORY, unit=unit)


def outage_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history of all landed polls into a fresh table folder and return it."""
    job = HistoryJob(TableStore(spark, run_dir(spark, "outage-history")))
    job.apply(inputs.feed(spark, data_dir))
    return job.history().drop("last_seen")


# --- reference SQL (DuckDB dialect) --------------------------------------------

_STATE = "{" + ", ".join(f"'{c}': {c}" for c in STATE_COLUMNS) + "}"

OUTAGE_HISTORY_SQL = "WITH " + FEED_VALID_CTE + f""",
numbered AS (
  SELECT *, row_number() OVER w AS number, lag({_STATE}) OVER w AS before
  FROM feed_valid WINDOW w AS (PARTITION BY objectid ORDER BY poll_id)),
starts AS (SELECT * FROM numbered WHERE number = 1 OR before IS DISTINCT FROM {_STATE})
SELECT {", ".join(STATE_COLUMNS)}, poll_id AS valid_from,
  lead(poll_id) OVER (PARTITION BY objectid ORDER BY poll_id) AS valid_to
FROM starts
"""
