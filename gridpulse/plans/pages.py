"""Ingest of the second feed, landed as raw JSON response files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridpulse.plans import inputs
from gridpulse.plans.ingest import OUTAGE_DATA_CTE, IngestJob
from gridpulse.session import run_dir
from gridpulse.sources.pages import file_rejects, page_features
from gridpulse.sources.tables import TableStore

REJECTS = "rejected_files"


def feed_file_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files that yield no feature: not_json, error or no_features."""
    return file_rejects(inputs.pages(spark, data_dir))


def run_pages_ingest(pages: DataFrame, store: TableStore) -> DataFrame:
    """Report unusable files, then apply the features of every usable file to the
    keyed table with the rules of the feed ingest.  Files landed twice add only
    identical rows to their poll, which the per-poll rule counts once."""
    store.publish(file_rejects(pages), REJECTS)
    job = IngestJob(store)
    job.apply(page_features(pages).drop("body_id"))
    return job.target()


def feed_pages_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the keyed outage table of the raw-page feed in a fresh folder."""
    return run_pages_ingest(inputs.pages(spark, data_dir),
                            TableStore(spark, run_dir(spark, "pages-ingest")))


# --- reference SQL (DuckDB dialect) --------------------------------------------

FEED_FILE_REJECTS_SQL = r"""
SELECT body_id, poll_id, file_name,
  CASE WHEN NOT json_valid(body) THEN 'not_json'
       WHEN json_type(body) = 'OBJECT' AND json_exists(body, '$.error') THEN 'error'
       ELSE 'no_features' END AS reason
FROM feed_pages
WHERE NOT json_valid(body) OR json_type(body) <> 'OBJECT'
   OR json_type(body, '$.features') IS DISTINCT FROM 'ARRAY'
   OR json_array_length(body, '$.features') = 0
"""

# The raw pages flattened into the landed-feed shape, then the feed's rules.
PAGES_AS_FEED = r"""
page_feed AS (
  SELECT poll_id, landed_at AS polled_at,
    {'OBJECTID': TRY_CAST(f->>'$.attributes.OBJECTID' AS BIGINT),
     'IncidentId': f->>'$.attributes.IncidentId',
     'UtilityCompany': f->>'$.attributes.UtilityCompany',
     'StartDate': TRY_CAST(f->>'$.attributes.StartDate' AS BIGINT),
     'EstimatedRestoreDate': TRY_CAST(f->>'$.attributes.EstimatedRestoreDate' AS BIGINT),
     'Cause': f->>'$.attributes.Cause',
     'ImpactedCustomers': f->>'$.attributes.ImpactedCustomers',
     'County': f->>'$.attributes.County',
     'OutageStatus': f->>'$.attributes.OutageStatus',
     'OutageType': f->>'$.attributes.OutageType',
     'x': TRY_CAST(f->>'$.attributes.x' AS DOUBLE),
     'y': TRY_CAST(f->>'$.attributes.y' AS DOUBLE)} AS attributes,
    CASE WHEN json_type(f, '$.geometry') = 'OBJECT' THEN
      {'x': TRY_CAST(f->>'$.geometry.x' AS DOUBLE), 'y': TRY_CAST(f->>'$.geometry.y' AS DOUBLE)}
    END AS geometry
  FROM (SELECT poll_id, landed_at, unnest(CAST(body->'$.features' AS JSON[])) AS f
        FROM feed_pages
        WHERE json_valid(body) AND json_type(body) = 'OBJECT'
          AND json_type(body, '$.features') = 'ARRAY')
)"""

FEED_PAGES_INGEST_SQL = ("WITH " + PAGES_AS_FEED + ","
                         + OUTAGE_DATA_CTE.replace("FROM outage_feed\n", "FROM page_feed\n")
                         + "\nSELECT * FROM outage_data")
