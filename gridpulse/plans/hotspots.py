"""Areas in which outages cluster: the Getis-Ord Gi* statistic of every grid cell."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.functions import cell_index
from gridpulse.operators.models import unplanned
from gridpulse.plans import inputs
from gridpulse.plans.ingest import OUTAGE_DATA_CTE, outage_table
from gridpulse.session import materialize

CELL = ["cell_lat", "cell_lon"]


def hotspots(cells: DataFrame, outages: DataFrame) -> DataFrame:
    """``cells`` with their outages, those of their neighbourhood, and its ``z_score``.

    A neighbourhood is a cell and those of the eight around it that are in ``cells``.  The score
    is positive where it has more outages than an even spread would give.
    """
    counts = (outages.groupBy(cell_index("latitude").alias("cell_lat"), cell_index("longitude").alias("cell_lon"))
              .agg(F.count(F.lit(1)).alias("outages")))
    counts = materialize(cells.sparkSession, cells.join(counts, CELL, "left").fillna(0, ["outages"]))
    square = F.col("outages").cast("decimal(19,0)") * F.col("outages")
    n, t, q = counts.agg(F.count(F.lit(1)), F.sum("outages"), F.sum(square)).first()
    # Each cell tells its number to all cells around it, so no cell has to search for neighbours.
    steps = F.array(*[F.struct(F.lit(y).alias("y"), F.lit(x).alias("x")) for y in (-1, 0, 1) for x in (-1, 0, 1)])
    itself = (F.col("step.y") == 0) & (F.col("step.x") == 0)
    nearby = (counts.withColumn("step", F.explode(steps))
              .groupBy((F.col("cell_lat") + F.col("step.y")).alias("cell_lat"),
                       (F.col("cell_lon") + F.col("step.x")).alias("cell_lon"))
              .agg(F.max(F.when(itself, F.col("outages"))).alias("outages"),
                   F.count(F.lit(1)).alias("nearby_cells"), F.sum("outages").alias("nearby_outages"))
              .where("outages IS NOT NULL"))
    if n < 2:
        return nearby.withColumn("z_score", F.lit(None).cast("double"))
    spread = float((n * int(q) - t * t) / (n - 1))
    k, s = F.col("nearby_cells"), F.col("nearby_outages")
    root = F.sqrt(F.lit(spread) * k * (n - k))
    return nearby.withColumn("z_score", F.when(root > 0, (n * s - k * t) / root))


def outage_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """All observed cells with the score of unplanned outages around them."""
    return hotspots(inputs.weather_obs(spark, data_dir).select(*CELL).distinct(),
                    unplanned(outage_table(spark, data_dir)))


# --- reference SQL (DuckDB dialect) ----------------------------------------------

HOTSPOTS_SQL = "WITH " + OUTAGE_DATA_CTE + """,
starts AS (SELECT CAST(floor(latitude * 10) AS BIGINT) AS cell_lat, CAST(floor(longitude * 10) AS BIGINT) AS cell_lon
           FROM outage_data WHERE outage_type IS NOT NULL AND outage_type <> 'Planned'),
cells AS (SELECT c.cell_lat, c.cell_lon, count(s.cell_lat) AS outages
          FROM (SELECT DISTINCT cell_lat, cell_lon FROM weather_obs) c
          LEFT JOIN starts s ON s.cell_lat = c.cell_lat AND s.cell_lon = c.cell_lon GROUP BY ALL),
sums AS (SELECT count(*)::DOUBLE AS n, sum(outages)::DOUBLE AS t, sum(outages * outages)::DOUBLE AS q FROM cells),
near AS (SELECT a.cell_lat, a.cell_lon, a.outages, count(*) AS k, sum(b.outages)::BIGINT AS s
         FROM cells a JOIN cells b ON abs(a.cell_lat - b.cell_lat) <= 1 AND abs(a.cell_lon - b.cell_lon) <= 1
         GROUP BY ALL)
SELECT cell_lat, cell_lon, outages, k AS nearby_cells, s AS nearby_outages,
  CASE WHEN n > 1 AND (n * q - t * t) * k * (n - k) > 0
       THEN (n * s - k * t) / sqrt((n * q - t * t) * k * (n - k) / (n - 1)) END AS z_score
FROM near, sums
"""
