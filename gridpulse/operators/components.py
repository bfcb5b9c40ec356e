"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpulse.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node it is connected with, for all nodes with a link.

    ``links`` has the columns ``a`` and ``b``, of any one type that can be ordered.  Larger and
    smaller neighbours are hung in turn on each node's smallest neighbour, until every
    component is a star.  The number of steps grows with the logarithm of the longest chain.
    """
    spark = links.sparkSession
    edges = materialize(spark, links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a != b").distinct())
    state = None
    while True:
        found = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state or not found[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = found
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"),
                                                            F.col("least").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").where("b != least").select("b", "least")
        edges = materialize(spark, least.union(small).toDF("a", "b").distinct())
