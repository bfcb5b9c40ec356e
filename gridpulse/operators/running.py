"""Running totals over series that are too long for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridpulse.session import materialize


def running_totals(rows: DataFrame, series: str, order: str, columns: list[str]) -> DataFrame:
    """``rows`` with ``upto_<column>``: its total over the series, up to and including each row.

    A series holds each value of ``order`` once.  Rows are dealt into ranges; each range adds up
    its own rows, and starts from the total of the ranges before it.
    """
    ranged = materialize(rows.sparkSession, rows.repartitionByRange(series, order)
                         .withColumn("range", F.spark_partition_id()))
    earlier = (Window.partitionBy(series).orderBy("range")
               .rowsBetween(Window.unboundedPreceding, -1))
    before = (ranged.groupBy(series, "range").agg(*[F.sum(c).alias(c) for c in columns])
              .select(series, "range", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"before_{c}")
                                         for c in columns]))
    upto = Window.partitionBy(series, "range").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return (ranged.withColumns({f"upto_{c}": F.sum(c).over(upto) for c in columns})
            .join(before, [series, "range"])
            .select(*rows.columns, *[(F.col(f"upto_{c}") + F.col(f"before_{c}")).alias(f"upto_{c}")
                                     for c in columns]))
