"""Reading the text tables and measuring them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.sources import table_path


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def bucket_count(docs: DataFrame, text: str, bytes_each: int) -> int:
    """So many buckets that each gets about ``bytes_each`` of the measured text."""
    total = docs.agg(F.sum(F.octet_length(F.col(text)))).first()[0] or 0
    return max(1, -(-total // bytes_each))
