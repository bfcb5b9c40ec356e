"""Data-quality checks: failing rows, and their reduction to a outcome row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def not_null_failures(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def unique_failures(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` seen more than once: unique_field, n_records."""
    return (df.where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("unique_field"))
            .agg(F.count(F.lit(1)).alias("n_records"))
            .where(F.col("n_records") > 1))


def summarize(failures: DataFrame, check_name: str, model: str) -> DataFrame:
    """One outcome row: check_name, model, failures, should_warn, should_error."""
    n = F.count(F.lit(1))
    return failures.agg(n.alias("failures")).select(
        F.lit(check_name).alias("check_name"),
        F.lit(model).alias("model"),
        F.col("failures"),
        (F.col("failures") != 0).alias("should_warn"),
        (F.col("failures") != 0).alias("should_error"),
    )


def incident_id_failures(stg_o: DataFrame, stg_w: DataFrame, joined: DataFrame,
                         column: str = "incident_id") -> dict[tuple[str, str], DataFrame]:
    """The failing rows of each declared check on the incident id, by check and model."""
    return {("not_null", "stg_outage_data"): not_null_failures(stg_o, column),
            ("not_null", "stg_weather_data"): not_null_failures(stg_w, column),
            ("not_null", "int_outage_weather_joined"): not_null_failures(joined, column),
            ("unique", "stg_outage_data"): unique_failures(stg_o, column)}
