"""Physical-plan shape of the main jobs: built-ins only, no pair explosions,
the expected number of shuffles, and pruning reaching the Parquet scan."""

import pytest

from gridpulse.plans import forecast, ingest, models, reports
from gridpulse.plans.feed_health import customer_count_rejects, late_polls

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
             "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("build", [ingest.outage_table, forecast.build_forecast,
                                   lambda s, d: models.build_models(s, d).joined,
                                   reports.county_outage_summary, late_polls])
def test_no_python_or_pair_explosion(spark, small, build):
    text = plan_text(build(spark, small))
    for node in FORBIDDEN:
        assert node not in text


def test_latest_state_needs_one_shuffle(spark, small):
    df = ingest.outage_table(spark, small)
    text = plan_text(df)
    assert text.count("Exchange") == 1, text


def test_nested_columns_pruned_at_scan(spark, small):
    text = plan_text(customer_count_rejects(spark, small))
    read = [line for line in text.splitlines() if "ReadSchema" in line or "FileScan" in line]
    joined = " ".join(read)
    assert "ImpactedCustomers" in joined
    assert "Cause" not in joined and "geometry" not in joined
