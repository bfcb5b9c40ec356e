import pytest

from gridpulse.plans import feed_health, history, reports
from tests.oracle import assert_same, duck

CASES = [
    (history.customers_out_timeline, history.CUSTOMERS_OUT_TIMELINE_SQL),
    (history.peak_customers_by_county, history.PEAK_CUSTOMERS_SQL),
    (history.customer_outage_minutes, history.CUSTOMER_OUTAGE_MINUTES_SQL),
    (history.incident_rollup, history.INCIDENT_ROLLUP_SQL),
    (history.outage_lifecycle, history.OUTAGE_LIFECYCLE_SQL),
    (history.restore_estimate_revisions, history.RESTORE_REVISIONS_SQL),
    (history.statewide_customers_timeline, history.STATEWIDE_TIMELINE_SQL),
    (history.poll_changes, history.POLL_CHANGES_SQL),
    (history.stale_open_outages, history.STALE_OPEN_OUTAGES_SQL),
    (history.restore_estimate_accuracy, history.RESTORE_ESTIMATE_ACCURACY_SQL),
    (reports.county_outage_summary, reports.COUNTY_OUTAGE_SUMMARY_SQL),
    (reports.utility_summary, reports.UTILITY_SUMMARY_SQL),
    (reports.cause_breakdown, reports.CAUSE_BREAKDOWN_SQL),
    (reports.restore_duration_stats, reports.RESTORE_DURATION_STATS_SQL),
    (reports.outage_starts_hourly, reports.OUTAGE_STARTS_HOURLY_SQL),
    (reports.enrichment_backlog, reports.ENRICHMENT_BACKLOG_SQL),
    (feed_health.customer_count_rejects, feed_health.CUSTOMER_COUNT_REJECTS_SQL),
    (feed_health.coordinate_sources, feed_health.COORDINATE_SOURCES_SQL),
    (feed_health.timestamp_anomalies, feed_health.TIMESTAMP_ANOMALIES_SQL),
    (feed_health.poll_gaps, feed_health.POLL_GAPS_SQL),
    (feed_health.late_polls, feed_health.LATE_POLLS_SQL),
    (feed_health.page_overlap_repeats, feed_health.PAGE_OVERLAP_REPEATS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, small, query, sql):
    assert_same(query(spark, small), duck(small), sql)


@pytest.mark.parametrize("query,sql", CASES[::4], ids=[q.__name__ for q, _ in CASES[::4]])
def test_odd_matches_sql(spark, odd, query, sql):
    assert_same(query(spark, odd), duck(odd), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_records_within_bounds(spark, folder):
    from tests.conftest import data_dir
    medium = data_dir(folder)
    got = {r["county"]: r for r in reports.approx_records_by_county(spark, medium).collect()}
    exact = duck(medium).sql(reports.RECORDS_BY_COUNTY_EXACT_SQL).fetchall()
    assert set(got) == {c for c, _, _ in exact}
    for county, records, incidents in exact:
        for est, true in ((got[county]["records"], records), (got[county]["incidents"], incidents)):
            if true <= 100:
                assert est == true
            else:
                assert abs(est - true) <= 0.05 * true


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_quantiles_within_rank_bounds(spark, folder):
    import math
    from tests.conftest import data_dir
    medium = data_dir(folder)
    from gridpulse.plans.ingest import outage_table
    vals = {}
    for r in outage_table(spark, medium).select("county", "customers_affected").collect():
        vals.setdefault(r[0], []).append(r[1])
    for row in reports.approx_customer_quantiles(spark, medium).collect():
        xs = sorted(vals[row["county"]])
        n = len(xs)
        assert row["n"] == n
        for q, v in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            assert v in xs
            target = math.ceil(q * n)
            lo = xs.index(v) + 1
            hi = n - xs[::-1].index(v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_late_polls_larger_tables(spark, folder):
    from tests.conftest import data_dir
    d = data_dir(folder)
    assert_same(feed_health.late_polls(spark, d), duck(d), feed_health.LATE_POLLS_SQL)


def test_late_polls_ties_and_overtakers(spark, tmp_path):
    import datetime as dt
    # Made-up landing times: poll 1 lands after 2, 3 and 4; polls 5 and 6 land together.
    base = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
    landings = {0: 0, 1: 50, 2: 10, 3: 20, 4: 30, 5: 60, 6: 60, 7: 55}
    rows = [(p, base + dt.timedelta(minutes=m), None, None) for p, m in landings.items()]
    df = spark.createDataFrame(
        rows, "poll_id long, polled_at timestamp, attributes struct<OBJECTID:long>, "
              "geometry struct<x:double,y:double>")
    df.write.parquet(str(tmp_path / "outage_feed.parquet"))
    got = {r["poll_id"]: r["overtaken"] for r in feed_health.late_polls(spark, str(tmp_path)).collect()}
    assert got == {1: 3, 5: 1, 6: 1}
