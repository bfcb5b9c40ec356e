from gridpulse.plans import ingest
from tests.oracle import assert_same, duck


def test_outage_table_matches_sql(spark, medium):
    assert_same(ingest.outage_table(spark, medium), duck(medium), ingest.OUTAGE_TABLE_SQL)


def test_outage_ingest_job_matches_sql(spark, small):
    assert_same(ingest.outage_ingest(spark, small), duck(small), ingest.OUTAGE_TABLE_SQL)


def test_quarantine_matches_sql(spark, medium):
    assert_same(ingest.feed_quarantine(spark, medium), duck(medium), ingest.FEED_QUARANTINE_SQL)


def test_stage_latest_and_sample(spark, medium):
    con = duck(medium)
    assert_same(ingest.outage_stage_latest(spark, medium), con, ingest.STAGE_LATEST_SQL)
    assert_same(ingest.sample_record(spark, medium), con, ingest.SAMPLE_RECORD_SQL)


def test_state_as_of(spark, small):
    assert_same(ingest.outage_state_as_of(spark, small), duck(small), ingest.STATE_AS_OF_SQL)


def test_odd_tables(spark, odd):
    con = duck(odd)
    assert_same(ingest.outage_table(spark, odd), con, ingest.OUTAGE_TABLE_SQL)
    assert_same(ingest.feed_quarantine(spark, odd), con, ingest.FEED_QUARANTINE_SQL)


def test_reports_read_a_published_table(spark, small):
    from gridpulse.plans import reports
    published = ingest.outage_ingest(spark, small)
    con = duck(small)
    assert_same(reports.county_outage_summary(spark, small, outages=published), con,
                reports.COUNTY_OUTAGE_SUMMARY_SQL)
