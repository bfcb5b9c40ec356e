"""Learned restore times, on the given feed and on rows made for the tests."""

import tempfile

import pytest
from pyspark.sql import functions as F

from gridpulse.plans import inputs, restore_times
from gridpulse.plans.ingest import valid_feed_rows
from gridpulse.sources.tables import TableStore

FEED = ("objectid long, poll_id long, status string, county string, end_time timestamp_ntz, "
        "customers_affected long")


def run(spark, rows, polls, poll):
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    return restore_times.run_restore_forecast(rows, polls, poll, store), store


def test_ends(spark):
    # Made-up records: restored in a later row, gone from the feed, still there, restored twice.
    states = {1: "AAR", 2: "AA", 3: " AAAAA", 4: "ARAR"}
    rows = spark.createDataFrame([(k, 2 * i, {"A": "Active", "R": "Restored"}[s], "c", None, 1)
                                  for k, text in states.items() for i, s in enumerate(text) if s != " "], FEED)
    polls = spark.range(6).select((F.col("id") * 2).alias("poll_id"))
    found = restore_times.outage_ends(rows, polls).where("status = 'Active'").collect()
    assert {(r["objectid"], r["poll_id"]): (r["first_poll"], r["end_poll"]) for r in found} == {
        (1, 0): (0, 4), (1, 2): (0, 4), (2, 0): (0, 4), (2, 2): (0, 4),
        **{(3, p): (2, None) for p in (2, 4, 6, 8, 10)}, (4, 0): (0, 2), (4, 4): (0, 6)}


def test_without_ended_outages(spark):
    rows = spark.createDataFrame([(1, 0, "Active", "c", None, 1), (2, 0, "Restored", "c", None, 1)], FEED)
    polls = spark.range(1).toDF("poll_id")
    assert [tuple(r) for r in run(spark, rows, polls, 0)[0].collect()] == [(1, "c", None, None)]
    assert run(spark, rows.where("false"), polls.where("false"), 0)[0].count() == 0


@pytest.fixture(scope="module")
def feed(spark, medium):
    return (valid_feed_rows(spark, medium).cache(),
            inputs.feed(spark, medium).select("poll_id").distinct().cache())


def test_better_than_the_times_sent(spark, feed):
    rows, polls = feed
    found, store = run(spark, rows, polls, 1343)
    now = rows.where("poll_id = 1343 AND status IS DISTINCT FROM 'Restored'")
    assert found.count() == now.count() == found.where("hours_left >= 0").join(now, "objectid").count()
    scores = store.read(restore_times.SCORES).first()
    assert scores["rows"] > 1000 and scores["learned_error"] < scores["sent_error"]


def test_later_polls_change_nothing(spark, feed):
    rows, polls = feed

    def total(rows, polls):
        return run(spark, rows, polls, 700)[0].agg(F.count(F.lit(1)), F.sum("hours_left")).first()
    early = total(rows.where("poll_id <= 700"), polls.where("poll_id <= 700"))
    assert early[0] and tuple(early) == pytest.approx(tuple(total(rows, polls)), rel=0.05)
