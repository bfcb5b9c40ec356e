"""The history table: any landing order, parts and repeats give the same versions."""

import random
import tempfile

import pytest
from pyspark.sql import functions as F

from gridpulse.operators.versions import state_at
from gridpulse.plans import inputs, outage_history
from gridpulse.plans.ingest import outage_table
from gridpulse.schemas import OUTAGE_FEED, STATE_COLUMNS
from gridpulse.sources.tables import TableStore
from tests.oracle import assert_same, duck


def _job(spark):
    return outage_history.HistoryJob(TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp")))


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_sql(spark, small, odd, folder):
    data = odd if folder == "odd" else small
    assert_same(outage_history.outage_history(spark, data), duck(data), outage_history.OUTAGE_HISTORY_SQL)


def test_any_past_poll_can_be_read(spark, odd):
    history = outage_history.outage_history(spark, odd).cache()
    for poll in (0, 700, 1343, 2687):
        assert _rows(state_at(history, poll)) == _rows(outage_table(spark, odd, poll).select(*STATE_COLUMNS))


def test_parts_in_any_order(spark, odd):
    feed = inputs.feed(spark, odd)
    job = _job(spark)
    part = F.pmod(F.xxhash64("poll_id", "attributes.County"), F.lit(3))   # not whole polls
    for i in (2, 0, 1, 0):
        job.apply(feed.where(part == i))
    assert_same(job.history().drop("last_seen"), duck(odd), outage_history.OUTAGE_HISTORY_SQL)


# Made-up polls of one record: (poll, county).
@pytest.mark.parametrize("polls,versions", [
    ([(1, "A"), (3, "A"), (2, "B")], [("A", 1, 2), ("B", 2, 3), ("A", 3, None)]),          # split
    ([(1, "A"), (2, "B"), (3, "A"), (2, "C")], [("A", 1, None)]),                          # 2 is refused: join
    ([(1, "A"), (5, "B"), (3, "B")], [("A", 1, 3), ("B", 3, None)]),                       # shorten
    ([(4, "A"), (2, "A")], [("A", 2, None)]),                                              # earlier start
    ([(1, "A"), (2, "A"), (2, "A")], [("A", 1, None)]),                                    # repeat
])
def test_late_polls_change_versions(spark, polls, versions):
    job = _job(spark)
    for poll, county in polls:
        job.apply(spark.createDataFrame([(poll, None, {"OBJECTID": 1, "County": county}, None)], OUTAGE_FEED))
    got = job.history().orderBy("valid_from").select("county", "valid_from", "valid_to")
    assert [tuple(r) for r in got.collect()] == versions


def test_random_orders(spark):
    rng = random.Random(3)
    rows = [(poll, None, {"OBJECTID": key, "County": rng.choice("AB")}, None)
            for key in range(4) for poll in range(12) if rng.random() < 0.7]
    whole = _job(spark)
    whole.apply(spark.createDataFrame(rows, OUTAGE_FEED))
    rng.shuffle(rows)
    parts = _job(spark)
    for i in range(0, len(rows), 9):
        parts.apply(spark.createDataFrame(rows[i:i + 9], OUTAGE_FEED))
    assert _rows(parts.history()) == _rows(whole.history())
