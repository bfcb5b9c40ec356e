"""Incremental jobs: replays, restarts and failed writes."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from gridpulse.plans import ingest, inputs, models
from gridpulse.plans.ingest import LANDED, QUARANTINE, STAGE, TARGET, IngestJob
from gridpulse.plans.pages import run_pages_ingest
from gridpulse.schemas import FEED_PAGES, OUTAGE_FEED, OUTAGE_TABLE
from gridpulse.sources.tables import TableStore
from gridpulse.streaming.common import run_to_end
from gridpulse.streaming.feed_stream import COUNTY_OPEN, FeedStreamJob, county_open_counts
from gridpulse.streaming.pages_stream import PagesStreamJob
from gridpulse.streaming.volume_stream import STREAM_FEED_VOLUME_SQL, FeedVolumeJob
from tests.oracle import assert_same, duck


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def test_ingest_resume_and_replay(spark, small):
    feed = inputs.feed(spark, small)
    job = IngestJob(_store(spark))
    assert job.apply(feed.where(F.col("poll_id") < 1000))
    assert job.apply(feed)                      # resumes with the polls not applied yet
    full = _rows(job.target())
    assert not job.apply(feed)                  # everything applied: nothing to do
    assert _rows(job.target()) == full
    assert full == _rows(ingest.outage_table(spark, small).select(*OUTAGE_TABLE.fieldNames()))


def test_failed_publish_keeps_previous_version(spark, small):
    store = _store(spark)
    job = IngestJob(store)
    job.apply(inputs.feed(spark, small).where(F.col("poll_id") < 100))
    before = _rows(job.target())
    # Made-up failure for the test: every task fails while the new version is written.
    broken = job.target().withColumn("objectid", F.raise_error(F.lit("made-up failure")))
    with pytest.raises(Exception):
        store.publish(broken, TARGET)
    assert _rows(job.target()) == before


# Made-up rows for the test: (poll_id, objectid, county).
PARTS = [[(1, 1, "A"), (1, 2, "A"), (2, 1, "B")],
         [(2, 1, "C"), (2, 2, "D"), (1, None, "A")],     # contradicts record 1 of poll 2
         [(2, 1, "B"), (1, 3, "A")]]                     # the first version again


def _feed_rows(spark, rows):
    return spark.createDataFrame(
        [(p, None, {"OBJECTID": k, "County": c}, None) for p, k, c in rows], OUTAGE_FEED)


def _tables(store):
    return {name: _rows(store.read(name)) if store.exists(name) else None
            for name in (TARGET, QUARANTINE, STAGE)} | {
                LANDED: len(list(store._versions(LANDED)))}


def test_polls_in_parts_equal_whole_polls(spark):
    whole, split = IngestJob(_store(spark)), FeedStreamJob(_store(spark), county_counts=True)
    whole.apply(_feed_rows(spark, sum(PARTS, [])))
    for i, part in enumerate(PARTS):
        split.handle(_feed_rows(spark, part), i)
    for name in (TARGET, QUARANTINE):
        assert _rows(split.store.read(name)) == _rows(whole.store.read(name))
    state = {r["objectid"]: (r["county"], r["last_poll_id"]) for r in split.target().collect()}
    assert state == {1: ("A", 1), 2: ("D", 2), 3: ("A", 1)}
    assert _rows(split.store.read(QUARANTINE)) == [(1, "null_key", 1, 0), (2, "conflicting_key", 2, 1)]
    assert _rows(split.store.read(COUNTY_OPEN)) == [("A", 2, 0), ("D", 1, 0)]


def test_failed_ingest_changes_no_table(spark, monkeypatch):
    store = _store(spark)
    job = IngestJob(store)
    job.apply(_feed_rows(spark, PARTS[0]))
    before, publish = _tables(store), store.publish
    for failing in (LANDED, STAGE, QUARANTINE, TARGET):
        def broken(df, name, **options):
            path = publish(df, name, **options)
            if name == failing:
                raise OSError("made-up failure")
            return path
        monkeypatch.setattr(store, "publish", broken)
        with pytest.raises(OSError):
            job.apply(_feed_rows(spark, PARTS[1]))
        assert _tables(store) == before
    monkeypatch.setattr(store, "publish", publish)
    job.apply(_feed_rows(spark, PARTS[1]))
    clean = IngestJob(_store(spark))
    for part in PARTS[:2]:
        clean.apply(_feed_rows(spark, part))
    assert _tables(store) == _tables(clean.store)


def test_refusals_are_logged_without_valid_rows(spark):
    job = IngestJob(_store(spark))
    job.apply(_feed_rows(spark, PARTS[0]))
    stage = _rows(job.store.read(STAGE))
    assert job.apply(_feed_rows(spark, [(5, None, "A")]))
    assert (5, "null_key", 1, 0) in _rows(job.store.read(QUARANTINE))
    assert _rows(job.store.read(STAGE)) == stage


def test_county_counts_after_a_backfill(spark):
    store = _store(spark)
    stream = FeedStreamJob(store, county_counts=True)
    IngestJob(store).apply(_feed_rows(spark, PARTS[0]))
    for i, rows in enumerate(([(3, 9, "Z")], [(3, 8, "Z")])):
        stream.handle(_feed_rows(spark, rows), i)
        assert _rows(store.read(COUNTY_OPEN)) == _rows(county_open_counts(stream.target()))


def test_feed_volume_of_split_polls(spark, odd):
    feed = inputs.feed(spark, odd)
    job = FeedVolumeJob(_store(spark))
    for i in range(3):                          # row by row, not poll by poll
        part = feed.where(F.pmod(F.xxhash64("attributes.County", "polled_at"), F.lit(3)) == i)
        job.handle(part, i)
        job.handle(part, i)
    assert_same(job.result(), duck(odd), STREAM_FEED_VOLUME_SQL)


def test_feed_volume_counts_a_file_once(spark, odd):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    job = FeedVolumeJob(_store(spark))
    feed = inputs.feed(spark, odd)
    for i in range(2):                          # the second checkpoint finds the first file again
        feed.where(F.pmod("poll_id", F.lit(2)) == i).write.parquet(os.path.join(root, "landing", str(i)))
        run_to_end(job.start(spark, os.path.join(root, "landing", "*", "*.parquet"),
                             os.path.join(root, f"checkpoint-{i}"), available_now=True))
    assert_same(job.result(), duck(odd), STREAM_FEED_VOLUME_SQL)


def _land(df, unit, landed, dest, groups):
    """Write rows in ``groups`` successive landing folders, oldest landing first."""
    from pyspark.sql import Window
    w = Window.orderBy("_landed", unit)
    tagged = df.join(df.groupBy(unit).agg(F.min(landed).alias("_landed"))
                     .select(unit, F.ntile(groups).over(w).alias("_g")), unit)
    return [tagged.where(F.col("_g") == g).drop("_g").coalesce(1) for g in range(1, groups + 1)]


def test_feed_stream_restart_equals_batch(spark, small):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = os.path.join(root, "landing")
    parts = _land(inputs.feed(spark, small), "poll_id", "polled_at", landing, 4)
    store = TableStore(spark, os.path.join(root, "tables"))
    glob = os.path.join(landing, "*", "*.parquet")
    ck = os.path.join(root, "checkpoint")
    for i, part in enumerate(parts[:2]):
        part.write.parquet(os.path.join(landing, f"landing-{i}"))
    run_to_end(FeedStreamJob(store).start(spark, glob, ck, available_now=True,
                                          max_files_per_trigger=1))
    for i, part in enumerate(parts[2:], start=2):
        part.write.parquet(os.path.join(landing, f"landing-{i}"))
    # A new job object resumes from the checkpoint: landed files apply exactly once.
    run_to_end(FeedStreamJob(store).start(spark, glob, ck, available_now=True,
                                          max_files_per_trigger=1))
    assert_same(store.read(TARGET, OUTAGE_TABLE), duck(small), ingest.OUTAGE_TABLE_SQL)


def test_stream_batch_replay_is_harmless(spark, small):
    store = _store(spark)
    job = FeedStreamJob(store, county_counts=True)
    batch = inputs.feed(spark, small).where(F.col("poll_id") < 50)
    job.handle(batch, 0)
    first = _rows(store.read(TARGET, OUTAGE_TABLE))
    job.handle(batch, 0)                         # the same batch delivered again
    job.handle(batch.where(F.col("poll_id") < 10), 1)   # older polls arrive late
    assert _rows(store.read(TARGET, OUTAGE_TABLE)) == first
    job.handle(inputs.feed(spark, small).where(F.col("poll_id").between(50, 120)), 2)
    # Counts kept by adding each batch's change equal a recount of the table.
    recount = county_open_counts(store.read(TARGET, OUTAGE_TABLE))
    assert _rows(store.read(COUNTY_OPEN)) == _rows(recount.select("county", "open_records",
                                                                  "open_customers"))


def test_pages_stream_split_polls(spark, small):
    from gridpulse.plans import pages as pages_plan
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store = TableStore(spark, os.path.join(root, "tables"))
    job = PagesStreamJob(store)
    pages = inputs.pages(spark, small)
    # Pages of one poll delivered in different batches (split by landed-file id),
    # and one batch delivered twice.
    odd_pages = pages.where(F.col("body_id") % 2 == 1)
    even_pages = pages.where(F.col("body_id") % 2 == 0)
    job.handle(odd_pages, 0)
    job.handle(even_pages, 1)
    job.handle(even_pages, 1)
    assert_same(store.read(TARGET, OUTAGE_TABLE), duck(small), pages_plan.FEED_PAGES_INGEST_SQL)
    assert job.rejects().count() == pages_plan.feed_file_rejects(spark, small).count()


def _page(spark, body_id, poll, county):
    # Made-up response page with one record.
    body = json.dumps({"features": [{"attributes": {"OBJECTID": 1, "County": county}, "geometry": None}]})
    return spark.createDataFrame([(body_id, poll, None, "page.json", body)], FEED_PAGES)


def test_streamed_pages_after_a_backfill(spark):
    # The second page of poll 2 contradicts the first: the record falls back to its state of poll 1.
    pages = [_page(spark, 1, 1, "A"), _page(spark, 2, 2, "B"), _page(spark, 3, 2, "C")]
    job = PagesStreamJob(_store(spark))
    run_pages_ingest(pages[0], job.store)
    for i, page in enumerate(pages[1:]):
        job.handle(page, i)
    whole = run_pages_ingest(pages[0].union(pages[1]).union(pages[2]), _store(spark))
    assert _rows(job.target()) == _rows(whole)
    assert [(r["county"], r["last_poll_id"]) for r in job.target().collect()] == [("A", 1)]


def test_failing_rows_are_kept(spark, odd):
    store = _store(spark)
    joined = models.run_models(spark, odd, store)
    for check, model, failures, _, _ in store.read(models.CHECKS).collect():
        rows = store.read(models.failing_rows(check, model))
        assert rows.count() == failures > 0
        if check == "not_null":
            assert rows.where("incident_id IS NOT NULL").isEmpty()
    assert joined.where("incident_id IS NULL").count() == store.read(
        models.failing_rows("not_null", "int_outage_weather_joined")).count()
