"""Feed jobs move whole rows between tasks once at most; searches for repeats move keys only."""

import pytest
from pyspark.sql import functions as F

from gridpulse.operators import snapshots
from gridpulse.operators.upsert import upsert_by_version
from gridpulse.operators.versions import VERSIONS, extend_versions
from gridpulse.plans import feed_health, ingest
from gridpulse.plans.ingest import IngestJob
from gridpulse.schemas import OUTAGE_FEED, STATE_COLUMNS
from gridpulse.sources.tables import TableStore
from gridpulse.streaming.feed_stream import COUNTY_OPEN, FeedStreamJob
from gridpulse.streaming.volume_stream import hourly_volume


def plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.fixture
def cleaned(spark):
    """Made-up states: record 1 twice alike, record 2 contradicted, record 3 once, one without a key."""
    rows = [(5, 1, "a"), (5, 1, "a"), (5, 2, "a"), (5, 2, "b"), (5, 3, "a"), (5, None, "a"), (6, 2, "a")]
    df = spark.createDataFrame(rows, "poll_id long, objectid long, incident_id string")
    types = {f.name: f.dataType for f in VERSIONS.fields}
    return df.select("*", *[F.lit(None).cast(types[c]).alias(c) for c in STATE_COLUMNS if c not in df.columns])


def test_refusals_look_only_at_keys_with_several_rows(cleaned):
    several = snapshots.repeated_keys(cleaned)
    assert sorted(map(tuple, several.collect())) == [(5, 1, False), (5, 2, False)]
    counts = sorted(map(tuple, snapshots.refused_counts(cleaned, several).collect()))
    assert counts == sorted(map(tuple, snapshots.refused_counts(cleaned).collect()))
    assert counts == [(5, "conflicting_key", 2, 1), (5, "null_key", 1, 0)]


def test_sorts_by_key_get_more_partitions_with_more_rows(spark, cleaned, monkeypatch):
    assert snapshots.key_partitions(cleaned) is None
    monkeypatch.setattr(snapshots, "ROWS_PER_PARTITION", 100)
    assert snapshots.key_partitions(spark.range(5000)) == 50
    assert snapshots.poll_versions(cleaned, partitions=50).rdd.getNumPartitions() == 50


def test_history_takes_accepted_rows_as_they_are(spark, cleaned):
    valid = snapshots.valid_rows(snapshots.poll_versions(cleaned)).localCheckpoint()
    history = extend_versions(spark.createDataFrame([], VERSIONS), cleaned, valid, cleaned)
    assert sorted((r["objectid"], r["valid_from"]) for r in history.collect()) == [(1, 5), (2, 6), (3, 5)]
    assert "min(struct" not in plan(history)


def test_overlaps_compare_whole_rows_only_where_hashes_repeat(spark, tmp_path):
    blank = (None,) * len(OUTAGE_FEED["attributes"].dataType.fields)
    rows = [(1, None, (7, *blank[1:]), None), (1, None, (7, *blank[1:]), None), (1, None, (8, *blank[1:]), None),
            (2, None, (7, *blank[1:]), None)]
    spark.createDataFrame(rows, OUTAGE_FEED).write.parquet(str(tmp_path / "outage_feed.parquet"))
    repeats = feed_health.page_overlap_repeats(spark, str(tmp_path))
    assert [tuple(r) for r in repeats.collect()] == [(1, 1)]
    assert "row_hash" in plan(repeats)


def test_hourly_volume_needs_no_copy_of_rows_per_distinct_count(spark):
    log = spark.createDataFrame([(0, 0, 1, 10, 2, None), (0, 1, 1, 10, 1, None), (0, 1, 1, 11, 1, None),
                                 (0, 1, None, 12, 3, None), (0, None, None, None, 0, "file")],
                                "hour_key long, poll_id long, objectid long, version long, n long, landed_file string")
    volume = hourly_volume(log)
    assert [tuple(r)[1:] for r in volume.collect()] == [(2, 7, 1, 3)]
    assert "Expand" not in plan(volume)


def test_rows_alone_in_their_poll_are_accepted_without_a_shuffle(spark, cleaned):
    rows = cleaned.unionByName(cleaned.limit(1).withColumn("poll_id", F.lit(None).cast("long")))
    rows = rows.unionByName(rows.where("poll_id IS NULL")).localCheckpoint()
    accepted = snapshots.accepted_rows(rows, snapshots.repeated_keys(rows).localCheckpoint())
    expected = snapshots.valid_rows(snapshots.poll_versions(rows)).select(*accepted.columns)
    assert sorted(map(str, accepted.collect())) == sorted(map(str, expected.collect()))
    assert accepted.count() == 4
    single, compared = accepted._jdf.queryExecution().optimizedPlan().children().mkString("\n@").split("\n@")
    assert "Repartition" not in single and "Repartition" in compared


def test_many_repeated_keys_shuffle_rows_once(cleaned, monkeypatch):
    several = snapshots.repeated_keys(cleaned).localCheckpoint()
    expected = sorted(map(str, snapshots.accepted_rows(cleaned, several).collect()))
    monkeypatch.setattr(snapshots, "is_small", lambda df: False, raising=False)
    monkeypatch.setattr(snapshots, "broadcast_if_small", lambda df: df)
    accepted = snapshots.accepted_rows(cleaned, several)
    assert sorted(map(str, accepted.collect())) == expected
    assert "Join" not in plan(accepted)


def test_tables_that_follow_need_no_shuffle_to_find_touched_records(spark, tmp_path):
    plans = []

    class Follower(IngestJob):
        def publish_dependents(self, before, after, changed, *rest):
            plans.append(plan(after.join(changed, "objectid", "left_semi")))
    blank = (None,) * len(OUTAGE_FEED["attributes"].dataType.fields)
    Follower(TableStore(spark, str(tmp_path))).apply(spark.createDataFrame([(1, None, (7, *blank[1:]), None)], OUTAGE_FEED))
    assert "strategy=broadcast" in plans[0]


@pytest.fixture
def update_plans(monkeypatch):
    """Plans of the rows that upserts get, in jobs whose records are too many for a broadcast."""
    plans = []

    def upsert(target, updates):
        plans.append(plan(updates))
        return upsert_by_version(target, updates)
    monkeypatch.setattr(ingest, "is_small", lambda df: False, raising=False)
    monkeypatch.setattr(ingest, "broadcast_if_small", lambda df: df)
    monkeypatch.setattr(ingest, "upsert_by_version", upsert)
    return plans


def feed(spark, *rows):
    blank = (None,) * len(OUTAGE_FEED["attributes"].dataType.fields)
    return spark.createDataFrame([(poll, None, (key, *blank[1:]), None) for poll, key in rows], OUTAGE_FEED)


def test_newest_rows_of_many_records_need_no_join(spark, tmp_path, update_plans):
    job = IngestJob(TableStore(spark, str(tmp_path)))
    job.apply(feed(spark, (1, 7), (2, 7), (2, 8), (None, 8), (None, 9)))
    job.apply(feed(spark, (3, 8), (4, 8)))
    assert {r["objectid"]: r["last_poll_id"] for r in job.target().collect()} == {7: 2, 8: 4, 9: None}
    assert len(update_plans) == 2 and not any("Join" in p for p in update_plans)


def test_county_counts_of_many_records_need_no_join_of_all_rows(spark, tmp_path, update_plans):
    job = FeedStreamJob(TableStore(spark, str(tmp_path)), county_counts=True)
    job.apply(feed(spark, (1, 7), (2, 7), (2, 8)))
    job.apply(feed(spark, (3, 8), (3, 9), (4, 9)))
    assert [tuple(r) for r in job.store.read(COUNTY_OPEN).collect()] == [("Unknown", 3, 0)]
    assert len(update_plans) == 2 and not any("Join" in p for p in update_plans)
