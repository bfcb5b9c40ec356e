from gridpulse.plans import ingest
from gridpulse.sources import TableStore, read_outage_feed, table_path
from gridpulse.sources.pages import file_rejects, page_features
from gridpulse.streaming.common import run_to_end
from gridpulse.streaming.feed_stream import FeedStreamJob


def test_a_new_checkpoint_goes_on_with_new_data(spark, small, tmp_path):
    feed = read_outage_feed(spark, table_path(small, "outage_feed"))
    store = TableStore(spark, str(tmp_path / "tables"))
    for part, polls in (("early", "poll_id < 1400"), ("late", "poll_id >= 1400")):
        feed.where(polls).write.parquet(str(tmp_path / part))
        run_to_end(FeedStreamJob(store).start(spark, str(tmp_path / part), str(tmp_path / f"state-{part}"),
                                              available_now=True))
    expected = ingest.outage_table(spark, small)
    got = store.read(ingest.TARGET).select(*expected.columns)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0


def test_first_epoch_belongs_to_one_checkpoint(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    assert store.first_epoch("a") == 0
    store.publish(spark.range(1), "t", epoch=6)
    assert store.first_epoch("a") == 0
    assert store.first_epoch("b") == 7 == store.first_epoch("b")


def test_whole_numbers_in_any_notation(spark):
    body = '{"features": [{"attributes": {"OBJECTID": 1, "StartDate": "%s"}, "geometry": null}]}'
    texts = ["1746100800999", "1746100800999.0", "1.7461008E12"]
    pages = spark.createDataFrame([(i, 1, None, "f", body % t) for i, t in enumerate(texts)],
                                  "body_id long, poll_id long, landed_at timestamp, file_name string, body string")
    found = page_features(pages).orderBy("body_id").select("attributes.StartDate").collect()
    assert [r[0] for r in found] == [1746100800999, 1746100800999, 1746100800000]


def test_malformed_features_and_text_after_the_body(spark):
    good = '{"attributes": {"OBJECTID": 1, "County": "A"}, "geometry": {"x": 2.5, "y": "3"}}'
    # Made-up bodies for the test, some deliberately corrupted.
    bodies = ['{"features": [%s, {"attributes": 5}, 7, null]}' % good, '{"features": [%s]} <html>' % good,
              '{"features": [%s' % good, '{"features": []}', '{"features": 3}', '{"error": {"code": 1}}',
              "null", "[]", "{}, {}", "", None]
    pages = spark.createDataFrame([(i, 1, None, "f", b) for i, b in enumerate(bodies)],
                                  "body_id long, poll_id long, landed_at timestamp, file_name string, body string")
    found = page_features(pages).collect()
    assert [r["body_id"] for r in found] == [0] * 4
    keyed = [r for r in found if r["attributes"] and r["attributes"]["OBJECTID"]]
    assert [(r["attributes"]["County"], tuple(r["geometry"])) for r in keyed] == [("A", (2.5, 3.0))]
    assert {r["body_id"]: r["reason"] for r in file_rejects(pages).collect()} == {
        1: "not_json", 2: "not_json", 3: "no_features", 4: "no_features", 5: "error",
        6: "no_features", 7: "no_features", 8: "not_json", 9: "not_json", 10: "not_json"}
