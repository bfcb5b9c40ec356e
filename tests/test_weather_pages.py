import pytest

from gridpulse.plans import forecast, pages, weather
from gridpulse.sources.pages import file_rejects, page_features
from tests.oracle import assert_same, duck

CASES = [
    (weather.weather_obs_quality, weather.WEATHER_OBS_QUALITY_SQL),
    (weather.weather_obs_dedup, weather.WEATHER_OBS_DEDUP_SQL),
    (weather.weather_enrich, weather.WEATHER_ENRICH_SQL),
    (weather.incident_weather_exposure, weather.INCIDENT_WEATHER_EXPOSURE_SQL),
    (pages.feed_file_rejects, pages.FEED_FILE_REJECTS_SQL),
    (pages.feed_pages_ingest, pages.FEED_PAGES_INGEST_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, small, query, sql):
    assert_same(query(spark, small), duck(small), sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_odd_matches_sql(spark, odd, query, sql):
    assert_same(query(spark, odd), duck(odd), sql)


def test_observed_weather_forecast_uses_enriched_weather(spark, small):
    sql = forecast.OBSERVED_WEATHER_FORECAST_SQL
    assert sql != forecast.COUNTY_RISK_FORECAST_SQL
    assert_same(forecast.observed_weather_forecast(spark, small), duck(small), sql)


def test_page_parsing_edge_cases(spark):
    # Made-up response bodies for the test: good, quoted numbers, missing fields,
    # null geometry, HTML, truncated JSON, error object, empty list, non-object JSON.
    bodies = [
        (1, 7, "a", '{"features":[{"attributes":{"OBJECTID":5,"StartDate":"1746100800999",'
                    '"x":-13627361,"y":4544761},"geometry":null}]}'),
        (2, 7, "b", '{"features":[{"attributes":{"OBJECTID":6},"geometry":{"x":1.5,"y":2}}]}'),
        (3, 7, "c", "<html><body>502</body></html>"),
        (4, 7, "d", '{"features":[{"attributes":{"OBJECTID":5}'),
        (5, 7, "e", '{"error":{"code":400,"message":"bad"}}'),
        (6, 7, "f", '{"features":[]}'),
        (7, 7, "g", "[1, 2, 3]"),
    ]
    df = spark.createDataFrame(
        [(b, p, None, f, body) for b, p, f, body in bodies],
        "body_id long, poll_id long, landed_at timestamp, file_name string, body string")
    rejects = {r["body_id"]: r["reason"] for r in file_rejects(df).collect()}
    assert rejects == {3: "not_json", 4: "not_json", 5: "error", 6: "no_features",
                       7: "no_features"}
    feats = {r["attributes"]["OBJECTID"]: r for r in page_features(df).collect()}
    assert set(feats) == {5, 6}
    assert feats[5]["attributes"]["StartDate"] == 1746100800999
    assert feats[5]["geometry"] is None
    assert feats[6]["attributes"]["County"] is None
    assert feats[6]["geometry"]["x"] == 1.5
