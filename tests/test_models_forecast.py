import pytest

from gridpulse.plans import forecast, models
from tests.oracle import assert_same, duck

CASES = [
    (models.outage_weather_models, models.JOINED_SQL),
    (models.incident_checks, models.INCIDENT_CHECKS_SQL),
    (models.incident_duplicates, models.INCIDENT_DUPLICATES_SQL),
    (models.null_incident_rows, models.NULL_INCIDENT_ROWS_SQL),
    (models.join_fanout, models.JOIN_FANOUT_SQL),
    (models.orphan_weather_rows, models.ORPHAN_WEATHER_ROWS_SQL),
    (models.outages_without_weather, models.OUTAGES_WITHOUT_WEATHER_SQL),
    (forecast.county_hourly_first, forecast.HOURLY_FIRST_SQL),
    (forecast.county_hourly_grid, forecast.HOURLY_GRID_SQL),
    (forecast.county_filled_series, forecast.FILLED_SERIES_SQL),
    (forecast.county_last_observation, forecast.LAST_OBSERVATION_SQL),
    (forecast.county_risk_forecast, forecast.COUNTY_RISK_FORECAST_SQL),
    (forecast.forecast_outage_hours, forecast.FORECAST_OUTAGE_HOURS_SQL),
    (forecast.top_counties, forecast.TOP_COUNTIES_SQL),
    (forecast.risk_factor_impact, forecast.RISK_FACTOR_IMPACT_SQL),
    (forecast.forecast_text_export, forecast.FORECAST_TEXT_EXPORT_SQL),
    (forecast.historical_risk_flags, forecast.HISTORICAL_RISK_FLAGS_SQL),
    (forecast.county_daily_weather_outages, forecast.COUNTY_DAILY_SQL),
    (forecast.weather_outage_corr, forecast.WEATHER_OUTAGE_CORR_SQL),
    (forecast.persistence_backtest, forecast.PERSISTENCE_BACKTEST_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, small, query, sql):
    assert_same(query(spark, small), duck(small), sql)


@pytest.mark.parametrize("query,sql", CASES[:12:3], ids=[q.__name__ for q, _ in CASES[:12:3]])
def test_odd_matches_sql(spark, odd, query, sql):
    assert_same(query(spark, odd), duck(odd), sql)
