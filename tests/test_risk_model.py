"""The learned risk model: its examples, and its held-out accuracy."""

from gridpulse.plans import risk_model
from tests.oracle import duck
from gridpulse.plans.weather import WEATHER_OBS_DEDUP_SQL
from gridpulse.plans.ingest import OUTAGE_DATA_CTE

LABELS_SQL = "WITH " + OUTAGE_DATA_CTE + r""",
obs AS (""" + WEATHER_OBS_DEDUP_SQL + r"""),
starts AS (
  SELECT DISTINCT CAST(floor(latitude * 10) AS BIGINT) AS cell_lat,
    CAST(floor(longitude * 10) AS BIGINT) AS cell_lon, date_trunc('hour', start_time) AS hour
  FROM outage_data
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND start_time IS NOT NULL
    AND outage_type <> 'Planned')
SELECT count(*) FILTER (WHERE o.hour >= TIMESTAMP '2026-02-22 00:00:00') AS rows,
  count(s.hour) FILTER (WHERE o.hour >= TIMESTAMP '2026-02-22 00:00:00') AS positives
FROM obs o LEFT JOIN starts s USING (cell_lat, cell_lon, hour)
"""


def test_learned_model_beats_chance_on_held_out_hours(spark, medium):
    result = {r["model"]: r for r in risk_model.learned_outage_risk(spark, medium).collect()}
    assert set(result) == {"learned", "fixed_rules"}
    rows, positives = duck(medium).sql(LABELS_SQL).fetchall()[0]
    for r in result.values():
        assert (r["rows"], r["positives"]) == (rows, positives)
        assert 0.0 <= r["auc"] <= 1.0
    assert result["learned"]["auc"] > 0.5
    assert set(result["learned"]["weights"]) == {
        "temperature_c", "windspeed_kph", "precip_mm", "apparent_temp_c", "humidity_pct",
        "pressure_hpa"}
