"""Column-level functions (all JVM-side built-ins, no Python UDFs)."""

from gridpulse.functions.geo import (EARTH_RADIUS_M, axis_from_geometry, cell_index,
                                     mercator_to_lonlat, pick_axis)
from gridpulse.functions.numbers import DECIMAL_TEXT, coerce_count, decimal_text, is_decimal_text
from gridpulse.functions.risk import DEFAULT_RULES, FACTORS, RiskRules, factor_conditions, risk_flag
from gridpulse.functions.times import (add_hours, epoch_ms_to_utc, floor_hour, format_timestamp,
                                       hour_sequence, hours_between, instant_to_utc, interval,
                                       parse_timestamp, poll_slot_start, utc_day, utc_seconds)

__all__ = [
    "EARTH_RADIUS_M", "axis_from_geometry", "cell_index", "mercator_to_lonlat", "pick_axis",
    "DECIMAL_TEXT", "coerce_count", "decimal_text", "is_decimal_text",
    "DEFAULT_RULES", "FACTORS", "RiskRules", "factor_conditions", "risk_flag",
    "add_hours", "epoch_ms_to_utc", "floor_hour", "format_timestamp", "hour_sequence",
    "hours_between", "instant_to_utc", "interval", "parse_timestamp", "poll_slot_start",
    "utc_day", "utc_seconds",
]
