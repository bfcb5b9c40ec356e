"""The fixed-threshold outage-risk rules applied to weather rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RiskRules:
    """Thresholds of the risk flag.  Every comparison is strict."""

    wind_above: float = 35.0
    precip_above: float = 0.5
    temp_below: float = 0.0
    temp_above: float = 30.0
    humidity_below: float = 30.0
    humidity_above: float = 70.0
    pressure_below: float = 1000.0
    pressure_above: float = 1010.0


DEFAULT_RULES = RiskRules()

# Factor names of the rules, in report order.
FACTORS = ["wind", "precipitation", "temperature", "humidity", "pressure"]


def _metric(name: str) -> Column:
    # NaN counts as missing; Spark would otherwise order NaN above every number.
    return F.nanvl(F.col(name), F.lit(None).cast("double"))


def factor_conditions(rules: RiskRules = DEFAULT_RULES) -> dict[str, Column]:
    """One never-NULL boolean per factor; a missing metric fires nothing."""
    wind = _metric("windspeed_kph")
    precip = _metric("precip_mm")
    temp = _metric("temperature_c")
    hum = _metric("humidity_pct")
    pres = _metric("pressure_hpa")
    raw = {
        "wind": wind > rules.wind_above,
        "precipitation": precip > rules.precip_above,
        "temperature": (temp < rules.temp_below) | (temp > rules.temp_above),
        "humidity": (hum < rules.humidity_below) | (hum > rules.humidity_above),
        "pressure": (pres < rules.pressure_below) | (pres > rules.pressure_above),
    }
    return {name: F.coalesce(cond, F.lit(False)) for name, cond in raw.items()}


def risk_flag(rules: RiskRules = DEFAULT_RULES) -> Column:
    """True when any factor fires; never NULL.  Apparent temperature is not used."""
    conds = list(factor_conditions(rules).values())
    flag = conds[0]
    for c in conds[1:]:
        flag = flag | c
    return flag
