"""Persistence forecast and risk flag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpulse.functions import DEFAULT_RULES, RiskRules, factor_conditions, hour_sequence, risk_flag
from gridpulse.schemas import FORECAST_COLUMNS, METRICS


def persistence_forecast(last_obs: DataFrame, horizon: int = 24) -> DataFrame:
    """Repeat each county's last observation for ``horizon`` hours after its last hour.

    One input row per county gives ``horizon`` rows, ds = last + 1 h ... last +
    horizon h.  The explode is narrow: no shuffle, whatever the number of counties.
    """
    if horizon < 1:
        raise ValueError("horizon must be at least 1 hour")
    return last_obs.select(F.explode(hour_sequence("ds", 1, horizon)).alias("ds"),
                           "county", *METRICS)


def flag_risk(df: DataFrame, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Add ``forecast_outage``: true when any weather rule fires, never NULL."""
    return df.withColumn("forecast_outage", risk_flag(rules))


def with_factors(df: DataFrame, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Add one boolean column per risk factor (``rule_<factor>``)."""
    return df.withColumns({f"rule_{k}": v for k, v in factor_conditions(rules).items()})


def forecast_table(last_obs: DataFrame, horizon: int = 24,
                   rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """The flagged forecast in its published column order."""
    return flag_risk(persistence_forecast(last_obs, horizon), rules).select(*FORECAST_COLUMNS)
