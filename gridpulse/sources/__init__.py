"""Sources and sinks: explicit-schema readers, the JSON page parser, versioned tables."""

from gridpulse.sources.feed import read_outage_feed, table_path
from gridpulse.sources.pages import file_rejects, page_features, parse_bodies
from gridpulse.sources.tables import TableStore
from gridpulse.sources.weather import (nan_to_null, read_outage_weather, read_weather_forecast,
                                       read_weather_obs)

__all__ = ["read_outage_feed", "table_path", "file_rejects", "page_features", "parse_bodies",
           "TableStore", "nan_to_null", "read_outage_weather", "read_weather_forecast",
           "read_weather_obs"]
