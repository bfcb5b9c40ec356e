"""gridpulse: Spark jobs for a polled power-outage feed and the weather around it.

The package ingests feed snapshots (as landed Parquet rows or raw JSON response
pages), keeps a keyed table of each outage record's latest cleaned state, joins
outages to weather, runs data-quality checks, resamples each county to an hourly
series and produces a 24-hour persistence forecast with rule-based risk flags,
plus the reports built on top of them.  Every step is a DataFrame transformation
so Catalyst and adaptive execution plan it; nothing is collected to the driver.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
