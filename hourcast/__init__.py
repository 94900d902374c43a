"""hourcast: hourly trip-demand analytics and forecasting on Spark.

The library turns landed trip files into a curated trip layer, a dense
zone-by-hour demand panel and a feature table, runs per-series diagnostics,
trains gradient-boosted demand models with MLlib, forecasts a week ahead
recursively for every zone at once and serves the roll-ups a dashboard needs.

Layout:

* ``functions``  column expressions (casts, calendar parts, file-name parsing)
* ``sources``    readers and writers (tables, seeds, landing listings, CSV)
* ``operators``  DataFrame -> DataFrame building blocks
* ``streaming``  file-stream ingestion and running counts
* ``plans``      end-to-end jobs over a folder of source tables
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
