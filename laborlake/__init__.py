"""laborlake: Spark jobs that turn monthly hire and separation records into
analysis-ready tables, diagnostics and forecasts.

Layers:

* ``functions`` - column expressions (locale number parsing, month parsing,
  ASCII folding, the hire rule).
* ``operators`` - DataFrame -> DataFrame building blocks (codebook decoding,
  dimension survivors, monthly aggregation, series windows, statistics).
* ``sources`` - readers and writers for landed files (delimited text,
  workbooks, JSON codebooks, history CSV, catalog registration).
* ``plans`` - end-to-end jobs composed from the above (star schema build,
  old-layout ingestion, analytical reports, forecasting).
* ``streaming`` - incremental and streaming variants of the jobs.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
