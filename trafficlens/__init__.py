"""Road-traffic analytics on Spark.

Readings of road segments arrive as JSON from a city open-data feed. This package
lands them, enriches them, rolls them up by minute, hour and sliding window, and
serves the current-state, history and map views that a traffic dashboard needs,
in batch or as Structured Streaming queries.

Modules are plain functions from DataFrames to DataFrames:

* ``trafficlens.functions`` - column expressions (event-time parsing, UTC
  truncation, geometry text, labels, rounding).
* ``trafficlens.operators`` - enrichment, rollups, views, snapshot and history
  operators.
* ``trafficlens.sources`` - saved API responses, landed JSON Lines, stored
  tables, CSV export.
* ``trafficlens.streaming`` - file streams, fact and statistics streams.
* ``trafficlens.plans`` - jobs that run the operators over a folder of tables.
"""

__version__ = "0.1.0"
