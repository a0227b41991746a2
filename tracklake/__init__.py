"""tracklake: job-to-table lineage from cloud storage access logs, on Spark.

Layers:

* ``functions`` - Column expressions (URI and location parsing, cluster ids).
* ``sources``   - log schemas, table reads and result-table writes.
* ``operators`` - DataFrame -> DataFrame steps (filters, joins, aggregations,
  graph algorithms).
* ``plans``     - complete jobs taking (spark, data_dir) and returning a DataFrame.
* ``streaming`` - incremental ingest of landed log files and streaming jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
