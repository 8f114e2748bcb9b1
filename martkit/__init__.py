"""martkit: analytics-engineering jobs for retail orders, app events and subscription billing,
written as plain functions over Spark DataFrames and Structured Streaming.

Subpackages:

* ``sources``   - readers for raw tables, CSV, JSON lines, parquet and JDBC sources
* ``sinks``     - writers: views, tables, partitioned tables, exports, table statistics
* ``functions`` - column expressions (status mapping, keys, durations, validators)
* ``operators`` - reusable relational building blocks (latest row per key, sessions,
  point-in-time joins, incremental strategies, SCD2 history, data-quality checks)
* ``plans``     - the models and jobs of the three tracks, each a function of
  ``(spark, data_dir)`` returning a DataFrame
* ``streaming`` - continuously maintained tables on Structured Streaming
"""

__version__ = "0.1.0"
