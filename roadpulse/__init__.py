"""Incident impact on road-link speeds, as composable Spark DataFrame jobs.

Modules:

- ``sources``: readers for the raw feeds (Parquet tables, CSV exports, text logs).
- ``functions``: column functions that parse raw text and place points on the grid.
- ``operators``: ``DataFrame -> DataFrame`` operators over readings, collision
  reports and task logs, including the incident impact analysis.
- ``plans``: jobs that write their results (partitioned Parquet, incremental
  appends and merges).
- ``streaming``: Structured Streaming versions of the feeds' jobs.
- ``jobs``: every query as a function of ``(spark, tables_dir)``.
"""
