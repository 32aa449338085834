"""daybook: Spark jobs for daily advertising statistics and daily weather series.

The library is a set of plain functions over Spark DataFrames:

* ``plans.campaigns``: daily, per-device and monthly campaign reports over raw ad statistics.
* ``plans.responses``: packed weather-service answers unpacked into typed daily rows, and the
  bookkeeping around them (which requests still need a fetch, which answers are ragged).
* ``plans.weather``: sunny, warm and extreme-day reports over stored daily weather.
* ``plans.loads``: typed table loads with key and row-count checks, merges, JDBC export.
* ``streaming``: the same ad reports and the weather merge kept current as rows arrive.
* ``jobs``: one ``(spark, tables_dir)`` entry point per report, reading Parquet tables.
"""

__all__ = ["schemas"]
