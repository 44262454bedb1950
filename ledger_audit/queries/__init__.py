"""Predefined queries: functions that take `(spark, data_dir)` and return a DataFrame.

`data_dir` contains the input tables listed in `sources.tables`. Queries that produce files write
to a new directory under `spark.checkpoint.dir`, then read the output back and return it.

Queries that can be expressed in plain SQL have an accompanying `*_SQL` constant in DuckDB's
dialect. The library never runs these statements; the tests use them as reference implementations.
"""
