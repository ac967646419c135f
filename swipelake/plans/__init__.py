"""Predefined queries. Each takes `(spark, data_dir)` and returns a DataFrame.

Queries treat the tables in `sources.datasets` as read-only and write any output to a new scratch
directory. Streaming jobs get their input from `streaming.replay`.

Queries with an exact result are followed by a `<QUERY>_SQL` constant containing a simple DuckDB
reference implementation. The tests compare each query's output against this reference.
"""
