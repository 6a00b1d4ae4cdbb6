"""Predefined jobs over a directory of tables, each a function of ``(spark, data_dir)``.

The input directory is never modified. Jobs that write use a copy in the shared scratch directory
and return what they stored there, so they also serve as dry runs for a live warehouse.

The ``*_SQL`` constants are the equivalent DuckDB queries; the tests compare the results.
"""
