"""Predefined reports and jobs. Each takes ``(spark, data_dir)`` and returns a DataFrame.

A plan only wires input tables to operators or jobs. It reads the as-of time and the keys from
``habitlens.settings`` and writes any output to a new directory under ``spark.checkpoint.dir``.
Call the operators and jobs directly to use other parameters or a persistent output directory.

Most plans have a matching ``*_SQL`` constant with an equivalent DuckDB query. The library never
runs these queries; the tests use them as reference implementations.
"""
