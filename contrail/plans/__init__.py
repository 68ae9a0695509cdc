"""Named queries that take a SparkSession and a capture directory and return a DataFrame.

A plan only wires the captured tables to operators and jobs. Plans that write output use a new directory
under ``spark.checkpoint.dir``. Each group of plans has a matching ``*_sql`` module with equivalent
DuckDB SQL queries, and the tests compare their results.
"""
