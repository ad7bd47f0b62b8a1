"""Predefined queries. Each takes a SparkSession and a data directory and returns a DataFrame.

See `sources.data_folder` for the directory layout; documents and lists may be tables or files.
Queries that run a write job use a new warehouse in the session's shared scratch space. To persist
the output, call the job in `jobs` or run its CLI command. `sql/` contains DuckDB SQL equivalents of
most queries, which the tests use as reference implementations.
"""
