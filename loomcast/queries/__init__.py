"""Predefined queries over a data folder.

Each query takes `(spark, data_dir)` and returns a DataFrame. The folder contains the input tables under their
standard names (see `DataFolder`). Any output is written to a new path in the session's checkpoint directory.
Most modules have a matching `_sql` module with equivalent DuckDB SQL, which the tests use as a reference.
"""
