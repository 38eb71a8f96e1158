"""Prebuilt jobs and reports for an employee dimension.

Each takes a SparkSession and a directory of input tables, one ``<name>.parquet`` per table, and
returns a DataFrame. Inputs are never modified: jobs write to a new directory under
``spark.checkpoint.dir``. Each module has a ``<module>_sql`` counterpart with equivalent DuckDB SQL.
"""
