"""Predefined queries over a directory of Parquet tables.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write
output use a new directory under ``spark.checkpoint.dir``. Each group has a matching ``*_sql``
module with equivalent DuckDB SQL, which the tests use as a reference.
"""
