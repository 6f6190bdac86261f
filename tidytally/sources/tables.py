"""Read Parquet tables stored as ``<folder>/<name>.parquet`` and create small DataFrames from Python values."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidytally.schemas import SCHEMAS
from tidytally.sources import files


def get_table_path(folder: str, name: str) -> str:
    """Return a table's path, which may be a single file or a directory."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema, or infer the schema if none is declared."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(get_table_path(folder, name))


def read_or_empty(spark: SparkSession, folder: str | None, name: str) -> DataFrame:
    """Read a table, or return an empty DataFrame with its declared schema if it does not exist."""
    if folder is not None and files.exists(spark, get_table_path(folder, name)):
        return read_table(spark, folder, name)
    return create_local_table(spark, [], SCHEMAS[name])


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, which has a known size and needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
