"""Column role inference and missing value normalization."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, isnotnull, lit, nanvl, posexplode, struct
from pyspark.sql.types import DataType, DoubleType, FloatType, NumericType, StringType

from tidytally.functions.columns import column, quoted

ROW_ORDER = ("row_no",)

NUMERIC = "numeric"
CATEGORICAL = "categorical"
OTHER = "other"


def column_roles(df: DataFrame, order: Sequence[str] = ROW_ORDER) -> dict[str, str]:
    """Return each data column's role, in schema order. Booleans and dates pass through every stage."""
    return {
        field.name: _infer_role(field.dataType)
        for field in df.schema
        if field.name not in order
    }


def columns_with_role(
    df: DataFrame, role: str, order: Sequence[str] = ROW_ORDER
) -> list[str]:
    """Return the names of the data columns with the given role, based on the current schema."""
    return [
        name
        for name, column_role in column_roles(df, order).items()
        if column_role == role
    ]


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null, since Spark treats NaN as a number larger than all others."""
    float_fields = [
        field
        for field in df.schema
        if isinstance(field.dataType, DoubleType | FloatType)
    ]
    if not float_fields:
        return df
    null = lit(None)
    return df.withColumns(
        {field.name: nanvl(quoted(field.name), null) for field in float_fields}
    )


def position(order: Sequence[str]) -> Column:
    """Return a single sort key for the source row order."""
    return column(order[0]) if len(order) == 1 else struct(*map(quoted, order))


def unpivot_columns(
    df: DataFrame, value_cols: Sequence[Column], *id_cols: Column
) -> DataFrame:
    """Unpivot non-null cells into (``column_no``, ``value``) rows to process many columns in one pass."""
    exploded = df.select(
        *id_cols, posexplode(array(*value_cols)).alias("column_no", "value")
    )
    return exploded.filter(isnotnull("value"))


def _infer_role(data_type: DataType) -> str:
    if isinstance(data_type, NumericType):
        return NUMERIC
    return CATEGORICAL if isinstance(data_type, StringType) else OTHER
