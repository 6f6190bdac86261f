"""Exact row deduplication. Missing values compare equal, and duplicates are combined before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tidytally.functions.columns import quoted, working_name
from tidytally.operators.cleaning.missing import Fills, fill_missing
from tidytally.operators.cleaning.roles import (
    ROW_ORDER,
    column_roles,
    nan_to_null,
    position,
)
from tidytally.operators.skew.windows import SlicedWindow, row_number

_FIRST, _COPIES, _VARIANTS = map(working_name, ("first", "copies", "variants"))


def remove_duplicates(
    df: DataFrame, order: Sequence[str] = ROW_ORDER, *, keyed: bool = False
) -> DataFrame:
    """Deduplicate rows on all data columns, keeping the first occurrence.

    If ``keyed`` is true, the order columns are IDs rather than row positions, so they are
    also part of the deduplication key.
    """
    if keyed:
        return nan_to_null(df).distinct()
    first_position = col(_FIRST)
    deduped = (
        nan_to_null(df)
        .groupBy(*map(quoted, column_roles(df, order)))
        .agg(F.min(position(order)).alias(_FIRST))
    )
    order_cols = {
        name: first_position if len(order) == 1 else first_position[name]
        for name in order
    }
    return deduped.select(
        *[
            order_cols[name].alias(name) if name in order_cols else quoted(name)
            for name in df.columns
        ]
    )


def add_row_index(
    df: DataFrame, name: str, order: Sequence[str] = ROW_ORDER, rows: int | None = None
) -> DataFrame:
    """Add a consecutive, zero-based row index following ``order``. ``rows`` is the row count, if known."""
    indexed = SlicedWindow.fit(df, [], order, rows).apply(df, {name: row_number()})
    data_cols = map(quoted, column_roles(df, order))
    return indexed.select(
        *map(quoted, order), (col(quoted(name)) - 1).alias(name), *data_cols
    )


def duplicate_groups(
    df: DataFrame, fills: Fills, order: Sequence[str] = ROW_ORDER
) -> DataFrame:
    """Return the groups of duplicate rows after imputation, with each group's distinct row count before imputation."""
    data_cols = [quoted(name) for name in column_roles(df, order)]
    variants = (
        nan_to_null(df)
        .groupBy(data_cols)
        .agg(F.min(position(order)).alias(_FIRST), count("*").alias(_COPIES))
    )
    return (
        fill_missing(variants, fills)
        .groupBy(data_cols)
        .agg(
            F.min(_FIRST).alias(_FIRST),
            F.sum(_COPIES).alias(_COPIES),
            count("*").alias(_VARIANTS),
        )
        .filter(col(_COPIES) > 1)
        .select(_FIRST, _COPIES, _VARIANTS)
        .toDF("kept_row_no", "n_rows", "n_variants")
    )
