"""Data drift detection between a baseline table and newer rows of the same kind."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, get, lit, struct, try_divide, when
from pyspark.sql.types import IntegralType

from tidytally.concurrency import run_concurrently
from tidytally.functions.columns import column
from tidytally.operators.cleaning.missing import TableProfile, profile_table
from tidytally.operators.cleaning.roles import (
    CATEGORICAL,
    NUMERIC,
    ROW_ORDER,
    unpivot_columns,
    columns_with_role,
    nan_to_null,
)
from tidytally.operators.skew.windows import SlicedWindow, running_sum
from tidytally.sources.scratch import stage_with_count, staging_scope
from tidytally.sources.tables import create_local_table

_REPORT_SCHEMA = "column_name string, old_missing_share double, new_missing_share double, n_outside bigint, distance double"


def drift_report(
    old_df: DataFrame, new_df: DataFrame, order: Sequence[str] = ROW_ORDER
) -> DataFrame:
    """Report both tables' missing rates, ``n_outside`` and ``distance`` for each numeric or categorical column.

    ``n_outside`` counts new values not covered by fitted scaling bounds or label codes. ``distance`` is the exact
    Kolmogorov-Smirnov statistic for numeric columns and the total variation distance for categorical ones, or null
    if either table has no values. Both are computed from value counts, so frequent values add no extra cost.
    """
    spark = old_df.sparkSession
    tables = (nan_to_null(old_df), nan_to_null(new_df))
    profiles = run_concurrently(
        spark,
        lambda: profile_table(old_df, order),
        lambda: profile_table(new_df, order),
    )
    numeric, categorical = (
        columns_with_role(old_df, role, order) for role in (NUMERIC, CATEGORICAL)
    )
    with staging_scope(spark):
        numeric_metrics, categorical_metrics = run_concurrently(
            spark,
            lambda: _numeric_drift(tables, profiles, numeric),
            lambda: _categorical_drift(tables, profiles, categorical),
        )
    rows = [
        (
            name,
            *[p.n_missing[name] / max(p.n_rows, 1) for p in profiles],
            *(numeric_metrics | categorical_metrics).get(name, (0, None)),
        )
        for name in old_df.columns
        if name in numeric or name in categorical
    ]
    return create_local_table(spark, rows, _REPORT_SCHEMA)


def _numeric_drift(
    tables: Sequence[DataFrame], profiles: Sequence[TableProfile], names: list[str]
) -> dict[str, tuple]:
    def build_sort_key(name: str) -> Column:
        """Build a (double, bigint) sort key. The bigint distinguishes large integers that round to the same double."""
        integer = (
            column(name)
            if isinstance(tables[0].schema[name].dataType, IntegralType)
            else lit(0)
        )
        sort_key = struct(
            column(name).cast("double").alias("number"),
            integer.cast("bigint").alias("whole"),
        )
        return when(column(name).isNotNull(), sort_key)

    if not names:
        return {}
    counts, n_values = stage_with_count(
        _value_counts(
            tables, list(map(build_sort_key, names)), ["value.number", "value.whole"]
        )
    )
    window = SlicedWindow.fit(counts, ["column_no"], ["number", "whole"], n_values)
    cumulative_counts = window.apply(
        counts, {"old_so_far": running_sum("n_old"), "new_so_far": running_sum("n_new")}
    )
    old_total, new_total = _non_null_counts(profiles, names)
    is_outside = (col("old_so_far") == 0) | (
        col("old_so_far") - col("n_old") == old_total
    )
    cdf_diff = F.abs(
        try_divide("old_so_far", old_total) - try_divide("new_so_far", new_total)
    )
    return _collect_drift_metrics(cumulative_counts, names, is_outside, F.max(cdf_diff))


def _categorical_drift(
    tables: Sequence[DataFrame], profiles: Sequence[TableProfile], names: list[str]
) -> dict[str, tuple]:
    if not names:
        return {}
    old_total, new_total = _non_null_counts(profiles, names)
    frequency_diff = F.abs(
        try_divide("n_old", old_total) - try_divide("n_new", new_total)
    )
    counts = _value_counts(tables, list(map(column, names)), ["value"])
    return _collect_drift_metrics(
        counts, names, col("n_old") == 0, F.sum(frequency_diff) / 2
    )


def _value_counts(
    tables: Sequence[DataFrame], values: list[Column], keys: list[str]
) -> DataFrame:
    """Count the occurrences of each column's distinct values in the old and new tables."""
    old_df, new_df = (
        unpivot_columns(table, values, lit(bool(i)).alias("is_new"))
        for i, table in enumerate(tables)
    )
    counts = count_if(~col("is_new")).alias("n_old"), count_if("is_new").alias("n_new")
    return old_df.union(new_df).groupBy("column_no", *keys).agg(*counts)


def _non_null_counts(
    profiles: Sequence[TableProfile], names: list[str]
) -> list[Column]:
    """Return one expression per table that looks up the non-null count by ``column_no``."""
    return [
        get(lit([profile.n_present[name] for name in names]), "column_no")
        for profile in profiles
    ]


def _collect_drift_metrics(
    counts: DataFrame, names: list[str], is_outside: Column, distance: Column
) -> dict[str, tuple]:
    metrics_df = counts.groupBy("column_no").agg(
        F.sum(when(is_outside, col("n_new")).otherwise(0)), distance
    )
    return {names[column_no]: metrics for column_no, *metrics in metrics_df.collect()}
