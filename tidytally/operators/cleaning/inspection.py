"""Read-only data quality profiling of a table before cleaning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    count,
    count_if,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    isnull,
    lit,
    nvl2,
    percentile_approx,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from tidytally.functions.columns import (
    column,
    quoted,
    string_array_literal,
    working_name,
)
from tidytally.functions.rounding import percentage
from tidytally.operators.cleaning.roles import (
    CATEGORICAL,
    NUMERIC,
    ROW_ORDER,
    column_roles,
    columns_with_role,
    nan_to_null,
    position,
)

# 2**14 registers give a HyperLogLog sketch a standard error of 0.8 percent.
_LOG_REGISTERS = 14


def inspect(
    df: DataFrame, order: Sequence[str] = ROW_ORDER, *, keyed: bool = False
) -> DataFrame:
    """Return one row per data column with its role and missing count, plus the table's size and duplicate count.

    A duplicate is a row equal to an earlier one; see ``remove_duplicates`` for ``keyed``.
    """
    roles = column_roles(df, order)
    count_col, zero = working_name("copies"), lit(0)
    distinct_df = (
        nan_to_null(df)
        .groupBy(*map(quoted, df.columns if keyed else roles))
        .agg(count("*").alias(count_col))
    )
    missing_counts = [
        coalesce(F.sum(nvl2(quoted(name), zero, count_col)), zero) for name in roles
    ]
    summary_df = distinct_df.agg(
        array(*missing_counts).alias("gaps"),
        coalesce(F.sum(count_col), zero).alias("n_rows"),
        count("*").alias("n_distinct"),
    )
    n_rows = col("n_rows")
    return summary_df.select(
        "*", posexplode("gaps").alias("column_no", "n_missing")
    ).select(
        get(string_array_literal(roles), "column_no").alias("column_name"),
        "column_no",
        get(string_array_literal(roles.values()), "column_no").alias("column_role"),
        "n_missing",
        percentage(col("n_missing"), n_rows).alias("missing_pct"),
        n_rows,
        (n_rows * len(roles)).alias("n_cells"),
        aggregate("gaps", lit(0).cast("bigint"), lambda acc, x: acc + x).alias(
            "missing_cells"
        ),
        (n_rows - col("n_distinct")).alias("duplicate_rows"),
    )


def count_distinct_rows(
    df: DataFrame, order: Sequence[str] = ROW_ORDER, *, keyed: bool = False
) -> int:
    """Count distinct rows, shuffling only a 128-bit hash per row regardless of table width."""
    values = [
        quoted(name) for name in (df.columns if keyed else column_roles(df, order))
    ]
    # xxhash64 skips nulls, so include null indicators in the hash input.
    hash_inputs = [*values, *map(isnull, values)]
    hashes = [
        xxhash64(lit(seed), *hash_inputs).alias(f"half_{seed}") for seed in range(2)
    ]
    return nan_to_null(df).select(hashes).distinct().count()


def missing_patterns(df: DataFrame, order: Sequence[str] = ROW_ORDER) -> DataFrame:
    """Return the row count and first row position for each combination of columns with missing values."""
    names = list(column_roles(df, order))
    flags = [f"gap_{i}" for i in range(len(names))]
    patterns = (
        nan_to_null(df)
        .groupBy(
            *[
                isnull(quoted(name)).alias(flag)
                for name, flag in zip(names, flags, strict=True)
            ]
        )
        .agg(count("*").alias("n_rows"), F.min(position(order)).alias("first_row_no"))
    )
    missing = array_compact(
        array(*[when(col(flag), name) for name, flag in zip(names, flags, strict=True)])
    )
    return patterns.select(
        array_join(missing, ",").alias("pattern"),
        size(missing).alias("n_missing"),
        "n_rows",
        "first_row_no",
    )


def gaps_by_group(df: DataFrame, group_col: str, names: Sequence[str]) -> DataFrame:
    """Return ``n_rows`` and ``n_missing`` for each named column, grouped by ``group_col``."""
    missing_counts = [
        struct(lit(name), count_if(isnull(quoted(name))).alias("n_missing"))
        for name in names
    ]
    summary_df = (
        nan_to_null(df)
        .groupBy(group_col)
        .agg(count("*").alias("n_rows"), array(*missing_counts).alias("gaps"))
    )
    return summary_df.select(
        group_col, "n_rows", inline("gaps").alias("column_name", "n_missing")
    )


def approx_cardinalities(df: DataFrame, order: Sequence[str] = ROW_ORDER) -> DataFrame:
    """Estimate each categorical column's cardinality, which is the number of flags one-hot encoding would create."""
    # The HLL sketch ignores empty strings, so hash the values first.
    estimates = [
        struct(
            lit(name).alias("column_name"),
            count(quoted(name)).alias("n_present"),
            hll_sketch_estimate(
                hll_sketch_agg(
                    when(isnotnull(quoted(name)), xxhash64(quoted(name))),
                    _LOG_REGISTERS,
                )
            ).alias("approx_distinct"),
        )
        for name in columns_with_role(df, CATEGORICAL, order)
    ]
    return _aggregate_per_column(
        df, estimates, "column_name string, n_present bigint, approx_distinct bigint"
    )


def approx_medians(
    df: DataFrame, order: Sequence[str] = ROW_ORDER, rank_error: float = 0.0002
) -> DataFrame:
    """Estimate each numeric column's median in a single pass, with a relative rank error of at most ``rank_error``."""
    estimates = [
        struct(
            lit(name).alias("column_name"),
            count(quoted(name)).alias("n_present"),
            percentile_approx(
                column(name).cast("double"), 0.5, round(1 / rank_error)
            ).alias("approx_median"),
        )
        for name in columns_with_role(df, NUMERIC, order)
    ]
    return _aggregate_per_column(
        nan_to_null(df),
        estimates,
        "column_name string, n_present bigint, approx_median double",
    )


def _aggregate_per_column(
    df: DataFrame, aggregates: Sequence[Column], schema: str
) -> DataFrame:
    rows = array(*aggregates).cast(f"array<struct<{schema}>>")
    return df.agg(count("*"), rows.alias("rows")).select(inline("rows"))
