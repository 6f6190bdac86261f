"""Missing value handling: profiling, imputation and dropping incomplete rows."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    call_function,
    coalesce,
    col,
    lit,
    struct,
    try_sum,
)
from pyspark.sql.types import IntegralType

from tidytally.concurrency import run_concurrently
from tidytally.functions.columns import column, quoted
from tidytally.functions.rounding import round_number
from tidytally.operators.cleaning.medians import exact_medians
from tidytally.operators.cleaning.roles import (
    CATEGORICAL,
    NUMERIC,
    OTHER,
    ROW_ORDER,
    unpivot_columns,
    column_roles,
    nan_to_null,
)
from tidytally.sources.tables import create_local_table

FILL_STRATEGIES = ("auto", "mean")
FILL_DECIMAL_PLACES = 4

# Dividing finite doubles by this factor prevents their sum from overflowing.
_HEADROOM = 2.0**64

Fills = Mapping[str, float | str]


@dataclass(frozen=True)
class TableProfile:
    """Summary statistics for a table's data columns."""

    roles: dict[str, str]
    n_rows: int
    n_complete_rows: int
    n_present: dict[str, int]
    means: dict[str, float]

    @property
    def n_missing(self) -> dict[str, int]:
        """The number of missing values per column."""
        return {
            name: self.n_rows - non_null_count
            for name, non_null_count in self.n_present.items()
        }

    def missing_after(self, fill_values: Fills) -> dict[str, int]:
        """Return the number of missing values per column after applying ``fill_values``."""
        return {
            name: 0 if name in fill_values else count
            for name, count in self.n_missing.items()
        }

    def rows_left_by(self, strategy: str) -> int:
        """Return the row count after applying the given missing value strategy."""
        return self.n_rows if strategy in FILL_STRATEGIES else self.n_complete_rows


def profile_table(df: DataFrame, order: Sequence[str] = ROW_ORDER) -> TableProfile:
    """Compute row counts, non-null counts and numeric means without shuffling the input rows."""
    roles = column_roles(df, order)
    numeric_cols = [name for name, role in roles.items() if role == NUMERIC]
    integer_cols = [
        name
        for name in numeric_cols
        if isinstance(df.schema[name].dataType, IntegralType)
    ]

    n_rows, n_complete_rows, counts, float_sums, exact_sums = (
        nan_to_null(df)
        .agg(
            F.count("*"),
            call_function("count", lit(1), *map(quoted, roles)),
            array(*[F.count(quoted(name)) for name in roles]),
            array(*[F.sum(column(name).cast("double")) for name in numeric_cols]),
            array(*[try_sum(quoted(name)) for name in integer_cols]),
        )
        .first()
    )
    non_null_counts = dict(zip(roles, counts, strict=True))
    # Use exact sums for integer columns, falling back to floating point on overflow.
    sums = dict(zip(numeric_cols, float_sums, strict=True))
    sums |= {
        name: total
        for name, total in zip(integer_cols, exact_sums, strict=True)
        if total is not None
    }
    means = {
        name: total / non_null_counts[name]
        for name, total in sums.items()
        if non_null_counts[name]
    }
    if overflow_cols := [
        name for name, mean in means.items() if not math.isfinite(mean)
    ]:
        recomputed = (
            nan_to_null(df)
            .agg(*[avg(column(name) / _HEADROOM) * _HEADROOM for name in overflow_cols])
            .first()
        )
        means.update(zip(overflow_cols, recomputed, strict=True))
    return TableProfile(roles, n_rows, n_complete_rows, non_null_counts, means)


def compute_modes(df: DataFrame, names: Sequence[str]) -> dict[str, str]:
    """Return the mode of each given string column, skipping all-null columns. Ties use the smallest value."""
    if not names:
        return {}
    value_counts = (
        unpivot_columns(df, [column(name) for name in names])
        .groupBy("value", "column_no")
        .count()
    )
    modes = value_counts.groupBy("column_no").agg(
        F.min(struct(-col("count"), "value"))["value"]
    )
    return {names[column_no]: value for column_no, value in modes.collect()}


def compute_fill_values(
    df: DataFrame,
    profile: TableProfile,
    strategy: str = "auto",
    *,
    gaps_only: bool = True,
) -> Fills:
    """Compute fill values: the mode for string columns, the median (``auto``) or ``mean`` for numeric ones.

    All-null columns are always skipped. Columns with no missing values are skipped if ``gaps_only`` is true.
    """
    if strategy not in FILL_STRATEGIES:
        raise ValueError(
            f"unknown fill strategy {strategy!r}; choose from {FILL_STRATEGIES}"
        )
    fill_cols = [
        name
        for name, count in profile.n_present.items()
        if count and (count < profile.n_rows or not gaps_only)
    ]
    numeric_cols, string_cols = (
        [name for name in fill_cols if profile.roles[name] == role]
        for role in (NUMERIC, CATEGORICAL)
    )

    def compute_numeric_fills() -> dict[str, float]:
        if strategy == "mean":
            return {name: profile.means[name] for name in numeric_cols}
        return exact_medians(
            nan_to_null(df), {name: profile.n_present[name] for name in numeric_cols}
        )

    numeric_fills, modes = run_concurrently(
        df.sparkSession, compute_numeric_fills, lambda: compute_modes(df, string_cols)
    )
    fill_values = {
        name: round_number(value, FILL_DECIMAL_PLACES)
        for name, value in numeric_fills.items()
    } | modes
    return {name: fill_values[name] for name in profile.roles if name in fill_values}


def fill_missing(df: DataFrame, fill_values: Fills) -> DataFrame:
    """Impute missing values. Filled numeric columns are cast to double to allow fractional fill values."""
    fill_exprs = {
        name: coalesce(
            column(name) if isinstance(value, str) else column(name).cast("double"),
            lit(value),
        )
        for name, value in fill_values.items()
    }
    return nan_to_null(df).withColumns(fill_exprs) if fill_exprs else nan_to_null(df)


def drop_missing(df: DataFrame, order: Sequence[str] = ROW_ORDER) -> DataFrame:
    """Drop rows with a null or NaN in any data column."""
    return df.dropna(subset=[quoted(name) for name in column_roles(df, order)])


def fill_statistics(df: DataFrame, order: Sequence[str] = ROW_ORDER) -> DataFrame:
    """Return candidate fill values for every numeric or string column, even those with no missing values."""
    profile = profile_table(df, order)
    fill_values = compute_fill_values(df, profile, "auto", gaps_only=False)
    means = {
        name: round_number(mean, FILL_DECIMAL_PLACES)
        for name, mean in profile.means.items()
    }
    rows = [
        (
            name,
            role,
            profile.n_present[name],
            fill_values.get(name) if role == NUMERIC else None,
            means.get(name),
            fill_values.get(name) if role == CATEGORICAL else None,
        )
        for name, role in profile.roles.items()
        if role != OTHER
    ]
    return create_local_table(
        df.sparkSession,
        rows,
        "column_name string, column_role string, n_present bigint, "
        "median_fill double, mean_fill double, mode_fill string",
    )
