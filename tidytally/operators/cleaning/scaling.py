"""Min-max and standard scaling: aggregate the numeric columns, then scale them in a single projection."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import batched, chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, lit, stddev_samp, struct
from pyspark.sql.types import IntegralType

from tidytally.concurrency import run_concurrently
from tidytally.functions.columns import column
from tidytally.functions.rounding import round_half_even
from tidytally.operators.cleaning.roles import (
    NUMERIC,
    ROW_ORDER,
    columns_with_role,
    nan_to_null,
)
from tidytally.sources.tables import create_local_table

SCALE_METHODS = ("minmax", "standard")
SCALE_DECIMAL_PLACES = 6

# Spark disables whole-stage codegen above 100 aggregation buffer fields, and each column uses 8.
_COLUMNS_PER_SCAN = 12
_LARGEST_EXACT_DOUBLE = 2**53
# Scaling starts to lose precision when the mean is this many standard deviations from zero.
_LARGE_OFFSET_RATIO = 1e5
# Sums of squares do not overflow or underflow while the largest value's binary exponent is within +/- this limit.
_SAFE_EXPONENT = 400


@dataclass(frozen=True)
class ColumnStats:
    """Summary statistics for a numeric column.

    The mean is stored as an offset from the minimum to preserve precision. The offset and standard deviation are
    expressed in ``unit``, a power of two that is 1 unless squaring the values could overflow or underflow.
    """

    n_present: int
    minimum: float | None = None
    maximum: float | None = None
    mean_above_minimum: float | None = None
    deviation_in_units: float | None = None
    unit: float = 1.0

    @property
    def mean(self) -> float | None:
        """The column's mean."""
        return (
            None
            if self.minimum is None
            else (self.minimum / self.unit + self.mean_above_minimum) * self.unit
        )

    @property
    def deviation(self) -> float | None:
        """The column's sample standard deviation."""
        return (
            None
            if self.deviation_in_units is None
            else self.deviation_in_units * self.unit
        )

    @property
    def bounds(self) -> tuple[float | None, float | None]:
        """The minimum and maximum as doubles."""
        return (
            (None, None)
            if self.minimum is None
            else (float(self.minimum), float(self.maximum))
        )

    @property
    def is_finite(self) -> bool:
        """Whether the column has no infinite values."""
        return all(math.isfinite(bound or 0) for bound in self.bounds)

    @property
    def width(self) -> float:
        """The value range, ``(maximum - minimum) / unit``."""
        if self.unit == 1:
            return float(self.maximum - self.minimum)
        return self.maximum / self.unit - self.minimum / self.unit

    def above_minimum(self, value: Column) -> Column:
        """Return ``(value - minimum) / unit``, subtracting large integers as decimals to avoid precision loss."""
        if (
            isinstance(self.minimum, int)
            and max(-self.minimum, self.maximum) > _LARGEST_EXACT_DOUBLE
        ):
            return (value.cast("decimal(20,0)") - self.minimum).cast("double")
        rescaled = (
            value.cast("double") if self.unit == 1 else value.cast("double") / self.unit
        )
        return rescaled - self.minimum / self.unit

    def standard_score(self, value: Column) -> Column:
        """Return the z-score, ``(value - mean) / deviation``. The standard deviation must be nonzero."""
        return (
            self.above_minimum(value) - self.mean_above_minimum
        ) / self.deviation_in_units


def compute_column_stats(
    df: DataFrame, order: Sequence[str] = ROW_ORDER
) -> dict[str, ColumnStats]:
    """Compute each numeric column's min, max, mean and sample (n - 1) standard deviation, ignoring null and NaN."""
    numeric_cols = columns_with_role(df, NUMERIC, order)
    normalized = nan_to_null(df)

    def build_stats_expr(name: str) -> Column:
        value = (
            column(name)
            if isinstance(df.schema[name].dataType, IntegralType)
            else column(name).cast("double")
        )
        return struct(
            F.count(value), F.min(value), F.max(value), avg(value), stddev_samp(value)
        )

    scans = [
        normalized.agg(*map(build_stats_expr, batch)).first
        for batch in batched(numeric_cols, _COLUMNS_PER_SCAN)
    ]
    aggregates = chain.from_iterable(run_concurrently(df.sparkSession, *scans))
    column_stats = {
        name: _spread(*values)
        for name, values in zip(numeric_cols, aggregates, strict=True)
    }

    if unstable_cols := [
        name for name, stats in column_stats.items() if _needs_second_pass(stats)
    ]:
        shifted = [
            column_stats[name].above_minimum(column(name)) for name in unstable_cols
        ]
        recomputed = normalized.agg(
            *[struct(avg(value), stddev_samp(value)) for value in shifted]
        ).first()
        for name, (mean, stddev) in zip(unstable_cols, recomputed, strict=True):
            column_stats[name] = replace(
                column_stats[name], mean_above_minimum=mean, deviation_in_units=stddev
            )
    return column_stats


def apply_scaling(
    df: DataFrame, column_stats: Mapping[str, ColumnStats], method: str = "minmax"
) -> DataFrame:
    """Replace the columns in ``column_stats`` with scaled values, rounded to six decimals and not clipped.

    Missing values stay null, except that a constant column becomes 0.0 in every row. A column with only
    one non-null value has no sample standard deviation, so its z-score is null.
    """
    if method not in SCALE_METHODS:
        raise ValueError(
            f"unknown scale method {method!r}; choose from {SCALE_METHODS}"
        )
    scaled = {
        name: _scale_column(column(name), stats, method)
        for name, stats in column_stats.items()
    }
    return nan_to_null(df).withColumns(scaled) if scaled else df


def scale(
    df: DataFrame, method: str = "minmax", order: Sequence[str] = ROW_ORDER
) -> DataFrame:
    """Scale every numeric column using statistics computed from ``df``."""
    return apply_scaling(df, compute_column_stats(df, order), method)


def scale_statistics(df: DataFrame, order: Sequence[str] = ROW_ORDER) -> DataFrame:
    """Return the result of ``compute_column_stats`` as a DataFrame with one row per numeric column."""
    return create_local_table(
        df.sparkSession,
        [
            (name, stats.n_present, *stats.bounds, stats.mean, stats.deviation)
            for name, stats in compute_column_stats(df, order).items()
        ],
        "column_name string, n_present bigint, min_value double, max_value double, mean_value double, deviation double",
    )


def _spread(
    count: int, minimum: float, maximum: float, mean: float, stddev: float | None
) -> ColumnStats:
    if not count:
        return ColumnStats(0)
    if minimum == maximum:
        return ColumnStats(count, minimum, maximum, 0.0, 0.0 if count > 1 else None)
    exponent = math.frexp(max(abs(minimum), abs(maximum)))[1] - 1
    unit = 2.0 ** exponent if abs(exponent) > _SAFE_EXPONENT else 1.0
    return ColumnStats(count, minimum, maximum, mean - minimum, stddev, unit)


def _needs_second_pass(stats: ColumnStats) -> bool:
    """Return whether the mean and standard deviation must be recomputed on ``(value - minimum) / unit``."""
    return (
        stats.unit != 1
        or stats.minimum != stats.maximum
        and abs(stats.mean) > _LARGE_OFFSET_RATIO * stats.deviation
    )


def _scale_column(value: Column, stats: ColumnStats, method: str) -> Column:
    if stats.n_present < (2 if method == "standard" else 1):
        return lit(None).cast("double")
    if stats.minimum == stats.maximum:
        return lit(0.0)
    scaled = (
        stats.standard_score(value)
        if method == "standard"
        else stats.above_minimum(value) / stats.width
    )
    return round_half_even(scaled, SCALE_DECIMAL_PLACES)
