"""Exact median computation for arbitrarily large columns.

Spark's ``median`` collects every distinct value in one task. Above a size threshold, this module
instead estimates a bracket (lower and upper bound) for each median from a sample, based on the
Floyd-Rivest selection algorithm. One pass counts the values below the bracket, and only the
values inside it are shuffled and ranked.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, lit, median, when

from tidytally.functions.columns import column
from tidytally.operators.cleaning.roles import unpivot_columns
from tidytally.operators.skew.windows import SlicedWindow, running_sum
from tidytally.session import task_rows
from tidytally.sources.scratch import stage_with_count

Bracket = tuple[float, float]

_UNBOUNDED_BRACKET: Bracket = (-math.inf, math.inf)
_SKETCH_ERROR = 0.0001
# Number of numeric values that count as one row toward the per-task row limit.
_NUMBERS_PER_ROW = 4


def exact_medians(
    df: DataFrame, non_null_counts: Mapping[str, int]
) -> dict[str, float]:
    """Return the exact median of each column with a nonzero count. NaN must already be converted to null."""
    counts = {name: count for name, count in non_null_counts.items() if count}
    if not counts:
        return {}
    if sum(counts.values()) <= _NUMBERS_PER_ROW * task_rows(df.sparkSession):
        return dict(
            zip(counts, df.agg(*map(median, _as_doubles(counts))).first(), strict=True)
        )
    return medians_from_brackets(df, counts, _estimate_brackets(df, counts))


def medians_from_brackets(
    df: DataFrame, counts: Mapping[str, int], brackets: Mapping[str, Bracket]
) -> dict[str, float]:
    """Compute exact medians from estimated brackets, retrying unbounded if a bracket misses its median."""
    names = list(brackets)
    value = col("value")
    lower, upper = (
        get(lit([brackets[name][side] for name in names]), "column_no")
        for side in (0, 1)
    )
    # Values below the bracket are aggregated into a single null row, which sorts first.
    value_counts, row_count = stage_with_count(
        unpivot_columns(df, _as_doubles(names))
        .filter(value <= upper)
        .groupBy("column_no", when(value >= lower, value).alias("value"))
        .count()
    )
    window = SlicedWindow.fit(value_counts, ["column_no"], ["value"], row_count)
    ranked = window.apply(value_counts, {"last_rank": running_sum("count")})
    midpoint = get(lit([counts[name] / 2 for name in names]), "column_no")
    spans_midpoint = (col("last_rank") >= midpoint) & (
        col("last_rank") - col("count") <= midpoint
    )
    median_rows = ranked.filter(spans_midpoint).collect()

    medians, retry_brackets = {}, {}
    for column_no, name in enumerate(names):
        rows = [row for row in median_rows if row.column_no == column_no]
        if any(row.value is None for row in rows) or all(
            row.last_rank <= counts[name] / 2 for row in rows
        ):
            retry_brackets[name] = _UNBOUNDED_BRACKET
        else:
            medians[name] = sum(row.value / len(rows) for row in rows)
    if any(brackets[name] == _UNBOUNDED_BRACKET for name in retry_brackets):
        raise ValueError(f"fewer values than stated in {sorted(retry_brackets)}")
    return (
        medians | medians_from_brackets(df, counts, retry_brackets)
        if retry_brackets
        else medians
    )


def _estimate_brackets(df: DataFrame, counts: Mapping[str, int]) -> dict[str, Bracket]:
    """Estimate brackets from the sample quantiles six standard errors on either side of the median."""
    fraction = max(counts.values()) ** (-1 / 3)
    margins = {
        name: 3 / math.sqrt(fraction * count) + _SKETCH_ERROR
        for name, count in counts.items()
    }
    sampled_cols = [name for name, margin in margins.items() if margin < 0.5]
    brackets = dict.fromkeys(counts, _UNBOUNDED_BRACKET)
    if sampled_cols:
        sample = df.sample(fraction=fraction, seed=0).select(*_as_doubles(sampled_cols))
        probabilities = [
            0.5 + sign * margins[name] for name in sampled_cols for sign in (-1, 1)
        ]
        # Unlike percentile_approx, approxQuantile merges per-task sketches with a tree aggregation.
        for i, quantiles in enumerate(
            sample.approxQuantile(sample.columns, probabilities, _SKETCH_ERROR)
        ):
            if quantiles:
                brackets[sampled_cols[i]] = (quantiles[2 * i], quantiles[2 * i + 1])
    return brackets


def _as_doubles(names: Iterable[str]) -> list[Column]:
    return [
        column(name).cast("double").alias(f"column_{i}") for i, name in enumerate(names)
    ]
