"""Ordered window functions that scale to groups of any size.

A standard window processes each group in one task. Here a skewed group is range partitioned into
*slices* using sampled boundaries. The window runs within each slice, and a one-row summary per slice
supplies the contribution of the other slices. Rows are still shuffled only once, and both the
summaries and the boundaries are bounded by ``MAX_SLICES`` and can be broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    isnotnull,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    sort_array,
    struct,
    when,
)

from tidytally.functions.columns import column, with_columns_evaluated_once, quoted
from tidytally.operators.skew.probe import (
    GROUP_HASH_COL,
    SAMPLES_PER_SLICE,
    group_hash,
    sample_for_slices,
)
from tidytally.session import SHUFFLE_PARTITIONS_KEY, task_rows

_FIRST_BOUNDARY_COL = "_first_cut"
_NUM_BOUNDARIES_COL = "_n_cuts"
_SLICE_COL = "_slice"


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function that can be computed per slice and merged across a group.

    Attributes:
        within: computes the partial result for a slice, given a window over its rows.
        summary: aggregates a slice to a single value, given the sort key.
        across: computes the other slices' contribution, given the summary and a window over the slices.
        combine: merges the results of ``within`` and ``across`` into the final value.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def row_number() -> SlicedWindowFunction:
    """Return the 1-based row number within each group."""
    return SlicedWindowFunction(
        within=lambda row_window: F.row_number().over(row_window).cast("bigint"),
        summary=lambda _: count("*"),
        across=lambda row_count, slice_window: F.sum(row_count).over(
            _preceding_frame(slice_window)
        ),
        combine=_null_safe_add,
    )


def running_sum(value: Column | str) -> SlicedWindowFunction:
    """Return the group's cumulative sum up to and including the current row."""
    return SlicedWindowFunction(
        within=lambda row_window: F.sum(value).over(_running_frame(row_window)),
        summary=lambda _: F.sum(value),
        across=lambda subtotal, slice_window: F.sum(subtotal).over(
            _preceding_frame(slice_window)
        ),
        combine=_null_safe_add,
    )


def group_aggregate(
    agg_func: Callable[[Column | str], Column], value: Column | str
) -> SlicedWindowFunction:
    """Apply ``F.sum``, ``F.min`` or ``F.max`` over the entire group."""
    return SlicedWindowFunction(
        within=lambda row_window: agg_func(value).over(_unbounded_frame(row_window)),
        summary=lambda _: agg_func(value),
        across=lambda partial_agg, slice_window: agg_func(partial_agg).over(
            _unbounded_frame(slice_window)
        ),
        combine=lambda within, across: coalesce(across, within),
    )


def last_non_null(value: Column) -> SlicedWindowFunction:
    """Return the last non-null value up to and including the current row (forward fill)."""
    return SlicedWindowFunction(
        within=lambda row_window: last(value, ignorenulls=True).over(
            _running_frame(row_window)
        ),
        summary=lambda sort_key: max_by(value, when(value.isNotNull(), sort_key)),
        across=lambda last_value, slice_window: last(last_value, ignorenulls=True).over(
            _preceding_frame(slice_window)
        ),
        combine=coalesce,
    )


def previous_value(value: Column | str) -> SlicedWindowFunction:
    """Return the previous row's value (lag). ``value`` may be null only in a group's first and last rows."""
    return SlicedWindowFunction(
        within=lambda row_window: lag(value).over(row_window),
        summary=lambda sort_key: max_by(value, sort_key),
        across=lambda last_value, slice_window: lag(last_value).over(slice_window),
        combine=coalesce,
    )


def next_value(value: Column | str) -> SlicedWindowFunction:
    """Return the next row's value (lead). ``value`` may be null only in a group's first and last rows."""
    return SlicedWindowFunction(
        within=lambda row_window: lead(value).over(row_window),
        summary=lambda sort_key: min_by(value, sort_key),
        across=lambda first_value, slice_window: lead(first_value).over(slice_window),
        combine=coalesce,
    )


@dataclass(frozen=True)
class SlicedWindow:
    """A window partitioned by ``keys`` and sorted by ``order`` (ascending, nulls first) that slices skewed groups.

    Rows with equal sort keys always share a slice. If they may include many exact duplicates,
    call ``fold_copies`` before applying the window and ``unfold_copies`` after.

    Attributes:
        n_rows: the row count of the DataFrame that the window was fitted on.
        heavy_groups: the offset into ``cuts`` and the number of boundaries for each skewed group.
        cuts: all slice boundaries as one constant array. A join would copy the array onto every row.
    """

    keys: Sequence[str]
    order: Sequence[str]
    n_rows: int = field(default=0, kw_only=True)
    heavy_groups: DataFrame | None = None
    cuts: Column | None = None
    most_cuts: int = 0
    has_long_ties: bool = False

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_cols: Sequence[str],
        n_rows: int | None = None,
    ) -> SlicedWindow:
        """Choose slice boundaries by sampling ``df``. Pass ``n_rows`` if its row count is already known.

        Results do not depend on the boundaries, so ``df`` may be a cheaper DataFrame than the one the
        window is applied to, as long as its partition and sort keys have a similar distribution.
        """
        n_rows = df.count() if n_rows is None else n_rows
        sample_df = sample_for_slices(df, n_rows)
        if sample_df is None:
            return cls(keys, order_cols, n_rows=n_rows)
        sort_keys_df = sample_df.select(
            group_hash(keys).alias(GROUP_HASH_COL),
            _sort_key(order_cols).alias("position"),
        )
        sample_window = Window.partitionBy(GROUP_HASH_COL).orderBy("position")
        is_long_tie = col("position") == lag("position", SAMPLES_PER_SLICE).over(
            sample_window
        )
        skewed_groups_df = (
            sort_keys_df.withColumns(
                {"rank": F.row_number().over(sample_window), "repeats": is_long_tie}
            )
            .filter(col("rank") % SAMPLES_PER_SLICE == 0)
            .groupBy(GROUP_HASH_COL)
            .agg(
                sort_array(collect_list("position")).alias("cuts"),
                bool_or("repeats").alias("repeats"),
            )
        )
        skewed_groups = skewed_groups_df.toArrow()
        spark = df.sparkSession
        if not skewed_groups.num_rows:
            return cls(keys, order_cols, n_rows=n_rows)
        group_boundaries = skewed_groups["cuts"].combine_chunks()
        boundary_counts = group_boundaries.value_lengths()
        flat_boundaries = group_boundaries.flatten()
        offsets = pc.subtract(pc.cumulative_sum(boundary_counts), boundary_counts)
        index_df = spark.createDataFrame(
            pa.table(
                {
                    GROUP_HASH_COL: skewed_groups[GROUP_HASH_COL],
                    _FIRST_BOUNDARY_COL: offsets,
                    _NUM_BOUNDARIES_COL: boundary_counts,
                }
            )
        )
        boundaries_table = pa.table(
            {
                "cuts": pa.ListArray.from_arrays(
                    [0, len(flat_boundaries)], flat_boundaries
                )
            }
        )
        boundaries = spark.createDataFrame(
            boundaries_table, skewed_groups_df.select("cuts").schema
        ).scalar()
        return cls(
            keys,
            order_cols,
            index_df,
            boundaries,
            pc.max(boundary_counts).as_py(),
            any(skewed_groups["repeats"].to_pylist()),
            n_rows=n_rows,
        )

    @property
    def is_sliced(self) -> bool:
        """Whether any group is skewed. If so, ``apply`` reads its input twice, so stage expensive inputs first."""
        return self.heavy_groups is not None

    def apply(
        self, df: DataFrame, *steps: Mapping[str, SlicedWindowFunction]
    ) -> DataFrame:
        """Add a column for each window function in each step. A step may reference columns from earlier steps."""
        if not self.is_sliced:
            row_window = Window.partitionBy(*map(quoted, self.keys)).orderBy(
                *map(quoted, self.order)
            )
            for window_funcs in steps:
                df = df.withColumns(
                    {
                        name: func.within(row_window)
                        for name, func in window_funcs.items()
                    }
                )
            return df
        df = self._with_slice(df)
        for window_funcs in steps:
            df = self._apply_sliced(df, window_funcs)
        return df.drop(_SLICE_COL)

    def distinct(self, df: DataFrame) -> DataFrame:
        """Deduplicate rows. If no group is skewed, later steps on the same keys reuse the shuffle."""
        if self.has_long_ties:
            # This many duplicates need map-side aggregation before the shuffle.
            return df.distinct()
        return self._spread(df, df.columns if self.is_sliced else self.keys).distinct()

    def count_distinct(
        self, df: DataFrame, by: Sequence[str], output_col: str
    ) -> DataFrame:
        """Count each group's distinct rows per value of ``by``. Later steps on the same keys reuse the shuffle.

        Skewed groups are pre-aggregated per slice, so only their partial counts are shuffled to a single task.
        """
        group_cols = [quoted(key) for key in (*self.keys, *by)]
        if not self.is_sliced:
            return (
                self.distinct(df).groupBy(*group_cols).agg(count("*").alias(output_col))
            )
        sliced_df = self._spread(
            self._with_slice(df.distinct() if self.has_long_ties else df),
            [*self.keys, _SLICE_COL],
        )
        partial_counts_df = (
            sliced_df.distinct()
            .groupBy(*group_cols, _SLICE_COL)
            .agg(count("*").alias(output_col))
        )
        return (
            self._spread(partial_counts_df, self.keys)
            .groupBy(*group_cols)
            .agg(F.sum(column(output_col)).alias(output_col))
        )

    def fold_copies(self, df: DataFrame) -> DataFrame:
        """Add a ``copies`` count, collapsing duplicate rows if any run of ties is too large for a slice."""
        if self.has_long_ties:
            return df.groupBy(*map(quoted, df.columns)).agg(count("*").alias("copies"))
        return df.withColumn("copies", lit(1).cast("bigint"))

    def unfold_copies(self, df: DataFrame, row_number_col: str) -> DataFrame:
        """Undo ``fold_copies``, giving the duplicates consecutive numbers that end at the value of ``row_number_col``."""
        if not self.has_long_ties:
            return df.drop("copies")
        spark = df.sparkSession
        chunk_size = task_rows(spark)
        last_number = col(row_number_col)
        chunk_start = col("_start")
        chunks_df = df.withColumn(
            "_start",
            explode(
                sequence(last_number - col("copies") + 1, last_number, lit(chunk_size))
            ),
        )
        # Set the partition count explicitly, or AQE would coalesce the few collapsed rows into one partition.
        n_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))
        repartitioned_df = chunks_df.repartition(
            n_partitions, *map(quoted, self.keys), chunk_start
        )
        row_numbers = explode(
            sequence(chunk_start, least(chunk_start + chunk_size - 1, last_number))
        )
        return repartitioned_df.withColumn(row_number_col, row_numbers).drop(
            "copies", "_start"
        )

    def _spread(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Repartition by ``keys``, targeting at most ``task_rows`` rows per partition.

        AQE sizes partitions by compressed bytes, but the downstream aggregations hold one entry per row.
        """
        spark = df.sparkSession
        n_partitions = math.ceil(self.n_rows / task_rows(spark))
        if n_partitions <= 1:
            return df.repartition(*map(quoted, keys))
        return df.repartition(
            max(n_partitions, spark.sparkContext.defaultParallelism), *map(quoted, keys)
        )

    def _with_slice(self, df: DataFrame) -> DataFrame:
        """Add the slice index (boundaries at or before the row) by binary search. Non-skewed groups get null."""
        sort_key = col("_position")
        slice_index = col("_passed")
        search_df = df.join(
            broadcast(self.heavy_groups),
            group_hash(self.keys) == col(GROUP_HASH_COL),
            "left",
        )
        search_df = search_df.withColumns(
            {
                "_position": _sort_key(self.order),
                "_passed": when(isnotnull(_NUM_BOUNDARIES_COL), 0),
            }
        )
        for bit in reversed(range(self.most_cuts.bit_length())):
            candidate = slice_index.bitwiseOR(1 << bit)
            reaches_boundary = (candidate <= col(_NUM_BOUNDARIES_COL)) & (
                get(self.cuts, col(_FIRST_BOUNDARY_COL) + candidate - 1) <= sort_key
            )
            search_df = search_df.withColumn(
                "_passed", when(reaches_boundary, candidate).otherwise(slice_index)
            )
        # Each step references the previous one several times, so the search must never be inlined into a filter or join.
        return with_columns_evaluated_once(search_df, **{_SLICE_COL: slice_index}).drop(
            GROUP_HASH_COL,
            _FIRST_BOUNDARY_COL,
            _NUM_BOUNDARIES_COL,
            "_position",
            "_passed",
        )

    def _apply_sliced(
        self, df: DataFrame, window_funcs: Mapping[str, SlicedWindowFunction]
    ) -> DataFrame:
        keys = [quoted(key) for key in self.keys]
        slice_key = struct(*keys, _SLICE_COL)
        slice_window = Window.partitionBy(*keys).orderBy(_SLICE_COL)
        cross_slice_df = (
            df.filter(col(_SLICE_COL).isNotNull())
            .groupBy(*keys, _SLICE_COL)
            .agg(
                *[
                    func.summary(_sort_key(self.order)).alias(name)
                    for name, func in window_funcs.items()
                ]
            )
            .select(
                slice_key.alias("_slice_key"),
                struct(
                    *[
                        func.across(column(name), slice_window).alias(name)
                        for name, func in window_funcs.items()
                    ]
                ).alias("_across"),
            )
        )
        row_window = Window.partitionBy(*keys, _SLICE_COL).orderBy(
            *map(quoted, self.order)
        )
        return (
            df.withColumns(
                {name: func.within(row_window) for name, func in window_funcs.items()}
            )
            .join(broadcast(cross_slice_df), slice_key == col("_slice_key"), "left")
            .withColumns(
                {
                    name: func.combine(column(name), col("_across")[name])
                    for name, func in window_funcs.items()
                }
            )
            .drop("_slice_key", "_across")
        )


def _sort_key(order_cols: Sequence[str]) -> Column:
    return struct(*map(quoted, order_cols))


def _null_safe_add(within: Column, across: Column) -> Column:
    return coalesce(within + across, within, across)


def _running_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
