"""Test that skew-aware operators spread hot keys across partitions and match the standard Spark operators."""

import random
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lag,
    last,
    lead,
    row_number,
    spark_partition_id,
    when,
)

from tests.helpers import collect_sorted_rows, table
from tidytally.operators.ledger import audits, trends
from tidytally.operators.skew import windows
from tidytally.operators.skew.joins import lookup_join, salted_join
from tidytally.operators.skew.probe import MAX_SLICES
from tidytally.operators.skew.windows import SlicedWindow
from tidytally.session import TASK_ROWS_KEY, temporary_settings
from tidytally.sources.scratch import stage

N_ROWS = 60_000


@pytest.fixture
def many_small_tasks(spark):
    conf = {
        TASK_ROWS_KEY: 2_000,
        "spark.sql.shuffle.partitions": 24,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with temporary_settings(spark, conf):
        yield


@pytest.fixture
def one_shuffle_partition(spark):
    with temporary_settings(
        spark, {TASK_ROWS_KEY: 2_000, "spark.sql.shuffle.partitions": 1}
    ):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows have key 0."""
    return spark.range(N_ROWS, numPartitions=12).withColumn(
        "key", expr("if(id % 3 = 0, 0, id % 1000)")
    )


def max_partition_fraction(df):
    partition_sizes = (
        df.groupBy(spark_partition_id())
        .agg(count("*"), F.max(F.hash(*df.columns)))
        .collect()
    )
    return max(size for _, size, _ in partition_sizes) / N_ROWS


def create_rent_expenses(spark, ledger_id_expr, expense_id_expr, month_offset_expr):
    """Generate and stage rent expenses from three SQL expressions over ``id``. Month offsets start at January 2026."""
    expenses = spark.range(N_ROWS, numPartitions=4).selectExpr(
        f"bigint({ledger_id_expr}) AS ledger_id",
        f"bigint({expense_id_expr}) AS expense_id",
        f"add_months(DATE '2026-01-05', int({month_offset_expr})) AS expense_date",
        "'Other' AS category",
        "'Rent' AS description",
        "CAST(9 AS decimal(18,2)) AS amount",
    )
    return stage(expenses)


def max_partition_rows(df):
    return max(
        Counter(
            row.task for row in df.withColumn("task", spark_partition_id()).collect()
        ).values()
    )


@pytest.mark.parametrize("keys", [["a", "b"], []])
def test_sliced_window_matches_standard_window(spark, as_if_large, keys):
    rng = random.Random(0)
    rows = [
        (
            rng.choice([None, "x", "x", f"light {index}"]),
            rng.choice([None, "x"]),
            rng.choice([None, -(2**62), 0, 5]),
            index,
            rng.choice([None] * 6 + [rng.randrange(-9, 9)]),
        )
        for index in range(300)
    ]
    df = table(spark, "a string, b string, major bigint, minor int, value int", rows)
    value = col("value")
    ordered_window = Window.partitionBy(keys).orderBy("major", "minor")
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cases = {
        "number": (windows.row_number(), row_number().over(ordered_window)),
        "so_far": (windows.running_sum(value), F.sum(value).over(ordered_window)),
        "total": (
            windows.group_aggregate(F.sum, value),
            F.sum(value).over(unbounded_window),
        ),
        "least": (
            windows.group_aggregate(F.min, value),
            F.min(value).over(unbounded_window),
        ),
        "latest": (
            windows.last_non_null(value),
            last(value, ignorenulls=True).over(ordered_window),
        ),
        "previous": (
            windows.previous_value("minor"),
            lag("minor").over(ordered_window),
        ),
        "next": (windows.next_value("minor"), lead("minor").over(ordered_window)),
    }
    window = SlicedWindow.fit(df, keys, ["major", "minor"])

    sliced_df = window.apply(df, {name: pair[0] for name, pair in cases.items()})

    assert window.most_cuts > 1
    assert collect_sorted_rows(sliced_df) == collect_sorted_rows(
        df.withColumns({name: pair[1] for name, pair in cases.items()})
    )


def test_row_number_spreads_hot_key_across_partitions(skewed, many_small_tasks):
    numbered_df = SlicedWindow.fit(skewed, ["key"], ["id"]).apply(
        skewed, {"number": windows.row_number()}
    )
    assert max_partition_fraction(numbered_df) < 0.1


def test_plan_stays_small_with_max_slice_boundaries(skewed, many_small_tasks):
    window = SlicedWindow.fit(skewed, ["key"], ["id"])

    def add_row_numbers(max_boundaries):
        return replace(window, most_cuts=max_boundaries).apply(
            skewed, {"number": windows.row_number()}
        )

    def get_plan_size(max_boundaries):
        return len(
            add_row_numbers(max_boundaries)
            ._jdf.queryExecution()
            .optimizedPlan()
            .toString()
        )

    assert get_plan_size(2**6) < 2 * get_plan_size(2**3)
    assert (
        add_row_numbers(MAX_SLICES).filter("key = 0").agg(F.max("number")).first()[0]
        == skewed.filter("key = 0").count()
    )


def test_slice_boundaries_use_scalar_subquery_instead_of_joined_array(
    skewed, many_small_tasks
):
    window = SlicedWindow.fit(skewed, ["key"], ["id"])
    plan = (
        window.apply(skewed, {"number": windows.row_number()})
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert [dtype for _, dtype in window.heavy_groups.dtypes] == [
        "bigint",
        "int",
        "int",
    ]
    assert "scalar-subquery" in plan


def test_small_groups_are_not_sliced(spark, many_small_tasks):
    assert not SlicedWindow.fit(
        spark.range(N_ROWS).withColumn("key", col("id") % 5000), ["key"], ["id"]
    ).is_sliced


def test_hot_key_duplicates_are_numbered_across_partitions(skewed, many_small_tasks):
    duplicates_df = skewed.withColumn(
        "id", when(col("key") == 0, 7).otherwise(col("id"))
    )
    window = SlicedWindow.fit(duplicates_df, ["key"], ["id"])

    collapsed_df = window.apply(
        window.fold_copies(duplicates_df), {"number": windows.running_sum("copies")}
    )
    numbered_df = window.unfold_copies(collapsed_df, "number")

    assert max_partition_fraction(numbered_df) < 0.15
    expected_df = duplicates_df.withColumn(
        "number", row_number().over(Window.partitionBy("key").orderBy("id"))
    )
    assert collect_sorted_rows(numbered_df) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_spreads_hot_key_across_partitions(
    spark, skewed, many_small_tasks, how
):
    lookup_df = spark.range(900).select(
        col("id").alias("key"), (col("id") * 2).alias("twice")
    )
    joined_df = salted_join(skewed, lookup_df, ["key"], how)
    assert max_partition_fraction(joined_df) < 0.1
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_keeps_duplicates_distributed_when_too_large_to_broadcast(
    spark, skewed, many_small_tasks, how
):
    duplicates_df = skewed.select("key")
    first_key = 1 if how == "left_anti" else 0
    lookup_df = spark.range(first_key, 900).select(
        col("id").alias("key"), (col("id") * 2).alias("twice")
    )
    joined_df = lookup_join(duplicates_df, lookup_df, ["key"], how, right_rows=10**9)
    assert max_partition_fraction(joined_df) < 0.1
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        duplicates_df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize(
    "n_heavy_ids",
    [0, 3, N_ROWS],
    ids=["no heavy charge", "many copies", "many expenses"],
)
def test_recurring_expense_detection_bounds_partition_size(
    spark, one_shuffle_partition, n_heavy_ids
):
    expenses = create_rent_expenses(spark, "id div 6", "id % 3", "id % 3")
    expected = [
        (ledger_id, "Rent", 9, "2026-01", "2026-03", 3, 3)
        for ledger_id in range(N_ROWS // 6)
    ]
    if n_heavy_ids:
        expenses = expenses.union(
            create_rent_expenses(spark, "-1", f"id % {n_heavy_ids}", "id % 3")
        )
        expected.insert(0, (-1, "Rent", 9, "2026-01", "2026-03", 3, n_heavy_ids))

    recurring_df = trends.recurring_expenses(expenses)

    assert 6 * max_partition_rows(recurring_df) < 3_000
    assert collect_sorted_rows(recurring_df) == expected


def test_duplicate_expense_detection_bounds_partition_size(
    spark, one_shuffle_partition
):
    duplicates_df = audits.find_duplicate_expenses(
        create_rent_expenses(spark, "id div 6", "id % 2", "0")
    )
    assert 6 * max_partition_rows(duplicates_df) < 3_000
    assert collect_sorted_rows(duplicates_df) == [
        (ledger_id, 1, 0, 2, 9) for ledger_id in range(N_ROWS // 6)
    ]
