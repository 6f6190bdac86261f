"""Data quality checks for stored expenses: validation, duplicates, outliers and reconciliation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    first,
    isnotnull,
    isnull,
    lit,
    max_by,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from tidytally.functions.columns import all_not_null
from tidytally.functions.parsing import stripped
from tidytally.functions.rounding import round_half_even
from tidytally.operators.ledger.edits import filter_by_ledgers
from tidytally.operators.skew.joins import salted_join
from tidytally.operators.skew.windows import SlicedWindow, group_aggregate
from tidytally.schemas import (
    BUDGET_KEY,
    CATEGORIES,
    EXPENSE_COLUMNS,
    EXPENSE_KEY,
    EXPENSE_VALUES,
)


def quality_report(
    expenses: DataFrame, categories: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Count the stored rows that violate each validation rule, per ledger. The rules are not enforced on load."""
    violations = {
        "no_date": isnull("expense_date"),
        "no_category": isnull("category"),
        "no_amount": isnull("amount"),
        "unknown_category": ~col("category").isin(*categories),
        "non_positive_amount": col("amount") <= 0,
        "blank_description": stripped("description") == "",
    }
    return expenses.groupBy("ledger_id").agg(
        count("*").alias("n_rows"),
        (count("*") - count_distinct("expense_id")).alias("n_copies"),
        *[count_if(is_invalid).alias(name) for name, is_invalid in violations.items()],
    )


def find_duplicate_expenses(expenses: DataFrame) -> DataFrame:
    """Return expenses whose values all match an expense with a lower id in the same ledger."""
    dedup_key = ["ledger_id", *EXPENSE_VALUES]
    window = SlicedWindow.fit(expenses, dedup_key, ["expense_id"])
    grouped = window.apply(
        window.distinct(expenses.select(EXPENSE_COLUMNS)),
        {
            "first_id": group_aggregate(F.min, "expense_id"),
            "n_entries": group_aggregate(F.sum, lit(1)),
        },
    )
    duplicates = grouped.filter(col("expense_id") > col("first_id"))
    return duplicates.select(*EXPENSE_KEY, "first_id", "n_entries", "amount")


def unusual_expenses(expenses: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Return expenses more than ``threshold`` sample standard deviations above their ledger's category mean."""
    required_cols = [*EXPENSE_KEY, "category", "amount"]
    deduplicated = (
        expenses.filter(all_not_null(*required_cols)).select(required_cols).distinct()
    )
    amount = col("amount").cast("double")
    group_stats = deduplicated.groupBy(BUDGET_KEY).agg(
        count("*").alias("group_size"),
        avg(amount).alias("mean"),
        when(F.min(amount) < F.max(amount), stddev_samp(amount)).alias("deviation"),
        F.max(amount).alias("largest"),
    )
    z_score, max_z_score = (
        round_half_even(try_divide(value - col("mean"), "deviation"), 6)
        for value in (amount, col("largest"))
    )
    return (
        salted_join(
            deduplicated,
            group_stats.filter(max_z_score > threshold),
            BUDGET_KEY,
            like=expenses,
        )
        .select(
            *EXPENSE_KEY, "category", "amount", "group_size", z_score.alias("z_score")
        )
        .filter(col("z_score") > threshold)
    )


def reconcile(
    expenses: DataFrame, file_records: DataFrame, ledgers: DataFrame
) -> DataFrame:
    """Return the differences between stored expenses and ``file_records`` for the given ``ledgers``.

    If a file repeats an id, its last record is used. Empty strings are treated as null, since CSV
    cannot distinguish them.
    """
    values = struct(*EXPENSE_VALUES)
    file_expenses = file_records.filter(isnotnull("expense_id")).select(
        *EXPENSE_KEY, "record_no", values.alias("in_file")
    )
    stored_expenses = (
        filter_by_ledgers(expenses, ledgers, ledgers.count())
        .replace("", None, ["category", "description"])
        .select(*EXPENSE_KEY, values.alias("stored"))
    )
    file_row = col("in_file")
    stored_row = col("stored")
    unmatched_status = when(stored_row.isNull(), "only_in_file").when(
        file_row.isNull(), "only_stored"
    )
    changed_cols = [
        when(~file_row[name].eqNullSafe(stored_row[name]), name)
        for name in EXPENSE_VALUES
    ]
    # A single aggregation deduplicates both sides and matches them by key.
    return (
        file_expenses.unionByName(stored_expenses, allowMissingColumns=True)
        .groupBy(EXPENSE_KEY)
        .agg(
            max_by(file_row, "record_no").alias("in_file"),
            first(stored_row, ignorenulls=True).alias("stored"),
        )
        .filter(~file_row.eqNullSafe(stored_row))
        .select(
            *EXPENSE_KEY,
            coalesce(unmatched_status, lit("changed")).alias("difference"),
            when(unmatched_status.isNull(), concat_ws(",", *changed_cols)).alias(
                "changed_columns"
            ),
        )
    )
