"""Ledger listings and summaries. Duplicate rows are all counted, and strings are compared exactly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    desc_nulls_last,
    inline,
    isnotnull,
    isnull,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from tidytally.functions.columns import all_not_null
from tidytally.functions.dates import format_date, format_month, truncate_to_month
from tidytally.functions.money import (
    amount_times_copies,
    format_money,
    money_sum,
    coalesce_zero,
)
from tidytally.operators.ledger.totals import monthly_totals
from tidytally.operators.skew.windows import SlicedWindow, running_sum, group_aggregate
from tidytally.schemas import (
    CATEGORIES,
    EXPENSE_COLUMNS,
    EXPENSE_VALUES,
    MONEY_TOTAL,
    TOTAL_LABEL,
)

TOP_COUNT = 5


def format_for_display(expenses: DataFrame) -> DataFrame:
    """Replace the date and amount with ``date_text`` and ``amount_text``, preserving column order."""
    formatted_cols = {
        "expense_date": format_date(col("expense_date")).alias("date_text"),
        "amount": format_money(col("amount")).alias("amount_text"),
    }
    return expenses.select(
        *[formatted_cols.get(name, name) for name in expenses.columns]
    )


def list_expenses(expenses: DataFrame) -> DataFrame:
    """Return every expense formatted for display, numbered by id within its ledger, with the ledger total."""
    window = SlicedWindow.fit(expenses, ["ledger_id"], ["expense_id"])
    lines = window.apply(
        window.fold_copies(expenses),
        {
            "line_no": running_sum("copies"),
            "total": group_aggregate(F.sum, amount_times_copies()),
        },
    )
    total_text = format_money(coalesce_zero("total")).alias("total_text")
    expanded = window.unfold_copies(lines, "line_no")
    return format_for_display(
        expanded.select(
            "ledger_id", "line_no", "expense_id", *EXPENSE_VALUES, total_text
        )
    )


def ledger_totals(expenses: DataFrame, budgets: DataFrame) -> DataFrame:
    """Return the expense count, total spend and next id of every ledger that has an expense or a budget."""
    combined = expenses.unionByName(
        budgets.select("ledger_id"), allowMissingColumns=True
    )
    return combined.groupBy("ledger_id").agg(
        F.count("expense_id").alias("n_expenses"),
        money_sum().alias("total_spend"),
        (coalesce(F.max("expense_id"), lit(0)) + 1).alias("next_id"),
    )


def monthly_summary(expenses: DataFrame) -> DataFrame:
    """Return category totals per ledger and month, ranked in descending order and followed by the month's total."""
    month_window = Window.partitionBy("ledger_id", "month").orderBy(
        desc("total"), "category"
    )
    ranked = monthly_totals(expenses).withColumns(
        {
            "place": row_number().over(month_window),
            "is_last": isnull(lead("category").over(month_window)),
            "so_far": F.sum("total")
            .over(month_window.rowsBetween(Window.unboundedPreceding, 0))
            .cast(MONEY_TOTAL),
        }
    )

    def build_line(
        line_no: Column, category: Column, total: Column, is_total: bool
    ) -> Column:
        return struct(
            line_no.alias("line_no"),
            category.alias("category"),
            total.alias("total"),
            lit(is_total).alias("is_total"),
        )

    # Emit the total line from the last category row to avoid a second aggregation.
    category_line = build_line(col("place"), col("category"), col("total"), False)
    total_line = build_line(col("place") + 1, lit(TOTAL_LABEL), col("so_far"), True)
    lines = when(col("is_last"), array(category_line, total_line)).otherwise(
        array(category_line)
    )
    return ranked.select("ledger_id", format_month().alias("month"), inline(lines))


def overall_monthly_summary(expenses: DataFrame) -> DataFrame:
    """Return category and month totals across all ledgers, with the number of contributing ledgers."""
    per_ledger = (
        expenses.filter(all_not_null("expense_date", "category"))
        .withColumn("month", truncate_to_month())
        .groupingSets(
            [["ledger_id", "month", "category"], ["ledger_id", "month"]],
            "ledger_id",
            "month",
            "category",
        )
        .agg(F.sum("amount").alias("amount"), F.count("*").alias("n_expenses"))
    )
    overall = per_ledger.groupBy("month", "category").agg(
        money_sum().alias("total"),
        F.sum("n_expenses").alias("n_expenses"),
        F.count("*").alias("n_ledgers"),
    )
    return overall.select(
        format_month().alias("month"),
        coalesce("category", lit(TOTAL_LABEL)).alias("category"),
        isnull("category").alias("is_total"),
        "total",
        "n_expenses",
        "n_ledgers",
    )


def monthly_category_matrix(
    expenses: DataFrame, categories: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Pivot spend by category per ledger and month; null and unknown categories go to ``unlisted``."""
    category = col("category")
    amount = col("amount")
    return (
        expenses.filter(isnotnull("expense_date"))
        .groupBy("ledger_id", truncate_to_month().alias("month"))
        .agg(
            *[
                money_sum(when(category == name, amount)).alias(name.lower())
                for name in categories
            ],
            money_sum(
                when(category.isNull() | ~category.isin(*categories), amount)
            ).alias("unlisted"),
            money_sum().alias("total"),
        )
        .withColumn("month", format_month())
    )


def top_expenses(expenses: DataFrame, count: int = TOP_COUNT) -> DataFrame:
    """Return each ledger's largest expenses, breaking ties by ascending id and sorting null amounts last.

    Spark also applies the limit before the shuffle, so a task writes at most ``count`` rows per ledger.
    """
    rank_window = Window.partitionBy("ledger_id").orderBy(
        desc_nulls_last("amount"), "expense_id"
    )
    ranked = expenses.withColumn("place", row_number().over(rank_window))
    return ranked.filter(col("place") <= count).select(
        "ledger_id", "place", "expense_id", *EXPENSE_VALUES
    )


def top_expenses_overall(expenses: DataFrame, count: int = TOP_COUNT) -> DataFrame:
    """Return the largest expenses across all ledgers, using a bounded heap per task instead of a full sort."""
    sort_order = [desc_nulls_last("amount"), "ledger_id", "expense_id"]
    row_num = row_number().over(Window.orderBy(*sort_order))
    return (
        expenses.orderBy(*sort_order)
        .limit(count)
        .select(row_num.alias("place"), *EXPENSE_COLUMNS)
    )
