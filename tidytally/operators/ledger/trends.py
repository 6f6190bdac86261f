"""Spending trends over time and comparisons across ledgers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, first, isnotnull, lit, unix_date, when

from tidytally.functions.dates import format_month, month_index, truncate_to_month
from tidytally.functions.money import money_sum, coalesce_zero
from tidytally.operators.ledger.totals import monthly_totals
from tidytally.operators.skew.windows import (
    SlicedWindow,
    last_non_null,
    previous_value,
    row_number,
    group_aggregate,
)
from tidytally.schemas import BUDGET_KEY, MONEY_TOTAL, NO_DESCRIPTION
from tidytally.sources.scratch import stage_with_count


def has_description() -> Column:
    """Return whether the description is neither empty nor the ``NO_DESCRIPTION`` placeholder."""
    return ~col("description").isin("", NO_DESCRIPTION)


def month_over_month(expenses: DataFrame) -> DataFrame:
    """Compare each monthly category total with the totals one and twelve calendar months earlier."""
    month_window = Window.partitionBy(BUDGET_KEY).orderBy("month_no")

    def get_lagged_total(months: int) -> Column:
        return coalesce_zero(
            first("total").over(month_window.rangeBetween(-months, -months))
        )

    previous_total = col("previous_total")
    ratio = when(
        previous_total > 0,
        col("difference").cast("double") / previous_total.cast("double"),
    )
    return (
        monthly_totals(expenses)
        .withColumn("month_no", month_index("month"))
        .select(
            "ledger_id",
            format_month().alias("month"),
            "category",
            "total",
            get_lagged_total(1).alias("previous_total"),
            get_lagged_total(12).alias("year_ago_total"),
        )
        .withColumn("difference", (col("total") - previous_total).cast(MONEY_TOTAL))
        .withColumn("change_ratio", ratio)
    )


def daily_spend(expenses: DataFrame) -> DataFrame:
    """Return each ledger's daily, month-to-date and rolling 30-calendar-day spend."""
    daily_totals = (
        expenses.filter(isnotnull("expense_date"))
        .groupBy("ledger_id", "expense_date")
        .agg(money_sum().alias("spent"))
        .withColumns(
            {"day_no": unix_date("expense_date"), "month": truncate_to_month()}
        )
    )
    rolling_window = (
        Window.partitionBy("ledger_id").orderBy("day_no").rangeBetween(-29, 0)
    )
    mtd_window = (
        Window.partitionBy("ledger_id", "month")
        .orderBy("day_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Apply the window partitioned by ledger first, so the one partitioned by ledger and month reuses its shuffle.
    return (
        daily_totals.withColumn(
            "last_30_days", F.sum("spent").over(rolling_window).cast(MONEY_TOTAL)
        )
        .withColumn("month_to_date", F.sum("spent").over(mtd_window).cast(MONEY_TOTAL))
        .select("ledger_id", "expense_date", "spent", "month_to_date", "last_30_days")
    )


def spend_against_peers(expenses: DataFrame) -> DataFrame:
    """Return each monthly category total with its rank and the exact median across all ledgers.

    A peer group grows with the number of ledgers, so it is ranked with a sliced window and its
    median is computed from the middle rows.
    """
    total = col("total")
    row_num = col("place")
    n_peers = col("n_peers")
    totals, n_rows = stage_with_count(monthly_totals(expenses).drop("n_expenses"))
    totals = totals.withColumn("largest_first", -total)
    # An odd-sized group has a single middle row, so count it twice.
    midpoint_distance = F.abs(2 * row_num - n_peers - 1)
    median_term = when(midpoint_distance == 0, total + total).when(
        midpoint_distance == 1, total
    )
    ranked = SlicedWindow.fit(
        totals, ["month", "category"], ["largest_first", "ledger_id"], n_rows
    ).apply(
        totals,
        {
            "place": row_number(),
            "n_peers": group_aggregate(F.sum, lit(1)),
            "total_above": previous_value(total),
        },
        {
            "spend_rank": last_non_null(
                when(~total.eqNullSafe(col("total_above")), row_num)
            ),
            "twice_median": group_aggregate(F.sum, median_term),
        },
    )
    median = (col("twice_median").cast("double") / 2).alias("peer_median")
    return ranked.select(
        "ledger_id",
        format_month().alias("month"),
        "category",
        total,
        n_peers,
        median,
        "spend_rank",
    )


def recurring_expenses(expenses: DataFrame, min_months: int = 3) -> DataFrame:
    """Detect bills and subscriptions: runs of consecutive months with the same description and amount."""
    charge_key = ["ledger_id", "description", "amount"]
    eligible = expenses.filter(
        isnotnull("expense_date") & (col("amount") > 0) & has_description()
    )
    monthly_counts = SlicedWindow.fit(
        eligible, charge_key, ["expense_id"], expenses.count()
    ).count_distinct(
        eligible.select(*charge_key, "expense_id", truncate_to_month().alias("month")),
        ["month"],
        "n_expenses",
    )
    # Gaps and islands: month index minus row number is constant across consecutive months.
    island_id = month_index("month") - F.row_number().over(
        Window.partitionBy(charge_key).orderBy("month")
    )
    return (
        monthly_counts.withColumn("run", island_id)
        .groupBy(*charge_key, "run")
        .agg(
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            count("*").cast("int").alias("n_months"),
            F.sum("n_expenses").alias("n_expenses"),
        )
        .filter(col("n_months") >= min_months)
        .withColumns(
            {name: format_month(name) for name in ("first_month", "last_month")}
        )
        .drop("run")
    )
