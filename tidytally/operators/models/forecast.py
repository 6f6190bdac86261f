"""Forecast next month's spend per budget."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    expr,
    get,
    greatest,
    lit,
    sort_array,
    transform,
)

from tidytally.functions.dates import month_end, month_index
from tidytally.functions.money import coalesce_zero
from tidytally.schemas import BUDGET_KEY

# Additive smoothing for both expense counts in the trend ratio, so small counts do not produce a spurious trend.
_DAMPING = 30


def forecast_spend(
    expenses: DataFrame, budgets: DataFrame, month: date, lookback_months: int = 6
) -> DataFrame:
    """Return a ``forecast`` for the month containing ``month``, with ``last_month`` and ``actual`` spend.

    The baseline is the median spend over the months in the lookback window in which the ledger was
    active: a median minimizes absolute error and is robust to mistyped amounts. It would lag behind
    a growing ledger, so it is scaled by the smoothed ratio of last month's expense count to the median count.
    """
    start_date = add_months(lit(month.replace(day=1)), -lookback_months)
    recent = expenses.filter(
        col("expense_date").between(start_date, month_end(month))
    ).withColumn("months_ago", month_index(lit(month)) - month_index("expense_date"))

    def aggregate_by_month(agg_sql: str) -> Column:
        return array(
            *[
                expr(f"{agg_sql} FILTER (WHERE months_ago = {lag})")
                for lag in range(lookback_months + 1)
            ]
        )

    def get_sorted_active_history(array_col: str) -> Column:
        active_values = F.filter(
            array_col, lambda _, lag: (lag > 0) & (get("ledger_counts", lag) > 0)
        )
        return sort_array(
            transform(active_values, lambda value: coalesce_zero(value, "double"))
        )

    counts = aggregate_by_month("count(*)")
    spend = recent.groupBy(BUDGET_KEY).agg(
        aggregate_by_month("sum(amount)").alias("sums"), counts.alias("counts")
    )
    activity = recent.groupBy("ledger_id").agg(counts.alias("ledger_counts"))
    trend = (col("counts")[1] + _DAMPING) / (_median("past_counts") + _DAMPING)
    return (
        budgets.join(spend, BUDGET_KEY, "left")
        .join(activity, "ledger_id", "left")
        .withColumns(
            {
                "past_sums": get_sorted_active_history("sums"),
                "past_counts": get_sorted_active_history("counts"),
            }
        )
        .select(
            *BUDGET_KEY,
            coalesce_zero(col("sums")[1]).alias("last_month"),
            coalesce_zero(col("sums")[0]).alias("actual"),
            greatest(_median("past_sums") * trend, lit(0.0)).alias("forecast"),
        )
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return the total absolute error of the forecast and of the last-month and zero baselines."""
    predictions = {
        "forecast_error": col("forecast"),
        "last_month_error": col("last_month"),
        "zero_error": lit(0),
    }
    errors = {
        name: F.abs(prediction - col("actual").cast("double"))
        for name, prediction in predictions.items()
    }
    return forecasts.agg(
        *[
            coalesce_zero(F.sum(error), "double").alias(name)
            for name, error in errors.items()
        ]
    )


def _median(sorted_values: str) -> Column:
    size = F.size(sorted_values)
    return (
        get(sorted_values, ((size - 1) / 2).cast("int"))
        + get(sorted_values, (size / 2).cast("int"))
    ) / 2
