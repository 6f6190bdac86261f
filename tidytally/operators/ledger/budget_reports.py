"""Budget vs. actual reports. A null limit is treated as 0, and spend equal to the limit is within budget.

Monthly reports aggregate expenses before joining them to budgets, so window partition size depends
on the number of calendar months rather than the number of expenses.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lag,
    lit,
    min_by,
    sequence,
    struct,
    when,
)

from tidytally.functions.columns import all_not_null
from tidytally.functions.dates import (
    format_month,
    in_month,
    month_end,
    month_index,
    truncate_to_month,
)
from tidytally.functions.money import amount_times_copies, money_sum, coalesce_zero
from tidytally.operators.ledger.budgets import limit_versions
from tidytally.operators.ledger.totals import monthly_totals
from tidytally.operators.skew.joins import salted_join
from tidytally.operators.skew.windows import SlicedWindow, last_non_null, running_sum
from tidytally.schemas import BUDGET_COLUMNS, BUDGET_KEY, MONEY, MONEY_TOTAL, MONTH_KEY
from tidytally.sources.scratch import stage_with_count


def budget_check(expenses: DataFrame, budgets: DataFrame, today: date) -> DataFrame:
    """Return each budget's limit, spend, remaining amount and status for the full month containing ``today``."""
    spend = _spend_in_month(expenses, today)
    return (
        _select_limits(budgets)
        .join(spend, BUDGET_KEY, "left")
        .select(*BUDGET_COLUMNS, *_balance_columns())
    )


def unbudgeted_spend(expenses: DataFrame, budgets: DataFrame, today: date) -> DataFrame:
    """Return the current month's spend in categories with no budget, which ``budget_check`` excludes."""
    spend = _spend_in_month(expenses, today)
    budget_counts = budgets.groupBy("ledger_id").agg(count("*").alias("n_budgets"))
    return (
        spend.join(budgets, BUDGET_KEY, "left_anti")
        .join(budget_counts, "ledger_id", "left")
        .select(
            *BUDGET_KEY,
            "n_expenses",
            col("total").alias("spent"),
            isnotnull("n_budgets").alias("has_budgets"),
        )
    )


def budgeted_totals(totals: DataFrame, budgets: DataFrame) -> DataFrame:
    """Inner join ``monthly_totals`` rows to their budgets and add the amount over the limit as ``over_by``."""
    over_by = (col("total") - col("monthly_limit")).cast(MONEY_TOTAL)
    return totals.join(_select_limits(budgets), BUDGET_KEY).withColumn(
        "over_by", over_by
    )


def budget_history(expenses: DataFrame, budgets: DataFrame) -> DataFrame:
    """Return the budget check for each month in which the ledger has an expense.

    ``months_over`` is the number of consecutive over-budget calendar months ending at the row's month.
    """
    spend = monthly_totals(expenses, keep_uncategorized=True)
    active_months = (
        expenses.filter(isnotnull("expense_date"))
        .select("ledger_id", truncate_to_month().alias("month"))
        .distinct()
    )
    balances = (
        _select_limits(budgets)
        .join(active_months, "ledger_id")
        .join(spend, MONTH_KEY, "left")
        .select(*BUDGET_KEY, "month", "monthly_limit", *_balance_columns())
    )
    window = Window.partitionBy(BUDGET_KEY).orderBy("month")
    over_budget_month = when(col("remaining") < 0, month_index("month"))
    is_run_start = (
        ~lag(over_budget_month).over(window).eqNullSafe(over_budget_month - 1)
    )
    run_length = over_budget_month - F.max("run_start").over(window) + 1
    return (
        balances.withColumn("run_start", when(is_run_start, over_budget_month))
        .withColumn("months_over", coalesce(run_length, lit(0)))
        .withColumn("month", format_month())
        .drop("run_start")
    )


def budget_rollover(expenses: DataFrame, budgets: DataFrame, today: date) -> DataFrame:
    """Return rollover balances for every month from a ledger's first month through the month of ``today``.

    Unspent budget carries over but deficits do not: ``max(0, carry + limit - spent)``. The closed form
    of this recurrence avoids iteration: it is the running balance minus its running minimum (at most 0).
    """
    expenses_to_date = expenses.filter(col("expense_date") <= month_end(today))
    first_months = expenses_to_date.groupBy("ledger_id").agg(
        truncate_to_month(F.min("expense_date")).alias("first_month")
    )
    n_months = month_index(lit(today)) - month_index("first_month")
    monthly_balances = (
        _select_limits(budgets)
        .join(first_months, "ledger_id")
        .withColumn("months_in", explode(sequence(lit(0), n_months)))
        .withColumn("month", add_months("first_month", "months_in"))
        .join(monthly_totals(expenses_to_date), MONTH_KEY, "left")
        .withColumn("spent", coalesce_zero("total"))
        .withColumn("saved", col("monthly_limit") - col("spent"))
    )
    running_window = (
        Window.partitionBy(BUDGET_KEY)
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        monthly_balances.withColumn(
            "opening", F.sum("saved").over(running_window) - col("saved")
        )
        .withColumn(
            "carried_in",
            (col("opening") - F.min("opening").over(running_window)).cast(MONEY_TOTAL),
        )
        .withColumn("remaining", (col("carried_in") + col("saved")).cast(MONEY_TOTAL))
        .select(
            *BUDGET_KEY,
            format_month().alias("month"),
            "carried_in",
            "spent",
            "remaining",
        )
        .withColumn("status", _budget_status(col("remaining")))
    )


def first_breaches(expenses: DataFrame, budgets: DataFrame) -> DataFrame:
    """Return the first expense, by date and then id, at which each budget exceeded its limit in each month."""
    row_count = expenses.count()
    order = ["expense_date", "expense_id"]
    required_cols = [*BUDGET_KEY, *order, "amount"]
    valid = expenses.filter(all_not_null(*required_cols)).select(
        *required_cols, truncate_to_month().alias("month")
    )
    window = SlicedWindow.fit(valid, MONTH_KEY, order, row_count)
    budgeted = salted_join(
        window.fold_copies(valid),
        _select_limits(budgets),
        BUDGET_KEY,
        like=valid,
        rows=row_count,
    )

    amount = col("amount")
    limit = col("monthly_limit")
    spent_before = col("before")
    # Duplicate rows accumulate one at a time, so the limit may be exceeded partway through a group of them.
    spent_at_breach = when(spent_before + amount > limit, spent_before + amount).when(
        col("after") > limit, limit - (limit - spent_before) % amount + amount
    )
    sort_key = struct(*order, when(amount > 0, spent_before).otherwise(-spent_before))
    return (
        window.apply(budgeted, {"after": running_sum(amount_times_copies())})
        .withColumn("before", col("after") - amount_times_copies())
        .withColumn("spent_so_far", spent_at_breach.cast(MONEY_TOTAL))
        .filter(isnotnull("spent_so_far"))
        .groupBy(MONTH_KEY)
        .agg(
            min_by(
                struct(limit, "expense_id", "expense_date", "spent_so_far"), sort_key
            ).alias("breach")
        )
        .select(*BUDGET_KEY, format_month().alias("month"), "breach.*")
    )


def entry_budget_check(
    expenses: DataFrame, budgets: DataFrame, entries: DataFrame, changes: DataFrame
) -> DataFrame:
    """Check each accepted entry against the limit in effect when it arrived.

    The as-of limit lookup and the running monthly spend are both computed with windows over a union,
    in which stored rows have a null ``seq`` and therefore sort first.
    """
    limits = limit_versions(_select_limits(budgets), changes).withColumn(
        "is_limit", lit(True)
    )
    new_entries = entries.select(
        "seq",
        *BUDGET_KEY,
        truncate_to_month().alias("month"),
        "amount",
        lit(False).alias("is_limit"),
    )
    events, row_count = stage_with_count(
        new_entries.unionByName(limits, allowMissingColumns=True)
    )

    budget_window = SlicedWindow.fit(events, BUDGET_KEY, ["seq", "is_limit"], row_count)
    with_limit = budget_window.apply(
        events, {"in_force": last_non_null(col("monthly_limit"))}
    ).filter(~col("is_limit"))

    stored_totals = monthly_totals(expenses).select(
        *MONTH_KEY, col("total").alias("amount")
    )
    month_window = SlicedWindow.fit(
        events.filter(~col("is_limit")), MONTH_KEY, ["seq"], row_count
    )
    amounts = with_limit.unionByName(stored_totals, allowMissingColumns=True)
    running_spend = month_window.apply(amounts, {"spent": running_sum("amount")})

    limit = col("in_force")
    spent = col("spent").cast(MONEY_TOTAL)
    return running_spend.filter(isnotnull("seq")).select(
        "seq",
        *BUDGET_KEY,
        format_month().alias("month"),
        limit.alias("monthly_limit"),
        spent.alias("spent"),
        when(limit.isNull(), "no_budget")
        .otherwise(_budget_status(limit - spent))
        .alias("status"),
    )


def _spend_in_month(expenses: DataFrame, today: date) -> DataFrame:
    month_expenses = expenses.filter(in_month(col("expense_date"), today))
    return month_expenses.groupBy(BUDGET_KEY).agg(
        money_sum().alias("total"), count("*").alias("n_expenses")
    )


def _select_limits(budgets: DataFrame) -> DataFrame:
    return budgets.select(
        *BUDGET_KEY, coalesce_zero("monthly_limit", MONEY).alias("monthly_limit")
    )


def _budget_status(remaining: Column) -> Column:
    return when(remaining >= 0, "ok").otherwise("over")


def _balance_columns() -> list[Column]:
    spent = coalesce_zero("total")
    remaining = (col("monthly_limit") - spent).cast(MONEY_TOTAL)
    return [
        spent.alias("spent"),
        remaining.alias("remaining"),
        _budget_status(remaining).alias("status"),
    ]
