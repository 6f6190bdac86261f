"""Monthly category totals, the base aggregate for most reports, and their incremental maintenance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, when

from tidytally.functions.columns import all_not_null
from tidytally.functions.dates import truncate_to_month
from tidytally.functions.money import money_sum, coalesce_zero
from tidytally.schemas import MONEY_TOTAL, MONTH_KEY


def monthly_totals(
    expenses: DataFrame, *, keep_uncategorized: bool = False
) -> DataFrame:
    """Aggregate ``total`` and ``n_expenses`` per ledger, month (as its first day) and category.

    Rows with a null date are excluded, and by default so are rows with a null category. Also
    supports streaming DataFrames.
    """
    required_cols = (
        ["expense_date"] if keep_uncategorized else ["expense_date", "category"]
    )
    return (
        expenses.filter(all_not_null(*required_cols))
        .groupBy("ledger_id", truncate_to_month().alias("month"), "category")
        .agg(money_sum().alias("total"), count("*").alias("n_expenses"))
    )


def compute_total_changes(
    totals: DataFrame, added: DataFrame, removed: DataFrame
) -> DataFrame:
    """Compute the changes to stored ``monthly_totals`` from added and removed expenses.

    Returns one row per affected total, without re-aggregating the ledgers.
    """
    delta_cols = ["ledger_id", "expense_date", "category", "amount"]
    is_added = col("sign") > 0
    deltas = (
        added.select(*delta_cols, lit(1).alias("sign"))
        .unionByName(removed.select(*delta_cols, lit(-1).alias("sign")))
        .filter(all_not_null("expense_date", "category"))
        .groupBy("ledger_id", truncate_to_month().alias("month"), "category")
        .agg(
            money_sum(when(is_added, col("amount"))).alias("added"),
            money_sum(when(~is_added, col("amount"))).alias("removed"),
            F.sum("sign").alias("n_gained"),
        )
    )
    n_expenses = coalesce("n_stored", lit(0)) + col("n_gained")
    outcome = (
        when(isnull("n_stored"), "inserted")
        .when(n_expenses == 0, "deleted")
        .otherwise("updated")
    )
    return deltas.join(
        totals.withColumnRenamed("n_expenses", "n_stored"), MONTH_KEY, "left"
    ).select(
        *MONTH_KEY,
        coalesce_zero("total").alias("old_total"),
        "added",
        "removed",
        (coalesce_zero("total") + col("added") - col("removed"))
        .cast(MONEY_TOTAL)
        .alias("new_total"),
        outcome.alias("outcome"),
        n_expenses.alias("n_expenses"),
    )


def merge_total_changes(totals: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert ``compute_total_changes`` output into stored ``monthly_totals``, dropping totals with no expenses."""
    upserts = changes.filter(col("n_expenses") > 0).select(
        *MONTH_KEY, col("new_total").alias("total"), "n_expenses"
    )
    return totals.join(changes, MONTH_KEY, "left_anti").unionByName(upserts)
