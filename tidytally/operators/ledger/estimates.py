"""Single-pass approximate aggregations across all ledgers. Fixed-size sketches are shuffled instead of rows."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    inline,
    isnotnull,
    percentile_approx,
    posexplode,
    when,
)

from tidytally.functions.columns import all_not_null
from tidytally.functions.dates import format_month, truncate_to_month
from tidytally.operators.ledger.trends import has_description
from tidytally.schemas import MONEY

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# At or above this magnitude, a double can lose cent precision.
_CENT_PRECISION_LIMIT = 10**13


def frequent_descriptions(expenses: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return descriptions that make up at least ``min_share`` of their category's expenses with a description.

    The count error is at most a tenth of that share, so no description below ``0.8 * min_share`` is returned.
    """
    max_error = min_share / 10
    # A frequent-items sketch that tracks m items has an error of at most 3.5 / m of the row count.
    n_tracked = math.ceil(3.5 / max_error)
    n_candidates = math.ceil(1 / (min_share - 2 * max_error))
    candidates = expr(f"approx_top_k(description, {n_candidates}, {n_tracked})")
    return (
        expenses.filter(isnotnull("category") & has_description())
        .groupBy("category")
        .agg(candidates.alias("candidates"), count("*").alias("category_rows"))
        .select(
            "category",
            inline("candidates").alias("description", "approx_count"),
            "category_rows",
        )
        .filter(col("approx_count") >= (min_share - max_error) * col("category_rows"))
    )


def spend_quantiles(expenses: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Return the approximate p50, p90 and p99 amounts per month and category. Each is an observed amount."""
    group_cols = ["month", "category"]
    amount = col("amount")
    valid = expenses.filter(
        all_not_null("expense_date", "category", "amount")
    ).withColumn("month", truncate_to_month())
    percentiles = percentile_approx(
        amount.cast("double"), list(QUANTILES.values()), math.ceil(1 / rank_error)
    )
    estimates = (
        valid.groupBy(group_cols)
        .agg(count("*").alias("n_expenses"), percentiles.alias("estimates"))
        .select(
            *group_cols,
            "n_expenses",
            posexplode("estimates").alias("quantile_no", "estimate"),
        )
    )
    # The sketch stores doubles, so join back to the rare very large amounts to recover cent precision.
    large_amounts = (
        valid.filter(
            (amount >= _CENT_PRECISION_LIMIT) | (amount <= -_CENT_PRECISION_LIMIT)
        )
        .groupBy(*group_cols, amount.cast("double").alias("estimate"))
        .agg(F.min(amount).alias("amount"))
    )
    exact_amount = coalesce(amount, col("estimate").try_cast(MONEY))
    return (
        estimates.join(large_amounts, [*group_cols, "estimate"], "left")
        .groupBy(*group_cols, "n_expenses")
        .agg(
            *[
                F.max(when(col("quantile_no") == i, exact_amount)).alias(name)
                for i, name in enumerate(QUANTILES)
            ]
        )
        .withColumn("month", format_month())
    )
