"""Budget upserts and version history. A budget is one recurring monthly limit per ledger and category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, coalesce, col, isnull, max_by, when

from tidytally.operators.skew.windows import SlicedWindow, next_value, row_number
from tidytally.schemas import BUDGET_COLUMNS, BUDGET_KEY


def limit_versions(budgets: DataFrame, changes: DataFrame) -> DataFrame:
    """Union the stored limits, which get a null ``seq``, with the accepted changes."""
    return budgets.select(BUDGET_COLUMNS).unionByName(
        changes.select(*BUDGET_COLUMNS, "seq"), allowMissingColumns=True
    )


def current_limits(versions: DataFrame) -> DataFrame:
    """Return each budget's latest version by ``seq``, with an outcome of ``inserted``, ``updated`` or ``kept``."""
    is_stored = isnull("seq")
    stored_limit = F.max(when(is_stored, col("monthly_limit")))
    outcome = (
        when(bool_and(is_stored), "kept")
        .when(bool_or(is_stored), "updated")
        .otherwise("inserted")
    )
    return versions.groupBy(BUDGET_KEY).agg(
        coalesce(max_by("monthly_limit", "seq"), stored_limit).alias("monthly_limit"),
        F.max("seq").alias("seq"),
        outcome.alias("outcome"),
    )


def upsert_budgets(budgets: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert accepted changes into the budgets using a single aggregation instead of a join."""
    return current_limits(limit_versions(budgets, changes))


def limit_history(
    budgets: DataFrame, changes: DataFrame, max_rows: int | None = None
) -> DataFrame:
    """Return every version of every budget, effective from ``from_seq`` until ``to_seq`` (SCD Type 2).

    ``from_seq`` is null for a stored limit, and ``to_seq`` is null for the current version.
    ``max_rows`` is an upper bound on the number of changes, if known.
    """
    window = SlicedWindow.fit(changes, BUDGET_KEY, ["seq"], max_rows)
    versions = window.apply(
        limit_versions(budgets, changes),
        {"version_no": row_number(), "to_seq": next_value("seq")},
    )
    return versions.select(
        *BUDGET_KEY,
        "version_no",
        "monthly_limit",
        col("seq").alias("from_seq"),
        "to_seq",
    )
