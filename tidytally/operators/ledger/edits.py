"""Batch inserts and batch deletes of expenses. See ``replay`` for logs that mix the two."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnotnull, isnull, lit, when

from tidytally.operators.ledger.requests import INVALID_INPUT, without_resends
from tidytally.operators.skew.joins import lookup_join
from tidytally.operators.skew.windows import SlicedWindow, running_sum
from tidytally.schemas import EXPENSE_COLUMNS, EXPENSE_KEY

ADDED = "added"
DELETED = "deleted"
NOT_FOUND = "not_found"


def largest_ids(expenses: DataFrame) -> DataFrame:
    """Return the maximum ``expense_id`` per ledger."""
    return expenses.groupBy("ledger_id").agg(F.max("expense_id").alias("expense_id"))


def filter_by_ledgers(
    expenses: DataFrame, ledgers: DataFrame, max_rows: int
) -> DataFrame:
    """Return expenses whose ``ledger_id`` appears in ``ledgers``, a table of at most ``max_rows`` rows."""
    return lookup_join(
        expenses,
        ledgers.select("ledger_id").distinct(),
        ["ledger_id"],
        "left_semi",
        max_rows,
    )


def assign_expense_ids(
    entries: DataFrame, expenses: DataFrame, max_rows: int | None = None
) -> DataFrame:
    """Assign consecutive ids to accepted entries in ``seq`` order, continuing from each ledger's maximum id.

    The maximum id seeds a running sum as a leading row with a null ``seq``, which avoids a skewed join
    on high-volume ledgers. ``max_rows`` is an upper bound on the number of entries, if known.
    """
    id_offsets = largest_ids(expenses).withColumnRenamed("expense_id", "step")
    increments = entries.withColumn("step", lit(1)).unionByName(
        id_offsets, allowMissingColumns=True
    )
    window = SlicedWindow.fit(entries, ["ledger_id"], ["seq"], max_rows)
    numbered = window.apply(increments, {"expense_id": running_sum("step")})
    return numbered.filter(isnotnull("seq")).select(*EXPENSE_COLUMNS, "seq")


def append_entries(
    expenses: DataFrame, entries: DataFrame, max_rows: int | None = None
) -> DataFrame:
    """Append accepted entries with newly assigned ids. Stored rows get a null ``seq``."""
    return expenses.unionByName(
        assign_expense_ids(entries, expenses, max_rows), allowMissingColumns=True
    )


def delete_expenses(expenses: DataFrame, removals: DataFrame) -> DataFrame:
    """Drop expenses whose key appears in ``removals``. Remaining ids are not renumbered."""
    return lookup_join(
        expenses, get_removal_ids(removals), EXPENSE_KEY, "left_anti", removals.count()
    )


def get_deleted_expenses(expenses: DataFrame, removals: DataFrame) -> DataFrame:
    """Return the rows that ``delete_expenses`` drops."""
    return lookup_join(
        expenses, get_removal_ids(removals), EXPENSE_KEY, "left_semi", removals.count()
    )


def get_removal_ids(removals: DataFrame) -> DataFrame:
    """Return the distinct (``ledger_id``, ``expense_id``) keys requested for deletion."""
    return removals.filter(isnotnull("expense_id")).select(EXPENSE_KEY).distinct()


def removal_outcomes(expenses: DataFrame, removals: DataFrame) -> DataFrame:
    """Return each request's outcome and deleted row count. Only the first request for a key can match."""
    first_requests = removals.groupBy(EXPENSE_KEY).agg(F.min("seq").alias("seq"))
    matched = lookup_join(
        expenses.select(EXPENSE_KEY),
        first_requests,
        EXPENSE_KEY,
        "inner",
        removals.count(),
    )
    outcome = (
        when(isnull("expense_id"), INVALID_INPUT)
        .when(isnull("count"), NOT_FOUND)
        .otherwise(DELETED)
    )
    return (
        without_resends(removals.select("seq", *EXPENSE_KEY))
        .join(matched.groupBy("seq").count(), "seq", "left")
        .select(
            "seq",
            *EXPENSE_KEY,
            outcome.alias("outcome"),
            coalesce("count", lit(0)).alias("rows_removed"),
        )
    )
