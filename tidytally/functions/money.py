"""Exact aggregation and formatting of monetary amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, when

from tidytally.schemas import MONEY_TOTAL


def coalesce_zero(amount: Column | str, data_type: str = MONEY_TOTAL) -> Column:
    """Cast the amount to ``data_type``, replacing null with 0."""
    return coalesce(amount, lit(0)).cast(data_type)


def money_sum(amount: Column | str = "amount") -> Column:
    """Return the exact sum of the amounts, or 0 if there are no non-null values."""
    return coalesce_zero(F.sum(amount))


def amount_times_copies() -> Column:
    """Multiply ``amount`` by ``copies``, skipping the decimal multiplication in the common case of one copy."""
    amount, copies = col("amount"), col("copies")
    return when(copies == 1, amount.cast(MONEY_TOTAL)).otherwise(
        (amount * copies).cast(MONEY_TOTAL)
    )


def format_money(amount: Column) -> Column:
    """Format the amount with a dollar sign, two decimals and no thousands separator: ``$1234.50``, ``$-3.00``."""
    return concat(lit("$"), amount.cast("string"))
