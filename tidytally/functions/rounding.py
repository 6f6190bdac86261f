"""Half-even rounding of doubles by multiplying, rounding and dividing, as NumPy and pandas do.

``bround`` uses the decimal representation instead, which rounds some ties differently and
allocates a ``BigDecimal`` per value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, rint, try_divide

# Doubles of at least this magnitude have no fractional part.
_INTEGRAL_DOUBLE_THRESHOLD = 2.0**52


def round_half_even(value: Column, decimals: int) -> Column:
    """Round a column half-even to ``decimals`` places. Adding 0.0 normalizes negative zero."""
    factor = 10.0**decimals
    return rint(value * factor) / factor + 0.0


def round_number(value: float, decimals: int) -> float:
    """Round a Python scalar the same way as ``round_half_even``."""
    factor = 10.0**decimals
    return (
        round(value * factor) / factor
        if abs(value * factor) < _INTEGRAL_DOUBLE_THRESHOLD
        else value
    )


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total`` to two decimals, or 0.0 if ``total`` is zero or either is null."""
    return coalesce(round_half_even(try_divide(part, total) * 100, 2), lit(0.0))
