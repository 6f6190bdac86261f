"""Calendar month helpers. A month is represented by its first day and formatted as a string only for output."""

from __future__ import annotations

import calendar
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import date_format, month, trunc, year


def truncate_to_month(date_col: Column | str = "expense_date") -> Column:
    """Truncate the date to the first day of its month."""
    return trunc(date_col, "month")


def month_index(date_col: Column | str) -> Column:
    """Return an index that increases by one with each calendar month."""
    return year(date_col) * 12 + month(date_col)


def month_end(day: date) -> date:
    """Return the last day of the date's month."""
    return day.replace(day=calendar.monthrange(day.year, day.month)[1])


def in_month(date_col: Column, reference_date: date) -> Column:
    """Return whether the date is in the month of ``reference_date``, using a range predicate to allow data skipping."""
    return date_col.between(reference_date.replace(day=1), month_end(reference_date))


def format_month(date_col: Column | str = "month") -> Column:
    """Format the date's month as ``yyyy-MM``."""
    return date_format(date_col, "yyyy-MM")


def format_date(date_col: Column) -> Column:
    """Format the date as ``yyyy-MM-dd``."""
    return date_col.cast("string")
