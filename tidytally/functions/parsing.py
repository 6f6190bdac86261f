"""Strict parsers for user-entered numbers and dates. Each returns null for invalid input.

Spark's casts are too lenient on their own (``1d`` is a double, ``2026`` a date), so a regex
validates the input and the cast only converts it. Callers must trim the text first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, coalesce, lit, when

from tidytally.schemas import MONEY

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def stripped(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace, treating null as an empty string."""
    return coalesce(btrim(text, lit(WHITE_SPACE)), lit(""))


def is_integer(text: Column) -> Column:
    """Return whether the text is an integer of any size, in ASCII digits with an optional sign."""
    return text.rlike(_INTEGER_PATTERN)


def is_number(text: Column) -> Column:
    """Return whether the text is a decimal number such as ``-3``, ``.5``, ``5.`` or ``2.5E1``."""
    return text.rlike(_NUMBER_PATTERN)


def parse_integer(text: Column) -> Column:
    """Parse a signed 64-bit integer."""
    return when(is_integer(text), text.try_cast("bigint"))


def parse_money(text: Column) -> Column:
    """Parse a decimal number and round it half-up to cents. The rounded magnitude must be below 1e16."""
    # Check the magnitude first: the decimal cast rejects extreme exponents or is very slow on them.
    magnitude = F.abs(text.try_cast("double"))
    amount = when(magnitude < 0.001, lit(0).cast(MONEY)).when(
        magnitude < 1e17, text.try_cast(MONEY)
    )
    return when(is_number(text), amount)


def parse_date(text: Column) -> Column:
    """Parse a valid year-month-day date with a four-digit year; zero padding of the month and day is optional."""
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))
