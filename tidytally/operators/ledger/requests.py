"""Validation of user-entered requests. The first failed rule determines a request's ``reject_reason``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    element_at,
    isnotnull,
    isnull,
    lit,
    to_date,
    when,
)

from tidytally.functions.columns import with_columns_evaluated_once
from tidytally.functions.parsing import (
    is_integer,
    parse_date,
    parse_integer,
    parse_money,
    stripped,
)
from tidytally.schemas import CATEGORIES, EXPENSE_VALUES, NO_DESCRIPTION

INVALID_INPUT = "invalid_input"
BAD_CATEGORY = "bad_category"
NON_POSITIVE_AMOUNT = "non_positive_amount"


def without_resends(requests: DataFrame) -> DataFrame:
    """Deduplicate requests. A resent request is an exact duplicate, including its ``seq``."""
    return requests.distinct()


def validate_entries(
    entries: DataFrame, categories: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Parse requests to add an expense, validating the category, then the amount, then the date.

    A blank date defaults to the date of ``entered_at`` and a blank description to ``N/A``. The four
    parsed values are null in rejected rows. Stateless, so it also supports streaming DataFrames.
    """
    date_text = col("date_text")
    parsed = _parse_requests(
        entries.withColumns(
            {
                name: stripped(name)
                for name in ("description", "amount_text", "date_text")
            }
        ),
        categories,
        expense_date=when(date_text == "", to_date("entered_at")).otherwise(
            parse_date(date_text)
        ),
        amount=parse_money(col("amount_text")),
    )
    reason = (
        when(isnull("amount"), INVALID_INPUT)
        .when(col("amount") <= 0, NON_POSITIVE_AMOUNT)
        .when(isnull("expense_date"), INVALID_INPUT)
    )
    return _with_reject_reason(
        parsed.replace("", NO_DESCRIPTION, "description"), reason, EXPENSE_VALUES
    )


def validate_budget_changes(
    changes: DataFrame, categories: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Parse requests to set a monthly limit. Zero and negative limits are allowed."""
    trimmed = changes.withColumn("limit_text", stripped("limit_text"))
    parsed = _parse_requests(
        trimmed, categories, monthly_limit=parse_money(col("limit_text"))
    )
    return _with_reject_reason(
        parsed,
        when(isnull("monthly_limit"), INVALID_INPUT),
        ["category", "monthly_limit"],
    )


def filter_accepted(validated: DataFrame) -> DataFrame:
    """Return the requests that passed validation, with their parsed values."""
    return validated.filter(isnull("reject_reason")).drop("reject_reason", "entered_at")


def filter_rejected(validated: DataFrame) -> DataFrame:
    """Return the requests that failed validation, with their rejection reasons."""
    return validated.filter(isnotnull("reject_reason")).select(
        "seq", "ledger_id", "entered_at", "reject_reason"
    )


def _parse_requests(
    requests: DataFrame, categories: Sequence[str], **value_exprs: Column
) -> DataFrame:
    """Add the ``value_exprs`` columns, the selected ``category``, and whether ``category_no`` is an integer."""
    category_text = col("category_no")
    trimmed = requests.withColumn("category_no", stripped(category_text))
    parsed = with_columns_evaluated_once(
        trimmed,
        is_numbered=is_integer(category_text),
        number=parse_integer(category_text),
        **value_exprs,
    )
    category_no = col("number")
    category = when(
        category_no.between(1, len(categories)),
        element_at(lit(list(categories)), category_no.cast("int")),
    )
    return parsed.withColumn("category", category)


def _with_reject_reason(
    parsed: DataFrame, value_reason: Column, value_cols: Sequence[str]
) -> DataFrame:
    category_reason = when(~col("is_numbered"), INVALID_INPUT).when(
        isnull("category"), BAD_CATEGORY
    )
    reason = coalesce(category_reason, value_reason)
    is_valid = isnull("reject_reason")
    return parsed.withColumn("reject_reason", reason).select(
        "seq",
        "ledger_id",
        "entered_at",
        "reject_reason",
        *[when(is_valid, col(name)).alias(name) for name in value_cols],
    )
