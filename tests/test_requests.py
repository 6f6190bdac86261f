"""Test parsing of user-entered numbers and dates, and request validation rules."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tests.helpers import collect_sorted_rows, table
from tidytally.functions.parsing import (
    WHITE_SPACE,
    parse_date,
    parse_integer,
    parse_money,
    stripped,
)
from tidytally.operators.ledger.requests import (
    validate_budget_changes,
    validate_entries,
)

NOON = datetime(2026, 2, 15, 12)

# The input strings below, both valid and malformed, are synthetic test data.
MONEY_CASES = {
    "3.5": Decimal("3.50"),
    "+.5": Decimal("0.50"),
    "5.": Decimal("5.00"),
    "5.e1": Decimal("50.00"),
    "2.5E-1": Decimal("0.25"),
    "1.005": Decimal("1.01"),
    "-1.005": Decimal("-1.01"),
    "0.00" + "4" + "9" * 60: Decimal("0.00"),
    "0" * 60 + "1." + "0" * 60: Decimal("1.00"),
    "0e999": Decimal("0.00"),
    "1e-999999999": Decimal("0.00"),
    "9999999999999999.994": Decimal("9999999999999999.99"),
    **dict.fromkeys(
        [
            "9999999999999999.995",
            "-1e16",
            "1e99999999999",
            "nan",
            "Infinity",
            "1d",
            "0x1p3",
            "1_0",
            ".",
        ]
    ),
    **dict.fromkeys(["", "1\n", "\N{FULLWIDTH DIGIT ONE}", None]),
}
INTEGER_CASES = {
    "+007": 7,
    "-9223372036854775808": -(2**63),
    **dict.fromkeys(
        ["9223372036854775808", "1.0", "1L", "1e2", "", "\N{ARABIC-INDIC DIGIT ONE}"]
    ),
}
DATE_CASES = {
    "2026-2-3": date(2026, 2, 3),
    "2024-02-29": date(2024, 2, 29),
    "0001-1-1": date(1, 1, 1),
    **dict.fromkeys(
        [
            "2026-02-29",
            "0000-01-01",
            "2026-13-01",
            "2026",
            "2026-03",
            "26-03-04",
            "2026-03-05 10:30",
        ]
    ),
}
TRIM_CASES = {
    f"{WHITE_SPACE}a b{WHITE_SPACE}": "a b",
    "\N{ZERO WIDTH SPACE}": "\N{ZERO WIDTH SPACE}",
    "à": "à",
    None: "",
}


@pytest.mark.parametrize(
    ("read", "cases"),
    [
        (parse_money, MONEY_CASES),
        (parse_integer, INTEGER_CASES),
        (parse_date, DATE_CASES),
        (stripped, TRIM_CASES),
    ],
)
def test_user_input_is_parsed_strictly(spark, read, cases):
    input_df = table(spark, "text string", zip(cases)).repartition(2)
    assert dict(input_df.select("text", read(col("text"))).collect()) == cases


def test_first_failed_rule_determines_rejection_reason(spark):
    cases = [
        (
            ("1", "  Coffee ", "3.5", "2026-2-3"),
            (None, date(2026, 2, 3), "Food", "Coffee", Decimal("3.50")),
        ),
        (
            ("8", None, "10", None),
            (None, NOON.date(), "Other", "N/A", Decimal("10.00")),
        ),
        (("9", "x", "abc", ""), ("bad_category", None, None, None, None)),
        (("0", "x", "5", ""), ("bad_category", None, None, None, None)),
        (("4294967297", "x", "5", ""), ("bad_category", None, None, None, None)),
        (("one", "x", "-5", ""), ("invalid_input", None, None, None, None)),
        (("2", "x", "0.004", ""), ("non_positive_amount", None, None, None, None)),
        (("2", "x", "nan", ""), ("invalid_input", None, None, None, None)),
        (("2", "x", "5", "2026-02-30"), ("invalid_input", None, None, None, None)),
        (("2", "x", "-1", "junk"), ("non_positive_amount", None, None, None, None)),
    ]
    entries = table(
        spark,
        "expense_entries",
        [(seq, 1, NOON, *fields) for seq, (fields, _) in enumerate(cases)],
    )
    assert collect_sorted_rows(validate_entries(entries)) == [
        (seq, 1, NOON, *expected) for seq, (_, expected) in enumerate(cases)
    ]


def test_budget_changes_accept_negative_limits_and_custom_categories(spark):
    raw_inputs = [("2", "-0.5"), ("3", "5"), ("1", "inf")]
    changes = table(
        spark,
        "budget_changes",
        [(seq, 1, NOON, *fields) for seq, fields in enumerate(raw_inputs)],
    )
    assert collect_sorted_rows(
        validate_budget_changes(changes, ["Rent", "Pets"]).drop(
            "ledger_id", "entered_at"
        )
    ) == [
        (0, None, "Pets", Decimal("-0.50")),
        (1, "bad_category", None, None),
        (2, "invalid_input", None, None),
    ]
