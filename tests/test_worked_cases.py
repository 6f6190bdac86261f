"""Test reports on small datasets, with expected results calculated by hand from each report's intended behavior."""

import math
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.awkward_tables import TABLE_SCHEMAS, write_table
from tests.helpers import assert_rows_equal
from tidytally.queries.catalog import QUERIES

NOON = datetime(2026, 2, 20, 12)
FEBRUARY = date(2026, 2, 28)
ANSWER_COLUMNS = [
    field.split()[0] for field in TABLE_SCHEMAS["survey_answers"].split(", ")
][1:]
ANSWERS = {
    3: {"campus": "b", "age": 1, "rent": 1.0},
    5: {"campus": "B", "age": 2, "rent": math.nan},
    8: {"campus": "B", "age": 2},
    9: {"campus": "b", "age": 10, "housing": ""},
}
TABLES = {
    "expenses": [
        (1, 1, date(2025, 2, 1), "Food", "Old", Decimal(7)),
        (1, 2, date(2026, 1, 31), "Food", "N/A", Decimal(20)),
        *[(1, 5, FEBRUARY, "Food", " \t", Decimal(15))] * 2,
        (1, 6, FEBRUARY, None, None, Decimal(-1)),
        (2, 1, FEBRUARY, "Food", "Soup", Decimal(10)),
        (2, 2, FEBRUARY, "TOTAL", "", None),
        *[
            (3, expense_id, None, "Books", "Pen", Decimal(1))
            for expense_id in range(1, 16)
        ],
        *[(3, 16, None, "Books", "Slip", Decimal(17))] * 2,
    ],
    "budgets": [(1, "Food", Decimal(35)), (4, 'a, "b"', None)],
    "expense_entries": [
        *[(1, 1, NOON, "1", "", "5", "")] * 2,
        (2, 1, NOON, "1", "", "0.01", ""),
        (4, 1, NOON, "1", "", "1", ""),
        (5, 1, NOON, "1", "", "0", ""),
        (6, 2, NOON, "1", "", "2", "2026-3-1"),
    ],
    "budget_changes": [
        *[(3, 1, NOON, "1", "40")] * 2,
        (7, 1, NOON, "1", "x"),
        (8, 2, NOON, "3", "-1"),
    ],
    "staff_records": [
        (row_no, age, 1.0, "HR", "PhD", 1.0, 1)
        for row_no, age in enumerate([20.0, None, 30.0, 40.0, 40.0, math.nan, 9.0])
    ],
    "survey_answers": [
        (row_no, *map(answers.get, ANSWER_COLUMNS))
        for row_no, answers in ANSWERS.items()
    ],
}


def answer_columns_except(*excluded):
    return ",".join(name for name in ANSWER_COLUMNS if name not in excluded)


CASES = {
    "ledger_totals": [(1, 5, 56, 7), (2, 2, 10, 3), (3, 17, 49, 17), (4, 0, 0, 1)],
    "overall_monthly_summary": [
        *[
            ("2025-02", category, category == "TOTAL", 7, 1, 1)
            for category in ("Food", "TOTAL")
        ],
        *[
            ("2026-01", category, category == "TOTAL", 20, 1, 1)
            for category in ("Food", "TOTAL")
        ],
        ("2026-02", "Food", False, 40, 3, 2),
        ("2026-02", "TOTAL", False, 0, 1, 1),
        ("2026-02", "TOTAL", True, 40, 4, 2),
    ],
    "monthly_category_matrix": [
        (1, "2025-02", 7, *[0] * 7, 0, 7),
        (1, "2026-01", 20, *[0] * 7, 0, 20),
        (1, "2026-02", 30, *[0] * 7, -1, 29),
        (2, "2026-02", 10, *[0] * 7, 0, 10),
    ],
    "unbudgeted_spend": [
        (1, None, 1, -1, True),
        (2, "Food", 1, 10, False),
        (2, "TOTAL", 1, 0, False),
    ],
    "month_over_month": [
        (1, "2025-02", "Food", 7, 0, 0, 7, None),
        (1, "2026-01", "Food", 20, 0, 0, 20, None),
        (1, "2026-02", "Food", 30, 20, 7, 10, 0.5),
        (2, "2026-02", "Food", 10, 0, 0, 10, None),
        (2, "2026-02", "TOTAL", 0, 0, 0, 0, None),
    ],
    "spend_against_peers": [
        (1, "2025-02", "Food", 7, 1, 7.0, 1),
        (1, "2026-01", "Food", 20, 1, 20.0, 1),
        (1, "2026-02", "Food", 30, 2, 20.0, 1),
        (2, "2026-02", "Food", 10, 2, 20.0, 2),
        (2, "2026-02", "TOTAL", 0, 1, 0.0, 1),
    ],
    "ledger_quality_report": [
        (1, 5, 1, 0, 1, 0, 0, 1, 3),
        (2, 2, 0, 0, 0, 1, 1, 0, 1),
        (3, 17, 1, 17, 0, 0, 0, 0, 0),
    ],
    # Fifteen amounts of 1 and one of 17 have mean 2 and sample standard deviation 4.
    "unusual_expenses": [(3, 16, "Books", 17, 16, 3.75)],
    "budget_limit_history": [
        (1, "Food", 1, 35, None, 3),
        (1, "Food", 2, 40, 3, None),
        (2, "Books", 1, -1, 8, None),
        (4, 'a, "b"', 1, None, None, None),
    ],
    "entry_budget_check": [
        (1, 1, "Food", "2026-02", 35, 35, "ok"),
        (2, 1, "Food", "2026-02", 35, Decimal("35.01"), "over"),
        (4, 1, "Food", "2026-02", 40, Decimal("36.01"), "ok"),
        (6, 2, "Food", "2026-03", None, 2, "no_budget"),
    ],
    "budget_export": TABLES["budgets"],
    "missing_patterns": [
        (answer_columns_except("campus", "age", "rent"), 19, 1, 3),
        (answer_columns_except("campus", "age"), 20, 2, 5),
        (answer_columns_except("campus", "age", "housing"), 19, 1, 9),
    ],
    # The median age is 30.
    "duplicate_groups": [(1, 3, 2), (3, 2, 1)],
    "onehot_encode": [
        (3, "010", "campus_b"),
        (5, "100", "campus_B"),
        (8, "100", "campus_B"),
        (9, "011", "campus_b|housing_"),
    ],
}


@pytest.fixture(scope="module")
def worked_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("worked")
    for name, rows in TABLES.items():
        write_table(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


@pytest.mark.parametrize("name", CASES)
def test_report_returns_expected_rows(spark, worked_dir, name):
    assert_rows_equal(QUERIES[name](spark, worked_dir), CASES[name])


def test_fill_statistics(spark, worked_dir):
    stats_df = QUERIES["fill_statistics"](spark, worked_dir)
    assert stats_df.count() == 20
    assert_rows_equal(
        stats_df.filter("n_present > 0 OR column_name = 'income'"),
        [
            ("campus", "categorical", 4, None, None, "B"),
            ("housing", "categorical", 1, None, None, ""),
            ("age", "numeric", 4, 2.0, 3.75, None),
            ("rent", "numeric", 1, 1.0, 1.0, None),
            ("income", "numeric", 0, None, None, None),
        ],
    )


def test_deduplicated_rows_are_renumbered_without_gaps(spark, worked_dir):
    deduplicated_df = QUERIES["remove_duplicates"](spark, worked_dir)
    assert_rows_equal(
        deduplicated_df.select("row_no", "new_row_no"), [(3, 0), (5, 1), (9, 2)]
    )
