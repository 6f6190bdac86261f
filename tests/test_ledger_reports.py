"""Tests for ledger reports on small inputs with manually computed expected results."""

from datetime import date
from decimal import Decimal

import pytest

from tests.helpers import collect_sorted_rows, table
from tidytally.operators.ledger import audits, budget_reports, reports, trends
from tidytally.queries import ledger_reports


def ledger(spark, lines):
    """Create an expenses DataFrame for ledger 1 from lines of ``id date category description amount``."""
    rows = [
        (
            1,
            int(expense_id),
            date.fromisoformat(expense_date),
            category,
            description,
            Decimal(amount),
        )
        for expense_id, expense_date, category, description, amount in map(
            str.split, lines
        )
    ]
    return table(spark, "expenses", rows)


def create_budgets_df(spark, **limits_by_category):
    return table(
        spark,
        "budgets",
        [
            (1, category, Decimal(limit))
            for category, limit in limits_by_category.items()
        ],
    )


def collect_lines(df, *columns):
    return [" ".join(map(str, row)) for row in collect_sorted_rows(df.select(*columns))]


@pytest.fixture
def expenses(spark):
    return ledger(
        spark,
        [
            "1 2026-01-05 Food Lunch 12.50",
            "2 2026-01-05 Transport Pass 30.00",
            "3 2026-01-20 Food Rice 17.50",
            "4 2026-01-31 Books Textbook 1080.00",
            "7 2026-02-01 Food N/A 30.00",
            "8 2026-02-14 Entertainment Cinema 30.00",
            "9 2026-02-28 Transport Train 45.25",
            "10 2025-02-10 Food Dinner 30.00",
        ],
    )


def test_monthly_summary_sorts_by_descending_spend_with_total_last(expenses):
    assert collect_lines(
        reports.monthly_summary(expenses), "month", "line_no", "category", "total"
    ) == [
        "2025-02 1 Food 30.00",
        "2025-02 2 TOTAL 30.00",
        "2026-01 1 Books 1080.00",
        "2026-01 2 Food 30.00",
        "2026-01 3 Transport 30.00",
        "2026-01 4 TOTAL 1140.00",
        "2026-02 1 Transport 45.25",
        "2026-02 2 Entertainment 30.00",
        "2026-02 3 Food 30.00",
        "2026-02 4 TOTAL 105.25",
    ]


def test_top_expenses_breaks_ties_by_entry_order(expenses):
    top_df = reports.format_for_display(reports.top_expenses(expenses))
    assert collect_lines(top_df, "place", "expense_id", "amount_text") == [
        "1 4 $1080.00",
        "2 9 $45.25",
        "3 2 $30.00",
        "4 7 $30.00",
        "5 8 $30.00",
    ]


def test_budget_check_covers_full_month_in_current_year_only(spark, expenses):
    check_df = budget_reports.budget_check(
        expenses,
        create_budgets_df(spark, Food=30, Transport=40, Books=50),
        date(2026, 2, 15),
    )
    assert collect_lines(check_df, "category", "spent", "remaining", "status") == [
        "Books 0.00 50.00 ok",
        "Food 30.00 0.00 ok",
        "Transport 45.25 -5.25 over",
    ]


def test_budget_rollover_carries_surplus_but_not_deficit(spark):
    expenses_df = ledger(
        spark,
        ["1 2025-11-03 Food a 4", "2 2025-12-03 Food b 50", "3 2026-02-03 Food c 15"],
    )
    rollover_df = budget_reports.budget_rollover(
        expenses_df, create_budgets_df(spark, Food=10), date(2026, 2, 15)
    )
    assert collect_lines(rollover_df, "month", "carried_in", "remaining") == [
        "2025-11 0.00 6.00",
        "2025-12 6.00 -34.00",
        "2026-01 0.00 10.00",
        "2026-02 10.00 5.00",
    ]


def test_month_without_expenses_resets_streak(spark):
    months = ("2025-11", "2025-12", "2026-01", "2026-03")
    rent_df = ledger(
        spark,
        [
            f"{expense_id} {month}-01 Other Rent 9"
            for expense_id, month in enumerate(months)
        ],
    )
    history_df = budget_reports.budget_history(
        rent_df, create_budgets_df(spark, Other=5)
    )
    assert collect_lines(history_df, "month", "months_over") == [
        "2025-11 1",
        "2025-12 2",
        "2026-01 3",
        "2026-03 1",
    ]
    assert collect_lines(
        trends.recurring_expenses(rent_df), "first_month", "last_month"
    ) == ["2025-11 2026-01"]


def test_detects_first_breach_within_duplicate_rows(spark, as_if_large):
    expenses_df = ledger(
        spark,
        [
            "1 2025-12-31 Food a 5",
            *["2 2026-01-02 Food b 3"] * 90,
            "3 2026-01-09 Food Refund -270",
        ],
    )
    breaches_df = budget_reports.first_breaches(
        expenses_df, create_budgets_df(spark, Food=99)
    )
    assert collect_lines(breaches_df, "month", "expense_id", "spent_so_far") == [
        "2026-01 2 102.00"
    ]


def test_rolling_30_day_window_includes_current_day(spark):
    expenses_df = ledger(
        spark,
        ["1 2026-01-02 Food a 1", "2 2026-01-31 Food b 10", "3 2026-02-01 Food c 100"],
    )
    assert collect_lines(
        trends.daily_spend(expenses_df), "expense_date", "month_to_date", "last_30_days"
    ) == [
        "2026-01-02 1.00 1.00",
        "2026-01-31 11.00 11.00",
        "2026-02-01 100.00 110.00",
    ]


def test_duplicate_expense_check_counts_repeated_id_once(spark):
    expenses_df = ledger(
        spark, [f"{expense_id} 2026-01-02 Food Tea 2" for expense_id in (5, 5, 3, 9)]
    )
    assert collect_lines(
        audits.find_duplicate_expenses(expenses_df),
        "expense_id",
        "first_id",
        "n_entries",
    ) == ["5 3 3", "9 3 3"]


@pytest.mark.parametrize(
    "query", [ledger_reports.monthly_summary, ledger_reports.budget_check]
)
def test_missing_store_returns_empty_report_with_schema(
    spark, sample_dir, tmp_path, query
):
    report_df = query(spark, str(tmp_path / "nowhere"))
    assert report_df.collect() == []
    assert report_df.dtypes == query(spark, sample_dir).dtypes
