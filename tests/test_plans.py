"""Test the physical plan properties that reports rely on at scale."""

import re

import pytest

from tidytally.operators.ledger.requests import filter_accepted, validate_entries
from tidytally.queries import cleaning_steps, ledger_reports
from tidytally.session import temporary_settings
from tidytally.sources.tables import read_table


@pytest.fixture(autouse=True)
def static_plans_without_broadcasts(spark):
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.maxMetadataStringLength": 2000,
    }
    with temporary_settings(spark, conf):
        yield


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    ("query", "n_scans", "n_shuffles"),
    [
        (ledger_reports.expense_list, 1, 1),
        (ledger_reports.ledger_totals, 2, 1),
        (ledger_reports.monthly_summary, 1, 2),
        (ledger_reports.monthly_category_matrix, 1, 1),
        (ledger_reports.top_expenses, 1, 1),
        (ledger_reports.top_expenses_overall, 1, 0),
        (ledger_reports.budget_check, 2, 2),
        (ledger_reports.budget_first_breach, 2, 2),
        (ledger_reports.daily_spend, 1, 2),
        (ledger_reports.recurring_expenses, 1, 1),
        (ledger_reports.double_entered_expenses, 1, 1),
        (cleaning_steps.inspect_report, 1, 2),
        (cleaning_steps.label_dictionary, 1, 2),
        (cleaning_steps.impute_median_mode, 1, 0),
        (cleaning_steps.scale_standard, 1, 0),
        (cleaning_steps.sample_rows, 1, 0),
    ],
)
def test_scan_and_shuffle_counts(spark, sample_dir, query, n_scans, n_shuffles):
    plan = get_executed_plan(query(spark, sample_dir))
    assert (plan.count("FileScan"), plan.count("Exchange ")) == (n_scans, n_shuffles)
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


def test_budget_check_pushes_down_month_filter_and_prunes_description(
    spark, sample_dir
):
    plan = get_executed_plan(ledger_reports.budget_check(spark, sample_dir))
    assert (
        "GreaterThanOrEqual(expense_date,2026-02-01), LessThanOrEqual(expense_date,2026-02-28)"
        in plan
    )
    assert "description" not in plan


def test_top_expenses_applies_group_limit_before_shuffle(spark, sample_dir):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_executed_plan(ledger_reports.top_expenses(spark, sample_dir)),
    )


def test_filtering_validated_entries_does_not_repeat_parsing(spark, sample_dir):
    validated_df = validate_entries(read_table(spark, sample_dir, "expense_entries"))
    assert get_executed_plan(filter_accepted(validated_df)).count(
        "RLIKE"
    ) == get_executed_plan(validated_df).count("RLIKE")
