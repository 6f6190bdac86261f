"""Reports on the stored ledgers and budgets. Missing tables are treated as empty."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tidytally.operators.ledger import (
    audits,
    budget_reports,
    estimates,
    reports,
    trends,
)
from tidytally.sources.tables import read_or_empty

# The snapshot date of the stored tables.
TODAY = date(2026, 2, 15)


def expense_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each ledger's expenses in stored order with its total spend, formatted for display."""
    return reports.list_expenses(_read_expenses(spark, data_dir))


def ledger_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ledger's row count, total spend and next available ID."""
    return reports.ledger_totals(
        _read_expenses(spark, data_dir), _budgets(spark, data_dir)
    )


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return category totals per ledger and month in descending order, followed by the monthly total."""
    return reports.monthly_summary(_read_expenses(spark, data_dir))


def overall_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spending by month and category across all ledgers."""
    return reports.overall_monthly_summary(_read_expenses(spark, data_dir))


def monthly_category_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each ledger's monthly spending into one column per category."""
    return reports.monthly_category_matrix(_read_expenses(spark, data_dir))


def top_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five largest expenses per ledger, formatted for display."""
    return reports.format_for_display(
        reports.top_expenses(_read_expenses(spark, data_dir))
    )


def top_expenses_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five largest expenses across all ledgers."""
    return reports.top_expenses_overall(_read_expenses(spark, data_dir))


def budget_check(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Return each budget's remaining amount and over-limit status for the current month."""
    return budget_reports.budget_check(
        _read_expenses(spark, data_dir), _budgets(spark, data_dir), today
    )


def unbudgeted_spend(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return the current month's spending in categories that have no budget."""
    return budget_reports.unbudgeted_spend(
        _read_expenses(spark, data_dir), _budgets(spark, data_dir), today
    )


def budget_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the budget check for every month, with the number of consecutive months over the limit."""
    return budget_reports.budget_history(
        _read_expenses(spark, data_dir), _budgets(spark, data_dir)
    )


def budget_rollover(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return the budget check for every month, carrying unspent amounts forward."""
    return budget_reports.budget_rollover(
        _read_expenses(spark, data_dir), _budgets(spark, data_dir), today
    )


def budget_first_breach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first expense per budget and month at which the running total exceeds the limit."""
    return budget_reports.first_breaches(
        _read_expenses(spark, data_dir), _budgets(spark, data_dir)
    )


def month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each monthly category total with the previous month and the same month a year earlier."""
    return trends.month_over_month(_read_expenses(spark, data_dir))


def daily_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ledger's daily spending with month-to-date and trailing 30-day sums."""
    return trends.daily_spend(_read_expenses(spark, data_dir))


def spend_against_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each monthly category total with the median across all ledgers."""
    return trends.spend_against_peers(_read_expenses(spark, data_dir))


def recurring_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find expenses that recur for at least three consecutive months."""
    return trends.recurring_expenses(_read_expenses(spark, data_dir))


def ledger_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored rows in each ledger that violate the entry validation rules."""
    return audits.quality_report(_read_expenses(spark, data_dir))


def double_entered_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate expenses entered under a different ID."""
    return audits.find_duplicate_expenses(_read_expenses(spark, data_dir))


def unusual_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find expenses whose amounts are high outliers for their ledger and category."""
    return audits.unusual_expenses(_read_expenses(spark, data_dir))


def approx_frequent_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent descriptions per category, with approximate counts."""
    return estimates.frequent_descriptions(_read_expenses(spark, data_dir))


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of expense amounts per month and category."""
    return estimates.spend_quantiles(_read_expenses(spark, data_dir))


def _read_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_or_empty(spark, data_dir, "expenses")


def _budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_or_empty(spark, data_dir, "budgets")
