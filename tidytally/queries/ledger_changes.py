"""Apply change requests to the stored ledgers and budgets. Results go to a new store; the input is never modified."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tidytally.functions.dates import format_month
from tidytally.operators.ledger import budget_reports, edits
from tidytally.operators.ledger.replay import replay, build_request_log
from tidytally.operators.ledger.requests import (
    filter_accepted,
    validate_budget_changes,
    validate_entries,
    without_resends,
)
from tidytally.plans import ledger_jobs
from tidytally.sources.ledger_store import LedgerStore
from tidytally.sources.scratch import make_scratch_path
from tidytally.sources.tables import read_or_empty, read_table

# The last month covered by the request tables.
CLOSING_MONTH = date(2026, 3, 1)

_BATCH = "requests"


def expense_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and validate expense entries, returning parsed values or a reject reason for each."""
    return validate_entries(without_resends(_entries(spark, data_dir))).drop(
        "entered_at"
    )


def budget_change_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and validate budget changes, returning parsed values or a reject reason for each."""
    return validate_budget_changes(without_resends(_changes(spark, data_dir))).drop(
        "entered_at"
    )


def expense_add(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the valid entries and return the updated ledgers."""
    return ledger_jobs.add_expenses(
        _create_store(spark, data_dir), _entries(spark, data_dir), _BATCH
    ).read("expenses")


def expense_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the requested expense IDs and return the updated ledgers."""
    return ledger_jobs.delete_expenses(
        _create_store(spark, data_dir), _removals(spark, data_dir), _BATCH
    ).read("expenses")


def expense_delete_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each delete request matches a stored ID and how many rows it removes."""
    return edits.removal_outcomes(
        read_or_empty(spark, data_dir, "expenses"), _removals(spark, data_dir)
    )


def ledger_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay inserts and deletes in order, reusing freed IDs, and return the updated ledgers."""
    requests = _entries(spark, data_dir), _removals(spark, data_dir)
    return ledger_jobs.replay_requests(
        _create_store(spark, data_dir), *requests, _BATCH
    ).read("expenses")


def ledger_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each replayed insert or delete, with its assigned or requested ID."""
    request_log = build_request_log(
        without_resends(_entries(spark, data_dir)),
        without_resends(_removals(spark, data_dir)),
    )
    outcomes = replay(read_or_empty(spark, data_dir, "expenses"), request_log)
    return outcomes.select("seq", "is_removal", "ledger_id", "expense_id", "outcome")


def budget_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the valid budget changes and return each budget with its merge outcome."""
    return ledger_jobs.set_budgets(
        _create_store(spark, data_dir), _changes(spark, data_dir), _BATCH
    ).read("budget_outcomes")


def budget_limit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each budget with its effective sequence range (SCD Type 2)."""
    snapshot = ledger_jobs.record_limit_history(
        _create_store(spark, data_dir), _changes(spark, data_dir), _BATCH
    )
    return snapshot.read("limit_history")


def entry_budget_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each new expense against the budget limit in effect when it arrived."""
    return budget_reports.entry_budget_check(
        read_or_empty(spark, data_dir, "expenses"),
        read_or_empty(spark, data_dir, "budgets"),
        without_resends(
            filter_accepted(validate_entries(_entries(spark, data_dir))).drop(
                "description"
            )
        ),
        without_resends(
            filter_accepted(validate_budget_changes(_changes(spark, data_dir)))
        ),
    )


def monthly_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored monthly totals from a batch of inserts and deletes and return the changes."""
    requests = _entries(spark, data_dir), _removals(spark, data_dir)
    snapshot = ledger_jobs.refresh_monthly_totals(
        _create_store(spark, data_dir), *requests, _BATCH
    )
    return (
        snapshot.read("total_changes")
        .withColumn("month", format_month())
        .drop("n_expenses")
    )


def ledger_month_close(
    spark: SparkSession, data_dir: str, month: date = CLOSING_MONTH
) -> DataFrame:
    """Apply all requests, write all reports and return the budget check for ``month``."""
    requests = (
        _entries(spark, data_dir),
        _removals(spark, data_dir),
        _changes(spark, data_dir),
    )
    return ledger_jobs.close_month(
        _create_store(spark, data_dir), *requests, month
    ).read("budget_check")


def _create_store(spark: SparkSession, data_dir: str) -> LedgerStore:
    return LedgerStore(spark, make_scratch_path(spark, "store"), origin=data_dir)


def _entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "expense_entries")


def _removals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "expense_removals")


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "budget_changes")
