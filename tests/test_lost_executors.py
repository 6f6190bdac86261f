"""Tests that results stay exact when shuffle output is repeatedly lost, simulating executor loss."""

import pytest

from tests.helpers import assert_matches_sql
from tidytally.queries import (
    cleaning_runs,
    cleaning_runs_sql,
    ledger_changes,
    ledger_changes_sql,
    ledger_reports,
    ledger_reports_sql,
)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (ledger_reports.expense_list, ledger_reports_sql.EXPENSE_LIST),
        (ledger_reports.budget_first_breach, ledger_reports_sql.BUDGET_FIRST_BREACH),
        (ledger_changes.ledger_replay, ledger_changes_sql.LEDGER_REPLAY),
        (cleaning_runs.clean_audit, cleaning_runs_sql.CLEAN_AUDIT),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_stage_recomputation_does_not_change_results(
    spark, awkward_dir, as_if_large, vanishing_shuffles, query, sql
):
    assert_matches_sql(query(spark, awkward_dir), sql, awkward_dir)
