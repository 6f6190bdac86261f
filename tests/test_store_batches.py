"""Test that successive batches on one store lose no data and apply each request exactly once."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.awkward_tables import write_table
from tests.helpers import collect_sorted_rows, table
from tidytally.operators.ledger.totals import monthly_totals
from tidytally.plans import ledger_jobs
from tidytally.sources.ledger_store import LedgerStore

NOON = datetime(2026, 3, 2, 12)
DAY = date(2026, 3, 2)


@pytest.fixture
def store(spark, tmp_path):
    expenses = [
        (ledger_id, 1, DAY, "Food", "Stored", Decimal(10))
        for ledger_id in (1, 2, 3, 4, 5)
    ]
    write_table(tmp_path / "expenses.parquet", "expenses", expenses)
    write_table(
        tmp_path / "budgets.parquet",
        "budgets",
        [(ledger_id, "Food", Decimal(20)) for ledger_id in (1, 2)],
    )
    return LedgerStore(spark, str(tmp_path / "store"), origin=str(tmp_path))


def create_entries_df(spark, *seqs):
    return table(
        spark,
        "expense_entries",
        [(seq, 1, NOON, "1", f"Entry {seq}", str(seq), "") for seq in seqs],
    )


def create_removals_df(spark, expense_ids_by_seq):
    return table(
        spark,
        "expense_removals",
        [(seq, 1, NOON, expense_id) for seq, expense_id in expense_ids_by_seq.items()],
    )


def changes(spark, limits_by_seq):
    return table(
        spark,
        "budget_changes",
        [(seq, 1, NOON, "1", limit) for seq, limit in limits_by_seq.items()],
    )


def collect_first_ledger(store):
    return collect_sorted_rows(
        store.expenses().filter("ledger_id = 1").select("expense_id", "description")
    )


@pytest.mark.parametrize(
    ("replace_all", "untouched"), [(False, [3, 4, 5]), (True, [4])]
)
def test_import_overwrites_from_valid_files_and_preserves_ledgers_with_malformed_files(
    spark, store, replace_all, untouched
):
    header = "id,date,category,description,amount\n"
    # The file with the unclosed quote is intentionally malformed.
    csv_by_ledger = {
        1: header + "7,,,Imported,\n",
        2: header,
        3: "\N{BOM}\r\n",
        4: header + '8,,,"open,\n9,,,,\n',
    }
    files = [
        (ledger_id, ledger_id, "expense.csv", text)
        for ledger_id, text in csv_by_ledger.items()
    ]
    files.append((9, 2, "budget.csv", "category,monthly_limit\nBooks,5\n"))

    result = ledger_jobs.import_owner_files(
        store, table(spark, "ledger_files", files), "some", replace_all=replace_all
    )

    expected = [(1, "Imported"), *[(ledger_id, "Stored") for ledger_id in untouched]]
    assert (
        collect_sorted_rows(store.expenses().select("ledger_id", "description"))
        == expected
    )
    assert (
        collect_sorted_rows(store.budgets())
        == [(1, "Food", 20), (2, "Books", 5)][replace_all:]
    )
    assert collect_sorted_rows(result.read("expense_files").dropna()) == [
        (4, "expense.csv", "unclosed_quote")
    ]


def test_requests_are_deduplicated_across_batches(spark, store):
    ledger_jobs.add_expenses(store, create_entries_df(spark, 1, 3), "first")
    ledger_jobs.delete_expenses(store, create_removals_df(spark, {4: 3}), "second")
    ledger_jobs.add_expenses(store, create_entries_df(spark, 2, 3), "third")
    ledger_jobs.replay_requests(
        store, create_entries_df(spark, 1), create_removals_df(spark, {4: 3}), "fourth"
    )

    assert collect_first_ledger(store) == [
        (1, "Stored"),
        (2, "Entry 1"),
        (3, "Entry 2"),
    ]


def test_rerunning_close_month_applies_only_new_requests(spark, store):
    ledger_jobs.close_month(
        store,
        create_entries_df(spark, 1),
        create_removals_df(spark, {}),
        changes(spark, {2: "11", 3: "30"}),
        DAY,
    )
    result = ledger_jobs.close_month(
        store,
        create_entries_df(spark, 1, 4),
        create_removals_df(spark, {}),
        changes(spark, {2: "11"}),
        DAY,
    )

    assert collect_first_ledger(store) == [
        (1, "Stored"),
        (2, "Entry 1"),
        (3, "Entry 4"),
    ]
    assert collect_sorted_rows(result.read("budget_check").filter("ledger_id = 1")) == [
        (1, "Food", 30, 15, 15, "ok")
    ]


def test_refreshed_monthly_totals_stay_consistent_with_ledgers_across_jobs(
    spark, store
):
    def refresh_and_get_total(batch_id, entries, removals):
        ledger_jobs.refresh_monthly_totals(store, entries, removals, batch_id)
        return store.current("monthly_totals").filter("ledger_id = 1").first().total

    assert (
        refresh_and_get_total(
            "first", create_entries_df(spark, 1), create_removals_df(spark, {2: 1})
        )
        == 1
    )
    assert (
        refresh_and_get_total(
            "second",
            create_entries_df(spark, 1, 3),
            create_removals_df(spark, {2: 1, 4: 1}),
        )
        == 4
    )
    ledger_jobs.replay_requests(
        store,
        create_entries_df(spark, 1, 3, 50),
        create_removals_df(spark, {2: 1, 4: 1}),
        "without a refresh",
    )
    assert (
        refresh_and_get_total(
            "third", create_entries_df(spark, 50), create_removals_df(spark, {})
        )
        == 54
    )
    assert collect_sorted_rows(store.current("monthly_totals")) == collect_sorted_rows(
        monthly_totals(store.expenses())
    )
