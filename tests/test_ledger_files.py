"""Tests for importing, exporting and reconciling ledger CSV files. The malformed records are synthetic."""

from datetime import date
from decimal import Decimal
from itertools import product
from pathlib import Path

import pytest

from tests import by_hand
from tests.awkward_tables import read_rows
from tests.helpers import assert_rows_equal, collect_sorted_rows, table
from tidytally.plans import ledger_jobs
from tidytally.queries import csv_files
from tidytally.session import temporary_settings
from tidytally.sources import ledger_csv, owner_folders
from tidytally.sources.ledger_store import LedgerStore
from tidytally.sources.snapshots import SnapshotStore


def test_ledger_import_matches_reference_parser(spark, data_dir):
    assert_rows_equal(
        csv_files.ledger_import(spark, data_dir),
        by_hand.parse_expense_records(read_rows(data_dir, "ledger_files")),
    )


def test_budget_import_matches_reference_parser(spark, data_dir):
    assert_rows_equal(
        csv_files.budget_import(spark, data_dir),
        by_hand.budgets(read_rows(data_dir, "ledger_files")),
    )


def test_reconcile_matches_reference_implementation(spark, data_dir):
    expected = by_hand.find_differences(
        read_rows(data_dir, "ledger_files"), read_rows(data_dir, "expenses")
    )
    assert_rows_equal(csv_files.ledger_reconcile(spark, data_dir), expected)


@pytest.mark.parametrize(
    "query",
    [csv_files.ledger_import, csv_files.budget_import, csv_files.ledger_reconcile],
)
def test_missing_tables_return_no_rows(spark, tmp_path, query):
    assert query(spark, str(tmp_path)).collect() == []


def test_imports_owner_files_and_quarantines_malformed_records(spark, tmp_path):
    for name, content in {
        "7/expense.csv": 'id,date,category,description,amount\n1,2026-1-5,Food,"12"" pizza",9.995\nx,,,,\n',
        "7/budget.csv": "category,monthly Limit\nFood,30\nBooks,lots\n",
        "8/expense.csv": 'id,date,category,description,amount\n4,,Books,6" rule,2\n5,,,N/A,\n',
        "9/other.csv": "a\n1\n",
    }.items():
        path = tmp_path / "owners" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(content)
    store = LedgerStore(spark, str(tmp_path / "store"))
    owner_files_df = owner_folders.read_owner_files(spark, str(tmp_path / "owners"))

    ledger_snapshot = ledger_jobs.import_ledgers(store, owner_files_df, "first")
    budget_snapshot = ledger_jobs.import_budgets(store, owner_files_df, "first")

    assert collect_sorted_rows(store.expenses()) == [
        (7, 1, date(2026, 1, 5), "Food", '12" pizza', Decimal("10.00")),
        (8, 4, None, "Books", '6" rule', Decimal("2.00")),
        (8, 5, None, None, "N/A", None),
    ]
    assert collect_sorted_rows(store.budgets()) == [(7, "Food", Decimal("30.00"))]
    columns = ["ledger_id", "record_no", "problem", "record_text"]
    assert collect_sorted_rows(
        ledger_snapshot.read("quarantined_expenses").select(columns)
    ) == [(7, 2, "bad_id", "x,,,,")]
    assert collect_sorted_rows(
        budget_snapshot.read("quarantined_budgets").select(columns)
    ) == [(7, 2, "bad_limit", "Books,lots")]


def test_large_owner_file_is_read_in_splits(spark, awkward_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(owner_folders, "LARGEST_WHOLE_FILE", 3_000)
    input_files = [
        file for file in read_rows(awkward_dir, "ledger_files") if file[1] in (1, 2)
    ]
    for _, ledger_id, name, content in input_files:
        (tmp_path / "my owners" / str(ledger_id)).mkdir(parents=True, exist_ok=True)
        (tmp_path / "my owners" / str(ledger_id) / name).write_bytes(content.encode())

    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": 1_000}):
        owner_files_df = owner_folders.read_owner_files(
            spark, str(tmp_path / "my owners")
        )

    assert owner_files_df.count() > len(input_files)
    assert_rows_equal(
        ledger_csv.expense_records(owner_files_df).drop("record_text"),
        by_hand.parse_expense_records(input_files),
    )


def test_missing_directory_returns_empty_ledger_with_schema(spark, tmp_path):
    records_df = ledger_csv.expense_records(
        owner_folders.read_owner_files(spark, str(tmp_path / "nowhere"))
    )
    assert records_df.collect() == []
    assert dict(records_df.dtypes)["amount"] == "decimal(18,2)"


def test_parses_long_quoted_fields_without_stack_overflow(spark):
    description = 'say "hi",\n' * 40_000
    content = (
        'id,date,category,description,amount\n1,,Food,"'
        + description.replace('"', '""')
        + '",2\n'
    )
    records_df = ledger_csv.expense_records(
        table(spark, "ledger_files", [(1, 1, "expense.csv", content)])
    )
    assert [(row.description, row.amount) for row in records_df.collect()] == [
        (description, Decimal(2))
    ]


def test_export_round_trips_special_characters(spark, tmp_path):
    texts = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product('a ",\\\n\r\0#\t\N{BOM}', repeat=length)
    ]
    dates = [date(1, 1, 1), date(1582, 10, 10), date(9999, 12, 31), None]
    rows = [
        (
            1,
            expense_id,
            dates[expense_id % 4],
            text,
            text,
            Decimal("-9999999999999999.99") if expense_id % 2 else None,
        )
        for expense_id, text in enumerate([*texts, "N/A", "null", "x" * 100_000])
    ]
    export_store = SnapshotStore(spark, str(tmp_path))

    first_export = ledger_jobs.export_ledgers(
        table(spark, "expenses", rows), export_store, "first"
    )
    second_export = ledger_jobs.export_ledgers(
        ledger_jobs.load_export(first_export), export_store, "second"
    )

    assert first_export.path != second_export.path
    assert_rows_equal(ledger_jobs.load_export(first_export), rows)
    assert_rows_equal(ledger_jobs.load_export(second_export), rows)
    for part in Path(second_export.path).glob("ledgers/*.csv"):
        assert part.read_text().startswith(
            "ledger_id,id,date,category,description,amount\n"
        )
