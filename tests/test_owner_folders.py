"""Test export and import of per-owner CSV folders. The malformed files are synthetic test data."""

import csv
from collections import Counter
from itertools import product

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from tests import by_hand
from tests.awkward_tables import read_rows
from tests.helpers import assert_rows_equal, collect_sorted_rows, table
from tidytally.plans import ledger_jobs
from tidytally.queries import csv_files
from tidytally.sources import ledger_csv, owner_folders
from tidytally.sources.ledger_store import LedgerStore
from tidytally.sources.owner_folders import read_owner_files, write_owner_folders


def test_export_returns_all_rows_in_order(spark, data_dir):
    row_counts, expected = Counter(), []
    for ledger_id, *values in sorted(
        read_rows(data_dir, "expenses"), key=lambda row: row[:2]
    ):
        row_counts[ledger_id, "expense.csv"] += 1
        values = [None if value == "" else value for value in values]
        expected.append(
            (
                ledger_id,
                "expense.csv",
                row_counts[ledger_id, "expense.csv"],
                *values,
                None,
            )
        )
    for ledger_id, category, limit in sorted(
        read_rows(data_dir, "budgets"), key=lambda row: row[:2]
    ):
        row_counts[ledger_id, "budget.csv"] += 1
        values = None, None, category or None, None, None, limit
        expected.append(
            (ledger_id, "budget.csv", row_counts[ledger_id, "budget.csv"], *values)
        )
    assert_rows_equal(csv_files.owner_folders_export(spark, data_dir), expected)


def test_import_overwrites_ledgers_with_non_empty_files(spark, data_dir):
    files = read_rows(data_dir, "ledger_files")
    non_empty_files = {
        (ledger_id, name)
        for _, ledger_id, name, text in files
        if by_hand.parse_csv_records(text)
    }
    expenses = [
        (*row, False)
        for row in read_rows(data_dir, "expenses")
        if (row[0], "expense.csv") not in non_empty_files
    ]
    expenses += [
        (ledger_id, *values, True)
        for ledger_id, _, *values, invalid in by_hand.parse_expense_records(files)
        if not invalid
    ]
    budgets = [
        (*row, False)
        for row in read_rows(data_dir, "budgets")
        if (row[0], "budget.csv") not in non_empty_files
    ]
    budgets += [(*row[:3], True) for row in by_hand.budgets(files)]

    expected = [(ledger_id, "expense", *rest) for ledger_id, *rest in expenses]
    expected += [
        (ledger_id, "budget", None, None, category, None, *rest)
        for ledger_id, category, *rest in budgets
    ]
    assert_rows_equal(csv_files.owner_folders_import(spark, data_dir), expected)


def test_special_characters_round_trip_through_standard_csv_into_empty_store(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(owner_folders, "_LINES_PER_PART", 100)
    texts = [
        "".join(chars)
        for size in (1, 2, 3)
        for chars in product('a ",\\\n\r\0\N{BOM}', repeat=size)
    ]
    expenses = [
        (-7, expense_id, None, text, text, None)
        for expense_id, text in enumerate([*texts, "N/A", "null"], -250)
    ]
    budgets = [(-7, text, None) for text in texts]
    export_dir = tmp_path / "the owners [1]"
    store = LedgerStore(spark, str(tmp_path / "store"))

    write_owner_folders(
        table(spark, "expenses", expenses),
        table(spark, "budgets", budgets),
        str(export_dir),
    )
    ledger_jobs.import_owner_files(
        store, read_owner_files(spark, str(export_dir)), "all"
    )

    assert sorted(path.name for path in export_dir.rglob("*")) == [
        "-7",
        "budget.csv",
        "expense.csv",
    ]
    with (export_dir / "-7/expense.csv").open(newline="") as file:
        header, *records = csv.reader(file)
    assert header == ["id", "date", "category", "description", "amount"]
    assert records == [
        [str(expense_id), "", text, text, ""]
        for _, expense_id, _, text, _, _ in expenses
    ]
    assert_rows_equal(store.expenses(), expenses)
    assert_rows_equal(store.budgets(), budgets)


def test_failed_export_leaves_no_output_directory(spark, tmp_path):
    failing_df = (
        table(spark, "budgets", [(1, "Food", None)])
        .repartition(1)
        .withColumn("category", raise_error("stop"))
    )
    with pytest.raises(PySparkException):
        write_owner_folders(
            table(spark, "expenses", []), failing_df, str(tmp_path / "owners")
        )
    assert not (tmp_path / "owners").exists()


def test_empty_store_exports_no_rows(spark, empty_dir):
    assert csv_files.owner_folders_export(spark, empty_dir).collect() == []


def test_read_owner_files_avoids_driver_side_file_listing(spark, tmp_path):
    expected = [
        (ledger_id, "expense.csv", f"id\n{ledger_id}\n") for ledger_id in range(300)
    ]
    for ledger_id, name, text in expected:
        (tmp_path / str(ledger_id)).mkdir()
        (tmp_path / str(ledger_id) / name).write_text(text)

    files_df = read_owner_files(spark, str(tmp_path))

    assert not [path for path in files_df.inputFiles() if path.endswith(".csv")]
    assert_rows_equal(files_df.select("ledger_id", "file_name", "csv_text"), expected)


@pytest.mark.parametrize("largest_whole_file", [0, 1000])
def test_malformed_files_are_rejected_regardless_of_size(
    spark, tmp_path, monkeypatch, largest_whole_file
):
    monkeypatch.setattr(owner_folders, "LARGEST_WHOLE_FILE", largest_whole_file)
    contents = [
        b'\xef\xbb\xbf"i\nd"\n1,,,6" rule\n',
        b'id\n1,,,"open\n2\n',
        b"id\n1,,,caf\xe9\n",
        b"\n",
    ]
    for ledger_id, content in enumerate(contents):
        (tmp_path / str(ledger_id)).mkdir()
        (tmp_path / str(ledger_id) / "expense.csv").write_bytes(content)

    files_df = read_owner_files(spark, str(tmp_path))

    assert collect_sorted_rows(
        ledger_csv.expense_records(files_df).select("ledger_id", "description")
    ) == [(0, '6" rule')]
    validation_df = ledger_csv.validate_files(files_df, "expense.csv").drop("file_name")
    assert collect_sorted_rows(validation_df) == [
        (0, None),
        (1, "unclosed_quote"),
        (2, "not_utf8"),
    ]
