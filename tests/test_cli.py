"""End-to-end CLI tests, from input files to output files."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from tests.awkward_tables import write_table
from tests.helpers import collect_sorted_rows
from tidytally.cli import main


@pytest.fixture
def run(spark, capsys):
    def run_command(*args):
        main(list(map(str, args)))
        return Path(capsys.readouterr().out.splitlines()[0])

    return run_command


def read_data_lines(directory):
    return [
        line
        for part in sorted(directory.glob("*.csv"))
        for line in part.read_text().splitlines()[1:]
    ]


def test_ledger_workflow_end_to_end(run, tmp_path):
    owner_dir = tmp_path / "owners/5"
    store_dir = tmp_path / "store"
    entered_at = datetime(2026, 3, 2)
    owner_dir.mkdir(parents=True)
    (owner_dir / "expense.csv").write_text(
        "id,date,category,description,amount\n1,2026-03-01,Food,Soup,4.5\n"
    )
    (owner_dir / "budget.csv").write_text("category,monthly limit\nFood,10\n")
    write_table(
        tmp_path / "expense_entries.parquet",
        "expense_entries",
        [(1, 5, entered_at, "1", "Pie", "6", "")],
    )

    run("import", store_dir, owner_dir.parent, "--batch", "start")
    run("close-month", store_dir, tmp_path, "2026-03")

    def run_report(kind):
        return read_data_lines(
            run(
                "report",
                store_dir,
                tmp_path / kind,
                "--kind",
                kind,
                "--today",
                "2026-03-31",
                "--ledger",
                5,
            )
        )

    assert run_report("list") == [
        "5,1,1,2026-03-01,Food,Soup,$4.50,$10.50",
        "5,2,2,2026-03-02,Food,Pie,$6.00,$10.50",
    ]
    assert run_report("budgets") == ["5,Food,10.00,10.50,-0.50,over"]
    assert run_report("summary") == [
        "5,2026-03,1,Food,10.50,false",
        "5,2026-03,2,TOTAL,10.50,true",
    ]

    run("add", store_dir, tmp_path, "--batch", "resent")
    assert (
        len(
            read_data_lines(
                run("dump", store_dir, tmp_path / "dumps", "--batch", "all") / "ledgers"
            )
        )
        == 2
    )

    export_dir = run("export", store_dir, tmp_path / "exported") / "5"
    run(
        "import",
        store_dir,
        export_dir.rename(tmp_path / "my laptop"),
        "--ledger",
        6,
        "--batch",
        "copy",
    )
    combined_dir = run("export", store_dir, tmp_path / "both")
    for ledger_id in "56":
        assert read_data_lines(combined_dir / ledger_id) == [
            "Food,10.00",
            "1,2026-03-01,Food,Soup,4.50",
            "2,2026-03-02,Food,Pie,6.00",
        ]


def test_import_rejects_directory_without_owner_files(run, tmp_path, capsys):
    (tmp_path / "part-0.csv").write_text("a\n")
    with pytest.raises(SystemExit):
        run("import", tmp_path / "store", tmp_path, "--batch", "wrong", "--replace-all")
    assert "no expense.csv or budget.csv" in capsys.readouterr().err


def test_demo_removes_generated_duplicates(run, tmp_path):
    export_dir = run("demo", tmp_path)
    assert (
        len(read_data_lines(tmp_path / "sample_raw.csv")),
        len(read_data_lines(export_dir)),
    ) == (130, 120)


def test_builtin_query_writes_parquet_output(spark, run, sample_dir, tmp_path):
    assert (
        spark.read.parquet(
            str(run("query", "top_expenses_overall", sample_dir, tmp_path / "top"))
        ).count()
        == 5
    )


def test_streaming_query_resumes_from_saved_state(spark, run, tmp_path):
    source_dir = tmp_path / "expenses.parquet"
    source_dir.mkdir()
    for batch_id in (1, 2):
        write_table(
            source_dir / f"{batch_id}.parquet",
            "expenses",
            [(1, batch_id, date(2026, 1, 1), "Food", None, Decimal(5))],
        )
        output_dir = run(
            "query",
            "stream_monthly_totals",
            tmp_path,
            tmp_path / str(batch_id),
            "--state",
            tmp_path / "state",
        )
        (source_dir / f"{batch_id}.parquet").unlink()
    assert collect_sorted_rows(spark.read.parquet(str(output_dir))) == [
        (1, "2026-01", "Food", 10, 2)
    ]


def test_missing_file_exits_with_error_message(run, tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        run("clean", tmp_path / "absent.csv", tmp_path)
    assert exc_info.value.code == 1
    assert "no CSV file at" in capsys.readouterr().err
