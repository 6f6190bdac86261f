"""Command-line interface: ``python -m tidytally <command>``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from tidytally.operators.cleaning.scaling import SCALE_METHODS
from tidytally.operators.ledger import budget_reports, reports
from tidytally.plans import cleaning_jobs, ledger_jobs
from tidytally.plans.cleaning import (
    DEFAULT_OPTIONS,
    ENCODE_METHODS,
    MISSING_STRATEGIES,
    CleaningOptions,
)
from tidytally.queries.catalog import QUERIES
from tidytally.session import build_session
from tidytally.sources import files
from tidytally.sources.csv_files import export_sorted_csv
from tidytally.sources.ledger_store import LedgerStore
from tidytally.sources.owner_folders import read_owner_files, write_owner_folders
from tidytally.sources.snapshots import SnapshotStore
from tidytally.sources.tables import read_or_empty

# Report name -> (builder function, sort columns).
_REPORTS: dict[str, tuple[Callable[[LedgerStore, date], DataFrame], list[str]]] = {
    "list": (
        lambda store, _: reports.list_expenses(store.expenses()),
        ["ledger_id", "line_no"],
    ),
    "summary": (
        lambda store, _: reports.monthly_summary(store.expenses()),
        ["ledger_id", "month", "line_no"],
    ),
    "budgets": (
        lambda store, today: budget_reports.budget_check(
            store.expenses(), store.budgets(), today
        ),
        ["ledger_id", "category"],
    ),
    "top": (
        lambda store, _: reports.format_for_display(
            reports.top_expenses(store.expenses())
        ),
        ["ledger_id", "place"],
    ),
}

# Command name -> (job function, help text, input request tables).
_REQUEST_JOBS = {
    "add": (ledger_jobs.add_expenses, "append typed entries", ["expense_entries"]),
    "delete": (
        ledger_jobs.delete_expenses,
        "delete expenses by id",
        ["expense_removals"],
    ),
    "replay": (
        ledger_jobs.replay_requests,
        "apply adds and deletes in order",
        ["expense_entries", "expense_removals"],
    ),
    "set-budgets": (ledger_jobs.set_budgets, "set monthly limits", ["budget_changes"]),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print its output path."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tidytally").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        args.master, dict(args.conf)
    )
    try:
        print(args.run(spark, args))
    except (FileNotFoundError, FileExistsError, ValueError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tidytally", description="Expense ledgers and table cleaning on Spark."
    )
    parser.add_argument("--master", help="Spark master URL")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_setting,
        metavar="KEY=VALUE",
        help="Spark setting",
    )
    parser.add_argument(
        "--origin",
        help="a folder of Parquet expenses and budgets that the store starts from",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, summary: str, handler: Callable[..., str], **path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        for arg_name, help_text in path_args.items():
            subparser.add_argument(arg_name, type=_normalize_path, help=help_text)
        return subparser

    clean_cmd = add_command(
        "clean",
        "clean a CSV file",
        _run_clean,
        csv="a headed CSV file or folder",
        output="output folder",
    )
    clean_cmd.add_argument(
        "--missing", choices=MISSING_STRATEGIES, default=DEFAULT_OPTIONS.missing
    )
    clean_cmd.add_argument(
        "--encode", choices=ENCODE_METHODS, default=DEFAULT_OPTIONS.encode
    )
    clean_cmd.add_argument(
        "--scale", choices=SCALE_METHODS, default=DEFAULT_OPTIONS.scale
    )

    demo_cmd = add_command(
        "demo", "make a messy CSV file and clean it", _run_demo, output="output folder"
    )
    demo_cmd.add_argument("--rows", type=int, default=120)
    demo_cmd.add_argument("--seed", type=int, default=42)

    store_help = "the ledger store's folder"
    requests_help = "a folder of Parquet request tables"
    close_cmd = add_command(
        "close-month",
        "apply all requests and write the reports",
        _close,
        store=store_help,
        requests=requests_help,
    )
    close_cmd.add_argument("month", type=_parse_month, help="YYYY-MM")
    close_cmd.add_argument(
        "--batch", help="a name for this run; a finished one is not repeated"
    )
    import_cmd = add_command(
        "import",
        "load the owners' CSV files",
        _run_import,
        store=store_help,
        folder="holds <ledger_id>/*.csv",
    )
    import_cmd.add_argument(
        "--ledger", type=int, help="the folder, whatever its name, is this one owner's"
    )
    import_cmd.add_argument(
        "--replace-all",
        action="store_true",
        help="drop the ledgers and budgets that have no file",
    )
    add_command(
        "export",
        "save one folder per owner, as import reads them",
        _run_export,
        store=store_help,
        folder="a new folder",
    )
    for batch_cmd in (
        import_cmd,
        add_command(
            "dump",
            "save all ledgers as one CSV table",
            _run_dump,
            store=store_help,
            folder="where the dumps are kept",
        ),
        *[
            add_command(
                name,
                summary,
                _run_request_job,
                store=store_help,
                requests=requests_help,
            )
            for name, (_, summary, _) in _REQUEST_JOBS.items()
        ],
    ):
        batch_cmd.add_argument(
            "--batch",
            required=True,
            help="a name for this run; a finished one is not repeated",
        )

    report_cmd = add_command(
        "report",
        "write a report as CSV",
        _run_report,
        store=store_help,
        output="a new folder",
    )
    report_cmd.add_argument("--kind", choices=_REPORTS, required=True)
    report_cmd.add_argument(
        "--today", type=date.fromisoformat, default=date.today(), help="YYYY-MM-DD"
    )
    report_cmd.add_argument("--ledger", type=int, help="only this ledger")

    query_cmd = add_command(
        "query", "run a ready-made query and save its result as Parquet", _run_query
    )
    query_cmd.epilog = "queries:\n" + "\n".join(
        f"  {name:<30}{query.__doc__}" for name, query in QUERIES.items()
    )
    query_cmd.formatter_class = argparse.RawDescriptionHelpFormatter
    query_cmd.add_argument("name", choices=QUERIES, metavar="name", help="see below")
    query_cmd.add_argument(
        "data", type=_normalize_path, help="a folder of Parquet tables"
    )
    query_cmd.add_argument("output", type=_normalize_path, help="a new folder")
    query_cmd.add_argument(
        "--state",
        type=_normalize_path,
        help="for stream queries: a folder from which the next run resumes",
    )
    query_cmd.add_argument(
        "--batch-bytes",
        type=int,
        help="for stream queries: about how much of a feed one batch reads",
    )
    return parser


def _normalize_path(text: str) -> str:
    return text.rstrip("/") or text


def _parse_setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _parse_month(text: str) -> date:
    return datetime.strptime(text, "%Y-%m").date()


def _run_clean(spark: SparkSession, args: argparse.Namespace) -> str:
    options = CleaningOptions(args.missing, args.encode, args.scale)
    return cleaning_jobs.clean_csv(spark, args.csv, args.output, options).export_path


def _run_demo(spark: SparkSession, args: argparse.Namespace) -> str:
    return cleaning_jobs.run_demo(spark, args.rows, args.output, args.seed)[
        1
    ].export_path


def _run_import(spark: SparkSession, args: argparse.Namespace) -> str:
    owner_files = read_owner_files(
        spark, _require_folder(spark, args.folder), args.ledger
    )
    if owner_files.isEmpty():
        raise FileNotFoundError(f"no expense.csv or budget.csv under {args.folder}")
    snapshot = ledger_jobs.import_owner_files(
        _open_store(spark, args), owner_files, args.batch, replace_all=args.replace_all
    )
    for name in (
        "expense_files",
        "budget_files",
        "quarantined_expenses",
        "quarantined_budgets",
    ):
        if n_rejected := snapshot.read(name).filter(isnotnull("problem")).count():
            logging.getLogger("tidytally").warning(
                "%d left out; see %s/%s", n_rejected, snapshot.path, name
            )
    return snapshot.path


def _run_export(spark: SparkSession, args: argparse.Namespace) -> str:
    store = _open_store(spark, args)
    write_owner_folders(store.expenses(), store.budgets(), args.folder)
    return args.folder


def _run_dump(spark: SparkSession, args: argparse.Namespace) -> str:
    store = _open_store(spark, args)
    export_store = SnapshotStore(spark, args.folder)
    ledger_export = ledger_jobs.export_ledgers(
        store.expenses(), export_store, args.batch
    )
    budget_export = ledger_jobs.export_budgets(
        store.budgets(), export_store, args.batch
    )
    return f"{ledger_export.path}\n{budget_export.path}"


def _run_request_job(spark: SparkSession, args: argparse.Namespace) -> str:
    job, _, tables = _REQUEST_JOBS[args.command]
    return job(
        _open_store(spark, args),
        *_read_requests(spark, args.requests, tables),
        args.batch,
    ).path


def _close(spark: SparkSession, args: argparse.Namespace) -> str:
    requests = _read_requests(
        spark, args.requests, ["expense_entries", "expense_removals", "budget_changes"]
    )
    return ledger_jobs.close_month(
        _open_store(spark, args), *requests, args.month, args.batch
    ).path


def _run_report(spark: SparkSession, args: argparse.Namespace) -> str:
    build_report, sort_columns = _REPORTS[args.kind]
    report_df = build_report(_open_store(spark, args), args.today)
    if args.ledger is not None:
        report_df = report_df.filter(col("ledger_id") == args.ledger)
    export_sorted_csv(report_df, args.output, sort_columns, keep_order=True)
    return args.output


def _run_query(spark: SparkSession, args: argparse.Namespace) -> str:
    options = {
        name: value
        for name in ("state", "batch_bytes")
        if (value := getattr(args, name))
    }
    if options and not args.name.startswith("stream_"):
        raise ValueError("only stream queries take --state and --batch-bytes")
    QUERIES[args.name](
        spark, _require_folder(spark, args.data), **options
    ).write.parquet(args.output)
    return args.output


def _open_store(spark: SparkSession, args: argparse.Namespace) -> LedgerStore:
    return LedgerStore(spark, args.store, args.origin)


def _read_requests(
    spark: SparkSession, folder: str, tables: Sequence[str]
) -> list[DataFrame]:
    return [
        read_or_empty(spark, _require_folder(spark, folder), table) for table in tables
    ]


def _require_folder(spark: SparkSession, folder: str) -> str:
    """Raise if the input folder is missing, so a mistyped path cannot commit an empty batch."""
    if not files.exists(spark, folder):
        raise FileNotFoundError(f"no folder at {folder}")
    return folder
