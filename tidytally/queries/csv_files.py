"""Queries over CSV files: owners' ledger files, exports, and uploads with unknown schemas."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial, reduce
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, isnotnull, lit, struct

from tidytally.concurrency import run_concurrently
from tidytally.functions.columns import column
from tidytally.operators.cleaning.roles import CATEGORICAL, NUMERIC, OTHER, column_roles
from tidytally.operators.ledger.audits import reconcile
from tidytally.plans import ledger_jobs
from tidytally.plans.cleaning_jobs import clean_raw_csv, load_raw_csv
from tidytally.schemas import EXPENSE_VALUES
from tidytally.sources import ledger_csv
from tidytally.sources.ledger_store import LedgerStore
from tidytally.sources.owner_folders import read_owner_files, write_owner_folders
from tidytally.sources.raw_csv import RawCsv, open_uploads
from tidytally.sources.scratch import make_scratch_path, stage
from tidytally.sources.snapshots import SnapshotStore
from tidytally.sources.tables import read_or_empty, read_table, create_local_table

_Result = TypeVar("_Result")

_BATCH = "files"
_CELL_TYPES = {NUMERIC: "double", OTHER: "boolean", CATEGORICAL: "string"}


def ledger_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the owners' expense files and return both valid and quarantined records."""
    snapshot = ledger_jobs.import_ledgers(
        _create_store(spark), read_or_empty(spark, data_dir, "ledger_files"), _BATCH
    )
    quarantined = snapshot.read("quarantined_expenses").drop("record_text")
    return snapshot.read("expenses").unionByName(quarantined, allowMissingColumns=True)


def budget_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the owners' budget files and return the saved budgets."""
    snapshot = ledger_jobs.import_budgets(
        _create_store(spark), read_or_empty(spark, data_dir, "ledger_files"), _BATCH
    )
    return snapshot.read("budgets")


def ledger_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all ledgers to CSV and read them back."""
    export_store = SnapshotStore(spark, make_scratch_path(spark, "exports"))
    snapshot = ledger_jobs.export_ledgers(
        read_or_empty(spark, data_dir, "expenses"), export_store, _BATCH
    )
    return ledger_jobs.load_export(snapshot)


def budget_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all budgets to CSV and read them back."""
    export_store = _create_store(spark)
    ledger_jobs.export_budgets(
        read_or_empty(spark, data_dir, "budgets"), export_store, _BATCH
    )
    return export_store.budgets()


def owner_folders_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite each owner's stored data with their files and return all expenses and budgets."""
    store = LedgerStore(spark, make_scratch_path(spark, "store"), origin=data_dir)
    snapshot = ledger_jobs.import_owner_files(
        store, read_or_empty(spark, data_dir, "ledger_files"), _BATCH
    )
    expenses = snapshot.read("expenses").withColumns(
        {"kind": lit("expense"), "imported": isnotnull("record_no")}
    )
    budgets = snapshot.read("budgets").withColumns(
        {"kind": lit("budget"), "imported": isnotnull("n_records")}
    )
    budgets = budgets.fillna({"category": ""}).withColumnRenamed(
        "monthly_limit", "amount"
    )
    combined = expenses.unionByName(budgets, allowMissingColumns=True)
    return combined.select(
        "ledger_id", "kind", "expense_id", *EXPENSE_VALUES, "imported"
    )


def owner_folders_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export expenses and budgets to one folder per owner and read all records back."""
    output_dir = make_scratch_path(spark, "owners")
    write_owner_folders(
        read_or_empty(spark, data_dir, "expenses"),
        read_or_empty(spark, data_dir, "budgets"),
        output_dir,
    )
    owner_files = stage(read_owner_files(spark, output_dir))
    expenses = ledger_csv.expense_records(owner_files).withColumn(
        "file_name", lit(ledger_csv.EXPENSE_FILE)
    )
    budgets = ledger_csv.parse_budget_records(owner_files).withColumn(
        "file_name", lit(ledger_csv.BUDGET_FILE)
    )
    combined = expenses.unionByName(budgets, allowMissingColumns=True)
    return combined.select(
        "ledger_id",
        "file_name",
        "record_no",
        "expense_id",
        *EXPENSE_VALUES,
        "monthly_limit",
    )


def ledger_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expenses that differ between the owners' files and the stored ledgers."""
    owner_files = read_or_empty(spark, data_dir, "ledger_files")
    return reconcile(
        read_or_empty(spark, data_dir, "expenses"),
        ledger_csv.expense_records(owner_files),
        ledger_csv.filter_files_by_name(owner_files, ledger_csv.EXPENSE_FILE),
    )


def csv_scan_infer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name, inferred type, row count and missing value count of each column in each upload."""
    columns_by_upload = _for_each_upload(
        spark, data_dir, lambda raw_csv, _: raw_csv.infer_columns()
    )
    return create_local_table(
        spark,
        [
            (upload_id, *column_info)
            for upload_id, columns in columns_by_upload.items()
            for column_info in columns
        ],
        "upload_id bigint, column_no int, column_name string, inferred_type string, n_rows bigint, n_missing bigint",
    )


def csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each upload into a typed table and return one row per cell."""
    tables = _for_each_upload(spark, data_dir, load_raw_csv)
    return _unpivot_tables(
        spark,
        tables,
        {NUMERIC: "number_value", OTHER: "flag_value", CATEGORICAL: "text_value"},
    )


def clean_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and export each upload with the default pipeline and return one row per cleaned cell."""
    tables = _for_each_upload(
        spark,
        data_dir,
        lambda raw_csv, output_dir: clean_raw_csv(raw_csv, output_dir).cleaned.rows,
    )
    return _unpivot_tables(spark, tables, {NUMERIC: "scaled", OTHER: "flag_value"})


def _create_store(spark: SparkSession) -> LedgerStore:
    return LedgerStore(spark, make_scratch_path(spark, "store"))


def _for_each_upload(
    spark: SparkSession, data_dir: str, job: Callable[[RawCsv, str], _Result]
) -> dict[int, _Result]:
    """Run ``job`` on all uploads concurrently, with a separate output directory for each."""
    uploads = open_uploads(
        read_table(spark, data_dir, "uploads"),
        read_table(spark, data_dir, "upload_records"),
    )
    output_dir = make_scratch_path(spark, "uploads")
    results = run_concurrently(
        spark,
        *[
            partial(job, raw_csv, f"{output_dir}/{upload_id}")
            for upload_id, raw_csv in uploads.items()
        ],
    )
    return dict(zip(uploads, results, strict=True))


def _unpivot_tables(
    spark: SparkSession, tables: Mapping[int, DataFrame], outputs: Mapping[str, str]
) -> DataFrame:
    """Unpivot and union tables with different schemas, placing each value in the output column for its role."""

    def unpivot_table(upload_id: int, df: DataFrame) -> DataFrame:
        order_col = df.columns[0]
        cells = [
            struct(
                lit(column_no).alias("column_no"),
                *[
                    (column(name) if role == output_role else lit(None))
                    .cast(_CELL_TYPES[output_role])
                    .alias(output_col)
                    for output_role, output_col in outputs.items()
                ],
            )
            for column_no, (name, role) in enumerate(
                column_roles(df, [order_col]).items()
            )
        ]
        return df.select(lit(upload_id), column(order_col), inline(array(*cells)))

    value_schema = ", ".join(
        f"{output_col} {_CELL_TYPES[role]}" for role, output_col in outputs.items()
    )
    empty_df = create_local_table(
        spark, [], f"upload_id bigint, record_id bigint, column_no int, {value_schema}"
    )
    return reduce(
        DataFrame.union, [unpivot_table(*upload) for upload in tables.items()], empty_df
    )
