"""End-to-end cleaning runs. Each also exports its result as CSV and logs its metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidytally.plans.cleaning import DEFAULT_OPTIONS, CleaningOptions
from tidytally.plans.cleaning_audit import audit_cleaning
from tidytally.plans.cleaning_jobs import clean_all_variants, clean_table, run_demo
from tidytally.schemas import EXPENSE_KEY
from tidytally.sources.scratch import make_scratch_path
from tidytally.sources.snapshots import SnapshotStore
from tidytally.sources.tables import read_table


def clean_auto_label_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute staff records with median and mode, then deduplicate, label-encode and min-max scale them."""
    return _run_cleaning(spark, data_dir, "staff_records", DEFAULT_OPTIONS)


def clean_mean_label_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute staff records with mean and mode, then deduplicate, label-encode and standardize them."""
    return _run_cleaning(
        spark, data_dir, "staff_records", CleaningOptions("mean", "label", "standard")
    )


def clean_drop_onehot_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop staff records with missing values, then deduplicate, one-hot encode and min-max scale the rest."""
    return _run_cleaning(
        spark, data_dir, "staff_records", CleaningOptions("drop", "onehot", "minmax")
    )


def clean_auto_onehot_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute staff records with median and mode, then deduplicate, one-hot encode and standardize them."""
    return _run_cleaning(
        spark, data_dir, "staff_records", CleaningOptions("auto", "onehot", "standard")
    )


def clean_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run default cleaning on a wide table with high-cardinality text, all-null columns, booleans and dates."""
    return _run_cleaning(spark, data_dir, "survey_answers", DEFAULT_OPTIONS)


def clean_ledger_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run default cleaning on the ledgers, turning category, description and amount into features."""
    expenses = read_table(spark, data_dir, "expenses")
    return clean_table(
        expenses,
        "expenses",
        make_scratch_path(spark, "cleaning"),
        order=EXPENSE_KEY,
        keyed=True,
    ).cleaned.rows


def clean_all_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shapes of all twelve cleaned variants of the staff records."""
    return clean_all_variants(
        read_table(spark, data_dir, "staff_records"),
        make_scratch_path(spark, "variants"),
    )


def clean_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how default cleaning changes each column of the wide table."""
    audit_store = SnapshotStore(spark, make_scratch_path(spark, "audits"))
    snapshot = audit_cleaning(
        read_table(spark, data_dir, "survey_answers"), "survey_answers", audit_store
    )
    return snapshot.read("columns").drop("scale_mean", "scale_deviation")


def generate_messy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning demo on synthetic data sized to the staff row count, and return the uncleaned table."""
    messy_df, _ = run_demo(
        spark,
        read_table(spark, data_dir, "staff_records").count(),
        make_scratch_path(spark, "demo"),
    )
    return messy_df


def _run_cleaning(
    spark: SparkSession, data_dir: str, table: str, options: CleaningOptions
) -> DataFrame:
    run = clean_table(
        read_table(spark, data_dir, table),
        table,
        make_scratch_path(spark, "cleaning"),
        options,
    )
    return run.cleaned.encoded.spelled_out(options.scale)
