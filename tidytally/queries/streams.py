"""Streaming jobs that read tables as feeds and run until all available data is processed.

A run starts from scratch unless given the ``state`` directory of an earlier run, in which case it resumes
and reads only newly added files. A backlog is processed in micro-batches of about ``batch_bytes``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidytally.schemas import SCHEMAS
from tidytally.session import SHUFFLE_PARTITIONS_KEY
from tidytally.sources import files
from tidytally.sources.scratch import make_scratch_path
from tidytally.sources.tables import read_or_empty, read_table, get_table_path
from tidytally.streaming.cleaning import (
    CleanedArrivals,
    FirstOccurrences,
    MissingProfile,
)
from tidytally.streaming.feeds import BATCH_BYTES, Feed
from tidytally.streaming.ledger_changes import (
    BudgetUpserts,
    ExpenseIngest,
    LedgerChanges,
)
from tidytally.streaming.ledger_reports import (
    BudgetAlerts,
    EntryOutcomes,
    MonthlyTotals,
    TopExpenses,
)

STAFF_COLUMNS = ("age", "salary", "department", "education", "score", "experience")

_FEED_BYTES_PER_PARTITION = 16 << 20


def stream_expense_ingest(
    spark: SparkSession,
    data_dir: str,
    state: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Ingest the expense entry stream and return the appended rows."""
    feed = _create_feed(spark, data_dir, "expense_entries", batch_bytes)
    expenses = read_or_empty(spark, data_dir, "expenses")
    return ExpenseIngest(feed, expenses, _resolve_state_folder(spark, state)).catch_up()


def stream_ledger_changes(
    spark: SparkSession,
    data_dir: str,
    state: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply the insert and delete streams and return the updated ledgers."""
    feeds = [
        _create_feed(spark, data_dir, table, batch_bytes)
        for table in ("expense_entries", "expense_removals")
    ]
    return LedgerChanges(
        *feeds,
        read_or_empty(spark, data_dir, "expenses"),
        _resolve_state_folder(spark, state),
    ).catch_up()


def stream_budget_upsert(
    spark: SparkSession,
    data_dir: str,
    state: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Upsert the stream of limit changes and return the updated budgets."""
    feed = _create_feed(spark, data_dir, "budget_changes", batch_bytes)
    budgets = read_or_empty(spark, data_dir, "budgets")
    return BudgetUpserts(feed, budgets, _resolve_state_folder(spark, state)).catch_up()


def stream_monthly_totals(
    spark: SparkSession,
    data_dir: str,
    state: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Aggregate the expense stream into monthly category totals."""
    feed = _create_feed(spark, data_dir, "expenses", batch_bytes)
    return MonthlyTotals(feed, _resolve_state_folder(spark, state)).catch_up(
        _num_state_partitions(feed)
    )


def stream_budget_alerts(
    spark: SparkSession,
    data_dir: str,
    state: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Return the budgets whose monthly limits are exceeded by the streamed expenses."""
    feed = _create_feed(spark, data_dir, "expenses", batch_bytes)
    budgets = read_or_empty(spark, data_dir, "budgets")
    return BudgetAlerts(feed, budgets, _resolve_state_folder(spark, state)).catch_up(
        _num_state_partitions(feed)
    )


def stream_top_expenses(
    spark: SparkSession,
    data_dir: str,
    state: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Return the five largest expenses per ledger from the expense stream."""
    return TopExpenses(
        _create_feed(spark, data_dir, "expenses", batch_bytes),
        _resolve_state_folder(spark, state),
    ).catch_up()


def stream_entry_outcomes(
    spark: SparkSession,
    data_dir: str,
    state: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Count accepted and rejected entries per hour."""
    feed = _create_feed(spark, data_dir, "expense_entries", batch_bytes)
    return EntryOutcomes(feed, _resolve_state_folder(spark, state)).catch_up(
        _num_state_partitions(feed)
    )


def stream_remove_duplicates(
    spark: SparkSession,
    data_dir: str,
    state: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Deduplicate the ``staff_arrivals`` stream, keeping the first occurrence of each record."""
    feed = _create_feed(spark, data_dir, "staff_arrivals", batch_bytes)
    return FirstOccurrences(
        feed, STAFF_COLUMNS, _resolve_state_folder(spark, state)
    ).catch_up(_num_state_partitions(feed))


def stream_clean_rows(
    spark: SparkSession,
    data_dir: str,
    state: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Clean the ``staff_arrivals`` stream using parameters fitted on ``staff_records``."""
    feed = _create_feed(spark, data_dir, "staff_arrivals", batch_bytes)
    training_df = read_table(spark, data_dir, "staff_records")
    return CleanedArrivals(
        feed, training_df, _resolve_state_folder(spark, state)
    ).catch_up(_num_state_partitions(feed))


def stream_missing_profile(
    spark: SparkSession,
    data_dir: str,
    state: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Count missing values per day and column in the ``staff_arrivals`` stream."""
    feed = _create_feed(spark, data_dir, "staff_arrivals", batch_bytes)
    return MissingProfile(
        feed, STAFF_COLUMNS, _resolve_state_folder(spark, state)
    ).catch_up(_num_state_partitions(feed))


def _num_state_partitions(feed: Feed) -> int:
    """Derive the state partition count from a bounded feed's size, since AQE never coalesces state partitions."""
    spark = feed.spark
    num_partitions = (
        files.get_size_in_bytes(spark, feed.path) // _FEED_BYTES_PER_PARTITION
    )
    return min(
        max(num_partitions, spark.sparkContext.defaultParallelism),
        int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)),
    )


def _create_feed(
    spark: SparkSession, data_dir: str, table: str, batch_bytes: int
) -> Feed:
    return Feed(
        spark,
        get_table_path(data_dir, table),
        SCHEMAS[table],
        bytes_per_batch=batch_bytes,
    )


def _resolve_state_folder(spark: SparkSession, state: str | None) -> str:
    return state or make_scratch_path(spark, "stream")
