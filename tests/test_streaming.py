"""Streaming jobs match the batch result regardless of batch sizes, redeliveries and crashes."""

import os
import random
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward_tables import read_rows, write_table
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    collect_sorted_rows,
    table,
)
from tidytally.queries import streams_sql
from tidytally.queries.streams import STAFF_COLUMNS
from tidytally.schemas import SCHEMAS
from tidytally.session import temporary_settings
from tidytally.sources import files
from tidytally.sources.tables import read_table
from tidytally.streaming.cleaning import (
    CleanedArrivals,
    FirstOccurrences,
    MissingProfile,
)
from tidytally.streaming.feeds import Feed
from tidytally.streaming.job import StreamJob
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


class FileStreamFeeder:
    """Writes test data to streaming source directories one file at a time."""

    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.folder = folder
        self.n_files = 0

    def feed(self, name):
        (self.folder / name).mkdir(exist_ok=True)
        return Feed(
            self.spark, str(self.folder / name), SCHEMAS[name], files_per_batch=1
        )

    def deliver(self, name, rows):
        self.n_files += 1
        path = Path(self.feed(name).path) / f"{self.n_files}.parquet"
        write_table(path, name, rows)
        os.utime(path, (self.n_files, self.n_files))


@pytest.fixture
def deliveries(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(StreamJob, "merge_every", 2)
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": 2}):
        yield FileStreamFeeder(spark, tmp_path)


def run_until_crash(job, monkeypatch, *, after_commit):
    """Run the job and fail its next micro-batch just before or just after it commits its tables."""
    original_publish = files.publish

    def failing_publish(*args):
        if after_commit:
            original_publish(*args)
        raise RuntimeError("stopped on purpose")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped on purpose"
    ):
        patch.setattr(files, "publish", failing_publish)
        job.catch_up()


@pytest.mark.parametrize(
    ("job_class", "feed", "given", "in_order", "sql"),
    [
        pytest.param(*case, id=case[0].__name__)
        for case in (
            (MonthlyTotals, "expenses", [], False, streams_sql.STREAM_MONTHLY_TOTALS),
            (
                BudgetAlerts,
                "expenses",
                ["budgets"],
                False,
                streams_sql.STREAM_BUDGET_ALERTS,
            ),
            (TopExpenses, "expenses", [], False, streams_sql.STREAM_TOP_EXPENSES),
            (
                EntryOutcomes,
                "expense_entries",
                [],
                False,
                streams_sql.STREAM_ENTRY_OUTCOMES,
            ),
            (
                ExpenseIngest,
                "expense_entries",
                ["expenses"],
                True,
                streams_sql.STREAM_EXPENSE_INGEST,
            ),
            (
                BudgetUpserts,
                "budget_changes",
                ["budgets"],
                False,
                streams_sql.STREAM_BUDGET_UPSERT,
            ),
            (
                FirstOccurrences,
                "staff_arrivals",
                [STAFF_COLUMNS],
                True,
                streams_sql.STREAM_REMOVE_DUPLICATES,
            ),
            (
                CleanedArrivals,
                "staff_arrivals",
                ["staff_records"],
                False,
                streams_sql.STREAM_CLEAN_ROWS,
            ),
            (
                MissingProfile,
                "staff_arrivals",
                [STAFF_COLUMNS],
                False,
                streams_sql.STREAM_MISSING_PROFILE,
            ),
        )
    ],
)
def test_result_is_unaffected_by_batching_redeliveries_and_crashes(
    spark, awkward_dir, deliveries, monkeypatch, job_class, feed, given, in_order, sql
):
    def create_job():
        job_args = [
            read_table(spark, awkward_dir, arg) if isinstance(arg, str) else arg
            for arg in given
        ]
        return job_class(
            deliveries.feed(feed), *job_args, str(deliveries.folder / "job")
        )

    rows = read_rows(awkward_dir, feed)
    if in_order:
        rows.sort(key=lambda row: row[0])
    batch_size = len(rows) // 4 + 1
    redelivered_rows = (
        [] if feed == "expenses" else random.Random(0).sample(rows[:batch_size], 10)
    )
    expected_initial_rows = [
        (*row, None)
        for row in read_rows(awkward_dir, "budgets")
        if job_class is BudgetUpserts
    ]
    assert_rows_equal(create_job().catch_up(), expected_initial_rows)

    deliveries.deliver(feed, rows[:batch_size])
    run_until_crash(create_job(), monkeypatch, after_commit=True)
    deliveries.deliver(feed, rows[batch_size : 2 * batch_size])
    run_until_crash(create_job(), monkeypatch, after_commit=False)
    deliveries.deliver(feed, rows[2 * batch_size : 3 * batch_size] + redelivered_rows)
    deliveries.deliver(feed, rows[3 * batch_size :])

    assert_matches_sql(create_job().catch_up(), sql, awkward_dir)


def test_ledger_changes_preserve_order_when_one_feed_lags(
    spark, awkward_dir, deliveries, monkeypatch
):
    def create_job():
        feeds = deliveries.feed("expense_entries"), deliveries.feed("expense_removals")
        return LedgerChanges(
            *feeds,
            read_table(spark, awkward_dir, "expenses"),
            str(deliveries.folder / "job"),
        )

    entries = sorted(read_rows(awkward_dir, "expense_entries"), key=lambda row: row[0])
    removals = sorted(
        read_rows(awkward_dir, "expense_removals"), key=lambda row: row[0]
    )
    for batch in (entries[:60], entries[60:330], entries[330:] + entries[:5]):
        deliveries.deliver("expense_entries", batch)
    for batch in (removals[:100], removals[100:110] + removals[:5], removals[110:]):
        deliveries.deliver("expense_removals", batch)

    run_until_crash(create_job(), monkeypatch, after_commit=True)
    run_until_crash(create_job(), monkeypatch, after_commit=False)
    job = create_job()

    assert_matches_sql(job.catch_up(), streams_sql.STREAM_LEDGER_CHANGES, awkward_dir)
    assert job.table("waiting").isEmpty()
    assert {row[:2] for row in entries[:5] + removals[:5]} <= set(
        collect_sorted_rows(job.table("resent"))
    )


def test_appended_rows_are_compacted(spark, deliveries):
    for i in range(7):
        deliveries.deliver(
            "staff_arrivals", [(i, datetime(2026, 3, 1), float(i), *[None] * 5)]
        )
    feed = Feed(
        spark,
        deliveries.feed("staff_arrivals").path,
        SCHEMAS["staff_arrivals"],
        bytes_per_batch=1,
    )

    result_df = FirstOccurrences(
        feed, ["age"], str(deliveries.folder / "job")
    ).catch_up()

    assert collect_sorted_rows(result_df) == [(i, i) for i in range(7)]
    assert len({Path(path).parent for path in result_df.inputFiles()}) == 3


@pytest.mark.parametrize("job_class", [ExpenseIngest, LedgerChanges])
def test_out_of_order_record_is_not_treated_as_redelivery(spark, deliveries, job_class):
    for seqs in ((1, 3), (2, 3, 4)):
        deliveries.deliver(
            "expense_entries",
            [(seq, 1, datetime(2026, 3, 1), "1", "", "5", "") for seq in seqs],
        )
    feeds = map(
        deliveries.feed,
        ["expense_entries", "expense_removals"][: 1 + (job_class is LedgerChanges)],
    )
    job = job_class(
        *feeds, table(spark, "expenses", []), str(deliveries.folder / "job")
    )

    assert collect_sorted_rows(job.catch_up().select("seq", "expense_id")) == [
        (1, 1),
        (3, 2),
        (4, 3),
    ]
    assert collect_sorted_rows(job.table("resent")) == [(3, 1)]
    assert collect_sorted_rows(job.table("out_of_order").select("seq", "amount")) == [
        (2, 5)
    ]


def test_resumed_cleaner_reuses_saved_statistics(spark, awkward_dir, deliveries):
    training_df = read_table(spark, awkward_dir, "staff_records")
    state_dir = str(deliveries.folder / "job")
    CleanedArrivals(deliveries.feed("staff_arrivals"), training_df, state_dir)
    deliveries.deliver("staff_arrivals", read_rows(awkward_dir, "staff_arrivals"))

    resumed_job = CleanedArrivals(
        deliveries.feed("staff_arrivals"), training_df.filter("row_no < 0"), state_dir
    )

    assert_matches_sql(
        resumed_job.catch_up(), streams_sql.STREAM_CLEAN_ROWS, awkward_dir
    )
