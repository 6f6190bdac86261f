"""Tests for jobs that modify a ledger store: auxiliary tables, ID reuse, failure recovery and idempotency."""

import random
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.awkward_tables import write_table
from tests.helpers import assert_rows_equal, collect_sorted_rows, table
from tidytally.operators.ledger import edits, replay
from tidytally.operators.ledger.id_reuse import LiveIds
from tidytally.operators.ledger.requests import filter_accepted, validate_entries
from tidytally.operators.ledger.totals import monthly_totals
from tidytally.plans import ledger_jobs
from tidytally.sources import files
from tidytally.sources.ledger_store import LedgerStore
from tidytally.sources.scratch import stage
from tidytally.sources.snapshots import SnapshotStore
from tidytally.sources.tables import read_table

NOON = datetime(2026, 2, 15, 12)

EXPENSES = [
    (1, 1, date(2026, 1, 5), "Food", "Lunch", Decimal("12.50")),
    (1, 4, date(2026, 1, 31), "Books", "Textbook", Decimal("80.00")),
    (1, 7, date(2026, 2, 1), "Food", "N/A", Decimal("30.00")),
    (1, 9, date(2026, 2, 28), "Transport", "Train", Decimal("45.25")),
    (1, 10, date(2025, 2, 10), "Food", "Dinner", Decimal("30.00")),
]
BUDGETS = [
    (1, "Food", Decimal("30.00")),
    (1, "Transport", Decimal("40.00")),
    (1, "", None),
]


@pytest.fixture
def store(spark, tmp_path):
    write_table(tmp_path / "expenses.parquet", "expenses", EXPENSES)
    write_table(tmp_path / "budgets.parquet", "budgets", BUDGETS)
    return LedgerStore(spark, str(tmp_path / "store"), origin=str(tmp_path))


def create_entries_df(spark, amounts):
    return table(
        spark,
        "expense_entries",
        [(seq, 1, NOON, "3", "Pen", amount, "") for seq, amount in amounts.items()],
    )


def create_removals_df(spark, ids):
    return table(
        spark,
        "expense_removals",
        [(seq, 1, NOON, expense_id) for seq, expense_id in ids.items()],
    )


def collect_expense_ids(store):
    return sorted(row.expense_id for row in store.expenses().collect())


def test_new_store_starts_at_id_one_and_rerun_is_idempotent(spark, tmp_path):
    store = LedgerStore(spark, str(tmp_path / "new"))

    snapshot = ledger_jobs.add_expenses(
        store, create_entries_df(spark, {1: "2", 2: "0", 3: "4"}), "monday"
    )
    ledger_jobs.add_expenses(store, create_entries_df(spark, {4: "1"}), "tuesday")
    rerun = ledger_jobs.add_expenses(
        LedgerStore(spark, store.root),
        create_entries_df(spark, {1: "2", 2: "0", 3: "4"}),
        "monday",
    )

    assert collect_expense_ids(store) == [1, 2, 3]
    assert rerun.path == snapshot.path
    assert collect_sorted_rows(rerun.read("rejected_entries")) == [
        (2, 1, NOON, "non_positive_amount")
    ]


def test_interrupted_commit_leaves_previous_snapshot_current(spark, store, monkeypatch):
    ledger_jobs.delete_expenses(store, create_removals_df(spark, {1: 1}), "first")

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(files, "publish", raise_interrupt)
        ledger_jobs.delete_expenses(store, create_removals_df(spark, {2: 4}), "second")
    assert collect_expense_ids(store) == [4, 7, 9, 10]

    snapshot = ledger_jobs.delete_expenses(
        store, create_removals_df(spark, {2: 4, 3: 4, 4: 99, 5: None}), "second"
    )
    assert collect_expense_ids(store) == [7, 9, 10]
    assert collect_sorted_rows(snapshot.read("failed_removals")) == [
        (3, 1, 4, "not_found"),
        (4, 1, 99, "not_found"),
        (5, 1, None, "invalid_input"),
    ]


def test_last_concurrent_writer_to_commit_fails(spark, tmp_path):
    def commit_competing_batch(_):
        SnapshotStore(spark, str(tmp_path)).commit("quick", lambda _: None)

    with pytest.raises(FileExistsError):
        SnapshotStore(spark, str(tmp_path)).commit("slow", commit_competing_batch)
    assert [
        snapshot.batch for snapshot in SnapshotStore(spark, str(tmp_path)).committed()
    ] == ["quick"]


def test_commit_removes_staged_tables_from_checkpoint_directory(spark, tmp_path):
    staged_paths = []

    def write_snapshot(snapshot):
        staged_df = stage(spark.range(3))
        staged_paths.extend(
            Path(uri.removeprefix("file:")) for uri in staged_df.inputFiles()
        )
        snapshot.write("numbers", staged_df)

    committed_snapshot = SnapshotStore(spark, str(tmp_path)).commit(
        "only", write_snapshot
    )

    assert committed_snapshot.read("numbers").count() == 3
    assert staged_paths[0].is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert not any(path.exists() for path in staged_paths)


def test_budget_upsert_is_idempotent_and_writes_csv(spark, store):
    raw_changes = [("1", "35"), ("6", "20"), ("1", "45"), ("0", "5")]
    changes_df = table(
        spark,
        "budget_changes",
        [(seq, 1, NOON, *fields) for seq, fields in enumerate(raw_changes)],
    )
    expected = [
        (1, "", None),
        (1, "Food", Decimal(45)),
        (1, "Health", Decimal(20)),
        (1, "Transport", Decimal(40)),
    ]

    snapshot = ledger_jobs.set_budgets(store, changes_df, "once")
    assert collect_sorted_rows(store.budgets()) == expected
    ledger_jobs.set_budgets(store, changes_df, "again")
    assert collect_sorted_rows(store.budgets()) == expected

    assert collect_sorted_rows(snapshot.read("rejected_changes")) == [
        (3, 1, NOON, "bad_category")
    ]
    assert (
        next(Path(snapshot.path).glob("budgets/*.csv"))
        .read_text()
        .startswith("ledger_id,category,monthly_limit\n")
    )


def test_close_month_reuses_freed_ids_and_reports_on_committed_state(spark, store):
    requests = (
        create_entries_df(spark, {3: "5", 5: "x", 6: "6"}),
        create_removals_df(spark, {1: 9, 2: 10, 4: 10, 6: 9}),
        table(spark, "budget_changes", [(7, 1, NOON, "3", "4.99")]),
    )

    first_snapshot = ledger_jobs.close_month(store, *requests, date(2026, 2, 1))
    second_snapshot = ledger_jobs.close_month(store, *requests, date(2026, 2, 1))

    assert second_snapshot.read("request_outcomes").isEmpty()
    assert collect_expense_ids(store) == [1, 4, 7, 8]
    assert collect_sorted_rows(
        first_snapshot.read("request_outcomes").select("seq", "outcome", "expense_id")
    ) == [
        (1, "deleted", 9),
        (2, "deleted", 10),
        (3, "added", 8),
        (4, "not_found", 10),
        (5, "invalid_input", None),
        (6, "added", 9),
        (6, "deleted", 9),
    ]
    assert collect_sorted_rows(
        second_snapshot.read("budget_check").select("category", "remaining", "status")
    ) == [
        ("", 0, "ok"),
        ("Books", Decimal("-0.01"), "over"),
        ("Food", 0, "ok"),
        ("Transport", 40, "ok"),
    ]
    assert collect_sorted_rows(
        second_snapshot.read("top_expenses").select("place", "amount_text")
    )[0] == (1, "$80.00")
    totals_df = (
        second_snapshot.read("monthly_summary")
        .filter("is_total")
        .select("month", "total")
    )
    assert collect_sorted_rows(totals_df) == [
        ("2026-01", Decimal("92.50")),
        ("2026-02", Decimal("35.00")),
    ]


@pytest.mark.parametrize(
    ("share_of_entries", "old_targets", "steps_from_largest"),
    [
        pytest.param(0.5, [], [-3, -2, -1, 0, 0, 1], id="near the top"),
        pytest.param(0.4, [1, 2, 4], [0, 0, 0, 0, -1, 1, 1, 1], id="old ids too"),
        pytest.param(0.0, [1, 2, 4], [], id="only old ids"),
    ],
)
def test_replay_is_exact_when_requests_exceed_single_task_limit(
    spark, store, as_if_large, share_of_entries, old_targets, steps_from_largest
):
    rng = random.Random(2)
    seq_by_live_id = {row[1]: None for row in EXPENSES}
    amounts, target_ids, outcomes = {}, {}, []
    for seq in range(300):
        max_id = max(seq_by_live_id, default=0)
        if rng.random() < share_of_entries:
            amounts[seq], seq_by_live_id[max_id + 1] = "1", seq
            outcomes.append("added")
        else:
            target_ids[seq] = rng.choice(
                [*old_targets, *(max_id + offset for offset in steps_from_largest)]
            )
            outcomes.append(
                "deleted" if target_ids[seq] in seq_by_live_id else "not_found"
            )
            seq_by_live_id.pop(target_ids[seq], None)

    snapshot = ledger_jobs.replay_requests(
        store,
        create_entries_df(spark, amounts),
        create_removals_df(spark, target_ids),
        "long",
    )

    assert_rows_equal(
        snapshot.read("expenses").select("expense_id", "seq"), seq_by_live_id.items()
    )
    assert_rows_equal(
        snapshot.read("request_outcomes").select("seq", "outcome"), enumerate(outcomes)
    )


@pytest.mark.parametrize("large", [False, True])
def test_only_removals_of_highest_ids_are_resolved_sequentially(
    spark, request, monkeypatch, large
):
    if large:
        request.getfixturevalue("as_if_large")
    row_count = spark.sparkContext.accumulator(0)
    original_resolve = replay.resolve_removals
    monkeypatch.setattr(
        replay,
        "resolve_removals",
        lambda batches: original_resolve(
            row_count.add(len(batch)) or batch for batch in batches
        ),
    )
    keys = [
        *((1, expense_id) for expense_id in range(1, 301)),
        *((ledger_id, 1) for ledger_id in range(2, 50)),
    ]
    expenses_df = table(
        spark, "expenses", [(*key, None, None, None, None) for key in keys]
    )
    target_ids = (
        {seq: seq for seq in range(1, 200)}
        | {seq: 10 * seq for seq in range(200, 250)}
        | {250: 300}
    )

    outcomes_df = replay.replay(
        expenses_df,
        replay.build_request_log(
            create_entries_df(spark, {251: "1"}), create_removals_df(spark, target_ids)
        ),
    )

    assert dict(outcomes_df.groupBy("outcome").count().collect()) == {
        "deleted": 200,
        "not_found": 50,
        "added": 1,
    }
    assert outcomes_df.filter("NOT is_removal").first().expense_id == 300
    # Only three rows reach the sequential pass: one removal, its target ID and the next lower ID.
    assert row_count.value == 3


@settings(database=None)
@given(
    st.sets(st.integers(-4, 8)),
    st.lists(st.tuples(st.integers(0, 3), st.integers(-4, 14))),
)
def test_live_ids_match_set_semantics(stored, steps):
    live_ids, expected = LiveIds(), set(stored)
    for expense_id in sorted(stored):
        live_ids.add_run(expense_id, 1)
    for n_entries, target_id in steps:
        expected |= set(range(live_ids.largest + 1, live_ids.largest + 1 + n_entries))
        live_ids.add_run(live_ids.largest + 1, n_entries)
        assert live_ids.remove(target_id) == (target_id in expected)
        expected.discard(target_id)
        assert live_ids.largest == max(expected, default=0)


def test_refreshed_totals_match_full_recompute(spark, awkward_dir, tmp_path):
    store = LedgerStore(spark, str(tmp_path), origin=awkward_dir)
    entries_df = read_table(spark, awkward_dir, "expense_entries")
    removals_df = read_table(spark, awkward_dir, "expense_removals")

    for _ in range(2):
        ledger_jobs.refresh_monthly_totals(store, entries_df, removals_df, "batch")

    updated_df = edits.delete_expenses(store.expenses(), removals_df).unionByName(
        filter_accepted(validate_entries(entries_df.distinct())), True
    )
    assert collect_sorted_rows(store.current("monthly_totals")) == collect_sorted_rows(
        monthly_totals(updated_df)
    )
