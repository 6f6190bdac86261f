"""Jobs that update a ledger store.

Each job commits all of its output as one snapshot under the caller's ``batch`` name and returns
that snapshot. Jobs are atomic and idempotent: an interrupted job leaves the store unchanged, and
rerunning a completed job under the same name is a no-op. The snapshot also records the applied
requests, so a request resent in the same batch or any later one is applied only once.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull

from tidytally.concurrency import run_concurrently
from tidytally.operators.ledger import budgets, edits, reports, totals
from tidytally.operators.ledger.budget_reports import budget_check
from tidytally.operators.ledger.replay import (
    apply_replay_outcomes,
    replay,
    build_request_log,
)
from tidytally.operators.ledger.requests import (
    filter_accepted,
    filter_rejected,
    validate_budget_changes,
    validate_entries,
    without_resends,
)
from tidytally.operators.skew.joins import lookup_join
from tidytally.schemas import BUDGET_COLUMNS, EXPENSE_COLUMNS
from tidytally.sources import ledger_csv
from tidytally.sources.ledger_store import (
    APPLIED_CHANGES,
    APPLIED_ENTRIES,
    APPLIED_REMOVALS,
    LedgerStore,
    write_budgets,
    write_expenses,
)
from tidytally.sources.scratch import stage, stage_with_count
from tidytally.sources.snapshots import Snapshot, SnapshotStore


def import_owner_files(
    store: LedgerStore, owner_files: DataFrame, batch: str, *, replace_all: bool = False
) -> Snapshot:
    """Combine ``import_ledgers`` and ``import_budgets`` in one snapshot. ``replace_all`` drops owners with no file."""

    def write(snapshot: Snapshot) -> None:
        run_concurrently(
            store.spark,
            lambda: _import_expenses(snapshot, store, owner_files, replace_all),
            lambda: _import_limits(snapshot, store, owner_files, replace_all),
        )

    return store.commit(f"import/{batch}", write)


def import_ledgers(store: LedgerStore, owner_files: DataFrame, batch: str) -> Snapshot:
    """Overwrite the ``expenses`` of each owner with an expense file, even a header-only one. Other ledgers are kept.

    Imported rows have a ``record_no``. Malformed records go to ``quarantined_expenses``. Empty and unreadable
    files are skipped, and unreadable ones are listed with their error in ``expense_files``.
    """
    return store.commit(
        f"import-ledgers/{batch}",
        lambda snapshot: _import_expenses(snapshot, store, owner_files),
    )


def import_budgets(store: LedgerStore, owner_files: DataFrame, batch: str) -> Snapshot:
    """Overwrite the ``budgets`` of each owner with a budget file, as ``import_ledgers`` does for expenses.

    Imported rows have ``n_records``. The side outputs are ``quarantined_budgets`` and ``budget_files``.
    """
    return store.commit(
        f"import-budgets/{batch}",
        lambda snapshot: _import_limits(snapshot, store, owner_files),
    )


def export_ledgers(
    expenses: DataFrame, export_store: SnapshotStore, batch: str
) -> Snapshot:
    """Export all ledgers as a new CSV snapshot that round-trips through ``load_export``."""
    export_df = expenses.select(EXPENSE_COLUMNS).toDF(*ledger_csv.EXPORT_HEADER)
    return export_store.commit(
        f"export-ledgers/{batch}",
        lambda snapshot: snapshot.write("ledgers", export_df, as_csv=True),
    )


def load_export(snapshot: Snapshot) -> DataFrame:
    """Read the expenses from a snapshot written by ``export_ledgers``. Empty strings are read as null."""
    return snapshot.read("ledgers").toDF(*EXPENSE_COLUMNS)


def export_budgets(
    budget_limits: DataFrame, export_store: SnapshotStore, batch: str
) -> Snapshot:
    """Export all budgets as a new CSV snapshot in the ``LedgerStore`` storage format."""
    export_df = budget_limits.select(BUDGET_COLUMNS)
    return export_store.commit(
        f"export-budgets/{batch}", lambda snapshot: write_budgets(snapshot, export_df)
    )


def add_expenses(store: LedgerStore, entries: DataFrame, batch: str) -> Snapshot:
    """Append valid entries to ``expenses`` and write invalid ones to ``rejected_entries``."""

    def write(snapshot: Snapshot) -> None:
        new_entries = store.take_in(snapshot, entries, APPLIED_ENTRIES)
        validated_entries, n_rows = stage_with_count(
            validate_entries(without_resends(new_entries))
        )
        run_concurrently(
            store.spark,
            lambda: write_expenses(
                snapshot,
                edits.append_entries(
                    store.expenses(), filter_accepted(validated_entries), n_rows
                ),
            ),
            lambda: snapshot.write(
                "rejected_entries", filter_rejected(validated_entries)
            ),
        )

    return store.commit(f"add/{batch}", write)


def delete_expenses(store: LedgerStore, removals: DataFrame, batch: str) -> Snapshot:
    """Delete the requested ids from ``expenses`` and write unmatched requests to ``failed_removals``."""

    def write(snapshot: Snapshot) -> None:
        expenses = store.expenses()
        new_removals = store.take_in(snapshot, removals, APPLIED_REMOVALS)
        failed_removals = edits.removal_outcomes(expenses, new_removals).filter(
            col("outcome") != edits.DELETED
        )
        run_concurrently(
            store.spark,
            lambda: write_expenses(
                snapshot, edits.delete_expenses(expenses, new_removals)
            ),
            lambda: snapshot.write(
                "failed_removals", failed_removals.drop("rows_removed")
            ),
        )

    return store.commit(f"delete/{batch}", write)


def replay_requests(
    store: LedgerStore, entries: DataFrame, removals: DataFrame, batch: str
) -> Snapshot:
    """Apply inserts and deletes to ``expenses`` in ``seq`` order, recording ``request_outcomes``."""
    return store.commit(
        f"replay/{batch}",
        lambda snapshot: _replay_requests(snapshot, store, entries, removals),
    )


def set_budgets(store: LedgerStore, changes: DataFrame, batch: str) -> Snapshot:
    """Upsert valid changes into ``budgets``, recording ``budget_outcomes`` and ``rejected_changes``."""
    return store.commit(
        f"set-budgets/{batch}",
        lambda snapshot: _merge_budget_changes(snapshot, store, changes),
    )


def record_limit_history(
    store: LedgerStore, changes: DataFrame, batch: str
) -> Snapshot:
    """Write ``limit_history``, the version history produced by applying the changes to the stored budgets."""

    def write(snapshot: Snapshot) -> None:
        new_changes = store.unapplied(changes, APPLIED_CHANGES)
        valid_changes, n_rows = stage_with_count(
            without_resends(filter_accepted(validate_budget_changes(new_changes)))
        )
        snapshot.write(
            "limit_history",
            budgets.limit_history(store.budgets(), valid_changes, n_rows),
        )

    return store.commit(f"limit-history/{batch}", write)


def refresh_monthly_totals(
    store: LedgerStore, entries: DataFrame, removals: DataFrame, batch: str
) -> Snapshot:
    """Incrementally update ``monthly_totals`` with a batch of inserts and deletes, recording ``total_changes``.

    The totals cover one ledger snapshot, recorded in their metadata, plus the requests already aggregated but
    not yet applied to the ledgers (``pending_entries`` and ``pending_removals``). Removals are matched against
    the stored rows. Totals are fully recomputed on the first run and whenever the ledger snapshot has changed.
    """

    def write(snapshot: Snapshot) -> None:
        ledger_snapshot = store.latest("expenses")
        previous_snapshot = store.latest("pending_entries")
        snapshot.notes["ledger_batch"] = ledger_snapshot and ledger_snapshot.batch
        valid_entries = without_resends(
            filter_accepted(validate_entries(entries)).drop("description")
        )
        new_entries = store.unapplied(valid_entries, APPLIED_ENTRIES)
        new_removals = store.unapplied(removals, APPLIED_REMOVALS)
        stored_expenses = effective_expenses = store.expenses()
        pending_requests = [new_entries, new_removals]
        if previous_snapshot:
            prior_entries = store.unapplied(
                previous_snapshot.read("pending_entries"), APPLIED_ENTRIES
            )
            prior_removals = store.unapplied(
                previous_snapshot.read("pending_removals"), APPLIED_REMOVALS
            )
            stored_expenses = edits.delete_expenses(stored_expenses, prior_removals)
            effective_expenses = stored_expenses.unionByName(
                prior_entries, allowMissingColumns=True
            )
            new_entries = new_entries.join(prior_entries, "seq", "left_anti")
            pending_requests = [
                new_entries.unionByName(prior_entries),
                without_resends(new_removals.unionByName(prior_removals)),
            ]

        def get_opening_totals() -> DataFrame:
            if previous_snapshot and previous_snapshot.notes == snapshot.notes:
                return previous_snapshot.read("monthly_totals")
            return snapshot.write(
                "opening_totals", totals.monthly_totals(effective_expenses)
            )

        opening_totals, _, _ = run_concurrently(
            store.spark,
            get_opening_totals,
            lambda: snapshot.write("pending_entries", pending_requests[0]),
            lambda: snapshot.write("pending_removals", pending_requests[1]),
        )
        deleted_expenses = edits.get_deleted_expenses(stored_expenses, new_removals)
        changes = snapshot.write(
            "total_changes",
            totals.compute_total_changes(opening_totals, new_entries, deleted_expenses),
        )
        snapshot.write(
            "monthly_totals", totals.merge_total_changes(opening_totals, changes)
        )

    return store.commit(f"refresh-totals/{batch}", write)


def close_month(
    store: LedgerStore,
    entries: DataFrame,
    removals: DataFrame,
    changes: DataFrame,
    month: date,
    batch: str | None = None,
) -> Snapshot:
    """Apply all requests, then write ``monthly_summary``, ``budget_check`` and ``top_expenses``.

    The reports read the newly written tables. ``month`` is any date in the month to check. Without a ``batch``
    name every call is a new batch, so closing a month again applies any requests received since the last close.
    """

    def write(snapshot: Snapshot) -> None:
        expenses, budget_limits = run_concurrently(
            store.spark,
            lambda: _replay_requests(snapshot, store, entries, removals),
            lambda: _merge_budget_changes(snapshot, store, changes),
        )
        run_concurrently(
            store.spark,
            lambda: snapshot.write(
                "monthly_summary", reports.monthly_summary(expenses)
            ),
            lambda: snapshot.write(
                "budget_check", budget_check(expenses, budget_limits, month)
            ),
            lambda: snapshot.write(
                "top_expenses",
                reports.format_for_display(reports.top_expenses(expenses)),
            ),
        )

    return store.commit(f"close/{batch or uuid.uuid4().hex}", write)


def _import_expenses(
    snapshot: Snapshot,
    store: LedgerStore,
    owner_files: DataFrame,
    replace_all: bool = False,
) -> None:
    records, file_statuses = run_concurrently(
        store.spark,
        lambda: stage(ledger_csv.expense_records(owner_files)),
        lambda: snapshot.write(
            "expense_files",
            ledger_csv.validate_files(owner_files, ledger_csv.EXPENSE_FILE),
        ),
    )
    valid_records = records.filter(isnull("problem")).drop("problem", "record_text")
    run_concurrently(
        store.spark,
        lambda: write_expenses(
            snapshot,
            _replace_imported_ledgers(
                store.expenses(), valid_records, file_statuses, replace_all
            ),
        ),
        lambda: snapshot.write(
            "quarantined_expenses", records.filter(isnotnull("problem"))
        ),
    )


def _import_limits(
    snapshot: Snapshot,
    store: LedgerStore,
    owner_files: DataFrame,
    replace_all: bool = False,
) -> None:
    records, file_statuses = run_concurrently(
        store.spark,
        lambda: stage(ledger_csv.parse_budget_records(owner_files)),
        lambda: snapshot.write(
            "budget_files",
            ledger_csv.validate_files(owner_files, ledger_csv.BUDGET_FILE),
        ),
    )
    budget_limits = ledger_csv.get_latest_budgets(records)
    run_concurrently(
        store.spark,
        lambda: write_budgets(
            snapshot,
            _replace_imported_ledgers(
                store.budgets(), budget_limits, file_statuses, replace_all
            ),
        ),
        lambda: snapshot.write(
            "quarantined_budgets", records.filter(isnotnull("problem"))
        ),
    )


def _replace_imported_ledgers(
    stored_df: DataFrame,
    imported_df: DataFrame,
    file_statuses: DataFrame,
    replace_all: bool,
) -> DataFrame:
    """Union the imported rows with the stored rows of owners that have no valid file."""
    n_files = file_statuses.count()
    if replace_all:
        stored_df = edits.filter_by_ledgers(stored_df, file_statuses, n_files)
    imported_ledger_ids = file_statuses.filter(isnull("problem")).select("ledger_id")
    retained_df = lookup_join(
        stored_df, imported_ledger_ids, ["ledger_id"], "left_anti", n_files
    )
    return imported_df.unionByName(retained_df, allowMissingColumns=True)


def _replay_requests(
    snapshot: Snapshot, store: LedgerStore, entries: DataFrame, removals: DataFrame
) -> DataFrame:
    expenses = store.expenses()
    entries, removals = run_concurrently(
        store.spark,
        lambda: store.take_in(snapshot, entries, APPLIED_ENTRIES),
        lambda: store.take_in(snapshot, removals, APPLIED_REMOVALS),
    )
    outcomes = replay(
        expenses, build_request_log(without_resends(entries), without_resends(removals))
    )
    updated_expenses, _ = run_concurrently(
        store.spark,
        lambda: write_expenses(snapshot, apply_replay_outcomes(expenses, outcomes)),
        lambda: snapshot.write("request_outcomes", outcomes),
    )
    return updated_expenses


def _merge_budget_changes(
    snapshot: Snapshot, store: LedgerStore, changes: DataFrame
) -> DataFrame:
    validated_changes = validate_budget_changes(
        store.take_in(snapshot, changes, APPLIED_CHANGES)
    )
    merged_budgets, _ = run_concurrently(
        store.spark,
        lambda: snapshot.write(
            "budget_outcomes",
            budgets.upsert_budgets(store.budgets(), filter_accepted(validated_changes)),
        ),
        lambda: snapshot.write(
            "rejected_changes", without_resends(filter_rejected(validated_changes))
        ),
    )
    return write_budgets(snapshot, merged_budgets.select(BUDGET_COLUMNS))
