"""Persist ledgers and budgets between runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tidytally.functions.dates import truncate_to_month
from tidytally.schemas import BUDGET_COLUMNS, EXPENSE_COLUMNS
from tidytally.sources.scratch import stage
from tidytally.sources.snapshots import Snapshot, SnapshotStore
from tidytally.sources.tables import read_or_empty

# Snapshot tables that record the ``seq`` of each applied request.
APPLIED_ENTRIES = "applied_entries"
APPLIED_REMOVALS = "applied_removals"
APPLIED_CHANGES = "applied_changes"


class LedgerStore(SnapshotStore):
    """Snapshot store for the ``expenses`` and ``budgets`` tables.

    A table with no snapshot yet falls back to ``origin``, a read-only folder of Parquet tables.
    A table missing from both locations is treated as empty.
    """

    def __init__(
        self, spark: SparkSession, root: str, origin: str | None = None
    ) -> None:
        super().__init__(spark, root)
        self.origin = origin

    def expenses(self) -> DataFrame:
        """Return the latest saved expenses for all ledgers."""
        return self._table("expenses").select(EXPENSE_COLUMNS)

    def budgets(self) -> DataFrame:
        """Return the latest saved budgets for all ledgers."""
        return _normalize_budgets(self._table("budgets"))

    def unapplied(self, requests: DataFrame, applied_table: str) -> DataFrame:
        """Return the requests whose ``seq`` is not in the ``applied_table`` of any committed snapshot.

        The scan is filtered to the requests' ``seq`` range, so older snapshots cost only a Parquet footer read.
        """
        applied_paths = [
            f"{snapshot.path}/{applied_table}"
            for snapshot in self.committed()
            if applied_table in snapshot.tables
        ]
        if not applied_paths:
            return requests
        in_range = col("seq").between(
            *map(lit, requests.agg(F.min("seq"), F.max("seq")).first())
        )
        applied_seqs = (
            self.spark.read.schema("seq bigint")
            .parquet(*applied_paths)
            .filter(in_range)
        )
        return stage(
            requests.distinct().join(applied_seqs.distinct(), "seq", "left_anti")
        )

    def take_in(
        self, snapshot: Snapshot, requests: DataFrame, applied_table: str
    ) -> DataFrame:
        """Return the ``unapplied`` requests and record them as applied, effective when the snapshot is committed."""
        new_requests = self.unapplied(requests, applied_table)
        snapshot.write(applied_table, new_requests.select("seq"))
        return new_requests

    def _table(self, name: str) -> DataFrame:
        snapshot_table = self.current(name)
        return (
            read_or_empty(self.spark, self.origin, name)
            if snapshot_table is None
            else snapshot_table
        )


def write_expenses(snapshot: Snapshot, expenses: DataFrame) -> DataFrame:
    """Write expenses sorted by month within each file, so monthly reports can skip other months' Parquet pages."""
    return snapshot.write(
        "expenses", expenses.sortWithinPartitions(truncate_to_month())
    )


def write_budgets(snapshot: Snapshot, budgets: DataFrame) -> DataFrame:
    """Write budgets as CSV so owners can read them directly, and return the saved copy."""
    return _normalize_budgets(snapshot.write("budgets", budgets, as_csv=True))


def _normalize_budgets(budgets: DataFrame) -> DataFrame:
    # The CSV reader returns empty strings as null, but a budget's category is never null.
    return budgets.select(BUDGET_COLUMNS).fillna({"category": ""})
