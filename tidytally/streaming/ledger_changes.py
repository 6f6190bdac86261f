"""Streaming jobs that apply changes to ledgers and budgets.

Expense ids depend on request order, so the entry and removal feeds must each deliver new requests
in ``seq`` order. The highest ``seq`` read so far then serves as a high-water mark: requests at or
below it are not applied. Those already seen are recorded in the ``resent`` table. The rest violate
the ordering requirement and are stored in full in ``out_of_order``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, lit, row_number, struct, when

from tidytally.concurrency import run_concurrently
from tidytally.operators.ledger.budgets import current_limits, limit_versions
from tidytally.operators.ledger.edits import (
    ADDED,
    DELETED,
    filter_by_ledgers,
    largest_ids,
    assign_expense_ids,
)
from tidytally.operators.ledger.replay import replay, build_request_log
from tidytally.operators.ledger.requests import (
    filter_accepted,
    filter_rejected,
    validate_budget_changes,
    validate_entries,
    without_resends,
)
from tidytally.operators.skew.joins import lookup_join
from tidytally.schemas import EXPENSE_COLUMNS, EXPENSE_KEY, SCHEMAS
from tidytally.sources.scratch import stage_with_metric
from tidytally.streaming.feeds import Feed
from tidytally.streaming.job import LiveTable, StreamJob

_REJECTED_SCHEMA = (
    "seq bigint, ledger_id bigint, entered_at timestamp_ntz, reject_reason string"
)
_OUTCOMES_SCHEMA = (
    f"seq bigint, is_removal boolean, outcome string, {SCHEMAS['expenses']}"
)
_RESENT_TABLE = LiveTable("seq bigint, ledger_id bigint")


class BudgetUpserts(StreamJob):
    """Upserts budgets from a feed of limit changes, which may arrive in any order."""

    def __init__(self, changes: Feed, budgets: DataFrame, folder: str) -> None:
        self._stored = budgets
        tables = {
            "budgets": LiveTable(f"{SCHEMAS['budgets']}, seq bigint", self._newest),
            "rejected": LiveTable(_REJECTED_SCHEMA, without_resends),
        }
        super().__init__(validate_budget_changes(changes.stream()), folder, tables)

    def changes(
        self, batch: DataFrame, state: dict[str, Any]
    ) -> Mapping[str, DataFrame]:
        versions = (
            limit_versions(self._stored, filter_accepted(batch))
            if self.is_new
            else filter_accepted(batch)
        )
        return {
            "budgets": self._newest(versions),
            "rejected": without_resends(filter_rejected(batch)),
        }

    def result(self) -> DataFrame:
        saved_budgets = self.table("budgets")
        return (
            limit_versions(self._stored, saved_budgets)
            if self.is_new
            else saved_budgets
        )

    @staticmethod
    def _newest(versions: DataFrame) -> DataFrame:
        return current_limits(versions).drop("outcome")


class ExpenseIngest(StreamJob):
    """Validates user entries and appends each valid entry once, assigning its ledger's next expense id."""

    def __init__(self, entries: Feed, expenses: DataFrame, folder: str) -> None:
        self._stored = expenses
        validated_entries = validate_entries(entries.stream())
        tables = {
            "appended": LiveTable(f"seq bigint, {SCHEMAS['expenses']}"),
            "largest_ids": LiveTable(
                "ledger_id bigint, expense_id bigint", largest_ids
            ),
            "rejected": LiveTable(_REJECTED_SCHEMA),
            "resent": _RESENT_TABLE,
            "out_of_order": LiveTable(validated_entries.schema),
        }
        super().__init__(validated_entries, folder, tables)

    def changes(
        self, batch: DataFrame, state: dict[str, Any]
    ) -> Mapping[str, DataFrame]:
        is_in_order = _is_after_seq(state.get("last_entry"))
        staged_batch, (row_count, last_entry_seq, late_seq_range) = stage_with_metric(
            without_resends(batch),
            struct(
                count_if(is_in_order), F.max("seq"), _aggregate_seq_range(~is_in_order)
            ),
            self.spark,
        )
        new_entries = staged_batch.filter(is_in_order)
        if row_count:
            state["last_entry"] = last_entry_seq
        if self.is_new:
            max_ids = largest_ids(self._stored)
        else:
            max_ids = self.table("largest_ids").join(
                new_entries.select("ledger_id").distinct(), "ledger_id"
            )
        # A ledger's new maximum id is its previous maximum plus 1 for each accepted entry.
        id_increments = max_ids.unionByName(
            filter_accepted(new_entries).select("ledger_id", lit(1).alias("expense_id"))
        )
        return {
            "appended": assign_expense_ids(
                filter_accepted(new_entries), max_ids, row_count
            ),
            "largest_ids": id_increments.groupBy("ledger_id").agg(
                F.sum("expense_id").alias("expense_id")
            ),
            "rejected": filter_rejected(new_entries),
            **_classify_late_requests(
                self,
                staged_batch.filter(~is_in_order),
                late_seq_range,
                ["appended", "rejected"],
                ["seq"],
            ),
        }

    def result(self) -> DataFrame:
        return self.table("appended")


class LedgerChanges(StreamJob):
    """Applies an insert feed and a delete feed to the ledgers in ``seq`` order, allowing id reuse.

    A batch may advance further in one feed than in the other. Requests that follow a delivered but
    unread request in ``seq`` order are buffered in the ``waiting`` table for a later batch.

    ``outcomes`` is only an audit log. Batches read ledger state from ``changed``, which holds the latest state
    of every id ever added or deleted, filtered to the ledgers affected by the batch.
    """

    def __init__(
        self, entries: Feed, removals: Feed, expenses: DataFrame, folder: str
    ) -> None:
        self._entries = entries
        self._removals = removals
        self._stored = expenses
        request_log = build_request_log(entries.stream(), removals.stream())
        tables = {
            "outcomes": LiveTable(_OUTCOMES_SCHEMA),
            "changed": LiveTable(_OUTCOMES_SCHEMA, _get_latest_per_id),
            "waiting": LiveTable(request_log.schema, replace=True),
            "resent": _RESENT_TABLE,
            "out_of_order": LiveTable(request_log.schema),
        }
        super().__init__(request_log, folder, tables)

    def changes(
        self, batch: DataFrame, state: dict[str, Any]
    ) -> Mapping[str, DataFrame]:
        seq = col("seq")
        is_removal = col("is_removal")
        last_entry_seq = state.get("last_entry")
        last_removal_seq = state.get("last_removal")
        is_in_order = when(is_removal, _is_after_seq(last_removal_seq)).otherwise(
            _is_after_seq(last_entry_seq)
        )
        max_seq_per_feed = struct(
            F.max(when(is_in_order & ~is_removal, seq)).alias("last_entry"),
            F.max(when(is_in_order & is_removal, seq)).alias("last_removal"),
        )
        metrics = struct(max_seq_per_feed, _aggregate_seq_range(~is_in_order))
        staged_batch, (high_water_marks, late_seq_range) = stage_with_metric(
            without_resends(batch), metrics, self.spark
        )
        state.update(
            {
                key: max_seq
                for key, max_seq in high_water_marks.asDict().items()
                if max_seq is not None
            }
        )

        requests = staged_batch.filter(is_in_order).unionByName(self.table("waiting"))
        first_unread_seq, row_count = run_concurrently(
            self.spark, lambda: self._first_unread(state), requests.count
        )
        is_ready = lit(True) if first_unread_seq is None else seq < first_unread_seq
        ready_requests = requests.filter(is_ready)
        outcomes = replay(
            filter_by_ledgers(self.result(), ready_requests, row_count),
            ready_requests,
            row_count,
        )
        state["n_requests"] = state.get("n_requests", 0) + row_count
        return {
            "outcomes": outcomes,
            "changed": _get_latest_per_id(
                outcomes.filter(col("outcome").isin(ADDED, DELETED))
            ),
            "waiting": requests.filter(~is_ready),
            **_classify_late_requests(
                self,
                staged_batch.filter(~is_in_order),
                late_seq_range,
                ["outcomes", "waiting"],
                ["seq", "is_removal"],
            ),
        }

    def result(self) -> DataFrame:
        if self.is_new:
            return self._stored.withColumn("seq", lit(None).cast("bigint"))
        changed = self.table("changed")
        max_changed_rows = self.notes["n_requests"]
        unchanged = lookup_join(
            self._stored,
            changed.select(EXPENSE_KEY),
            EXPENSE_KEY,
            "left_anti",
            max_changed_rows,
        )
        added = changed.filter(col("outcome") == ADDED).select(*EXPENSE_COLUMNS, "seq")
        return unchanged.unionByName(added, allowMissingColumns=True)

    def _first_unread(self, state: Mapping[str, Any]) -> int | None:
        """Return the lowest ``seq`` delivered to either feed's folder but not yet read by a batch."""
        entries = (
            self._entries.delivered()
            .select("seq")
            .filter(_is_after_seq(state.get("last_entry")))
        )
        removals = (
            self._removals.delivered()
            .select("seq")
            .filter(_is_after_seq(state.get("last_removal")))
        )
        return entries.union(removals).agg(F.min("seq")).first()[0]


def _get_latest_per_id(outcomes: DataFrame) -> DataFrame:
    """Return the latest outcome per id. Spark drops older rows before the shuffle, so id reuse does not cause skew."""
    latest_first = Window.partitionBy(EXPENSE_KEY).orderBy(
        desc("seq"), desc("is_removal")
    )
    return (
        outcomes.withColumn("age", row_number().over(latest_first))
        .filter(col("age") == 1)
        .drop("age")
    )


def _aggregate_seq_range(is_included: Column) -> Column:
    seq = when(is_included, col("seq"))
    return struct(F.min(seq), F.max(seq))


def _classify_late_requests(
    job: StreamJob,
    requests: DataFrame,
    seq_range: Sequence[int | None],
    history_tables: Sequence[str],
    join_keys: list[str],
) -> dict[str, DataFrame]:
    """Split late requests into resent and out-of-order, based on whether ``history_tables`` contain their keys."""
    if seq_range[0] is None:
        return {}
    seen_keys = reduce(
        DataFrame.union,
        [
            job.table(name).select(join_keys)
            for name in (*history_tables, "out_of_order")
        ],
    )
    seen_keys = seen_keys.filter(col("seq").between(*seq_range))
    return {
        "resent": requests.join(seen_keys, join_keys, "left_semi").select(
            "seq", "ledger_id"
        ),
        "out_of_order": requests.join(seen_keys, join_keys, "left_anti"),
    }


def _is_after_seq(last_seq: int | None) -> Column:
    return lit(True) if last_seq is None else col("seq") > last_seq
