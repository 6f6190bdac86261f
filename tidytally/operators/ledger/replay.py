"""Replay a log of inserts and deletes with the same result as applying the requests sequentially.

An entry is assigned its ledger's current maximum id plus 1, so its id is a running sum: the stored
maximum id, plus 1 per entry, minus the ids freed by removing the maximum. The sums use sliced
windows. A removal that cannot free an id is resolved with a join. Only removals that may target the
ledger's maximum id depend on each other and require a sequential pass (see ``id_reuse``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    try_add,
    when,
)

from tidytally.operators.ledger.edits import ADDED, DELETED, NOT_FOUND, largest_ids
from tidytally.operators.ledger.id_reuse import RESOLVED_SCHEMA, resolve_removals
from tidytally.operators.ledger.requests import INVALID_INPUT, validate_entries
from tidytally.operators.skew.joins import lookup_join
from tidytally.operators.skew.windows import SlicedWindow, last_non_null, running_sum
from tidytally.schemas import CATEGORIES, EXPENSE_KEY, EXPENSE_VALUES
from tidytally.sources.scratch import stage, stage_with_count

# Requests apply in this order, so an entry comes before a removal with the same seq.
REQUEST_ORDER = ["seq", "is_removal"]


def build_request_log(
    entries: DataFrame, removals: DataFrame, categories: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Validate entries and removals and union them into one batch or streaming DataFrame."""
    inserts = (
        validate_entries(entries, categories)
        .drop("entered_at")
        .withColumn("is_removal", lit(False))
    )
    deletes = removals.select(
        "seq",
        *EXPENSE_KEY,
        when(isnull("expense_id"), INVALID_INPUT).alias("reject_reason"),
        lit(True).alias("is_removal"),
    )
    return inserts.unionByName(deletes, allowMissingColumns=True)


def replay(expenses: DataFrame, log: DataFrame, rows: int | None = None) -> DataFrame:
    """Return the outcome of each request in a deduplicated log from ``build_request_log``.

    ``outcome`` is ``added``, ``deleted``, ``not_found`` or the rejection reason. Added entries
    include their assigned id and parsed values. The log is read several times, so it is staged,
    unless the caller has already staged it and passes its row count as ``rows``.
    """
    if rows is None:
        log, rows = stage_with_count(log)
    rejected = log.filter(isnotnull("reject_reason")).withColumnRenamed(
        "reject_reason", "outcome"
    )
    valid = log.filter(isnull("reject_reason")).drop("reject_reason")
    window = SlicedWindow.fit(valid, ["ledger_id"], REQUEST_ORDER, rows)

    relevant_ids = stage(
        _select_relevant_ids(expenses.select(EXPENSE_KEY), valid, rows)
    )
    removals = stage(_annotate_removals(relevant_ids, valid, window, rows))
    is_first_for_stored_id = col("seq").eqNullSafe(col("first_seq")).alias("found")
    resolved_by_join = removals.filter(~col("at_the_top")).select(
        "seq", *EXPENSE_KEY, is_first_for_stored_id
    )
    resolved_in_order = _resolve_removals_in_order(removals.filter("at_the_top"))
    if window.is_sliced:
        resolved_in_order = stage(resolved_in_order)

    is_entry = ~col("is_removal")
    initial_max_ids = largest_ids(relevant_ids).withColumnRenamed("expense_id", "step")
    id_offsets = resolved_in_order.unionByName(
        initial_max_ids, allowMissingColumns=True
    ).withColumn("is_removal", lit(True))
    id_deltas = (
        valid.filter(is_entry)
        .withColumn("step", lit(1))
        .unionByName(id_offsets, allowMissingColumns=True)
    )
    with_max_id = window.apply(id_deltas, {"largest_id": running_sum("step")}).filter(
        isnotnull("seq")
    )
    applied = with_max_id.unionByName(
        resolved_by_join.withColumn("is_removal", lit(True)), allowMissingColumns=True
    ).select(
        *REQUEST_ORDER,
        when(is_entry, ADDED)
        .when(col("found"), DELETED)
        .otherwise(NOT_FOUND)
        .alias("outcome"),
        "ledger_id",
        when(is_entry, col("largest_id"))
        .otherwise(col("expense_id"))
        .alias("expense_id"),
        *EXPENSE_VALUES,
    )
    return stage(applied).unionByName(rejected)


def apply_replay_outcomes(expenses: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the rows remaining after a replay. Stored rows have a null ``seq``; added rows keep theirs."""
    added = outcomes.filter(col("outcome") == ADDED).select(*expenses.columns, "seq")
    deleted = outcomes.filter(col("outcome") == DELETED)
    latest_deletes = deleted.groupBy(EXPENSE_KEY).agg(
        F.max("seq").alias("last_deleted_at")
    )
    all_expenses = expenses.unionByName(added, allowMissingColumns=True)
    return (
        lookup_join(all_expenses, latest_deletes, EXPENSE_KEY, "left", deleted.count())
        .filter(isnull("last_deleted_at") | (col("seq") > col("last_deleted_at")))
        .drop("last_deleted_at")
    )


def _select_relevant_ids(ids: DataFrame, requests: DataFrame, rows: int) -> DataFrame:
    """Select the stored ids targeted by a removal, plus each ledger's maximum untargeted id.

    ``first_seq`` is the ``seq`` of the first removal targeting the id, or null for the untargeted id.
    """
    first_removals = (
        requests.filter("is_removal")
        .groupBy(EXPENSE_KEY)
        .agg(F.min("seq").alias("first_seq"))
    )
    joined = lookup_join(ids, first_removals, EXPENSE_KEY, "left", rows)
    return joined.groupBy("ledger_id", "first_seq").agg(
        F.max("expense_id").alias("expense_id")
    )


def _annotate_removals(
    relevant_ids: DataFrame, requests: DataFrame, window: SlicedWindow, rows: int
) -> DataFrame:
    """Add each removal's count of preceding entries and whether it may target the maximum id (``at_the_top``).

    ``floor`` is the ledger's largest stored id that no removal targets. An id below it is never the maximum and is
    never reused. An id above the stored maximum plus the number of preceding entries cannot exist yet.
    """
    floor = F.max(when(isnull("first_seq"), col("expense_id")))
    id_bounds = relevant_ids.groupBy("ledger_id").agg(
        floor.alias("stored_floor"), F.max("expense_id").alias("stored_top")
    )
    requests_with_bounds = requests.select(*EXPENSE_KEY, *REQUEST_ORDER).unionByName(
        id_bounds, allowMissingColumns=True
    )
    window_exprs = {
        "n_entries": running_sum((~col("is_removal")).cast("bigint")),
        "floor": last_non_null(col("stored_floor")),
        "top": last_non_null(col("stored_top")),
    }
    removals = window.apply(requests_with_bounds, window_exprs).filter("is_removal")
    is_below_floor = col("expense_id") < col("floor")
    is_above_upper_bound = col("expense_id") > try_add(
        greatest("top", lit(0)), "n_entries"
    )
    return lookup_join(
        removals, relevant_ids.filter(isnotnull("first_seq")), EXPENSE_KEY, "left", rows
    ).select(
        "seq",
        *EXPENSE_KEY,
        "first_seq",
        "floor",
        "n_entries",
        (~(is_below_floor | is_above_upper_bound).eqNullSafe(True)).alias("at_the_top"),
    )


def _resolve_removals_in_order(removals: DataFrame) -> DataFrame:
    """Resolve removals sequentially per ledger, seeded with the stored ids that can become the maximum."""
    candidate_max_ids = array_compact(
        array("floor", when(isnotnull("first_seq"), col("expense_id")))
    )
    stored_ids = removals.select(
        "ledger_id", explode(candidate_max_ids).alias("expense_id")
    ).distinct()
    return (
        removals.select("seq", *EXPENSE_KEY, "n_entries")
        .unionByName(stored_ids, allowMissingColumns=True)
        .repartition("ledger_id")
        .sortWithinPartitions("ledger_id", "seq", "expense_id")
        .mapInArrow(resolve_removals, RESOLVED_SCHEMA)
        .filter(isnotnull("seq"))
    )
