"""The order-dependent step of a replay: tracking each ledger's maximum id.

Deleting the maximum id frees it for reuse, which changes the id of every later entry and therefore
which rows later removals match. Only removals, and the few stored ids that can become the maximum,
are processed here. Entries are represented by a running count.
"""

from __future__ import annotations

import sys
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle

RESOLVED_SCHEMA = (
    "ledger_id bigint, seq bigint, expense_id bigint, found boolean, step bigint"
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class LiveIds:
    """A ledger's live ids, stored as ascending ranges plus a set of ids deleted within them."""

    def __init__(self) -> None:
        self._firsts: list[int] = []
        self._lasts: list[int] = []
        self._holes: set[int] = set()

    @property
    def largest(self) -> int:
        """The maximum live id, or 0 for an empty ledger."""
        return self._lasts[-1] if self._lasts else 0

    def add_run(self, first_id: int, count: int) -> None:
        """Add ``count`` consecutive ids starting at ``first_id``, which must exceed all live ids."""
        if count:
            self._firsts.append(first_id)
            self._lasts.append(first_id + count - 1)

    def remove(self, expense_id: int) -> bool:
        """Delete an id and return whether it existed."""
        range_index = bisect_right(self._firsts, expense_id) - 1
        if (
            range_index < 0
            or expense_id > self._lasts[range_index]
            or expense_id in self._holes
        ):
            return False
        self._holes.add(expense_id)
        while self._lasts and self._lasts[-1] in self._holes:
            self._holes.remove(self._lasts[-1])
            self._lasts[-1] -= 1
            if self._lasts[-1] < self._firsts[-1]:
                del self._firsts[-1], self._lasts[-1]
        return True


def resolve_removals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute ``found`` (whether the id existed) and ``step`` (the change in the maximum id) for each row.

    Input must be sorted by ledger: stored ids in ascending order with a null ``seq``, then removals in
    ``seq`` order, each with the number of preceding entries in its ledger in ``n_entries``.
    """
    current_ledger = None
    live_ids = LiveIds()
    entries_seen = 0
    for batch in batches:
        found, steps = [], []
        columns = (
            batch[name].to_pylist()
            for name in ("ledger_id", "seq", "expense_id", "n_entries")
        )
        for ledger_id, seq, expense_id, n_entries in zip(*columns, strict=True):
            if ledger_id != current_ledger:
                current_ledger = ledger_id
                live_ids = LiveIds()
                entries_seen = 0
            if seq is None:
                previous_max_id = live_ids.largest
                live_ids.add_run(expense_id, 1)
                found.append(True)
            else:
                live_ids.add_run(live_ids.largest + 1, n_entries - entries_seen)
                previous_max_id = live_ids.largest
                entries_seen = n_entries
                found.append(live_ids.remove(expense_id))
            steps.append(live_ids.largest - previous_max_id)
        yield (
            batch.select(["ledger_id", "seq", "expense_id"])
            .append_column("found", pa.array(found, pa.bool_()))
            .append_column("step", pa.array(steps, pa.int64()))
        )
