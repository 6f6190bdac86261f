"""Detect skewed groups from a sample of bounded size.

The sample only affects how rows are partitioned. Results never depend on it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, xxhash64

from tidytally.functions.columns import quoted, working_name
from tidytally.session import task_rows

# Upper bound on the total number of slices across all skewed groups, regardless of table size.
MAX_SLICES = 50_000
SAMPLES_PER_SLICE = 20
GROUP_HASH_COL = working_name("group_hash")

# Slices are hash partitioned, so keep them small enough for several to share a task.
_SLICES_PER_TASK = 4


def group_hash(keys: Sequence[str]) -> Column:
    """Return a fixed-width hash of the group keys. Collisions are harmless: those groups are split the same way."""
    return xxhash64(*map(quoted, keys)) if keys else lit(0)


def sample_for_slices(df: DataFrame, n_rows: int | None) -> DataFrame | None:
    """Sample about ``SAMPLES_PER_SLICE`` rows per slice, or return None if ``df`` fits in one task.

    Pass ``n_rows`` if the row count of ``df`` is already known.
    """
    n_rows = df.count() if n_rows is None else n_rows
    max_task_rows = task_rows(df.sparkSession)
    if n_rows <= max_task_rows:
        return None
    rows_per_slice = max(max_task_rows / _SLICES_PER_TASK, n_rows / MAX_SLICES)
    return df.sample(fraction=min(1.0, SAMPLES_PER_SLICE / rows_per_slice), seed=0)


def materialize_skewed_groups(skewed_groups_df: DataFrame) -> DataFrame | None:
    """Collect the skewed groups (at most ``MAX_SLICES``) so they stay consistent across uses and retries."""
    arrow_table = skewed_groups_df.toArrow()
    return (
        skewed_groups_df.sparkSession.createDataFrame(
            arrow_table, skewed_groups_df.schema
        )
        if arrow_table.num_rows
        else None
    )
