"""Join a large, possibly skewed table to a lookup table with one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from tidytally.functions.columns import quoted, working_name
from tidytally.operators.skew.probe import (
    GROUP_HASH_COL,
    SAMPLES_PER_SLICE,
    group_hash,
    materialize_skewed_groups,
    sample_for_slices,
)
from tidytally.session import get_max_broadcast_bytes

_NUM_SALTS_COL = working_name("salts")
_SALT_COL = working_name("salt")

# Estimated size of a broadcast hash table entry with a few numeric fields.
_ENTRY_OVERHEAD_BYTES = 64


def broadcast_entry_bytes(key_col: str) -> Column:
    """Estimate the broadcast size in bytes of a row keyed by the given string column."""
    return octet_length(key_col) + _ENTRY_OVERHEAD_BYTES


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    like: DataFrame | None = None,
    rows: int | None = None,
) -> DataFrame:
    """Run an inner or left join, salting skewed keys to distribute their distinct rows across tasks.

    Right-side rows are replicated only for skewed keys. The salt is a hash of the row, so
    partitioning is deterministic across task retries. ``like`` is a cheaper DataFrame with the same
    keys to sample for skew, and ``rows`` is its row count, if known.
    """
    salt_counts_df = _salt_counts_for_skewed_keys(
        left if like is None else like, keys, rows
    )
    if salt_counts_df is None:
        return left.join(right, list(keys), how)

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.join(
            broadcast(salt_counts_df), group_hash(keys) == col(GROUP_HASH_COL), "left"
        )
        return joined_df.withColumn(_SALT_COL, salt).drop(
            GROUP_HASH_COL, _NUM_SALTS_COL
        )

    n_salts = coalesce(_NUM_SALTS_COL, lit(1))
    salted_left = add_salt(left, pmod(xxhash64(*map(quoted, left.columns)), n_salts))
    replicated_right = add_salt(right, explode(sequence(lit(0), n_salts - 1)))
    return salted_left.join(replicated_right, [*keys, _SALT_COL], how).drop(_SALT_COL)


def broadcast_or_salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    right_bytes: int,
    *,
    like: DataFrame | None = None,
    rows: int | None = None,
) -> DataFrame:
    """Left join ``right``, broadcasting it if its measured size is within the threshold and salting otherwise."""
    if right_bytes <= get_max_broadcast_bytes(left.sparkSession):
        return left.join(broadcast(right), list(keys), "left")
    return salted_join(left, right, keys, "left", like=like, rows=rows)


def lookup_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, right_rows: int
) -> DataFrame:
    """Run an inner, left, semi or anti join against a narrow lookup table of at most ``right_rows`` rows.

    The right side is broadcast if it is within the broadcast threshold. Otherwise only the rows matching
    skewed keys in ``left`` are broadcast, so skewed rows are never shuffled. This also handles skew
    caused by duplicate rows, which hash to the same salt and compress too well for adaptive query
    execution (AQE) to detect.
    """
    if right_rows * _ENTRY_OVERHEAD_BYTES <= get_max_broadcast_bytes(left.sparkSession):
        return left.join(broadcast(right), list(keys), how)
    skewed_keys_df = _salt_counts_for_skewed_keys(left, keys, None)
    if skewed_keys_df is None:
        return left.join(right, list(keys), how)

    def filter_by_skew(df: DataFrame, join_type: str) -> DataFrame:
        return df.join(
            broadcast(skewed_keys_df),
            group_hash(keys) == col(GROUP_HASH_COL),
            join_type,
        )

    skewed_joined_df = filter_by_skew(left, "left_semi").join(
        broadcast(filter_by_skew(right, "left_semi")), list(keys), how
    )
    return skewed_joined_df.unionByName(
        filter_by_skew(left, "left_anti").join(right, list(keys), how)
    )


def _salt_counts_for_skewed_keys(
    df: DataFrame, keys: Sequence[str], rows: int | None
) -> DataFrame | None:
    sample_df = sample_for_slices(df, rows)
    if sample_df is None:
        return None
    n_slices = ceil(count("*") / SAMPLES_PER_SLICE)
    salt_counts_df = sample_df.groupBy(group_hash(keys).alias(GROUP_HASH_COL)).agg(
        n_slices.alias(_NUM_SALTS_COL)
    )
    return materialize_skewed_groups(salt_counts_df.filter(col(_NUM_SALTS_COL) > 1))
