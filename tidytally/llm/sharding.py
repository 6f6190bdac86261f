"""Partition documents into size-balanced shards with Karmarkar-Karp differencing, keeping groups together."""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    lit,
    octet_length,
    pmod,
    row_number,
    shiftright,
    xxhash64,
)

from tidytally.functions.columns import column
from tidytally.llm.tables import staged, stage_and_count, workspace
from tidytally.operators.skew.joins import salted_join
from tidytally.session import task_rows

# Target number of groups per task, raised if needed to eight times the maximum number of heavy groups per bucket.
_GROUPS_PER_BUCKET = 8192
# A group is heavy if it exceeds a quarter of one shard's share of a bucket's bytes.
_HEAVY_PARTS = 4
_NO_ITEM = -1


def assign_shards(
    docs: DataFrame, n_shards: int = 8, group_col: str = "text"
) -> DataFrame:
    """Assign each document to a shard, returning ``doc_id, size, text_crc32, shard, slot``.

    ``size`` is the UTF-8 byte length plus one separator byte, and the checksum lets readers verify the text.
    Documents with the same ``group_col`` value go to the same shard, and nulls form one group. A group larger than
    the average shard gets a dedicated shard, and the other shards stay balanced. ``slot`` is a contiguous
    zero-based index within each shard, in a pseudorandom order derived from the document ids.

    A null text has no bytes and checksum 0. Rows with a null id are dropped and identical rows are deduplicated;
    different texts with the same id each get a row. Ties in group size are broken by group hash, so the result
    does not depend on the input partitioning. Empty input returns no rows.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be positive")
    content = coalesce("text", lit("")).cast("binary")
    doc_stats = docs.filter(col("doc_id").isNotNull()).select(
        "doc_id",
        (octet_length(content).cast("long") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
        xxhash64(column(group_col)).alias("group"),
    )
    with workspace(docs.sparkSession) as persist_result:
        members, n_docs = stage_and_count(doc_stats.distinct())
        groups = staged(members.groupBy("group").agg(F.sum("size").alias("bytes")))
        assignments = salted_join(
            members,
            _assign_group_shards(groups, n_shards).drop("bytes"),
            ["group"],
            rows=n_docs,
        )
        return persist_result(
            _assign_slots(staged(assignments), n_docs).select(
                "doc_id", "size", "text_crc32", "shard", "slot"
            )
        )


def write_shards(docs: DataFrame, assignments: DataFrame, path: str) -> None:
    """Write Parquet partitions ``shard=N`` to a new path, with files and rows ordered by slot.

    Each shard is written by multiple tasks. Existing ``shard`` or ``slot`` columns in ``docs`` are replaced.
    """
    slots = assignments.select("doc_id", "shard", "slot")
    sharded_docs = (
        docs.drop("shard", "slot").dropDuplicates(["doc_id"]).join(slots, "doc_id")
    )
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)


def partition_by_differencing(
    sizes: Sequence[int], initial_loads: Sequence[int]
) -> list[int]:
    """Return each item's shard using the largest differencing method, given the initial shard loads.

    Each item starts as its own partial partition. The two partitions with the largest difference between their
    heaviest and lightest subsets are merged, pairing heaviest with lightest, until one remains. A subset is a
    ``(load, root item)`` tuple, and its other items link to the root through parent pointers.
    """
    n_shards = len(initial_loads)
    parents = list(range(n_shards + len(sizes)))

    def make_heap_entry(
        subsets: list[tuple[int, int]],
    ) -> tuple[int, list[tuple[int, int]]]:
        subsets.sort()
        return subsets[0][0] - subsets[-1][0], subsets

    def merge_subsets(left: tuple[int, int], right: tuple[int, int]) -> tuple[int, int]:
        low, high = sorted((left[1], right[1]))
        if low != _NO_ITEM:
            parents[high] = low
        return left[0] + right[0], high if low == _NO_ITEM else low

    # The first n_shards items represent the shards themselves, so each final subset's root is its shard id.
    heap = [
        make_heap_entry([(load, shard) for shard, load in enumerate(initial_loads)])
    ]
    empty_subsets = [(0, _NO_ITEM)] * (n_shards - 1)
    heap += [
        make_heap_entry([*empty_subsets, (size, item)])
        for item, size in enumerate(sizes, n_shards)
    ]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, first), (_, second) = heapq.heappop(heap), heapq.heappop(heap)
        heapq.heappush(
            heap, make_heap_entry(list(map(merge_subsets, first, reversed(second))))
        )

    for item in range(n_shards, len(parents)):
        parents[item] = parents[parents[item]]
    return parents[n_shards:]


def _assign_group_shards(groups: DataFrame, n_shards: int) -> DataFrame:
    """Assign a ``shard`` to each group by running differencing on bounded hash buckets in parallel.

    A bucket cannot balance a group that is much larger than its other groups. These heavy groups are assigned
    first, recursively, and each bucket then starts from its share of the resulting imbalance.
    """
    n_groups, total_bytes = groups.agg(count("*"), F.sum("bytes")).first()
    bucket_size = max(
        min(_GROUPS_PER_BUCKET, task_rows(groups.sparkSession)),
        8 * _HEAVY_PARTS * n_shards,
    )
    n_buckets = max(1, math.ceil(n_groups / bucket_size))
    loads = np.zeros(n_shards)
    heavy_assignments = None
    if n_buckets > 1:
        is_heavy = col("bytes") > total_bytes / (n_buckets * n_shards * _HEAVY_PARTS)
        heavy_assignments = _assign_group_shards(groups.filter(is_heavy), n_shards)
        groups = groups.filter(~is_heavy)
        for shard, load in heavy_assignments.groupBy("shard").sum("bytes").collect():
            loads[shard] = load

    balance_bucket = partial(
        _assign_bucket_shards,
        _excess_load_per_byte(loads, (total_bytes or 0) - loads.sum()),
    )
    buckets = groups.withColumn("cell", pmod("group", lit(n_buckets))).groupBy("cell")
    assignments = buckets.applyInArrow(
        lambda cell: balance_bucket(cell), "group long, bytes long, shard int"
    )
    return staged(
        assignments
        if heavy_assignments is None
        else assignments.unionByName(heavy_assignments)
    )


def _excess_load_per_byte(loads: np.ndarray, remaining_bytes: float) -> np.ndarray:
    """Return each shard's load above the minimum, per remaining byte, capped at what those bytes can rebalance."""
    target_load = np.min(
        (np.cumsum(np.sort(loads)) + remaining_bytes) / np.arange(1, len(loads) + 1)
    )
    return (np.minimum(loads, target_load) - loads.min()) / max(remaining_bytes, 1)


def _assign_bucket_shards(lead_per_byte: np.ndarray, cell: pa.Table) -> pa.Table:
    groups = cell.select(["group", "bytes"]).sort_by("group")
    sizes = groups["bytes"].to_pylist()
    shards = partition_by_differencing(
        sizes, [round(excess * sum(sizes)) for excess in lead_per_byte]
    )
    return groups.append_column("shard", pa.array(shards, pa.int32()))


def _assign_slots(assignments: DataFrame, n_docs: int) -> DataFrame:
    """Number each shard's rows in hash order, adding each hash range's cumulative offset to its local row numbers."""
    range_bits = max(
        8, math.ceil(n_docs / task_rows(assignments.sparkSession)).bit_length()
    )
    hashed = assignments.withColumn("order", xxhash64("doc_id")).withColumn(
        "range", shiftright("order", 64 - range_bits)
    )
    offset = F.sum("count").over(Window.partitionBy("shard").orderBy("range")) - col(
        "count"
    )
    range_offsets = (
        hashed.groupBy("shard", "range")
        .count()
        .select("shard", "range", offset.alias("first_slot"))
    )
    range_window = Window.partitionBy("shard", "range").orderBy(
        "order", "doc_id", "group", "text_crc32"
    )
    slot = col("first_slot") + row_number().over(range_window) - 1
    return hashed.join(range_offsets, ["shard", "range"]).withColumn("slot", slot)
