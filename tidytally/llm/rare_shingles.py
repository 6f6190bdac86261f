"""Exact similarity join for documents that share an LSH bucket but were not linked through its first member.

Two similar sets must share one of each set's rarer shingles (prefix filtering), so only those are indexed as
*postings*. Each document can first be compared with one likely original per shingle. The remaining candidates are
compared block by block within tasks, which emit only spanning edges. Groups are never exploded into pairwise rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    explode,
    floor,
    greatest,
    isnull,
    lit,
    log,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tidytally.llm.arrays import segment_ids
from tidytally.llm.components import EDGES_SCHEMA, local_connected_components
from tidytally.llm.tables import staged
from tidytally.operators.skew.joins import salted_join

_SIZE_CLASS_RATIO = 1.04
# Target number of shingles per block, and the minimum each document counts toward that target.
_BLOCK_SHINGLES, _LEAST_SHINGLES = 1 << 17, 1 << 8
_MATRIX_COLUMNS = 4096


def build_prefix_postings(shingle_sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Return ``shingle, doc_id, size, reach`` for each shingle that could be the rarest shared with a similar set.

    If a shingle is the rarest one in common, the overlap is limited to it and the document's more frequent
    shingles. This gives ``reach``, an upper bound on the size of a similar set. Documents that only quote a common
    passage produce no postings, regardless of how many there are.
    """
    size = F.size("shingles").cast("long").alias("size")
    shingles = shingle_sets.select("doc_id", size, explode("shingles").alias("shingle"))
    doc_frequencies = (
        shingles.groupBy("shingle")
        .agg(count("*").alias("n_docs"))
        .filter(col("n_docs") > 1)
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(desc("n_docs"), "shingle")
    max_overlap = dense_rank().over(frequency_window).cast("long")
    ranked = salted_join(shingles, staged(doc_frequencies), ["shingle"]).withColumn(
        "overlap", max_overlap
    )
    max_match_size = floor(
        col("overlap") * (100 + threshold_pct) / threshold_pct
    ) - col("size")
    prefix_shingles = ranked.filter(100 * col("overlap") >= threshold_pct * col("size"))
    return prefix_shingles.select(
        "shingle", "doc_id", "size", max_match_size.alias("reach")
    )


def join_shingle_centers(postings: DataFrame) -> DataFrame:
    """Join each posting to its shingle's center, keeping only shingles that span multiple ``component`` values.

    A shingle's center is the document with the smallest share of rarer shingles, and so the most likely original.
    Its values are added as ``other_id, other_size, other_reach, other_component``.
    """
    size_ratio = (col("size") / col("reach")).alias("oddness")
    center_cols = [
        col(name).alias(f"other_{name.removeprefix('doc_')}")
        for name in postings.drop("shingle").columns
    ]
    centers = postings.groupBy("shingle").agg(
        F.min(struct(size_ratio, *center_cols)).alias("centre"),
        _single_component_or_null(),
    )
    multi_component_centers = (
        centers.filter(isnull("component"))
        .select("shingle", "centre.*")
        .drop("oddness")
    )
    return salted_join(postings, staged(multi_component_centers), ["shingle"])


def is_candidate_pair() -> Column:
    """Check that two joined postings meet each other's size bound and are not known to share a component."""
    within_size_bounds = (col("size") <= col("other_reach")) & (
        col("other_size") <= col("reach")
    )
    return within_size_bounds & coalesce(
        col("component") != col("other_component"), lit(True)
    )


def find_remaining_edges(
    postings: DataFrame, shingle_sets: DataFrame, threshold_pct: int
) -> DataFrame:
    """Return staged edges that connect all similar documents in the output of ``join_shingle_centers``.

    In any pair still to be connected, at least one document is outside the component of their shingle's center
    (``is_outsider``), so only those postings are used as probes.
    """

    def get_size_class(size: Column) -> Column:
        return floor(log(_SIZE_CLASS_RATIO, size))

    def aggregate_by_block(df: DataFrame, size_class: Column) -> DataFrame:
        aggs = (
            F.min("size").alias("size"),
            F.max("reach").alias("reach"),
            _single_component_or_null(),
        )
        return (
            df.withColumn("size_class", size_class)
            .groupBy("shingle", "size_class", "block")
            .agg(*aggs)
        )

    postings = postings.withColumn(
        "is_outsider", col("component") != col("other_component")
    )
    blocks = staged(_assign_blocks(postings))
    block_postings = postings.join(blocks, "doc_id")
    candidate_classes = sequence(
        get_size_class(ceil(col("size") * threshold_pct / 100)),
        get_size_class(col("reach")),
    )
    probes = aggregate_by_block(
        block_postings.filter("is_outsider"), explode(candidate_classes)
    )
    targets = aggregate_by_block(block_postings, get_size_class(col("size")))
    targets = targets.withColumnsRenamed(
        {name: f"other_{name}" for name in ("block", "size", "reach", "component")}
    )
    candidate_pairs = probes.join(targets, ["shingle", "size_class"]).filter(
        is_candidate_pair()
    )

    # A tile is a pair of blocks to compare. Shingle sets are joined by document and only paired inside the tile's task.
    tiles = candidate_pairs.select(
        sort_array(array("block", "other_block")).alias("tile")
    ).distinct()
    tile_docs = tiles.select("tile", posexplode("tile").alias("side", "block")).join(
        blocks, "block"
    )
    sets_by_tile = tile_docs.drop("block").join(shingle_sets, "doc_id").groupBy("tile")
    return staged(
        sets_by_tile.applyInArrow(
            lambda tile: _compare_blocks(tile, threshold_pct), EDGES_SCHEMA
        )
    )


def _single_component_or_null() -> Column:
    """Return the group's ``component`` if it has exactly one, otherwise null."""
    return when(F.min("component") == F.max("component"), F.min("component")).alias(
        "component"
    )


def _assign_blocks(postings: DataFrame) -> DataFrame:
    """Assign each document to a size-bounded ``block`` of documents with the same center."""
    center_id = F.min(struct("reach", "other_id"))["other_id"]
    blocking_keys = postings.groupBy("doc_id").agg(
        xxhash64(center_id, bool_or("is_outsider")).alias("home"),
        greatest(F.max("size"), lit(_LEAST_SHINGLES)).alias("weight"),
    )
    block_counts = blocking_keys.groupBy("home").agg(
        ceil(F.sum("weight") / _BLOCK_SHINGLES).alias("n_blocks")
    )
    joined = salted_join(
        blocking_keys,
        block_counts.filter(col("n_blocks") > 1),
        ["home"],
        "left",
        rows=postings.count(),
    )
    return joined.select(
        "doc_id", xxhash64("home", pmod(xxhash64("doc_id"), "n_blocks")).alias("block")
    )


def _compare_blocks(tile: pa.Table, threshold_pct: int) -> pa.Table:
    sides = [tile.filter(tile["side"].to_numpy() == side) for side in range(2)]
    ids, shingle_sets = (
        [side[name].combine_chunks() for side in sides]
        for name in ("doc_id", "shingles")
    )
    overlaps = _intersection_sizes(*shingle_sets)
    size_sums = np.add.outer(
        *(
            block_sets.value_lengths().to_numpy().astype(np.int64)
            for block_sets in shingle_sets
        )
    )
    rows, columns = np.nonzero(100 * overlaps >= threshold_pct * (size_sums - overlaps))
    return pa.table(
        local_connected_components(
            np.column_stack([ids[0].to_numpy()[rows], ids[1].to_numpy()[columns]])
        )
    )


def _intersection_sizes(
    left_sets: pa.ListArray, right_sets: pa.ListArray
) -> np.ndarray:
    """Compute pairwise intersection sizes between two blocks of shingle sets as a product of indicator matrices."""
    common = np.intersect1d(left_sets.flatten(), right_sets.flatten())

    def iter_indicator_matrices(shingle_sets: pa.ListArray) -> Iterator[np.ndarray]:
        shingles = shingle_sets.flatten().to_numpy()
        rows = segment_ids(shingle_sets.value_lengths().to_numpy())
        is_common = np.isin(shingles, common)
        rows = rows[is_common]
        columns = np.searchsorted(common, shingles[is_common])
        for start in range(0, len(common), _MATRIX_COLUMNS):
            in_chunk = (start <= columns) & (columns < start + _MATRIX_COLUMNS)
            matrix = np.zeros(
                (len(shingle_sets), min(_MATRIX_COLUMNS, len(common) - start)),
                np.float32,
            )
            matrix[rows[in_chunk], columns[in_chunk] - start] = 1
            yield matrix

    overlaps = np.zeros((len(left_sets), len(right_sets)), np.int64)
    for left, right in zip(
        iter_indicator_matrices(left_sets),
        iter_indicator_matrices(right_sets),
        strict=True,
    ):
        overlaps += (left @ right.T).astype(np.int64)
    return overlaps
