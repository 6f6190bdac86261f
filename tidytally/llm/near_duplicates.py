"""Cluster near-duplicate documents using MinHash, LSH banding, exact verification and connected components.

Documents with identical shingle sets are deduplicated first. Buckets are never expanded into all pairs: each
member is compared with the bucket's pivot, which connects a group of near duplicates in linear time. Buckets whose
members still span several components are resolved exactly; see ``tidytally.llm.rare_shingles``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    size,
)

from tidytally.functions.columns import with_columns_evaluated_once
from tidytally.llm.arrays import (
    Texts,
    to_list_array,
    split_batches,
    mix64,
    segment_offsets,
    segment_sums,
)
from tidytally.llm.components import connected_components
from tidytally.llm.rare_shingles import (
    join_shingle_centers,
    is_candidate_pair,
    build_prefix_postings,
    find_remaining_edges,
)
from tidytally.llm.sketching import band_keys, shingle_sets, similarity_sketches
from tidytally.llm.tables import (
    select_valid_documents,
    staged,
    stage_and_count,
    filter_by_ids,
    workspace,
)
from tidytally.operators.skew.joins import salted_join
from tidytally.session import task_rows

_DIGEST = ["n_shingles", "digest_a", "digest_b"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size, Jaccard threshold and LSH banding parameters for near-duplicate detection.

    A pair with similarity s shares no band with probability ``(1 - s ** band_rows) ** bands``. With the
    defaults, this false-negative rate is one in four million at the threshold and one in a billion at 0.8.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 40
    band_rows: int = 4

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.band_rows) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(
                "shingle_words, bands and band_rows must be positive, and percent from 1 to 100"
            )


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near duplicates and return one row per document: ``doc_id, n_shingles, component_id, kept, n_rows``.

    Text is split into words on ASCII whitespace, with A to Z lowercased. Two documents share an edge when their
    shingle sets, stored as 64-bit hashes, meet the Jaccard threshold. ``component_id`` is the smallest id in the
    connected component, and that document is marked ``kept``.

    Texts are never truncated; one with fewer words than a shingle becomes a single shingle. A null text or one
    without words has no shingles or edges and is kept. Rows with a null id are dropped. Duplicate rows collapse
    into one document and are counted in ``n_rows``; different texts with the same id each get a row and share
    their edges. An empty input returns no rows.
    """
    docs = select_valid_documents(docs)
    with workspace(docs.sparkSession) as keep:
        schema = "doc_id long, n_shingles long, digest_a long, digest_b long, buckets array<long>"
        sketches, n_docs = stage_and_count(
            docs.mapInArrow(partial(_compute_sketches, similarity), schema)
        )
        nonempty_sketches = sketches.filter(col("n_shingles") > 0)
        distinct_sketches = staged(
            nonempty_sketches.groupBy(*_DIGEST, "buckets").agg(
                F.min("doc_id").alias("doc_id")
            )
        )
        forest = _link_similar_documents(
            docs, _find_shared_buckets(distinct_sketches), similarity
        )

        components = staged(
            _with_component(distinct_sketches.drop("buckets"), forest).drop("doc_id")
        )
        doc_counts = sketches.groupBy("doc_id", *_DIGEST).agg(
            count("*").alias("n_rows")
        )
        doc_components = salted_join(
            doc_counts, components, _DIGEST, "left", like=sketches, rows=n_docs
        )
        component_id = coalesce("component", "doc_id")
        result_columns = component_id.alias("component_id"), (
            col("doc_id") == component_id
        ).alias("kept")
        return keep(
            doc_components.select("doc_id", "n_shingles", *result_columns, "n_rows")
        )


def _find_shared_buckets(distinct_sketches: DataFrame) -> DataFrame:
    """Return the members of LSH buckets with multiple documents, with each bucket's ``pivot`` and ``n_members``."""
    members = distinct_sketches.select("doc_id", explode("buckets").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.min("doc_id").alias("pivot"), count("*").alias("n_members")
    )
    return staged(
        salted_join(members, staged(buckets.filter(col("n_members") > 1)), ["bucket"])
    )


def _link_similar_documents(
    docs: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return a star forest that connects every pair of similar documents sharing a bucket."""
    shingle_fn = partial(_compute_shingles, similarity)
    percent = similarity.percent
    sets = staged(
        filter_by_ids(docs, members).mapInArrow(
            shingle_fn, "doc_id long, shingles array<long>"
        )
    )
    forest = connected_components(
        _verified(members.withColumnRenamed("pivot", "other_id"), sets, percent)
    )

    postings, n_postings = stage_and_count(
        build_prefix_postings(
            filter_by_ids(sets, _find_unresolved_members(members, forest)), percent
        )
    )
    if not n_postings:
        return forest
    if n_postings > task_rows(docs.sparkSession):
        # On large inputs, merge the large components first so that their blocks need not be compared at all.
        pairs = join_shingle_centers(staged(_with_component(postings, forest))).filter(
            is_candidate_pair()
        )
        forest = _merge_components(forest, _verified(pairs, sets, percent))
    unresolved_postings = staged(
        join_shingle_centers(_with_component(postings.drop("component"), forest))
    )
    return (
        forest
        if unresolved_postings.isEmpty()
        else _merge_components(
            forest, find_remaining_edges(unresolved_postings, sets, percent)
        )
    )


def _merge_components(forest: DataFrame, links: DataFrame) -> DataFrame:
    return (
        forest if links.isEmpty() else connected_components(forest.unionByName(links))
    )


def _with_component(table: DataFrame, forest: DataFrame) -> DataFrame:
    """Add a ``component`` column with each document's current component id."""
    roots = forest.select(col("high").alias("doc_id"), col("low").alias("component"))
    return table.join(roots, "doc_id", "left").withColumn(
        "component", coalesce("component", "doc_id")
    )


def _find_unresolved_members(members: DataFrame, forest: DataFrame) -> DataFrame:
    """Return the members that share a bucket with a document in another component they have not been compared with."""
    non_pivots = members.filter(
        (col("n_members") > 2) & (col("doc_id") != col("pivot"))
    )
    spans_components = (F.min("component") != F.max("component")).alias("mixed")
    unresolved_buckets = (
        _with_component(non_pivots, forest)
        .groupBy("bucket")
        .agg(spans_components)
        .filter("mixed")
    )
    return staged(
        salted_join(non_pivots, staged(unresolved_buckets), ["bucket"]).select("doc_id")
    )


def _verified(candidates: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return staged edges for the distinct ``doc_id, other_id`` pairs whose shingle sets meet the Jaccard threshold."""
    endpoints = greatest("doc_id", "other_id").alias("high"), least(
        "doc_id", "other_id"
    ).alias("low")
    pairs, n_pairs = stage_and_count(
        candidates.select(*endpoints).filter(col("high") != col("low")).distinct()
    )
    if not n_pairs:
        return pairs
    pairs_with_sets = pairs
    for endpoint in ("high", "low"):
        pairs_with_sets = salted_join(
            pairs_with_sets,
            sets.toDF(endpoint, f"{endpoint}_set"),
            [endpoint],
            like=pairs,
            rows=n_pairs,
        )
    overlaps = with_columns_evaluated_once(
        pairs_with_sets,
        shared=size(array_intersect("high_set", "low_set")).cast("long"),
    )
    union_size = size("high_set") - col("shared") + size("low_set")
    return staged(
        overlaps.filter(100 * col("shared") >= percent * union_size).select(
            "high", "low"
        )
    )


def _compute_sketches(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        shingles, sizes = shingle_sets(
            Texts.of(batch["text"]), similarity.shingle_words
        )
        sketches = similarity_sketches(
            shingles, sizes, similarity.bands * similarity.band_rows
        )
        buckets = band_keys(sketches, similarity.bands).view(np.int64)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": sizes,
                "digest_a": segment_sums(shingles, segment_offsets(sizes)).view(
                    np.int64
                ),
                "digest_b": segment_sums(mix64(shingles), segment_offsets(sizes)).view(
                    np.int64
                ),
                "buckets": to_list_array(
                    buckets.ravel(), np.full(len(sizes), similarity.bands)
                ),
            }
        )


def _compute_shingles(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        shingles, sizes = shingle_sets(
            Texts.of(batch["text"]), similarity.shingle_words
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "shingles": to_list_array(shingles.view(np.int64), sizes),
            }
        )
