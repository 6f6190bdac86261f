"""Find candidate duplicate spans across documents without shuffling any text.

The *anchor* (minimizer) of a byte window is its n-gram with the smallest hash. Identical windows have identical
anchors, so a window whose anchor appears in no other document cannot be a cross-document duplicate. Adjacent
windows usually share an anchor, so each run of them, called a *span*, needs only one small record.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tidytally.llm.arrays import (
    CHUNK_BYTES,
    GOLDEN_RATIO_64,
    Texts,
    split_batches,
    segment_positions,
    sliding_uint64,
    mix64,
    segment_ids,
    run_starts,
    sliding_argmin,
)
from tidytally.session import SHUFFLE_PARTITIONS_KEY

# ``n_docs`` is 0 until computed. A record with no windows marks a hot anchor whose spans a task routed elsewhere.
_SPAN_DTYPE = np.dtype(
    [
        ("anchor", "<u4"),
        ("doc_id", "<i8"),
        ("start", "<i4"),
        ("n_windows", "i1"),
        ("n_docs", "<i4"),
    ]
)
_SHARED_SPANS_SCHEMA = "doc_id long, start int, n_windows byte, n_docs int"

# Bytes of input text per shuffle bucket, and per flush of span records from a task.
_BUCKET_BYTES = 12 << 20
_PACKET_BYTES = 8 << 20
# Maximum number of documents per anchor that a task sends to the anchor's bucket in one flush.
_MAX_DOCS_SENT = 32

# An anchor that appears in at least this many documents has too much text for one shard.
HOT_ANCHOR_THRESHOLD = 1024
MAX_SPAN_WINDOWS = 32


def find_shared_spans(docs: DataFrame, window: int, text_bytes: int) -> DataFrame:
    """Return ``doc_id, start, n_windows, n_docs`` for each span whose anchor appears in multiple documents.

    ``n_docs`` is the anchor's document frequency. At or above ``HOT_ANCHOR_THRESHOLD`` it may be an estimate,
    but every span of that anchor then reports at least the threshold. ``text_bytes`` is the total size of all texts.
    """
    n_buckets = max(
        int(docs.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY)),
        math.ceil(text_bytes / _BUCKET_BYTES),
    )
    build_packets = partial(
        _build_shuffle_packets, window, n_buckets, math.ceil(text_bytes / _PACKET_BYTES)
    )
    # A record's bucket can depend on nearby rows, so sort the input to keep task retries deterministic.
    packets = docs.sortWithinPartitions("doc_id", "text").mapInArrow(
        build_packets, "bucket long, records binary"
    )
    return (
        packets.groupBy("bucket")
        .applyInArrow(_find_shared_in_bucket, _SHARED_SPANS_SCHEMA)
        .filter(col("n_windows") > 0)
    )


def compute_anchors(texts: Texts, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hash at each byte offset and the anchor position of the window starting at each offset."""
    blocks_per_ngram = max(
        1, window // 16, math.ceil((window + 1 - MAX_SPAN_WINDOWS) / 8)
    )
    n_bytes = len(texts.data)
    block_hashes = mix64(sliding_uint64(texts.data + bytes(8 * blocks_per_ngram)))
    ngram_hashes = block_hashes[:n_bytes].copy()
    for block in range(1, blocks_per_ngram):
        ngram_hashes *= GOLDEN_RATIO_64
        ngram_hashes += block_hashes[8 * block : 8 * block + n_bytes]
    return ngram_hashes, sliding_argmin(ngram_hashes, window - 8 * blocks_per_ngram + 1)


def _extract_spans(batch: pa.RecordBatch, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor hashes and records for all spans in a batch."""
    texts = Texts.of(batch["text"])
    ngram_hashes, anchor_positions = compute_anchors(texts, window)
    is_span_start = run_starts(anchor_positions)
    # In periodic text the anchor position changes every period, but the n-gram stays the same.
    candidate_starts = np.flatnonzero(is_span_start)
    is_span_start[candidate_starts] = run_starts(
        ngram_hashes[anchor_positions[candidate_starts]]
    )
    is_span_start[texts.offsets[:-1]] = True
    starts = np.flatnonzero(is_span_start)
    doc_indices = np.searchsorted(texts.offsets, starts, side="right") - 1
    n_windows = (
        np.minimum(
            np.append(starts[1:], len(ngram_hashes)),
            texts.offsets[doc_indices + 1] - window,
        )
        - starts
    )
    n_splits = np.maximum(-(-n_windows // MAX_SPAN_WINDOWS), 0)
    parent_indices = segment_ids(n_splits)
    split_offsets = MAX_SPAN_WINDOWS * segment_positions(n_splits)
    starts = starts[parent_indices] + split_offsets
    doc_indices = doc_indices[parent_indices]
    n_windows = np.minimum(n_windows[parent_indices] - split_offsets, MAX_SPAN_WINDOWS)

    hashes = mix64(ngram_hashes[anchor_positions[starts]])
    records = np.zeros(len(starts), _SPAN_DTYPE)
    records["anchor"], records["doc_id"] = (
        hashes >> np.uint64(32),
        batch["doc_id"].to_numpy()[doc_indices],
    )
    records["start"], records["n_windows"] = (
        starts - texts.offsets[doc_indices],
        n_windows,
    )
    return hashes, records


def _build_shuffle_packets(
    window: int, n_buckets: int, n_sendings: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Hash-partition spans by anchor and serialize them into one packet per bucket for each flush.

    An anchor that is frequent within a single flush is treated as a hot key. Its spans are distributed round-robin
    and one marker record goes to its own bucket, so a passage that appears in every document does not cause skew.
    """
    for chunks in batched(split_batches(batches), _PACKET_BYTES // CHUNK_BYTES):
        hashes, records = map(
            np.concatenate,
            zip(*(_extract_spans(batch, window) for batch in chunks), strict=True),
        )
        n_docs = _count_documents_per_key(
            hashes, records["doc_id"], np.ones(len(hashes), np.int64)
        )
        buckets = (hashes & np.uint64(0xFFFFFFFF)).view(np.int64) % n_buckets

        hot_indices = np.flatnonzero(n_docs > _MAX_DOCS_SENT)
        records["n_docs"][hot_indices] = np.clip(
            n_docs[hot_indices] * n_sendings,
            HOT_ANCHOR_THRESHOLD,
            np.iinfo(np.int32).max,
        )
        marker_indices = hot_indices[
            np.unique(hashes[hot_indices], return_index=True)[1]
        ]
        markers = records[marker_indices]
        marker_buckets = buckets[marker_indices]
        markers["n_windows"], markers["n_docs"], buckets[hot_indices] = (
            0,
            HOT_ANCHOR_THRESHOLD,
            np.arange(len(hot_indices)) % n_buckets,
        )
        records = np.concatenate([records, markers])
        buckets = np.concatenate([buckets, marker_buckets])

        order = np.argsort(buckets.astype(np.min_scalar_type(n_buckets)), kind="stable")
        bucket_starts = np.flatnonzero(run_starts(buckets[order]))
        bucket_records = np.split(records.take(order), bucket_starts)[1:]
        yield pa.record_batch(
            {
                "bucket": buckets[order[bucket_starts]],
                "records": pa.array(
                    map(_serialize_records, bucket_records), pa.binary()
                ),
            }
        )


def _find_shared_in_bucket(packets: pa.Table) -> pa.Table:
    records = (
        np.concatenate(
            [_deserialize_records(packet.as_buffer()) for packet in packets["records"]]
        )
        .ravel()
        .view(_SPAN_DTYPE)
    )
    uncounted_indices = np.flatnonzero(
        (records["n_docs"] == 0) | (records["n_windows"] == 0)
    )
    uncounted = records.take(uncounted_indices)
    n_docs = _count_documents_per_key(
        uncounted["anchor"],
        uncounted["doc_id"],
        np.maximum(uncounted["n_docs"], 1).astype(np.int64),
    )
    records["n_docs"][uncounted_indices] = np.minimum(n_docs, np.iinfo(np.int32).max)
    shared_spans = records[records["n_docs"] > 1]
    return pa.table(
        {
            name: np.ascontiguousarray(shared_spans[name])
            for name in _SPAN_DTYPE.names[1:]
        }
    )


def _count_documents_per_key(
    keys: np.ndarray, doc_ids: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Count the distinct documents for each record's key, weighting each by its maximum weight for that key."""
    order = np.argsort(keys)
    is_group_start = run_starts(keys[order])
    dup_indices = order[
        ~(is_group_start & np.append(is_group_start[1:], True)[: len(is_group_start)])
    ]
    dup_indices = dup_indices[
        np.lexsort((-weights[dup_indices], doc_ids[dup_indices], keys[dup_indices]))
    ]
    group_ids = np.cumsum(run_starts(keys[dup_indices])) - 1
    doc_weights = weights[dup_indices] * run_starts(group_ids, doc_ids[dup_indices])
    totals = weights.copy()
    totals[dup_indices] = np.bincount(group_ids, doc_weights)[group_ids]
    return totals


def _serialize_records(records: np.ndarray) -> bytes:
    """Serialize records in byte-transposed order, which shuffle compression reduces to a third of the size."""
    return records.view(np.uint8).reshape(-1, _SPAN_DTYPE.itemsize).T.tobytes()


def _deserialize_records(packet: pa.Buffer) -> np.ndarray:
    return np.frombuffer(packet, np.uint8).reshape(_SPAN_DTYPE.itemsize, -1).T
