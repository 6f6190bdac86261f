"""Exact substring deduplication: use suffix arrays to remove passages that occur in an earlier document.

Merging all pairs of shards would be quadratic, so the data is partitioned by content. The text covered by a span
of windows with a shared anchor (see ``anchors``) is a *segment* (column ``piece``). An anchor's segments go to one
shard, where suffix and longest common prefix (LCP) arrays group identical windows. Segments of a hot anchor are
salted across many shards, which emit their distinct windows in suffix order to be merged by binary search.
Hashes are only used for partitioning; duplicates are determined by comparing bytes.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    octet_length,
    sha2,
    struct,
    unhex,
)

from tidytally.llm.anchors import (
    HOT_ANCHOR_THRESHOLD,
    MAX_SPAN_WINDOWS,
    compute_anchors,
    find_shared_spans,
)
from tidytally.llm.arrays import (
    Texts,
    to_list_array,
    split_batches,
    segment_positions,
    hash_spans,
    mix64,
    segment_offsets,
    segment_ids,
    run_starts,
)
from tidytally.llm.suffix_arrays import (
    build_lcp_array,
    merge_windows,
    build_suffix_array,
)
from tidytally.llm.tables import (
    select_valid_documents,
    staged,
    stage_and_count,
    exclude_ids,
    workspace,
)
from tidytally.operators.skew.joins import salted_join
from tidytally.session import SHUFFLE_PARTITIONS_KEY, task_rows

# ``starts`` holds a segment's offsets in a document. Bit i of ``windows`` marks the window i bytes after each offset.
_MARKS = "doc_id long, starts array<int>, windows long"
_FINDINGS = f"bucket long, run array<struct<{_MARKS}, content binary>>"
_SETTLED = -1

_SHARD_PIECES = 8192
# Each extra salt for a hot anchor sends another copy of that anchor's windows to the merge.
_LEAST_SALTS = 4
_PIECES_CUT_AT_ONCE = 1 << 16


def remove_repeated_passages(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove passages duplicated from earlier documents, returning ``doc_id, n_bytes, spans, kept`` per document.

    A byte of the UTF-8 encoded text is removed if it falls in a ``min_bytes``-byte window that also occurs in a
    document with a smaller id. Repeats within a document are kept, and all matches are against the original input.
    ``spans`` lists the maximal removed byte ranges as ``[start, end)``. ``kept`` holds the remaining bytes; a span
    can end mid-character, so use ``make_valid_utf8`` to convert them back to text.

    Texts are never truncated, and a null text is treated as empty. Rows with a null id are dropped. Rows that share
    an id are not matched against each other; each produces an output row, and ranges found for any of them are
    removed from all. Empty input returns no rows.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    spark = docs.sparkSession
    docs = select_valid_documents(docs).withColumn("text", col("text").cast("binary"))
    with workspace(spark) as persist_result:
        duplicates, text_bytes = _find_exact_duplicates(docs, min_bytes)
        unique_docs = exclude_ids(docs, duplicates)
        shared_spans = staged(find_shared_spans(unique_docs, min_bytes, text_bytes))
        n_hot_windows = (
            shared_spans.filter(col("n_docs") >= HOT_ANCHOR_THRESHOLD)
            .agg(F.sum("n_windows"))
            .first()[0]
            or 0
        )
        n_buckets = max(
            int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)),
            math.ceil(n_hot_windows / task_rows(spark)),
        )

        spans_agg = collect_list(struct("start", "n_windows", "n_docs")).alias(
            "stretches"
        )
        segments = unique_docs.join(
            shared_spans.groupBy("doc_id").agg(spans_agg), "doc_id"
        ).mapInArrow(
            partial(_split_into_segments, min_bytes),
            "key long, piece binary, doc_id long, spread boolean, starts array<int>",
        )
        partitioned = segments.repartition("key").sortWithinPartitions("key")
        shard_results = staged(
            partitioned.mapInArrow(
                partial(_search_shards, min_bytes, n_buckets), _FINDINGS
            )
        )

        is_resolved = col("bucket") == _SETTLED
        local_marks = (
            shard_results.filter(is_resolved).select(inline("run")).drop("content")
        )
        merged_marks = (
            shard_results.filter(~is_resolved)
            .groupBy("bucket")
            .applyInArrow(_merge_shards, _MARKS)
        )
        marks = local_marks.unionByName(merged_marks).select(
            "doc_id", explode("starts").alias("start"), "windows"
        )
        marks_by_doc = marks.groupBy("doc_id").agg(
            collect_list(struct("start", "windows")).alias("marks")
        )
        removals = persist_result(
            marks_by_doc.join(
                duplicates.withColumn("is_copy", lit(True)), "doc_id", "full"
            )
        )

    schema = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    return docs.join(removals, "doc_id", "left").mapInArrow(
        partial(_remove_marked_spans, min_bytes), schema
    )


def _find_exact_duplicates(docs: DataFrame, min_bytes: int) -> tuple[DataFrame, int]:
    """Return the ids of exact duplicates of earlier documents, which can skip the search, and the total text bytes.

    Both results exclude texts shorter than ``min_bytes``.
    """
    digests = docs.select(
        "doc_id",
        octet_length("text").alias("size"),
        unhex(sha2("text", 256)).alias("digest"),
    )
    digests, n_docs = stage_and_count(digests.filter(col("size") >= min_bytes))
    groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("first"), count("*").alias("n")
    )
    members = salted_join(
        digests, staged(groups.filter(col("n") > 1)), ["digest"], rows=n_docs
    )
    duplicate_ids = members.filter(col("doc_id") > col("first")).select("doc_id")
    return staged(duplicate_ids).distinct(), digests.agg(F.sum("size")).first()[0] or 0


def _entries(lists: pa.ListArray) -> tuple[np.ndarray, pa.RecordBatch]:
    """Explode a list-of-structs column, returning each struct's parent row index and the structs as rows."""
    return segment_ids(
        lists.value_lengths().fill_null(0).to_numpy()
    ), pa.RecordBatch.from_struct_array(lists.flatten())


def _extract_slices(
    data: bytes, starts: np.ndarray, lengths: np.ndarray
) -> pa.BinaryArray:
    """Extract short, possibly overlapping slices of ``data``."""
    max_length = int(lengths.max(initial=1))
    padded = sliding_window_view(
        np.frombuffer(data + bytes(max_length), np.uint8), max_length
    )[starts]
    buffers = (
        segment_offsets(lengths).astype(np.int32),
        padded[np.arange(max_length) < lengths[:, None]],
    )
    return pa.Array.from_buffers(
        pa.binary(), len(starts), [None, *map(pa.py_buffer, buffers)]
    )


def _split_into_segments(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's distinct segments with their start offsets and partition ``key``."""
    for batch in split_batches(batches):
        texts, (rows, spans) = Texts.of(batch["text"]), _entries(batch["stretches"])
        starts, n_windows, n_docs = (
            values.to_numpy().astype(np.int64) for values in spans.columns
        )
        offsets = texts.offsets[rows] + starts
        lengths = n_windows + window - 1
        doc_ids = batch["doc_id"].to_numpy()[rows]
        ngram_hashes, anchor_offsets = compute_anchors(texts, window)
        # Scale the salt count with the square root of the document count to keep both the shards and the merge small.
        n_salts = np.where(
            n_docs >= HOT_ANCHOR_THRESHOLD,
            np.ceil(_LEAST_SALTS * np.sqrt(n_docs / HOT_ANCHOR_THRESHOLD)),
            1,
        ).astype(np.uint64)
        salts = mix64(doc_ids.view(np.uint64)) % n_salts

        in_bounds = np.flatnonzero(offsets + lengths < texts.offsets[rows + 1])
        for chunk_start in range(0, len(in_bounds), _PIECES_CUT_AT_ONCE):
            chunk = in_bounds[chunk_start : chunk_start + _PIECES_CUT_AT_ONCE]
            keys = {
                "key": (
                    ngram_hashes[anchor_offsets[offsets[chunk]]] + salts[chunk]
                ).view(np.int64),
                "piece": _extract_slices(texts.data, offsets[chunk], lengths[chunk]),
                "doc_id": doc_ids[chunk],
                "spread": n_docs[chunk] >= HOT_ANCHOR_THRESHOLD,
            }
            occurrences = pa.table({**keys, "start": starts[chunk].astype(np.int32)})
            segments = occurrences.group_by(list(keys), use_threads=False).aggregate(
                [("start", "list")]
            )
            yield from segments.rename_columns({"start_list": "starts"}).to_batches()


def _build_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch segments sorted by key into shards of about ``_SHARD_PIECES`` rows, without splitting a key."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        while len(pending) > _SHARD_PIECES:
            keys = pending["key"].to_numpy()
            end = np.searchsorted(keys, keys[_SHARD_PIECES - 1], side="right")
            if end == len(keys):
                break
            yield pending.slice(0, end)
            pending = pending.slice(end)
    if pending:
        yield pending


def _search_shards(
    window: int, n_buckets: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each shard's local duplicate marks, then a sorted run per bucket of windows to merge across shards."""
    for shard in _build_shards(batches):
        encoded = pc.dictionary_encode(shard["piece"])
        texts = Texts.of(encoded.dictionary)
        segment_codes = encoded.indices.to_numpy()
        suffix_array, ranks = build_suffix_array(texts.data)
        window_id_by_rank = np.cumsum(
            build_lcp_array(texts.data, suffix_array, ranks, window) < window
        )

        n_windows = np.diff(texts.offsets)[segment_codes] - window
        rows = segment_ids(n_windows)
        shifts = segment_positions(n_windows)
        offsets = texts.offsets[segment_codes[rows]] + shifts
        doc_ids = shard["doc_id"].to_numpy()[rows]
        window_ids = window_id_by_rank[ranks[offsets]]
        min_doc_ids = np.full(window_id_by_rank[-1] + 1, np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, window_ids, doc_ids)
        is_duplicate = doc_ids > min_doc_ids[window_ids]

        masks = np.add.reduceat(is_duplicate << shifts, segment_offsets(n_windows)[:-1])
        marked = np.flatnonzero(masks)
        yield _build_sorted_runs(
            shard,
            marked,
            masks[marked],
            pa.nulls(len(marked), pa.binary()),
            np.full(len(marked), _SETTLED),
        )

        unresolved = np.flatnonzero(
            ~is_duplicate & shard["spread"].to_numpy(zero_copy_only=False)[rows]
        )
        buckets = (
            hash_spans(
                texts.data, offsets[unresolved], offsets[unresolved] + window
            ).view(np.int64)
            % n_buckets
        )
        sort_order = np.lexsort((window_ids[unresolved], buckets))
        unresolved = unresolved[sort_order]
        contents = _extract_slices(
            texts.data, offsets[unresolved], np.full(len(unresolved), window)
        )
        yield _build_sorted_runs(
            shard,
            rows[unresolved],
            1 << shifts[unresolved],
            contents,
            buckets[sort_order],
        )


def _build_sorted_runs(
    shard: pa.RecordBatch,
    rows: np.ndarray,
    masks: np.ndarray,
    contents: pa.Array,
    buckets: np.ndarray,
) -> pa.RecordBatch:
    """Group the marks for the given shard rows into one row per bucket. ``buckets`` must be sorted."""
    marks = (
        shard.select(["doc_id", "starts"])
        .take(rows)
        .append_column("windows", pa.array(masks))
    )
    bucket_ids, sizes = np.unique(buckets, return_counts=True)
    runs = to_list_array(
        marks.append_column("content", contents).to_struct_array(), sizes
    )
    return pa.record_batch({"bucket": bucket_ids, "run": runs})


def _merge_shards(bucket: pa.Table) -> pa.Table:
    """Return the marks whose window occurs in an earlier document in another shard."""
    run_ids, marks = _entries(bucket["run"].combine_chunks())
    width = len(marks["content"][0].as_py())
    fixed_width = marks["content"].cast(pa.binary(width))
    contents = np.frombuffer(
        fixed_width.buffers()[1],
        f"S{width}",
        len(fixed_width),
        fixed_width.offset * width,
    )
    doc_ids = marks["doc_id"].to_numpy()

    distinct_rows = np.flatnonzero(run_starts(run_ids, contents))
    rows_by_run = np.split(
        distinct_rows, np.flatnonzero(run_starts(run_ids[distinct_rows]))[1:]
    )
    windows, min_doc_ids = merge_windows(
        (contents[rows], doc_ids[rows]) for rows in rows_by_run
    )
    is_duplicate = doc_ids > min_doc_ids[np.searchsorted(windows, contents)]
    return pa.table(marks.drop_columns("content").filter(is_duplicate))


def _remove_marked_spans(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        texts, (rows, marks) = Texts.of(batch["text"]), _entries(batch["marks"])
        starts = texts.offsets[:-1]
        ends = texts.offsets[1:] - 1
        offsets = starts[rows] + marks["start"].to_numpy()
        masks = marks["windows"].to_numpy()

        is_removed = np.zeros(len(texts.data), np.bool_)
        max_shifts = ends[rows] - window - offsets
        for shift in range(MAX_SPAN_WINDOWS):
            is_removed[
                offsets[(masks >> shift & 1 == 1) & (shift <= max_shifts)] + shift
            ] = True
        n_covered = 1
        while n_covered < window:
            step = min(n_covered, window - n_covered)
            is_removed[step:] |= is_removed[:-step]
            n_covered += step
        is_removed |= np.repeat(
            batch["is_copy"].is_valid().to_numpy(zero_copy_only=False),
            np.diff(texts.offsets),
        )
        is_removed[ends] = False

        bounds = np.flatnonzero(np.diff(is_removed, prepend=False)).reshape(-1, 2)
        span_rows = np.searchsorted(ends, bounds[:, 0])
        spans = pa.StructArray.from_arrays(
            list(np.ascontiguousarray(bounds.T - starts[span_rows])), ["start", "end"]
        )
        n_kept = (
            ends
            - starts
            - np.bincount(span_rows, bounds[:, 1] - bounds[:, 0], len(batch)).astype(
                np.int64
            )
        )
        is_removed[ends] = True
        buffers = segment_offsets(n_kept).astype(np.int32), texts.octets[~is_removed]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": ends - starts,
                "spans": to_list_array(
                    spans, np.bincount(span_rows, minlength=len(batch))
                ),
                "kept": pa.Array.from_buffers(
                    pa.binary(), len(batch), [None, *map(pa.py_buffer, buffers)]
                ),
            }
        )
