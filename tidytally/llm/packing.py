"""Pack documents into training sequences with best-fit bin packing, keeping related documents in separate sequences."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from operator import and_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    flatten,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tidytally.llm.arrays import split_batches
from tidytally.llm.tables import select_valid_documents, stage_and_count
from tidytally.llm.tokens import Tokenizer, count_tokens

_PIECES_SCHEMA = "doc_id long, first_token long, n_tokens long"
_PLACEMENTS_SCHEMA = f"{_PIECES_SCHEMA}, bin_id long, position long, bin_tokens long"
_BINS_PER_POOL = 1 << 24


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    capacity: int = 2048,
    source: Column | str | None = "source",
    cluster: Column | str | None = "text",
    pool_pieces: int = 8192,
) -> DataFrame:
    """Return a plan with one row per document piece: ``doc_id, first_token, n_tokens, bin_id, position, bin_tokens``.

    Each document ends with an end-of-document token. Only documents longer than ``capacity`` are split, into full
    pieces plus a remainder, and no token is dropped. ``position`` is a piece's offset in its bin, and ``bin_tokens``
    is the bin's total token count. No bin contains two pieces with the same ``source`` or duplicate ``cluster``
    (identical text by default, or a column such as a near-duplicate component). Pass None to disable a constraint.

    Pieces are hash-partitioned into pools of about ``pool_pieces``, which distributes even a skewed source evenly,
    and each pool is packed independently. Hard-to-place pieces go first: those longer than half a bin, and those
    whose source or cluster must appear in most bins. Otherwise pieces are packed in descending length order.
    Bin ids are unique but not consecutive.

    A null or empty text yields only the end-of-document token. A null source or cluster never conflicts. Rows with a
    null id are dropped, duplicate rows count once, and different texts with the same id are each packed. Length ties
    are broken by id, so the result does not depend on partitioning. An empty input returns no rows.
    """
    if capacity < 1 or not 0 < pool_pieces <= _BINS_PER_POOL // 2:
        raise ValueError(
            f"capacity must be positive, and pool_pieces from 1 to {_BINS_PER_POOL // 2}"
        )
    labelled_docs = docs.select(
        "doc_id",
        "text",
        _label(source).alias("source"),
        _label(cluster).alias("cluster"),
    )
    token_counts = count_tokens(
        select_valid_documents(labelled_docs, "source", "cluster"), tokenizer
    ).distinct()
    start_offsets = sequence(
        lit(0).cast("long"), col("n_tokens") - 1, lit(capacity).cast("long")
    )
    exploded = token_counts.withColumn("first_token", explode(start_offsets))
    piece_length = least(col("n_tokens") - col("first_token"), lit(capacity))
    pieces, n_pieces = stage_and_count(exploded.withColumn("n_tokens", piece_length))

    pool_id = pmod(
        xxhash64(*pieces.columns), lit(max(1, math.ceil(n_pieces / pool_pieces)))
    )
    return (
        pieces.withColumn("pool", pool_id)
        .groupBy("pool")
        .applyInArrow(lambda pool: _pack_pool(pool, capacity), _PLACEMENTS_SCHEMA)
    )


def build_packed_sequences(
    docs: DataFrame, plan: DataFrame, tokenizer: Tokenizer
) -> DataFrame:
    """Build sequences from a ``pack_documents`` plan, one row per bin: ``bin_id, token_ids, doc_ids, positions``."""
    pieces = collect_list(
        struct("first_token", "n_tokens", "bin_id", "position")
    ).alias("pieces")
    docs_with_pieces = (
        select_valid_documents(docs)
        .dropDuplicates(["doc_id"])
        .join(plan.groupBy("doc_id").agg(pieces), "doc_id")
    )
    encoded_pieces = docs_with_pieces.mapInArrow(
        partial(_encode_pieces, tokenizer.shared(docs.sparkSession)),
        "bin_id long, position long, doc_id long, tokens array<int>",
    )
    sorted_pieces = sort_array(
        collect_list(struct("position", "doc_id", "tokens"))
    ).alias("pieces")
    return (
        encoded_pieces.groupBy("bin_id")
        .agg(sorted_pieces)
        .select(
            "bin_id",
            flatten("pieces.tokens").alias("token_ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.position").alias("positions"),
        )
    )


class _OpenBins:
    """Partially filled bins, bucketed by residual capacity. Each bin stores a bitmap of the labels it contains."""

    def __init__(self) -> None:
        self._shelves: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self._stocked = 0
        # Labels common to all bins in a bucket, so a search can skip a conflicting bucket with one check.
        self._in_every_bin: dict[int, int] = {}

    def put(self, bin_id: int, residual: int, labels: int) -> None:
        bucket = self._shelves[residual]
        self._in_every_bin[residual] = (
            self._in_every_bin[residual] & labels if bucket else labels
        )
        bucket.append((bin_id, labels))
        self._stocked |= 1 << residual

    def take_tightest(self, length: int, labels: int) -> tuple[int, int, int] | None:
        """Pop the best-fitting bin with no label conflict and return its id, residual and labels, or None."""
        candidate_mask = self._stocked >> length << length
        while candidate_mask:
            lowest_bit = candidate_mask & -candidate_mask
            candidate_mask ^= lowest_bit
            residual = lowest_bit.bit_length() - 1
            if self._in_every_bin[residual] & labels:
                continue
            bucket = self._shelves[residual]
            for index, (bin_id, bin_labels) in enumerate(bucket):
                if not bin_labels & labels:
                    del bucket[index]
                    if not bucket:
                        self._stocked ^= lowest_bit
                    return bin_id, residual, bin_labels
            self._in_every_bin[residual] = reduce(
                and_, (bin_labels for _, bin_labels in bucket)
            )
        return None


def best_fit(
    lengths: Sequence[int], labels: Sequence[int], capacity: int
) -> list[tuple[int, int]]:
    """Return ``(bin_id, position)`` for each item in order. Items with overlapping label bitmaps never share a bin."""
    open_bins, n_bins, placements = _OpenBins(), 0, []
    for length, item_labels in zip(lengths, labels, strict=True):
        bin_id, residual, bin_labels = open_bins.take_tightest(length, item_labels) or (
            n_bins,
            capacity,
            0,
        )
        n_bins = max(n_bins, bin_id + 1)
        placements.append((bin_id, capacity - residual))
        if residual > length:
            open_bins.put(bin_id, residual - length, bin_labels | item_labels)
    return placements


def _label(column: Column | str | None) -> Column:
    return (
        lit(None).cast("long")
        if column is None
        else when(isnotnull(column), xxhash64(column))
    )


def _find_frequent_values(threshold: float, values: pa.ChunkedArray) -> pa.Array:
    value_counts = pc.value_counts(values.drop_null())
    return value_counts.field("values").filter(
        pc.greater(value_counts.field("counts"), threshold)
    )


def _build_label_bitmaps(*columns: pa.ChunkedArray) -> list[int]:
    """Build a bitmap per row with one bit per label value. Values that occur once cannot conflict and get no bit."""
    bitmaps, n_bits = [0] * len(columns[0]), 0
    for values in columns:
        masks = {
            value: 1 << bit
            for bit, value in enumerate(
                _find_frequent_values(1, values).to_pylist(), n_bits
            )
        }
        bitmaps = [
            bitmap | masks.get(value, 0)
            for bitmap, value in zip(bitmaps, values.to_pylist(), strict=True)
        ]
        n_bits += len(masks)
    return bitmaps


def _pack_pool(pool: pa.Table, capacity: int) -> pa.Table:
    tie_breakers = [
        (name, "ascending") for name in ("doc_id", "first_token", "source", "cluster")
    ]
    half_min_bins = pc.sum(pool["n_tokens"]).as_py() / capacity / 2
    is_hard_to_place = pc.greater(pool["n_tokens"], capacity / 2)
    for labels in (pool["source"], pool["cluster"]):
        is_hard_to_place = pc.or_(
            is_hard_to_place,
            pc.is_in(labels, _find_frequent_values(half_min_bins, labels)),
        )
    pool = pool.append_column("is_hard", is_hard_to_place)
    pool = pool.sort_by(
        [("is_hard", "descending"), ("n_tokens", "descending"), *tie_breakers]
    )
    lengths = pool["n_tokens"].to_pylist()
    bin_ids, positions = np.array(
        best_fit(
            lengths, _build_label_bitmaps(pool["source"], pool["cluster"]), capacity
        )
    ).T.copy()
    placement_columns = {
        "bin_id": pool["pool"][0].as_py() * _BINS_PER_POOL + bin_ids,
        "position": positions,
        "bin_tokens": np.bincount(bin_ids, lengths).astype(np.int64)[bin_ids],
    }
    return pa.table(
        {name: pool[name] for name in ("doc_id", "first_token", "n_tokens")}
        | placement_columns
    )


def _encode_pieces(
    tokenizer: Callable[[], Tokenizer], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    int_fields = [(name, pa.int64()) for name in ("bin_id", "position", "doc_id")]
    schema = pa.schema([*int_fields, ("tokens", pa.list_(pa.int32()))])
    for batch in split_batches(batches):
        rows = []
        for doc in batch.to_pylist():
            tokens = tokenizer().encode(doc["text"])
            for piece in doc["pieces"]:
                start = piece["first_token"]
                rows.append(
                    piece
                    | {
                        "doc_id": doc["doc_id"],
                        "tokens": tokens[start : start + piece["n_tokens"]],
                    }
                )
        yield pa.RecordBatch.from_pylist(rows, schema)
