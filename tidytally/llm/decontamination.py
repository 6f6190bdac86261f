"""Detect benchmark contamination in training documents using winnowing.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the minimum n-gram hash in each sliding window as a
fingerprint. The window size equals the minimum match length, and selection depends only on the words in the
window, so every shared span of that length produces the same fingerprint in both datasets. Fingerprints are
joined, and each match is extended word by word using the context stored with its two fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_position,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    expr,
    flatten,
    inline,
    lit,
    octet_length,
    sort_array,
    struct,
    zip_with,
)

from tidytally.llm.arrays import (
    LETTER_OR_DIGIT,
    Texts,
    Words,
    to_list_array,
    split_batches,
    segment_positions,
    hash_ngrams,
    run_starts,
    sliding_argmin,
)
from tidytally.llm.tables import select_valid_documents, staged, workspace
from tidytally.operators.skew.joins import salted_join
from tidytally.session import get_max_broadcast_bytes

_FINGERPRINTS_SCHEMA = (
    "n_words long, prints array<struct<hash: long, window: long, position: long,"
    " before: array<binary>, gram: array<binary>, after: array<binary>>>"
)

# The Bloom filter uses one 64-bit block per benchmark fingerprint, up to 32 MB. Beyond that, false positives increase.
_BLOOM_BLOCK_LIMITS = 1 << 14, 1 << 22
_FINGERPRINTS_PER_ROW = 4096


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Return benchmark overlap as one row per document: ``doc_id, n_words, n_hit, spans, item_ids``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A word is contaminated
    if it is part of ``window_words`` consecutive words that also appear in the ``text`` of a benchmark item.
    Shorter items must match in full. ``spans`` lists the maximal runs of contaminated words as zero-based
    ``[start, end)`` ranges, and ``item_ids`` lists the sorted, distinct ``item_id`` values that matched.

    Texts are never truncated, and null or empty texts have no words. Items with a null id still match but are
    omitted from ``item_ids``. Documents with a null id are dropped, and rows that share an id are treated as one
    document with their matches combined. An empty benchmark produces no matches, and empty ``docs`` produces no rows.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive")
    spark = docs.sparkSession
    with workspace(spark) as persist_result:
        schema = f"item_id {benchmark.schema['item_id'].dataType.simpleString()}, {_FINGERPRINTS_SCHEMA}"
        items = benchmark.select("item_id", "text").mapInArrow(
            partial(_fingerprint_items, window_words), schema
        )
        item_fingerprints = staged(
            items.select("item_id", inline("prints")).drop("position").distinct()
        )
        windows, n_fingerprints, estimated_bytes = item_fingerprints.agg(
            collect_set("window"), count("*"), F.sum(_estimate_entry_bytes())
        ).first()

        bloom = spark.sparkContext.broadcast(
            _build_bloom_filter(item_fingerprints, n_fingerprints)
        )
        fingerprint_batches = partial(
            _fingerprint_documents, windows or [window_words], bloom
        )
        scanned_docs = staged(
            select_valid_documents(docs).mapInArrow(
                fingerprint_batches, f"doc_id long, {_FINGERPRINTS_SCHEMA}"
            )
        )

        doc_fingerprints = scanned_docs.select("doc_id", inline("prints"))
        item_fingerprints = item_fingerprints.withColumnsRenamed(
            {name: f"item_{name}" for name in ("before", "gram", "after")}
        )
        if (estimated_bytes or 0) <= get_max_broadcast_bytes(spark):
            matches = doc_fingerprints.join(
                broadcast(item_fingerprints), ["hash", "window"]
            )
        else:
            matches = salted_join(
                doc_fingerprints, item_fingerprints, ["hash", "window"]
            )

        word_counts = scanned_docs.groupBy("doc_id").agg(
            F.max("n_words").alias("n_words")
        )
        result = word_counts.join(
            _merge_document_hits(_extend_matches(matches)), "doc_id", "left"
        ).fillna({"n_hit": 0})
        return persist_result(
            result.withColumns(
                {name: coalesce(name, array()) for name in ("spans", "item_ids")}
            )
        )


def _estimate_entry_bytes() -> Column:
    """Estimate the broadcast size in bytes of a fingerprint and its context."""
    words = concat("before", "gram", "after")
    return aggregate(
        words,
        lit(160).cast("long"),
        lambda total, word: total + octet_length(word) + 16,
    )


def _extend_matches(matches: DataFrame) -> DataFrame:
    """Extend each match in both directions while the words are equal, and keep those at least one window long."""

    def common_prefix_length(side: str) -> Column:
        is_equal = zip_with(
            side,
            f"item_{side}",
            lambda doc_word, item_word: coalesce(doc_word == item_word, lit(False)),
        )
        return array_position(array_append(is_equal, False), False) - 1

    extended = matches.filter(col("gram") == col("item_gram")).select(
        "doc_id",
        "item_id",
        "window",
        (col("position") - common_prefix_length("before")).alias("start"),
        (col("position") + F.size("gram") + common_prefix_length("after")).alias("end"),
    )
    return extended.filter(col("end") - col("start") >= col("window"))


def _merge_document_hits(hits: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent hits within each document."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    max_previous_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    runs = hits.withColumn(
        "run", count_if(col("start") > max_previous_end).over(doc_window)
    )
    spans = runs.groupBy("doc_id", "run").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        collect_set("item_id").alias("item_ids"),
    )
    return spans.groupBy("doc_id").agg(
        F.sum(col("end") - col("start")).alias("n_hit"),
        sort_array(collect_list(struct("start", "end"))).alias("spans"),
        sort_array(array_distinct(flatten(collect_list("item_ids")))).alias("item_ids"),
    )


def _build_bloom_filter(fingerprints: DataFrame, n_fingerprints: int) -> np.ndarray:
    """Build a Bloom filter, setting two bits per benchmark fingerprint, to prune most non-matches before the join."""
    n_blocks = int(np.clip(1 << n_fingerprints.bit_length(), *_BLOOM_BLOCK_LIMITS))
    bits = expr(
        "shiftleft(1L, int(shiftright(hash, 22) & 63)) | shiftleft(1L, int(shiftright(hash, 28) & 63))"
    )
    block = col("hash").bitwiseAND(n_blocks - 1).alias("block")
    nonempty_blocks = (
        fingerprints.groupBy(block).agg(bit_or(bits).alias("bits")).toArrow()
    )
    blocks = np.zeros(n_blocks, np.int64)
    blocks[nonempty_blocks["block"].to_numpy()] = nonempty_blocks["bits"].to_numpy()
    return blocks


def _may_contain(blocks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    block = blocks[hashes & (len(blocks) - 1)]
    return (block >> (hashes >> 22 & 63)) & (block >> (hashes >> 28 & 63)) & 1 == 1


def _choose_ngram_size(window_size: int | np.ndarray) -> int | np.ndarray:
    """Choose an n-gram size large enough to make chance matches rare and small enough to select a third of n-grams."""
    return window_size // 2 + 1


def _winnow(words: Words, window_size: int, is_window_start: np.ndarray) -> np.ndarray:
    """Return ``(word index, hash, window size)`` fingerprints for the windows marked by ``is_window_start``."""
    ngram_hashes = hash_ngrams(words.hashes, _choose_ngram_size(window_size))
    indices = sliding_argmin(
        ngram_hashes, window_size - _choose_ngram_size(window_size) + 1
    )[is_window_start]
    indices = indices[run_starts(indices)]
    return np.column_stack(
        [
            indices,
            ngram_hashes[indices].view(np.int64),
            np.full(len(indices), window_size),
        ]
    )


def _fingerprint_items(
    window_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        texts = Texts.of(batch["text"]).lowered()
        words = texts.words(LETTER_OR_DIGIT)
        window_sizes = np.repeat(np.minimum(words.counts, window_words), words.counts)
        in_bounds = words.remaining() >= window_sizes
        fingerprints = [
            _winnow(words, size, in_bounds & (window_sizes == size))
            for size in {window_words, *np.unique(window_sizes)}
        ]
        for chunk in _split_fingerprints(np.concatenate(fingerprints)):
            yield pa.record_batch(
                {"item_id": batch["item_id"], **_with_context(texts, words, chunk)}
            )


def _fingerprint_documents(
    windows: list[int], bloom: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        texts = Texts.of(batch["text"]).lowered()
        words = texts.words(LETTER_OR_DIGIT)
        remaining = words.remaining()
        fingerprints = np.concatenate(
            [_winnow(words, size, remaining >= size) for size in windows]
        )
        fingerprints = fingerprints[_may_contain(bloom.value, fingerprints[:, 1])]
        for chunk in _split_fingerprints(fingerprints):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **_with_context(texts, words, chunk)}
            )


def _split_fingerprints(fingerprints: np.ndarray) -> list[np.ndarray]:
    """Split fingerprints into chunks to limit row size. A text with many fingerprints spans several rows."""
    return np.array_split(fingerprints, len(fingerprints) // _FINGERPRINTS_PER_ROW + 1)


def _with_context(
    texts: Texts, words: Words, fingerprints: np.ndarray
) -> dict[str, np.ndarray | pa.Array]:
    """Group fingerprints by text, attaching each n-gram and the context words a window could cover, nearest first."""
    word_indices, hashes, windows = fingerprints[np.argsort(fingerprints[:, 0])].T
    text_indices = np.searchsorted(words.offsets, word_indices, side="right") - 1
    positions = word_indices - words.offsets[text_indices]
    ngram_sizes = _choose_ngram_size(windows)
    byte_offsets = np.append(
        np.column_stack([words.starts, words.ends]), len(texts.data)
    )
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(texts.data)]
    words_and_separators = pa.Array.from_buffers(
        pa.large_binary(), len(byte_offsets) - 1, buffers
    )

    def take_words(starts: np.ndarray, step: int, counts: np.ndarray) -> pa.ListArray:
        indices = np.repeat(starts, counts) + step * segment_positions(counts)
        return to_list_array(
            words_and_separators.take(2 * indices).cast(pa.binary()), counts
        )

    fields = {
        "hash": hashes,
        "window": windows,
        "position": positions,
        "before": take_words(
            word_indices - 1, -1, np.minimum(windows - ngram_sizes, positions)
        ),
        "gram": take_words(word_indices, 1, ngram_sizes),
        "after": take_words(
            word_indices + ngram_sizes,
            1,
            np.minimum(
                windows - ngram_sizes,
                words.offsets[text_indices + 1] - word_indices - ngram_sizes,
            ),
        ),
    }
    fingerprint_counts = np.bincount(text_indices, minlength=len(words.counts))
    return {
        "n_words": words.counts,
        "prints": to_list_array(
            pa.record_batch(fields).to_struct_array(), fingerprint_counts
        ),
    }
