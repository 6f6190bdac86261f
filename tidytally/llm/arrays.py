"""Vectorized NumPy utilities for processing Arrow batches of text."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

# Intermediate arrays are several times larger than the input text and are fastest when they fit in the CPU cache.
CHUNK_BYTES = 1 << 19
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching ``pattern`` to 1 and all other bytes to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
LETTER_OR_DIGIT = byte_class(rb"[0-9A-Za-z\x80-\xFF]")


class Words(NamedTuple):
    """Word spans and hashes for a batch of texts. Text ``i`` contains words ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self.starts))


class Texts(NamedTuple):
    """A contiguous UTF-8 buffer of newline-terminated texts. Nulls are treated as empty strings."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        empty, newline = (pa.scalar(value, pa.large_binary()) for value in (b"", b"\n"))
        terminated = pc.binary_join_element_wise(
            column.cast(pa.large_binary()).fill_null(b""), empty, newline
        )
        offsets = segment_offsets(pc.binary_length(terminated).to_numpy())
        return cls(terminated.buffers()[2].slice(0, offsets[-1]).to_pybytes(), offsets)

    @property
    def octets(self) -> np.ndarray:
        return np.frombuffer(self.data, np.uint8)

    def lowered(self) -> Texts:
        """Return a copy with ASCII letters lowercased."""
        return Texts(self.data.lower(), self.offsets)

    def mask(self, class_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that match a ``byte_class``."""
        return np.frombuffer(self.data.translate(class_table), np.bool_)

    def count(self, class_table: bytes) -> np.ndarray:
        """Count the bytes that match a ``byte_class`` in each text, including its terminating newline."""
        return np.diff(
            np.searchsorted(np.flatnonzero(self.mask(class_table)), self.offsets)
        )

    def words(self, class_table: bytes) -> Words:
        """Tokenize into maximal runs of bytes matching a ``byte_class``. The class must exclude the newline byte."""
        boundaries = np.flatnonzero(np.diff(self.mask(class_table), prepend=False))
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return Words(
            starts,
            ends,
            hash_spans(self.data, starts, ends),
            np.searchsorted(starts, self.offsets),
        )


def split_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into chunks of about ``chunk_bytes`` of ``text`` each."""
    for batch in batches:
        row_sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + 64
        chunk_starts = np.flatnonzero(
            run_starts(np.cumsum(row_sizes, dtype=np.int64) // chunk_bytes)
        )
        for start, length in zip(
            chunk_starts, np.diff(chunk_starts, append=len(row_sizes)), strict=True
        ):
            yield batch.slice(start, length)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the zero-padded little-endian uint64 at every byte offset, including ``len(data)``."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span."""
    blocks = sliding_uint64(data)
    lengths = ends - starts
    hashes = (
        mix64(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN_RATIO_64
    )
    long_spans = np.flatnonzero(lengths > 8)
    n_tail_blocks = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, n_tail_blocks)
    offsets = 8 * (segment_positions(n_tail_blocks) + 1)
    tail_blocks = (
        blocks[starts[span_ids] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
    )
    hashes[long_spans] += segment_sums(
        mix64(mix64(tail_blocks) + offsets.astype(np.uint64) * GOLDEN_RATIO_64),
        segment_offsets(n_tail_blocks),
    )
    return mix64(hashes)


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the n-gram starting at each position. N-grams are truncated at the end of the array."""
    ngram_hashes = hashes.copy()
    for step in range(1, ngram_size):
        ngram_hashes[:-step] = ngram_hashes[:-step] * GOLDEN_RATIO_64 + hashes[step:]
    return mix64(ngram_hashes)


def sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the minimum hash in the sliding window starting at each position.

    Only the upper 32 bits are compared and ties go to the leftmost hash, so identical windows select the same element.
    """
    packed_min = (hashes & ~_LOW_32_BITS_MASK) | np.arange(len(hashes), dtype=np.uint64)
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        packed_min[:-step] = np.minimum(packed_min[:-step], packed_min[step:])
        current_size += step
    return (packed_min & _LOW_32_BITS_MASK).view(np.int64)


def segment_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def segment_ids(counts: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(counts)), counts)


def segment_positions(counts: np.ndarray) -> np.ndarray:
    """Return each element's position within its segment, given the sizes of consecutive segments."""
    offsets = segment_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment. Empty segments sum to 0."""
    prefix_sums = np.cumsum(values)
    return np.diff(
        np.concatenate([np.zeros(1, prefix_sums.dtype), prefix_sums])[offsets]
    )


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal keys."""
    is_start = np.zeros(len(keys[0]), np.bool_)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return is_start


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and segment sizes."""
    return pa.ListArray.from_arrays(
        pa.array(segment_offsets(counts), pa.int32()), values
    )
