"""Shingle sets and their fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017)."""

from __future__ import annotations

import numpy as np

from tidytally.llm.arrays import (
    GOLDEN_RATIO_64,
    NOT_SPACE,
    Texts,
    hash_ngrams,
    mix64,
    segment_offsets,
    segment_ids,
    run_starts,
)

EMPTY_BIN = np.iinfo(np.uint64).max


def shingle_sets(texts: Texts, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes in one flat array, and the size of each set.

    A text with fewer than ``shingle_words`` words uses all of them as a single shingle.
    """
    words = texts.lowered().words(NOT_SPACE)
    shingles = hash_ngrams(words.hashes, shingle_words)
    is_valid = words.remaining() >= shingle_words
    for text_id in np.flatnonzero((words.counts > 0) & (words.counts < shingle_words)):
        start, end = words.offsets[text_id : text_id + 2]
        shingles[start], is_valid[start] = (
            hash_ngrams(words.hashes[start:end], end - start)[0],
            True,
        )

    shingles = shingles[is_valid]
    text_ids = segment_ids(words.counts)[is_valid]
    n_texts = len(words.counts)
    for text_shingles in np.split(
        shingles, segment_offsets(np.bincount(text_ids, minlength=n_texts))[1:-1]
    ):
        text_shingles.sort()
    is_first = run_starts(text_ids, shingles)
    return shingles[is_first], np.bincount(text_ids[is_first], minlength=n_texts)


def similarity_sketches(
    elements: np.ndarray, sizes: np.ndarray, n_bins: int
) -> np.ndarray:
    """Compute a sketch of ``n_bins`` values per set. Bins match with probability equal to the Jaccard similarity.

    Each pass hashes every element to a bin and a value, and each bin keeps its minimum. Values increase with
    each pass, so a sketch is final once it has no empty bins. After ``n_bins`` passes, each further pass sends
    all elements to one fixed bin, which fills every bin even for the smallest sets. The fraction of matching
    bins satisfies the same Chernoff bounds as independent MinHashes, at an expected cost of the set size plus
    ``n_bins * log(n_bins)``. An empty set has ``EMPTY_BIN`` in every bin.
    """
    sketches = np.full((len(sizes), n_bins), EMPTY_BIN, np.uint64)
    pass_bits = np.uint64((2 * n_bins).bit_length())
    set_ids, n_passes = segment_ids(sizes), 0
    while len(elements):
        # Extra passes do not affect the result, so batch them for the few small sets that need many.
        passes = np.arange(
            n_passes, min(max(1, 2 * n_passes), 2 * n_bins), dtype=np.uint64
        )[:, None]
        hashes = mix64(elements + (passes + np.uint64(1)) * GOLDEN_RATIO_64)
        hashed_bins = (hashes & np.uint64(0xFFFFFFFF)) * np.uint64(n_bins) >> np.uint64(
            32
        )
        bins = np.where(passes < n_bins, hashed_bins, passes - np.uint64(n_bins)).view(
            np.int64
        )
        values = (passes << (np.uint64(64) - pass_bits)) | (hashes >> pass_bits)
        np.minimum.at(
            sketches.ravel(), (set_ids * n_bins + bins).ravel(), values.ravel()
        )

        has_empty_bin = (sketches.max(axis=1) == EMPTY_BIN)[set_ids]
        elements = elements[has_empty_bin]
        set_ids = set_ids[has_empty_bin]
        n_passes = n_passes + len(passes)
    return sketches


def band_keys(sketches: np.ndarray, n_bands: int) -> np.ndarray:
    """Compute an LSH bucket key for each band of each sketch by hashing the band's index and values."""
    keys = np.arange(n_bands, dtype=np.uint64) * GOLDEN_RATIO_64
    for values in np.moveaxis(sketches.reshape(len(sketches), n_bands, -1), 2, 0):
        keys = mix64(keys + values)
    return keys
