"""Vectorized count and ratio features for batches of texts."""

from __future__ import annotations

import numpy as np

from tidytally.llm.arrays import (
    GOLDEN_RATIO_64,
    LETTER_OR_DIGIT,
    NOT_SPACE,
    Texts,
    Words,
    byte_class,
    hash_ngrams,
    hash_spans,
    segment_ids,
    run_starts,
    segment_sums,
)

_CHARACTER_CLASSES = {
    "word_chars": byte_class(rb"[^\x20\x09-\x0D\x80-\xBF]"),
    "n_symbols": byte_class(rb"[#*$%&|<>]"),
    "n_capitals": byte_class(rb"[A-Z]"),
    "n_digits": byte_class(rb"[0-9]"),
    "n_stops": byte_class(rb"[.,;:?]"),
    "n_exclamations": byte_class(rb"!"),
}

# Maps each feature to its (numerator, denominator) counts.
FEATURES = {
    "word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "stops_per_word": ("n_stops", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "flagged_word_share": ("n_flagged_words", "n_words"),
    "flagged_words": ("n_flagged_words", None),
    "flagged_stem_share": ("n_flagged_stems", "n_words"),
    "flagged_stems": ("n_flagged_stems", None),
}


def count_statistics(texts: Texts) -> dict[str, np.ndarray]:
    """Compute the label-independent counts for ``FEATURES``. Words, lines and trigrams are compared by 64-bit hash."""
    words = texts.words(NOT_SPACE)
    text_ids = segment_ids(words.counts)
    n_texts = len(words.counts)
    return {
        "n_words": words.counts,
        **{
            name: texts.count(char_class)
            for name, char_class in _CHARACTER_CLASSES.items()
        },
        **_line_counts(texts, words),
        "n_repeat_words": segment_sums(
            _repeated_trigram_mask(words, text_ids), words.offsets
        ),
        "n_distinct_words": np.bincount(
            text_ids[distinct_hash_indices(words.hashes, text_ids)], minlength=n_texts
        ),
    }


def build_feature_matrix(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Build a matrix with one row per text and columns in ``FEATURES`` order. A ratio of 0/0 is treated as 0."""
    return np.column_stack(
        [
            counts[numer] / np.maximum(counts.get(denom, 1), 1)
            for numer, denom in FEATURES.values()
        ]
    )


def normalize_words(texts: Texts) -> Words:
    """Split texts into lowercase words without punctuation, matching the format of word lists."""
    return texts.lowered().words(LETTER_OR_DIGIT)


def distinct_hash_indices(hashes: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Return the index of one occurrence of each distinct hash within each text."""
    order, is_start = _group_hashes_by_text(hashes, text_ids)
    return order[is_start]


def _group_hashes_by_text(
    hashes: np.ndarray, text_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sort indices that group equal hashes from the same text, and a mask of the group starts."""
    keys = hashes + text_ids.view(np.uint64) * GOLDEN_RATIO_64
    order = np.argsort(keys)
    return order, run_starts(keys[order])


def _line_counts(texts: Texts, words: Words) -> dict[str, np.ndarray]:
    ends = np.flatnonzero(texts.octets == ord("\n"))
    starts = np.append(0, ends[:-1] + 1)
    has_word = np.diff(np.searchsorted(words.starts, ends), prepend=0) > 0
    starts, ends = starts[has_word], ends[has_word]
    text_ids = np.searchsorted(texts.offsets, starts, side="right") - 1
    n_texts = len(words.counts)
    distinct_idx = distinct_hash_indices(hash_spans(texts.data, starts, ends), text_ids)
    n_lines = np.bincount(text_ids, minlength=n_texts)
    return {
        "n_lines": n_lines,
        "n_dup_lines": n_lines - np.bincount(text_ids[distinct_idx], minlength=n_texts),
    }


def _repeated_trigram_mask(words: Words, text_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the words that belong to a word trigram repeated within the same text."""
    starts = np.flatnonzero(words.remaining() >= 3)
    order, is_start = _group_hashes_by_text(
        hash_ngrams(words.hashes, 3)[starts], text_ids[starts]
    )
    repeated = starts[order[~(is_start & np.roll(is_start, -1))]]
    mask = np.zeros(len(text_ids), np.bool_)
    mask[repeated] = mask[repeated + 1] = mask[repeated + 2] = True
    return mask
