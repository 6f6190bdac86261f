"""Word-level toxicity scores, learned from occurrences of words and their stems in labelled texts.

A word's *terms* are the word itself and its byte n-grams, which pool evidence across forms of the same stem. Each term
is scored from its own counts, so adding labels in other languages does not raise the examples a rare language needs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import starmap
from typing import NamedTuple

import numpy as np

from tidytally.llm.arrays import (
    Texts,
    segment_positions,
    sliding_uint64,
    mix64,
    segment_ids,
    run_starts,
)
from tidytally.llm.text_statistics import distinct_hash_indices, normalize_words

_NGRAM_SIZES = (4, 5, 6, 7)
# A toxicity marker multiplies the odds that its text is toxic by this factor. The prior odds of being a marker are low.
_MARKER_LIFT = 64
_MARKER_ODDS = 1e-3
# Ratios below this tolerance are floating-point error from subtracting a text's own contribution.
_ROUNDING = 1e-6
_END_BITS = np.uint64((1 << 21) - 1)


class WordEvidence(NamedTuple):
    """Sorted hashes of all terms in toxic texts, with each term's log-likelihood ratio of marker vs. neutral.

    ``steps`` holds the ratio increment per occurrence in a clean text and in a toxic text. ``favoured_ends`` is a
    bitmap over the low hash bits of terms with a positive ratio, used as a prefilter to skip most other lookups.
    """

    terms: np.ndarray
    ratios: np.ndarray
    steps: np.ndarray
    favoured_ends: np.ndarray

    @classmethod
    def of(
        cls,
        terms: np.ndarray,
        n_clean: np.ndarray,
        n_toxic: np.ndarray,
        neutral_odds: float,
    ) -> WordEvidence:
        """Score terms from their counts, given the odds that an occurrence of a neutral term is in a toxic text."""
        steps = np.log(
            np.array([1, _MARKER_LIFT])
            * (1 + neutral_odds)
            / (1 + _MARKER_LIFT * neutral_odds)
        )
        ratios = steps[0] * n_clean + steps[1] * n_toxic
        order = np.argsort(terms)
        prefilter = np.zeros(int(_END_BITS) + 1, np.bool_)
        prefilter[terms[ratios > 0] & _END_BITS] = True
        return cls(terms[order], ratios[order], steps, prefilter)

    def count_flagged(
        self, texts: Texts, labels: np.ndarray | None = None
    ) -> dict[str, np.ndarray]:
        """Estimate per-text counts of marker words (``n_flagged_words``) and words with one (``n_flagged_stems``).

        The latter counts distinct words. For training texts, pass their toxicity ``labels`` (NaN if unlabelled)
        for leave-one-out scoring: each text is scored without its own counts, as if it were unseen.
        """
        words = normalize_words(texts)
        text_ids = segment_ids(words.counts)
        n_texts = len(words.counts)
        vocab, vocab_ids = np.unique(words.hashes, return_inverse=True)
        vocab_ratios = self._ratios_of(vocab)
        word_ratios = vocab_ratios[vocab_ids]
        distinct_idx = np.sort(distinct_hash_indices(words.hashes, text_ids))
        deduped_text_ids = text_ids[distinct_idx]
        if labels is None:
            # Without labels a word has the same score in every text, so only one occurrence needs scoring.
            occurrence_idx = np.empty(len(vocab), np.int64)
            occurrence_idx[vocab_ids[distinct_idx]] = distinct_idx
            for grams, word_idx in _hash_ngrams(
                texts, words.starts[occurrence_idx], words.ends[occurrence_idx]
            ):
                candidates = np.flatnonzero(self.favoured_ends[grams & _END_BITS])
                np.maximum.at(
                    vocab_ratios,
                    word_idx[candidates],
                    self._ratios_of(grams[candidates]),
                )
            max_ratios = vocab_ratios[vocab_ids[distinct_idx]]
        else:
            text_steps = np.where(
                np.isnan(labels), 0, self.steps[(labels > 0).astype(int)]
            )
            word_ratios -= text_steps[text_ids]
            max_ratios = word_ratios[distinct_idx]
            for grams, gram_idx, word_idx in starmap(
                _distinct_ngram_word_pairs,
                _hash_ngrams(
                    texts, words.starts[distinct_idx], words.ends[distinct_idx]
                ),
            ):
                run_ids = np.cumsum(run_starts(gram_idx, deduped_text_ids[word_idx]))
                ratios = (
                    self._ratios_of(grams)[gram_idx]
                    - np.bincount(run_ids)[run_ids]
                    * text_steps[deduped_text_ids[word_idx]]
                )
                np.maximum.at(max_ratios, word_idx, ratios)
        return {
            "n_flagged_words": _expected_markers(word_ratios, text_ids, n_texts),
            "n_flagged_stems": _expected_markers(max_ratios, deduped_text_ids, n_texts),
        }

    def _ratios_of(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.terms):
            return np.full(len(hashes), -np.inf)
        positions = np.searchsorted(self.terms[:-1], hashes)
        return np.where(
            self.terms[positions] == hashes, self.ratios[positions], -np.inf
        )


def count_terms(
    texts: Texts, labels: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of terms with their counts in clean and toxic texts. Each distinct word counts once per text."""
    words = normalize_words(texts)
    text_ids = segment_ids(words.counts)
    distinct_idx = distinct_hash_indices(words.hashes, text_ids)
    is_toxic = labels[text_ids[distinct_idx]] > 0

    def count_by_label(
        terms: np.ndarray, term_idx: np.ndarray, word: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        counts = np.bincount(2 * term_idx + is_toxic[word], minlength=2 * len(terms))
        return terms, counts[0::2], counts[1::2]

    yield count_by_label(
        *np.unique(words.hashes[distinct_idx], return_inverse=True),
        np.arange(len(distinct_idx)),
    )
    for grams in _hash_ngrams(
        texts, words.starts[distinct_idx], words.ends[distinct_idx]
    ):
        yield count_by_label(*_distinct_ngram_word_pairs(*grams))


def _hash_ngrams(
    texts: Texts, starts: np.ndarray, ends: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size, yield the byte n-gram hashes of the given words and each n-gram's word index.

    An n-gram at the start of a word hashes differently from the same bytes later in the word.
    """
    blocks = sliding_uint64(texts.lowered().data)
    for size in _NGRAM_SIZES:
        counts = np.maximum(ends - starts - size + 1, 0)
        word_idx = segment_ids(counts)
        offsets = segment_positions(counts)
        yield mix64(
            blocks[starts[word_idx] + offsets] << np.uint64(64 - 8 * size)
            | (offsets == 0)
        ), word_idx


def _distinct_ngram_word_pairs(
    grams: np.ndarray, word: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct n-grams and the sorted, deduplicated (n-gram index, word index) pairs."""
    distinct_grams, gram_idx = np.unique(grams, return_inverse=True)
    pairs = np.sort(gram_idx << 32 | word)
    return distinct_grams, *np.divmod(pairs[run_starts(pairs)], 1 << 32)


def _expected_markers(
    ratios: np.ndarray, text_ids: np.ndarray, n_texts: int
) -> np.ndarray:
    """Sum the posterior marker probabilities per text, over words with a positive log-likelihood ratio.

    Probabilities are rounded to multiples of a power of two so the result does not depend on summation order.
    """
    is_positive = ratios > _ROUNDING
    probabilities = _MARKER_ODDS / (_MARKER_ODDS + np.exp(-ratios[is_positive]))
    return (
        np.bincount(text_ids[is_positive], np.rint(probabilities * 2**20), n_texts)
        / 2**20
    )
