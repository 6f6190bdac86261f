"""Token counting and encoding with a byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from tidytally.llm.arrays import Texts, split_batches, hash_spans, segment_sums

# Pre-tokenization pattern that byte-level BPE applies before merging.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CACHE_SLOTS = 1 << 21
# The pre-tokenizer overflows its stack on much longer runs without a space, so long runs are encoded in chunks.
_MAX_RUN_LENGTH = 1 << 15


class Tokenizer:
    """BPE tokenizer built from a ``.tiktoken`` file's contents. The first unused ID is the end-of-document token."""

    def __init__(self, rank_file: bytes) -> None:
        self._rank_file = rank_file

    @classmethod
    def load(cls, path: str | None = None) -> Tokenizer:
        """Load a vocabulary, by default ``$TOKENIZER_DIR/byte_bpe_50k.tiktoken``. Only the driver needs the file."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                "name a .tiktoken file, or set TOKENIZER_DIR to a folder with byte_bpe_50k.tiktoken"
            )
        return cls(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
            ).read_bytes()
        )

    def shared(self, spark: SparkSession) -> Callable[[], Tokenizer]:
        """Broadcast the vocabulary and return a function that tasks call to get their worker's cached tokenizer."""
        broadcast = spark.sparkContext.broadcast({"rank_file": self._rank_file})
        return lambda: broadcast.value.setdefault(
            "tokenizer", Tokenizer(broadcast.value["rank_file"])
        )

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, self._rank_file.splitlines())
        }
        return tiktoken.Encoding(
            "corpus", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    @cached_property
    def _seen(self) -> tuple[np.ndarray, np.ndarray]:
        """Direct-mapped cache of recent word hashes and their token counts, indexed by the low bits of the hash."""
        return np.zeros(_CACHE_SLOTS, np.int64), np.zeros(_CACHE_SLOTS, np.int32)

    def encode(self, text: str) -> list[int]:
        """Return the token IDs of a document, including the end-of-document token."""
        texts = Texts.of(pa.array([text]))
        spans = zip(*_word_spans(texts), strict=True)
        tokens = [
            token
            for start, end in spans
            for token in self._encode(texts.data[start:end])
        ]
        return [*tokens, self._encoding.n_vocab]

    def count(self, texts: Texts) -> np.ndarray:
        """Count the tokens that ``encode`` would return for each text. Words are only encoded on a cache miss."""
        starts, ends = _word_spans(texts)
        hashes = hash_spans(texts.data, starts, ends).view(np.int64)
        (cached_hashes, cached_counts), slots = self._seen, hashes & (_CACHE_SLOTS - 1)
        counts = cached_counts[slots]
        misses = np.flatnonzero(cached_hashes[slots] != hashes)

        _, first_idx, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        new_idx = misses[first_idx]
        spans = zip(starts[new_idx].tolist(), ends[new_idx].tolist(), strict=True)
        counts[misses] = np.array(
            [len(self._encode(texts.data[start:end])) for start, end in spans], np.int32
        )[inverse]
        cached_hashes[slots[new_idx]], cached_counts[slots[new_idx]] = (
            hashes[new_idx],
            counts[new_idx],
        )
        return segment_sums(counts, np.searchsorted(starts, texts.offsets)) + 1

    def _encode(self, word: bytes) -> list[int]:
        return self._encoding.encode_ordinary(word.decode(errors="replace"))


def count_tokens(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Replace ``text`` with ``n_tokens``. The end-of-document token is included, so null or empty text counts as 1."""
    schema = docs.drop("text").selectExpr("*", "CAST(NULL AS long) AS n_tokens").schema
    return docs.mapInArrow(
        partial(_count_batch_tokens, tokenizer.shared(docs.sparkSession)), schema
    )


def _count_batch_tokens(
    tokenizer: Callable[[], Tokenizer], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        counts = tokenizer().count(Texts.of(batch["text"]))
        yield batch.drop_columns("text").append_column(
            "n_tokens", pa.array(counts, pa.int64())
        )


def _word_spans(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Split before each space that follows a visible ASCII character or two-byte letter. No token spans a split."""
    octets = texts.octets
    is_visible = (octets > 0x20) & (octets < 0x7F)
    is_visible[1:] |= (octets[:-1] > 0xC2) & (octets[:-1] < 0xE0)
    is_boundary = np.append(False, is_visible[:-1] & (octets[1:] == 0x20))
    is_boundary[texts.offsets[:-1]] = is_boundary[texts.offsets[1:] - 1] = True

    boundaries = np.flatnonzero(is_boundary)
    for i in np.flatnonzero(np.diff(boundaries) > _MAX_RUN_LENGTH):
        char_starts = boundaries[i] + np.flatnonzero(
            octets[boundaries[i] : boundaries[i + 1]] & 0xC0 != 0x80
        )
        is_boundary[char_starts[::_MAX_RUN_LENGTH]] = True
    boundaries = np.flatnonzero(is_boundary)
    word_idx = np.delete(
        np.arange(len(boundaries)), np.searchsorted(boundaries, texts.offsets[1:] - 1)
    )
    return boundaries[word_idx], boundaries[word_idx + 1]
