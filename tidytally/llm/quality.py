"""Filter documents with heuristic rules and gradient-boosted trees trained on text statistics."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from tidytally.llm.arrays import Texts, to_list_array, split_batches
from tidytally.llm.boosting import Forest, fit_forest
from tidytally.llm.tables import select_valid_documents, staged, workspace
from tidytally.llm.text_statistics import (
    FEATURES,
    count_statistics,
    build_feature_matrix,
)
from tidytally.llm.word_evidence import WordEvidence, count_terms
from tidytally.operators.skew.joins import lookup_join

# Monotonic constraints: these features can only lower the quality score, and toxicity features only raise toxicity.
_LOW_QUALITY_FEATURES = {
    "symbols_per_word",
    "capital_share",
    "exclamations_per_word",
    "duplicate_line_share",
    "repeated_word_share",
}
_TOXICITY_FEATURES = {
    "flagged_word_share",
    "flagged_words",
    "flagged_stem_share",
    "flagged_stems",
}
_REPORTED_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


class QualityModel(NamedTuple):
    """Quality and toxicity classifiers over ``FEATURES``, with the term statistics used to flag words."""

    quality: Forest
    toxicity: Forest
    evidence: WordEvidence


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = 20_000
) -> QualityModel:
    """Train the classifiers on ``labels``, which has ``doc_id`` and 0/1 ``quality`` and ``toxic`` columns.

    At most ``max_training_rows`` labeled documents are sampled by id hash. Term counts and features are computed
    in Spark; only the counts of terms in toxic texts and the feature rows are collected to the driver.
    Identical texts are deduplicated, and conflicting labels resolve to the worse one. A null label excludes the
    row from that label's classifier only. With no labels, the model rejects nothing.
    """
    label_aggs = F.min("quality").cast("double").alias("quality"), F.max("toxic").cast(
        "double"
    ).alias("toxic")
    doc_labels = labels.groupBy("doc_id").agg(*label_aggs)
    sample_key = xxhash64("doc_id") / 2.0**64 + 0.5
    # Prefilter so that tasks only emit labels likely to be among the lowest sample keys.
    candidates = doc_labels.filter(
        sample_key * doc_labels.count() <= 2 * max_training_rows + 100
    )
    sampled_labels = candidates.orderBy(sample_key, "doc_id").limit(max_training_rows)
    with workspace(docs.sparkSession):
        labeled_docs = lookup_join(
            select_valid_documents(docs),
            sampled_labels,
            ["doc_id"],
            "inner",
            max_training_rows,
        )
        sample = staged(
            labeled_docs.groupBy("text").agg(
                F.min("doc_id").alias("doc_id"), *label_aggs
            )
        )
        evidence = _compute_word_evidence(sample.filter(col("toxic").isNotNull()))
        schema = "doc_id long, quality double, toxic double, features array<double>"
        examples = (
            sample.mapInArrow(partial(_extract_features, evidence), schema)
            .toArrow()
            .sort_by("doc_id")
        )

    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )

    def fit_classifier(label_col: str, constrained: set[str], direction: int) -> Forest:
        targets = examples[label_col].to_numpy()
        valid = ~np.isnan(targets)
        return fit_forest(
            features[valid],
            targets[valid] > 0,
            [direction * (name in constrained) for name in FEATURES],
        )

    return QualityModel(
        fit_classifier("quality", _LOW_QUALITY_FEATURES, -1),
        fit_classifier("toxic", _TOXICITY_FEATURES, 1),
        evidence,
    )


def assess_quality(
    docs: DataFrame,
    model: QualityModel,
    min_words: int = 50,
    max_repeated_percent: int = 50,
) -> DataFrame:
    """Return ``doc_id``, five counts and ``base_failed, kept, quality_score, toxicity_score`` for each input row.

    Words are split on ASCII whitespace. The counts are ``n_words``; ``word_chars``, the code points in those words;
    ``n_symbols``, occurrences of ``#*$%&|<>``; ``n_dup_lines``, non-blank lines that duplicate an earlier line;
    and ``n_repeat_words``, words covered by a repeated word trigram. ``base_failed`` flags texts with too few
    words or too many repeated words. Any other text is ``kept`` unless its predicted probability of being low
    quality or of being toxic exceeds 0.5.

    Texts are never truncated. A null or empty text has no words and fails. Rows are scored independently with
    no shuffle, so null ids and duplicate rows pass through. Empty input returns no rows.
    """
    count_ddl = ", ".join(f"{name} long" for name in _REPORTED_COLUMNS)
    schema = f"doc_id long, {count_ddl}, base_failed boolean, kept boolean, quality_score double, toxicity_score double"
    texts = docs.select(col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(
        partial(_score_documents, model, min_words, max_repeated_percent), schema
    )


def _compute_word_evidence(sample: DataFrame) -> WordEvidence:
    sums = F.sum("n_clean").alias("n_clean"), F.sum("n_toxic").alias("n_toxic")
    partial_counts = sample.mapInArrow(
        _count_term_occurrences, "term long, n_clean long, n_toxic long"
    )
    counts = staged(partial_counts.groupBy("term").agg(*sums))
    total_clean, total_toxic = (1 + (total or 0) for total in counts.agg(*sums).first())
    terms, n_clean, n_toxic = (
        values.to_numpy()
        for values in counts.filter(col("n_toxic") > 0).toArrow().columns
    )
    return WordEvidence.of(
        terms.view(np.uint64), n_clean, n_toxic, total_toxic / total_clean
    )


def _count_term_occurrences(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        for terms, n_clean, n_toxic in count_terms(
            Texts.of(batch["text"]), batch["toxic"].to_numpy()
        ):
            yield pa.record_batch(
                {"term": terms.view(np.int64), "n_clean": n_clean, "n_toxic": n_toxic}
            )


def _extract_features(
    evidence: WordEvidence, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        texts = Texts.of(batch["text"])
        toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        feature_matrix = build_feature_matrix(
            count_statistics(texts) | evidence.count_flagged(texts, toxic)
        )
        features = to_list_array(
            feature_matrix.ravel(), np.full(len(feature_matrix), len(FEATURES))
        )
        yield batch.drop_columns("text").append_column("features", features)


def _score_documents(
    model: QualityModel,
    min_words: int,
    max_repeated_percent: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        texts = Texts.of(batch["text"])
        counts = count_statistics(texts) | model.evidence.count_flagged(texts)
        features = build_feature_matrix(counts)
        n_words = counts["n_words"]
        quality = model.quality.probabilities(features)
        toxicity = model.toxicity.probabilities(features)
        base_failed = (n_words < min_words) | (
            100 * counts["n_repeat_words"] > max_repeated_percent * n_words
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                **{name: counts[name] for name in _REPORTED_COLUMNS},
                "base_failed": base_failed,
                "kept": ~base_failed & (quality >= 0.5) & (toxicity <= 0.5),
                "quality_score": quality,
                "toxicity_score": toxicity,
            }
        )
