"""Tests for text statistics, boosted trees and document quality classification."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, crc32, substring, when

from tests.helpers import in_order, collect_sorted_rows, table
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    make_document_rows,
    generate_text,
)
from tidytally.llm.boosting import fit_forest
from tidytally.llm.quality import assess_quality, fit_quality_model
from tidytally.llm.queries import quality_rules
from tidytally.sources.tables import read_table

LABELS_SCHEMA = "doc_id long, quality int, toxic int"
BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def assert_statistics(quality_df, rows):
    assert collect_sorted_rows(quality_df.select(*BASE_COLUMNS)) == in_order(
        (row[0], *brute_force.base_statistics(row[1])) for row in rows
    )


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((3000, 3))
    labels = (features[:, 0] > 0.4) ^ (features[:, 1] > 0.7)
    forest = fit_forest(features[:2000], labels[:2000], [0, 0, 0])
    assert (
        (forest.probabilities(features[2000:]) > 0.5) == labels[2000:]
    ).mean() > 0.96


def test_monotonic_constraints_hold_on_non_monotonic_data():
    rng = np.random.default_rng(1)
    features = rng.random((2000, 3))
    labels = (
        np.sin(9 * features).sum(axis=1)
        + 2 * features[:, 0]
        - 2 * features[:, 1]
        + rng.normal(size=2000)
        > 0
    )
    forest = fit_forest(features, labels, [1, -1, 0])

    def compute_score_deltas(feature_index):
        sweeps = np.repeat(features[:50], 40, axis=0)
        sweeps[:, feature_index] = np.tile(np.linspace(0, 1, 40), 50)
        return np.diff(forest.probabilities(sweeps).reshape(50, 40))

    assert compute_score_deltas(0).min() > -1e-12 < 0.01 < compute_score_deltas(0).max()
    assert (
        compute_score_deltas(1).max() < 1e-12 and compute_score_deltas(1).min() < -0.01
    )
    assert compute_score_deltas(2).min() < 0 < compute_score_deltas(2).max()


def test_statistics_with_edge_case_documents_and_labels(spark):
    boundary_texts = [
        generate_text(1, 49),
        generate_text(1, 50),
        f"{generate_text(2, 25)} x {generate_text(2, 25)} {generate_text(3, 49)}",
    ]
    boundary_texts += [f"{generate_text(2, 26)} " * 2 + generate_text(3, 51)]
    rows = EDGE_CASE_DOCUMENTS + make_document_rows(
        [*boundary_texts, "a#b *$ %&|<>\n \n \na#b *$ %&|<>\na#b *$ %&|<> "]
    )
    docs_df = create_documents_df(spark, rows)
    labels_df = table(
        spark,
        LABELS_SCHEMA,
        [
            (0, None, None),
            (1, 1, None),
            (1, 0, 0),
            (None, 1, 1),
            (9000, 0, 1),
            (77, 1, 0),
        ],
    )
    quality_df = assess_quality(docs_df, fit_quality_model(docs_df, labels_df))
    assert_statistics(quality_df, rows)
    assert quality_df.filter("kept AND base_failed").isEmpty()


def test_only_base_rules_reject_documents_without_labels(spark):
    docs_df = create_documents_df(
        spark, make_document_rows([generate_text(1, 80), "short"])
    )
    model = fit_quality_model(docs_df, table(spark, LABELS_SCHEMA, []))
    assert collect_sorted_rows(
        assess_quality(docs_df, model).select("doc_id", "kept")
    ) == [(0, True), (1, False)]
    assert assess_quality(create_documents_df(spark, []), model).collect() == []


def test_held_out_predictions_match_labels(spark, largest_sample_dir):
    docs_df, labels_df = (
        read_table(spark, largest_sample_dir, name) for name in ("documents", "labels")
    )
    is_held_out = crc32(substring("text", 100, 30).cast("binary")) % 3 == 0
    model = fit_quality_model(docs_df.filter(~is_held_out), labels_df)
    quality_df = (
        assess_quality(docs_df.filter(is_held_out), model)
        .filter(~col("base_failed"))
        .join(labels_df, "doc_id")
    )
    category = (
        when(col("quality") == 0, "junk")
        .when(col("toxic") == 1, "toxic")
        .otherwise("clean")
    )
    retention_rates = dict(
        quality_df.groupBy(category).agg(avg(col("kept").cast("int"))).collect()
    )
    assert (
        retention_rates["clean"] > 0.98
        and retention_rates["junk"] < 0.02
        and retention_rates["toxic"] < 0.1
    ), retention_rates


def test_detects_toxicity_in_rare_language_despite_imbalanced_training_data(spark):
    # The texts and the two placeholder insults are synthetic.
    suffixes = [" kindful"] * 1200 + [" grumblo"] * 600 + [" zarpuzo"] * 8
    docs_df = create_documents_df(
        spark,
        make_document_rows(
            generate_text(seed, 60) + suffix * 3 for seed, suffix in enumerate(suffixes)
        ),
    )
    labels_df = table(
        spark,
        LABELS_SCHEMA,
        [
            (doc_id, 1, int(suffix != " kindful"))
            for doc_id, suffix in enumerate(suffixes)
        ],
    )
    held_out_df = create_documents_df(
        spark,
        make_document_rows(
            generate_text(5000, 60) + suffix * 3 for suffix in (" kindful", " zarpuzo")
        ),
    )
    quality_df = assess_quality(held_out_df, fit_quality_model(docs_df, labels_df))
    assert collect_sorted_rows(quality_df.select("doc_id", "kept")) == [
        (0, True),
        (1, False),
    ]


@pytest.mark.parametrize(
    ("samples", "least_recall"),
    [("larger_sample_dir", 0.5), ("largest_sample_dir", 0.9)],
)
def test_cross_validated_toxicity_recall_meets_minimum_in_every_language(
    spark, request, samples, least_recall
):
    docs_df, labels_df = (
        read_table(spark, request.getfixturevalue(samples), name)
        for name in ("documents", "labels")
    )
    fold = crc32(substring("text", 100, 30).cast("binary")) % 5
    predictions = defaultdict(list)
    for fold_index in range(5):
        quality_df = assess_quality(
            docs_df.filter(fold == fold_index),
            fit_quality_model(docs_df.filter(fold != fold_index), labels_df),
        )
        evaluation_df = quality_df.join(labels_df, "doc_id").join(
            docs_df.select("doc_id", "lang"), "doc_id"
        )
        for row in evaluation_df.filter("quality = 1 AND NOT base_failed").collect():
            predictions[row.lang if row.toxic else "clean"].append(
                row.toxicity_score > 0.5
            )
    counts = {
        category: (sum(flags), len(flags)) for category, flags in predictions.items()
    }
    assert np.mean(predictions.pop("clean")) < 0.01, counts
    assert (
        len(predictions) == 4
        and min(map(np.mean, predictions.values())) >= least_recall
    ), counts


def test_query_matches_brute_force(spark, larger_sample_dir):
    assert_statistics(
        quality_rules(spark, larger_sample_dir),
        read_table(spark, larger_sample_dir, "documents").collect(),
    )
