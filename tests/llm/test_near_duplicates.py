"""Tests for similarity sketches, connected components and near-duplicate grouping."""

import random

import numpy as np
import pytest

from tests.helpers import collect_sorted_rows, table
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    replace_random_words,
    make_document_rows,
    generate_text,
    texts_by_id,
)
from tidytally.llm import near_duplicates
from tidytally.llm.arrays import mix64
from tidytally.llm.components import connected_components
from tidytally.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from tidytally.llm.queries import minhash_near_dedup
from tidytally.llm.sketching import EMPTY_BIN, similarity_sketches
from tidytally.session import BROADCAST_BYTES_KEY, TASK_ROWS_KEY, temporary_settings
from tidytally.sources.tables import read_table


def assert_duplicate_groups(result_df, rows):
    reference = brute_force.near_duplicates(texts_by_id(rows))
    expected = [
        (doc_id, n_shingles, component, doc_id == component)
        for doc_id, (n_shingles, component) in reference.items()
    ]
    assert collect_sorted_rows(
        result_df.select("doc_id", "n_shingles", "component_id", "kept")
    ) == sorted(expected)


def generate_overlapping_texts():
    """Return shuffled texts with several kinds of overlap.

    Includes edited copies near the similarity threshold (with and without their original),
    a chain of sliding windows, and texts that share a common passage.
    """
    original = generate_text(10, 150)
    omitted_original = generate_text(11, 150)
    passage = generate_text(12, 70)
    texts = [
        original,
        *(replace_random_words(original, seed, 1 + seed % 7) for seed in range(60)),
    ]
    texts += [
        replace_random_words(omitted_original, seed, 2 + seed % 3)
        for seed in range(100, 150)
    ]
    texts += [
        " ".join(generate_text(13, 500).split()[start : start + 100])
        for start in range(0, 400, 12)
    ]
    texts += [
        f"{passage} {generate_text(seed, 5 + seed % 40)}" for seed in range(200, 260)
    ]
    random.Random(0).shuffle(texts)
    return texts


def test_sketches_of_nonempty_sets_have_no_empty_bins():
    sizes = np.array([1, 0, 2, 3, 1000])
    sketches = similarity_sketches(
        mix64(np.arange(1, sizes.sum() + 1, dtype=np.uint64)), sizes, 160
    )
    assert ((sketches == EMPTY_BIN).sum(axis=1) == [0, 160, 0, 0, 0]).all()


@pytest.mark.parametrize("size", [7, 70, 700])
def test_matching_bin_fraction_estimates_jaccard_similarity(size):
    pairs = [
        np.arange(size) + 10 * size * trial + shift
        for trial in range(300)
        for shift in (0, size // 7)
    ]
    sketches = similarity_sketches(
        mix64(np.concatenate(pairs).astype(np.uint64)), np.full(len(pairs), size), 160
    )
    estimates = (sketches[0::2] == sketches[1::2]).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.75, abs=0.01)
    assert estimates.std() < 1.15 * (0.75 * 0.25 / 160) ** 0.5


@pytest.mark.parametrize("task_rows", [10, 250_000])
def test_connected_components_of_chain_star_and_cycle(spark, task_rows):
    chain = random.Random(1).sample(range(100, 124), 24)
    edges = [
        *zip(chain, chain[1:]),
        *((99, leaf) for leaf in range(40, 80)),
        (1, 2),
        (2, 3),
        (1, 3),
    ]
    with temporary_settings(spark, {TASK_ROWS_KEY: task_rows}):
        components_df = connected_components(
            table(
                spark, "high long, low long", [(max(edge), min(edge)) for edge in edges]
            )
        )
    expected = [(2, 1), (3, 1), *((node, 40) for node in [*range(41, 80), 99])]
    assert collect_sorted_rows(components_df) == expected + [
        (node, 100) for node in range(101, 124)
    ]


def test_overlapping_and_edge_case_documents_match_brute_force(spark):
    rows = make_document_rows(generate_overlapping_texts()) + EDGE_CASE_DOCUMENTS
    result_df = find_near_duplicates(create_documents_df(spark, rows))
    assert_duplicate_groups(result_df, rows)
    assert collect_sorted_rows(
        result_df.filter("n_rows > 1").select("doc_id", "n_rows")
    ) == [(9100, 2)]


def test_large_table_query_plans_produce_same_groups(spark):
    rows = make_document_rows(generate_overlapping_texts())
    with temporary_settings(
        spark,
        {
            TASK_ROWS_KEY: 200,
            BROADCAST_BYTES_KEY: 0,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    ):
        assert_duplicate_groups(
            find_near_duplicates(create_documents_df(spark, rows)), rows
        )


def test_similarity_threshold_is_inclusive(spark):
    words = generate_text(20, 104).split()
    rows = make_document_rows(
        [" ".join(words), " ".join(words[:79]), " ".join(words[-78:])]
    )
    result_df = find_near_duplicates(create_documents_df(spark, rows))
    assert collect_sorted_rows(
        result_df.select("doc_id", "n_shingles", "component_id")
    ) == [(0, 100, 0), (1, 75, 0), (2, 74, 2)]


def test_candidate_pairs_are_bounded_for_large_groups_common_passages_and_near_misses(
    spark, monkeypatch
):
    candidate_counts = []
    original_verify = near_duplicates._verified

    def count_and_verify(candidates_df, *args):
        candidate_counts.append(
            candidates_df.select("doc_id", "other_id").distinct().count()
        )
        return original_verify(candidates_df, *args)

    monkeypatch.setattr(near_duplicates, "_verified", count_and_verify)
    original = generate_text(30, 200)
    passage = generate_text(31, 80)
    texts = [original] * 500 + [
        replace_random_words(original, seed, 1 + seed % 4) for seed in range(500)
    ]
    texts += [f"{passage} {generate_text(seed, 40)}" for seed in range(1000, 1500)]
    near_misses = [
        replace_random_words(generate_text(32, 150), seed, 3)
        for seed in range(2000, 2700)
    ]
    near_miss_groups = {
        component
        for _, component in brute_force.near_duplicates(
            dict(enumerate(near_misses))
        ).values()
    }
    result_df = find_near_duplicates(
        create_documents_df(spark, make_document_rows(texts + near_misses))
    )
    assert result_df.filter("kept").count() == 501 + len(near_miss_groups)
    assert sum(candidate_counts) < 10 * len(texts)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_rejects_invalid_similarity_config():
    with pytest.raises(ValueError, match="percent"):
        SimilarityConfig(percent=0)


def test_query_matches_brute_force(spark, sample_dir):
    assert_duplicate_groups(
        minhash_near_dedup(spark, sample_dir),
        read_table(spark, sample_dir, "documents").collect(),
    )
