"""Tests that winnowing finds every word window shared with the benchmark, with no false positives."""

import hashlib

import pytest

from tests.helpers import collect_sorted_rows, table
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_TEXTS,
    create_documents_df,
    make_document_rows,
    generate_text,
    texts_by_id,
)
from tidytally.llm.decontamination import find_contamination
from tidytally.llm.queries import benchmark_decontamination
from tidytally.sources.tables import read_table


def assert_contamination(spark, rows, items, window_size=10):
    benchmark_df = table(
        spark,
        "item_id long, text string, hash string",
        [(*item, "extra") for item in items],
    )
    actual_rows = find_contamination(
        create_documents_df(spark, rows), benchmark_df, window_size
    ).collect()
    actual_by_id = {
        row.doc_id: (
            row.n_words,
            row.n_hit,
            [tuple(span) for span in row.spans],
            row.item_ids,
        )
        for row in actual_rows
    }
    assert len(actual_by_id) == len(actual_rows)
    assert actual_by_id == brute_force.contamination(
        texts_by_id(rows), items, window_size
    )


def digest(item_ids):
    return hashlib.sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest()


def test_matches_every_full_window_and_ignores_shorter_spans(spark):
    words = generate_text(1, 40).split()
    excerpts = [
        " ".join(words[start : start + size])
        for size in (9, 10, 11, 25)
        for start in range(41 - size)
    ]
    texts = [
        *excerpts,
        *(
            f"before, {excerpt.upper().replace(' ', '_')}! after"
            for excerpt in excerpts
        ),
    ]
    assert_contamination(
        spark,
        make_document_rows([*texts, " ".join(words[:10] + words[20:30])]),
        [(7, " ".join(words))],
    )


def test_handles_edge_case_documents_with_short_duplicate_and_null_items(spark):
    items = [
        (1, "One"),
        (2, "two three"),
        (2, "two three"),
        (3, None),
        (4, "?!"),
        (None, generate_text(4, 80)),
    ]
    assert_contamination(
        spark,
        EDGE_CASE_DOCUMENTS,
        [
            *items,
            (5, "ab " * 12),
            (10, EDGE_CASE_TEXTS[9]),
            (11, generate_text(1, 60_000)[-200:]),
        ],
    )


@pytest.mark.parametrize("size", [3, 10])
def test_handles_small_vocabulary_without_broadcast(spark, as_if_large, size):
    items = [
        (item_id, generate_text(item_id, 6 + item_id, vocabulary=2))
        for item_id in range(12)
    ]
    assert_contamination(
        spark,
        make_document_rows(
            generate_text(seed, 40, vocabulary=2) for seed in range(100, 130)
        ),
        items,
        size,
    )


def test_handles_long_document_repeating_single_item(spark):
    assert_contamination(
        spark,
        make_document_rows([f"{generate_text(1, 30)} " * 2000]),
        [(1, generate_text(1, 30))],
    )


def test_handles_empty_tables(spark):
    assert_contamination(spark, make_document_rows(["some words"]), [])
    assert_contamination(spark, [], [(1, "some words")])


def test_query_matches_brute_force(spark, larger_sample_dir):
    docs, items = (
        read_table(spark, larger_sample_dir, name).collect()
        for name in ("documents", "benchmark")
    )
    expected = [
        (doc_id, n_words, n_hit, len(item_ids), digest(item_ids), n_hit > 0)
        for doc_id, (n_words, n_hit, _, item_ids) in brute_force.contamination(
            texts_by_id(docs), items
        ).items()
    ]
    assert collect_sorted_rows(
        benchmark_decontamination(spark, larger_sample_dir)
    ) == sorted(expected)
    assert any(row[-1] for row in expected)
