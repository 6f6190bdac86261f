"""Tests for token counting, best-fit bin packing with conflicts, and packed sequences."""

from collections import defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    replace_random_words,
    make_document_rows,
    generate_text,
    texts_by_id,
)
from tidytally.llm.arrays import Texts
from tidytally.llm.packing import best_fit, pack_documents, build_packed_sequences
from tidytally.llm.queries import best_fit_packing
from tidytally.llm.tokens import Tokenizer
from tidytally.sources.tables import read_table, get_table_path


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.load()


def validate_and_get_bins(plan_df, rows, tokenizer, capacity):
    """Assert that every token is packed exactly once and all constraints hold, then return each bin's pieces."""
    texts = {row[0]: row[1] for row in rows}
    sources = {row[0]: row[2] for row in rows}
    bins = defaultdict(list)
    pieces_by_doc = defaultdict(list)
    for piece in plan_df.orderBy("position").collect():
        bins[piece.bin_id].append(piece)
        pieces_by_doc[piece.doc_id].append((piece.first_token, piece.n_tokens))
    for doc_id, text in texts_by_id(rows).items():
        n_tokens = len(tokenizer.encode(text))
        assert sorted(pieces_by_doc.pop(doc_id)) == [
            (offset, min(capacity, n_tokens - offset))
            for offset in range(0, n_tokens, capacity)
        ]
    assert not pieces_by_doc
    for bin_pieces in bins.values():
        end_offsets = [piece.position + piece.n_tokens for piece in bin_pieces]
        assert [piece.position for piece in bin_pieces] == [0, *end_offsets[:-1]]
        assert bin_pieces[0].bin_tokens == end_offsets[-1] <= capacity
        for labels in (texts, sources):
            bin_labels = [
                labels[piece.doc_id]
                for piece in bin_pieces
                if labels[piece.doc_id] is not None
            ]
            assert len(bin_labels) == len(set(bin_labels))
    return list(bins.values())


@given(
    st.lists(
        st.text(" \n\t'sé1.a 　😀", max_size=30) | st.text(max_size=30),
        min_size=1,
        max_size=5,
    )
)
@settings(deadline=None)
def test_per_word_token_counts_match_full_text_encoding(tokenizer, texts):
    expected_tokens = [
        [*tokenizer._encoding.encode_ordinary(text), 50256] for text in texts
    ]
    assert [tokenizer.encode(text) for text in texts] == expected_tokens
    assert list(tokenizer.count(Texts.of(pa.array(texts)))) == list(
        map(len, expected_tokens)
    )


@given(
    st.lists(
        st.tuples(st.integers(1, 12), st.sampled_from([0, 1, 1, 2, 4, 9, 18])),
        max_size=60,
    )
)
@settings(deadline=None)
def test_best_fit_selects_fullest_compatible_bin(items):
    bins = {}
    placements = best_fit(
        [length for length, _ in items], [labels for _, labels in items], 12
    )
    for (length, labels), placement in zip(items, placements, strict=True):
        candidate_loads = [
            load
            for load, bin_labels in bins.values()
            if load + length <= 12 and not bin_labels & labels
        ]
        load, bin_labels = bins.get(placement[0], (0, 0))
        assert (
            placement[1] == load == max(candidate_loads, default=0)
            and not bin_labels & labels
        )
        bins[placement[0]] = load + length, bin_labels | labels


def test_edge_case_documents_are_fully_packed_regardless_of_partitioning(
    spark, tokenizer
):
    docs_df = create_documents_df(spark, EDGE_CASE_DOCUMENTS)
    plan_df = pack_documents(docs_df, tokenizer, 512, pool_pieces=200)
    validate_and_get_bins(plan_df, EDGE_CASE_DOCUMENTS, tokenizer, 512)
    assert collect_sorted_rows(plan_df) == collect_sorted_rows(
        pack_documents(docs_df.repartition(5), tokenizer, 512, pool_pieces=200)
    )


def test_separates_skewed_source_and_duplicates_unless_constraints_are_disabled(
    spark, tokenizer
):
    rows = [
        (
            n,
            generate_text(n if n % 3 else 0, 5 + n % 3),
            "hot" if n % 3 == 1 else f"site{n}",
        )
        for n in range(600)
    ]
    docs_df = create_documents_df(spark, rows)
    assert (
        len(
            validate_and_get_bins(
                pack_documents(docs_df, tokenizer, 256), rows, tokenizer, 256
            )
        )
        == 200
    )
    assert (
        pack_documents(docs_df, tokenizer, 256, source=None, cluster=None)
        .select("bin_id")
        .distinct()
        .count()
        < 50
    )


def test_packed_sequences_round_trip_every_document(spark, tokenizer):
    rows = make_document_rows(
        [None, *(generate_text(seed, 3 * seed) for seed in range(30))]
    )
    docs_df = create_documents_df(spark, rows)
    plan_df = pack_documents(docs_df, tokenizer, 100)
    sequences = {
        row.bin_id: row
        for row in build_packed_sequences(docs_df, plan_df, tokenizer).collect()
    }
    restored_tokens = defaultdict(list)
    for piece in plan_df.orderBy("first_token").collect():
        sequence = sequences[piece.bin_id]
        assert (
            sequence.doc_ids[sequence.positions.index(piece.position)] == piece.doc_id
        )
        restored_tokens[piece.doc_id] += sequence.token_ids[
            piece.position : piece.position + piece.n_tokens
        ]
    assert restored_tokens == {
        doc_id: tokenizer.encode(text) for doc_id, text in texts_by_id(rows).items()
    }


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert pack_documents(create_documents_df(spark, []), tokenizer).collect() == []


def test_query_separates_near_duplicates_from_different_sources(
    spark, tmp_path, tokenizer
):
    rows = make_document_rows(
        [
            generate_text(1, 100),
            replace_random_words(generate_text(1, 100), 2, 1),
            replace_random_words(generate_text(1, 100), 3, 1),
            generate_text(4, 100),
        ]
    )
    create_documents_df(spark, rows).write.parquet(
        get_table_path(str(tmp_path), "documents")
    )
    bins = validate_and_get_bins(
        best_fit_packing(spark, str(tmp_path)), rows, tokenizer, 2048
    )
    assert [sum(piece.doc_id < 3 for piece in bin_pieces) for bin_pieces in bins] == [
        1,
        1,
        1,
    ]


def test_query_achieves_high_bin_utilization(spark, larger_sample_dir, tokenizer):
    rows = (
        read_table(spark, larger_sample_dir, "documents")
        .select("doc_id", "text", "source")
        .collect()
    )
    bins = validate_and_get_bins(
        best_fit_packing(spark, larger_sample_dir), rows, tokenizer, 2048
    )
    assert sum(bin_pieces[0].bin_tokens for bin_pieces in bins) > 0.99 * 2048 * len(
        bins
    )
