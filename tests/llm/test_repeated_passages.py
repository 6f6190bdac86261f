"""Tests for suffix arrays, longest common prefix (LCP) arrays, window merging and repeated passage removal."""

import hashlib
import os.path
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    replace_random_words,
    make_document_rows,
    generate_text,
    texts_by_id,
)
from tidytally.llm import repeated_passages
from tidytally.llm.queries import suffix_array_dedup
from tidytally.llm.repeated_passages import remove_repeated_passages
from tidytally.llm.suffix_arrays import (
    build_lcp_array,
    merge_windows,
    build_suffix_array,
)
from tidytally.sources.tables import read_table

BYTE_FRAGMENTS = [b"a", b"b", b"\x00", b"\xff", b"abab" * 9, b"\x00" * 11]
REPETITIVE_BYTES = st.lists(st.sampled_from(BYTE_FRAGMENTS), max_size=40).map(b"".join)


def assert_removals(spark, rows, window_size=50):
    actual = remove_repeated_passages(
        create_documents_df(spark, rows), window_size
    ).collect()
    expected = brute_force.repeated_passages(texts_by_id(rows), window_size)
    assert sorted(row.doc_id for row in actual) == sorted(
        row[0] for row in rows if row[0] is not None
    )
    for row in actual:
        assert (row.n_bytes, [tuple(span) for span in row.spans], row.kept) == expected[
            row.doc_id
        ], row.doc_id


@given(st.binary(max_size=100) | REPETITIVE_BYTES)
@settings(deadline=None)
def test_suffix_and_lcp_arrays_match_brute_force(data):
    suffix_array, ranks = build_suffix_array(data)
    suffixes = [data[start:] for start in suffix_array]
    assert suffixes == sorted(data[start:] for start in range(len(data)))
    assert list(ranks[suffix_array]) == list(range(len(data)))
    expected_lcp = [
        min(50, len(os.path.commonprefix(pair)))
        for pair in zip([b"", *suffixes], suffixes)
    ]
    assert list(build_lcp_array(data, suffix_array, ranks, 50)) == expected_lcp


def test_sorts_shard_too_large_for_packed_keys():
    data = bytes(random.Random(0).choices(b"abc", k=2_200_000))
    suffix_array, _ = build_suffix_array(data)
    prefixes = [data[start : start + 60] for start in suffix_array[:50_000]]
    assert prefixes == sorted(prefixes) and len(np.unique(suffix_array)) == len(data)


@given(
    st.lists(
        st.dictionaries(
            st.binary(min_size=2, max_size=2), st.integers(0, 9), min_size=1
        ),
        min_size=1,
    )
)
@settings(deadline=None)
def test_merge_keeps_min_owner_id_per_window(shards):
    sorted_runs = [
        (np.array(sorted(shard), "S2"), np.array([shard[key] for key in sorted(shard)]))
        for shard in shards
    ]
    windows, owner_ids = merge_windows(sorted_runs)
    keys = sorted(set().union(*shards))
    assert windows.tobytes() == b"".join(keys)
    assert list(owner_ids) == [
        min(shard[key] for shard in shards if key in shard) for key in keys
    ]


def test_edge_case_documents_match_brute_force(spark):
    assert_removals(spark, EDGE_CASE_DOCUMENTS)


def test_matches_use_original_text_and_never_cross_document_boundaries(spark):
    left = generate_text(1, 40)[:100]
    right = generate_text(2, 40)[:100]
    texts = [
        left[:60],
        left[60:] + right[:30],
        left + right,
        "x" + left[40:95],
        left[:49] + "#" + right[-50:],
    ]
    assert_removals(spark, make_document_rows([*texts, right * 2]))


@pytest.mark.parametrize("size", [8, 50, 120])
def test_frequent_passages_are_merged_across_shards(spark, monkeypatch, size):
    monkeypatch.setattr(repeated_passages, "_SHARD_PIECES", 64)
    passage = generate_text(7, 60)
    rng = random.Random(size)
    texts = [
        f"{generate_text(n, 6)} {passage[rng.randrange(200) :][:150]} {generate_text(n + 500, 6)}"
        for n in range(100, 500)
    ]
    texts += [replace_random_words(passage, seed, 2) for seed in range(40)] + [
        "".join(rng.choices("ab", k=300)) for _ in range(20)
    ]
    rng.shuffle(texts)
    assert_removals(spark, make_document_rows(texts), size)


def test_duplicate_doc_id_returns_one_row_per_text(spark):
    rows = [
        (1, generate_text(1, 200), "a"),
        (2, generate_text(2, 50) + generate_text(1, 200), "a"),
        (2, "short", "a"),
    ]
    result_df = remove_repeated_passages(create_documents_df(spark, rows))
    assert collect_sorted_rows(result_df.filter("doc_id = 2").select("kept")) == [
        (b"short",),
        (generate_text(2, 50).encode(),),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, larger_sample_dir):
    expected = brute_force.repeated_passages(
        texts_by_id(read_table(spark, larger_sample_dir, "documents").collect())
    )
    assert collect_sorted_rows(suffix_array_dedup(spark, larger_sample_dir)) == [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, (n_bytes, spans, retained_bytes) in expected.items()
    ]
