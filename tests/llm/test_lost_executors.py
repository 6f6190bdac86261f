"""Tests that results are unchanged by repeated loss of shuffle output, simulating executor loss."""

import pytest

from tests.helpers import collect_sorted_rows
from tidytally.llm import queries


@pytest.mark.parametrize(
    "query",
    [queries.minhash_near_dedup, queries.suffix_array_dedup, queries.balanced_sharding],
)
def test_stage_recomputation_preserves_results(spark, sample_dir, request, query):
    baseline_rows = collect_sorted_rows(query(spark, sample_dir))
    request.getfixturevalue("vanishing_shuffles")
    assert collect_sorted_rows(query(spark, sample_dir)) == baseline_rows
