"""Tests that the corpus queries match their SQL equivalents."""

import pytest

from tests.helpers import assert_matches_sql
from tidytally.llm import queries, queries_sql


@pytest.mark.parametrize(
    "name", ["minhash_near_dedup", "benchmark_decontamination", "line_dedup"]
)
def test_query_matches_sql(spark, sample_dir, name):
    assert_matches_sql(
        getattr(queries, name)(spark, sample_dir),
        getattr(queries_sql, name.upper()),
        sample_dir,
    )
