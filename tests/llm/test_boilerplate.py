"""Tests for detecting and removing boilerplate lines shared across sites."""

import pytest

from tests.helpers import in_order, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_text,
)
from tidytally.llm.boilerplate import find_boilerplate, remove_lines
from tidytally.llm.queries import line_dedup
from tidytally.sources.tables import read_table


def assert_boilerplate_removed(spark, rows, min_sites, **options):
    docs = create_documents_df(spark, rows)
    stripped_df = remove_lines(
        docs, find_boilerplate(docs, min_sites=min_sites, **options), count_as="lost"
    )
    expected = brute_force.remove_boilerplate(
        rows, min_sites, options.get("keep_first", False)
    )
    assert collect_sorted_rows(
        stripped_df.select("doc_id", "text", "lost")
    ) == in_order(expected)
    assert stripped_df.columns == [
        "doc_id",
        "text",
        "source",
        *CONFLICTING_COLUMNS,
        "lost",
    ]


@pytest.mark.parametrize("keep_first", [False, True])
def test_counts_distinct_sites_not_occurrences(spark, keep_first):
    rows = [
        (
            n,
            f"one site only\n{generate_text(n, 5)}\n\n{' ' * n}Share this\r\nShare  this{n}",
            "a",
        )
        for n in range(9)
    ]
    rows += [
        (10, "Share this\n\ntwo sites", "b"),
        (11, "two sites\n\tShare this\nShare this\n", None),
    ]
    rows += [(12, "two sites", None)]
    assert_boilerplate_removed(
        spark,
        [*rows, *EDGE_CASE_DOCUMENTS, (13, "line", "c"), (14, "Share this", "d")],
        3,
        keep_first=keep_first,
    )


@pytest.mark.parametrize("precision", [7, 12])
def test_site_counts_are_exact_near_threshold(spark, precision):
    site_counts = [5, 200, *range(590, 611), 1500]
    rows = [
        (
            n,
            "\n".join(f"on {n_sites} sites" for n_sites in site_counts if n < n_sites),
            f"site{n}",
        )
        for n in range(1500)
    ]
    assert_boilerplate_removed(spark, rows, 600, precision=precision)


def test_removes_line_shared_by_all_documents_without_broadcast(spark, as_if_large):
    assert_boilerplate_removed(
        spark,
        [
            (n, f"everywhere\n{generate_text(n % 50, 2)}", f"site{n % 7}")
            for n in range(170)
        ],
        4,
    )


def test_default_threshold_is_seven_sites(spark):
    rows = [
        (n, f"{generate_text(n, 20)}\nAll rights reserved.", f"site{n}")
        for n in range(7)
    ]
    rows += [(10 + n, generate_text(99, 20), f"site{n}") for n in range(6)]
    actual = find_boilerplate(create_documents_df(spark, rows)).collect()
    assert dict(actual) == {n: [1] for n in range(7)}


def test_empty_input_returns_no_rows(spark):
    assert_boilerplate_removed(spark, [], 3)


def test_query_matches_brute_force(spark, larger_sample_dir):
    rows = (
        read_table(spark, larger_sample_dir, "documents")
        .select("doc_id", "text", "source")
        .collect()
    )
    expected = brute_force.remove_boilerplate(rows, 7)
    assert collect_sorted_rows(line_dedup(spark, larger_sample_dir)) == in_order(
        expected
    )
    assert any(n_removed for _, _, n_removed in expected)
