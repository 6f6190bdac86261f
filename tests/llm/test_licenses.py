"""Tests for license phrase and notice detection."""

from tests.helpers import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    make_document_rows,
    generate_text,
    texts_by_id,
)
from tidytally.llm.license_notices import NOTICES, PHRASES
from tidytally.llm.licenses import scan_licenses
from tidytally.llm.queries import license_scan
from tidytally.sources.tables import read_table


def scan_notices(spark, texts, **options):
    scanned_rows = (
        scan_licenses(create_documents_df(spark, make_document_rows(texts)), **options)
        .orderBy("doc_id")
        .collect()
    )
    return [
        [match for match in row.matches if not match.is_phrase] for row in scanned_rows
    ]


def test_phrases_match_whole_words_in_edge_case_documents(spark):
    texts = [
        "MIT License",
        "mit-license, MIT_LICENSE mit\nlicense mit",
        "permit license; mit licenses",
        "MİT license",
    ]
    texts += [
        "general general public license apache license",
        "general public",
        "mit license " * 500,
    ]
    rows = EDGE_CASE_DOCUMENTS + make_document_rows(texts)
    scanned_rows = scan_licenses(create_documents_df(spark, rows)).collect()
    actual = [
        (
            row.doc_id,
            row.n_words,
            [(m.start, m.label) for m in row.matches if m.is_phrase],
        )
        for row in scanned_rows
    ]
    assert sorted(actual) == [
        (
            doc_id,
            len(brute_force.extract_normalized_words(text)),
            brute_force.find_phrase_positions(text, PHRASES),
        )
        for doc_id, text in sorted(texts_by_id(rows).items())
    ]


def test_each_notice_matches_only_its_own_license(spark):
    actual = scan_notices(
        spark,
        [f"{generate_text(1, 7)} {text} {generate_text(2, 7)}" for _, text in NOTICES],
    )
    expected = [
        [(7, 7 + len(brute_force.extract_normalized_words(text)), label, False, 1.0)]
        for label, text in NOTICES
    ]
    assert [list(map(tuple, matches)) for matches in actual] == expected


def test_merges_edited_notices_across_diagonals_and_rejects_fragments(
    spark, as_if_large
):
    words = generate_text(5, 40).split()
    variants = [
        words[:15] + ["by", "some", "author"] + words[15:28] + words[30:],
        words + ["and"] * 20 + words,
        words[:20],
        words[20:] + words[:20],
    ]
    actual = scan_notices(
        spark,
        map(" ".join, variants),
        phrases=[],
        notices=[("own", " ".join(words)), ("blank", "")],
    )
    assert [
        [(match.start, match.end, match.score) for match in matches]
        for matches in actual
    ] == [
        [(0, 41, 35 / 40)],
        [(0, 40, 1.0), (60, 100, 1.0)],
        [],
        [],
    ]


def test_short_notice_with_different_license_name_does_not_match(spark):
    actual = scan_notices(
        spark, ["Released under the Artistic License", "Released under the BSD License"]
    )
    assert [[match.label for match in matches] for matches in actual] == [[], ["bsd"]]


def test_empty_tables(spark):
    assert scan_licenses(create_documents_df(spark, [])).collect() == []
    assert scan_notices(spark, ["mit license"], phrases=[], notices=[]) == [[]]


def test_query_matches_brute_force(spark, larger_sample_dir):
    scan_df = license_scan(spark, larger_sample_dir)
    expected = []
    for doc_id, text in sorted(
        texts_by_id(read_table(spark, larger_sample_dir, "documents").collect()).items()
    ):
        matches = brute_force.find_phrase_positions(text, PHRASES)
        first_position, last_position = (
            (matches[0][0], matches[-1][0]) if matches else (None, None)
        )
        labels = ",".join(sorted({label for _, label in matches}))
        expected.append(
            (
                doc_id,
                len(brute_force.extract_normalized_words(text)),
                len(matches),
                first_position,
                last_position,
                labels,
            )
        )
    assert collect_sorted_rows(scan_df.drop("labels", "score")) == expected
    detected_labels = {
        label for row in scan_df.collect() for label in row.labels.split(",")
    }
    assert detected_labels == {
        "",
        "mit",
        "apache",
        "gpl",
        "cc-by-nc",
        "all-rights-reserved",
    }
