"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from tests.helpers import in_order, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, create_documents_df, texts_by_id
from tidytally.llm.queries import quality_rules
from tidytally.llm.tokens import Tokenizer
from tidytally.sources.scratch import stage
from tidytally.sources.tables import read_table


def test_each_stage_processes_previous_stage_output(spark, larger_sample_dir):
    stage_dfs = [read_table(spark, larger_sample_dir, "documents")]
    for _, apply_stage in corpus_pipeline.STAGES:
        stage_dfs.append(stage(apply_stage(spark, stage_dfs[-1], larger_sample_dir)))
    assert all(docs_df.dtypes == stage_dfs[0].dtypes for docs_df in stage_dfs[:-1])
    raw, filtered, stripped, deduplicated, decontaminated = (
        texts_by_id(docs_df.collect()) for docs_df in stage_dfs[:-1]
    )
    assert (
        len(raw)
        > len(filtered)
        >= len(stripped)
        > len(deduplicated)
        > len(decontaminated)
        > len(raw) / 2
    )

    passed_rows = quality_rules(spark, larger_sample_dir).filter("kept").collect()
    assert filtered == {row.doc_id: raw[row.doc_id] for row in passed_rows}
    expected_stripped = brute_force.remove_boilerplate(
        stage_dfs[1].select("doc_id", "text", "source").collect(), 7, keep_first=True
    )
    assert collect_sorted_rows(
        stage_dfs[2].select("doc_id", "text", "n_chars")
    ) == in_order((i, t, len(t)) for i, t, _ in expected_stripped if t)
    assert set(deduplicated) == {
        component for _, component in brute_force.near_duplicates(stripped).values()
    }
    hits = brute_force.contamination(
        deduplicated, read_table(spark, larger_sample_dir, "benchmark").collect()
    )
    assert decontaminated == {
        doc_id: text for doc_id, text in deduplicated.items() if not hits[doc_id][1]
    }
    assert {row.doc_id for row in stage_dfs[-1].collect()} == set(decontaminated)
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, larger_sample_dir)
    ) == collect_sorted_rows(stage_dfs[-1])


@pytest.mark.parametrize(("name", "apply_stage"), corpus_pipeline.STAGES)
def test_stages_handle_edge_case_and_empty_inputs(spark, sample_dir, name, apply_stage):
    docs_df = create_documents_df(spark, EDGE_CASE_DOCUMENTS)
    result_df = apply_stage(spark, docs_df, sample_dir)
    doc_ids = [row.doc_id for row in result_df.collect()]
    assert 9101 in doc_ids and None not in doc_ids
    assert doc_ids.count(9100) == (
        1 if name in ("minhash_near_dedup", "best_fit_packing") else 2
    )
    assert name == "best_fit_packing" or result_df.dtypes == docs_df.dtypes
    assert (
        apply_stage(spark, create_documents_df(spark, []), sample_dir).collect() == []
    )


def test_run_retains_only_staged_input_of_current_stage(spark, sample_dir, monkeypatch):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.glob("*/staged-*"))
    table_counts = []

    def count_tables(spark, docs_df, sf_dir):
        table_counts.append(
            len(set(checkpoint_dir.glob("*/staged-*")) - existing_paths)
        )
        return docs_df

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("count_tables", count_tables)] * 4)
    result_df = corpus_pipeline.run(spark, sample_dir)
    assert (
        count_tables(spark, result_df, sample_dir).count()
        == read_table(spark, sample_dir, "documents").count()
    )
    assert table_counts == [0, 1, 1, 1, 1]


def test_training_set_contains_every_token_of_cleaned_documents(
    spark, sample_dir, tmp_path
):
    output_dir = str(tmp_path / "training")
    tokenizer = Tokenizer.load()
    corpus_pipeline.write_training_set(spark, sample_dir, output_dir)

    texts = texts_by_id(read_table(spark, output_dir, "documents").collect())
    assert 0 < len(texts) < read_table(spark, sample_dir, "documents").count()
    expected, actual = Counter(), Counter()
    for doc_id, text in texts.items():
        tokens = tokenizer.encode(text)
        expected.update(
            (doc_id, *tokens[offset : offset + 2048])
            for offset in range(0, len(tokens), 2048)
        )
    for sequence in read_table(spark, output_dir, "sequences").collect():
        assert len(sequence.token_ids) <= 2048
        pieces = zip(
            sequence.doc_ids,
            sequence.positions,
            [*sequence.positions[1:], None],
            strict=True,
        )
        actual.update(
            (doc_id, *sequence.token_ids[start:end]) for doc_id, start, end in pieces
        )
    assert actual == expected

    with pytest.raises(FileExistsError):
        corpus_pipeline.write_training_set(spark, sample_dir, output_dir)
