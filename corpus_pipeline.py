"""From raw documents to packed training sequences: filter, strip boilerplate, deduplicate, decontaminate, pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents``,
``labels`` and ``benchmark`` tables. Every stage except the last returns the retained rows with their input columns.
All stages drop documents with a null id, since they cannot be tracked across stages. Texts are never truncated,
empty input produces empty output, and extra columns do not affect the result, regardless of their names.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from tidytally.llm.boilerplate import find_boilerplate, remove_lines
from tidytally.llm.decontamination import find_contamination
from tidytally.llm.near_duplicates import find_near_duplicates
from tidytally.llm.packing import pack_documents, build_packed_sequences
from tidytally.llm.quality import assess_quality, fit_quality_model
from tidytally.llm.tables import (
    read_documents,
    staged,
    filter_by_ids,
    exclude_ids,
    workspace,
)
from tidytally.llm.tokens import Tokenizer
from tidytally.sources import files
from tidytally.sources.tables import read_table, get_table_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or classified as junk or toxic by the quality model.

    Null and empty texts count as too short. Duplicate rows are kept or dropped together. A score of exactly 0.5 passes.
    """
    quality_df = assess_quality(
        docs, fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )
    return exclude_ids(docs, staged(quality_df.filter(~col("kept")).select("doc_id")))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources from all but their first document, then drop blank documents.

    The first document is the one with the smallest id. Null texts are dropped, and null sources count as one source.
    Duplicate rows are retained and have the same lines removed. ``n_chars`` is recomputed if present.
    """
    stripped_df = remove_lines(docs, find_boilerplate(docs, keep_first=True))
    valid_df = stripped_df.filter(col("doc_id").isNotNull() & col("text").rlike(r"\S"))
    return (
        valid_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else valid_df
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep exactly one row per near-duplicate cluster, choosing the document with the smallest id.

    Null and empty texts never match any document, including each other, so they are retained.
    """
    clusters_df = find_near_duplicates(docs)
    unique_df = exclude_ids(
        docs, clusters_df.filter(~col("kept") | (col("n_rows") > 1))
    )
    duplicated_df = clusters_df.filter(col("kept") & (col("n_rows") > 1))
    return (
        unique_df
        if duplicated_df.isEmpty()
        else unique_df.unionByName(
            filter_by_ids(docs, duplicated_df).dropDuplicates(["doc_id"])
        )
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from a benchmark item.

    Null and empty texts never match and are retained. Duplicate rows are kept or dropped together.
    """
    contamination_df = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return exclude_ids(docs, contamination_df.filter(col("n_hit") > 0))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a position in a training sequence.

    A null or empty text yields only an end-of-document token, and a null source never causes a conflict.
    Duplicate rows are packed once, and chunks of equal length are ordered by id.
    """
    return pack_documents(docs, Tokenizer.load())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", drop_low_quality),
    ("line_dedup", strip_boilerplate),
    ("minhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each result is written to the shared checkpoint directory and read back."""
    return _run_first_stages(len(STAGES), spark, sf_dir)


def write_training_set(spark: SparkSession, sf_dir: str, folder: str) -> None:
    """Run the pipeline and write the training set to a new directory, published only once it is complete.

    The output tables are ``documents`` (retained rows and their cleaned texts) and ``sequences`` (packed tokens).
    """
    if files.exists(spark, folder):
        raise FileExistsError(f"{folder} already exists")
    staging_dir = files.make_temp_path(folder)
    with workspace(spark):
        docs = _run_first_stages(len(STAGES) - 1, spark, sf_dir)
        docs.write.parquet(get_table_path(staging_dir, "documents"))
        sequences_df = build_packed_sequences(
            docs, pack(spark, docs, sf_dir), Tokenizer.load()
        )
        sequences_df.write.parquet(get_table_path(staging_dir, "sequences"))
    files.publish(spark, staging_dir, folder)


def _run_first_stages(n_stages: int, spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the first ``n_stages`` stages and return the checkpointed result.

    A stage's input checkpoint is deleted as soon as its output is written, so at most two exist at a time.
    """
    if not n_stages:
        return read_documents(spark, sf_dir)
    _, apply_stage = STAGES[n_stages - 1]
    with workspace(spark) as checkpoint:
        return checkpoint(
            apply_stage(spark, _run_first_stages(n_stages - 1, spark, sf_dir), sf_dir)
        )
