"""Queries that run each corpus operator on a full table in ``data_dir`` and return one verifiable row per input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    when,
)

from tidytally.llm.boilerplate import find_boilerplate, remove_lines
from tidytally.llm.decontamination import find_contamination
from tidytally.llm.licenses import scan_licenses
from tidytally.llm.main_text import extract_main_text
from tidytally.llm.near_duplicates import find_near_duplicates
from tidytally.llm.packing import pack_documents
from tidytally.llm.quality import assess_quality, fit_quality_model
from tidytally.llm.repeated_passages import remove_repeated_passages
from tidytally.llm.sharding import assign_shards
from tidytally.llm.tables import read_documents, stage_and_count
from tidytally.llm.tokens import Tokenizer
from tidytally.operators.skew.joins import lookup_join
from tidytally.sources.tables import read_table


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is kept as the representative."""
    return find_near_duplicates(read_documents(spark, data_dir)).drop("n_rows")


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes each document duplicates from earlier documents, and hash the remaining bytes."""
    deduplicated = remove_repeated_passages(read_documents(spark, data_dir))
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap benchmark items, and hash the matched item ids."""
    contamination = find_contamination(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(_listed(col("item_ids").cast("array<string>")), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign document chunks to positions in 2,048-token sequences, keeping near duplicates in separate sequences."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", "source")
    duplicates = (
        find_near_duplicates(docs).filter(~col("kept")).select("doc_id", "component_id")
    )
    duplicates, n_duplicates = stage_and_count(
        duplicates.groupBy("doc_id").agg(F.min("component_id").alias("component_id"))
    )
    # Blank texts have no near-duplicate cluster, so fall back to the text itself to keep identical ones apart.
    cluster = when(
        col("text").rlike(r"\S"), coalesce("component_id", "doc_id").cast("string")
    )
    clustered_docs = lookup_join(docs, duplicates, ["doc_id"], "left", n_duplicates)
    return pack_documents(
        clustered_docs, Tokenizer.load(), cluster=coalesce(cluster, "text")
    )


def balanced_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to slots in eight shards balanced by byte size, co-locating identical texts."""
    return assign_shards(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by seven or more sources, and count the lines removed from each document."""
    docs = read_documents(spark, data_dir)
    return remove_lines(
        docs.select("doc_id", "text"),
        find_boilerplate(docs),
        count_as="n_removed_lines",
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quality model on the labeled documents and return each document's statistics and filter decision."""
    docs = read_documents(spark, data_dir)
    return assess_quality(
        docs, fit_quality_model(docs, read_table(spark, data_dir, "labels"))
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).withColumn(
        "n_chars", length("text").cast("long")
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license phrase positions, matched license labels and best match score."""
    phrases = F.filter("matches", lambda match: match.is_phrase)
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(phrases).cast("long").alias("n_base"),
        array_min(phrases.start).alias("first_word"),
        array_max(phrases.start).alias("last_word"),
        _listed(phrases.label).alias("base_labels"),
        _listed(col("matches.label")).alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def _listed(values: Column) -> Column:
    return array_join(sort_array(array_distinct(values)), ",")
