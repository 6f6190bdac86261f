"""Detect license notices in documents by diagonal voting, using only built-in Spark functions.

Each word n-gram in a document is hashed and joined to its positions in the templates. A match votes for its
*diagonal*, the document position minus the template position. An exact copy puts all its votes on one diagonal,
and each inserted or deleted word shifts the remaining votes to an adjacent one. Nearby diagonals are merged
into a candidate span, whose words are then verified against the template.
"""

from __future__ import annotations

import json
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    floor,
    from_json,
    get,
    greatest,
    inline,
    lag,
    least,
    levenshtein,
    lit,
    posexplode_outer,
    regexp_extract_all,
    row_number,
    sort_array,
    struct,
    substr,
    transform,
    translate,
    when,
    xxhash64,
)

from tidytally.functions.columns import with_columns_evaluated_once
from tidytally.llm.license_notices import NOTICES, PHRASES
from tidytally.llm.tables import (
    select_valid_documents,
    staged,
    filter_by_ids,
    workspace,
)
from tidytally.session import get_max_broadcast_bytes

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_NGRAM_SIZE = 3
# Maximum number of words inserted or deleted at one position, such as an author's name.
_MAX_SHIFT = 8
# In a shorter notice, a single changed word is likely to be the name of a different license.
_MIN_FUZZY_MATCH_WORDS = 10
# Broadcast size of one template n-gram, divided by the minimum of two characters per word.
_ENTRY_BYTES_PER_CHARACTER = 64
# Each word is encoded as one character to compute word-level edit distance.
_ENCODING_ALPHABET = "".join(map(chr, range(0x4E00, 0x5E00)))


def scan_licenses(
    docs: DataFrame,
    phrases: Sequence[tuple[str, str]] = PHRASES,
    notices: Sequence[tuple[str, str]] = NOTICES,
    min_score: float = 0.75,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_words`` and its license ``matches`` sorted by position.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A match has the
    word positions ``start`` and ``end`` (zero-based, end exclusive), a ``label``, ``is_phrase`` and a ``score``.
    ``phrases`` must match exactly and score 1. ``notices`` score 1 minus the word-level edit distance normalized by
    notice length, and must score at least ``min_score``; those under ten words must match exactly. Among
    overlapping notices only the highest-scoring is reported, with ties broken by longest span, then smallest label.

    Texts are never truncated, and null or empty texts have no words or matches. Rows with a null id are dropped, and
    rows that share an id are treated as one document with their matches combined. Empty input produces no rows.
    """
    spark = docs.sparkSession
    docs = select_valid_documents(docs)
    if sum(
        len(text) for _, text in (*phrases, *notices)
    ) * _ENTRY_BYTES_PER_CHARACTER <= get_max_broadcast_bytes(spark):
        prepare_lookup = broadcast
    else:
        prepare_lookup = staged
    with workspace(spark) as persist_result:
        templates = _build_templates(spark, phrases, notices)
        ngram_sizes = sorted(templates.agg(collect_set("k")).first()[0]) or [
            _NGRAM_SIZE
        ]
        template_ngrams = _explode_ngrams(templates, ngram_sizes).filter(
            col("gram_size") == col("k")
        )
        template_ngrams = template_ngrams.select(
            "gram",
            "template",
            "is_phrase",
            "length",
            col("position").alias("template_position"),
        )

        tokenized_docs = with_columns_evaluated_once(
            docs, words=_extract_words("text")
        ).withColumn("n_words", array_size("words").cast("long"))
        doc_ngrams = _explode_ngrams(tokenized_docs.drop("text"), ngram_sizes).drop(
            "words"
        )
        is_first = (coalesce("position", lit(0)) == 0) & (
            col("gram_size") == ngram_sizes[0]
        )
        matched = doc_ngrams.join(
            prepare_lookup(template_ngrams), "gram", "left"
        ).filter(col("template").isNotNull() | is_first)
        votes = staged(matched.drop("gram"))

        spans = staged(
            _merge_diagonals(votes.filter(col("template").isNotNull()), min_score)
        )
        resolved_matches = _resolve_overlaps(
            _verified(spans, docs, prepare_lookup(templates), min_score)
        )
        match = struct("start", "end", "label", "is_phrase", "score")
        matches_by_doc = resolved_matches.groupBy("doc_id").agg(
            sort_array(collect_set(match)).alias("matches")
        )
        result = (
            votes.groupBy("doc_id")
            .agg(F.max("n_words").alias("n_words"))
            .join(matches_by_doc, "doc_id", "left")
        )
        return persist_result(
            result.withColumn("matches", coalesce("matches", array()))
        )


def _extract_words(text_col: str) -> Column:
    return regexp_extract_all(
        translate(text_col, string.ascii_uppercase, string.ascii_lowercase),
        lit(_WORD_PATTERN),
        0,
    )


def _allows_fuzzy_match() -> Column:
    return ~col("is_phrase") & (col("length") >= _MIN_FUZZY_MATCH_WORDS)


def _build_templates(
    spark: SparkSession,
    phrases: Sequence[tuple[str, str]],
    notices: Sequence[tuple[str, str]],
) -> DataFrame:
    """Build a DataFrame of templates with their ``words``, word count ``length`` and n-gram size ``k``."""
    rows = [
        {
            "template": template_id,
            "label": label,
            "is_phrase": template_id < len(phrases),
            "text": text,
        }
        for template_id, (label, text) in enumerate((*phrases, *notices))
    ]
    schema = (
        "array<struct<template: int, label: string, is_phrase: boolean, text: string>>"
    )
    templates = spark.range(1, numPartitions=1).select(
        inline(from_json(lit(json.dumps(rows)), schema))
    )
    size_columns = {
        "length": array_size("words"),
        "k": least(array_size("words"), lit(_NGRAM_SIZE)),
    }
    return (
        templates.withColumn("words", _extract_words("text"))
        .withColumns(size_columns)
        .filter(col("length") > 0)
        .drop("text")
    )


def _explode_ngrams(texts: DataFrame, ngram_sizes: Sequence[int]) -> DataFrame:
    """Explode ``words`` into one row per ``position`` and ``gram_size``. ``gram`` is null if too few words remain."""

    def build_ngram(size: int) -> Column:
        next_words = [
            get("words", col("position") + offset) for offset in range(1, size)
        ]
        in_bounds = col("position") + size <= array_size("words")
        return struct(
            lit(size).alias("gram_size"),
            when(in_bounds, xxhash64("word", *next_words)).alias("gram"),
        )

    exploded = texts.select("*", posexplode_outer("words").alias("position", "word"))
    return exploded.select("*", inline(array(*map(build_ngram, ngram_sizes)))).drop(
        "word"
    )


def _merge_diagonals(votes: DataFrame, min_score: float) -> DataFrame:
    """Merge nearby diagonals into candidate spans, dropping those with too few votes to reach ``min_score``."""
    group_keys = ["doc_id", "template", "is_phrase", "length", "gram_size"]
    diagonals = votes.groupBy(
        *group_keys, (col("position") - col("template_position")).alias("diagonal")
    ).agg(
        count("*").alias("votes"),
        F.min("position").alias("first"),
        F.max("position").alias("last"),
    )
    diagonal_window = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    allowed_edits = when(
        _allows_fuzzy_match(), floor(col("length") * (1 - min_score) + 1e-9)
    ).otherwise(0)
    is_new_band = col("diagonal") - lag("diagonal").over(diagonal_window) > least(
        allowed_edits, lit(_MAX_SHIFT)
    )
    bands = diagonals.withColumn(
        "band", count_if(is_new_band).over(diagonal_window)
    ).groupBy(*group_keys, "band")
    spans = bands.agg(
        F.sum("votes").alias("votes"),
        F.min(struct("first", "diagonal")).alias("opening"),
        F.max(struct("last", "diagonal")).alias("closing"),
    )
    # Each edit invalidates at most ``gram_size`` of the template's n-grams.
    has_enough_votes = col("votes") > col("length") - col("gram_size") * (
        allowed_edits + 1
    )
    return spans.filter(has_enough_votes).select(
        "doc_id",
        "template",
        greatest("opening.diagonal", lit(0)).alias("start"),
        (col("closing.diagonal") + col("length")).alias("end"),
    )


def _verified(
    spans: DataFrame, docs: DataFrame, templates: DataFrame, min_score: float
) -> DataFrame:
    """Return spans scoring at least ``min_score`` against their template. Only documents with a span are reread."""

    def extract_excerpt(span: Column) -> Column:
        span_words = F.slice(
            "words", span.start + 1, greatest(span.end - span.start, lit(0))
        ).alias("found")
        return struct(
            span.template.alias("template"),
            span.start.cast("long").alias("start"),
            span_words,
        )

    def encode_words(words_col: str) -> Column:
        indices = transform(
            words_col,
            lambda word: array_position("words", word) % len(_ENCODING_ALPHABET) + 1,
        )
        return array_join(
            transform(
                indices, lambda index: substr(lit(_ENCODING_ALPHABET), index, lit(1))
            ),
            "",
        )

    spans_by_doc = spans.groupBy("doc_id").agg(
        collect_list(struct("template", "start", "end")).alias("spans")
    )
    candidate_docs = with_columns_evaluated_once(
        filter_by_ids(docs, spans).join(spans_by_doc, "doc_id"),
        words=_extract_words("text"),
    )
    excerpts = candidate_docs.select(
        "doc_id", inline(transform("spans", extract_excerpt))
    ).join(templates, "template")
    edit_distance = when(col("found") == col("words"), 0).when(
        _allows_fuzzy_match(), levenshtein(encode_words("found"), encode_words("words"))
    )
    scored = with_columns_evaluated_once(
        excerpts, score=(col("length") - edit_distance) / col("length")
    )
    end = (col("start") + array_size("found")).alias("end")
    return scored.filter(col("score") >= min_score).select(
        "doc_id", "start", end, "label", "is_phrase", "score"
    )


def _resolve_overlaps(matches: DataFrame) -> DataFrame:
    """Keep all phrases and the top-ranked notice per run, grouping notices that are mostly covered by earlier ones."""
    position_window = Window.partitionBy("doc_id", "is_phrase").orderBy(
        "start", desc("end"), "label"
    )
    max_previous_end = F.max("end").over(
        position_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    runs = matches.withColumn(
        "run",
        count_if(col("start") + col("end") >= 2 * max_previous_end).over(
            position_window
        ),
    )
    rank_window = Window.partitionBy("doc_id", "is_phrase", "run").orderBy(
        desc("score"), col("start") - col("end"), "label", "start"
    )
    return runs.withColumn("place", row_number().over(rank_window)).filter(
        col("is_phrase") | (col("place") == 1)
    )
