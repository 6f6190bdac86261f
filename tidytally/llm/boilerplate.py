"""Remove boilerplate lines that appear across many sites, such as cookie notices and sharing prompts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from tidytally.functions.columns import (
    column,
    with_columns_evaluated_once,
    quoted,
    working_name,
)
from tidytally.llm.tables import staged, stage_and_count, workspace
from tidytally.operators.skew.joins import lookup_join
from tidytally.session import get_max_broadcast_bytes

_DROPPED_LINES_COL = working_name("dropped_lines")
_LINES_COL = working_name("lines")

# Estimates more than this many standard errors from the threshold skip the exact count.
_ERROR_MARGIN_SIGMAS = 6
_ENTRY_BYTES = 96


def find_boilerplate(
    docs: DataFrame,
    site_col: str = "source",
    min_sites: int = 7,
    *,
    keep_first: bool = False,
    precision: int = 12,
) -> DataFrame:
    """Return ``doc_id`` and sorted, zero-based ``line_numbers`` for each document that contains boilerplate.

    A line is boilerplate if it appears under at least ``min_sites`` distinct values of ``site_col``,
    regardless of how often it repeats within a site. Distinct sites per line hash are estimated with a
    HyperLogLog sketch of ``2 ** precision`` registers. Sketches merge during aggregation, so even a line on
    every page costs one sketch per task. Exact counts are computed only for estimates near the threshold.
    With ``keep_first``, each line is retained in the document with the lowest ID, so an article syndicated
    across many sites is not removed entirely.

    Text is split on newlines, and whole lines are compared after trimming ASCII whitespace. Blank lines are
    never boilerplate, so null and empty texts have none. Null sites count as a single site. Rows with a null
    ID are ignored, duplicate rows have no effect, and line numbers are merged across rows with the same ID.
    Empty input returns no rows.
    """
    if min_sites < 2:
        raise ValueError("min_sites must be at least 2")
    with workspace(docs.sparkSession) as persist_result:
        lines = staged(_hash_lines(docs, site_col))
        frequent_lines, n_frequent = stage_and_count(
            _find_frequent_lines(lines, min_sites, precision)
        )
        matches = lookup_join(
            lines.drop("site"), frequent_lines, ["line_hash"], "inner", n_frequent
        )
        if keep_first:
            matches = matches.filter(col("doc_id") != col("first_doc"))
        return persist_result(
            matches.groupBy("doc_id").agg(
                sort_array(collect_set("line_number")).alias("line_numbers")
            )
        )


def remove_lines(
    docs: DataFrame, boilerplate: DataFrame, count_as: str | None = None
) -> DataFrame:
    """Remove the lines reported by ``find_boilerplate``, optionally counting them in a ``count_as`` column.

    All rows and other columns are preserved. Null text stays null, and text with every line removed becomes empty.
    Documents are shuffled only if the measured size of ``boilerplate`` exceeds the broadcast threshold.
    """
    n_bytes = (
        boilerplate.agg(F.sum(_ENTRY_BYTES + 4 * size("line_numbers"))).first()[0] or 0
    )
    if n_bytes <= get_max_broadcast_bytes(docs.sparkSession):
        boilerplate = broadcast(boilerplate)
    joined = docs.join(
        boilerplate.select("doc_id", col("line_numbers").alias(_DROPPED_LINES_COL)),
        "doc_id",
        "left",
    )
    with_lines = with_columns_evaluated_once(
        joined,
        **{_LINES_COL: when(col(_DROPPED_LINES_COL).isNotNull(), split("text", "\n"))},
    )
    retained_indices = array_except(
        sequence(lit(0), array_size(_LINES_COL) - 1), _DROPPED_LINES_COL
    )
    cleaned_text = array_join(
        transform(retained_indices, lambda index: col(_LINES_COL)[index]), "\n"
    )
    updates = {"text": coalesce(cleaned_text, "text")}
    if count_as:
        updates[count_as] = coalesce(
            array_size(_LINES_COL) - array_size(retained_indices), lit(0)
        ).cast("long")
    return with_lines.withColumns(updates).select(
        *map(quoted, dict.fromkeys([*docs.columns, *updates]))
    )


def _hash_lines(docs: DataFrame, site_col: str) -> DataFrame:
    valid_docs = docs.filter(col("doc_id").isNotNull()).select(
        "doc_id", "text", column(site_col).alias("site")
    )
    lines = valid_docs.select(
        "doc_id", "site", posexplode(split("text", "\n")).alias("line_number", "line")
    )
    line_hash = unhex(md5(_trim_line(col("line")))).alias("line_hash")
    return lines.filter(col("line").rlike(r"\S")).select(
        "doc_id", "site", "line_number", line_hash
    )


def _trim_line(line: Column) -> Column:
    """Trim ASCII whitespace. ``btrim`` with a character set scans the whole line, so it runs only on padded lines."""
    boundary_bytes = concat(
        substring(line.cast("binary"), 1, 1), substring(line.cast("binary"), -1, 1)
    )
    return when(
        F.hex(boundary_bytes).rlike("^(..)?(20|0[9A-D])"), btrim(line, lit(" \t\v\f\r"))
    ).otherwise(line)


def _find_frequent_lines(lines: DataFrame, min_sites: int, precision: int) -> DataFrame:
    """Return ``line_hash`` and ``first_doc`` for lines that appear on at least ``min_sites`` distinct sites."""
    margin = 1 + min_sites * _ERROR_MARGIN_SIGMAS * 1.04 / 2 ** (precision / 2)
    sketch = hll_sketch_agg(xxhash64("site"), precision)
    site_estimates = lines.groupBy("line_hash").agg(
        hll_sketch_estimate(sketch).alias("estimate"),
        F.min("doc_id").alias("first_doc"),
    )
    candidates = staged(site_estimates.filter(col("estimate") >= min_sites - margin))
    is_above_margin = col("estimate") > min_sites + margin

    borderline = candidates.filter(~is_above_margin).drop("estimate")
    occurrences = lookup_join(
        lines.select("line_hash", "site"),
        borderline,
        ["line_hash"],
        "inner",
        borderline.count(),
    )
    exact_counts = occurrences.distinct().groupBy("line_hash", "first_doc").count()
    confirmed = exact_counts.filter(col("count") >= min_sites).drop("count")
    return candidates.filter(is_above_margin).drop("estimate").unionByName(confirmed)
