"""Read a CSV file of any size in parallel, preserving record order.

Spark reads a multiline CSV file in a single task. This module reads it as splittable text instead,
then merges lines into records only if any record spans multiple lines.
"""

from __future__ import annotations

import posixpath
import sys

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    is_valid_utf8,
    left,
    length,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from tidytally.functions.csv_text import (
    ends_inside_quotes,
    split_fields,
    strip_byte_order_mark,
)
from tidytally.operators.skew.windows import (
    SlicedWindow,
    last_non_null,
    previous_value,
    running_sum,
)
from tidytally.session import get_max_broadcast_bytes
from tidytally.sources import files
from tidytally.sources.raw_csv import RawCsv
from tidytally.sources.scratch import stage
from tidytally.sources.tables import create_local_table

# monotonically_increasing_id stores the row number within a partition in its lower 33 bits.
_ROWS_PER_TASK = 1 << 33

UNCLOSED_QUOTE = "unclosed_quote"
NOT_UTF8 = "not_utf8"


class UnreadableCsvError(ValueError):
    """Raised when a file cannot be split into records. ``problem`` is the error code, or None for an empty file."""

    def __init__(self, message: str, problem: str | None) -> None:
        super().__init__(message)
        self.problem = problem


def open_csv(spark: SparkSession, path: str) -> RawCsv:
    """Read a CSV file with a header, or a folder of part files with identical headers in file name order.

    The path is treated literally, never as a glob. Raises ``UnreadableCsvError``, regardless of file size,
    if the input is empty, is not valid UTF-8 or ends inside a quoted field.
    """
    if not files.exists(spark, path):
        raise FileNotFoundError(f"no CSV file at {path}")
    name = posixpath.basename(path.rstrip("/"))
    if (name.startswith(("_", ".")) or name.endswith("._COPYING_")) and files.is_file(
        spark, path
    ):
        raise ValueError(
            f"Spark does not read hidden files such as {name}; give it another name"
        )
    lines, splits = _read_numbered_lines(spark, path)
    if non_utf8_files := [split.file for split in splits if not split.is_utf8]:
        raise UnreadableCsvError(f"{non_utf8_files[0]} is not valid UTF-8", NOT_UTF8)
    if any(split.leaves_quote_open for split in splits):
        lines = _merge_multiline_records(
            lines, sum(split.n_lines for split in splits), path
        )
    text = col("text")
    records = lines.select(
        col("line_id").alias("record_id"),
        when(text.endswith("\r"), left(text, length(text) - 1))
        .otherwise(text)
        .alias("record_text"),
    )

    header_id_by_file: dict[str, int] = {}
    for rank, split in enumerate(splits):
        if split.first_filled is not None:
            header_id_by_file.setdefault(
                split.file, rank * _ROWS_PER_TASK + split.first_filled
            )
    if not header_id_by_file:
        raise UnreadableCsvError(f"{path} is empty: it has no headers", None)
    header_ids = _create_lookup_table(
        spark, list(zip(header_id_by_file.values())), "record_id bigint"
    )
    parsed_headers = records.join(header_ids, "record_id").select(
        split_fields(col("record_text"))
    )
    headers = {
        tuple(row[0])
        for row in (
            parsed_headers.collect()
            if len(header_id_by_file) == 1
            else parsed_headers.distinct().take(2)
        )
    }
    if len(headers) > 1:
        raise ValueError(
            f"the files in {path} have different headers: {sorted(headers)[:2]}"
        )
    data_records = records.join(header_ids, "record_id", "left_anti")
    return RawCsv(name, headers.pop(), data_records)


def _read_numbered_lines(spark: SparkSession, path: str) -> tuple[DataFrame, list[Row]]:
    """Return ``file_no, line_id, text`` with ids in file order, and per-split statistics in the same order.

    Spark assigns splits to tasks by size, so a line id combines the rank of its split with its row
    position in the task. The lines are staged first to keep those positions stable. The collected list
    of splits is no larger than the one Spark already holds to plan the scan.
    """
    raw_lines = stage(
        spark.read.text(files.literal(path), lineSep="\n").select(
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("offset"),
            (monotonically_increasing_id() % _ROWS_PER_TASK).alias("place"),
            col("value").alias("text"),
        )
    )
    text = col("text")
    # Only a file's first line can have a byte order mark (BOM), but that line has not been identified yet.
    text_without_bom = strip_byte_order_mark(text)
    opens_quote = ends_inside_quotes(text, starts_inside=False) | (
        (text_without_bom != text) & text.contains('"')
    )
    split_stats = raw_lines.groupBy("file", "offset").agg(
        count("*").alias("n_lines"),
        F.min(when(col("offset") == 0, col("place"))).alias("file_start"),
        F.min(when(~text_without_bom.isin("", "\r"), col("place"))).alias(
            "first_filled"
        ),
        bool_or(opens_quote).alias("leaves_quote_open"),
        bool_and(is_valid_utf8(text)).alias("is_utf8"),
    )
    splits = sorted(split_stats.collect())
    file_numbers = {
        file: index
        for index, file in enumerate(sorted({split.file for split in splits}))
    }
    split_ranks = _create_lookup_table(
        spark,
        [
            (split.file, split.offset, split.file_start, file_numbers[split.file], rank)
            for rank, split in enumerate(splits)
        ],
        "file string, offset bigint, file_start bigint, file_no int, rank bigint",
    )
    line_id = (col("rank") * _ROWS_PER_TASK + col("place")).alias("line_id")
    line_text = (
        when(col("place") == col("file_start"), text_without_bom)
        .otherwise(text)
        .alias("text")
    )
    return (
        raw_lines.join(split_ranks, ["file", "offset"]).select(
            "file_no", line_id, line_text
        ),
        splits,
    )


def _create_lookup_table(
    spark: SparkSession, rows: list[tuple], schema: str
) -> DataFrame:
    """Create a lookup table of file or split metadata, with a broadcast hint if it is within the size limit."""
    table = create_local_table(spark, rows, schema)
    size_bytes = sum(sys.getsizeof(value) for row in rows for value in row)
    return broadcast(table) if size_bytes <= get_max_broadcast_bytes(spark) else table


def _merge_multiline_records(lines: DataFrame, n_lines: int, path: str) -> DataFrame:
    """Merge the lines of each record into one row, keyed by the id of its first line.

    Each line preserves the inside-quotes state, toggles it, or resets it to a fixed value. The state
    after a line is therefore the last reset value, inverted once for each toggling line since that reset.
    """
    text = col("text")
    from_outside = col("from_outside")
    from_inside = col("from_inside")
    with_quote_states = lines.withColumns(
        {
            "from_outside": ends_inside_quotes(text, starts_inside=False).cast("int"),
            "from_inside": ends_inside_quotes(text, starts_inside=True).cast("int"),
        }
    )
    reset_state = when(from_outside == from_inside, col("flips") + from_outside)
    ends_record = (col("flips") + coalesce("settled", lit(0))) % 2 == 0
    with_boundaries = SlicedWindow.fit(lines, ["file_no"], ["line_id"], n_lines).apply(
        with_quote_states,
        {"flips": running_sum((from_outside > from_inside).cast("int"))},
        {"settled": last_non_null(reset_state)},
        {
            "n_ended": running_sum(ends_record.cast("int")),
            "starts_record": previous_value(ends_record),
        },
    )
    record_no = (col("n_ended") - ends_record.cast("int")).alias("record_no")
    is_single_line = (ends_record & coalesce("starts_record", lit(True))).alias(
        "is_whole"
    )
    record_lines = stage(
        with_boundaries.select(
            "file_no",
            record_no,
            is_single_line,
            ends_record.alias("ends_record"),
            "line_id",
            text,
        )
    )

    multiline_groups = record_lines.filter(~col("is_whole")).groupBy(
        "file_no", "record_no"
    )
    if (
        not multiline_groups.agg(bool_or("ends_record").alias("is_closed"))
        .filter(~col("is_closed"))
        .isEmpty()
    ):
        raise UnreadableCsvError(
            f"{path} ends inside a quoted field; a closing quote is missing",
            UNCLOSED_QUOTE,
        )
    sorted_lines = sort_array(collect_list(struct("line_id", text)))
    merged = stage(
        multiline_groups.agg(
            F.min("line_id").alias("line_id"),
            array_join(sorted_lines["text"], "\n").alias("text"),
        )
    )
    return (
        record_lines.filter("is_whole")
        .select("line_id", text)
        .union(merged.select("line_id", text))
    )
