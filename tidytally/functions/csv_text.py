"""Column expressions for splitting CSV text into records and fields.

``from_csv`` needs the field count up front and cannot distinguish too few fields from too many,
so these functions return arrays. A quote opens a quoted field only at the start of a field, and is
escaped by doubling inside one. All quantifiers are possessive: matching takes linear time and constant stack space.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_QUOTED_FIELD_PATTERN = f'"{_QUOTED_CONTENT_PATTERN}"'
_FILE_FIELD_PATTERN = rf"(?:{_QUOTED_FIELD_PATTERN})?+(?:[^,\r\n]++|\r(?!\n))*+"
_CLOSED_FIELD_PATTERN = f'(?:{_QUOTED_FIELD_PATTERN}|(?!"))[^,]*+'


def strip_byte_order_mark(text: Column) -> Column:
    """Remove the leading byte order mark (BOM) that some editors add to files."""
    return when(text.startswith("\ufeff"), substr(text, lit(2))).otherwise(text)


def split_records(file_text: Column) -> Column:
    """Split a file's contents into non-empty records, without their LF or CRLF line endings."""
    record_pattern = f"{_FILE_FIELD_PATTERN}(?:,{_FILE_FIELD_PATTERN})*+"
    return array_remove(
        regexp_extract_all(strip_byte_order_mark(file_text), lit(record_pattern), 0), ""
    )


def split_fields(record: Column) -> Column:
    """Split a record into fields and unquote them, leaving their contents otherwise unchanged."""
    fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"((?:{_QUOTED_FIELD_PATTERN})?+[^,]*+),"), 1
    )
    return when(record.contains('"'), transform(fields, _unquote)).otherwise(
        split(record, ",")
    )


def ends_inside_quotes(line: Column, starts_inside: bool) -> Column:
    """Return whether a quoted field is still open at the end of a physical line."""
    text = concat(lit('"'), line) if starts_inside else line
    has_unclosed_quote = text.rlike(
        rf'\A(?:{_CLOSED_FIELD_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}\z'
    )
    return when(line.contains('"'), has_unclosed_quote).otherwise(starts_inside)


def file_ends_inside_quotes(file_text: Column) -> Column:
    """Return whether a file contains an unterminated quoted field."""
    field_pattern = f'(?:{_QUOTED_FIELD_PATTERN}|(?!"))[^,\n]*+'
    has_unclosed_quote = strip_byte_order_mark(file_text).rlike(
        rf'\A(?:{field_pattern}[,\n])*+"{_QUOTED_CONTENT_PATTERN}\z'
    )
    return file_text.contains('"') & has_unclosed_quote


def join_fields(names: Sequence[str]) -> Column:
    """Serialize the named columns as a CSV record, quoting only where needed and writing nulls as empty fields."""

    def format_field(text: Column) -> Column:
        quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
        return coalesce(when(text.rlike(r'[",\r\n]'), quoted), text, lit(""))

    return concat_ws(",", *[format_field(col(name).cast("string")) for name in names])


def _unquote(field: Column) -> Column:
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(field)
