"""Column naming, missing-value handling and type inference for CSV files with a header but no known schema.

Spark's built-in inference detects dates, accepts ``1d`` as a number and supports only one null token,
so this module infers types itself in a single aggregation over all cells.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    get,
    isnotnull,
    lit,
    octet_length,
    posexplode,
    replace,
    size,
    trim,
    when,
)

from tidytally.functions.columns import with_columns_evaluated_once
from tidytally.functions.csv_text import split_fields, strip_byte_order_mark
from tidytally.functions.parsing import is_number, parse_integer

# Tokens treated as missing values (exact match). These are the pandas.read_csv defaults.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Bit flags for the type of a non-missing cell, aggregated per column with bit_or.
_INTEGER, _FRACTION, _BOOLEAN, _TEXT = 1, 2, 4, 8


class CsvColumn(NamedTuple):
    """Schema inference result for one column."""

    column_no: int
    column_name: str
    inferred_type: str
    n_rows: int
    n_missing: int


@dataclass(frozen=True)
class RawCsv:
    """A CSV file represented by its header fields and a DataFrame of ``record_id, record_text``.

    Empty records are dropped, records with extra fields are reported separately, and short records are null-padded.
    """

    name: str
    header: Sequence[str]
    records: DataFrame

    @property
    def column_names(self) -> list[str]:
        """The header names, with ``Unnamed: <index>`` for empty names and ``.1``, ``.2`` suffixes for duplicates."""
        return _deduplicate_column_names(
            [name or f"Unnamed: {index}" for index, name in enumerate(self.header)], str
        )

    def infer_columns(self) -> list[CsvColumn]:
        """Infer each column's type from all its cells. Dates remain strings, as do booleans with missing values."""
        cell = col("cell")
        type_flag = (
            when(isnotnull(parse_integer(trim(cell))), _INTEGER)
            .when(is_number(trim(cell)), _FRACTION)
            .when(cell.rlike(r"(?i)\A(?:true|false)\z"), _BOOLEAN)
            .otherwise(_TEXT)
        )
        column_stats = (
            self._kept()
            .select(posexplode("fields").alias("column_no", "cell"))
            .select("column_no", when(_is_not_missing(cell), type_flag).alias("kind"))
            .groupBy("column_no")
            .agg(
                F.count("*").alias("n_cells"),
                F.count("kind").alias("n_present"),
                bit_or("kind").alias("kinds"),
            )
            .collect()
        )
        n_rows = max((row.n_cells for row in column_stats), default=0)
        stats_by_index = {
            row.column_no: (row.kinds or 0, n_rows - row.n_present)
            for row in column_stats
        }
        columns = []
        for index, name in enumerate(self.column_names):
            type_flags, n_missing = stats_by_index.get(index, (0, n_rows))
            columns.append(
                CsvColumn(
                    index,
                    name,
                    _infer_column_type(type_flags, n_rows, n_missing),
                    n_rows,
                    n_missing,
                )
            )
        return columns

    def typed(self) -> DataFrame:
        """Return the records cast to their inferred types, with the ``record_id`` in the first column.

        Spark column names are case-insensitive, so names that differ only in case also get a suffix.
        """
        columns = self.infer_columns()
        *names, record_id_name = _deduplicate_column_names(
            [*self.column_names, "record_id"], str.lower
        )
        typed_columns = []
        for column, name in zip(columns, names, strict=True):
            cell = get("fields", column.column_no)
            typed_columns.append(
                when(_is_not_missing(cell), cell.cast(column.inferred_type)).alias(name)
            )
        return self._kept().select(
            col("record_id").alias(record_id_name), *typed_columns
        )

    def surplus_records(self) -> DataFrame:
        """Return records with more fields than the header, prefiltering by comma count before splitting."""
        n_commas = octet_length("record_text") - octet_length(
            replace("record_text", lit(","))
        )
        candidates = _split_records(self.records.where(n_commas >= len(self.header)))
        return candidates.where(size("fields") > len(self.header)).select(
            "record_id", "record_text"
        )

    def _kept(self) -> DataFrame:
        return _split_records(self.records.where(col("record_text") != "")).where(
            size("fields") <= len(self.header)
        )


def open_uploads(uploads: DataFrame, upload_records: DataFrame) -> dict[int, RawCsv]:
    """Return uploaded files keyed by ``upload_id``. Only file metadata is collected to the driver, not records."""
    upload_metadata = uploads.select(
        "upload_id",
        "file_name",
        split_fields(strip_byte_order_mark(col("header_text"))),
    )
    return {
        upload_id: RawCsv(
            file_name, header, upload_records.where(col("upload_id") == upload_id)
        )
        for upload_id, file_name, header in sorted(upload_metadata.collect())
    }


def _split_records(records: DataFrame) -> DataFrame:
    return with_columns_evaluated_once(records, fields=split_fields(col("record_text")))


def _is_not_missing(cell: Column) -> Column:
    return ~cell.isin(*MISSING_TOKENS)


def _infer_column_type(type_flags: int, n_rows: int, n_missing: int) -> str:
    if not n_rows:
        return "string"
    if type_flags == _INTEGER and not n_missing:
        return "bigint"
    if not type_flags & (_BOOLEAN | _TEXT):
        return "double"
    return "boolean" if type_flags == _BOOLEAN and not n_missing else "string"


def _deduplicate_column_names(
    names: Sequence[str], key: Callable[[str], str]
) -> list[str]:
    """Make names unique by appending the lowest unused numeric suffix to each duplicate."""
    reserved_keys = set(map(key, names))
    seen_keys = set()
    unique_names = []
    for name in names:
        if key(name) in seen_keys:
            name = next(
                candidate
                for suffix in count(1)
                if key(candidate := f"{name}.{suffix}") not in reserved_keys
            )
            reserved_keys.add(key(name))
        seen_keys.add(key(name))
        unique_names.append(name)
    return unique_names
