"""Read and write CSV folders with headers and a known schema, preserving values on a round trip."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidytally.functions.columns import quoted
from tidytally.sources import files

# Quotes are doubled rather than escaped with a backslash. An explicit line separator stops the reader
# from auto-detecting one and normalizing carriage returns inside quoted fields.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
}

# Multiline CSV files are not splittable (each is read by a single task), so cap the records per file.
_RECORDS_PER_FILE = 2_000_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV part files to a new folder. Whitespace is preserved; nulls and empty strings become empty fields."""
    df.write.option("maxRecordsPerFile", _RECORDS_PER_FILE).csv(
        path,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        emptyValue="",
        **_CSV_OPTIONS,
    )


def export_sorted_csv(
    df: DataFrame, path: str, sort_columns: Sequence[str], *, keep_order: bool = False
) -> None:
    """Write globally sorted CSV part files whose names follow the sort order.

    The sort columns are dropped unless ``keep_order`` is set. Output is written to a temporary
    folder and renamed once complete.
    """
    sorted_df = df.orderBy(*map(quoted, sort_columns))
    temp_path = files.make_temp_path(path)
    write_csv(sorted_df if keep_order else sorted_df.drop(*sort_columns), temp_path)
    files.publish(df.sparkSession, temp_path, path)


def read_csv(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read the output of ``write_csv``, matching fields by position and failing on malformed records."""
    return spark.read.csv(
        path, schema=schema, multiLine=True, mode="FAILFAST", **_CSV_OPTIONS
    )
