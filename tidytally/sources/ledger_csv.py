"""Parse owners' ledger and budget CSV files, and define the layout of CSV exports from the store.

Owner files are numerous and mostly small, so they are processed as a DataFrame with one row per file:
``file_id, ledger_id, file_name, csv_text``, plus an optional ``problem`` column for read errors.
A file that is not valid UTF-8 or ends inside a quoted field yields no records, regardless of size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    get,
    greatest,
    is_valid_utf8,
    isnotnull,
    isnull,
    lit,
    max_by,
    nullif,
    posexplode,
    size,
    trim,
    try_element_at,
    when,
)

from tidytally.functions.columns import with_columns_evaluated_once
from tidytally.functions.csv_text import (
    file_ends_inside_quotes,
    split_fields,
    split_records,
)
from tidytally.functions.parsing import parse_date, parse_integer, parse_money
from tidytally.operators.skew.windows import SlicedWindow, running_sum
from tidytally.schemas import BUDGET_KEY, EXPENSE_VALUES
from tidytally.session import task_rows
from tidytally.sources.csv_lines import NOT_UTF8, UNCLOSED_QUOTE

# Names and headers of the two files each owner has.
EXPENSE_FILE = "expense.csv"
BUDGET_FILE = "budget.csv"
HEADERS = {
    EXPENSE_FILE: ["id", "date", "category", "description", "amount"],
    BUDGET_FILE: ["category", "monthly_limit"],
}
EXPORT_HEADER = ["ledger_id", *HEADERS[EXPENSE_FILE]]

_LIMIT_HEADER_PATTERN = r"(?i)\Amonthly[ _]limit\z"
_EMPTY_FILE_PATTERN = r"\A\ufeff?(?:\r?\n)*+\z"


def filter_files_by_name(owner_files: DataFrame, file_name: str) -> DataFrame:
    """Return the owner files with the given file name."""
    return owner_files.filter(col("file_name") == file_name)


def validate_files(owner_files: DataFrame, file_name: str) -> DataFrame:
    """Return ``ledger_id, file_name, problem`` for each non-empty file with this name. ``problem`` is null if valid."""
    validated = filter_files_by_name(owner_files, file_name).withColumn(
        "problem", _detect_file_problem(owner_files)
    )
    non_empty = validated.filter(
        ~col("csv_text").rlike(_EMPTY_FILE_PATTERN) | isnotnull("problem")
    )
    return non_empty.select("ledger_id", "file_name", "problem")


def expense_records(owner_files: DataFrame) -> DataFrame:
    """Parse all expense files into typed records, matching fields by position.

    Unparseable fields become null, and ``problem`` reports the first failure: ``bad_id``, ``bad_date``
    or ``bad_amount``. Invalid records retain their ``record_text``. Only the id is required, and text
    fields are left unchanged.
    """
    id_text, date_text, category, description, amount_text = map(_get_field, range(5))
    parsed = with_columns_evaluated_once(
        _parse_records(owner_files, EXPENSE_FILE),
        expense_id=parse_integer(trim(id_text)),
        expense_date=parse_date(trim(date_text)),
        category=category,
        description=description,
        amount=parse_money(trim(amount_text)),
    )
    problem = (
        when(isnull("expense_id"), "bad_id")
        .when(isnull("expense_date") & date_text.isNotNull(), "bad_date")
        .when(isnull("amount") & amount_text.isNotNull(), "bad_amount")
    )
    return parsed.select(
        "ledger_id",
        "record_no",
        "expense_id",
        *EXPENSE_VALUES,
        *_build_problem_columns(problem),
    )


def parse_budget_records(owner_files: DataFrame) -> DataFrame:
    """Parse all budget files, setting ``problem`` to ``no_category`` or ``bad_limit`` for invalid records.

    Legacy files name the limit column ``monthly limit`` or ``monthly Limit``, and some include it under
    two spellings. The last non-empty value is used.
    """
    limits = F.filter(
        "fields",
        lambda text, index: (text != "")
        & get("headings", index).rlike(_LIMIT_HEADER_PATTERN),
    )
    parsed = (
        _parse_records(owner_files, BUDGET_FILE)
        .withColumns(
            {"category": _get_field(0), "limit_text": try_element_at(limits, lit(-1))}
        )
        .withColumn("monthly_limit", parse_money(trim("limit_text")))
    )
    problem = when(isnull("category"), "no_category").when(
        isnull("monthly_limit") & isnotnull("limit_text"), "bad_limit"
    )
    return parsed.select(
        "ledger_id",
        "record_no",
        "category",
        "monthly_limit",
        *_build_problem_columns(problem),
    )


def get_latest_budgets(records: DataFrame) -> DataFrame:
    """Return the latest valid budget per ledger and category from the output of ``parse_budget_records``."""
    return (
        records.filter(isnull("problem"))
        .groupBy(BUDGET_KEY)
        .agg(
            max_by("monthly_limit", "record_no").alias("monthly_limit"),
            count("*").alias("n_records"),
        )
    )


def _detect_file_problem(owner_files: DataFrame) -> Column:
    text = col("csv_text")
    detected_problem = when(~is_valid_utf8(text), NOT_UTF8).when(
        file_ends_inside_quotes(text), UNCLOSED_QUOTE
    )
    return (
        coalesce("problem", detected_problem)
        if "problem" in owner_files.columns
        else detected_problem
    )


def _parse_records(owner_files: DataFrame, file_name: str) -> DataFrame:
    """Return each data ``record`` with its ``fields`` and ``headings``, numbered sequentially across a ledger's files.

    A large import with one file per ledger (the common case) requires no shuffle.
    """
    matching_files = filter_files_by_name(owner_files, file_name)
    n_files, n_ledgers = matching_files.agg(
        count("*"), count_distinct("ledger_id")
    ).first()
    valid_files = matching_files.filter(_detect_file_problem(owner_files).isNull())
    file_records = valid_files.select(
        "ledger_id", "file_id", split_records(col("csv_text")).alias("records")
    )
    record_offset = lit(0).cast("bigint")
    if n_files > n_ledgers:
        n_records = greatest(size("records") - 1, lit(0))
        window = SlicedWindow.fit(matching_files, ["ledger_id"], ["file_id"], n_files)
        file_records = window.apply(file_records, {"n_so_far": running_sum(n_records)})
        record_offset = col("n_so_far") - n_records
    records = (
        file_records.withColumns(
            {"n_before": record_offset, "headings": split_fields(get("records", 0))}
        )
        .select(
            "ledger_id",
            "n_before",
            "headings",
            posexplode("records").alias("at", "record"),
        )
        .filter(col("at") > 0)
        .withColumn("record_no", col("n_before") + col("at"))
    )
    if n_files <= task_rows(owner_files.sparkSession):
        # Rebalance to avoid skew: with few files, one large file would leave the other cores idle.
        records = records.hint("rebalance", "ledger_id", "record_no")
    return with_columns_evaluated_once(records, fields=split_fields(col("record")))


def _build_problem_columns(problem: Column) -> list[Column]:
    return [
        problem.alias("problem"),
        when(problem.isNotNull(), col("record")).alias("record_text"),
    ]


def _get_field(position: int) -> Column:
    return nullif(get("fields", position), lit(""))
