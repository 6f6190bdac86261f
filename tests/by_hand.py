"""Row-by-row reference implementations for validating Spark jobs that cannot be expressed in SQL."""

from __future__ import annotations

import csv
import io
import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from typing import Any

import pandas as pd
from pandas._libs.parsers import STR_NA_VALUES

INTEGER_PATTERN = re.compile(r" *[+-]?[0-9]+ *")
NUMBER_PATTERN = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")


def parse_integer(text: str | None) -> int | None:
    return (
        int(text)
        if text and INTEGER_PATTERN.fullmatch(text) and -(2**63) <= int(text) < 2**63
        else None
    )


def parse_money(text: str | None) -> Decimal | None:
    if (
        not text
        or not NUMBER_PATTERN.fullmatch(text)
        or abs(Decimal(text)) >= Decimal("9999999999999999.995")
    ):
        return None
    return Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)


def parse_date(text: str | None) -> date | None:
    try:
        return datetime.strptime((text or "").strip(" "), "%Y-%m-%d").date()
    except ValueError:
        return None


def parse_csv_records(text: str) -> list[list[str]]:
    return [
        record
        for record in csv.reader(io.StringIO(text.removeprefix("\N{BOM}"), newline=""))
        if record
    ]


def parse_expense_records(files: Iterable[Sequence[Any]]) -> list[tuple]:
    rows, record_counts = [], defaultdict(int)
    for _, ledger_id, file_name, text in sorted(files):
        for record in parse_csv_records(text)[1:] if file_name == "expense.csv" else []:
            id_text, date_text, category, description, amount_text, *_ = [
                field or None for field in record + [""] * 5
            ]
            checks = {
                "bad_id": parse_integer(id_text) is None,
                "bad_date": date_text and parse_date(date_text) is None,
                "bad_amount": amount_text and parse_money(amount_text) is None,
            }
            error_code = next((code for code, failed in checks.items() if failed), None)
            record_counts[ledger_id] += 1
            values = (
                parse_integer(id_text),
                parse_date(date_text),
                category,
                description,
                parse_money(amount_text),
            )
            rows.append((ledger_id, record_counts[ledger_id], *values, error_code))
    return rows


def budgets(files: Iterable[Sequence[Any]]) -> list[tuple]:
    limits_by_key = defaultdict(list)
    for _, ledger_id, file_name, text in sorted(files):
        records = parse_csv_records(text) if file_name == "budget.csv" else []
        for record in records[1:]:
            named_fields = zip(records[0], record, strict=False)
            raw_limits = [
                field
                for name, field in named_fields
                if field and name.lower().replace(" ", "_") == "monthly_limit"
            ]
            if record[0] and (
                not raw_limits or parse_money(raw_limits[-1]) is not None
            ):
                limits_by_key[ledger_id, record[0]].append(
                    parse_money(raw_limits[-1]) if raw_limits else None
                )
    return [(*key, limits[-1], len(limits)) for key, limits in limits_by_key.items()]


def find_differences(
    files: Sequence[Sequence[Any]], expenses: Iterable[Sequence[Any]]
) -> list[tuple]:
    file_ledger_ids = {
        ledger_id for _, ledger_id, file_name, _ in files if file_name == "expense.csv"
    }
    file_rows = {
        (row[0], row[2]): row[3:7]
        for row in parse_expense_records(files)
        if row[2] is not None
    }
    stored_rows = {
        row[:2]: [None if value == "" else value for value in row[2:]]
        for row in expenses
        if row[0] in file_ledger_ids
    }
    differences = [
        (*key, "only_in_file", None) for key in file_rows.keys() - stored_rows.keys()
    ]
    differences += [
        (*key, "only_stored", None) for key in stored_rows.keys() - file_rows.keys()
    ]
    for key in stored_rows.keys() & file_rows.keys():
        comparisons = zip(
            ("expense_date", "category", "description", "amount"),
            stored_rows[key],
            file_rows[key],
            strict=True,
        )
        if changed_columns := [name for name, old, new in comparisons if old != new]:
            differences.append((*key, "changed", ",".join(changed_columns)))
    return differences


def infer_typed_columns(
    n_columns: int, records: Iterable[tuple[int, str]]
) -> tuple[list[int], list[tuple[str, list]]]:
    """Return the ids of an upload's valid records, and each column's inferred type and values."""
    parsed_records = {
        record_id: next(csv.reader([text]))
        for record_id, text in sorted(records)
        if text
    }
    valid_records = {
        record_id: fields + [""] * n_columns
        for record_id, fields in parsed_records.items()
        if len(fields) <= n_columns
    }
    columns = []
    for index in range(n_columns):
        cells = [
            None if fields[index] in STR_NA_VALUES else fields[index]
            for fields in valid_records.values()
        ]
        if cells and all(parse_integer(cell) is not None for cell in cells):
            columns.append(("bigint", [int(cell) for cell in cells]))
        elif cells and all(
            cell is None or NUMBER_PATTERN.fullmatch(cell) for cell in cells
        ):
            columns.append(("double", [cell and float(cell) for cell in cells]))
        elif cells and all(
            cell and cell.lower() in ("true", "false") for cell in cells
        ):
            columns.append(("boolean", [cell.lower() == "true" for cell in cells]))
        else:
            columns.append(("string", cells))
    return list(valid_records), columns


def cleaned(
    df: pd.DataFrame,
    missing: str = "auto",
    encode: str = "label",
    scale: str = "minmax",
) -> pd.DataFrame:
    """Apply the four cleaning stages in pandas: handle missing values, deduplicate, encode and scale."""
    text_columns = list(df.select_dtypes("object"))
    if missing == "drop":
        df = df.dropna()
    else:
        fill_values = (
            df.select_dtypes("number")
            .agg("median" if missing == "auto" else "mean")
            .round(4)
        )
        df = df.fillna(
            {
                **fill_values,
                **{
                    name: min(df[name].mode())
                    for name in text_columns
                    if df[name].count()
                },
            }
        )
    df = df[~df.duplicated()]
    if encode == "label":
        df = df.assign(
            **{name: df.groupby(name, sort=False).ngroup() for name in text_columns}
        )
    else:
        df = pd.get_dummies(df)
    numeric_df = df.select_dtypes("number")
    if scale == "minmax":
        offset, divisor = numeric_df.min(), numeric_df.max() - numeric_df.min()
    else:
        offset, divisor = numeric_df.mean(), numeric_df.std()
    scaled_df = ((numeric_df - offset) / divisor).round(6)
    return df.assign(
        **{name: 0.0 if divisor[name] == 0 else scaled_df[name] for name in numeric_df}
    )
