"""Generate a small edge-case version of every table, with many ties, gaps, duplicates and malformed strings.

All data is synthetic, including the invalid values. The data is skewed: ledger 1 holds about half of the
rows, and one expense is duplicated dozens of times.
"""

from __future__ import annotations

import csv
import io
import math
import random
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidytally.queries.cleaning_steps_sql import ANSWERS
from tidytally.schemas import SCHEMAS

_INTEGER_ANSWER_COLUMNS = (
    "age",
    "study_year",
    "flatmates",
    "started_ms",
    "form_version",
)
_ANSWER_TYPES = (
    dict.fromkeys(ANSWERS.columns, "double")
    | dict.fromkeys(ANSWERS.texts, "string")
    | dict.fromkeys(_INTEGER_ANSWER_COLUMNS, "bigint")
    | {"has_job": "boolean", "answered_on": "date"}
)
TABLE_SCHEMAS = SCHEMAS | {
    "survey_answers": "row_no bigint, "
    + ", ".join(map(" ".join, _ANSWER_TYPES.items()))
}

EDGE_CASE_TEXTS = [
    *("Rent", "rent", " Rent", "", "N/A", "null", None, " \t", "\N{IDEOGRAPHIC SPACE}"),
    *('a "b", c', "two\nlines", "cr\r\nlf", "back\\slash\\", "`tick`.dot"),
    *(
        "Café",
        "Cafe\N{COMBINING ACUTE ACCENT}",
        "\N{HALFWIDTH KATAKANA LETTER A}",
        "\N{GRINNING FACE}",
    ),
]
_CATEGORIES = [
    "Food",
    "Food",
    "Food",
    "Transport",
    "Books",
    "Other",
    "food",
    "TOTAL",
    "",
    None,
]
_AMOUNTS = [
    *map(
        Decimal,
        (
            "10.00",
            "10.00",
            "10.00",
            "20.00",
            "0.05",
            "0.00",
            "-15.00",
            "33.33",
            "1234.50",
        ),
    ),
    None,
]
_CATEGORY_NUMBER_TEXTS = [
    *"11112238",
    " 1\N{NO-BREAK SPACE}",
    "+2",
    "03",
    "0",
    "9",
    "-1",
    "1.0",
    "9" * 25,
    "",
    None,
    "١",
]
_MONEY_TEXTS = [
    *(
        "10",
        "10",
        "20.00",
        "5.",
        ".75",
        "2.5E1",
        "+3",
        "\t7 ",
        "0.005",
        "1.005",
        "12.34",
        "30",
        "0.004",
        "0",
        "-4",
    ),
    *("1e16", "nan", "inf", "1d", "1,5", "$5", "", None),
]
_DATE_TEXTS = [
    *(*[""] * 6, None, " ", "2026-3-5", "2026-02-15", " 2025-12-31\t"),
    *("2026-02-30", "26-03-04", "2026", "soon"),
]


def write_table(path: Path, name: str, rows: Iterable[Sequence[Any]]) -> None:
    """Write rows to a single Parquet file using the named table's schema."""
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def read_rows(data_dir: str | Path, name: str) -> list[tuple]:
    """Read a table's rows as tuples."""
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    ]


def write_tables(output_dir: Path, seed: int = 0) -> None:
    """Generate and write all tables, with rows in random order."""
    rng = random.Random(seed)
    tables = (
        _generate_ledger_tables(rng)
        | _generate_request_tables(rng)
        | _generate_messy_tables(rng)
        | _generate_upload_tables(rng)
    )
    tables["ledger_files"] = _generate_owner_files(rng, tables["expenses"])
    for name, rows in tables.items():
        write_table(output_dir / f"{name}.parquet", name, rng.sample(rows, len(rows)))


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    return rows + rng.choices(rows, k=len(rows) // 8)


def _generate_ledger_tables(rng: random.Random) -> dict[str, list[tuple]]:
    dates = [date(2025, 10, 31) + timedelta(8 * step) for step in range(18)]
    dates += [date(2025, 2, 1), date(2026, 2, 28), None]
    ids_by_ledger = {
        1: range(1, 150),
        2: range(1, 120, 3),
        3: range(-5, -1),
        4: [7],
    } | dict.fromkeys(range(10, 20), range(1, 9))
    expenses = [
        (
            ledger_id,
            expense_id,
            *map(
                rng.choice,
                (dates, _CATEGORIES, ["Rent"] * 20 + EDGE_CASE_TEXTS, _AMOUNTS),
            ),
        )
        for ledger_id, expense_ids in ids_by_ledger.items()
        for expense_id in expense_ids
    ]
    expenses += [(1, 150, date(2026, 1, 2), "Books", "Atlas", Decimal("3.00"))] * 60
    expenses += [
        (1, 151, None, "Food", "Slipped", Decimal("99000.00")),
        (5, 1, None, None, None, None),
    ]
    limits = [*map(Decimal, ("20.00", "30.00", "100.00", "0.00", "-5.00")), None]
    budget_categories = ("Food", "Transport", "food", "")
    budgets = [
        (ledger_id, name, rng.choice(limits))
        for ledger_id in (1, 2, 3, 5, 6, 10)
        for name in budget_categories
    ]
    return {
        "expenses": _with_duplicates(rng, expenses),
        "budgets": [*budgets, (1, "Books", Decimal("99.00"))],
    }


def _generate_request_tables(rng: random.Random) -> dict[str, list[tuple]]:
    def generate_headers(count: int) -> list[tuple]:
        return [
            (
                seq * 1_000_003,
                rng.choice([1, 1, 1, 2, 3, 4, 7]),
                datetime(2026, 2, 28, 20) + timedelta(minutes=rng.randrange(600)),
            )
            for seq in sorted(rng.sample(range(-20, 400), count))
        ]

    def choose_removal_id(seq: int, ledger_id: int) -> int | None:
        """Pick an id near the ledger's maximum at ``seq``, so that many removals free an id for reuse."""
        max_id = {1: 151 + seq // 25_000_000, 2: 118, 3: -2, 4: 7, 7: 1}[ledger_id]
        return rng.choice([None, *range(max_id - 3, max_id + 5)])

    entries = [
        (
            *header,
            rng.choice(_CATEGORY_NUMBER_TEXTS),
            rng.choice(EDGE_CASE_TEXTS),
            rng.choice(_MONEY_TEXTS),
            rng.choice(_DATE_TEXTS),
        )
        for header in generate_headers(330)
    ]
    removals = [
        (*header, choose_removal_id(*header[:2])) for header in generate_headers(170)
    ]
    changes = [
        (*header, rng.choice(_CATEGORY_NUMBER_TEXTS), rng.choice(_MONEY_TEXTS))
        for header in generate_headers(150)
    ]
    tables = {
        "expense_entries": entries,
        "expense_removals": removals,
        "budget_changes": changes,
    }
    return {name: _with_duplicates(rng, rows) for name, rows in tables.items()}


def _generate_messy_tables(rng: random.Random) -> dict[str, list[tuple]]:
    def generate_staff_row(departments: Sequence[str | None], max_age: float) -> tuple:
        if rng.random() < 0.3:
            return (30.0, 50000.0, "HR", "PhD", None, 2)
        return (
            rng.choice([20.0, 30.0, 30.0, max_age, None, math.nan]),
            rng.choice([50000.0, 50000.0, 20000.5, 910000.0, math.nan]),
            rng.choice(departments),
            rng.choice(["PhD", "PhD", "Master", None]),
            rng.choice([0.0, 55.55, 55.55, 99.1]),
            rng.choice([1, 2, 2, 10, None]),
        )

    def generate_survey_row() -> tuple:
        values = {
            name: rng.choice([rng.uniform(-50, 900), 5.0, None, math.nan])
            for name in ANSWERS.numbers
        }
        values |= {
            name: rng.choice([1, 2, 3, 10, None]) for name in _INTEGER_ANSWER_COLUMNS
        }
        values |= {name: rng.choice(EDGE_CASE_TEXTS) for name in ANSWERS.texts}
        values |= {
            "nickname": f"user{rng.randrange(5000)}",
            "started_ms": 1_770_000_000_000 + rng.randrange(10**9),
            "form_version": 3,
            "reward": rng.choice([0.1, None]),
            "spare_number": rng.choice([None, math.nan]),
            "spare_text": None,
            "has_job": rng.choice([True, False, None]),
            "answered_on": rng.choice([date(2026, 2, 1), None]),
        }
        return tuple(values[name] for name in ANSWERS.columns)

    departments = ["HR", "hr", "HR ", "R&D.Lab", "a,`b`", "", None]
    arrivals = [
        (
            i,
            datetime(2026, 3, 1) + timedelta(hours=rng.randrange(90)),
            *generate_staff_row([*departments, "New"], 140.0),
        )
        for i in range(0, 240, 2)
    ]
    survey_rows = _with_duplicates(rng, [generate_survey_row() for _ in range(90)])
    return {
        "staff_records": [
            (i, *generate_staff_row(departments, 61.0)) for i in range(-9, 500, 3)
        ],
        "staff_arrivals": _with_duplicates(rng, arrivals),
        "survey_answers": [
            (i * 7, *row) for i, row in enumerate(rng.sample(survey_rows, 100))
        ],
    }


def _format_csv_line(fields: Iterable[Any], line_ending: str = "") -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n") + line_ending


def _generate_upload_tables(rng: random.Random) -> dict[str, list[tuple]]:
    def generate_record() -> str:
        fields = [
            rng.choice(["1", " 2 ", "+3", "-40"]),
            rng.choice(["true", "FALSE", "True"]),
            rng.choice(["2.5", "1e2", " .5", "NA", "", "7"]),
            rng.choice(["none", " NA", "#N/A", *EDGE_CASE_TEXTS]),
            rng.choice(["1", "2", "1d"]),
            rng.choice(["true", "false", "null"]),
            rng.choice(["", "nan"]),
            rng.choice(["5", "9" * 20]),
            *["", "surplus"],
        ]
        return _format_csv_line(fields[: rng.choice([8] * 12 + [0, 2, 5, 9, 10])])

    return {
        "uploads": [
            (1, "odd one.v2.csv", 'n,,"a, b.c",note,note,Note,record_id,dépôt'),
            (2, "blank.csv", "a,b"),
            (3, "one", "x"),
        ],
        "upload_records": [
            *((i * 3, 1, generate_record()) for i in range(70)),
            (1, 2, ""),
            (2, 3, "4"),
            (4, 9, "stray"),
        ],
    }


def _generate_owner_files(rng: random.Random, expenses: Sequence[tuple]) -> list[tuple]:
    def generate_expense_csv(ledger_id: int, line_ending: str) -> str:
        lines = [
            _format_csv_line(
                ["id", "date", "category", "description", "amount", "month"],
                line_ending,
            )
        ]
        for _, *fields in dict.fromkeys(row for row in expenses if row[0] == ledger_id):
            if rng.random() < 0.3:
                fields[rng.randrange(5)] = rng.choice(
                    [*_MONEY_TEXTS, *_DATE_TEXTS, " 3 ", "9" * 19]
                )
            lines += [
                _format_csv_line(
                    [*fields, "x"][: rng.choice([5, 5, 5, 6, 2, 0])], line_ending
                )
            ] * rng.choice([1, 1, 1, 2])
        return "".join(lines)

    def generate_budget_csv(header: str) -> str:
        records = [
            [
                rng.choice(_CATEGORIES),
                rng.choice(_MONEY_TEXTS),
                rng.choice(_MONEY_TEXTS),
            ]
            for _ in range(25)
        ]
        return "".join(
            [
                header,
                *(
                    _format_csv_line(record[: rng.choice([1, 2, 3, 3])], "\r\n")
                    for record in records
                ),
            ]
        )

    files = [
        (1, "expense.csv", generate_expense_csv(1, "\n")),
        (2, "expense.csv", "\N{BOM}\r\n" + generate_expense_csv(2, "\r\n").rstrip()),
        (3, "expense.csv", ""),
        (4, "expense.csv", "id,date,category,description,amount\n"),
        (8, "expense.csv", generate_expense_csv(10, "\n")),
        (8, "expense.csv", generate_expense_csv(11, "\n")),
        (
            1,
            "budget.csv",
            generate_budget_csv("\N{BOM}category,monthly limit,monthly_limit\r\n"),
        ),
        (2, "budget.csv", generate_budget_csv("category,note,Monthly Limit\n")),
        (3, "budget.csv", generate_budget_csv("category\n")),
        (4, "budget.csv", ""),
        (1, "notes.txt", "a\nb\n"),
    ]
    return [(file_id, *file) for file_id, file in enumerate(files)]
