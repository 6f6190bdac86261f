"""Test parsing, schema inference and cleaning of raw CSV files. The malformed files are synthetic test data."""

import csv
import json
import random
from pathlib import Path

import pandas as pd
import pytest

from tests import by_hand
from tests.awkward_tables import read_rows
from tests.helpers import assert_rows_equal, collect_sorted_rows
from tidytally.plans.cleaning_jobs import clean_raw_csv, load_raw_csv
from tidytally.queries import csv_files
from tidytally.session import temporary_settings
from tidytally.sources.csv_lines import open_csv
from tidytally.sources.raw_csv import MISSING_TOKENS, RawCsv


def iter_typed_uploads(data_dir):
    records = read_rows(data_dir, "upload_records")
    for upload_id, _, header in read_rows(data_dir, "uploads"):
        upload_records = [
            (record_id, text)
            for record_id, record_upload_id, text in records
            if record_upload_id == upload_id
        ]
        yield upload_id, *by_hand.infer_typed_columns(
            len(by_hand.parse_csv_records(header)[0]), upload_records
        )


def open_csv_from_text(spark, tmp_path, text):
    (tmp_path / "input.csv").write_bytes(text.encode())
    return open_csv(spark, str(tmp_path / "input.csv"))


def collect_ordered_data(df):
    return [tuple(row[1:]) for row in sorted(df.collect(), key=lambda row: row[0])]


def test_schema_inference_matches_reference_implementation(spark, data_dir):
    expected = [
        (upload_id, column_index, dtype, len(values), values.count(None))
        for upload_id, _, columns in iter_typed_uploads(data_dir)
        for column_index, (dtype, values) in enumerate(columns)
    ]
    assert_rows_equal(
        csv_files.csv_scan_infer(spark, data_dir).drop("column_name"), expected
    )


def test_loaded_cells_match_reference_implementation(spark, data_dir):
    dtype_groups = (("bigint", "double"), ("boolean",), ("string",))
    expected = [
        (
            upload_id,
            record_id,
            column_index,
            *[value if dtype in dtypes else None for dtypes in dtype_groups],
        )
        for upload_id, record_ids, columns in iter_typed_uploads(data_dir)
        for column_index, (dtype, values) in enumerate(columns)
        for record_id, value in zip(record_ids, values, strict=True)
    ]
    assert_rows_equal(csv_files.csv_load(spark, data_dir), expected)


def test_cleaned_cells_match_pandas(spark, data_dir):
    expected = []
    for upload_id, record_ids, columns in iter_typed_uploads(data_dir):
        series = [
            pd.Series(values, record_ids, float if dtype == "double" else None)
            for dtype, values in columns
        ]
        if record_ids:
            for column_label, values in by_hand.cleaned(
                pd.concat(series, axis=1).rename(columns=str)
            ).items():
                for record_id, value in values.items():
                    cell = (
                        (None, value)
                        if values.dtype == bool
                        else (None if pd.isna(value) else value, None)
                    )
                    expected.append((upload_id, record_id, int(column_label), *cell))
    assert_rows_equal(csv_files.clean_csv_files(spark, data_dir), expected)


@pytest.mark.parametrize(
    "query", [csv_files.csv_scan_infer, csv_files.csv_load, csv_files.clean_csv_files]
)
def test_empty_uploads_table_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_missing_tokens_match_pandas():
    assert set(MISSING_TOKENS) == by_hand.STR_NA_VALUES


@pytest.mark.parametrize("header", ["a,a,a", "a,,b,", "a,a,a.1", "a,A", "x.y,x.y"])
def test_column_names_match_pandas(tmp_path, header):
    (tmp_path / "header.csv").write_text(header + "\n")
    assert RawCsv("", header.split(","), None).column_names == list(
        pd.read_csv(tmp_path / "header.csv")
    )


def test_load_infers_types_and_quarantines_malformed_records(spark, tmp_path):
    text = (
        "\N{BOM}n,x,flag,day,note,code,a.b\r\n"
        '9007199254740993,NA,True,2026-01-05,"he said ""hi"", ok",1d,1\r\n\r\n'
        "2,2.5,False,2026-01-06,N/A,2f\r\n"
        "3,1,true,,,,,surplus"
    )
    df = load_raw_csv(open_csv_from_text(spark, tmp_path, text), str(tmp_path / "out"))

    assert df.columns[1:] == ["n", "x", "flag", "day", "note", "code", "a.b"]
    assert [dtype for _, dtype in df.dtypes[1:]] == [
        "bigint",
        "double",
        "boolean",
        *["string"] * 3,
        "double",
    ]
    assert collect_ordered_data(df) == [
        (9007199254740993, None, True, "2026-01-05", 'he said "hi", ok', "1d", 1.0),
        (2, 2.5, False, "2026-01-06", None, "2f", None),
    ]
    quarantine_df = spark.read.parquet(str(tmp_path / "out/quarantine"))
    assert collect_sorted_rows(quarantine_df.select("record_text")) == [
        ("3,1,true,,,,,surplus",)
    ]


def test_multiline_records_are_parsed_across_input_splits(spark, tmp_path, as_if_large):
    rng = random.Random(1)
    texts = [
        "x" + "".join(rng.choices('a,"\n', k=rng.randrange(7))) for _ in range(800)
    ]
    rows = list(zip(range(400), texts[::2], texts[1::2], strict=True))
    with (tmp_path / "input.csv").open("w", newline="") as file:
        file.write('id,"left\nside",right\n-1,12" pizza,stray\n')
        csv.writer(file).writerows(rows)

    with temporary_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 700,
            "spark.sql.files.openCostInBytes": 0,
        },
    ):
        raw_csv = open_csv(spark, str(tmp_path / "input.csv"))

    assert raw_csv.column_names == ["id", "left\nside", "right"]
    assert collect_ordered_data(raw_csv.typed()) == [(-1, '12" pizza', "stray"), *rows]


def test_part_files_are_read_in_filename_order(spark, tmp_path):
    for part, numbers in enumerate(
        [range(3), range(3, 300), range(0), range(300, 320)]
    ):
        (tmp_path / f"part-{part}.csv").write_text(
            "n\n" + "".join(f"{number}\n" for number in numbers)
        )
    assert collect_ordered_data(open_csv(spark, str(tmp_path)).typed()) == [
        (number,) for number in range(320)
    ]


def test_invalid_files_raise_descriptive_errors(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no CSV file"):
        open_csv(spark, str(tmp_path / "absent.csv"))
    with pytest.raises(ValueError, match="headers"):
        open_csv_from_text(spark, tmp_path, "")
    for n_lines in (0, 100_100):
        with pytest.raises(ValueError, match="closing quote"):
            open_csv_from_text(spark, tmp_path, 'a\n"never closed\n' + "1\n" * n_lines)
    (tmp_path / "_data.csv").write_text("a\n1\n")
    with pytest.raises(ValueError, match="hidden"):
        open_csv(spark, str(tmp_path / "_data.csv"))
    (tmp_path / "latin.csv").write_bytes("a\ncafé\ncafè\n".encode("latin-1"))
    with pytest.raises(ValueError, match="UTF-8"):
        open_csv(spark, str(tmp_path / "latin.csv"))


def test_filename_is_not_treated_as_glob_pattern(spark, tmp_path):
    for index, name in enumerate(["data1.csv", "data[1].csv", "data{1}*.csv"]):
        (tmp_path / name).write_text(f"n\n{index}\n")
        assert collect_sorted_rows(
            open_csv(spark, str(tmp_path / name)).records.select("record_text")
        ) == [(str(index),)]


def test_log_counts_quarantined_records(spark, tmp_path):
    run = clean_raw_csv(
        open_csv_from_text(spark, tmp_path, "a\n1\n2,surplus\n3\n4,,\n"), str(tmp_path)
    )
    assert (
        json.loads(Path(run.log_path).read_text().splitlines()[0])[
            "quarantined_records"
        ]
        == 2
    )
