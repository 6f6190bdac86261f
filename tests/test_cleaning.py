"""Tests for the cleaning stages on small tables with known results, and for the output files of a run."""

import json
import math
import random
import statistics
from collections import Counter
from datetime import datetime
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit

from tests import by_hand
from tests.helpers import assert_rows_equal, collect_sorted_rows, table
from tidytally.operators.cleaning.encoding import LabelEncoder, OneHotEncoder
from tidytally.operators.cleaning.medians import exact_medians, medians_from_brackets
from tidytally.operators.cleaning.missing import (
    fill_missing,
    compute_fill_values,
    profile_table,
)
from tidytally.operators.cleaning.sampling import generate_messy_table, sample_rows
from tidytally.operators.cleaning.scaling import compute_column_stats, scale
from tidytally.plans.cleaning import CleaningOptions, clean
from tidytally.plans.cleaning_audit import audit_cleaning
from tidytally.plans.cleaning_jobs import clean_csv, clean_all_variants, clean_table
from tidytally.queries.cleaning_runs import generate_messy
from tidytally.session import temporary_settings
from tidytally.sources.csv_files import export_sorted_csv
from tidytally.sources.snapshots import SnapshotStore
from tidytally.sources.tables import read_table

NOW = datetime(2026, 2, 15, 9, 30, 5)


@pytest.fixture
def messy(spark):
    """Row 3 duplicates row 0, row 4 duplicates row 1 only after median imputation, and the dept mode is tied."""
    rows = [
        (0, 20.0, "Sales", 10.0, 7),
        (1, None, "HR", 20.0, 7),
        (2, 40.0, None, 35.0, 7),
        (3, 20.0, "Sales", 10.0, 7),
        (4, 30.0, "HR", 20.0, 7),
        (5, 60.0, "hr", 50.0, 7),
    ]
    return table(
        spark, "row_no bigint, age double, dept string, score double, k bigint", rows
    )


def create_single_column_df(spark, data_type, values):
    return table(spark, f"row_no bigint, x {data_type}", enumerate(values))


def collect_values(df):
    return [row[1] for row in collect_sorted_rows(df)]


def read_export(path):
    return pd.concat(
        [pd.read_csv(part) for part in sorted(Path(path).glob("*.csv"))],
        ignore_index=True,
    )


@pytest.mark.parametrize(
    ("missing", "method", "kept", "ages", "depts"),
    [
        ("auto", "minmax", [0, 1, 2, 5], [0, 0.25, 0.5, 1], [0, 0.5, 0.5, 1]),
        (
            "mean",
            "minmax",
            [0, 1, 2, 4, 5],
            [0, 0.35, 0.5, 0.25, 1],
            [0, 0.5, 0.5, 0.5, 1],
        ),
        ("drop", "standard", [0, 4, 5], [-0.800641, -0.320256, 1.120897], [-1, 0, 1]),
    ],
)
def test_stages_run_in_fixed_order(messy, missing, method, kept, ages, depts):
    cleaned_df = clean(
        messy.repartition(3), CleaningOptions(missing, "label", method)
    ).rows
    assert_rows_equal(
        cleaned_df.drop("score"), zip(kept, ages, depts, [0] * len(kept), strict=True)
    )


@pytest.mark.parametrize(
    "options",
    [
        ("auto", "label", "minmax"),
        ("mean", "onehot", "standard"),
        ("drop", "onehot", "minmax"),
    ],
)
def test_clean_csv_matches_pandas(spark, tmp_path, options):
    rng = random.Random(3)
    choices = {
        "unit.price": [1.5, 2.25, 40, None],
        "shelf, `row`": ["a", "A", "b\nc", None],
        "qty": [1, 2],
        "paid": [True, False],
        "day": ["2026-01-05", "2026-01-06"],
    }
    input_pdf = pd.DataFrame(
        {name: rng.choices(values, k=80) for name, values in choices.items()}
    )
    input_pdf.to_csv(tmp_path / "till.v2.csv", index=False)

    run = clean_csv(
        spark,
        str(tmp_path / "till.v2.csv"),
        str(tmp_path),
        CleaningOptions(*options),
        NOW,
    )

    assert run.export_path == str(
        tmp_path / "cleaned_output/till.v2_cleaned_20260215_093005.csv"
    )
    expected = by_hand.cleaned(
        pd.read_csv(tmp_path / "till.v2.csv"), *options
    ).reset_index(drop=True)
    pd.testing.assert_frame_equal(read_export(run.export_path), expected, atol=1.01e-6)


@pytest.mark.parametrize("missing", ["auto", "drop"])
def test_special_column_names_are_treated_literally(spark, tmp_path, missing):
    # Synthetic headers chosen to collide with SQL syntax and likely temporary column names.
    numeric_cols = ["value", "count", "*", "1", "record_id", "select", "${env:HOME}"]
    string_cols = [
        "position",
        "fields",
        "label",
        "a.*",
        "_code",
        "_label",
        "_copies",
        "_first",
    ]
    input_pdf = pd.DataFrame(
        {
            name: [None, *range(offset, offset + 79)]
            for offset, name in enumerate(numeric_cols)
        }
        | {
            name: [*(f"t{row % (75 - offset)}" for row in range(79)), None]
            for offset, name in enumerate(string_cols)
        }
    )
    input_pdf.to_csv(tmp_path / "names.csv", index=False)

    run = clean_csv(
        spark, str(tmp_path / "names.csv"), str(tmp_path), CleaningOptions(missing)
    )

    expected = by_hand.cleaned(input_pdf, missing).reset_index(drop=True)
    pd.testing.assert_frame_equal(read_export(run.export_path), expected, atol=1.01e-6)


def test_run_logs_each_stage(messy, tmp_path):
    run = clean_table(messy, "messy", str(tmp_path), now=NOW)
    log = {
        entry.pop("stage"): entry
        for entry in map(json.loads, Path(run.log_path).read_text().splitlines())
    }

    assert list(log) == [
        "start",
        "inspect",
        "missing",
        "duplicates",
        "encode",
        "scale",
        "export",
    ]
    assert log["inspect"]["duplicate_rows"] == 1
    assert log["inspect"]["columns"]["dept"] == {
        "role": "categorical",
        "missing": 1,
        "missing_pct": 16.67,
    }
    assert log["missing"].pop("fills") == {"age": 30, "dept": "HR"}
    assert log["missing"] == {"strategy": "auto", "cells_before": 2, "cells_after": 0}
    assert log["duplicates"] == {"rows_before": 6, "rows_after": 4, "removed": 2}
    assert log["encode"]["first_labels"] == {"dept": ["Sales", "HR", "hr"]}
    assert (log["export"]["n_rows"], log["export"]["n_columns"]) == read_export(
        run.export_path
    ).shape


def test_failed_export_is_not_published(spark, tmp_path):
    failing_df = spark.range(5, numPartitions=1).withColumn(
        "x", assert_true(col("id") < 4).cast("string")
    )
    with pytest.raises(PySparkException):
        export_sorted_csv(failing_df, str(tmp_path / "out.csv"), ["id"])
    assert not list(tmp_path.glob("*.csv"))


def test_audit_replaces_previous_audit(spark, messy, tmp_path):
    audit_store = SnapshotStore(spark, str(tmp_path))
    audit_cleaning(messy, "messy", audit_store, now=NOW)
    audit_cleaning(
        messy,
        "messy",
        audit_store,
        CleaningOptions("drop", "onehot", "standard"),
        now=NOW,
    )

    one_hot_cols = ["dept_HR", "dept_Sales", "dept_hr"]
    assert collect_sorted_rows(audit_store.current("run")) == [
        ("messy", NOW, "drop", "onehot", "standard", 6, 4, 3, 6, one_hot_cols)
    ]
    age = audit_store.current("columns").where("column_name = 'age'").first()
    assert (age.missing_after, age.fill_number, age.rows_before, age.rows_after) == (
        0,
        None,
        4,
        3,
    )
    assert (age.scale_mean, age.scale_deviation) == pytest.approx(
        (110 / 3, statistics.stdev([20, 30, 60]))
    )


def test_each_variant_is_written_to_separate_directory(spark, messy, tmp_path):
    for missing, encode, method, n_rows, n_columns, _ in clean_all_variants(
        messy, str(tmp_path)
    ).collect():
        assert pq.read_table(tmp_path / f"{missing}_{encode}_{method}").shape == (
            n_rows,
            n_columns + 1,
        )
    assert len(list(tmp_path.iterdir())) == 12
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


@pytest.mark.parametrize("option", ["missing", "encode", "scale"])
def test_unknown_option_raises(option):
    with pytest.raises(ValueError, match=f"unknown {option} option"):
        CleaningOptions(**{option: "other"})


@pytest.mark.parametrize("encode", ["label", "onehot"])
@pytest.mark.parametrize(
    ("kind", "values", "expected"),
    [("int", [4, 2, 4], [1.0, 0.0]), ("boolean", [True, None, True], [True, None])],
)
def test_cleans_table_without_string_or_numeric_columns(
    spark, kind, values, expected, encode
):
    assert (
        collect_values(
            clean(
                create_single_column_df(spark, kind, values),
                CleaningOptions(encode=encode),
            ).rows
        )
        == expected
    )


def test_integer_column_is_imputed_with_fractional_median(spark):
    df = create_single_column_df(spark, "bigint", [1, 2, 3, 10, None])
    assert collect_values(
        fill_missing(df, compute_fill_values(df, profile_table(df)))
    ) == [1, 2, 3, 10, 2.5]


def test_mean_handles_sum_overflow(spark):
    assert profile_table(
        create_single_column_df(spark, "bigint", [2**62] * 4)
    ).means == {"x": 2.0**62}
    assert profile_table(
        create_single_column_df(spark, "double", [1e308] * 4)
    ).means == {"x": 1e308}


def test_bracketed_medians_are_exact(spark, as_if_large):
    rng = random.Random(4)
    columns = {
        "spread": [rng.lognormvariate(0, 3) for _ in range(4000)],
        "halves": [0.0, 9.0] * 2000,
        "mostly_one": [
            rng.choice([5.0, 5.0, rng.random(), math.inf]) for _ in range(4000)
        ],
        "sparse": [None] * 3997 + [-math.inf, 2.0, 7.0],
    }
    df = table(
        spark,
        ", ".join(f"{name} double" for name in columns),
        zip(*columns.values(), strict=True),
    )
    non_null = {
        name: [value for value in values if value is not None]
        for name, values in columns.items()
    }
    counts = {name: len(values) for name, values in non_null.items()}
    assert exact_medians(df, counts) == {
        name: statistics.median(values) for name, values in non_null.items()
    }


@pytest.mark.parametrize("bracket", [(0.0, 2.0), (3.0, 99.0), (-5.0, -4.0), (2.0, 3.0)])
def test_incorrect_bracket_does_not_change_median(spark, bracket):
    assert medians_from_brackets(
        create_single_column_df(spark, "int", [1, 2, 3, 10]), {"x": 4}, {"x": bracket}
    ) == {"x": 2.5}


@pytest.mark.parametrize(
    ("values", "minmax", "standard"),
    [
        ([0.1, None, 0.1, 0.1], [0.0] * 4, [0.0] * 4),
        ([7.0, math.nan], [0.0, 0.0], [None, None]),
        ([None, math.nan], [None, None], [None, None]),
        ([1.0, math.nan, 2.0, 3.0], [0.0, None, 0.5, 1.0], [-1.0, None, 0.0, 1.0]),
    ],
)
def test_scaling_handles_constant_single_and_missing_values(
    spark, values, minmax, standard
):
    assert (
        collect_values(
            scale(create_single_column_df(spark, "double", values), "minmax")
        )
        == minmax
    )
    assert (
        collect_values(
            scale(create_single_column_df(spark, "double", values), "standard")
        )
        == standard
    )


@pytest.mark.parametrize(
    ("kind", "offset"), [("bigint", 2**62), ("bigint", -(2**63)), ("double", 1e15)]
)
def test_large_offset_does_not_change_stddev_or_scaled_values(spark, kind, offset):
    values = [0, 1, 3, 8, 9, 9, 20]
    shifted_df = create_single_column_df(
        spark, kind, [offset + value for value in values]
    ).repartition(3)
    assert compute_column_stats(shifted_df)["x"].deviation == pytest.approx(
        statistics.stdev(values), rel=1e-12
    )
    for method in ("minmax", "standard"):
        assert_rows_equal(
            scale(shifted_df, method),
            scale(create_single_column_df(spark, kind, values), method).collect(),
        )


@pytest.mark.parametrize(
    ("values", "minmax", "standard"),
    [
        ([-1e308, 0.0, 1e308], [0.0, 0.5, 1.0], [-1.0, 0.0, 1.0]),
        ([1.0, 2.0, 3.0, 1e200], [0.0, 0.0, 0.0, 1.0], [-0.5, -0.5, -0.5, 1.5]),
        ([1e-200, 2e-200, 3e-200], [0.0, 0.5, 1.0], [-1.0, 0.0, 1.0]),
    ],
)
def test_scaling_handles_extreme_doubles(spark, values, minmax, standard):
    df = create_single_column_df(spark, "double", values)
    stats = compute_column_stats(df)["x"]
    expected = statistics.mean(values), statistics.stdev(values)
    assert (stats.mean, stats.deviation) == pytest.approx(expected, rel=1e-9, abs=0)
    assert (
        collect_values(scale(df, "minmax")),
        collect_values(scale(df, "standard")),
    ) == (minmax, standard)


def test_scaling_handles_full_bigint_range(spark):
    assert collect_values(
        scale(create_single_column_df(spark, "bigint", [-(2**63), 0, 2**63 - 1]))
    ) == [0.0, 0.5, 1.0]


@pytest.mark.parametrize("n_labels", [3, 64, 65])
def test_label_encoder_uses_first_seen_order_and_maps_unseen_to_minus_one(
    spark, n_labels
):
    labels = [f"label {i}" for i in reversed(range(n_labels))]
    encoder = LabelEncoder.fit(
        create_single_column_df(
            spark, "string", [None, *labels, labels[-1], labels[-1]]
        )
    )
    new_df = create_single_column_df(spark, "string", [*labels, "unseen", None])
    assert collect_values(encoder.apply(new_df)) == [*range(n_labels), -1, -1]


def test_one_hot_keeps_all_categories_at_high_cardinality(spark):
    categories = [f"{i:05d}" for i in range(10_050)]
    encoder = OneHotEncoder.fit(
        create_single_column_df(spark, "string", reversed(categories))
    )
    sample_df = create_single_column_df(spark, "string", ["10049", None, "00002"])

    assert encoder.flag_names == [f"x_{category}" for category in categories]
    assert [
        (row[1], row[2].find("1"), len(row[2]))
        for row in collect_sorted_rows(encoder.spell_out(sample_df))
    ] == [
        ("x_10049", 10_049, 10_050),
        (None, -1, 10_050),
        ("x_00002", 2, 10_050),
    ]
    active_indices = [
        [i for i, flag in enumerate(row[1:]) if flag]
        for row in collect_sorted_rows(encoder.apply(sample_df))
    ]
    assert active_indices == [[10_049], [], [2]]


def test_one_hot_rejects_column_name_collisions(spark):
    df = create_single_column_df(spark, "string", "a").withColumn("x_a", lit(1))
    with pytest.raises(ValueError, match="x_a"):
        OneHotEncoder.fit(df).apply(df)


def test_smaller_sample_is_prefix_of_larger_sample(messy):
    assert (
        collect_sorted_rows(sample_rows(messy.repartition(4), 2, seed=5))
        == collect_sorted_rows(sample_rows(messy, 99, seed=5))[:2]
    )


def test_synthetic_data_matches_expected_distributions_regardless_of_partitioning(
    spark,
):
    n = 24_200
    rows = collect_sorted_rows(generate_messy_table(spark, n, seed=42))
    with temporary_settings(spark, {"spark.sql.leafNodeDefaultParallelism": 3}):
        assert collect_sorted_rows(generate_messy_table(spark, n, seed=42)) == rows

    _, ages, salaries, departments, educations, scores, years = zip(
        *rows[:n], strict=True
    )
    for values, probabilities in [
        (ages, {None: 1 / 121} | dict.fromkeys(range(18, 60), 120 / 121 / 42)),
        (
            [salary and salary // 10_000 for salary in salaries],
            {None: 1 / 121} | dict.fromkeys(range(2, 10), 15 / 121),
        ),
        (
            departments,
            dict.fromkeys(["HR", "Engineering", "Sales", "Marketing", None], 0.2),
        ),
        (educations, {"Bachelor": 0.5, "Master": 0.25, "PhD": 0.25}),
        ([min(score // 25, 3) for score in scores], dict.fromkeys(range(4), 0.25)),
        (years, dict.fromkeys(range(20), 0.05)),
    ]:
        counts = Counter(values)
        assert counts.keys() == probabilities.keys()
        for value, probability in probabilities.items():
            assert abs(counts[value] - n * probability) < 5 * math.sqrt(
                n * probability * (1 - probability)
            )


def test_demo_table_appends_one_duplicate_per_twelve_rows(spark, sample_dir):
    n = read_table(spark, sample_dir, "staff_records").count()
    rows = collect_sorted_rows(generate_messy(spark, sample_dir))
    duplicates = {row[1:] for row in rows[n:]}
    assert [row[0] for row in rows] == list(range(n + n // 12))
    assert len(duplicates) == n // 12
    assert duplicates <= {row[1:] for row in rows[:n]}


def test_demo_handles_empty_input(spark, empty_dir):
    assert generate_messy(spark, empty_dir).collect() == []
