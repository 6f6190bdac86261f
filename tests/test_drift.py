"""Tests for data drift between a feed and the baseline table used to fit the cleaning pipeline."""

import math

import pandas as pd

from tests.helpers import assert_rows_equal, table
from tidytally.operators.cleaning.drift import drift_report
from tidytally.queries.cleaning_steps import feed_drift_report


def test_drift_report_matches_known_values(spark):
    schema = (
        "row_no bigint, x double, big bigint, kind string, late double, never string"
    )
    baseline = [
        (0, 1.0, 2**62, "a", None, None),
        (1, 3.0, 2**62, "", math.nan, None),
        (2, None, 2**62, "a", None, None),
    ]
    feed = [(0, 0.5, 2**62 + 1, "A", 1.0, None), (1, 3.0, 2**62, "a", 2.0, None)]
    assert_rows_equal(
        drift_report(table(spark, schema, baseline), table(spark, schema, feed)),
        [
            ("x", 1 / 3, 0, 1, 0.5),
            ("big", 0, 0, 1, 0.5),
            ("kind", 0, 0, 1, (1 / 6 + 1 / 3 + 1 / 2) / 2),
            ("late", 1, 0, 2, None),
            ("never", 1, 1, 0, None),
        ],
    )


def test_drift_report_matches_pandas(spark, data_dir):
    baseline_pdf = pd.read_parquet(f"{data_dir}/staff_records.parquet").drop(
        columns="row_no"
    )
    feed_pdf = pd.read_parquet(f"{data_dir}/staff_arrivals.parquet").drop_duplicates(
        "row_no"
    )
    expected = []
    for name in baseline_pdf:
        baseline = baseline_pdf[name].dropna()
        feed = feed_pdf[name].dropna()
        freq_diffs = baseline.value_counts(normalize=True).sub(
            feed.value_counts(normalize=True), fill_value=0
        )
        if baseline.dtype == object:
            metrics = (~feed.isin(baseline)).sum(), freq_diffs.abs().sum() / 2
        else:
            metrics = (
                ~feed.between(baseline.min(), baseline.max())
            ).sum(), freq_diffs.sort_index().cumsum().abs().max()
        expected.append(
            (
                name,
                baseline_pdf[name].isna().mean(),
                feed_pdf[name].isna().mean(),
                *metrics,
            )
        )
    assert_rows_equal(feed_drift_report(spark, data_dir), expected)


def test_empty_tables_have_no_drift(spark, empty_dir):
    assert {
        tuple(row[1:]) for row in feed_drift_report(spark, empty_dir).collect()
    } == {(0.0, 0.0, 0, None)}
