"""Test models against NumPy, holdout data and naive baselines."""

from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from tests.awkward_tables import read_rows
from tests.helpers import collect_sorted_rows, table
from tidytally.operators.models import segments
from tidytally.operators.models.categorizer import holdout_accuracy, suggest_categories
from tidytally.operators.models.forecast import forecast_errors, forecast_spend
from tidytally.operators.models.linear import LinearModel
from tidytally.queries import models
from tidytally.queries.models import HELD_OUT_FROM
from tidytally.schemas import CATEGORIES
from tidytally.session import temporary_settings
from tidytally.sources.tables import read_table


def assert_converged(segment_rows, expenses):
    category_totals = defaultdict(lambda: [Decimal(0)] * len(CATEGORIES))
    for ledger_id, _, _, category, _, amount in expenses:
        if category in CATEGORIES and (amount or 0) > 0:
            category_totals[ledger_id][CATEGORIES.index(category)] += amount
    ledger_ids, assignments, assigned_distances = map(
        np.array, zip(*segment_rows, strict=True)
    )
    assert list(ledger_ids) == sorted(category_totals)

    profiles = np.array(
        [
            [
                float(total / sum(category_totals[ledger_id]))
                for total in category_totals[ledger_id]
            ]
            for ledger_id in ledger_ids
        ]
    )
    n_segments = min(5, len(np.unique(profiles, axis=0)))
    assert list(dict.fromkeys(assignments)) == list(range(n_segments))
    centroids = np.array(
        [profiles[assignments == segment].mean(axis=0) for segment in range(n_segments)]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert assigned_distances == pytest.approx(
        distances[np.arange(len(ledger_ids)), assignments], abs=1e-9
    )
    assert (assigned_distances - distances.min(axis=1)).max() <= 0.001


def test_segments_converge_and_do_not_depend_on_partitioning(spark, larger_sample_dir):
    actual = collect_sorted_rows(models.spending_segments(spark, larger_sample_dir))
    assert_converged(actual, read_rows(larger_sample_dir, "expenses"))
    assert (
        collect_sorted_rows(
            segments.spending_segments(
                read_table(spark, larger_sample_dir, "expenses").repartition(5)
            )
        )
        == actual
    )


def test_segment_iterations_use_multiple_partitions(spark, sample_dir, monkeypatch):
    expected = collect_sorted_rows(models.spending_segments(spark, sample_dir))
    original_iterate = segments._iterate
    partition_counts = []

    def spy_iterate(profiles, *args):
        partition_counts.append(profiles.rdd.getNumPartitions())
        return original_iterate(profiles, *args)

    monkeypatch.setattr(segments, "_iterate", spy_iterate)
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert (
            collect_sorted_rows(models.spending_segments(spark, sample_dir)) == expected
        )
    assert min(partition_counts) > 1


def test_segment_count_is_capped_by_distinct_profiles(spark):
    rows = [
        (ledger_id, 1, None, "Food", None, Decimal("0.10") * ledger_id)
        for ledger_id in range(1, 9)
    ]
    rows += [
        (ledger_id, 2, None, "Books", None, Decimal("0.20") * ledger_id)
        for ledger_id in (2, 3, 7)
    ]
    assert_converged(
        collect_sorted_rows(segments.spending_segments(table(spark, "expenses", rows))),
        rows,
    )


def test_suggestions_outperform_most_frequent_category_per_description(
    spark, larger_sample_dir
):
    expenses = set(read_rows(larger_sample_dir, "expenses"))
    labelled = {row for row in expenses if row[3] in CATEGORIES}
    training = {row for row in labelled if row[2] and row[2] < HELD_OUT_FROM}
    category_counts = defaultdict(Counter)
    for *_, category, description, _ in training:
        category_counts[None][category] += 1
        category_counts[description][category] += description is not None

    def predict_baseline(description):
        counts = category_counts.get(description, category_counts[None])
        return min(counts, key=lambda category: (-counts[category], category))

    suggestions = models.category_from_description(spark, larger_sample_dir)

    assert sorted(row[:2] for row in suggestions.collect()) == sorted(
        row[:2] for row in expenses
    )
    assert {row[:2] for row in suggestions.where("in_training").collect()} == {
        row[:2] for row in training
    }
    n_holdout, accuracy = holdout_accuracy(suggestions).first()
    assert n_holdout == len(labelled - training)
    assert accuracy > np.mean(
        [predict_baseline(row[4]) == row[3] for row in labelled - training]
    )


def test_holdout_labels_do_not_leak_into_suggestions(spark, data_dir):
    expenses = read_table(spark, data_dir, "expenses")
    masked_df = expenses.withColumn(
        "category", when(col("expense_date") < HELD_OUT_FROM, col("category"))
    )
    original_rows, masked_rows = (
        collect_sorted_rows(suggest_categories(df, HELD_OUT_FROM).drop("category"))
        for df in (expenses, masked_df)
    )
    assert original_rows == masked_rows
    assert {row[-1] for row in original_rows} <= set(CATEGORIES)


def test_suggestions_classify_unseen_descriptions_by_tokens_and_default_to_other_if_untrained(
    spark,
):
    training_date = date(2025, 1, 1)
    amount = Decimal(5)
    rows = [
        (1, 1, training_date, "Transport", "Tram ticket", amount),
        (1, 2, training_date, "Food", "Coffee", amount),
        (1, 3, training_date, "Food", "Coffee", amount),
        (1, 4, None, None, "a" * 9000 + " TRAM #77", None),
        (1, 5, None, None, None, None),
    ]

    def predict_categories(training_cutoff):
        return [
            row[-1]
            for row in collect_sorted_rows(
                suggest_categories(table(spark, "expenses", rows), training_cutoff)
            )
        ]

    assert predict_categories(HELD_OUT_FROM) == [
        "Transport",
        "Food",
        "Food",
        "Transport",
        "Food",
    ]
    assert predict_categories(training_date) == ["Other"] * 5


def test_forecast_outperforms_naive_baselines(spark, larger_sample_dir):
    errors = forecast_errors(models.spend_forecast(spark, larger_sample_dir)).first()
    assert errors.forecast_error <= 0.95 * min(
        errors.last_month_error, errors.zero_error
    )


def test_forecast_tracks_growth_and_ignores_outliers(spark):
    growing = [
        (1, date(2025, month, 1), 1)
        for month in range(7, 13)
        for _ in range(500 * (month - 6))
    ]
    steady_with_outlier = [
        (2, date(2025, month, 1), 1000 if month == 12 else 10) for month in range(7, 13)
    ]
    rows = [
        (ledger_id, expense_id, day, "Food", None, Decimal(amount))
        for expense_id, (ledger_id, day, amount) in enumerate(
            growing + steady_with_outlier
        )
    ]
    budgets = table(
        spark, "budgets", [(ledger_id, "Food", None) for ledger_id in (1, 2, 3)]
    )

    forecasts = collect_sorted_rows(
        forecast_spend(table(spark, "expenses", rows), budgets, HELD_OUT_FROM)
    )

    assert [row[-1] for row in forecasts] == pytest.approx([3000, 10, 0], rel=0.01)


def test_forecast_ignores_holdout_rows_and_reports_exact_totals(spark, awkward_dir):
    totals = Counter()
    for ledger_id, _, day, category, _, amount in read_rows(awkward_dir, "expenses"):
        totals[ledger_id, category, day and f"{day:%Y-%m}"] += amount or 0
    keys = sorted(row[:2] for row in read_rows(awkward_dir, "budgets"))
    training_df = read_table(spark, awkward_dir, "expenses").where(
        col("expense_date") < HELD_OUT_FROM
    )

    actual = collect_sorted_rows(models.spend_forecast(spark, awkward_dir))
    without_holdout = collect_sorted_rows(
        forecast_spend(
            training_df, read_table(spark, awkward_dir, "budgets"), HELD_OUT_FROM
        )
    )

    assert [row[:4] for row in actual] == [
        (*key, totals[*key, "2025-12"], totals[*key, "2026-01"]) for key in keys
    ]
    assert [row[4] for row in actual] == [row[4] for row in without_holdout]
    assert min(row[4] for row in actual) >= 0


def test_fitted_salaries_match_numpy(spark, data_dir):
    staff = (
        pd.read_parquet(f"{data_dir}/staff_records.parquet")
        .set_index("row_no")
        .sort_index()
    )
    staff = staff.dropna().drop_duplicates()
    design_matrix = (
        pd.get_dummies(staff.drop(columns="salary")).assign(intercept=1).to_numpy(float)
    )
    expected = (
        design_matrix @ np.linalg.lstsq(design_matrix, staff.salary, rcond=None)[0]
    )

    row_nos, salaries, fitted = zip(
        *collect_sorted_rows(models.salary_model(spark, data_dir)), strict=True
    )

    assert (list(row_nos), list(salaries)) == (list(staff.index), list(staff.salary))
    assert fitted == pytest.approx(expected, rel=1e-9)


def test_linear_model_fits_collinear_and_constant_features_exactly(spark):
    rows = [
        (x, float(x), 2e6 * x, 4.0, "ab"[x % 2], 3.0 * x + 10 * (x % 2) + 1)
        for x in range(6)
    ]
    df = table(
        spark,
        "row_no bigint, x double, scaled_x double, constant double, kind string, y double",
        rows,
    )
    model = LinearModel.fit(df, "y")
    fitted = dict(model.predict(df, "fitted").select("row_no", "fitted").collect())
    assert fitted == pytest.approx({row[0]: row[-1] for row in rows})
    assert model.coefficients().count() == 5


def test_linear_model_fits_high_cardinality_feature_without_collecting(spark):
    """Fit 210,000 groups of two rows each, with noise orthogonal to every feature."""
    group = expr("id div 2")
    index_in_group = col("id") % 2
    x = index_in_group * 1.0
    noise = (2 * index_in_group - 1) * (2 * (group % 2) - 1)
    expected = 3 * x + group % 97
    columns = {
        "row_no": col("id"),
        "kind": group.cast("string"),
        "x": x,
        "y": expected + noise,
    }
    df = spark.range(420_000).withColumns(columns)

    model = LinearModel.fit(df.drop("id"), "y")

    assert model.effects.count() == 210_000
    assert (
        model.predict(df, "fitted")
        .agg(F.max(F.abs(col("fitted") - expected)))
        .first()[0]
        < 1e-8
    )


def test_linear_model_rejects_infinite_inputs(spark):
    with pytest.raises(ValueError, match="infinite"):
        LinearModel.fit(
            table(
                spark,
                "row_no bigint, x double, y double",
                [(0, np.inf, 1.0), (1, 1.0, 2.0)],
            ),
            "y",
        )


@pytest.mark.parametrize(
    "query",
    [
        models.spending_segments,
        models.category_from_description,
        models.spend_forecast,
        models.salary_model,
    ],
)
def test_empty_tables_return_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
