"""Tests that sketch estimates stay within their documented error bounds of exact counts and ranks."""

import math
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal

import pandas as pd
import pytest

from tests.awkward_tables import read_rows
from tests.helpers import collect_sorted_rows, table
from tidytally.operators.cleaning.inspection import approx_cardinalities, approx_medians
from tidytally.operators.ledger.estimates import QUANTILES, spend_quantiles
from tidytally.queries import cleaning_steps, ledger_reports


@pytest.fixture(params=["larger_sample_dir", "awkward_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_quantile(estimate, values, quantile, rank_error):
    assert estimate in values
    assert sum(value < estimate for value in values) <= math.ceil(
        (quantile + rank_error) * len(values)
    )
    assert sum(value > estimate for value in values) <= math.ceil(
        (1 - quantile + rank_error) * len(values)
    )


def test_approx_medians_are_within_rank_error_bound(spark, folder):
    answers_pdf = pd.read_parquet(f"{folder}/survey_answers.parquet")
    estimates = cleaning_steps.approx_fill_medians(spark, folder).collect()
    assert [row.column_name for row in estimates] == list(
        answers_pdf.select_dtypes("number")
    )[1:]
    for name, n_present, median in estimates:
        values = answers_pdf[name].dropna().tolist()
        assert n_present == len(values)
        if values:
            assert_quantile(median, values, 0.5, 0.001)
        else:
            assert median is None


def test_approx_cardinalities_are_within_five_percent(spark, folder):
    answers_pdf = pd.read_parquet(f"{folder}/survey_answers.parquet")
    estimates = cleaning_steps.approx_column_cardinality(spark, folder).collect()
    assert len(estimates) == 8
    for name, n_present, n_distinct in estimates:
        assert n_present == answers_pdf[name].count()
        assert n_distinct == pytest.approx(answers_pdf[name].nunique(), rel=0.05)


def test_table_without_supported_columns_returns_no_estimates(spark):
    boolean_df = table(spark, "row_no bigint, flag boolean", [(1, True)])
    assert (
        approx_medians(boolean_df).collect()
        == approx_cardinalities(boolean_df).collect()
        == []
    )


def test_finds_all_frequent_descriptions_within_count_error_bound(spark, folder):
    counts = defaultdict(Counter)
    for *_, category, description, _ in read_rows(folder, "expenses"):
        if category is not None and description not in (None, "", "N/A"):
            counts[category][description] += 1

    estimates = ledger_reports.approx_frequent_descriptions(spark, folder).collect()

    frequent = {
        (name, text)
        for name, freqs in counts.items()
        for text in freqs
        if freqs[text] >= 0.01 * freqs.total()
    }
    assert frequent <= {row[:2] for row in estimates}
    for category, description, estimate, category_rows in estimates:
        assert category_rows == counts[category].total()
        assert counts[category][description] >= 0.008 * category_rows
        assert abs(estimate - counts[category][description]) <= 0.002 * category_rows


def test_spend_quantiles_are_within_rank_error_bound(spark, folder):
    amounts = defaultdict(list)
    for _, _, expense_date, category, _, amount in read_rows(folder, "expenses"):
        if None not in (expense_date, category, amount):
            amounts[f"{expense_date:%Y-%m}", category].append(amount)

    estimates = ledger_reports.approx_spend_quantiles(spark, folder).collect()

    assert sorted(row[:3] for row in estimates) == sorted(
        (*group, len(values)) for group, values in amounts.items()
    )
    for row in estimates:
        for name, quantile in QUANTILES.items():
            assert_quantile(row[name], amounts[row[:2]], quantile, 0.005)


def test_spend_quantiles_preserve_decimal_precision(spark):
    max_amount = Decimal("9999999999999999.99")
    expenses_df = table(
        spark, "expenses", [(1, 1, date(2026, 1, 1), "Food", None, max_amount)]
    )
    assert collect_sorted_rows(spend_quantiles(expenses_df)) == [
        ("2026-01", "Food", 1, max_amount, max_amount, max_amount)
    ]
