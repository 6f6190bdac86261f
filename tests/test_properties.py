"""Test cleaning invariants that should hold for any input."""

import pytest

from tests.helpers import assert_rows_equal
from tidytally.operators.cleaning.duplicates import remove_duplicates
from tidytally.operators.cleaning.encoding import build_label_dictionary
from tidytally.operators.cleaning.missing import (
    drop_missing,
    fill_missing,
    compute_fill_values,
    profile_table,
)
from tidytally.operators.cleaning.sampling import inject_duplicates
from tidytally.operators.cleaning.scaling import scale
from tidytally.plans.cleaning import clean
from tidytally.sources.tables import read_table


@pytest.fixture
def staff(spark, awkward_dir):
    return read_table(spark, awkward_dir, "staff_records")


def impute(df):
    return fill_missing(df, compute_fill_values(df, profile_table(df)))


@pytest.mark.parametrize("step", [impute, drop_missing, remove_duplicates, scale])
def test_cleaning_step_is_idempotent(staff, step):
    transformed_df = staff.transform(step)
    assert_rows_equal(transformed_df.transform(step), transformed_df.collect())


def test_deduplication_removes_injected_duplicates(staff):
    assert_rows_equal(
        remove_duplicates(inject_duplicates(staff, seed=9).drop("copy_of")),
        remove_duplicates(staff).collect(),
    )


def test_label_codes_are_stable_when_rows_are_appended(staff):
    def collect_label_codes(df):
        return set(
            build_label_dictionary(df).select("column_name", "label", "code").collect()
        )

    assert collect_label_codes(staff.filter("row_no < 6")) < collect_label_codes(staff)


def test_cleaning_does_not_depend_on_partitioning(staff):
    assert_rows_equal(clean(staff.repartition(7)).rows, clean(staff).rows.collect())
