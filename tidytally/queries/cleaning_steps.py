"""Individual cleaning and profiling steps on the wide ``survey_answers`` and narrow ``staff_records`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws

from tidytally.functions.columns import column
from tidytally.operators.cleaning import (
    drift,
    duplicates,
    encoding,
    inspection,
    missing,
    sampling,
    scaling,
)
from tidytally.operators.cleaning.roles import NUMERIC, columns_with_role, nan_to_null
from tidytally.plans.cleaning import deduplicate, handle_missing
from tidytally.plans.run_log import RunLog
from tidytally.session import with_case_sensitive_session
from tidytally.sources.scratch import make_scratch_path, stage
from tidytally.sources.tables import read_table

# Multiple-choice answers have low cardinality, so they suit one-hot encoding.
CHOICE_COLUMNS = ("campus", "course", "housing", "pay_method")


def inspect_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each column's missing values and role, along with the table size and duplicate count."""
    return inspection.inspect(_read_survey_answers(spark, data_dir))


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows for each combination of columns with missing values."""
    return inspection.missing_patterns(_read_survey_answers(spark, data_dir))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of each text column."""
    return inspection.approx_cardinalities(_read_survey_answers(spark, data_dir))


def approx_fill_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median of each numeric column, within a small rank error."""
    return inspection.approx_medians(_read_survey_answers(spark, data_dir))


def fill_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact median, mean or mode that would be used to impute each column."""
    return missing.fill_statistics(_read_survey_answers(spark, data_dir))


def impute_median_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values with the median for numeric columns and the mode for text columns."""
    return _cast_numeric_to_double(
        _apply_missing_strategy(_read_survey_answers(spark, data_dir), "auto")
    )


def impute_mean_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values with the mean for numeric columns and the mode for text columns."""
    return _cast_numeric_to_double(
        _apply_missing_strategy(_read_survey_answers(spark, data_dir), "mean")
    )


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop staff records that have any missing value."""
    return _apply_missing_strategy(_read_staff_records(spark, data_dir), "drop")


def remove_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate rows, keeping the first occurrence, and reindex from 0."""
    answers = _read_survey_answers(spark, data_dir)
    log = RunLog()
    deduped_df, n_rows = deduplicate(answers, answers.count(), log)
    _save(spark, log)
    return duplicates.add_row_index(deduped_df, "new_row_no", rows=n_rows)


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups of staff records that default cleaning treats as duplicates."""
    staff = _read_staff_records(spark, data_dir)
    return duplicates.duplicate_groups(
        staff, missing.compute_fill_values(staff, missing.profile_table(staff))
    )


def label_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label-to-code mapping for decoding label-encoded columns."""
    return encoding.build_label_dictionary(_read_survey_answers(spark, data_dir))


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode the text columns, assigning codes in order of first appearance."""
    answers = nan_to_null(_read_survey_answers(spark, data_dir))
    return encoding.LabelEncoder.fit(answers).apply(answers)


def onehot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the choice columns as a wide one-hot table and return each row's flags as strings."""
    choices = _read_survey_answers(spark, data_dir).select("row_no", *CHOICE_COLUMNS)
    encoder = encoding.OneHotEncoder.fit(choices)
    encoder.apply(with_case_sensitive_session(choices)).write.parquet(
        make_scratch_path(spark, "flags")
    )
    true_flags = concat_ws("|", *[f"{name}_flag" for name in CHOICE_COLUMNS])
    return encoder.spell_out(choices).select(
        "row_no", "flag_bits", true_flags.alias("true_flags")
    )


def scale_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min, max, mean and sample standard deviation of each numeric column."""
    return scaling.scale_statistics(_read_survey_answers(spark, data_dir))


def scale_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the numeric columns to the range [0, 1]."""
    return scaling.scale(_read_survey_answers(spark, data_dir), "minmax")


def scale_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the numeric columns to z-scores."""
    return scaling.scale(_read_survey_answers(spark, data_dir), "standard")


def sample_rows(
    spark: SparkSession, data_dir: str, n: int = 10, seed: int = 1
) -> DataFrame:
    """Return a reproducible sample of exactly ``n`` staff records."""
    return sampling.sample_rows(_read_staff_records(spark, data_dir), n, seed)


def inject_duplicates(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """Return the staff records with one twelfth of the rows duplicated."""
    return sampling.inject_duplicates(_read_staff_records(spark, data_dir), seed)


def feed_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data drift between ``staff_arrivals`` and the staff records that cleaning was fitted on."""
    staff = _read_staff_records(spark, data_dir)
    arrivals = read_table(spark, data_dir, "staff_arrivals").select(staff.columns)
    return drift.drift_report(staff, stage(arrivals.distinct()))


def _read_survey_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "survey_answers")


def _read_staff_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staff_records")


def _apply_missing_strategy(df: DataFrame, strategy: str) -> DataFrame:
    log = RunLog()
    handled_df, _ = handle_missing(df, strategy, log)
    _save(df.sparkSession, log)
    return handled_df


def _cast_numeric_to_double(df: DataFrame) -> DataFrame:
    """Cast numeric columns to double so the output schema does not depend on which columns were imputed."""
    return df.withColumns(
        {name: column(name).cast("double") for name in columns_with_role(df, NUMERIC)}
    )


def _save(spark: SparkSession, log: RunLog) -> None:
    log.save(spark, f"{make_scratch_path(spark, 'step')}/report.log")
