"""Models fitted on the ledgers and on the staff records."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tidytally.operators.cleaning.duplicates import remove_duplicates
from tidytally.operators.cleaning.missing import drop_missing
from tidytally.operators.models import segments
from tidytally.operators.models.categorizer import holdout_accuracy, suggest_categories
from tidytally.operators.models.forecast import forecast_errors, forecast_spend
from tidytally.operators.models.linear import LinearModel
from tidytally.plans.run_log import RunLog
from tidytally.sources.scratch import make_scratch_path, stage
from tidytally.sources.tables import read_or_empty, read_table

# The last complete month in the tables, held out for evaluation. Models are trained on earlier data.
HELD_OUT_FROM = date(2026, 1, 1)


def spending_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the ledgers into five segments with similar spending patterns."""
    return segments.spending_segments(read_or_empty(spark, data_dir, "expenses"))


def category_from_description(
    spark: SparkSession, data_dir: str, learn_before: date = HELD_OUT_FROM
) -> DataFrame:
    """Predict a category for each expense and report accuracy on the holdout set."""
    suggestions = stage(
        suggest_categories(read_or_empty(spark, data_dir, "expenses"), learn_before)
    )
    _save_model_report("categorizer", holdout_accuracy(suggestions))
    return suggestions


def spend_forecast(
    spark: SparkSession, data_dir: str, month: date = HELD_OUT_FROM
) -> DataFrame:
    """Forecast each budget's spending for ``month`` and report errors for the model and two naive baselines."""
    expenses = read_or_empty(spark, data_dir, "expenses")
    budgets = read_or_empty(spark, data_dir, "budgets")
    forecasts = stage(forecast_spend(expenses, budgets, month))
    _save_model_report("forecast", forecast_errors(forecasts))
    return forecasts


def salary_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict salaries for complete, deduplicated staff records by least squares and save the coefficients."""
    staff = stage(
        remove_duplicates(drop_missing(read_table(spark, data_dir, "staff_records")))
    )
    model = LinearModel.fit(staff, "salary")
    model.coefficients().write.parquet(make_scratch_path(spark, "coefficients"))
    return model.predict(staff, "predicted_salary").select(
        "row_no", "salary", "predicted_salary"
    )


def _save_model_report(model_name: str, metrics: DataFrame) -> None:
    spark, log = metrics.sparkSession, RunLog()
    log.record(model_name, **metrics.first().asDict())
    log.save(spark, f"{make_scratch_path(spark, model_name)}/report.log")
