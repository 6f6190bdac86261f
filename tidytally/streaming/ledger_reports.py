"""Streaming ledger reports. No watermark is set, so late expenses always count toward the month they occurred in."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, hour, lit, max_by, to_date

from tidytally.functions.dates import format_month
from tidytally.operators.ledger.budget_reports import budgeted_totals
from tidytally.operators.ledger.reports import top_expenses
from tidytally.operators.ledger.requests import validate_entries
from tidytally.operators.ledger.totals import monthly_totals
from tidytally.schemas import BUDGET_KEY, MONTH_KEY
from tidytally.streaming.feeds import Feed, deduplicate_stream
from tidytally.streaming.job import LiveTable, StreamJob


class MonthlyTotals(StreamJob):
    """Maintains the expense total and row count per ledger, month and category."""

    def __init__(self, expenses: Feed, folder: str) -> None:
        totals_df = monthly_totals(expenses.stream())
        super().__init__(
            totals_df,
            folder,
            {"totals": LiveTable(totals_df.schema, _get_latest_totals)},
        )

    def changes(
        self, batch_df: DataFrame, notes: dict[str, Any]
    ) -> Mapping[str, DataFrame]:
        return {"totals": batch_df}

    def result(self) -> DataFrame:
        return self.table("totals").withColumn("month", format_month())


class BudgetAlerts(StreamJob):
    """Maintains an alert for each month in which a budget exceeds its limit. A refund can retract an alert."""

    def __init__(self, expenses: Feed, budgets: DataFrame, folder: str) -> None:
        self._budgets = budgets
        totals_df = monthly_totals(expenses.stream())
        alerts_table = LiveTable(
            budgeted_totals(totals_df, budgets).schema,
            _get_latest_totals,
            keep="over_by > 0",
        )
        super().__init__(totals_df, folder, {"alerts": alerts_table})

    def changes(
        self, batch_df: DataFrame, notes: dict[str, Any]
    ) -> Mapping[str, DataFrame]:
        return {"alerts": budgeted_totals(batch_df, self._budgets)}

    def result(self) -> DataFrame:
        return self.table("alerts").select(
            *BUDGET_KEY,
            format_month().alias("month"),
            "monthly_limit",
            col("total").alias("spent"),
            "over_by",
        )


class TopExpenses(StreamJob):
    """Maintains each ledger's five largest expenses by merging the top five from each batch."""

    def __init__(self, expenses: Feed, folder: str) -> None:
        stream_df = expenses.stream()
        super().__init__(
            stream_df,
            folder,
            {"top_expenses": LiveTable(top_expenses(stream_df).schema, top_expenses)},
        )

    def changes(
        self, batch_df: DataFrame, notes: dict[str, Any]
    ) -> Mapping[str, DataFrame]:
        return {"top_expenses": top_expenses(batch_df)}

    def result(self) -> DataFrame:
        return self.table("top_expenses")


class EntryOutcomes(StreamJob):
    """Counts raw entries per clock hour and validation outcome (accepted, or the rejection reason)."""

    _KEY = ("entered_on", "entered_hour", "outcome")

    def __init__(self, entry_feed: Feed, folder: str) -> None:
        outcomes_df = validate_entries(entry_feed.stream()).select(
            "seq",
            to_date("entered_at").alias("entered_on"),
            hour("entered_at").alias("entered_hour"),
            coalesce("reject_reason", lit("accepted")).alias("outcome"),
        )
        counts_table = LiveTable(
            "entered_on date, entered_hour int, outcome string, n_entries bigint",
            lambda df: df.groupBy(*self._KEY).agg(
                F.sum("n_entries").alias("n_entries")
            ),
        )
        super().__init__(
            deduplicate_stream(outcomes_df, outcomes_df.columns),
            folder,
            {"hourly_counts": counts_table},
        )

    def changes(
        self, batch_df: DataFrame, notes: dict[str, Any]
    ) -> Mapping[str, DataFrame]:
        return {
            "hourly_counts": batch_df.groupBy(*self._KEY).agg(
                count("*").alias("n_entries")
            )
        }

    def result(self) -> DataFrame:
        return self.table("hourly_counts")


def _get_latest_totals(versions: DataFrame) -> DataFrame:
    """Return the latest version of each total: the one with the highest row count, since counts only increase."""
    value_columns = [name for name in versions.columns if name not in MONTH_KEY]
    return versions.groupBy(MONTH_KEY).agg(
        *[max_by(name, "n_expenses").alias(name) for name in value_columns]
    )
