"""Streaming data cleaning and profiling. Redelivered rows are exact duplicates, including the row number."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date

from tidytally.functions.columns import quoted
from tidytally.functions.rounding import percentage
from tidytally.operators.cleaning.inspection import gaps_by_group
from tidytally.operators.cleaning.roles import nan_to_null
from tidytally.plans.fitted_cleaner import FittedCleaner
from tidytally.sources.scratch import stage
from tidytally.sources.snapshots import SnapshotStore
from tidytally.sources.tables import create_local_table
from tidytally.streaming.feeds import Feed, deduplicate_stream
from tidytally.streaming.job import LiveTable, StreamJob


class FirstOccurrences(StreamJob):
    """Deduplicates a feed on ``columns``, keeping the first row. The feed must be ordered by ``row_col``."""

    def __init__(
        self, feed: Feed, columns: Sequence[str], folder: str, row_col: str = "row_no"
    ) -> None:
        deduped_df = deduplicate_stream(
            nan_to_null(feed.stream()), columns, F.min(quoted(row_col)).alias(row_col)
        )
        deduped_df = deduped_df.select(quoted(row_col), *map(quoted, columns))
        super().__init__(deduped_df, folder, {"rows": LiveTable(deduped_df.schema)})

    def changes(
        self, batch_df: DataFrame, notes: dict[str, Any]
    ) -> Mapping[str, DataFrame]:
        return {"rows": batch_df}

    def result(self) -> DataFrame:
        return self.table("rows")


class CleanedArrivals(StreamJob):
    """Deduplicates and cleans a feed using imputation values, labels and bounds fitted on ``training_df``.

    The cleaner is fitted and saved on the first run only; a resumed job loads the saved one.
    """

    def __init__(
        self, feed: Feed, training_df: DataFrame, folder: str, row_col: str = "row_no"
    ) -> None:
        cleaner_snapshot = SnapshotStore(feed.spark, f"{folder}/cleaner").commit(
            "fit",
            lambda snapshot: FittedCleaner.fit(training_df, [row_col]).save(snapshot),
        )
        self._cleaner = FittedCleaner.load(cleaner_snapshot)
        deduped_df = deduplicate_stream(feed.stream(), training_df.columns)
        schema = self._cleaner.apply(
            create_local_table(feed.spark, [], deduped_df.schema)
        ).schema
        super().__init__(deduped_df, folder, {"rows": LiveTable(schema)})

    def changes(
        self, batch_df: DataFrame, notes: dict[str, Any]
    ) -> Mapping[str, DataFrame]:
        return {
            "rows": self._cleaner.apply(
                stage(batch_df, self.spark)
                if self._cleaner.encoder.needs_joins
                else batch_df
            )
        }

    def result(self) -> DataFrame:
        return self.table("rows")


class MissingProfile(StreamJob):
    """Counts rows and missing values per column and date of ``time_col``. Late rows count toward their event date."""

    def __init__(
        self,
        feed: Feed,
        columns: Sequence[str],
        folder: str,
        time_col: str = "recorded_at",
    ) -> None:
        self._columns = columns
        dated_df = (
            feed.stream()
            .withColumn("recorded_on", to_date(quoted(time_col)))
            .drop(time_col)
        )
        counts_table = LiveTable(
            "recorded_on date, column_name string, n_rows bigint, n_missing bigint",
            self._added_up,
        )
        super().__init__(
            deduplicate_stream(dated_df, dated_df.columns),
            folder,
            {"daily_gaps": counts_table},
        )

    def changes(
        self, batch_df: DataFrame, notes: dict[str, Any]
    ) -> Mapping[str, DataFrame]:
        return {"daily_gaps": gaps_by_group(batch_df, "recorded_on", self._columns)}

    def result(self) -> DataFrame:
        return self.table("daily_gaps").withColumn(
            "missing_pct", percentage(col("n_missing"), col("n_rows"))
        )

    @staticmethod
    def _added_up(counts_df: DataFrame) -> DataFrame:
        sum_exprs = [F.sum(name).alias(name) for name in ("n_rows", "n_missing")]
        return counts_df.groupBy("recorded_on", "column_name").agg(*sum_exprs)
