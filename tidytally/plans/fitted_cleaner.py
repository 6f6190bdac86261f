"""Fitted cleaning parameters, persisted so that the same transformations can be applied to new rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from tidytally.operators.cleaning.encoding import LabelEncoder
from tidytally.operators.cleaning.missing import (
    Fills,
    fill_missing,
    compute_fill_values,
    profile_table,
)
from tidytally.operators.cleaning.roles import ROW_ORDER
from tidytally.operators.cleaning.scaling import (
    ColumnStats,
    apply_scaling,
    compute_column_stats,
)
from tidytally.sources.snapshots import Snapshot


@dataclass(frozen=True)
class FittedCleaner:
    """Median and mode fill values, label encodings and min-max scaling bounds."""

    fills: Fills
    encoder: LabelEncoder
    spreads: dict[str, ColumnStats]

    @classmethod
    def fit(cls, df: DataFrame, order: Sequence[str] = ROW_ORDER) -> FittedCleaner:
        """Fit on a table. Deduplication is skipped because duplicates affect neither label codes nor bounds."""
        profile = profile_table(df, order)
        fill_values = compute_fill_values(df, profile, gaps_only=False)
        imputed_df = fill_missing(df, fill_values)
        encoder = LabelEncoder.fit(imputed_df, order, profile.n_rows)
        return cls(
            fill_values,
            encoder,
            compute_column_stats(encoder.apply(imputed_df, profile.n_rows), order),
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Impute, encode and scale rows. Unseen labels are encoded as -1, and values are not clipped to the bounds."""
        return apply_scaling(
            self.encoder.apply(fill_missing(df, self.fills)), self.spreads
        )

    def save(self, snapshot: Snapshot) -> None:
        """Write the fitted parameters to an uncommitted snapshot."""
        snapshot.write("labels", self.encoder.dictionary)
        snapshot.notes.update(
            fills=dict(self.fills),
            first_labels=self.encoder.first_labels,
            label_bytes=self.encoder.sizes,
            spreads={name: asdict(stats) for name, stats in self.spreads.items()},
        )

    @classmethod
    def load(cls, snapshot: Snapshot) -> FittedCleaner:
        """Load a fitted cleaner from a snapshot written by ``save``."""
        metadata = snapshot.notes
        column_stats = {
            name: ColumnStats(*stats.values())
            for name, stats in metadata["spreads"].items()
        }
        encoder = LabelEncoder(
            snapshot.read("labels"), metadata["first_labels"], metadata["label_bytes"]
        )
        return cls(metadata["fills"], encoder, column_stats)
