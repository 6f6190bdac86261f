"""Table cleaning pipeline: handle missing values, deduplicate, encode categorical columns, scale numeric ones.

The order matters and is fixed. Duplicates affect the imputed values, imputation can create
duplicates, and scaling runs on the deduplicated rows, including label-encoded columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from tidytally.concurrency import run_concurrently
from tidytally.operators.cleaning.duplicates import remove_duplicates
from tidytally.operators.cleaning.encoding import LabelEncoder, OneHotEncoder
from tidytally.operators.cleaning.missing import (
    FILL_STRATEGIES,
    Fills,
    TableProfile,
    drop_missing,
    fill_missing,
    compute_fill_values,
    profile_table,
)
from tidytally.operators.cleaning.roles import ROW_ORDER
from tidytally.operators.cleaning.scaling import (
    SCALE_METHODS,
    ColumnStats,
    apply_scaling,
    compute_column_stats,
)
from tidytally.plans.run_log import RunLog
from tidytally.sources.scratch import stage, stage_with_count

MISSING_STRATEGIES = (*FILL_STRATEGIES, "drop")
ENCODE_METHODS = ("label", "onehot")

# Reporting limits for a run: labels per column, and indicator column names in total.
MAX_LABELS_SHOWN = 5
MAX_INDICATORS_SHOWN = 10


@dataclass(frozen=True)
class CleaningOptions:
    """Missing-value, encoding and scaling options for a cleaning run. Unknown values raise ``ValueError``."""

    missing: str = "auto"
    encode: str = "label"
    scale: str = "minmax"

    def __post_init__(self) -> None:
        choices = {
            "missing": MISSING_STRATEGIES,
            "encode": ENCODE_METHODS,
            "scale": SCALE_METHODS,
        }
        for option, value in asdict(self).items():
            if value not in choices[option]:
                raise ValueError(
                    f"unknown {option} option {value!r}; choose from {choices[option]}"
                )


DEFAULT_OPTIONS = CleaningOptions()


@dataclass(frozen=True)
class EncodedTable:
    """A deduplicated table with its fitted encoding and the column statistics needed for either scaling method."""

    numbers: DataFrame
    spreads: dict[str, ColumnStats]
    first_labels: dict[str, list[str]]
    flags: OneHotEncoder | None = None

    def scaled(self, method: str) -> DataFrame:
        """Return the scaled table. One-hot indicators are not scaled, so they are added last and never staged."""
        scaled_df = apply_scaling(self.numbers, self.spreads, method)
        return scaled_df if self.flags is None else self.flags.apply(scaled_df)

    def spelled_out(self, method: str) -> DataFrame:
        """Return the scaled table with any one-hot indicators rendered as text; see ``OneHotEncoder.spell_out``."""
        scaled_df = apply_scaling(self.numbers, self.spreads, method)
        return scaled_df if self.flags is None else self.flags.spell_out(scaled_df)


@dataclass(frozen=True)
class CleaningResult:
    """A cleaned table with its row count, input profile, fill values and fitted encoding."""

    rows: DataFrame
    n_rows: int
    before: TableProfile
    fills: Fills
    encoded: EncodedTable


def handle_missing(
    df: DataFrame,
    strategy: str,
    log: RunLog,
    order_cols: Sequence[str] = ROW_ORDER,
    profile: TableProfile | None = None,
) -> tuple[DataFrame, Fills]:
    """Impute missing values or drop incomplete rows, and return the result with the fill values used."""
    profile = profile or profile_table(df, order_cols)
    log.record(
        "missing", strategy=strategy, cells_before=sum(profile.n_missing.values())
    )
    if strategy == "drop":
        log.record(
            "missing",
            cells_after=0,
            rows_dropped=profile.n_rows - profile.n_complete_rows,
        )
        return drop_missing(df, order_cols), {}
    fill_values = compute_fill_values(df, profile, strategy)
    log.record(
        "missing",
        cells_after=sum(profile.missing_after(fill_values).values()),
        fills=fill_values,
    )
    return fill_missing(df, fill_values), fill_values


def deduplicate(
    df: DataFrame,
    n_rows: int,
    log: RunLog,
    order_cols: Sequence[str] = ROW_ORDER,
    *,
    keyed: bool = False,
) -> tuple[DataFrame, int]:
    """Deduplicate a DataFrame of ``n_rows`` rows and return the staged result with its row count."""
    deduplicated_df, n_rows_after = stage_with_count(
        remove_duplicates(df, order_cols, keyed=keyed)
    )
    log.record(
        "duplicates",
        rows_before=n_rows,
        rows_after=n_rows_after,
        removed=n_rows - n_rows_after,
    )
    return deduplicated_df, n_rows_after


def encode(
    df: DataFrame,
    n_rows: int,
    method: str,
    log: RunLog,
    order_cols: Sequence[str] = ROW_ORDER,
) -> EncodedTable:
    """Fit an encoder on ``n_rows`` deduplicated rows and compute the column statistics used for scaling."""
    if method == "onehot":
        onehot_encoder, column_stats = run_concurrently(
            df.sparkSession,
            lambda: OneHotEncoder.fit(df, order_cols, n_rows),
            lambda: compute_column_stats(df, order_cols),
        )
        log.record(
            "encode",
            method=method,
            n_flags=len(onehot_encoder.flag_names),
            first_flags=onehot_encoder.flag_names[:MAX_INDICATORS_SHOWN],
        )
        return EncodedTable(df, column_stats, {}, onehot_encoder)
    label_encoder = LabelEncoder.fit(df, order_cols, n_rows)
    encoded_df = (
        stage(label_encoder.apply(df, n_rows))
        if label_encoder.needs_joins
        else label_encoder.apply(df)
    )
    first_labels = {
        name: labels[:MAX_LABELS_SHOWN]
        for name, labels in label_encoder.first_labels.items()
    }
    log.record("encode", method=method, first_labels=first_labels)
    return EncodedTable(
        encoded_df, compute_column_stats(encoded_df, order_cols), first_labels
    )


def clean(
    df: DataFrame,
    options: CleaningOptions = DEFAULT_OPTIONS,
    order_cols: Sequence[str] = ROW_ORDER,
    *,
    keyed: bool = False,
    log: RunLog | None = None,
) -> CleaningResult:
    """Run all four cleaning stages. Set ``keyed`` if ``order_cols`` are id columns; see ``remove_duplicates``."""
    log = log or RunLog()
    input_profile = profile_table(df, order_cols)
    missing_handled_df, fill_values = handle_missing(
        df, options.missing, log, order_cols, input_profile
    )
    deduplicated_df, n_rows = deduplicate(
        missing_handled_df,
        input_profile.rows_left_by(options.missing),
        log,
        order_cols,
        keyed=keyed,
    )
    encoded = encode(deduplicated_df, n_rows, options.encode, log, order_cols)
    scaling_stats = {
        name: {
            "min": stats.minimum,
            "max": stats.maximum,
            "mean": stats.mean,
            "deviation": stats.deviation,
        }
        for name, stats in encoded.spreads.items()
    }
    log.record("scale", method=options.scale, columns=scaling_stats)
    return CleaningResult(
        encoded.scaled(options.scale), n_rows, input_profile, fill_values, encoded
    )
