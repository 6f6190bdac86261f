"""Audit tables that record how a cleaning run changed each column."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import astuple
from datetime import datetime

from pyspark.sql import DataFrame

from tidytally.concurrency import run_concurrently
from tidytally.operators.cleaning.roles import ROW_ORDER
from tidytally.operators.cleaning.scaling import ColumnStats
from tidytally.plans.cleaning import (
    DEFAULT_OPTIONS,
    MAX_INDICATORS_SHOWN,
    CleaningResult,
    CleaningOptions,
    clean,
)
from tidytally.sources.snapshots import Snapshot, SnapshotStore
from tidytally.sources.tables import create_local_table

_COLUMNS_SCHEMA = (
    "column_name string, missing_before bigint, missing_after bigint, fill_number double, fill_text string, "
    "first_labels string, scale_min double, scale_max double, scale_mean double, scale_deviation double, "
    "rows_before bigint, rows_after bigint"
)
_RUN_SCHEMA = (
    "input string, started_at timestamp_ntz, missing_strategy string, encode_method string, scale_method string, "
    "input_rows bigint, input_columns int, final_rows bigint, final_columns int, new_columns array<string>"
)


def audit_cleaning(
    df: DataFrame,
    input_name: str,
    audit_store: SnapshotStore,
    options: CleaningOptions = DEFAULT_OPTIONS,
    order_cols: Sequence[str] = ROW_ORDER,
    now: datetime | None = None,
) -> Snapshot:
    """Clean a table and commit its audit as the current snapshot, superseding the previous run's.

    The ``columns`` table has one row per data column, with mean and standard deviation under standard scaling.
    The ``run`` table has the options, the input and output shapes, and the first few one-hot column names, if any.
    """
    spark, now = df.sparkSession, now or datetime.now()

    def write_audit(snapshot: Snapshot) -> None:
        result = clean(df, options, order_cols)
        input_profile = result.before
        onehot_encoder = result.encoded.flags
        column_records = [
            _build_column_audit(column_name, result, options)
            for column_name in input_profile.roles
        ]
        shapes = (
            input_profile.n_rows,
            len(input_profile.roles),
            result.n_rows,
            len(result.rows.columns) - len(order_cols),
        )
        run_record = (
            input_name,
            now,
            *astuple(options),
            *shapes,
            onehot_encoder.flag_names[:MAX_INDICATORS_SHOWN] if onehot_encoder else [],
        )
        run_concurrently(
            spark,
            lambda: snapshot.write(
                "columns",
                create_local_table(spark, column_records, _COLUMNS_SCHEMA).coalesce(1),
            ),
            lambda: snapshot.write(
                "run", create_local_table(spark, [run_record], _RUN_SCHEMA)
            ),
        )

    return audit_store.commit(f"audit/{uuid.uuid4().hex}", write_audit)


def _build_column_audit(
    column_name: str, result: CleaningResult, options: CleaningOptions
) -> tuple:
    input_profile = result.before
    fill_value = result.fills.get(column_name)
    labels = result.encoded.first_labels.get(column_name)
    stats = result.encoded.spreads.get(column_name, ColumnStats(0))
    return (
        column_name,
        input_profile.n_missing[column_name],
        (
            0
            if options.missing == "drop"
            else input_profile.missing_after(result.fills)[column_name]
        ),
        None if isinstance(fill_value, str) else fill_value,
        fill_value if isinstance(fill_value, str) else None,
        "|".join(labels) if labels else None,
        *stats.bounds,
        *(
            (stats.mean, stats.deviation)
            if options.scale == "standard"
            else (None, None)
        ),
        input_profile.rows_left_by(options.missing),
        result.n_rows,
    )
