"""Cleaning jobs that read and write files."""

from __future__ import annotations

import posixpath
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, zeroifnull

from tidytally.concurrency import run_concurrently
from tidytally.functions.columns import quoted
from tidytally.functions.rounding import round_number
from tidytally.operators.cleaning.inspection import count_distinct_rows
from tidytally.operators.cleaning.missing import TableProfile, profile_table
from tidytally.operators.cleaning.roles import ROW_ORDER
from tidytally.operators.cleaning.sampling import generate_messy_table
from tidytally.operators.cleaning.scaling import SCALE_METHODS, SCALE_DECIMAL_PLACES
from tidytally.plans import cleaning
from tidytally.plans.cleaning import DEFAULT_OPTIONS, CleaningResult, CleaningOptions
from tidytally.plans.run_log import RunLog
from tidytally.session import with_case_sensitive_session
from tidytally.sources.csv_files import export_sorted_csv
from tidytally.sources.csv_lines import open_csv
from tidytally.sources.raw_csv import RawCsv
from tidytally.sources.scratch import stage, staging_scope
from tidytally.sources.tables import create_local_table

# Exports are named <folder>/cleaned_output/<stem>_cleaned_<YYYYmmdd_HHMMSS>.csv.
OUTPUT_FOLDER = "cleaned_output"
_TIMESTAMP_FORMAT = "%Y%m%d_%H%M%S"

DEMO_FILE = "sample_raw.csv"


@dataclass(frozen=True)
class CleaningRun:
    """The result and output paths of a completed cleaning run."""

    cleaned: CleaningResult
    export_path: str
    log_path: str


def clean_table(
    df: DataFrame,
    input_name: str,
    folder: str,
    options: CleaningOptions = DEFAULT_OPTIONS,
    order: Sequence[str] = ROW_ORDER,
    *,
    keyed: bool = False,
    now: datetime | None = None,
    **input_metadata: object,
) -> CleaningRun:
    """Profile, clean and export a table, writing a run log next to the export.

    The ``order`` columns are exported only if ``keyed`` is set, meaning they are keys rather than row positions.
    Extra keyword arguments are logged with the input name.
    """
    spark = df.sparkSession
    now = now or datetime.now()
    log = RunLog()
    log.record(
        "start", input=input_name, started_at=now, **asdict(options), **input_metadata
    )
    log.record("inspect")
    result, n_distinct = run_concurrently(
        spark,
        lambda: cleaning.clean(df, options, order, keyed=keyed, log=log),
        lambda: count_distinct_rows(df, order, keyed=keyed),
    )
    _log_inspection(result.before, n_distinct, log)
    base_path = _output_base(folder, input_name, now)
    run = CleaningRun(result, f"{base_path}.csv", f"{base_path}.log")
    export_sorted_csv(result.rows, run.export_path, order, keep_order=keyed)
    n_columns = len(result.rows.columns) - (0 if keyed else len(order))
    log.record(
        "export", path=run.export_path, n_rows=result.n_rows, n_columns=n_columns
    )
    log.save(spark, run.log_path)
    return run


def clean_csv(
    spark: SparkSession,
    path: str,
    folder: str,
    options: CleaningOptions = DEFAULT_OPTIONS,
    now: datetime | None = None,
) -> CleaningRun:
    """Read, clean and export any CSV file with a header. Raise an error if the file does not exist."""
    return clean_raw_csv(open_csv(spark, path), folder, options, now)


def clean_raw_csv(
    raw: RawCsv,
    folder: str,
    options: CleaningOptions = DEFAULT_OPTIONS,
    now: datetime | None = None,
) -> CleaningRun:
    """Infer the column types of an opened CSV file and clean it.

    Records with extra fields are quarantined next to the export, and their count is logged.
    """
    spark = raw.records.sparkSession
    now = now or datetime.now()
    quarantine_path = f"{_output_base(folder, raw.name, now)}.quarantine"

    def write_quarantine() -> int:
        observation = Observation()
        raw.surplus_records().observe(
            observation, F.count("*").alias("n_records")
        ).write.parquet(quarantine_path)
        return observation.get["n_records"]

    typed_df, n_quarantined = run_concurrently(
        spark, lambda: stage(raw.typed()), write_quarantine
    )
    return clean_table(
        typed_df,
        raw.name,
        folder,
        options,
        typed_df.columns[:1],
        now=now,
        quarantined_records=n_quarantined,
    )


def load_raw_csv(raw: RawCsv, folder: str) -> DataFrame:
    """Write an opened CSV file to a new folder as Parquet: typed rows to ``table``, rejects to ``quarantine``."""
    spark = raw.records.sparkSession
    typed_df = raw.typed()
    run_concurrently(
        spark,
        lambda: typed_df.write.parquet(f"{folder}/table"),
        lambda: raw.surplus_records().write.parquet(f"{folder}/quarantine"),
    )
    return spark.read.schema(typed_df.schema).parquet(f"{folder}/table")


def run_demo(
    spark: SparkSession, n_rows: int, folder: str, seed: int = 42
) -> tuple[DataFrame, CleaningRun]:
    """Generate a messy table of ``n_rows`` rows plus duplicates, write it as CSV and clean that file."""
    messy_df = stage(generate_messy_table(spark, n_rows, seed))
    export_sorted_csv(messy_df, f"{folder}/{DEMO_FILE}", ROW_ORDER)
    return messy_df, clean_csv(spark, f"{folder}/{DEMO_FILE}", folder)


def clean_all_variants(
    df: DataFrame, folder: str, order: Sequence[str] = ROW_ORDER
) -> DataFrame:
    """Write all twelve variants to ``<folder>/<missing>_<encode>_<scale>`` and return a summary of their shapes.

    Common stages are reused across variants: one profile, three deduplications and six encodings.
    ``abs_sum`` is the sum of the absolute values of all scaled cells, observed during the write.
    """
    spark, df = df.sparkSession, with_case_sensitive_session(df)
    profile = profile_table(df, order)
    summary_rows = []

    def run_missing_strategy(strategy: str) -> None:
        handled_df, _ = cleaning.handle_missing(df, strategy, RunLog(), order, profile)
        deduped_df, n_rows = cleaning.deduplicate(
            handled_df, profile.rows_left_by(strategy), RunLog(), order
        )
        run_concurrently(
            spark,
            *[
                partial(write_variants, deduped_df, n_rows, strategy, encode)
                for encode in cleaning.ENCODE_METHODS
            ],
        )

    def write_variants(
        deduped_df: DataFrame, n_rows: int, strategy: str, encode: str
    ) -> None:
        encoded = cleaning.encode(deduped_df, n_rows, encode, RunLog(), order)
        column_sums = [
            zeroifnull(F.sum(F.abs(quoted(name)))) for name in encoded.spreads
        ]
        abs_sum = F.round(sum(column_sums, lit(0.0)), SCALE_DECIMAL_PLACES)
        for scale in SCALE_METHODS:
            scaled_df = encoded.scaled(scale)
            observation = Observation()
            path = f"{folder}/{strategy}_{encode}_{scale}"
            scaled_df.observe(observation, abs_sum.alias("abs_sum")).write.parquet(path)
            summary_rows.append(
                (
                    strategy,
                    encode,
                    scale,
                    n_rows,
                    len(scaled_df.columns) - len(order),
                    observation.get["abs_sum"],
                )
            )

    with staging_scope(spark):
        run_concurrently(
            spark,
            *[
                partial(run_missing_strategy, strategy)
                for strategy in cleaning.MISSING_STRATEGIES
            ],
        )
    return create_local_table(
        spark,
        sorted(summary_rows),
        "missing_strategy string, encode_method string, scale_method string, "
        "n_rows bigint, n_columns int, abs_sum double",
    )


def _output_base(folder: str, input_name: str, now: datetime) -> str:
    # Hadoop paths cannot contain a colon.
    stem = posixpath.splitext(posixpath.basename(input_name))[0].replace(":", "_")
    return f"{folder}/{OUTPUT_FOLDER}/{stem}_cleaned_{now.strftime(_TIMESTAMP_FORMAT)}"


def _log_inspection(profile: TableProfile, n_distinct: int, log: RunLog) -> None:
    n_rows = profile.n_rows
    missing_counts = profile.n_missing
    missing_pcts = {
        name: round_number(count / max(n_rows, 1) * 100, 2)
        for name, count in missing_counts.items()
    }
    log.record(
        "inspect",
        n_rows=n_rows,
        n_columns=len(missing_counts),
        n_cells=n_rows * len(missing_counts),
        duplicate_rows=n_rows - n_distinct,
        columns={
            name: {
                "role": role,
                "missing": missing_counts[name],
                "missing_pct": missing_pcts[name],
            }
            for name, role in profile.roles.items()
        },
    )
