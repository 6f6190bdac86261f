"""Deterministic sampling and synthetic dirty data for testing the cleaning operators.

Sampling orders rows by the MD5 hash of ``<seed>:<row number>``. Results are therefore independent
of the partitioning and the engine, and a smaller sample is a prefix of a larger one.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    get,
    lit,
    md5,
    pmod,
    substring,
    when,
    xxhash64,
)

from tidytally.functions.columns import column, quoted
from tidytally.operators.cleaning.roles import nan_to_null
from tidytally.operators.skew.windows import SlicedWindow, row_number
from tidytally.session import task_rows
from tidytally.sources.scratch import stage

# Synthetic employee data: one duplicate per 12 rows, a 1-in-121 null rate for age and for salary,
# and the values to sample uniformly.
ROWS_PER_DUPLICATE = 12
_ROWS_PER_NULL = 121
_AGES = range(18, 60)
_SALARIES = range(20_000, 100_000)
_DEPARTMENTS = ("HR", "Engineering", "Sales", "Marketing", None)
_EDUCATIONS = ("Bachelor", "Bachelor", "Master", "PhD")
_SCORE_HUNDREDTHS = range(10_001)
_YEARS_OF_EXPERIENCE = range(20)


def sample_rows(df: DataFrame, n: int, seed: int, row_col: str = "row_no") -> DataFrame:
    """Return the first ``n`` rows in hash order, numbered from 1 in ``draw_no``. Intended for small samples."""
    sort_keys = [_seeded_row_hash(seed, row_col), column(row_col)]
    sample_rank = F.row_number().over(Window.orderBy(*sort_keys)).cast("bigint")
    return (
        nan_to_null(df)
        .orderBy(*sort_keys)
        .limit(n)
        .select(sample_rank.alias("draw_no"), "*")
    )


def inject_duplicates(
    df: DataFrame,
    seed: int,
    rows_per_duplicate: int = ROWS_PER_DUPLICATE,
    row_col: str = "row_no",
) -> DataFrame:
    """Append one duplicate per ``rows_per_duplicate`` rows, with its source row number in ``copy_of``.

    Duplicates are numbered in hash order, continuing from the maximum row number.

    The sample size grows with the table, so ``limit`` is avoided. A histogram of two-digit hash
    prefixes locates the cutoff bucket, and only the rows up to and including that bucket are ranked.
    """
    normalized = nan_to_null(df)
    bucket = substring(_seeded_row_hash(seed, row_col), 1, 2)
    histogram = sorted(
        normalized.groupBy(bucket).agg(F.count("*"), F.max(quoted(row_col))).collect()
    )
    cumulative_counts = list(accumulate(count for _, count, _ in histogram))
    n_duplicates = (
        cumulative_counts[-1] // rows_per_duplicate if cumulative_counts else 0
    )

    data_cols = [quoted(name) for name in df.columns if name != row_col]
    originals = normalized.select(
        quoted(row_col), lit(None).cast("bigint").alias("copy_of"), *data_cols
    )
    if not n_duplicates:
        return originals
    cutoff = next(
        i for i, count in enumerate(cumulative_counts) if count >= n_duplicates
    )
    candidates = normalized.filter(bucket <= histogram[cutoff][0]).withColumn(
        "_digest", _seeded_row_hash(seed, row_col)
    )
    if cumulative_counts[cutoff] > task_rows(df.sparkSession):
        candidates = stage(candidates)
    window = SlicedWindow.fit(
        candidates, [], ["_digest", row_col], cumulative_counts[cutoff]
    )
    ranked = window.apply(candidates, {"_draw_no": row_number()})
    new_row_no = col("_draw_no") + max(max_row_no for _, _, max_row_no in histogram)
    return originals.union(
        ranked.filter(col("_draw_no") <= n_duplicates).select(
            new_row_no, quoted(row_col), *data_cols
        )
    )


def generate_messy_table(spark: SparkSession, n: int, seed: int) -> DataFrame:
    """Generate ``n`` synthetic employee records with missing values, then append duplicates of some.

    Each value is derived from a hash of the seed, column name and row number, so the output is the
    same on any cluster.
    """

    def random_int(salt: str, values: range) -> Column:
        return (
            pmod(xxhash64(lit(f"{seed}:{salt}"), "id"), lit(len(values))) + values.start
        )

    def random_nullable_double(name: str, values: range) -> Column:
        return when(
            random_int(f"{name} gap", range(_ROWS_PER_NULL)) > 0,
            random_int(name, values).cast("double"),
        ).alias(name)

    def random_choice(name: str, values: Sequence[str | None]) -> Column:
        return get(
            lit(list(values)), random_int(name, range(len(values))).cast("int")
        ).alias(name)

    employees = spark.range(n).select(
        col("id").alias("row_no"),
        random_nullable_double("age", _AGES),
        random_nullable_double("salary", _SALARIES),
        random_choice("department", _DEPARTMENTS),
        random_choice("education", _EDUCATIONS),
        (random_int("score", _SCORE_HUNDREDTHS) / 100).alias("score"),
        random_int("experience", _YEARS_OF_EXPERIENCE).alias("experience"),
    )
    return inject_duplicates(employees, seed).drop("copy_of")


def _seeded_row_hash(seed: int, row_col: str) -> Column:
    return md5(concat(lit(f"{seed}:"), column(row_col).cast("string")))
