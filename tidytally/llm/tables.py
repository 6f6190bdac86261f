"""Helpers for reading documents and staging intermediate tables with low peak disk usage."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import copy_context

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, lit

from tidytally.functions.columns import quoted
from tidytally.session import (
    SHUFFLE_PARTITIONS_KEY,
    get_max_broadcast_bytes,
    temporary_settings,
)
from tidytally.sources import files
from tidytally.sources.scratch import stage, stage_with_count, staging_scope
from tidytally.sources.tables import read_table, get_table_path

# Neither setting affects results. Shuffle files are no longer needed once a table is written, and text
# rows are too large to limit Arrow batches by row count alone.
_STAGING_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
_BROADCAST_BYTES_PER_ID = 64
_ROW_GROUP_BYTES = 128 << 20
_INPUT_BYTES_PER_FILE = 32 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table. Repartition a single small file, which would otherwise run as one task."""
    docs = read_table(spark, data_dir, "documents")
    path = get_table_path(data_dir, "documents")
    if (
        files.is_file(spark, path)
        and files.get_size_in_bytes(spark, path) <= _ROW_GROUP_BYTES
    ):
        return docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return docs


def select_valid_documents(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_columns`` from rows with a non-null ID. Null text becomes empty."""
    return docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long").alias("doc_id"),
        coalesce("text", lit("")).alias("text"),
        *extra_columns,
    )


def staged(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint directory, clean up its shuffle files, and return the staged table."""
    with temporary_settings(df.sparkSession, _STAGING_CONF):
        return stage(_limit_output_files(df))


def stage_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Stage ``df`` and count its rows in the same pass."""
    with temporary_settings(df.sparkSession, _STAGING_CONF):
        return stage_with_count(_limit_output_files(df))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete tables staged within the block on exit. Yields a function that stages a table in the outer scope."""
    outer_context = copy_context()
    with staging_scope(spark):
        yield lambda result: outer_context.run(staged, result)


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is in the staged table ``ids``."""
    return _join_on_ids(docs, ids, "left_semi")


def exclude_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is non-null and not in the staged table ``ids``."""
    return _join_on_ids(docs, ids, "left_anti")


def _limit_output_files(df: DataFrame) -> DataFrame:
    """Avoid writing one small file per shuffle partition when AQE partition coalescing is disabled.

    Upstream stages keep their parallelism. Only the result is repartitioned, in proportion to the input size.
    """
    spark = df.sparkSession
    if all(
        spark.conf.get(f"spark.sql.adaptive.{key}") == "true"
        for key in ("enabled", "coalescePartitions.enabled")
    ):
        return df
    execution = df._jdf.queryExecution()
    inputs = execution.optimizedPlan().collectLeaves()
    n_bytes = sum(
        int(str(inputs.apply(i).stats().sizeInBytes())) for i in range(inputs.size())
    )
    n_files = max(
        spark.sparkContext.defaultParallelism, n_bytes // _INPUT_BYTES_PER_FILE
    )
    is_shuffled = "Exchange hashpartitioning" in execution.executedPlan().toString()
    return (
        df.repartition(n_files)
        if is_shuffled and 2 * n_files < int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))
        else df
    )


def _join_on_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Join on ``doc_id``, shuffling the documents only if there are too many IDs to broadcast."""
    max_ids = get_max_broadcast_bytes(docs.sparkSession) // _BROADCAST_BYTES_PER_ID
    ids, n_ids = ids.select("doc_id"), ids.count()
    if n_ids > max_ids:
        ids, n_ids = stage_and_count(ids.distinct())
    joined = docs.filter(col("doc_id").isNotNull()).join(
        broadcast(ids) if n_ids <= max_ids else ids, "doc_id", how
    )
    return joined.select(*map(quoted, docs.columns))
