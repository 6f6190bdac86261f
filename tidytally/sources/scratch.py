"""Scratch storage in the cluster's shared checkpoint directory.

A DataFrame that is read more than once is *staged*: written there as Parquet and read back. This
truncates its lineage, tolerates executor loss, and gives downstream steps column pruning and
accurate size statistics for join planning.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from tidytally.sources import files

_staged_in_scope: ContextVar[list[str] | None] = ContextVar(
    "staged_in_scope", default=None
)


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return (
        f"{_get_scratch_root(spark).rstrip('/')}/tidytally/{prefix}-{uuid.uuid4().hex}"
    )


def stage(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet and read it back with ``spark``, which defaults to its own session.

    The files are deleted when the enclosing ``staging_scope`` exits, or on application exit if there is none.
    """
    spark = spark or df.sparkSession
    path = make_scratch_path(spark, "staged")
    scope_paths = _staged_in_scope.get()
    if scope_paths is not None:
        scope_paths.append(path)
    df.write.parquet(path)
    if scope_paths is None:
        file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
        file_system.deleteOnExit(hadoop_path)
    return spark.read.schema(df.schema).parquet(path)


def stage_with_metric(
    df: DataFrame, metric: Column, spark: SparkSession | None = None
) -> tuple[DataFrame, Any]:
    """Stage ``df`` and evaluate an aggregate over it in the same pass."""
    observation = Observation()
    staged_df = stage(df.observe(observation, metric.alias("metric")), spark)
    return staged_df, observation.get["metric"]


def stage_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Stage ``df`` and count its rows in the same pass."""
    return stage_with_metric(df, count("*"))


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all data staged inside the ``with`` block when it exits."""
    paths: list[str] = []
    token = _staged_in_scope.set(paths)
    try:
        yield
    finally:
        _staged_in_scope.reset(token)
        for path in paths:
            file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
            file_system.delete(hadoop_path, True)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidytally-"))
    return sc.getCheckpointDir()
