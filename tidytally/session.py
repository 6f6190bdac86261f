"""SparkSession defaults and library configuration."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import SparkConf
from pyspark.sql import DataFrame, SparkSession

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
TASK_ROWS_KEY = "spark.tidytally.taskRows"
BROADCAST_BYTES_KEY = "spark.tidytally.broadcastBytes"

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 partitions Spark averages shuffle block sizes, which would hide skew from AQE.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Recording a call site per expression makes plans for wide tables slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs are chains of short queries that share much of their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # These tables are highly compressible, so even a small file or partition justifies its own task.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the library defaults, overridden by ``settings``."""
    conf = (
        SparkConf()
        .setAppName("tidytally")
        .setAll(list({**_DEFAULTS, **(settings or {})}.items()))
    )
    if master:
        conf.setMaster(master)
    return SparkSession.builder.config(conf=conf).getOrCreate()


def task_rows(spark: SparkSession) -> int:
    """Return the per-task row threshold above which operators try to split the work."""
    return int(spark.conf.get(TASK_ROWS_KEY, "250000"))


def get_max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, of the lookup tables one operator may broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(64 << 20)))


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override Spark settings. They are session-wide, so enter this once, outside any worker threads."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def with_case_sensitive_session(df: DataFrame) -> DataFrame:
    """Return the DataFrame bound to a case-sensitive copy of its session.

    Required for indicator columns such as ``housing_Halls`` and ``housing_halls``. The original session is unaffected.
    """
    spark = df.sparkSession
    view_name = f"tidytally_{uuid.uuid4().hex}"
    new_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - new_session.conf.getAll.items():
        new_session.conf.set(key, value)
    new_session.conf.set("spark.sql.caseSensitive", "true")
    df.createGlobalTempView(view_name)
    try:
        return new_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
