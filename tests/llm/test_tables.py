"""Tests for staging intermediate tables."""

from pathlib import Path

from pyspark.sql.functions import expr

from tidytally.llm.tables import staged, stage_and_count, workspace
from tidytally.session import SHUFFLE_PARTITIONS_KEY, temporary_settings


def test_small_table_is_written_to_few_files_without_aqe_coalescing(spark):
    n_cores = spark.sparkContext.defaultParallelism
    settings = {
        SHUFFLE_PARTITIONS_KEY: 5 * n_cores,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_settings(spark, settings):
        counts_df, n_rows = stage_and_count(
            staged(spark.range(5000)).groupBy(expr("id % 1000 AS key")).count()
        )
    assert n_rows == counts_df.count() == 1000
    assert len(counts_df.inputFiles()) <= n_cores


def test_workspace_deletes_staged_tables_unless_kept(spark):
    with workspace(spark) as keep:
        intermediate_df = staged(spark.range(3))
        result_df = keep(intermediate_df.filter("id > 0"))
    assert not any(
        Path(file_uri.removeprefix("file:")).exists()
        for file_uri in intermediate_df.inputFiles()
    )
    assert result_df.count() == 2
