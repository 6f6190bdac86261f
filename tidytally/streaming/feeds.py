"""Parquet file stream sources and stream deduplication."""

from __future__ import annotations

import posixpath
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from tidytally.functions.columns import quoted
from tidytally.sources import files

BATCH_BYTES = 4 << 30


@dataclass(frozen=True)
class Feed:
    """A Parquet source with a declared schema: either a landing directory or a single file.

    A micro-batch reads at most ``files_per_batch`` files or, if that is unset, about ``bytes_per_batch`` bytes.
    """

    spark: SparkSession
    path: str
    schema: str
    files_per_batch: int | None = None
    bytes_per_batch: int = BATCH_BYTES

    def stream(self) -> DataFrame:
        """Read the feed as a streaming DataFrame, oldest file first."""
        # By default Spark ignores files that are more than a week older than the newest one.
        reader = self.spark.readStream.schema(self.schema).option(
            "maxFileAge", "36500d"
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", self.bytes_per_batch)
        if files.is_file(self.spark, self.path):
            # The file source requires a directory or a glob, so build a glob that matches only this file.
            folder, filename = posixpath.split(self.path)
            return reader.parquet(posixpath.join(folder, f"{{{filename}}}"))
        return reader.parquet(self.path)

    def delivered(self) -> DataFrame:
        """Batch-read all rows delivered so far, whether or not a stream has processed them."""
        return self.spark.read.schema(self.schema).parquet(self.path)


def deduplicate_stream(
    stream_df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Emit each distinct key once, in the micro-batch where it first appears. Requires ``update`` output mode.

    Unlike ``dropDuplicates``, this combines duplicates before the shuffle, and ``aggregates`` can select
    among the rows of that first batch. The timestamp only identifies the batch: Spark logs it and
    reuses it on retry. Keys are never evicted from state, as a duplicate may arrive at any time.
    """
    grouped = stream_df.withColumn("_batch", current_timestamp()).groupBy(
        *map(quoted, keys)
    )
    is_new = F.min("_batch") == F.max("_batch")
    return (
        grouped.agg(is_new.alias("_is_new"), *aggregates)
        .filter("_is_new")
        .drop("_is_new")
    )
