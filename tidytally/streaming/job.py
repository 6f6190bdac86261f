"""Base class for streaming jobs, with exactly-once table writes on plain files.

Each micro-batch commits one snapshot containing only its changes, so small updates do not rewrite
a table. Changes are merged on read and periodically compacted into a full table to limit their
number. Append-only tables use tiered compaction instead, which rewrites each row only a
logarithmic number of times. If Spark retries a batch whose snapshot is already committed,
nothing is written.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidytally.concurrency import run_concurrently
from tidytally.session import SHUFFLE_PARTITIONS_KEY, temporary_settings
from tidytally.sources.snapshots import Snapshot, SnapshotStore
from tidytally.sources.tables import create_local_table

# These streams never evict keys, so use RocksDB to keep their state on disk rather than on the heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class LiveTable:
    """The definition of a table maintained by a streaming job.

    Attributes:
        schema: the table schema.
        merge: merges the changes from multiple batches. None means they are appended.
        keep: a SQL predicate; merged rows that fail it are treated as deleted.
        replace: whether each batch replaces the full table rather than supplying incremental changes.
    """

    schema: str | StructType
    merge: Callable[[DataFrame], DataFrame] | None = None
    keep: str = "true"
    replace: bool = False


class StreamJob(ABC):
    """Maintains tables under ``folder`` from a stream. Reusing a folder resumes from its checkpoint."""

    merge_every = 20

    def __init__(
        self, stream_df: DataFrame, folder: str, tables: Mapping[str, LiveTable]
    ) -> None:
        self.spark = stream_df.sparkSession
        self._stream = stream_df
        self._checkpoint = f"{folder}/checkpoint"
        self._snapshots = SnapshotStore(self.spark, f"{folder}/tables")
        self._tables = tables

    @abstractmethod
    def changes(
        self, batch_df: DataFrame, notes: dict[str, Any]
    ) -> Mapping[str, DataFrame]:
        """Return a micro-batch's changes for each table, already merged within the batch.

        ``notes`` is mutable metadata carried over from earlier batches and committed with the changes.
        """

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's main table as of the last committed batch."""

    def start(
        self, state_partitions: int | None = None, **trigger: Any
    ) -> StreamingQuery:
        """Start the streaming query with the given trigger, such as ``processingTime="1 minute"``.

        ``state_partitions`` defaults to the session's number of shuffle partitions and cannot be
        changed after the first start.
        """
        settings = {
            key: self.spark.conf.get(key, None) or value
            for key, value in _STATE_DEFAULTS.items()
        }
        if state_partitions:
            settings[SHUFFLE_PARTITIONS_KEY] = str(state_partitions)
        writer = self._stream.writeStream.outputMode("update").option(
            "checkpointLocation", self._checkpoint
        )
        with temporary_settings(self.spark, settings):
            return writer.foreachBatch(self._commit).trigger(**trigger).start()

    def catch_up(self, state_partitions: int | None = None) -> DataFrame:
        """Process all available data, stop, and return the ``result``."""
        self.start(state_partitions, availableNow=True).awaitTermination()
        return self.result()

    @property
    def is_new(self) -> bool:
        """True if no batch has been committed yet."""
        return not self._snapshots.committed()

    @property
    def notes(self) -> Mapping[str, Any]:
        """The metadata of the last committed batch."""
        return {} if self.is_new else self._snapshots.committed()[-1].notes

    def table(self, name: str) -> DataFrame:
        """Read one of the job's tables as of the last committed batch."""
        table = self._tables[name]
        paths = self._paths(name)
        if not paths:
            return create_local_table(self.spark, [], table.schema)
        df = self.spark.read.schema(table.schema).parquet(*paths)
        return (table.merge(df) if table.merge and len(paths) > 1 else df).filter(
            table.keep
        )

    def _paths(self, name: str) -> list[str]:
        return [path for path, _ in self._parts(name)]

    def _parts(self, name: str) -> list[tuple[str, int]]:
        """Return the path and compaction level of the table's last full version and its subsequent changes.

        A part above level 0 supersedes the lower-level parts immediately before it.
        """
        parts: list[tuple[str, int]] = []
        for snapshot in self._snapshots.committed():
            if name in snapshot.tables:
                parts = [(f"{snapshot.path}/{name}", 0)]
            elif part_metadata := snapshot.tables.get(f"{name}_changes"):
                level = part_metadata.get("level", 0)
                parts = [
                    *(part for part in parts if part[1] >= level),
                    (f"{snapshot.path}/{name}_changes", level),
                ]
        return parts

    def _commit(self, batch_df: DataFrame, batch_id: int) -> None:
        history = self._snapshots.committed()
        if history and int(history[-1].batch) > batch_id:
            raise RuntimeError(
                f"{self._checkpoint} is behind the tables that were written from it"
            )
        if history and int(history[-1].batch) == batch_id:
            # This batch is already committed, but Spark's state store only advances if its rows are consumed.
            batch_df.write.format("noop").mode("append").save()
            return

        def write_changes(snapshot: Snapshot) -> None:
            snapshot.notes.update(self.notes)
            changes = self.changes(batch_df, snapshot.notes)
            run_concurrently(
                self.spark,
                *[
                    partial(self._save, snapshot, name, df)
                    for name, df in changes.items()
                ],
            )

        self._snapshots.commit(str(batch_id), write_changes)

    def _save(self, snapshot: Snapshot, name: str, changes_df: DataFrame) -> None:
        table = self._tables[name]
        paths = self._paths(name)
        if table.replace or not paths:
            snapshot.write(name, changes_df.filter(table.keep))
        elif table.merge is None:
            self._append(snapshot, name, changes_df)
        elif len(paths) >= self.merge_every:
            existing_df = self.spark.read.schema(table.schema).parquet(*paths)
            snapshot.write(
                name,
                table.merge(existing_df.unionByName(changes_df)).filter(table.keep),
            )
        else:
            snapshot.write(f"{name}_changes", changes_df)

    def _append(self, snapshot: Snapshot, name: str, df: DataFrame) -> None:
        """Append a part, compacting into it each level that would otherwise reach ``merge_every`` parts."""
        parts, paths_to_compact, level = self._parts(name), [], 0
        while len(level_paths := [path for path, lvl in parts if lvl == level]) >= max(
            self.merge_every - 1, 1
        ):
            paths_to_compact, level = paths_to_compact + level_paths, level + 1
        if paths_to_compact:
            df = (
                self.spark.read.schema(self._tables[name].schema)
                .parquet(*paths_to_compact)
                .unionByName(df)
            )
        snapshot.write(f"{name}_changes", df)
        snapshot.tables[f"{name}_changes"]["level"] = level
