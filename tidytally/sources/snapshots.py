"""Atomic snapshot commits on plain files.

A commit writes its tables to a new folder and then publishes one small commit file. Nothing is
overwritten, so if a job fails midway the previous snapshot remains current. Commits are
idempotent: each has a batch ID, and a batch that is already committed is skipped.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidytally.sources import files
from tidytally.sources.csv_files import read_csv, write_csv
from tidytally.sources.scratch import staging_scope


@dataclass(frozen=True)
class Snapshot:
    """The tables written by one batch, plus metadata (``notes``) committed with them as JSON."""

    spark: SparkSession
    path: str
    batch: str
    tables: dict[str, dict[str, Any]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def write(self, name: str, df: DataFrame, *, as_csv: bool = False) -> DataFrame:
        """Write a table as Parquet, or as CSV if ``as_csv`` is set, and read it back."""
        if as_csv:
            write_csv(df, f"{self.path}/{name}")
        else:
            df.write.parquet(f"{self.path}/{name}")
        self.tables[name] = {"csv": as_csv, "schema": df.schema.jsonValue()}
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        """Read a table from this snapshot."""
        if self.tables[name]["csv"]:
            return read_csv(self.spark, f"{self.path}/{name}", self.schema(name))
        return self.spark.read.schema(self.schema(name)).parquet(f"{self.path}/{name}")

    def schema(self, name: str) -> StructType:
        """Return the schema that a table was written with."""
        return StructType.fromJson(self.tables[name]["schema"])


class SnapshotStore:
    """Manages the snapshots under a root folder. Assumes a single writer at a time."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self._known: list[Snapshot] = []

    def committed(self) -> list[Snapshot]:
        """Return the committed snapshots, oldest first."""
        snapshots = list(self._known)
        while files.exists(
            self.spark, commit_file := self._commit_file(len(snapshots))
        ):
            manifest = json.loads(files.read_text(self.spark, commit_file))
            snapshots.append(
                Snapshot(
                    self.spark, f"{self.root}/{manifest.pop('folder')}", **manifest
                )
            )
        self._known = snapshots
        return list(snapshots)

    def latest(self, name: str) -> Snapshot | None:
        """Return the latest snapshot that contains the table, or None if there is none."""
        return next(
            (
                snapshot
                for snapshot in reversed(self.committed())
                if name in snapshot.tables
            ),
            None,
        )

    def current(self, name: str) -> DataFrame | None:
        """Read the latest committed version of a table, or return None if there is none."""
        snapshot = self.latest(name)
        return snapshot and snapshot.read(name)

    def commit(self, batch_id: str, write_fn: Callable[[Snapshot], object]) -> Snapshot:
        """Populate a new snapshot with ``write_fn`` and commit it, or return the batch's existing snapshot."""
        history = self.committed()
        for snapshot in history:
            if snapshot.batch == batch_id:
                return snapshot
        folder = f"{len(history):08d}-{uuid.uuid4().hex[:12]}"
        snapshot = Snapshot(self.spark, f"{self.root}/{folder}", batch_id)
        with staging_scope(self.spark):
            write_fn(snapshot)
        manifest = {
            "batch": batch_id,
            "folder": folder,
            "tables": snapshot.tables,
            "notes": snapshot.notes,
        }
        files.write_text(
            self.spark, self._commit_file(len(history)), json.dumps(manifest)
        )
        return snapshot

    def _commit_file(self, version: int) -> str:
        return f"{self.root}/commits/{version:08d}.json"
