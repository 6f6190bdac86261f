"""List and read large numbers of files without collecting the listing on the driver.

Spark's readers collect every file status before planning a scan, which does not fit in memory for millions
of small files. Here executors list the folders breadth-first, and the listing remains a DataFrame.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    concat,
    count,
    count_if,
    isnull,
    lit,
)

from tidytally.session import temporary_settings
from tidytally.sources import files
from tidytally.sources.scratch import stage_with_metric
from tidytally.sources.tables import create_local_table

_PATHS_PER_TASK = 5_000
_BYTES_PER_TASK = 64 << 20
_BYTES_PER_BATCH = 8 << 20
# Hidden folder names that Spark's readers skip.
_HIDDEN = re.compile(
    r"(?!_(?:common_)?metadata)(?:_[^=]*|\..*|.*\._COPYING_)", re.DOTALL
)


def find_files(spark: SparkSession, folder: str, names: Sequence[str]) -> DataFrame:
    """Recursively find files by name and return ``path, length, content``, skipping empty files and hidden folders.

    A file is read only when its ``content`` is used. Tasks use Arrow file systems; storage accessible only through
    Hadoop falls back to Spark's built-in reader, whose listing must fit in memory.
    """
    uri = files.get_arrow_uri(spark, folder)
    if not _is_accessible_from_executors(spark, uri):
        # Cap listing parallelism; by default Spark would launch one task per subfolder.
        n_tasks = 2 * spark.sparkContext.defaultParallelism
        with temporary_settings(
            spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": n_tasks}
        ):
            binary_files = spark.read.load(
                files.literal(folder),
                "binaryFile",
                recursiveFileLookup=True,
                pathGlobFilter=_build_name_glob(names),
            )
        return binary_files.select("path", "length", "content")
    path = concat(lit(files.get_qualified_path(spark, folder).rstrip("/")), "subpath")
    return _list_files(spark, uri, names).select(
        path.alias("path"),
        "length",
        _read_file_content(uri, "subpath").alias("content"),
    )


def _build_name_glob(names: Sequence[str]) -> str:
    return "{" + ",".join(map(files.literal, names)) + "}"


def _is_accessible_from_executors(spark: SparkSession, uri: str) -> bool:
    """Return whether Arrow can access the folder using the libraries and credentials available on an executor."""

    def check_access(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            file_system, base_path = FileSystem.from_uri(uri)
            is_accessible = (
                file_system.get_file_info(base_path).type == FileType.Directory
            )
        except (OSError, pa.ArrowException):
            is_accessible = False
        yield from (batch for batch in batches if is_accessible)

    return bool(
        spark.range(1, numPartitions=1).mapInArrow(check_access, "id bigint").collect()
    )


def _list_files(spark: SparkSession, uri: str, names: Sequence[str]) -> DataFrame:
    """Return ``subpath, length`` for matching files, with a partition count based on file count and total size."""
    is_folder = isnull("length")
    totals = array(
        count_if(is_folder), count("length"), coalesce(F.sum("length"), lit(0))
    )
    folders = create_local_table(spark, [("",)], "subpath string")
    n_folders = 1
    files_by_level, n_files, n_bytes = [], 0, 0
    while n_folders:
        entries = _entries(_repartition_paths(folders, n_folders), uri, names)
        entries, (n_folders, n_level_files, n_level_bytes) = stage_with_metric(
            entries, totals
        )
        folders = entries.filter(is_folder).select("subpath")
        files_by_level.append(entries.filter(~is_folder))
        n_files = n_files + n_level_files
        n_bytes = n_bytes + n_level_bytes
    return _repartition_paths(reduce(DataFrame.union, files_by_level), n_files, n_bytes)


def _repartition_paths(paths: DataFrame, n_paths: int, n_bytes: int = 0) -> DataFrame:
    n_cores = paths.sparkSession.sparkContext.defaultParallelism
    n_required_partitions = math.ceil(
        n_paths / _PATHS_PER_TASK + n_bytes / _BYTES_PER_TASK
    )
    return paths.repartition(
        max(1, min(n_paths, n_cores), n_required_partitions), "subpath"
    )


def _entries(folders: DataFrame, uri: str, names: Sequence[str]) -> DataFrame:
    """List matching files and subfolders non-recursively as ``subpath, length``. Subfolders have a null length."""

    def list_children(
        file_system: FileSystem, folder: str
    ) -> Iterator[tuple[str, int | None]]:
        if isinstance(file_system, LocalFileSystem):
            # Unlike Arrow, os.scandir streams entries instead of loading the whole listing into memory.
            with os.scandir(folder) as entries:
                for entry in entries:
                    if entry.is_dir():
                        yield entry.name, None
                    elif entry.name in names and entry.is_file():
                        yield entry.name, entry.stat().st_size
        else:
            for entry in file_system.get_file_info(FileSelector(folder)):
                if entry.type == FileType.Directory:
                    yield entry.base_name, None
                elif entry.base_name in names and entry.is_file:
                    yield entry.base_name, entry.size

    def list_folders(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = FileSystem.from_uri(uri)
        schema = pa.schema({"subpath": pa.string(), "length": pa.int64()})
        rows = (
            {"subpath": f"{folder}/{name}", "length": length}
            for batch in batches
            for folder in batch["subpath"].to_pylist()
            for name, length in list_children(file_system, base_path + folder)
            if length != 0 and not _HIDDEN.fullmatch(name)
        )
        for chunk in batched(rows, _PATHS_PER_TASK):
            yield pa.RecordBatch.from_pylist(list(chunk), schema)

    return folders.mapInArrow(list_folders, "subpath string, length bigint")


def _read_file_content(uri: str, subpath: str) -> Column:
    """Read the bytes of each file in the ``subpath`` column, using a UDF that yields size-bounded batches."""

    def read_files(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        file_system, base_path = FileSystem.from_uri(uri)
        for batch in batches:
            contents, n_bytes = [], 0
            for file_no, relative_path in enumerate(batch.to_pylist(), 1):
                with file_system.open_input_file(base_path + relative_path) as file:
                    contents.append(file.read())
                n_bytes += len(contents[-1])
                if n_bytes >= _BYTES_PER_BATCH or file_no == len(batch):
                    yield pa.array(contents, pa.binary())
                    contents, n_bytes = [], 0

    return arrow_udf(read_files, "binary")(subpath)
