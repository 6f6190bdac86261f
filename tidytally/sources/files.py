"""File utilities for any Hadoop-compatible file system (HDFS, object stores, local disk)."""

from __future__ import annotations

import posixpath
import re
import uuid
from typing import Any

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def get_size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files in a folder."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def literal(path: str) -> str:
    """Escape glob metacharacters, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def get_qualified_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as reported by Spark's readers."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def get_arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert the path to a URI that Arrow file systems accept."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return (
        file_system.makeQualified(hadoop_path)
        .toUri()
        .toASCIIString()
        .replace("s3a://", "s3://", 1)
    )


def create_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and any missing parents."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def make_temp_path(path: str) -> str:
    """Return a unique sibling of ``path`` for in-progress output."""
    folder, name = posixpath.split(path.rstrip("/"))
    return posixpath.join(folder, f"_unfinished-{uuid.uuid4().hex[:12]}-{name}.tmp")


def publish(spark: SparkSession, draft: str, path: str) -> None:
    """Rename completed output from the temporary path ``draft`` to ``path``, which must not exist."""
    file_system, target = resolve_hadoop_path(spark, path)
    if file_system.exists(target):
        raise FileExistsError(f"{path} already exists")
    if not file_system.rename(resolve_hadoop_path(spark, draft)[1], target):
        raise OSError(f"could not rename {draft} to {path}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically."""
    temp_path = make_temp_path(path)
    file_system, hadoop_path = resolve_hadoop_path(spark, temp_path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    publish(spark, temp_path, path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
