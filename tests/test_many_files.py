"""Tests that distributed file listing and reading match Spark's built-in reader. The files are synthetic."""

import pytest
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem

from tests.helpers import collect_sorted_rows
from tidytally.sources import files, many_files
from tidytally.sources.many_files import find_files

INCLUDED_PATHS = [
    "a.csv",
    "1/a.csv",
    "1/b.csv",
    "x y%20é/[2]/3/a.csv",
    "_k=v/b.csv",
    "4/a.csv/a.csv",
]
EXCLUDED_PATHS = [
    "1/c.csv",
    "1/.a.csv",
    "_draft/a.csv",
    ".git/5/a.csv",
    "6._COPYING_/a.csv",
]


@pytest.fixture
def folder(tmp_path):
    root = tmp_path / "my files [100%]"
    for name in INCLUDED_PATHS + EXCLUDED_PATHS:
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(b"\xff\0" + name.encode())
    (root / "4/b.csv").touch()
    return root


@pytest.mark.parametrize(
    "listed_as_local",
    [LocalFileSystem, SubTreeFileSystem],
    ids=["mounted", "as if remote"],
)
def test_find_files_matches_spark_binary_file_reader(
    spark, folder, monkeypatch, listed_as_local
):
    monkeypatch.setattr(many_files, "LocalFileSystem", listed_as_local)
    expected_df = spark.read.load(
        files.literal(str(folder)),
        "binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter="[ab].csv",
    )
    actual = collect_sorted_rows(find_files(spark, str(folder), ["a.csv", "b.csv"]))
    assert len(actual) == len(INCLUDED_PATHS)
    assert actual == collect_sorted_rows(
        expected_df.select("path", "length", "content")
    )


def test_contents_match_paths_across_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(many_files, "_BYTES_PER_BATCH", 150)
    for size in range(1, 101):
        (tmp_path / str(size)).mkdir()
        (tmp_path / str(size) / "a.csv").write_bytes(b"x" * size)
    expected = sorted(
        (f"file:{tmp_path}/{size}/a.csv", size, b"x" * size) for size in range(1, 101)
    )
    assert collect_sorted_rows(find_files(spark, str(tmp_path), ["a.csv"])) == expected


def test_filtered_out_file_is_not_opened(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b"short")
    (tmp_path / "b.csv").write_bytes(b"much longer")
    files_df = find_files(spark, str(tmp_path), ["a.csv", "b.csv"])
    (tmp_path / "b.csv").unlink()
    assert collect_sorted_rows(files_df.select("length")) == [(5,), (11,)]
    assert collect_sorted_rows(files_df.filter("length < 10").select("content")) == [
        (b"short",)
    ]


def test_reads_from_hadoop_only_filesystem(spark, tmp_path):
    (tmp_path / "1").mkdir()
    for name in ("a.csv", "c.csv"):
        (tmp_path / "1" / name).write_bytes(b"text")
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.many-files.link./in", tmp_path.as_uri()
    )
    files_df = find_files(spark, "viewfs://many-files/in", ["a.csv", "b.csv"])
    assert collect_sorted_rows(files_df) == [
        ("viewfs://many-files/in/1/a.csv", 4, b"text")
    ]
