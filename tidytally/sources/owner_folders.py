"""Read and write per-owner subfolders: ``<ledger_id>/expense.csv`` and ``<ledger_id>/budget.csv``."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import batched, chain, groupby, repeat
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    lit,
    raise_error,
    sort_array,
    split_part,
    struct,
    xxhash64,
)

from tidytally.concurrency import run_concurrently
from tidytally.functions.csv_text import join_fields
from tidytally.functions.parsing import parse_integer
from tidytally.schemas import EXPENSE_VALUES, SCHEMAS
from tidytally.session import SHUFFLE_PARTITIONS_KEY
from tidytally.sources import files
from tidytally.sources.csv_lines import UnreadableCsvError, open_csv
from tidytally.sources.ledger_csv import BUDGET_FILE, EXPENSE_FILE, HEADERS
from tidytally.sources.many_files import find_files
from tidytally.sources.tables import create_local_table

# Larger files are read in parallel and split into parts of up to _LINES_PER_PART records, which are left unchanged.
LARGEST_WHOLE_FILE = 128 << 20
_LINES_PER_PART = 10_000
_OWNER_FILES = f"{SCHEMAS['ledger_files']}, problem string"


def read_owner_files(
    spark: SparkSession, folder: str, ledger_id: int | None = None
) -> DataFrame:
    """Read owner files into the DataFrame that ``ledger_csv`` parses. Missing files or folders yield no rows.

    If ``ledger_id`` is given, all files in the folder are assigned to that ledger, regardless of the folder name.
    """
    if not files.exists(spark, folder):
        return create_local_table(spark, [], _OWNER_FILES)
    matching_files = find_files(spark, folder, [EXPENSE_FILE, BUDGET_FILE])
    name, parent = (split_part("path", lit("/"), lit(index)) for index in (-1, -2))
    invalid_folder_error = raise_error(
        concat("path", lit(" is not in a folder named after its ledger id"))
    )
    ledger_id_col = (
        coalesce(parse_integer(parent), invalid_folder_error)
        if ledger_id is None
        else lit(ledger_id).cast("bigint")
    )

    is_small = col("length") <= LARGEST_WHOLE_FILE
    small_files = matching_files.filter(is_small).select(
        xxhash64("path"), ledger_id_col, name, col("content").cast("string"), lit(None)
    )
    large_files = (
        matching_files.filter(~is_small).select("path", ledger_id_col, name).collect()
    )
    parts = run_concurrently(
        spark, *[partial(_split_large_file, spark, *file) for file in large_files]
    )
    return reduce(
        DataFrame.union,
        [small_files, *parts],
        create_local_table(spark, [], _OWNER_FILES),
    )


def write_owner_folders(expenses: DataFrame, budgets: DataFrame, folder: str) -> None:
    """Write each owner's expenses (sorted by id) and budgets (by category) to a new folder, published when complete.

    Records are serialized and sorted in parallel, in parts of bounded size. A plain file can have only one writer,
    so a single task then concatenates each file's parts. Tasks write through Arrow, which supports HDFS, S3, GCS,
    Azure and mounted folders. A mounted folder must be available on every executor.
    """
    spark = expenses.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(f"{folder} already exists")
    temp_path = files.make_temp_path(folder)
    files.create_folder(spark, temp_path)
    root_uri = files.get_arrow_uri(spark, temp_path)
    headers = HEADERS

    def write_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = FileSystem.from_uri(root_uri)
        parts = (
            batch.slice(index, 1).to_pylist()[0]
            for batch in batches
            for index in range(len(batch))
        )
        for (ledger_id, name), file_parts in groupby(
            parts, itemgetter("ledger_id", "file_name")
        ):
            file_system.create_dir(f"{base_path}/{ledger_id}")
            # Use a unique temporary path, since another task attempt may be writing the same file.
            attempt_path = f"{base_path}/{ledger_id}/.{uuid.uuid4().hex}"
            with file_system.open_output_stream(
                attempt_path, buffer_size=1 << 16
            ) as file:
                file.write(f"{','.join(headers[name])}\n".encode())
                for part in file_parts:
                    records = chain.from_iterable(
                        map(repeat, part["records"], part["copies"])
                    )
                    file.writelines(map(b"".join, batched(records, _LINES_PER_PART)))
            file_system.move(attempt_path, f"{base_path}/{ledger_id}/{name}")
        yield from ()

    expense_id_bucket = expr(f"expense_id div {_LINES_PER_PART}")
    csv_parts = _render_csv_records(
        expenses, EXPENSE_FILE, ["expense_id", *EXPENSE_VALUES], expense_id_bucket
    ).union(
        _render_csv_records(
            budgets, BUDGET_FILE, ["category", "monthly_limit"], lit(0).cast("bigint")
        )
    )
    # Set the partition count explicitly, since the cost depends on file count rather than data size.
    partitioned = csv_parts.repartition(
        int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)), "ledger_id"
    )
    sorted_parts = partitioned.sortWithinPartitions("ledger_id", "file_name", "part")
    sorted_parts.mapInArrow(write_files, "nothing int").write.format("noop").mode(
        "append"
    ).save()
    files.publish(spark, temp_path, folder)


def _render_csv_records(
    rows: DataFrame, file_name: str, fields: list[str], part: Column
) -> DataFrame:
    """Return each file part's distinct CSV ``records``, sorted by the first field, with their counts in ``copies``."""
    row_counts = rows.groupBy("ledger_id", *fields).count()
    record = concat(join_fields(fields), lit("\n")).cast("binary").alias("record")
    sorted_lines = sort_array(collect_list(struct(fields[0], record, "count"))).alias(
        "lines"
    )
    parts = row_counts.groupBy(
        "ledger_id", lit(file_name).alias("file_name"), part.alias("part")
    ).agg(sorted_lines)
    return parts.withColumns(
        {"records": col("lines.record"), "copies": col("lines.count")}
    ).drop("lines")


def _split_large_file(
    spark: SparkSession, path: str, ledger_id: int, name: str
) -> DataFrame:
    """Split a large file into parts that each repeat the header, with file ids that preserve record order."""
    try:
        raw_csv = open_csv(spark, path)
    except UnreadableCsvError as error:
        return create_local_table(
            spark, [(0, ledger_id, name, "", error.problem)], _OWNER_FILES
        )
    header = ",".join(
        '"' + column_name.replace('"', '""') + '"' for column_name in raw_csv.header
    )
    sorted_records = sort_array(collect_list(struct("record_id", "record_text")))
    parts = raw_csv.records.groupBy(expr(f"record_id div {_LINES_PER_PART}"))
    csv_text = concat_ws("\r\n", lit(header), sorted_records["record_text"])
    return parts.agg(lit(ledger_id), lit(name), csv_text, lit(None))
