"""Tests for partitioning by Karmarkar-Karp differencing and balanced shard assignment."""

import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    make_document_rows,
    generate_text,
    texts_by_id,
)
from tidytally.llm.queries import balanced_sharding
from tidytally.llm.sharding import (
    assign_shards,
    partition_by_differencing,
    write_shards,
)
from tidytally.sources.tables import read_table


def validate_and_get_shard_sizes(assignment_df, rows):
    """Validate sizes, checksums, duplicate colocation and slots, then return shard byte sizes in ascending order."""
    texts = texts_by_id(rows)
    assigned_rows = assignment_df.collect()
    loads = Counter()
    slots_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    assert sorted(row.doc_id for row in assigned_rows) == sorted(texts)
    for row in assigned_rows:
        text_bytes = texts[row.doc_id].encode()
        assert (row.size, row.text_crc32) == (
            len(text_bytes) + 1,
            zlib.crc32(text_bytes),
        )
        loads[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
        shards_by_text[text_bytes].add(row.shard)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(
        len(shards) == 1 for text_bytes, shards in shards_by_text.items() if text_bytes
    )
    return sorted(loads.values())


def compute_shard_loads(sizes, initial_loads):
    loads = list(initial_loads)
    for size, shard in zip(
        sizes, partition_by_differencing(sizes, initial_loads), strict=True
    ):
        loads[shard] += size
    return loads


def test_differencing_balances_better_than_greedy_largest_first():
    assert sorted(compute_shard_loads([8, 7, 6, 5, 4], [0, 0])) == [14, 16]
    sizes = [random.Random(seed).randrange(10**6, 10**7) for seed in range(400)]
    greedy_loads = [0] * 8
    for size in sorted(sizes, reverse=True):
        greedy_loads[greedy_loads.index(min(greedy_loads))] += size
    loads = compute_shard_loads(sizes, [0] * 8)
    assert 10 * (max(loads) - min(loads)) < max(greedy_loads) - min(greedy_loads)


def test_differencing_accounts_for_initial_loads():
    assert compute_shard_loads([5, 5, 3, 2], [10, 0, 5]) == [10, 10, 10]
    assert compute_shard_loads([], [1, 2]) == [1, 2]
    assert compute_shard_loads([4, 4], [0]) == [8]


def test_assigns_all_edge_case_documents_regardless_of_partitioning(spark):
    docs_df = create_documents_df(spark, EDGE_CASE_DOCUMENTS)
    assignment_df = assign_shards(docs_df)
    validate_and_get_shard_sizes(assignment_df, EDGE_CASE_DOCUMENTS)
    assert collect_sorted_rows(assignment_df) == collect_sorted_rows(
        assign_shards(docs_df.repartition(7))
    )


def test_balances_shards_at_scale_despite_large_duplicate_groups(spark, as_if_large):
    texts = (
        [generate_text(seed, 1 + seed % 90) for seed in range(2000)]
        + [generate_text(-1, 60)] * 1200
        + [generate_text(-2, 50)] * 150
    )
    rows = make_document_rows(texts)
    *other_loads, max_load = validate_and_get_shard_sizes(
        assign_shards(create_documents_df(spark, rows)), rows
    )
    assert max_load == 1200 * (len(generate_text(-1, 60)) + 1)
    assert other_loads[-1] - other_loads[0] < 100


def test_shards_are_written_in_slot_order(spark, tmp_path):
    docs_df = create_documents_df(
        spark, make_document_rows(generate_text(seed, 10) for seed in range(60))
    )
    assignment_df = assign_shards(docs_df, 3)
    write_shards(docs_df, assignment_df, str(tmp_path / "out"))
    for shard in range(3):
        part_files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot
            for part_file in part_files
            for slot in pq.read_table(part_file)["slot"].to_pylist()
        ]
        assert slots == list(range(assignment_df.filter(f"shard = {shard}").count()))


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(create_documents_df(spark, [])).collect() == []


def test_query_produces_eight_balanced_shards(spark, larger_sample_dir):
    assignment_df = balanced_sharding(spark, larger_sample_dir)
    loads = validate_and_get_shard_sizes(
        assignment_df, read_table(spark, larger_sample_dir, "documents").collect()
    )
    assert len(loads) == 8 and loads[-1] - loads[0] < 20
    assert collect_sorted_rows(
        assignment_df.select("law", "grown_shard").distinct()
    ) == [("bytes", None)]
