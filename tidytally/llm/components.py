"""Compute connected components from an edge list."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from tidytally.llm.tables import staged, stage_and_count
from tidytally.operators.skew.joins import salted_join
from tidytally.session import task_rows

EDGES_SCHEMA = "high long, low long"


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one edge from each non-root node to its component's root, the minimum node ID.

    Expects staged ``(high, low)`` edges with high > low. Alternates the large-star and small-star steps of
    Kiveris et al. (2014) until the graph is a star forest, which takes logarithmically many steps even on a
    chain. Each step is an aggregation and a salted join, so adjacency lists are never collected. Each step is
    also materialized, so losing an executor recomputes only one step. Once the edge count fits in a single
    task, that task finishes the computation locally.
    """
    n_edges = edges.count()
    while n_edges > task_rows(edges.sparkSession):
        if _is_star_forest(edges):
            return edges
        edges, n_edges = stage_and_count(
            _small_star(staged(_large_star(edges, n_edges)), n_edges)
        )
    return staged(edges.coalesce(1).mapInArrow(_reduce_partition, EDGES_SCHEMA))


def local_connected_components(edges: np.ndarray) -> pa.RecordBatch:
    """Compute the same result as ``connected_components`` in memory, from an array with one edge per row."""
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(-1, 2)
    parent = np.arange(len(nodes))
    while len(endpoints):
        np.minimum.at(parent, endpoints.max(axis=1), endpoints.min(axis=1))
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
        endpoints = parent[endpoints]
        endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
    is_non_root = parent != np.arange(len(nodes))
    return pa.record_batch(
        {"high": nodes[is_non_root], "low": nodes[parent[is_non_root]]}
    )


def _large_star(edges: DataFrame, n_edges: int) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    min_neighbors = staged(
        edges.groupBy(col("high").alias("node")).agg(F.min("low").alias("lowest"))
    )
    joined = salted_join(
        edges,
        min_neighbors.withColumnRenamed("node", "low"),
        ["low"],
        "left",
        rows=n_edges,
    )
    return joined.select("high", coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame, n_edges: int) -> DataFrame:
    """Connect each node and its smaller neighbors to its minimum neighbor."""
    min_neighbors = staged(edges.groupBy("high").agg(F.min("low").alias("lowest")))
    node = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    joined = salted_join(edges, min_neighbors, ["high"], rows=n_edges)
    return joined.select(node.alias("high"), col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return degrees.filter((col("is_high") == 1) & (col("degree") > 1)).isEmpty()


def _reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if edge_arrays := [
        np.column_stack([batch["high"], batch["low"]]) for batch in batches
    ]:
        yield local_connected_components(np.concatenate(edge_arrays))
