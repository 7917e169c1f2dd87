"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorloom.llm.frames import stage
from sensorloom.operators.rows import prepare_for_skew_join

# Number of edges a task contracts at a time, using about 100 MB of memory.
MAX_BUFFERED_EDGES = 1 << 20

_EDGE_SCHEMA = "node long, root long"


def connected_components(
    edges: DataFrame, max_buffered_edges: int = MAX_BUFFERED_EDGES
) -> DataFrame:
    """Return each ``node`` with its ``root``, the smallest node in its component.

    ``edges`` has two long columns, and self-loops are ignored. In each iteration, tasks contract
    their local edges into stars. Each node then hooks onto its smallest neighbour and pointer-jumps
    to that neighbour's parent, halving path lengths (Liu and Tarjan, SOSA 2019). Every iteration is
    staged. Iteration stops when the graph is a star forest or fits in a single contraction.
    """

    def contract_edges(df: DataFrame, include_roots: bool = False) -> DataFrame:
        stars = df.mapInArrow(
            partial(_contract_partition, max_buffered_edges), _EDGE_SCHEMA
        )
        return stage(
            stars if include_roots else stars.filter("node != root"), "component-edges"
        )

    endpoint_cols = edges.columns
    edges = edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    edges = stage(edges.filter("node != root").distinct(), "component-edges")
    while edges.count() > max_buffered_edges:
        if _is_star_forest(edges):
            return edges.union(
                edges.select(F.col("root").alias("node"), "root").distinct()
            )
        edges = contract_edges(_hook_to_parents(edges).hint("rebalance", "node"))
    return contract_edges(edges.coalesce(1), include_roots=True)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.inline(F.expr("array((node, 1 AS up), (root AS node, 0 AS up))"))
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("up").alias("up"), F.count("*").alias("degree")
    )
    return not degrees.filter("up > 0 AND degree > 1").count()


def _hook_to_parents(edges: DataFrame) -> DataFrame:
    parents = prepare_for_skew_join(
        edges.groupBy("node").agg(F.min("root").alias("parent"))
    )
    joined = edges.join(parents, "node").join(
        parents.toDF("root", "above"), "root", "left"
    )
    is_parent_edge = F.col("root") == F.col("parent")
    return joined.select(
        F.when(is_parent_edge, F.col("node")).otherwise(F.col("parent")).alias("node"),
        F.coalesce("above", "root").alias("root"),
    )


def _contract_partition(
    limit: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= limit:
            yield _contract_to_stars(pa.concat_batches(buffer))
            buffer = []
    if buffer:
        yield _contract_to_stars(pa.concat_batches(buffer))


def _contract_to_stars(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Return one edge from each node to the smallest node reachable within this batch."""
    nodes, endpoints = np.unique(
        np.stack([edges["node"], edges["root"]]), return_inverse=True
    )
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
    return pa.record_batch({"node": nodes, "root": nodes[roots]})
