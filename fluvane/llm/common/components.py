"""Distributed connected components for graphs that do not fit on one machine."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, when

from fluvane.llm.common.frames import join_skewed
from fluvane.llm.common.scratch import Materializer
from fluvane.llm.common.workers import prepare_workers

_MAX_BUFFERED_BATCHES = 100


def connected_components(pairs: DataFrame, checkpoint: Materializer) -> DataFrame:
    """Return `(node, root)` for every non-root node in the two-column edge list `pairs`.

    A component's root is its smallest node. Large-star and small-star steps (Kiveris et al., 2014)
    alternate until every component is a star, which takes about log n steps even for a chain.
    Between steps each task contracts its local edges, which eliminates most of the iterations.
    """
    node_cols = pairs.columns
    edges = pairs.select(
        greatest(*node_cols).alias("node"), least(*node_cols).alias("root")
    )
    edges = checkpoint(_contract_local_edges(edges))
    while not _is_star_forest(edges):
        edges = checkpoint(
            _contract_local_edges(_large_star(checkpoint(_small_star(edges))))
        )
    return edges


def _contract_local_edges(edges: DataFrame) -> DataFrame:
    """Contract each partition's edges into stars, in bounded chunks, preserving connectivity."""

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, _MAX_BUFFERED_BATCHES):
            endpoints = np.stack(
                [column.to_numpy() for column in pa.Table.from_batches(chunk)]
            )
            yield pa.record_batch(
                list(_find_local_roots(endpoints)), names=["node", "root"]
            )

    prepare_workers(edges.sparkSession)
    return edges.hint("rebalance", "root").mapInArrow(
        contract_edges, "node long, root long"
    )


def _find_local_roots(endpoints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-root nodes of an in-memory edge list and their roots."""
    nodes, endpoints = np.unique(endpoints.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(0), endpoints.min(0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_leaf = roots != np.arange(len(nodes))
    return nodes[is_leaf], nodes[roots[is_leaf]]


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with an outgoing edge has no other edge, incoming or outgoing."""
    nodes = edges.selectExpr("stack(2, node, 1, root, 0) AS (node, points)")
    degrees = nodes.groupBy("node").agg(
        F.max("points").alias("points"), count("*").alias("edges")
    )
    return degrees.filter("points = 1 AND edges > 1").count() == 0


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    min_roots = edges.groupBy("node").agg(
        F.min("root").alias("least"), count("*").alias("edges")
    )
    source = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return (
        join_skewed(edges, min_roots, "node", "edges")
        .select(source.alias("node"), col("least").alias("root"))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum of its target and the target's neighbors."""
    pairs = edges.selectExpr("stack(2, node, root, root, root) AS (root, least)")
    min_roots = pairs.groupBy("root").agg(
        F.min("least").alias("least"), count("*").alias("edges")
    )
    joined = join_skewed(edges, min_roots, "root", "edges")
    return joined.select("node", col("least").alias("root"))
