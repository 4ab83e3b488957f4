"""Distributed connected components for graphs whose edges do not fit on a single machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.sources.scratch import materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component. Roots themselves get no row.

    ``edges`` has two long columns. Two steps alternate until the graph is a star forest, as in
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): each edge's lower endpoint
    is replaced by that node's smallest neighbour, then each partition contracts its own edges. Edges
    are partitioned by their higher endpoint, so the centre of a large star does not cause skew. Each
    iteration is materialised to the shared scratch directory.
    """
    endpoint_cols = edges.columns
    edges = edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    edges = _contract_edges(edges.filter("node != root"))
    while not _is_star_forest(edges):
        # Materialise first, because Spark only splits a skewed join when neither side is an aggregate.
        min_neighbours = materialise(
            edges.groupBy("node").agg(F.min("root")).toDF("root", "lower")
        )
        relinked = edges.join(min_neighbours, "root", "left").select(
            "node", F.coalesce("lower", "root").alias("root")
        )
        edges = _contract_edges(relinked)
    return edges


def _contract_edges(edges: DataFrame) -> DataFrame:
    return materialise(
        edges.repartition("node").mapInArrow(
            _find_local_components, "node long, root long"
        )
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, node, TRUE, root, FALSE) AS (member, is_leaf)"
    )
    degrees = endpoints.groupBy("member").agg(
        F.bool_or("is_leaf").alias("is_leaf"), F.count("*").alias("degree")
    )
    return degrees.filter("is_leaf AND degree > 1").count() == 0


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edge_arrays = [np.stack([batch["node"], batch["root"]]) for batch in batches]
    if not edge_arrays:
        return
    nodes, endpoints = np.unique(np.hstack(edge_arrays), return_inverse=True)
    root = np.arange(len(nodes))
    while ((edge_roots := root[endpoints])[0] != edge_roots[1]).any():
        np.minimum.at(root, edge_roots.max(axis=0), edge_roots.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    is_leaf = nodes != nodes[root]
    yield pa.record_batch({"node": nodes[is_leaf], "root": nodes[root[is_leaf]]})
