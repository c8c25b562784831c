"""Connected components of an undirected graph of 64-bit node ids.

Every task joins the edges it holds into stars around their smallest node, with arrays and
no further shuffle. A node that several tasks have seen links the centres of its stars; those
links are a smaller graph, which is solved in the same way until it fits one task. No step
gathers the neighbours of a node or the members of a component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestflow.session import store

# Edges that one task joins in memory: 16 bytes each, and a few times that while it works.
EDGES_PER_TASK = 1_000_000


def connected_components(edges: DataFrame, edges_per_task: int = EDGES_PER_TASK) -> DataFrame:
    """``(node, component)`` for every node of ``edges``; the component is its smallest node.

    ``edges`` has the long columns ``src`` and ``dst``, in either direction and with repeats.
    An edge from a node to itself makes the node part of the result.
    """
    edges = store(edges.select("src", "dst"), "edges")
    tasks = max(1, -(-edges.count() // edges_per_task))
    stars = edges.repartition(tasks).mapInArrow(_join_edges, "node long, component long")
    if tasks == 1:
        return stars
    stars = store(stars, "stars")
    nearest = store(stars.groupBy("node").agg(F.min("component").alias("centre")), "centres")
    links = (stars.join(nearest, "node").filter("component <> centre")
             .select(F.col("component").alias("src"), F.col("centre").alias("dst")).distinct())
    joined = store(connected_components(links, edges_per_task), "joined")
    return (nearest.join(joined.withColumnRenamed("node", "centre"), "centre", "left")
            .select("node", F.coalesce("component", "centre").alias("component")))


def _join_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    columns = [(b["src"].to_numpy(), b["dst"].to_numpy()) for b in batches if len(b)]
    if not columns:
        return
    src, dst = (np.concatenate(c) for c in zip(*columns))
    nodes, places = np.unique(np.concatenate([src, dst]), return_inverse=True)
    root = np.arange(len(nodes))
    a, b = places[:len(src)], places[len(src):]
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low != high
        if not apart.any():
            break
        a, b = low[apart], high[apart]
        np.minimum.at(root, b, a)
        while not np.array_equal(further := root[root], root):
            root = further
    for start in range(0, len(nodes), 100_000):
        part = slice(start, start + 100_000)
        yield pa.RecordBatch.from_pydict({"node": nodes[part], "component": nodes[root[part]]})
