"""Distributed connected components using iterative graph contraction (based on Lulli et al., 2017)."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.llm.frames import skew_safe_left_join
from wearline.storage import checkpoint_dataframe

# At the default Arrow batch size of 10,000 rows, a task holds one million edges in memory at a time.
_BATCHES_PER_BLOCK = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list with its ``component``, the smallest node id reachable from it.

    ``edges`` must have non-null bigint columns ``a`` and ``b``. In each iteration, tasks find the local components of
    their edge blocks and label each with its smallest node, the *root*. Roots that share a node are connected by new
    edges, which form the next iteration's graph. Blocks are ranges of the sorted edges, so a high-degree node is split
    across tasks. The number of iterations is logarithmic in the longest path, and each iteration is checkpointed.
    """
    label_history = []
    edges = checkpoint_dataframe(edges)
    while True:
        symmetric_edges = edges.selectExpr(
            "inline(array((a AS a, b AS b), (b AS a, a AS b)))"
        )
        sorted_edges = symmetric_edges.repartitionByRange(
            "a", "b"
        ).sortWithinPartitions("a", "b")
        roots_by_node = sorted_edges.mapInArrow(
            _find_roots_by_block, "node bigint, root bigint"
        ).groupBy("node")
        nodes = checkpoint_dataframe(
            roots_by_node.agg(
                F.min("root").alias("component"), F.collect_set("root").alias("roots")
            )
        )
        label_history.append(nodes.drop("roots"))
        multi_root_nodes = nodes.filter("size(roots) > 1")
        if not multi_root_nodes.count():
            break
        edges = (
            multi_root_nodes.selectExpr("component AS a", "explode(roots) AS b")
            .filter("a <> b")
            .distinct()
        )

    labels = label_history.pop()
    for previous_labels in reversed(label_history):
        joined = skew_safe_left_join(
            previous_labels,
            labels.toDF("component", "merged"),
            "component",
            salt_by="node",
        )
        labels = joined.select(
            "node", F.coalesce("merged", "component").alias("component")
        )
    return labels


def _find_roots_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in map(pa.concat_batches, batched(batches, _BATCHES_PER_BLOCK)):
        nodes, endpoints = np.unique(
            np.stack([block["a"], block["b"]]), return_inverse=True
        )
        parent = np.arange(len(nodes))
        while endpoints.size:
            np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
            while (parent != parent[parent]).any():
                parent = parent[parent]
            endpoints = parent[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        yield pa.record_batch({"node": nodes, "root": nodes[parent]})
