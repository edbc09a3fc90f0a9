"""Connected components of a graph given as an edge list with bigint columns ``a`` and ``b``."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winnowry.operators.joins import lookup
from winnowry.sources.scratch import materialize

# Maximum number of Arrow batches of edges a task holds in memory, regardless of partition size.
_EDGE_BATCHES_PER_GRAPH = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` label of every ``node`` that has an edge.

    Each iteration draws a new pseudo-random ordering and labels every node with the lowest-ranked node
    reachable within any single partition. Nodes with the same label are contracted, and the remaining edges
    between labels feed the next iteration. This removes a constant fraction of the nodes for any graph, so
    even long chains converge in O(log n) iterations. See Łącki, Mirrokni and Włodarczyk, "Connected
    Components at Scale via Local Contractions" (2018).
    """
    label_mappings = []
    for iteration in count():
        representatives = materialize(
            _find_local_representatives(edges, iteration), "leaders"
        )
        if representatives.isEmpty():
            break
        labels = representatives.groupBy("node").agg(
            F.expr(f"min_by(leader, xxhash64({iteration}, leader)) AS component")
        )
        label_mappings.append(labels)
        relabeled = lookup(representatives, labels.toDF("node", "a"), "node", "inner")
        relabeled = lookup(
            relabeled,
            labels.toDF("leader", "b"),
            "leader",
            "inner",
            like=representatives,
        )
        edges = (
            relabeled.selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .filter("a <> b")
            .distinct()
        )

    components = (
        label_mappings.pop()
        if label_mappings
        else representatives.toDF("node", "component")
    )
    for labels in reversed(label_mappings):
        merged = lookup(labels, components.toDF("component", "merged"), "component")
        components = merged.selectExpr(
            "node", "coalesce(merged, component) AS component"
        )
    return components


def _find_local_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to its ``leader``: the node with the lowest hash reachable within the same chunk of edges."""

    # Nested functions are pickled by value, so the executors do not need this package installed.
    def find_representatives(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while edge_batches := list(islice(batches, _EDGE_BATCHES_PER_GRAPH)):
            a, b, rank_a, rank_b = (
                column.to_numpy()
                for column in pa.Table.from_batches(edge_batches).columns
            )
            _, first_indices, endpoints = np.unique(
                np.concatenate([rank_a, rank_b]), return_index=True, return_inverse=True
            )
            nodes = np.concatenate([a, b])[first_indices]
            endpoints = endpoints.reshape(2, -1)
            parent = np.arange(len(nodes))
            while (endpoints[0] != endpoints[1]).any():
                np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
                while (parent != parent[parent]).any():
                    parent = parent[parent]
                endpoints = parent[endpoints]
            yield pa.record_batch({"node": nodes, "leader": nodes[parent]})

    # For a fixed seed, xxhash64 is collision-free on bigints, so each node gets a unique rank.
    ranked = edges.selectExpr(
        "a", "b", f"xxhash64({seed}, a) AS rank_a", f"xxhash64({seed}, b) AS rank_b"
    )
    return ranked.mapInArrow(find_representatives, "node bigint, leader bigint")
