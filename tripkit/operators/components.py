"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each iteration
maps every node to the node with the lowest hash among those it is known to be connected to, then relabels the
edges. The graph shrinks by a constant factor per iteration regardless of its topology, so even a long chain
takes a logarithmic number of iterations and the total work is linear.

As in a partial aggregation, each task first reduces its edges to one per node. The edges of a dense graph are
therefore never materialized or shuffled, and no neighbourhood or component is ever collected in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripkit.operators.batches import group_batches
from tripkit.operators.joins import (
    prepare_lookup,
    join_lookup,
    prepare_lookup_with_metrics,
)
from tripkit.workspace import checkpoint_with_metrics

# Approximate number of edges a task contracts at a time.
EDGES_PER_CHUNK = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component``, given undirected ``edges(a, b)`` between integer node ids.

    Each component is identified by an arbitrary one of its nodes.
    """
    stars, num_edges = _contract_to_stars(
        edges.selectExpr("bigint(a) AS a", "bigint(b) AS b"), seed=0
    )
    mappings = []
    while num_edges or not mappings:
        mapping, metrics = prepare_lookup_with_metrics(
            stars.groupBy("node").agg(F.min_by("hub", "rank").alias("moved_to"))
        )
        mappings.append(mapping)
        for endpoint_col, output_col in (("node", "a"), ("hub", "b")):
            stars = join_lookup(
                stars,
                mapping.toDF(endpoint_col, output_col),
                [endpoint_col],
                size=metrics["bytes"],
            )
        edges = (
            stars.filter("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        stars, num_edges = _contract_to_stars(edges, seed=len(mappings))

    # Compose the mappings in reverse so that every join except the last is smaller than the full graph.
    roots = mappings.pop()
    for mapping in reversed(mappings):
        joined = mapping.join(roots.toDF("moved_to", "root"), "moved_to", "left")
        roots = prepare_lookup(
            joined.selectExpr("node", "coalesce(root, moved_to) AS moved_to")
        )
    return roots.toDF("node", "component")


def _contract_to_stars(edges: DataFrame, seed: int) -> tuple[DataFrame, int]:
    """Reduce each task's edges to one per ``node``, linking it to its ``hub``, the lowest-ranked connected node.

    Returns these edges with the hub's ``rank``, and their count. ``seed`` gives each iteration its own node order.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in group_batches(batches, EDGES_PER_CHUNK):
            a, b, rank_a, rank_b = (
                column.to_numpy() for column in pa.Table.from_batches(chunk).columns
            )
            nodes, first_idx, endpoint_idx = np.unique(
                np.concatenate([a, b]), return_index=True, return_inverse=True
            )
            ranks = np.concatenate([rank_a, rank_b])[first_idx]
            order = np.argsort(ranks)
            hub_idx = order[
                local_connected_components(
                    *np.argsort(order)[endpoint_idx].reshape(2, -1), len(nodes)
                )
            ]
            yield pa.record_batch(
                [nodes[order], nodes[hub_idx], ranks[hub_idx]], ["node", "hub", "rank"]
            )

    ranked_edges = edges.selectExpr(
        "a", "b", f"xxhash64({seed}, a) AS rank_a", f"xxhash64({seed}, b) AS rank_b"
    )
    stars = ranked_edges.mapInArrow(
        contract_partition, "node long, hub long, rank long"
    )
    stars, metrics = checkpoint_with_metrics(stars, count=F.count("*"))
    return stars, metrics["count"]


def local_connected_components(
    a: np.ndarray, b: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label each of the nodes ``0 .. num_nodes - 1`` with the smallest node id in its connected component."""
    root = np.arange(num_nodes)
    while (is_unmerged := root[a] != root[b]).any():
        a, b = a[is_unmerged], b[is_unmerged]
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return root
