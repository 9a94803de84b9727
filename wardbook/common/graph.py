"""Iterative graph algorithms on DataFrames with 64-bit integer node IDs.

Intermediate results are materialized to truncate lineage and limit recomputation on executor loss.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.common.scratch import materialize, working_folder

# Number of Arrow batches per union-find chunk: by default 640,000 edges, or 10 MB.
BATCHES_AT_ONCE = 64
_EDGES_PER_TASK = 640_000

_CHECKPOINT_INTERVAL = 8


def connected_components(
    nodes: DataFrame, input_edges: DataFrame, output_dir: str | None = None
) -> DataFrame:
    """Add a connected ``component`` ID to ``nodes``. Edges have ``source`` and ``target`` columns.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020): nodes are relabelled with a hash
    that is bijective on 64-bit integers, and each merges into the lowest locally reachable label.
    The graph shrinks by a constant factor per iteration, so even a long path takes O(log n)
    iterations. The result is written to ``output_dir``, which defaults to a scratch folder.
    """
    components = nodes.withColumn("component", F.xxhash64("node"))
    with working_folder(nodes.sparkSession, "components") as folder:
        edges = materialize(_relabel_edges(input_edges), folder)
        while edge_count := edges.count():
            # Full partitions contract the graph much more than many nearly empty ones.
            coalesced_edges = edges.coalesce(edge_count // _EDGES_PER_TASK + 1)
            leaders = materialize(_find_local_leaders(coalesced_edges), folder)
            components = (
                components.join(
                    leaders.toDF("component", "leader"), "component", "left"
                )
                .withColumn(
                    "component", F.expr("xxhash64(coalesce(leader, component))")
                )
                .drop("leader")
            )
            contracted_edges = (
                edges.join(leaders.toDF("source", "one"), "source")
                .join(leaders.toDF("target", "other"), "target")
                .selectExpr("one AS source", "other AS target")
            )
            edges = materialize(_relabel_edges(contracted_edges), folder)
        return materialize(components, output_dir)


def _relabel_edges(edges: DataFrame) -> DataFrame:
    relabelled_edges = edges.filter("source != target").selectExpr(
        "xxhash64(least(source, target)) AS source",
        "xxhash64(greatest(source, target)) AS target",
    )
    return relabelled_edges.distinct()


def _find_local_leaders(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``leader``, the lowest ID reachable within any one chunk of edges.

    Direct neighbours are always considered, regardless of how the edges are partitioned.
    """

    # Nested so that it is pickled by value and executors don't need this package installed.
    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, BATCHES_AT_ONCE)):
            node_ids, indices = np.unique(
                pa.Table.from_batches(chunk).columns, return_inverse=True
            )
            endpoints = indices.reshape(2, -1)
            parent = np.arange(len(node_ids))
            while not np.array_equal(*endpoints):
                np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
                while not np.array_equal(parent, parent[parent]):
                    parent = parent[parent]
                endpoints = parent[endpoints]
            yield pa.record_batch([node_ids, node_ids[parent]], ["node", "leader"])

    return (
        edges.mapInArrow(union_find, "node long, leader long")
        .groupBy("node")
        .min("leader")
    )


def page_rank(
    nodes: DataFrame,
    hops: Sequence[DataFrame],
    damping: float = 0.85,
    tolerance: float = 0.0008,
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` to within a relative ``tolerance``.

    Rank propagates through ``hops`` in order, each an edge table with ``source``, ``target`` and
    ``share`` columns. An ordinary graph has one hop; extra hops let a dense subgraph be routed
    through intermediate nodes. Every hop needs a self-loop for each of ``nodes``, even if its
    share is 0.

    Dangling nodes distribute their rank uniformly, just like teleportation. The scores are thus
    proportional to the solution of x = 1 + damping * Px, which needs no global sum per iteration.
    Once no x changes by more than eps in an iteration, every x is within a factor of 1 +/- eps of
    that solution.
    """

    def update_ranks(ranks: DataFrame) -> DataFrame:
        contributions = ranks.selectExpr("node", "rank AS amount", "rank AS previous")
        for hop in hops:
            contributions = (
                hop.join(contributions, F.expr("source = node"))
                .groupBy(F.col("target").alias("node"))
                .agg(
                    F.expr("sum(amount * share) AS amount"),
                    F.expr("max(if(source = target, previous, NULL)) AS previous"),
                )
            )
        return contributions.selectExpr(
            "node", f"1 + {damping}D * amount AS rank", "previous"
        )

    ranks = nodes.select("node", F.lit(1 / (1 - damping)).alias("rank"))
    with working_folder(nodes.sparkSession, "ranks") as folder:
        while True:
            for _ in range(_CHECKPOINT_INTERVAL):
                ranks = update_ranks(ranks)
            ranks = materialize(ranks, folder)
            max_delta, total = ranks.selectExpr(
                "max(abs(rank - previous))", "sum(rank)"
            ).first()
            # Halve the tolerance because normalising by the total can double the error.
            if max_delta is None or max_delta <= tolerance / 2:
                return materialize(
                    ranks.select("node", (F.col("rank") / total).alias("score"))
                )
