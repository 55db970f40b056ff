"""Connected components of a graph of 64-bit ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from rollbook.operators.hot_joins import join_lookups, join_lookup
from rollbook.operators.kernels import label_components
from rollbook.scratch import materialize, materialize_counted
from rollbook.session import max_rows_per_task


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node in the two-column ``edges`` with a ``component``, the id of a member node.

    The graph is reduced by randomized contraction (Bögeholz, Brand and Todor, "In-database
    connected component analysis", 2020). Each iteration merges every node into the neighbor with
    the smallest hash, which removes a constant fraction of the nodes in both long chains and star
    graphs. A high-degree node's edges are distributed across tasks. Once the remaining graph fits
    in one task, it is labeled directly. Self-loops and edges with a null endpoint are ignored.
    """
    return connected_components_with_count(edges)[0]


def connected_components_with_count(edges: DataFrame) -> tuple[DataFrame, int]:
    """Return the ``connected_components`` and the node count, computed during materialization."""
    remaining_edges, edge_count = _deduplicate_edges(edges.toDF("a", "b"))
    contractions: list[DataFrame] = []
    while edge_count > max_rows_per_task(edges.sparkSession):
        leaders = materialize(
            _min_hash_neighbors(remaining_edges, seed=len(contractions))
        )
        contractions.append(leaders)
        contracted = join_lookups(
            remaining_edges,
            {
                endpoint: leaders.toDF(endpoint, f"{endpoint}_leader")
                for endpoint in "ab"
            },
        )
        remaining_edges, edge_count = _deduplicate_edges(
            contracted.select("a_leader", "b_leader").toDF("a", "b")
        )

    # At most max_rows_per_task edges remain after the loop, so a single partition is safe.
    labels = remaining_edges.coalesce(1).mapInArrow(
        label_components, "node bigint, component bigint"
    )
    for leaders in reversed(contractions):
        leader_labels = materialize(labels).toDF("leader", "component")
        labels = join_lookup(leaders, leader_labels, "leader").select(
            "node", coalesce("component", "leader").alias("component")
        )
    return materialize_counted(labels)


def _deduplicate_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    valid_edges = edges.filter(col("a") != col("b"))
    canonical_edges = valid_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return materialize_counted(canonical_edges.distinct())


def _min_hash_neighbors(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the smallest hash among itself and its neighbors."""
    ranked_endpoints = [
        struct(xxhash64(lit(seed), endpoint).alias("rank"), col(endpoint).alias("node"))
        for endpoint in ("a", "b")
    ]
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), least(*ranked_endpoints).alias("bid")
    )
    return candidates.groupBy("node").agg(
        min_by("bid.node", "bid.rank").alias("leader")
    )
