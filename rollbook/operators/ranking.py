"""List ranking: compute each node's distance from its root in a forest of arbitrary depth."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, zeroifnull

from rollbook.operators.grouping import semi_join
from rollbook.operators.kernels import leave_block
from rollbook.scratch import materialize, materialize_counted


def rank_lists(edges: DataFrame) -> DataFrame:
    """Compute ``(node, root, depth)`` from ``(block, node, parent)`` edges.

    Every node has one row, and a parent without a row is a root. The graph must be acyclic. A
    ``block`` is any set of nodes that fits in one task; fewer cross-block edges mean less work.

    This is a parallel prefix over the blocks. Each node is first pointed at its nearest ancestor
    outside its block. Only those ancestors, the *boundary nodes*, take part in pointer jumping,
    which doubles the distance each pointer covers per pass. A list spanning n blocks therefore
    takes about log2(n) passes over n rows, plus one to resolve the remaining nodes.
    """
    compressed_df = edges.groupBy("block").applyInArrow(
        leave_block, "node bigint, root bigint, depth bigint"
    )
    nodes_df = materialize(compressed_df)
    ancestors_df = nodes_df.select(col("root").alias("node"))
    boundary_df, updated_count = materialize_counted(
        semi_join(nodes_df, ancestors_df, "node")
    )
    while updated_count:
        boundary_df, updated_count = materialize_counted(
            _jump(boundary_df, boundary_df), col("moved")
        )
    return _jump(nodes_df, boundary_df).drop("moved")


def _jump(nodes: DataFrame, boundary_nodes: DataFrame) -> DataFrame:
    """Run one pointer-jumping step, advancing each pointer at a boundary node to its target."""
    next_hop_df = boundary_nodes.select("node", "root", "depth").toDF(
        "root", "beyond", "further"
    )
    return nodes.join(next_hop_df, "root", "left").select(
        "node",
        coalesce("beyond", "root").alias("root"),
        (col("depth") + zeroifnull("further")).alias("depth"),
        isnotnull("beyond").alias("moved"),
    )
