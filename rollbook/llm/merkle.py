"""Build a Merkle manifest: one root hash for a corpus and an inclusion proof for each document.

Each source has a tree over its documents, and a top-level tree combines the sources' subroots. Tree
levels are computed with window functions: ``lag`` and ``lead`` at fixed offsets fetch siblings, and
the parent hash is computed on the first child's row. Windows are partitioned by *block*, an aligned
range of nodes that reduces to one node after a few levels. This distributes a source of any size
across all tasks and lets several levels share one shuffle. Proofs are assembled top-down, after the
last shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    isnotnull,
    lag,
    last,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    transform,
    when,
)

from rollbook.llm.corpus import salted_join, get_shuffle_partitions
from rollbook.operators.grouping import aggregate_by_key
from rollbook.operators.hot_joins import join_lookups, join_lookup
from rollbook.operators.numbering import number_rows
from rollbook.scratch import materialize

DOCUMENT_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

_PROOF_SCHEMA = "array<struct<left string, right string>>"


def leaf_hash(columns: Sequence[str] = DOCUMENT_COLUMNS) -> Column:
    """Hash the columns with SHA-256, encoding each as ``<byte length>:<text>``, or ``-`` if null."""
    values = [col(name).cast("string") for name in columns]
    fields = [concat(octet_length(value), lit(":"), value) for value in values]
    return sha2(concat(*[coalesce(field, lit("-")) for field in fields]), 256)


def build_manifest(
    docs: DataFrame,
    columns: Sequence[str] = DOCUMENT_COLUMNS,
    fan_out: int = 3,
    block_nodes: int = 1024,
) -> DataFrame:
    """Return each document's ``doc_id``, ``source``, ``leaf``, ``subroot``, ``root`` and ``proof``.

    A source's leaves are sorted by ``doc_id``. Each group of ``fan_out`` nodes, including a shorter
    final group, is replaced by the SHA-256 of its hex digests until only the subroot remains. The
    subroots, sorted by source with nulls first, are reduced to the root in the same way. A proof has
    one step per level from the leaf up, with the ``left`` and ``right`` siblings each concatenated
    into one string. ``position`` is the zero-based global leaf index. No window partition exceeds
    ``block_nodes`` rows.

    Texts are hashed in full, and null hashes differently from empty. Null ids sort first within
    their source, and ties on id are broken by leaf hash. Duplicate rows each get a leaf. Columns
    outside ``columns`` are ignored, and empty input produces empty output.
    """
    if not 2 <= fan_out <= block_nodes:
        raise ValueError("fan_out must be at least 2, and at most block_nodes.")
    # Duplicate rows are interchangeable, so an arbitrary tiebreaker is enough to split them in the sort.
    hashed = docs.select("doc_id", "source", leaf_hash(columns).alias("node"))
    hashed = materialize(hashed.withColumn("copy", monotonically_increasing_id()))
    leaves = number_rows(
        hashed, "position", ["source", "doc_id", "node", "copy"], start=0
    ).rows
    leaves = leaves.withColumn("key", struct("source"))
    # A tree's id is the position of its first leaf, so trees sort in source order.
    extents = leaves.groupBy("key").agg(
        F.min("position").alias("tree"), count("*").alias("size")
    )
    trees = materialize(extents)
    nodes = salted_join(leaves, trees, "key", col("position"), "inner").select(
        *("tree", "size", "node"),
        (col("position") - col("tree")).alias("index"),
        struct("doc_id", "source", "position", col("node").alias("leaf")).alias("own"),
    )
    max_tree_size = trees.agg(F.max("size")).first()[0] or 0
    source_tiers, subroots = _build_trees(
        materialize(nodes), max_tree_size, fan_out, block_nodes
    )

    payload = struct("tree", col("node").alias("subroot")).alias("own")
    subroots, n_sources = number_rows(
        subroots.select("node", payload), "index", ["own.tree"], start=0
    )
    subroots = subroots.withColumns({"tree": lit(0), "size": lit(n_sources)})
    root_tiers, root = _build_trees(subroots, n_sources, fan_out, block_nodes)

    root_proof = root.select(
        "*", array().cast(_PROOF_SCHEMA).alias("proof"), struct("node").alias("tops")
    )
    source_proofs = _propagate_proofs(root_tiers, root_proof).select(
        "own.tree",
        lit(0).alias("index"),
        "proof",
        struct("own.subroot", col("tops.node").alias("root")).alias("tops"),
    )
    return _propagate_proofs(source_tiers, materialize(source_proofs)).select(
        "own.*", "tops.*", "proof"
    )


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the Merkle root from a leaf hash and its inclusion proof."""

    def hash_parent(node: Column, step: Column) -> Column:
        return sha2(concat(step["left"], node, step["right"]), 256)

    return aggregate(proof, leaf, hash_parent)


def proof_digest(proof: Column | str) -> Column:
    """Return the SHA-256 of all siblings in a proof, ordered by level and then left to right."""
    siblings = transform(proof, lambda step: concat(step["left"], step["right"]))
    return sha2(array_join(siblings, ""), 256)


def verify_documents(
    docs: DataFrame, manifest: DataFrame, columns: Sequence[str] = DOCUMENT_COLUMNS
) -> DataFrame:
    """Verify the current contents of a corpus, or any subset of it, against its manifest.

    Returns one row per document: its ``doc_id``, the other columns of its manifest entry, the
    ``folded_root`` recomputed from its current leaf hash and the stored proof, and ``verified``,
    which is true if that equals the root. If several entries share an id, including a null id, the
    first with a matching leaf is used, falling back to the first overall. Duplicate rows each get a
    result. A document without an entry gets nulls and is not verified. Other columns are ignored,
    and empty input produces empty output.
    """
    key = struct("doc_id").alias("key")
    hashed = docs.select(
        key, struct("doc_id", leaf_hash(columns).alias("leaf")).alias("present")
    )
    # Duplicate rows are interchangeable, so an arbitrary id is enough to distribute them in the joins.
    hashed = materialize(hashed.withColumn("copy", monotonically_increasing_id()))
    leaf_key = struct("doc_id", "leaf").alias("present")
    entries = materialize(manifest.select(key, leaf_key, "position"))
    position_lookups = {
        "present": entries.groupBy("present").agg(F.min("position").alias("same")),
        "key": entries.groupBy("key").agg(F.min("position").alias("first")),
    }
    position = coalesce("same", "first").alias("position")
    matched = materialize(
        join_lookups(hashed, position_lookups).select("present", "copy", position)
    )
    return (
        join_lookup(matched, manifest, "position")
        .withColumn("doc_id", col("present.doc_id"))
        .withColumn("folded_root", compute_root_from_proof("present.leaf", "proof"))
        .withColumn("verified", (col("folded_root") == col("root")).eqNullSafe(True))
        .select(*manifest.columns, "folded_root", "verified")
    )


def find_missing_documents(docs: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``source`` and ``leaf`` for manifest entries whose id is not in ``docs``."""
    key = struct("doc_id").alias("key")
    entries = manifest.select(key, "position", "doc_id", "source", "leaf")
    missing = join_lookup(
        entries, aggregate_by_key(docs.select(key), "key"), "key", "left_anti"
    )
    return missing.drop("key", "position")


def _build_trees(
    nodes: DataFrame, max_tree_size: int, fan_out: int, block_nodes: int
) -> tuple[list[DataFrame], DataFrame]:
    """Reduce each ``tree`` of up to ``max_tree_size`` nodes to its root hash.

    Returns the tiers in bottom-up order and the root of every tree. Each tier row holds its proof
    steps within its block, and each tier has one row per block of the tier below.
    """
    tiers = []
    while max_tree_size > 1 or not tiers:
        levels = 1
        while (
            fan_out**levels < max_tree_size and fan_out ** (levels + 1) <= block_nodes
        ):
            levels += 1
        block_size = fan_out**levels
        tiers.append(
            _hash_block_levels(
                nodes.withColumn("block", _int_divide("index", block_size)),
                levels,
                fan_out,
            )
        )
        block_roots = tiers[-1].filter(col("index") % block_size == 0)
        n_blocks = _int_divide(col("size") + (block_size - 1), block_size).alias("size")
        nodes = materialize(
            block_roots.select("tree", col("block").alias("index"), n_blocks, "node")
        )
        max_tree_size = -(-max_tree_size // block_size)
    return tiers, nodes


def _hash_block_levels(nodes: DataFrame, levels: int, fan_out: int) -> DataFrame:
    """Hash ``levels`` tree levels within each block and add each row's proof ``steps``.

    A node is stored on the first row of its subtree, so adjacent nodes on a level are a fixed number
    of rows apart. In the result, ``node`` holds the block's root on the block's first row.
    """
    window = Window.partitionBy("tree", "block").orderBy("index")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    df = nodes.repartition(get_shuffle_partitions(nodes), "tree", "block")
    step_cols = [f"step_{level}" for level in range(levels)]
    for level, step_col in enumerate(step_cols):
        stride = fan_out**level
        node_index = _int_divide("index", stride)
        n_nodes = _int_divide(col("size") + (stride - 1), stride)
        child_index = node_index % fan_out
        n_children = least(n_nodes - (node_index - child_index), lit(fan_out))
        offsets = range(1, fan_out)
        left = [
            when(child_index >= n, lag("node", n * stride).over(window))
            for n in reversed(offsets)
        ]
        right = [
            when(child_index + n < n_children, lead("node", n * stride).over(window))
            for n in offsets
        ]
        siblings = concat_ws("", *left).alias("left"), concat_ws("", *right).alias(
            "right"
        )
        df = df.withColumn(
            step_col, when(isnotnull("node") & (n_nodes > 1), struct(*siblings))
        )
        parent = sha2(concat(f"{step_col}.left", "node", f"{step_col}.right"), 256)
        df = df.withColumn(
            "node", when(n_nodes == 1, col("node")).when(child_index == 0, parent)
        )
    steps = array(
        *[
            last(step_col, ignorenulls=True).over(running_window)
            for step_col in step_cols
        ]
    )
    return df.withColumn("steps", array_compact(steps)).drop(*step_cols)


def _propagate_proofs(tiers: list[DataFrame], parents: DataFrame) -> DataFrame:
    """Return the bottom tier with each row's full ``proof`` and the ``tops`` from ``parents``."""
    for tier in reversed(tiers):
        block_proofs = parents.select(
            "tree", col("index").alias("block"), "proof", "tops"
        )
        parents = tier.join(block_proofs, ["tree", "block"]).withColumn(
            "proof", concat("steps", "proof")
        )
    return parents


def _int_divide(dividend: Column | str, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))
