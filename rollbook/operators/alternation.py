"""Resolve runs of inserts that alternately conflict on id and unique name, without a serial scan.

In ``(1, a) (1, b) (2, b) (2, c) (3, c) ...`` each insert conflicts with one earlier insert, and
succeeds if and only if that one fails. Its verdict therefore follows from the verdict at the root
of its run and the parity of its distance to that root. List ranking computes all distances at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    isnotnull,
    isnull,
    lag,
    lit,
    row_number,
    size,
    struct,
    when,
    xxhash64,
)

from rollbook.operators.changes import INSERT, is_action
from rollbook.operators.grouping import anti_join, aggregate_by_key, union_by_name
from rollbook.operators.hot_joins import join_lookup
from rollbook.operators.ranking import rank_lists
from rollbook.scratch import materialize, materialize_counted
from rollbook.statuses import APPLIED, REFUSED


def explode_claims(*columns: str) -> Column:
    """Explode the non-null ids and labels in ``columns`` into one hashed ``claim`` per row."""
    hashes = [when(isnotnull(name), xxhash64(name)) for name in columns]
    return explode(array_compact(array(*hashes))).alias("claim")


def predict_insert_runs(
    statements: DataFrame, balances: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Correct the ``verdict`` and ``cargo`` in ``predictions`` for inserts that belong to runs.

    ``statements`` and their initial ``balances`` are the slices from ``contention``, which verifies
    the result. A run rooted at an insert with multiple conflicts uses the existing prediction for
    that insert. Failed inserts get the generic 'refused' verdict.
    """
    inserts = statements.filter(is_action(INSERT))
    insert_claims = inserts.select(
        "cluster", "slice", "seq", explode_claims("new_id", "label")
    )
    is_unmodified = ~(col("disturbed_at") < col("seq")).eqNullSafe(True)
    claim_states = _initial_claim_states(statements, balances)
    claims = materialize(
        join_lookup(insert_claims, claim_states, "claim").filter(is_unmodified)
    )

    rejected = materialize(_find_conflicting_inserts(claims))
    candidates = anti_join(claims, rejected, "seq")
    nodes, n_edges = materialize_counted(
        _find_conflict_parents(candidates), isnotnull("parent")
    )
    if not n_edges:
        return predictions

    known_outcomes = union_by_name(
        rejected.withColumn("wins", lit(False)),
        nodes.filter(isnull("parent")).select("seq", lit(True).alias("wins")),
    )
    succeeds = coalesce("wins", col("verdict") == APPLIED)
    roots = (
        predictions.join(known_outcomes, "seq", "left")
        .select("seq", succeeds)
        .toDF("root", "root_wins")
    )
    edges = nodes.filter(isnotnull("parent")).withColumnRenamed("seq", "node")
    ranked = rank_lists(edges).join(roots, "root")
    inferred_outcomes = ranked.select(
        "node", col("root_wins") == (col("depth") % 2 == 0)
    )

    resolved = union_by_name(
        known_outcomes, inferred_outcomes.toDF("seq", "wins")
    ).join(inserts, "seq")
    verdict = when(col("wins"), APPLIED).otherwise(REFUSED).alias("verdict")
    run_predictions = resolved.select("seq", struct(verdict, "cargo").alias("foreseen"))
    corrections = {
        name: coalesce(f"foreseen.{name}", name) for name in ("verdict", "cargo")
    }
    corrected = predictions.join(run_predictions, "seq", "left").withColumns(
        corrections
    )
    return materialize(corrected.drop("foreseen"))


def _initial_claim_states(statements: DataFrame, balances: DataFrame) -> DataFrame:
    """Return each claim's initial ``held`` state and the first update or delete that may change it.

    Such a statement affects the keys it references and the label of any row that may have its old id.
    """
    non_inserts = statements.filter(~is_action(INSERT))
    first_changes = aggregate_by_key(
        non_inserts, "old_id", seq=F.min("seq")
    ).withColumnRenamed("old_id", "new_id")
    id_labels = union_by_name(
        statements.select("new_id", "label"), balances.select("new_id", "label")
    )
    events = union_by_name(
        balances.select(explode_claims("new_id", "label"), lit(True).alias("held")),
        non_inserts.select("seq", explode_claims("old_id", "new_id", "label")),
        id_labels.dropna()
        .join(first_changes, "new_id")
        .select("seq", explode_claims("label")),
    )
    return aggregate_by_key(
        events, "claim", held=bool_or("held"), disturbed_at=F.min("seq")
    )


def _find_conflicting_inserts(claims: DataFrame) -> DataFrame:
    """Return the ``seq`` of inserts that claim a held key or repeat both keys of an earlier insert."""
    inserts = claims.groupBy("seq").agg(
        bool_or("held").alias("held"),
        when(count("*") == 2, bit_xor("claim")).alias("both"),
    )
    key_pairs = inserts.filter(isnotnull("both"))
    duplicates = key_pairs.join(
        aggregate_by_key(key_pairs, "both", first=F.min("seq")), "both"
    ).filter("seq > first")
    return union_by_name(inserts.filter("held"), duplicates).select("seq").distinct()


def _find_conflict_parents(claims: DataFrame) -> DataFrame:
    """Return ``(block, seq, parent)`` for inserts with one earlier conflict, or none (null parent).

    Only the first two inserts per claim matter, and Spark applies that limit before the shuffle.
    """
    claim_window = Window.partitionBy("claim").orderBy("seq")
    first_two = claims.withColumn("place", row_number().over(claim_window)).filter(
        "place <= 2"
    )
    return (
        first_two.withColumn("rival", lag("seq").over(claim_window))
        .groupBy(xxhash64("cluster", "slice").alias("block"), "seq")
        .agg(count("*").alias("claims"), collect_set("rival").alias("rivals"))
        .filter((col("claims") == 2) & (size("rivals") <= 1))
        .select("block", "seq", get("rivals", 0).alias("parent"))
    )
