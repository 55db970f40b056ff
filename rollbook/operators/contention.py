"""Resolve conflicts between statements whose outcome depends on earlier statements.

A statement that needs two resources at once, such as an old and a new id, or an id and a unique
name, succeeds only if earlier statements left both available. These dependencies form chains of
arbitrary length, which no fixed number of window functions can evaluate. They are resolved in four
steps:

1. Join each statement to the stored state of its ids and name. This resolves every statement that
   shares none of them with another.
2. Group the remaining statements into independent *clusters* using connected components.
3. Sort each cluster's statements after the stored rows they affect, and evaluate them
   sequentially. No task holds more than one bounded cluster or slice in memory.
4. Split oversized clusters, such as those around a hot id or name, into consecutive *slices* that
   run speculatively in parallel from assumed opening states. Slices before the first incorrect
   assumption are finalized, and the rest are rerun. Each iteration finalizes at least one more
   slice, so this converges to the exact serial result, typically in two or three iterations.
   Three kinds of chain would propagate an incorrect assumption across slices: key changes of a
   missing row, inserts that conflict alternately on id and name, and updates blocked on each
   other's ids or names. All three are traversed in full between iterations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    isnull,
    last,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from rollbook.operators.alternation import explode_claims, predict_insert_runs
from rollbook.operators.changes import (
    DELETE,
    INSERT,
    ORDER_COLUMNS,
    UPDATE,
    is_key_change,
    is_action,
    explode_affected_keys,
)
from rollbook.operators.components import (
    connected_components,
    connected_components_with_count,
)
from rollbook.operators.grouping import semi_join, aggregate_by_key, union_by_name
from rollbook.operators.hot_joins import join_lookups, join_lookup
from rollbook.operators.kernels import decide_in_order
from rollbook.operators.queues import reject_blocked_chains
from rollbook.operators.timeline import Timeline
from rollbook.scratch import materialize, materialize_counted
from rollbook.statuses import APPLIED, DUPLICATE_ID, DUPLICATE_NAME, NOT_FOUND

_SLICE_KEY = ("cluster", "slice")
_RESULT_COLUMNS = ("seq", "verdict", "cargo")
_ROW_FIELDS = ("label", "expires", "cargo")
_STORED_COLUMNS = ("at_old_id", "at_new_id", "namesakes")


def resolve_conflicts(
    statements: DataFrame, stored_rows: DataFrame, *keep_cols: str
) -> DataFrame:
    """Return ``(seq, verdict, cargo, *keep_cols)`` as if the statements ran serially.

    ``statements`` are changes with no missing keys, and ``stored_rows`` has the ``id`` of each
    existing row. Instead of a row image, both have three columns, null where not needed:

    ``label``
        A unique value: a statement may assign it only if no other row has it.
    ``expires``
        The ``seq`` from which the row's id is considered available. Its label remains reserved.
    ``cargo``
        An arbitrary payload preserved across updates. The result has the changed row's payload.
    """
    enriched = materialize(_with_stored_rows(statements, stored_rows))
    clusters, contended_count = connected_components_with_count(
        _build_conflict_edges(enriched)
    )
    # Spark would infer this filter for only one of the two joins, preventing reuse of this input.
    clusters = clusters.toDF("seq", "cluster").filter(isnotnull("cluster"))
    clustered = enriched.join(clusters, "seq", "left")
    uncontended = clustered.filter(isnull("cluster"))
    contended = clustered.filter(isnotnull("cluster"))

    timeline = Timeline(
        contended, "cluster", ORDER_COLUMNS, balance=False, size=contended_count
    )
    sliced = timeline.with_slice(contended, "slice")
    small_clusters = sliced.filter(col("slice") == 0)
    results = [
        _resolve_uncontended(uncontended),
        _decide(small_clusters, _get_stored_states(small_clusters)),
    ]
    if timeline.has_hot_keys:
        results += _resolve_slices(sliced.filter(col("slice") > 0))
    return union_by_name(
        *[result.select(*_RESULT_COLUMNS, *keep_cols) for result in results]
    )


def _with_stored_rows(statements: DataFrame, stored_rows: DataFrame) -> DataFrame:
    """Add the stored rows for both ids and ``namesakes``, the stored row count for the label."""
    rows_by_id = stored_rows.select("id", struct(*_ROW_FIELDS))
    lookups = {
        "old_id": rows_by_id.toDF("old_id", "at_old_id"),
        "new_id": rows_by_id.toDF("new_id", "at_new_id"),
        "label": aggregate_by_key(
            stored_rows.filter(isnotnull("label")), "label", namesakes=count("*")
        ),
    }
    return join_lookups(statements, lookups, spread="seq")


def _build_conflict_edges(enriched: DataFrame) -> DataFrame:
    """Build an edge from each statement to the first that claims or releases the same id or label.

    Ids and labels are hashed into a single key space; a hash collision only merges two clusters.
    """
    claims = enriched.select(
        "seq", explode_claims("old_id", "new_id", "label", "at_old_id.label")
    )
    first_claims = aggregate_by_key(claims, "claim", first=F.min("seq"))
    return join_lookup(claims, first_claims, "claim", "inner").select("seq", "first")


def _resolve_uncontended(enriched: DataFrame) -> DataFrame:
    def is_live(row_col: str) -> Column:
        return isnotnull(row_col) & ~(
            col(f"{row_col}.expires") <= col("seq")
        ).eqNullSafe(True)

    label_unchanged = (col("label") == col("at_old_id.label")).eqNullSafe(True)
    verdict = (
        when(isnotnull("old_id") & ~is_live("at_old_id"), NOT_FOUND)
        .when(
            ~col("new_id").eqNullSafe(col("old_id")) & is_live("at_new_id"),
            DUPLICATE_ID,
        )
        .when(col("namesakes") > label_unchanged.cast("int"), DUPLICATE_NAME)
        .otherwise(APPLIED)
    )
    payload = when(isnull("old_id"), col("cargo")).otherwise(col("at_old_id.cargo"))
    return enriched.withColumns(
        {"verdict": verdict, "cargo": when(verdict == APPLIED, payload)}
    )


def _get_stored_states(pieces: DataFrame) -> DataFrame:
    """Return the stored state of the ids and labels each slice references, without deduplicating.

    A state record has either ``new_id`` and the row with that id, or just a ``label``. ``holders``
    is the number of rows with that id or label.
    """
    id_structs = [
        struct(col(id_col).alias("new_id"), col(f"at_{id_col}").alias("row"))
        for id_col in ("old_id", "new_id")
    ]
    id_states = pieces.select(*_SLICE_KEY, inline(array(*id_structs))).filter(
        isnotnull("row")
    )
    label_states = pieces.select(
        *_SLICE_KEY, "label", col("namesakes").alias("holders")
    ).dropna()
    return union_by_name(
        id_states.select(*_SLICE_KEY, "new_id", "row.*", lit(1).alias("holders")),
        label_states,
    )


def _decide(pieces: DataFrame, balances: DataFrame) -> DataFrame:
    combined = union_by_name(pieces.drop(*_STORED_COLUMNS), balances).withColumn(
        "verdict", lit(None).cast("string")
    )
    ordered = combined.repartition(*_SLICE_KEY).sortWithinPartitions(
        *_SLICE_KEY, *ORDER_COLUMNS
    )
    return ordered.mapInArrow(decide_in_order, combined.schema.toNullable()).drop(
        "holders"
    )


def _resolve_slices(pieces: DataFrame) -> list[DataFrame]:
    """Iteratively resolve the slices of large clusters, initially assuming all statements apply.

    Returns the slices finalized by each iteration. Later iterations neither read nor write them.
    """
    pieces, labeled_insert_count = materialize_counted(
        pieces, is_action(INSERT) & isnotnull("label")
    )
    has_updates = not pieces.filter(is_action(UPDATE)).isEmpty()
    initial = materialize(_get_stored_states(pieces).distinct())
    predicted = pieces.withColumn("verdict", lit(APPLIED))
    is_pending = col("slice") >= col("first_wrong")
    finalized = []
    while True:
        assumed_states = materialize(_compute_opening_states(predicted, initial))
        outcomes = materialize(_decide(pieces, assumed_states))
        mismatched_states = _compute_opening_states(outcomes, initial).exceptAll(
            assumed_states
        )
        first_mismatches, pending_cluster_count = materialize_counted(
            aggregate_by_key(mismatched_states, "cluster", first_wrong=F.min("slice"))
        )
        if not pending_cluster_count:
            return [*finalized, outcomes]
        outcomes = join_lookup(outcomes, first_mismatches, "cluster")
        finalized.append(outcomes.filter(~is_pending.eqNullSafe(True)))

        # Later iterations start from the state after the finalized slices, not the stored table.
        masked_cols = {
            name: when(~is_pending, col(name)) for name in ("action", "verdict")
        }
        finalized_states = _compute_opening_states(
            outcomes.withColumns(masked_cols), initial
        ).filter("holders > 0")
        initial, pieces = (
            materialize(
                join_lookup(df, first_mismatches, "cluster")
                .filter(is_pending)
                .drop("first_wrong")
            )
            for df in (finalized_states, pieces)
        )
        predicted = _revert_phantom_key_changes(outcomes.filter(is_pending), initial)
        if has_updates:
            predicted = reject_blocked_chains(pieces, initial, predicted)
        if labeled_insert_count:
            predicted = predict_insert_runs(pieces, initial, predicted)


def _revert_phantom_key_changes(outcomes: DataFrame, initial: DataFrame) -> DataFrame:
    """Revert each chain of key changes that starts from a nonexistent row.

    A slice that changes the key of a row it incorrectly assumed to exist passes that assumption to
    the next slice. Otherwise corrected at only one slice per iteration, the whole chain is reverted
    here in a logarithmic number of steps using connected components.
    """
    is_in_place = col("old_id").eqNullSafe(col("new_id"))
    changes = outcomes.filter(
        (col("verdict") == APPLIED) & ~is_in_place | is_action(DELETE)
    )
    stored_ids = (
        initial.select("new_id").dropna().distinct().withColumn("id", col("new_id"))
    )
    events = union_by_name(
        explode_affected_keys(changes.select(*ORDER_COLUMNS, "old_id", "new_id")),
        stored_ids,
    )
    is_upsert = col("id").eqNullSafe(col("new_id"))
    state_after = struct("seq", is_upsert.alias("present"))
    with_prior_state = Timeline(events, "id", ORDER_COLUMNS, balance=False).previous(
        events, found=state_after
    )
    key_changes = materialize(
        with_prior_state.filter(is_key_change() & ~is_upsert).select("seq", "found")
    )

    source_exists = col("found.present").eqNullSafe(True)
    if key_changes.filter(~source_exists).isEmpty():
        return outcomes
    chains = connected_components(
        key_changes.filter(source_exists).select("seq", "found.seq")
    )
    chained = key_changes.join(chains.toDF("seq", "chain"), "seq", "left")
    chained = chained.withColumn("chain", coalesce("chain", "seq"))
    phantom_changes = semi_join(
        chained, chained.filter(~source_exists), "chain"
    ).select("seq", "chain")
    verdict = when(isnotnull("chain"), NOT_FOUND).otherwise(col("verdict"))
    return outcomes.join(phantom_changes, "seq", "left").withColumn("verdict", verdict)


def _slice_window(partition_col: str, through: int) -> WindowSpec:
    window = Window.partitionBy(partition_col).orderBy("slice")
    return window.rowsBetween(Window.unboundedPreceding, through)


def _compute_opening_states(outcomes: DataFrame, initial: DataFrame) -> DataFrame:
    """Compute each slice's opening state, given the ``outcomes`` of the earlier slices.

    Every id and label that a slice references gets a state record, so that two results can be
    compared. The windows process one row per slice rather than one per statement.
    """
    slice_rows = _rows_by_slice(outcomes, initial.filter(isnotnull("new_id")))
    id_states = slice_rows.select(
        *_SLICE_KEY,
        "new_id",
        "opening.*",
        isnotnull("opening").cast("bigint").alias("holders"),
    )

    label_deltas = array(
        struct(col("opening.label").alias("label"), lit(-1).alias("gain")),
        struct(col("closing.label").alias("label"), lit(1).alias("gain")),
    )
    label_entries = union_by_name(
        slice_rows.select(*_SLICE_KEY, inline(label_deltas)),
        outcomes.select(*_SLICE_KEY, "label", lit(0).alias("holders")),
        initial.filter(isnull("new_id")).select(*_SLICE_KEY, "label", "holders"),
    )
    preceding_window = _slice_window("label", through=-1)
    label_states = (
        label_entries.filter(isnotnull("label"))
        .groupBy(*_SLICE_KEY, "label")
        .agg(F.sum("gain").alias("gain"), F.max("holders").alias("holders"))
        .withColumn(
            "holders", col("holders") + zeroifnull(F.sum("gain").over(preceding_window))
        )
        .filter(isnotnull("holders"))
        .drop("gain")
    )
    return union_by_name(id_states, label_states)


def _rows_by_slice(outcomes: DataFrame, stored_rows: DataFrame) -> DataFrame:
    """Return the ``opening`` and ``closing`` row for each id in each slice that references it.

    Row existence is tracked separately from row values. An in-place update changes only the
    values, so it cannot restore a row that an earlier slice turns out to delete.
    """
    is_applied = col("verdict") == APPLIED
    is_upsert = col("id").eqNullSafe(col("new_id"))
    is_in_place = col("old_id").eqNullSafe(col("new_id"))

    def latest_where(value: Column, condition: Column) -> Column:
        return max_by(value, when(condition, struct(*ORDER_COLUMNS)))

    latest_writes = (
        explode_affected_keys(outcomes)
        .groupBy(*_SLICE_KEY, "id")
        .agg(
            latest_where(
                struct(is_upsert.alias("present"), "cargo"),
                is_applied & ~is_in_place | is_action(DELETE),
            ).alias("occupant"),
            latest_where(struct("label", "expires"), is_applied & is_upsert).alias(
                "values"
            ),
        )
        .withColumnRenamed("id", "new_id")
        .join(stored_rows, [*_SLICE_KEY, "new_id"], "left")
    )

    def row_after_slice(offset: int) -> Column:
        window = _slice_window("new_id", through=offset)
        row_state = coalesce(
            last("occupant", ignorenulls=True).over(window),
            struct(isnotnull("holders").alias("present"), "cargo"),
        )
        values = coalesce(
            last("values", ignorenulls=True).over(window), struct("label", "expires")
        )
        return when(row_state["present"], values.withField("cargo", row_state["cargo"]))

    return latest_writes.select(
        *_SLICE_KEY,
        "new_id",
        row_after_slice(-1).alias("opening"),
        row_after_slice(0).alias("closing"),
    )
