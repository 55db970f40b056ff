"""Execute a batch of single-row statements with the same results as serial execution.

*Statements* are changes that have not been executed yet. They have an extra column, ``fault``: the
status of the first constraint that their own values violate, or null. An action other than INSERT,
UPDATE or DELETE only reads the row at ``old_id``.

Most statements need no iteration. A key exists after a valid INSERT and is absent after a DELETE,
whether or not the statement succeeded. One running window per key therefore gives the state each
statement sees. Only statements that claim two resources at once go through ``contention``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    lower,
    struct,
    when,
)

from rollbook.operators.changes import (
    DELETE,
    INSERT,
    ORDER_COLUMNS,
    UPDATE,
    WRITES,
    table_to_patch,
    is_key_change,
    is_action,
    explode_affected_keys,
    get_stored_events,
)
from rollbook.operators.contention import resolve_conflicts
from rollbook.operators.grouping import union_by_name
from rollbook.operators.hot_joins import join_lookup, semi_join_by_key
from rollbook.operators.keys import fill_missing_ids
from rollbook.operators.numbering import NumberedRows
from rollbook.operators.schema import apply_defaults
from rollbook.operators.timeline import Timeline
from rollbook.operators.validate import with_validation_fault
from rollbook.scratch import materialize
from rollbook.spec import TableSpec
from rollbook.statuses import APPLIED, DUPLICATE_ID, NOT_FOUND


def was_applied() -> Column:
    """Return whether an outcome's statement succeeded."""
    return col("status") == APPLIED


def target_id() -> Column:
    """Return the key a statement targets: ``new_id`` for an INSERT, otherwise ``old_id``."""
    return when(is_action(INSERT), col("new_id")).otherwise(col("old_id"))


def requests_to_statements(
    requests: DataFrame,
    spec: TableSpec,
    order_column: str,
    start_id: int = 1,
    parent: DataFrame | None = None,
) -> NumberedRows:
    """Convert requests to statements: apply defaults, validate values and assign ids to inserts.

    A request has an ``action`` and the table's columns. An UPDATE also changes the key if it has
    a ``new_id``. Ids are assigned before any rejection, so a failed insert still consumes its id.
    """
    validated = with_validation_fault(
        apply_defaults(requests, spec.defaults), spec, parent, is_action(INSERT)
    )
    requested_key = col("new_id") if "new_id" in requests.columns else col(spec.key)
    projected = validated.select(
        order_column, "action", *spec.columns, requested_key.alias("new_id"), "fault"
    )
    numbered, next_id = fill_missing_ids(
        projected, spec.key, order_column, start_id, is_action(INSERT)
    )
    writes_row = is_action(INSERT, UPDATE)
    key = col(spec.key)
    statements = numbered.select(
        lit(None).cast("timestamp_ntz").alias("at"),
        col(order_column).alias("seq"),
        "action",
        when(~is_action(INSERT), key).alias("old_id"),
        when(is_action(INSERT), key)
        .when(writes_row, coalesce("new_id", key))
        .alias("new_id"),
        when(writes_row, struct(*spec.payload)).alias("after"),
        when(writes_row, col("fault")).alias("fault"),
    )
    return NumberedRows(statements, next_id)


def run_statements(
    table: DataFrame,
    statements: DataFrame,
    spec: TableSpec,
    kept: tuple[str, ...] = (),
    expires: str | None = None,
    key_changes: bool = True,
) -> DataFrame:
    """Execute the statements against ``table`` in order, and return one outcome for each.

    An *outcome* is the statement as a change record, with the matched row as ``before``, and a
    ``status``. The status is the first of these that applies: 'not_found', the statement's fault,
    'duplicate_id', 'duplicate_name', 'applied'. Only applied statements affect later ones.

    Args:
        table: The initial snapshot.
        statements: Read several times, so they should be cheap to read.
        spec: Defines the key, the unique name and the columns that updates preserve.
        kept: Additional columns that updates preserve.
        expires: A column holding the ``seq`` from which a row is treated as deleted.
        key_changes: Pass False if no statement can change a key, to skip key change detection.
    """
    kept = (*spec.initial, *kept)
    if spec.unique_name or kept:
        resolved = _resolve_all(table, statements, spec, kept, expires)
    elif expires:
        resolved = _resolve_expiring(table, statements, spec, expires)
    elif key_changes:
        resolved = _resolve_key_changes(table, statements, spec)
    else:
        resolved = statements
    stored_events = get_stored_events(
        table, statements.select(target_id().alias("id")), spec.key
    )
    timeline, events = _build_key_timeline(stored_events, statements, resolved, expires)
    events = timeline.previous(
        events, before=when(was_applied() & _sets_row(), col("after"))
    )
    before_image = when(col("taken") & ~is_action(INSERT), col("before"))
    return _outcomes(events, before_image.alias("before"))


def resolve_statement_statuses(
    table: DataFrame,
    statements: DataFrame,
    spec: TableSpec,
    unchecked: DataFrame,
    size: int | None = None,
) -> DataFrame:
    """Return the outcomes without ``before``, for a table whose only unique column is its key.

    ``unchecked`` holds the same statements without ``fault``, and is read instead wherever only
    keys are needed. ``size`` is the statement count, if known.

    Optimized for a log that is expensive to read and larger than the table: the few statements that
    contend for changed keys are materialized once, and all stored rows enter the timeline unfiltered.
    """
    changed_keys = materialize(
        explode_affected_keys(unchecked.filter(is_key_change())).select("id").distinct()
    )
    key_claims = statements.filter(_acquires_or_releases_key()).withColumn(
        "id", target_id()
    )
    contending = materialize(
        join_lookup(key_claims, changed_keys, "id", "left_semi").drop("id")
    )
    verdicts = resolve_in_order(table, contending, spec).drop("cargo")
    resolved = union_by_name(
        contending.filter(_is_valid_key_change()).join(verdicts, "seq"),
        statements.filter(~_is_valid_key_change()),
    )
    return _outcomes(
        _build_key_timeline(
            table_to_patch(table, spec.key), unchecked, resolved, size=size
        )[1]
    )


def _is_valid_statement() -> Column:
    return is_action(*WRITES) & isnull("fault") & target_id().isNotNull()


def _is_valid_key_change() -> Column:
    return (_is_valid_statement() & is_key_change()).eqNullSafe(True)


def _acquires_or_releases_key() -> Column:
    return _is_valid_statement() & ~col("old_id").eqNullSafe(col("new_id"))


def _filter_by_target_id(statements: DataFrame, keys: DataFrame) -> DataFrame:
    return semi_join_by_key(statements.withColumn("id", target_id()), keys, "id")


def _resolve_all(
    table: DataFrame,
    statements: DataFrame,
    spec: TableSpec,
    kept: tuple[str, ...],
    expires: str | None,
) -> DataFrame:
    """Add a ``verdict`` to every valid statement, preserving the ``kept`` values of its target row."""
    verdicts = resolve_in_order(
        table, statements.filter(_is_valid_statement()), spec, kept, expires
    )
    after_image = col("after")
    for name in kept:
        after_image = after_image.withField(name, col("cargo")[name])
    return (
        statements.join(verdicts, "seq", "left")
        .withColumn("after", after_image)
        .drop("cargo")
    )


def _resolve_expiring(
    table: DataFrame, statements: DataFrame, spec: TableSpec, expires: str
) -> DataFrame:
    """Add a ``verdict`` to valid statements on keys that are changed or whose row may expire."""
    valid_statements = statements.filter(_is_valid_statement())
    keys_to_resolve = union_by_name(
        explode_affected_keys(
            valid_statements.filter(is_key_change() | col("after")[expires].isNotNull())
        ),
        table.filter(isnotnull(expires)).select(col(spec.key).alias("id")),
    )
    verdicts = resolve_in_order(
        table,
        _filter_by_target_id(valid_statements, keys_to_resolve),
        spec,
        expires=expires,
    )
    return statements.join(verdicts.drop("cargo"), "seq", "left")


def _resolve_key_changes(
    table: DataFrame, statements: DataFrame, spec: TableSpec
) -> DataFrame:
    """Add a ``verdict`` to each valid key change.

    Key changes depend only on each other and on inserts and deletes of their old and new keys.
    """
    valid_key_changes = statements.filter(_is_valid_key_change())
    contending = _filter_by_target_id(
        statements.filter(_acquires_or_releases_key()),
        explode_affected_keys(valid_key_changes),
    )
    verdicts = resolve_in_order(table, contending, spec).drop("cargo")
    return union_by_name(
        valid_key_changes.join(verdicts, "seq"),
        statements.filter(~_is_valid_key_change()),
    )


def resolve_in_order(
    table: DataFrame,
    valid_statements: DataFrame,
    spec: TableSpec,
    kept: tuple[str, ...] = (),
    expires: str | None = None,
    carried: tuple[str, ...] = (),
) -> DataFrame:
    """Resolve statements without a fault via ``contention``, returning ``(seq, verdict, cargo)``.

    The ``carried`` columns are passed through to avoid joining the verdicts back to the statements.
    """

    def build_claim_columns(image: str) -> list[Column]:
        preserved_values = (
            struct(*[f"{image}.{name}" for name in kept]) if kept else lit(False)
        )
        return [
            lower(_image_field(image, spec.unique_name, "string")).alias("label"),
            _image_field(image, expires, "bigint").alias("expires"),
            preserved_values.alias("cargo"),
        ]

    return resolve_conflicts(
        valid_statements.select(
            *ORDER_COLUMNS,
            "action",
            "old_id",
            "new_id",
            *build_claim_columns("after"),
            *carried,
        ),
        table_to_patch(table, spec.key).select("id", *build_claim_columns("row")),
        *carried,
    )


def _image_field(image: str, name: str | None, null_type: str) -> Column:
    return col(image)[name] if name else lit(None).cast(null_type)


def _sets_row() -> Column:
    return (col("id") == col("new_id")).eqNullSafe(True)


def _build_key_timeline(
    stored_events: DataFrame,
    statements: DataFrame,
    resolved: DataFrame,
    expires: str | None = None,
    size: int | None = None,
) -> tuple[Timeline, DataFrame]:
    """Order each key's stored row and statements, setting ``taken`` where the key already exists.

    An applied key change emits an event for both of its keys. Each event's ``status`` is derived
    from the key's prior state.
    """
    verdict = col("verdict")
    target_keys = statements.select(target_id().alias("id"), *ORDER_COLUMNS)
    stored_events = stored_events.select(
        "id",
        col("id").alias("new_id"),
        col("row").alias("after"),
        lit(APPLIED).alias("verdict"),
    )
    affected_keys = array(target_id())
    if "verdict" in resolved.columns:
        is_applied_key_change = (verdict == APPLIED) & is_key_change()
        affected_keys = when(
            is_applied_key_change, array("old_id", "new_id")
        ).otherwise(affected_keys)
    events = union_by_name(
        resolved.withColumn("id", explode(affected_keys)), stored_events
    )

    timeline = Timeline(target_keys, "id", ORDER_COLUMNS, size=size)
    determines_state = coalesce(
        verdict == APPLIED, is_action(INSERT, DELETE) & isnull("fault")
    )
    state_after = struct(
        _sets_row().alias("taken"),
        _image_field("after", expires, "bigint").alias("expires"),
    )
    events = timeline.previous(events, found=when(determines_state, state_after))

    is_expired = (col("found.expires") <= col("seq")).eqNullSafe(True)
    key_exists = col("found.taken").eqNullSafe(True) & ~is_expired
    status = (
        when(verdict.isNotNull(), verdict)
        .when(~is_action(INSERT) & ~key_exists, NOT_FOUND)
        .when(isnotnull("fault"), col("fault"))
        .when(is_action(INSERT) & key_exists, DUPLICATE_ID)
        .otherwise(APPLIED)
    )
    return timeline, events.withColumns({"taken": key_exists, "status": status})


def _outcomes(events: DataFrame, *extra_columns: Column) -> DataFrame:
    target_events = events.filter(isnotnull("seq") & col("id").eqNullSafe(target_id()))
    return target_events.select(
        *ORDER_COLUMNS, "action", "old_id", "new_id", *extra_columns, "after", "status"
    )
