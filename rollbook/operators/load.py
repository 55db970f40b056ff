"""Load new rows, enforcing all of a table's insert constraints."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when

from rollbook.operators.changes import INSERT
from rollbook.operators.grouping import union_by_name
from rollbook.operators.keys import fill_missing_ids
from rollbook.operators.schema import apply_defaults, conform_schema
from rollbook.operators.statements import resolve_in_order
from rollbook.operators.validate import (
    find_first_key_requests,
    with_validation_fault,
    with_error_details,
)
from rollbook.scratch import materialize
from rollbook.spec import UNIQUE_KEY, UNIQUE_NAME, TableSpec
from rollbook.statuses import ACCEPTED, APPLIED, DUPLICATE_NAME


class LoadResult(NamedTuple):
    """The batch with a ``status``, ``code`` and ``message`` per row, and the next unused id."""

    outcomes: DataFrame
    next_start: int | None = None

    @property
    def accepted(self) -> DataFrame:
        """The rows accepted for insertion."""
        return self.outcomes.filter(col("status") == ACCEPTED)

    @property
    def rejected(self) -> DataFrame:
        """The rows that violate a constraint."""
        return self.outcomes.filter(col("status") != ACCEPTED)


def validated_load(
    existing: DataFrame | Callable[[DataFrame], DataFrame],
    batch: DataFrame,
    spec: TableSpec,
    order: str,
    start: int | None = 1,
    parent: DataFrame | None = None,
) -> LoadResult:
    """Validate a batch of inserts as if they ran sequentially by the unique ``order`` column.

    Defaults are applied and null keys are generated from ``start`` first, so a rejected row still
    consumes its id. If ``start`` is None, every row must supply a key. A row's status is its first
    violation, checked in this order: column constraints, the foreign key to ``parent``, the unique
    key and the unique name. A rejected row reserves neither its key nor its name.

    ``existing`` is the table, or a callable that takes the valid rows with their final keys and
    returns at least the stored rows that share a key or unique name with any of them.
    """
    conformed_df = conform_schema(
        apply_defaults(batch, spec.defaults), spec, keep_others=True
    )
    if start is None:
        key_required_spec = replace(spec, required=(spec.key, *spec.required))
        checked_df = materialize(
            with_validation_fault(conformed_df, key_required_spec, parent)
        )
    else:
        checked_df, start = fill_missing_ids(
            with_validation_fault(conformed_df, spec, parent), spec.key, order, start
        )

    valid_df = checked_df.filter(isnull("fault")).drop("fault")
    if callable(existing):
        existing = existing(valid_df)
    if spec.unique_name is None:
        first_requests_df = find_first_key_requests(valid_df, existing, spec.key, order)
        resolved_df = checked_df.join(
            first_requests_df.withColumn("verdict", lit(APPLIED)), order, "left"
        )
    else:
        invalid_df = checked_df.filter(isnotnull("fault"))
        resolved_df = union_by_name(
            invalid_df, _with_uniqueness_verdicts(existing, valid_df, spec, order)
        )

    status = (
        when(isnotnull("fault"), col("fault"))
        .when(col("verdict") == APPLIED, ACCEPTED)
        .when(col("verdict") == DUPLICATE_NAME, spec.refusal(UNIQUE_NAME).status)
        .otherwise(spec.refusal(UNIQUE_KEY).status)
    )
    return LoadResult(
        with_error_details(
            resolved_df.select(*conformed_df.columns, status.alias("status")), spec
        ),
        start,
    )


def _with_uniqueness_verdicts(
    existing: DataFrame, valid_df: DataFrame, spec: TableSpec, order: str
) -> DataFrame:
    """Check both unique columns in order, as a value's first insert may fail on the other one."""
    inserts_df = valid_df.select(
        lit(None).cast("timestamp_ntz").alias("at"),
        col(order).alias("seq"),
        lit(INSERT).alias("action"),
        lit(None).cast(spec.columns[spec.key]).alias("old_id"),
        col(spec.key).alias("new_id"),
        struct(spec.unique_name).alias("after"),
        struct("*").alias("request"),
    )
    verdicts_df = resolve_in_order(existing, inserts_df, spec, carried=("request",))
    return verdicts_df.select("request.*", "verdict")
