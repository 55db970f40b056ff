"""Validate column rules, key constraints and foreign keys.

Every ``check_*`` function returns the invalid rows with the ``rule`` that they violate, and the
``code`` and ``message`` of the given rejection reason. For loading, ``with_validation_fault``
keeps all rows and flags each with the first rule it violates.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    lower,
    octet_length,
    row_number,
    struct,
    when,
)

from rollbook.functions.text import fill_template, is_null_or_empty
from rollbook.operators.grouping import semi_join, aggregate_by_key, union_by_name
from rollbook.operators.hot_joins import join_lookup, semi_join_by_key
from rollbook.spec import (
    ALLOWED_VALUES,
    FOREIGN_KEY,
    INITIAL_VALUE,
    MAX_LENGTH,
    NOT_NULL,
    UNIQUE_KEY,
    UNIQUE_NAME,
    RejectionReason,
    TableSpec,
)


class Rule(NamedTuple):
    """A row-level constraint on one column. Only ``not_null`` rejects missing values."""

    name: str
    column: str
    broken: Column

    def only_if(self, condition: Column) -> Rule:
        """Return a copy of this rule that applies only to rows matching ``condition``."""
        return self._replace(broken=condition & self.broken)


def not_null(column: str) -> Rule:
    """Require a value that is neither null nor an empty string."""
    return Rule(NOT_NULL, column, is_null_or_empty(col(column)))


def max_length(column: str, max_bytes: int) -> Rule:
    """Require a string of at most ``max_bytes`` UTF-8 bytes."""
    return Rule(MAX_LENGTH, column, octet_length(column) > max_bytes)


def allowed_values(column: str, values: Sequence[object]) -> Rule:
    """Require an exact match with one of ``values``."""
    value = col(column)
    return Rule(ALLOWED_VALUES, column, ~is_null_or_empty(value) & ~value.isin(*values))


def initial_value(column: str, value: object) -> Rule:
    """Require new rows to have ``value`` in this column."""
    return Rule(INITIAL_VALUE, column, col(column) != value)


def column_rules(spec: TableSpec, is_insert: Column | None = None) -> list[Rule]:
    """Return a table's column rules in reporting order.

    Updates do not modify columns that have an initial value, so those are checked only where
    ``is_insert`` is true.
    """
    rules = [
        *(not_null(column) for column in spec.required),
        *(max_length(column, limit) for column, limit in spec.max_bytes.items()),
        *(allowed_values(column, values) for column, values in spec.allowed.items()),
        *(initial_value(column, value) for column, value in spec.initial.items()),
    ]
    if is_insert is None:
        return rules
    return [
        rule.only_if(is_insert) if rule.column in spec.initial else rule
        for rule in rules
    ]


def with_parent_flag(
    child_df: DataFrame, parent_df: DataFrame, foreign_key: str, key: str = "id"
) -> DataFrame:
    """Add ``has_parent``: whether the foreign key matches the unique ``key`` of ``parent_df``."""
    parent_keys_df = parent_df.select(key, lit(True).alias("_parent"))
    joined_df = join_lookup(child_df, parent_keys_df, foreign_key, table_key=key)
    return joined_df.withColumn("has_parent", isnotnull("_parent")).drop("_parent")


def with_validation_fault(
    df: DataFrame,
    spec: TableSpec,
    parent_df: DataFrame | None = None,
    is_insert: Column | None = None,
) -> DataFrame:
    """Add ``fault``: the status of the first row-level rule that the row violates, or null.

    The foreign key is checked last, and only if ``parent_df`` is given.
    """
    rules = column_rules(spec, is_insert)
    if parent_df is not None:
        df = with_parent_flag(df, parent_df, spec.foreign_key)
        rules.append(Rule(FOREIGN_KEY, spec.foreign_key, ~col("has_parent")))
    faults = [when(rule.broken, spec.refusal(rule.name).status) for rule in rules]
    return df.withColumn("fault", coalesce(*faults, _typed_null("string"))).drop(
        "has_parent"
    )


def with_error_details(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add the error ``code`` and ``message`` defined for each row's ``status``, or nulls."""
    codes, messages = [], []
    for refusal in spec.refusals.values():
        matches_status = col("status") == refusal.status
        code, message = _error_columns(refusal)
        codes.append(when(matches_status, code))
        messages.append(when(matches_status, message))
    code, message = _error_columns(None)
    return df.withColumns(
        {"code": coalesce(*codes, code), "message": coalesce(*messages, message)}
    )


def check_rules(
    df: DataFrame, rules: Iterable[Rule], refusal: RejectionReason | None = None
) -> DataFrame:
    """Return one row per rule violation, with its ``column_name``, in a single scan."""
    violation_structs = [
        when(
            rule.broken,
            struct(lit(rule.column).alias("column_name"), lit(rule.name).alias("rule")),
        )
        for rule in rules
    ]
    invalid_df = df.filter(coalesce(*violation_structs).isNotNull())
    violations_df = invalid_df.select("*", inline(array(*violation_structs))).filter(
        isnotnull("rule")
    )
    return _with_violation_details(violations_df, col("rule"), refusal)


def check_not_null(
    df: DataFrame, columns: Iterable[str], refusal: RejectionReason | None = None
) -> DataFrame:
    """Return rows with a null or an empty string in a required column."""
    return check_rules(df, map(not_null, columns), refusal)


def check_max_length(
    df: DataFrame, limits: Mapping[str, int], refusal: RejectionReason | None = None
) -> DataFrame:
    """Return rows with a string that exceeds its column's UTF-8 byte limit."""
    return check_rules(df, [max_length(*limit) for limit in limits.items()], refusal)


def check_allowed_values(
    df: DataFrame,
    column: str,
    values: Sequence[object],
    refusal: RejectionReason | None = None,
) -> DataFrame:
    """Return rows where ``column`` has a value that is not in ``values``."""
    return check_rules(df, [allowed_values(column, values)], refusal)


def check_initial_value(
    df: DataFrame,
    column: str,
    value: object = 0,
    refusal: RejectionReason | None = None,
) -> DataFrame:
    """Return new rows that do not initialize a maintained column to ``value``."""
    return check_rules(df, [initial_value(column, value)], refusal)


def check_foreign_key(
    child_df: DataFrame,
    parent_df: DataFrame,
    foreign_key: str,
    key: str = "id",
    refusal: RejectionReason | None = None,
) -> DataFrame:
    """Return rows whose foreign key is null or has no matching parent."""
    orphans_df = join_lookup(
        child_df, parent_df.select(key), foreign_key, "left_anti", table_key=key
    )
    return _with_violation_details(orphans_df, lit(FOREIGN_KEY), refusal)


def check_primary_key(
    df: DataFrame, key: str, refusal: RejectionReason | None = None
) -> DataFrame:
    """Return all 'null_key' and 'duplicate_key' rows, with ``occurrences`` for the duplicates."""
    counts_df = aggregate_by_key(df.filter(isnotnull(key)), key, occurrences=count("*"))
    duplicates_df = df.join(counts_df.filter(col("occurrences") > 1), key)
    rule = when(isnull(key), "null_key").otherwise("duplicate_key")
    return _with_violation_details(
        union_by_name(df.filter(isnull(key)), duplicates_df), rule, refusal
    )


def find_first_key_requests(
    batch_df: DataFrame, existing_df: DataFrame, key: str, order_col: str
) -> DataFrame:
    """Return the ``order_col`` value of the first request for each key not in ``existing_df``."""
    existing_keys_df = semi_join(existing_df.select(key), batch_df, key)
    return (
        union_by_name(batch_df.select(key, order_col), existing_keys_df)
        .groupBy(key)
        .agg(
            F.min(order_col).alias("_first"), bool_or(isnull(order_col)).alias("_taken")
        )
        .filter(~col("_taken"))
        .select(col("_first").alias(order_col))
    )


def check_unique_key(
    batch_df: DataFrame,
    existing_df: DataFrame,
    key: str,
    order_col: str,
    refusal: RejectionReason | None = None,
) -> DataFrame:
    """Return rows whose key is already stored or appears earlier in the batch."""
    keyed_df = batch_df.filter(isnotnull(key))
    duplicates_df = keyed_df.join(
        find_first_key_requests(keyed_df, existing_df, key, order_col),
        order_col,
        "left_anti",
    )
    return _with_violation_details(
        duplicates_df.select(*batch_df.columns), lit(UNIQUE_KEY), refusal
    )


def check_unique_name(
    batch_df: DataFrame,
    existing_df: DataFrame,
    column: str,
    order_col: str,
    key: str | None = None,
    refusal: RejectionReason | None = None,
) -> DataFrame:
    """Return rows whose name is already stored or appears earlier in the batch, ignoring case.

    ``clash`` is 'stored' or 'batch'. For renames, pass ``key`` so that a row never conflicts with
    itself. ``other_id`` is then the smallest conflicting stored key or, if there is none, the key
    of the earliest conflicting request.
    """

    def build_claim(in_batch: bool, rank: Column) -> Column:
        owner = col(key) if key else when(lit(in_batch), rank)
        return struct(
            lit(in_batch).alias("in_batch"), rank.alias("rank"), owner.alias("owner")
        )

    normalized_name = lower(column).alias("_name")
    requested_df = batch_df.select(
        "*", normalized_name, build_claim(True, col(order_col)).alias("_claim")
    )
    stored_df = existing_df.select(
        normalized_name, build_claim(False, col(key) if key else lit(0)).alias("_claim")
    )
    claims_df = semi_join_by_key(stored_df, requested_df, "_name").unionByName(
        requested_df.select("_name", "_claim")
    )

    # The top two owners per name are enough to find the first owner other than the row's own.
    # Spark applies the rank limit within each task before the shuffle.
    by_owner_df = claims_df.groupBy("_name", "_claim.owner").agg(
        F.min("_claim").alias("_claim")
    )
    owner_rank = row_number().over(Window.partitionBy("_name").orderBy("_claim"))
    top_two_df = by_owner_df.withColumn("_place", owner_rank).filter(col("_place") <= 2)
    top_claims_df = aggregate_by_key(
        top_two_df, "_name", _first=F.min("_claim"), _second=F.max("_claim")
    )

    def null_if_same_owner(claim_col: str) -> Column:
        return when(
            ~col(f"{claim_col}.owner").eqNullSafe(col("_claim.owner")), col(claim_col)
        )

    other_claim = coalesce(null_if_same_owner("_first"), null_if_same_owner("_second"))
    detail_cols = [
        when(other_claim["in_batch"], "batch").otherwise("stored").alias("clash")
    ]
    if key:
        detail_cols.append(other_claim["owner"].alias("other_id"))
    conflicts_df = join_lookup(requested_df, top_claims_df, "_name", "inner").filter(
        other_claim < col("_claim")
    )
    return _with_violation_details(
        conflicts_df.select(*batch_df.columns, *detail_cols), lit(UNIQUE_NAME), refusal
    )


def _typed_null(data_type: str) -> Column:
    return lit(None).cast(data_type)


def _error_columns(refusal: RejectionReason | None) -> tuple[Column, Column]:
    code, template = (refusal.code, refusal.message) if refusal else (None, None)
    return lit(code).cast("int"), (
        fill_template(template) if template else _typed_null("string")
    )


def _with_violation_details(
    df: DataFrame, rule: Column, refusal: RejectionReason | None
) -> DataFrame:
    code, message = _error_columns(refusal)
    return df.withColumns({"rule": rule, "code": code, "message": message})
