"""Read-only data quality checks for requests, stored tables and change history."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    lower,
    max_by,
    octet_length,
    struct,
    when,
    zeroifnull,
)

from rollbook.operators.changes import (
    DELETE,
    INSERT,
    ORDER_COLUMNS,
    UPDATE,
    WRITES,
    table_to_patch,
    is_action,
    to_key_events,
    is_missing_key,
)
from rollbook.operators.counters import recount_children
from rollbook.operators.digests import RANGE_BITS, find_mismatched_ranges
from rollbook.operators.grouping import union_by_name
from rollbook.operators.history import restore_as_of, with_prior_event
from rollbook.operators.selection import count_where
from rollbook.operators.validate import (
    allowed_values,
    check_foreign_key,
    check_rules,
    check_unique_key,
    check_unique_name,
    initial_value,
    max_length,
    not_null,
    with_parent_flag,
)
from rollbook.scratch import materialize
from rollbook.sources.catalog import Catalog, Source
from rollbook.spec import FOREIGN_KEY, UNIQUE_KEY, UNIQUE_NAME, TableSpec
from rollbook.steps.feeds import feed_to_changes, read_feed, read_history
from rollbook.tables import (
    GROUPS,
    GROUP_REQUESTS,
    LOG,
    MOVE,
    MAX_NAME_BYTES,
    STUDENTS,
    STUDENT_CHANGES,
    STUDENT_REQUESTS,
)


def _table_name(spec: TableSpec) -> Column:
    return lit(spec.name).alias("table_name")


def check_request_rules(spark: SparkSession, source: Source) -> DataFrame:
    """List all column rule violations in pending requests, so senders can fix them at once."""
    catalog = Catalog(spark, source)
    is_insert_or_update = is_action(INSERT, UPDATE)
    is_insert_with_counter = is_action(INSERT) & col("c_val_given")
    rules_by_table = {
        STUDENT_REQUESTS.name: [
            not_null("group_id").only_if(is_insert_or_update | is_action(MOVE))
        ],
        GROUP_REQUESTS.name: [
            not_null("c_val").only_if(is_insert_with_counter),
            initial_value("c_val", GROUPS.initial["c_val"]).only_if(
                is_insert_with_counter
            ),
        ],
    }

    def find_violations(spec: TableSpec) -> DataFrame:
        rules = [
            not_null("action"),
            allowed_values("action", spec.allowed["action"]),
            not_null("name").only_if(is_insert_or_update),
            max_length("name", MAX_NAME_BYTES).only_if(is_insert_or_update),
            *rules_by_table[spec.name],
        ]
        violations_df = check_rules(catalog.read(spec), rules)
        return violations_df.select(
            _table_name(spec), "request_no", "column_name", "rule"
        )

    return union_by_name(
        find_violations(STUDENT_REQUESTS), find_violations(GROUP_REQUESTS)
    ).distinct()


def check_requested_keys(spark: SparkSession, source: Source) -> DataFrame:
    """List pending inserts whose id or group name may violate a unique constraint.

    A value conflicts if it is already stored or requested by an earlier insert, whether or not
    that insert will succeed. This lets senders resolve conflicts before the load does.
    """
    catalog = Catalog(spark, source)

    def find_conflicts(
        request_spec: TableSpec, table_spec: TableSpec, rule: str
    ) -> DataFrame:
        inserts_df = read_feed(catalog, request_spec, INSERT)
        stored_df = catalog.read(table_spec)
        refusal = table_spec.refusal(rule)
        if rule == UNIQUE_KEY:
            conflicts_df = check_unique_key(
                inserts_df, stored_df, table_spec.key, "request_no", refusal
            )
        else:
            conflicts_df = check_unique_name(
                inserts_df, stored_df, "name", "request_no", refusal=refusal
            )
        return conflicts_df.select(
            _table_name(request_spec), "request_no", "rule", "code", "message"
        )

    return union_by_name(
        find_conflicts(STUDENT_REQUESTS, STUDENTS, UNIQUE_KEY),
        find_conflicts(GROUP_REQUESTS, GROUPS, UNIQUE_KEY),
        find_conflicts(GROUP_REQUESTS, GROUPS, UNIQUE_NAME),
    )


def check_group_renames(spark: SparkSession, source: Source) -> DataFrame:
    """List renames to a name that another group already has or requested first, ignoring case."""
    catalog = Catalog(spark, source)
    groups_df = catalog.read(GROUPS)
    requests_df = read_feed(catalog, GROUP_REQUESTS, UPDATE).filter(col("name") != "")
    renames_df = materialize(
        requests_df.select("request_no", "id", "name").join(groups_df, "id", "semi")
    )
    conflicts_df = check_unique_name(
        renames_df, groups_df, "name", "request_no", key="id"
    )
    return conflicts_df.select("request_no", "id", "name", "clash", "other_id")


def find_orphan_students(spark: SparkSession, source: Source) -> DataFrame:
    """List the stored students whose group does not exist."""
    catalog = Catalog(spark, source)
    refusal = STUDENTS.refusal(FOREIGN_KEY)
    students_df = catalog.read(STUDENTS)
    groups_df = catalog.read(GROUPS)
    return check_foreign_key(students_df, groups_df, "group_id", refusal=refusal).drop(
        "rule"
    )


def audit_log_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """List log entries that indicate missing, corrupt or late history, once per ``problem``.

    'missing_id': the entry lacks an id that its action requires. 'absent_row': it changes a row
    that does not exist. 'occupied_id': it assigns an id already in use. 'out_of_order': it was
    written before the entry that precedes it in event time for one of its ids.
    """
    changes_df = read_history(Catalog(spark, source)).withColumn("after", lit(True))
    events_df = with_prior_event(to_key_events(changes_df, "action", "old_id"))
    is_old_key = col("id").eqNullSafe(col("old_id"))
    has_prior_row = isnotnull("prior.row")
    problems = array(
        when(is_old_key & ~has_prior_row, "absent_row").when(
            ~is_old_key & has_prior_row, "occupied_id"
        ),
        when(col("prior.seq") > col("seq"), "out_of_order"),
    )
    columns = (
        col("seq").alias("log_id"),
        "problem",
        "action",
        col("at").alias("action_date"),
    )
    inconsistent_df = events_df.withColumn("problem", explode(problems)).filter(
        isnotnull("problem")
    )
    missing_key_df = changes_df.filter(is_missing_key()).withColumn(
        "problem", lit("missing_id")
    )
    return union_by_name(
        inconsistent_df.select(*columns).distinct(), missing_key_df.select(*columns)
    )


def audit_change_feed(spark: SparkSession, source: Source) -> DataFrame:
    """List captured changes that are inconsistent with the table state after earlier changes.

    These indicate lost changes. ``problem`` is the first of 'absent_row', 'stale_image' and
    'occupied_id' that applies, and ``found_*`` holds the row that was actually present.
    """
    catalog = Catalog(spark, source)
    changes_df = materialize(
        feed_to_changes(read_feed(catalog, STUDENT_CHANGES, *WRITES))
    )
    events_df = with_prior_event(
        to_key_events(changes_df, "old_id", "before"), catalog.read(STUDENTS)
    )
    is_old_key = col("id").eqNullSafe(col("old_id"))
    prior_row = col("prior.row")
    problem = (
        when(is_old_key & prior_row.isNull(), "absent_row")
        .when(is_old_key & (prior_row != col("before")), "stale_image")
        .when(~is_old_key & prior_row.isNotNull(), "occupied_id")
    )
    missing_key_df = changes_df.filter(is_action(UPDATE, DELETE) & isnull("old_id"))
    inconsistent_df = union_by_name(events_df, missing_key_df.select("seq")).filter(
        problem.isNotNull()
    )
    # An id change can fail on both its old and new id. The old id takes precedence.
    first_problem = max_by(
        struct(problem.alias("problem"), prior_row.alias("found")), is_old_key
    )
    problems_df = (
        inconsistent_df.groupBy("seq")
        .agg(first_problem.alias("first"))
        .select("seq", "first.*")
    )
    return problems_df.select(
        col("seq").alias("change_no"),
        "problem",
        col("found.name").alias("found_name"),
        col("found.group_id").alias("found_group_id"),
    )


def diverging_id_ranges(
    spark: SparkSession, source: Source, range_bits: int = RANGE_BITS
) -> DataFrame:
    """Find the ranges of 2 ** ``range_bits`` ids where the stored students differ from the log.

    This compares digests without shuffling the stored students, so it can run frequently. Each
    range includes its ``stored`` and ``logged`` student counts. Use
    ``reconcile_students_with_log`` for row-level differences.
    """
    catalog = Catalog(spark, source)
    replayed_df = restore_as_of(read_history(catalog))
    ranges_df = find_mismatched_ranges(
        catalog.read(STUDENTS), replayed_df, STUDENTS.key, range_bits
    )
    return ranges_df.toDF("first_id", "last_id", "stored", "logged")


def reconcile_students_with_log(spark: SparkSession, source: Source) -> DataFrame:
    """Diff the stored students against the replayed log to show what a restore would lose."""
    catalog = Catalog(spark, source)
    latest_row = F.max(struct(*ORDER_COLUMNS, "row"))["row"]
    replayed_df = (
        to_key_events(read_history(catalog))
        .groupBy("id")
        .agg(latest_row.alias("logged"), F.count("row").alias("times_set"))
    )
    stored_df = table_to_patch(catalog.read(STUDENTS)).withColumnRenamed(
        "row", "stored"
    )
    problem = (
        when(isnull("stored"), "missing_in_table")
        .when(isnotnull("logged"), "different")
        .when(col("times_set") > 0, "cleared_in_log")
        .otherwise("never_logged")
    )
    payload_cols = [
        col(side)[name].alias(f"{side}_{name}")
        for side in ("stored", "logged")
        for name in STUDENTS.payload
    ]
    return (
        stored_df.join(replayed_df, "id", "full")
        .filter(~col("stored").eqNullSafe(col("logged")))
        .select("id", problem.alias("problem"), *payload_cols)
    )


def registry_integrity_report(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows ``checked`` and the ``violations`` for each stored table and rule."""
    catalog = Catalog(spark, source)
    students_df = catalog.read(STUDENTS)
    groups_df = catalog.read(GROUPS)
    name_rules = {"name_length": ~octet_length("name").between(1, MAX_NAME_BYTES)}
    log_rules = {
        **name_rules,
        "bad_action": ~is_action(*WRITES),
        "missing_id": is_missing_key(),
    }

    group_sizes_df = recount_children(
        groups_df, students_df, "id", "group_id", "members"
    )
    group_rules = {**name_rules, "wrong_counter": col("c_val") != col("members")}
    counts_by_name_df = count_where(
        group_sizes_df, {"checked": lit(True), **group_rules}, by=lower("name")
    )

    def count_by_group(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
        counts_df = count_where(df, {"checked": lit(True), **rules}, by=col("group_id"))
        return with_parent_flag(counts_df, groups_df, "group_id")

    entries_df = read_history(catalog).select("*", "after.*")
    foreign_key_rules = {"missing_group": ~col("has_parent")}
    return union_by_name(
        _count_violations(
            STUDENTS,
            count_by_group(students_df, name_rules),
            name_rules,
            foreign_key_rules,
        ),
        _count_violations(
            GROUPS,
            counts_by_name_df,
            group_rules,
            {"duplicate_name": col("checked") > 1},
        ),
        _count_violations(
            LOG, count_by_group(entries_df, log_rules), log_rules, foreign_key_rules
        ),
    )


def _count_violations(
    spec: TableSpec,
    counts_df: DataFrame,
    row_rules: Mapping[str, Column],
    key_rules: Mapping[str, Column],
) -> DataFrame:
    """Sum per-key counts by rule. All rows with the same key pass or fail ``key_rules`` alike."""
    violations = {
        **{rule: col(rule) for rule in row_rules},
        **{
            rule: when(is_violated, col("checked"))
            for rule, is_violated in key_rules.items()
        },
    }
    count_cols = {"checked": col("checked"), **violations}
    totals_df = counts_df.agg(
        *[zeroifnull(F.sum(count)).alias(name) for name, count in count_cols.items()]
    )
    return totals_df.unpivot("checked", list(violations), "rule", "violations").select(
        _table_name(spec), "rule", "checked", "violations"
    )
