"""Jobs that populate the value table, process requests against it and export its rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from rollbook.functions.text import fill_template, strip_trailing_zeros
from rollbook.operators import selection
from rollbook.operators.changes import DELETE, INSERT, UPDATE, WRITES, is_action
from rollbook.operators.export import (
    export_insert_statements,
    insert_statement,
    not_found_message,
)
from rollbook.operators.generate import generate_random_rows
from rollbook.operators.mutate import (
    delete_by_key,
    delete_where,
    insert_rows,
    update_by_key,
    update_where,
)
from rollbook.operators.schema import conform_schema
from rollbook.operators.statements import (
    target_id,
    requests_to_statements,
    run_statements,
    was_applied,
)
from rollbook.sources.catalog import Catalog, Source
from rollbook.sources.runs import Run, commit_once
from rollbook.statuses import INSERTED, NOT_FOUND
from rollbook.steps.bookkeeping import get_next_ids, read_sequences, save_sequences
from rollbook.steps.feeds import read_feed
from rollbook.steps.reports import OUTCOMES
from rollbook.steps.requests import apply_requests, report_unhandled_requests
from rollbook.tables import EXPORT, EXPORT_NAME, VALUES, VALUE_REQUESTS

MIN_RANDOM_ROWS = 10_000

# Templates for the response messages returned to callers.
MESSAGES = {
    INSERT: "Inserted: val = {val}",
    UPDATE: "Updated: ID = {id}, new val = {val}",
    DELETE: "Deleted: ID = {id}",
    NOT_FOUND: "Error: ID {id} not found.",
}


def _message(kind: str) -> Column:
    return fill_template(MESSAGES[kind], val=strip_trailing_zeros(col("val")))


def _message_if_found(action: str) -> Column:
    is_missing = col("status") == NOT_FOUND
    return when(is_missing, _message(NOT_FOUND)).otherwise(_message(action))


def _format_results(outcomes: DataFrame, action: str, detail_col: Column) -> DataFrame:
    message = _message_if_found(action).alias("message")
    return outcomes.select("request_no", "id", "status", message, detail_col)


def fill_random_values(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    rows: int | None = None,
    seed: int = 42,
) -> DataFrame:
    """Overwrite the value table with ids starting at 1 and random integers from 1 to 9999.

    ``rows`` defaults to the existing row count, with a minimum of 10,000. The same seed produces
    the same table on any cluster. Returns the rows read back from the written table.
    """

    def run_job(run: Run) -> None:
        existing = run.base.read_or_empty(VALUES)
        row_count = max(existing.count(), MIN_RANDOM_ROWS) if rows is None else rows
        run.replace(
            VALUES,
            conform_schema(generate_random_rows(spark, row_count, seed=seed), VALUES),
        )
        save_sequences(run, get_next_ids(run) | {VALUES.sequence: row_count + 1})

    version = commit_once(
        spark, source, target, "fill_random_values", run_job, rows=rows, seed=seed
    )
    return version.read(VALUES).withColumn("val", col("val").cast("bigint"))


def parity_balance(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the counts of even and odd values. Fractions count as odd; nulls are ignored."""
    return selection.parity_balance(Catalog(spark, source).read(VALUES), "val")


def export_requested_inserts(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Generate the INSERT statement that recreates the stored row for each EXPORT request.

    An unknown id gets an error message instead. The statements are also written to the ``script``
    text folder.
    """

    def run_job(run: Run) -> None:
        requests = read_feed(run.base, VALUE_REQUESTS, EXPORT).select(
            "request_no", "id"
        )
        outcomes = export_insert_statements(
            run.read(VALUES), EXPORT_NAME, "id", requests
        )
        run.export(
            "script", run.keep(OUTCOMES, outcomes).filter("found").select("statement")
        )

    return commit_once(
        spark, source, target, "export_requested_inserts", run_job
    ).report(OUTCOMES)


def insert_values(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Append the values from INSERT requests, filling missing ids from the identity sequence.

    Returns each request as 'inserted' or 'duplicate_id'. A generated id is consumed even if it is
    already in use.
    """

    def run_job(run: Run) -> None:
        sequences = get_next_ids(run)
        requests = read_feed(run.base, VALUE_REQUESTS, INSERT).select(
            "request_no", "id", "val"
        )
        (_, outcomes), sequences[VALUES.sequence] = insert_rows(
            run.read(VALUES), requests, VALUES, "request_no", sequences[VALUES.sequence]
        )
        save_sequences(run, sequences)
        is_inserted = col("status") == INSERTED
        responses = outcomes.withColumn("message", when(is_inserted, _message(INSERT)))
        run.append(VALUES, run.keep(OUTCOMES, responses).filter(is_inserted))

    return commit_once(spark, source, target, "insert_values", run_job).report(OUTCOMES)


def update_values(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Apply UPDATE requests by id, with last-write-wins semantics.

    Returns each request as 'updated' or 'not_found', with the row's ``final_val``.
    """

    def run_job(run: Run) -> None:
        requests = read_feed(run.base, VALUE_REQUESTS, UPDATE).select(
            "request_no", "id", "val"
        )
        table, outcomes = update_by_key(run.read(VALUES), requests, "id", "request_no")
        run.replace(VALUES, table)
        run.report(
            OUTCOMES,
            _format_results(outcomes, UPDATE, col("final.val").alias("final_val")),
        )

    return commit_once(spark, source, target, "update_values", run_job).report(OUTCOMES)


def delete_values(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Apply DELETE requests by id.

    Returns each request as 'deleted', with the ``deleted_val``, or as 'not_found', which includes
    repeated requests for the same id.
    """

    def run_job(run: Run) -> None:
        requests = read_feed(run.base, VALUE_REQUESTS, DELETE)
        table, outcomes = delete_by_key(run.read(VALUES), requests, "id", "request_no")
        run.replace(VALUES, table)
        run.report(
            OUTCOMES,
            _format_results(outcomes, DELETE, col("removed.val").alias("deleted_val")),
        )

    return commit_once(spark, source, target, "delete_values", run_job).report(OUTCOMES)


def apply_value_requests(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Apply inserts, updates and deletes in request order, so each sees all earlier writes.

    Writes an outcome for each and reports all other requests as unhandled. Returns the updated
    table.
    """

    def run_job(run: Run) -> None:
        report_unhandled_requests(run, run.read(VALUE_REQUESTS), VALUE_REQUESTS)
        apply_requests(run, read_feed(run.base, VALUE_REQUESTS, *WRITES), VALUES)

    return commit_once(spark, source, target, "apply_value_requests", run_job).read(
        VALUES
    )


def value_session_transcript(spark: SparkSession, source: Source) -> DataFrame:
    """Dry-run the requests in order and return each response, without modifying the table.

    An EXPORT reflects the state of the row after all earlier requests.
    """
    catalog = Catalog(spark, source)
    values = catalog.read(VALUES)
    requests = read_feed(catalog, VALUE_REQUESTS, *WRITES, EXPORT)
    next_id = read_sequences(catalog)[VALUES.sequence]
    statements, _ = requests_to_statements(requests, VALUES, "request_no", next_id)
    outcomes = run_statements(
        values, statements, VALUES, key_changes=False
    ).withColumns(
        {
            "id": target_id(),
            "val": when(is_action(EXPORT), col("before.val")).otherwise(
                col("after.val")
            ),
        }
    )
    export_sql = when(was_applied(), insert_statement(EXPORT_NAME, values.schema))
    message = (
        when(
            is_action(EXPORT),
            export_sql.otherwise(not_found_message(EXPORT_NAME, col("id"))),
        )
        .when(is_action(UPDATE), _message_if_found(UPDATE))
        .when(is_action(DELETE), _message_if_found(DELETE))
        .when(was_applied(), _message(INSERT))
    )
    return outcomes.select(
        col("seq").alias("request_no"),
        "id",
        was_applied().alias("ok"),
        message.alias("message"),
    )


def update_values_where(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    condition: str,
    assignments: Mapping[str, str],
) -> DataFrame:
    """Update the rows that match a SQL condition, setting columns to SQL expressions.

    Returns the resulting table, with ``updated`` flagging the matched rows.
    """
    if VALUES.key in assignments:
        raise ValueError(
            "A bulk update cannot assign the key, because nothing would check it."
        )

    def run_job(run: Run) -> None:
        columns = {name: expr(value) for name, value in assignments.items()}
        run.replace(
            VALUES, update_where(run.read(VALUES), expr(condition), columns, "updated")
        )

    parameters = {"condition": condition, "assignments": dict(assignments)}
    version = commit_once(
        spark, source, target, "update_values_where", run_job, **parameters
    )
    return version.report(VALUES.name)


def truncate_fractional_values(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Truncate all fractional values toward zero."""
    return update_values_where(
        spark,
        source,
        target,
        condition="val != bigint(val)",
        assignments={"val": "bigint(val)"},
    )


def delete_values_where(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    condition: str | None = None,
) -> DataFrame:
    """Delete the rows that match a SQL condition (all rows if omitted) and return the rest."""

    def run_job(run: Run) -> None:
        predicate = None if condition is None else expr(condition)
        run.replace(VALUES, delete_where(run.read(VALUES), predicate))

    version = commit_once(
        spark, source, target, "delete_values_where", run_job, condition=condition
    )
    return version.read(VALUES)


def delete_odd_values(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Delete all values that are not exact multiples of two. Null values are kept."""
    return delete_values_where(
        spark, source, target, "val != bigint(val) OR bigint(val) % 2 != 0"
    )
