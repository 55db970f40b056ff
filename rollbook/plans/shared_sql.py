"""Subqueries and expressions shared by the jobs' DuckDB reference queries."""

RESTORE_POINT = "TIMESTAMP '2025-02-08 17:08:39.726561'"
LATER_RESTORE_POINT = "TIMESTAMP '2025-03-09 11:53:43.473423'"

# Split each log entry into a delete of the old id (half 0), then an upsert of the new id (half 1).
LOG_KEY_EVENTS = """(
    SELECT old_student_id AS student_id, 0 AS half, * FROM students_log
    WHERE action IN ('UPDATE', 'DELETE') AND old_student_id IS NOT NULL
    UNION ALL
    SELECT new_student_id, 1, * FROM students_log
    WHERE action IN ('INSERT', 'UPDATE') AND new_student_id IS NOT NULL
)"""

FEED_KEY_EVENTS = """(
    SELECT old_id AS student_id, 0 AS half, * FROM student_changes
    WHERE action IN ('UPDATE', 'DELETE') AND old_id IS NOT NULL
    UNION
    SELECT new_id, 1, * FROM student_changes
    WHERE action IN ('INSERT', 'UPDATE') AND new_id IS NOT NULL
)"""

LAST_LOG_ID = "(SELECT coalesce(max(id), 0) FROM students_log)"

BY_ACTION_THEN_STUDENT = """ORDER BY list_position(['DELETE', 'UPDATE', 'INSERT'], action),
    coalesce(old_student_id, new_student_id)"""


def replay_sql(until: str = "TIMESTAMP 'infinity'") -> str:
    """Return SQL for the students as of ``until``, each with their latest log entry."""
    return f"""(
    SELECT student_id AS id, student_name AS name, group_id, id AS log_id, action_date
    FROM (SELECT * FROM {LOG_KEY_EVENTS} WHERE action_date <= {until}
          QUALIFY row_number() OVER (
              PARTITION BY student_id ORDER BY action_date DESC, id DESC, half DESC) = 1)
    WHERE half = 1
)"""


def requests_sql(table: str, action: str) -> str:
    """Return SQL for the deduplicated requests with the given action."""
    return f"(SELECT DISTINCT * FROM {table} WHERE action = '{action}')"


def inserts_with_ids_sql(table: str, sequence: str) -> str:
    """Return SQL for the insert requests in ``table``, with null ids filled from ``sequence``."""
    return f"""(
    SELECT * REPLACE (coalesce(id,
        (SELECT coalesce(max({sequence}), 1) - 1 FROM id_sequences)
        + row_number() OVER (PARTITION BY id IS NULL ORDER BY request_no)) AS id)
    FROM {requests_sql(table, "INSERT")}
)"""


def format_number_sql(expr: str) -> str:
    """Return SQL that formats a decimal as a string without trailing zeros."""
    return f"regexp_replace(CAST({expr} AS VARCHAR), '[.]00$|0$', '')"


def quote_literal_sql(expr: str) -> str:
    """Return SQL that quotes and escapes a string as a SQL literal."""
    return f"chr(39) || replace({expr}, chr(39), chr(39) || chr(39)) || chr(39)"


def log_entries_sql(changes: str, timestamp: str) -> str:
    """Return SQL that converts changes to new log entries.

    Log ids are assigned by action (deletes, updates, inserts), then by student id.
    """
    return f"""
SELECT {LAST_LOG_ID} + row_number() OVER ({BY_ACTION_THEN_STUDENT}) AS id,
       action, new_student_id, old_student_id, student_name, group_id, {timestamp} AS action_date
FROM {changes}
"""


def table_diff_sql(before: str, after: str) -> str:
    """Return SQL for the row-level changes between two snapshots of the students table."""
    return f"""(
    SELECT CASE WHEN a.id IS NULL THEN 'DELETE' WHEN b.id IS NULL THEN 'INSERT'
                ELSE 'UPDATE' END AS action,
           a.id AS new_student_id, b.id AS old_student_id,
           coalesce(a.name, b.name) AS student_name, coalesce(a.group_id, b.group_id) AS group_id
    FROM {before} b FULL JOIN {after} a ON a.id = b.id
    WHERE a.name IS DISTINCT FROM b.name OR a.group_id IS DISTINCT FROM b.group_id
)"""
