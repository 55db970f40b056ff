"""DuckDB SQL equivalents of the roster jobs."""

from rollbook.plans.shared_sql import table_diff_sql, log_entries_sql

_RECEIVED_AT = "TIMESTAMP '2025-06-01'"
_IS_VALID_LINE = "strlen(name) BETWEEN 1 AND 20 AND group_id IS NOT NULL"


def _latest_lines_sql(condition: str) -> str:
    return f"""(
    SELECT id, name, group_id FROM student_roster WHERE id IS NOT NULL AND {condition}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no DESC) = 1
)"""


PRIMARY_KEY_VIOLATIONS = """
SELECT line_no, id, name, group_id,
       CASE WHEN id IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS rule,
       nullif(count(id) OVER (PARTITION BY id), 0) AS occurrences
FROM student_roster QUALIFY count(id) OVER (PARTITION BY id) <> 1
"""

UPSERTED_STUDENTS = f"""
SELECT coalesce(l.id, s.id) AS id, coalesce(l.name, s.name) AS name,
       coalesce(l.group_id, s.group_id) AS group_id,
       CASE WHEN s.id IS NULL THEN 'inserted' WHEN l.id IS NULL THEN 'kept'
            WHEN l.name = s.name AND l.group_id = s.group_id THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM students s
FULL JOIN {_latest_lines_sql(_IS_VALID_LINE + " AND group_id IN (SELECT id FROM study_groups)")} l
    ON l.id = s.id
"""

ID_CHANGES = f"""
SELECT v.id AS old_id, n.id AS new_id, v.name, v.group_id
FROM (SELECT * FROM students ANTI JOIN student_roster USING (id)
      QUALIFY count(*) OVER (PARTITION BY name, group_id) = 1) v
JOIN (SELECT * FROM {_latest_lines_sql("true")} l ANTI JOIN students USING (id)
      QUALIFY count(*) OVER (PARTITION BY name, group_id) = 1) n
    ON n.name = v.name AND n.group_id = v.group_id
"""

_LISTED_STUDENTS = f"""(
    SELECT * FROM {_latest_lines_sql(_IS_VALID_LINE)}
    UNION ALL
    SELECT * FROM students SEMI JOIN student_roster USING (id)
    WHERE id NOT IN (SELECT id FROM {_latest_lines_sql(_IS_VALID_LINE)})
)"""
_CHANGES = table_diff_sql("students", _LISTED_STUDENTS)

DIFFERENCE_ENTRIES = log_entries_sql(_CHANGES, _RECEIVED_AT)

_PAIRED_CHANGES = f"""(
    WITH changes AS {_CHANGES}, pairs AS (
        SELECT old_id, new_id, student_name, changes.group_id
        FROM ({ID_CHANGES}) JOIN changes ON new_student_id = new_id
    )
    SELECT * FROM changes
    WHERE coalesce(old_student_id, new_student_id)
          NOT IN (SELECT unnest([old_id, new_id]) FROM pairs)
    UNION ALL SELECT 'UPDATE', new_id, old_id, student_name, group_id FROM pairs
)"""

DIFFERENCE_ENTRIES_WITH_ID_CHANGES = log_entries_sql(_PAIRED_CHANGES, _RECEIVED_AT)
