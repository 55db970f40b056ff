"""DuckDB SQL equivalents of the undo jobs."""

from rollbook.plans.changelog_sql import CHANGE_STATEMENT
from rollbook.plans.shared_sql import (
    BY_ACTION_THEN_STUDENT,
    LATER_RESTORE_POINT,
    LOG_KEY_EVENTS,
    table_diff_sql,
    replay_sql,
)
from rollbook.plans.students_sql import VALIDATION_FAULT

STUDENTS_AFTER_UNDO = f"""
WITH touched AS (SELECT student_id FROM {LOG_KEY_EVENTS} WHERE action_date > {LATER_RESTORE_POINT})
SELECT id, name, group_id, false AS reverted FROM students WHERE id NOT IN (FROM touched)
UNION ALL
SELECT id, name, group_id, true FROM {replay_sql(LATER_RESTORE_POINT)} WHERE id IN (FROM touched)
"""

UNDO_SCRIPT = f"""
SELECT row_number() OVER ({BY_ACTION_THEN_STUDENT}) AS step,
       coalesce(old_student_id, new_student_id) AS student_id, {CHANGE_STATEMENT} AS statement
FROM {table_diff_sql("students", f"({STUDENTS_AFTER_UNDO})")}
"""

REINSTATEMENTS = f"""
SELECT * EXCLUDE (deleted_at),
       CASE WHEN EXISTS (FROM students_log later
                         WHERE later.action IN ('INSERT', 'UPDATE') AND later.new_student_id = d.id
                           AND (later.action_date, later.id) > (deleted_at, log_id))
            THEN 'superseded'
            ELSE coalesce({VALIDATION_FAULT}, if(id IN (SELECT id FROM students), 'duplicate_id', 'accepted'))
       END AS status
FROM (SELECT l.id AS log_id, old_student_id AS id, student_name AS name, group_id,
             action_date AS deleted_at
      FROM students_log l
      WHERE action = 'DELETE' AND old_student_id IS NOT NULL
        AND action_date = TIMESTAMP '2025-02-08 17:21:04.118230'
      QUALIFY row_number() OVER (PARTITION BY old_student_id ORDER BY l.id DESC) = 1) d
"""
