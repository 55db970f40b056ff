"""DuckDB SQL queries for the final results of the change streams."""

from rollbook.plans.shared_sql import replay_sql
from rollbook.plans.students_sql import MERGED_STUDENTS

CURRENT_STUDENTS = f"SELECT id, name, group_id, log_id FROM {replay_sql()}"

STUDENTS_AFTER_CHANGES = f"SELECT id, name, group_id FROM ({MERGED_STUDENTS})"

GROUP_COUNTERS = """
WITH moves AS (
    SELECT DISTINCT * FROM student_changes
    WHERE action IN ('INSERT', 'DELETE')
       OR action = 'UPDATE' AND old_group_id IS DISTINCT FROM new_group_id
), counted AS (
    SELECT g.*,
           (SELECT count(*) FROM moves WHERE new_group_id = g.id AND action <> 'DELETE') AS joins,
           (SELECT count(*) FROM moves WHERE old_group_id = g.id AND action <> 'INSERT') AS leaves
    FROM study_groups g
)
SELECT id AS group_id, joins, leaves, counted.c_val + joins - leaves AS c_val
FROM counted WHERE joins + leaves > 0
"""

HOURLY_CHANGES = """
SELECT date_trunc('hour', changed_at) AS hour_start, count(*) AS changes,
       count(*) FILTER (WHERE action = 'INSERT') AS inserts,
       count(*) FILTER (WHERE action = 'UPDATE') AS updates,
       count(*) FILTER (WHERE action = 'DELETE') AS deletes,
       count(*) FILTER (WHERE action = 'UPDATE' AND old_group_id <> new_group_id) AS moves,
       count(*) FILTER (WHERE action = 'UPDATE' AND old_id <> new_id) AS id_changes
FROM (SELECT DISTINCT * FROM student_changes) GROUP BY 1
"""
