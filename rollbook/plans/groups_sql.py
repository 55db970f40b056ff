"""DuckDB reference queries for the group jobs that can be expressed in SQL."""

from rollbook.plans.shared_sql import requests_sql

GROUPS_WITH_SIZES = """(
    SELECT g.*, (SELECT count(*) FROM students s WHERE s.group_id = g.id) AS members
    FROM study_groups g
)"""

DELETIONS_WITH_ORPHANS = f"""
SELECT r.request_no, r.id, CASE WHEN g.id IS NULL THEN 'not_found' ELSE 'deleted' END AS status,
       g.name, coalesce(g.members, 0) AS orphaned
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY request_no) AS attempt
      FROM {requests_sql("group_requests", "DELETE")}) r
LEFT JOIN {GROUPS_WITH_SIZES} g ON g.id = r.id AND r.attempt = 1
"""

ROWS_AFTER_CASCADE = """
WITH deleted AS (
    SELECT id FROM study_groups INTERSECT SELECT id FROM group_requests WHERE action = 'DELETE'
)
SELECT 'students' AS table_name, id, name, group_id, NULL::BIGINT AS c_val
FROM students WHERE group_id NOT IN (SELECT id FROM deleted)
UNION ALL
SELECT 'study_groups', id, name, NULL, c_val
FROM study_groups WHERE id NOT IN (SELECT id FROM deleted)
"""

RECOUNTED_GROUPS = f"""
SELECT id, name, members AS c_val, g.c_val - members AS drift FROM {GROUPS_WITH_SIZES} g
"""

ADJUSTED_COUNTERS = """
WITH changes AS (SELECT DISTINCT * FROM student_changes), counted AS (
    SELECT g.*,
           (SELECT count(*) FROM changes
            WHERE new_group_id = g.id AND action IN ('INSERT', 'UPDATE')) AS joined,
           (SELECT count(*) FROM changes WHERE old_group_id = g.id AND action = 'UPDATE') AS moved,
           (SELECT count(*) FROM changes WHERE old_group_id = g.id AND action = 'DELETE') AS deleted
    FROM study_groups g
)
SELECT id, name, counted.c_val + joined - moved - deleted AS c_val,
       counted.c_val + joined - moved AS c_val_without_deletes
FROM counted
"""

GROUP_MERGES = f"""
SELECT id, name, min(id) OVER namesakes AS merged_into,
       CASE WHEN id = min(id) OVER namesakes THEN 0 ELSE members END AS moved,
       CASE WHEN id = min(id) OVER namesakes THEN (sum(members) OVER namesakes)::BIGINT END AS c_val
FROM {GROUPS_WITH_SIZES} WINDOW namesakes AS (PARTITION BY lower(name))
"""
