"""DuckDB reference queries for the audit jobs."""

from rollbook.plans.groups_sql import GROUPS_WITH_SIZES
from rollbook.plans.shared_sql import (
    FEED_KEY_EVENTS,
    LOG_KEY_EVENTS,
    replay_sql,
    requests_sql,
)

REQUEST_RULE_VIOLATIONS = """
WITH pending AS (
    SELECT 'student_requests' AS table_name, * FROM student_requests
    UNION BY NAME SELECT 'group_requests' AS table_name, * FROM group_requests
)
SELECT * FROM (
    SELECT table_name, request_no,
           unnest(['action', 'name', 'group_id', 'c_val']) AS column_name, unnest([
        CASE WHEN coalesce(action, '') = '' THEN 'not_null'
             WHEN action IN ('MOVE', 'LOOKUP') AND table_name = 'student_requests' THEN NULL
             WHEN action NOT IN ('INSERT', 'UPDATE', 'DELETE') THEN 'allowed_values' END,
        CASE WHEN action IN ('INSERT', 'UPDATE') THEN
            CASE WHEN coalesce(name, '') = '' THEN 'not_null'
                 WHEN strlen(name) > 20 THEN 'max_length' END END,
        CASE WHEN table_name = 'student_requests' AND action IN ('INSERT', 'UPDATE', 'MOVE')
              AND group_id IS NULL THEN 'not_null' END,
        CASE WHEN action = 'INSERT' AND c_val_given THEN
            CASE WHEN c_val IS NULL THEN 'not_null' WHEN c_val <> 0 THEN 'initial_value' END END
    ]) AS rule
    FROM pending
) WHERE rule IS NOT NULL
"""

CONFLICTING_INSERTS = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, request_no, '{rule}' AS rule, -20001 AS code,
       {message} AS message
FROM {requests_sql(table, "INSERT")} WHERE {key_expr} IS NOT NULL
QUALIFY request_no > min(request_no) OVER (PARTITION BY {key_expr})
     OR {key_expr} IN (SELECT {key_expr} FROM {target_table})"""
    for table, target_table, rule, key_expr, message in (
        (
            "student_requests",
            "students",
            "unique_key",
            "id",
            "'Student ID must be unique ' || id",
        ),
        (
            "group_requests",
            "study_groups",
            "unique_key",
            "id",
            "'group_id must be unique'",
        ),
        (
            "group_requests",
            "study_groups",
            "unique_name",
            "lower(name)",
            "'group_name must be unique'",
        ),
    )
)

CONFLICTING_RENAMES = f"""
WITH renames AS (
    SELECT * FROM {requests_sql("group_requests", "UPDATE")}
    WHERE name <> '' AND id IN (SELECT id FROM study_groups)
)
SELECT request_no, id, name, CASE WHEN holder IS NULL THEN 'batch' ELSE 'stored' END AS clash,
       coalesce(holder, asker) AS other_id
FROM (SELECT r.*,
             (SELECT min(g.id) FROM study_groups g
              WHERE lower(g.name) = lower(r.name) AND g.id <> r.id) AS holder,
             (SELECT arg_min(e.id, e.request_no) FROM renames e
              WHERE lower(e.name) = lower(r.name) AND e.id <> r.id
                AND e.request_no < r.request_no) AS asker
      FROM renames r)
WHERE holder IS NOT NULL OR asker IS NOT NULL
"""

ORPHANS = """
SELECT id, name, group_id, -20001 AS code, 'Exception: group_id does not exist' AS message
FROM students WHERE group_id NOT IN (SELECT id FROM study_groups)
"""

_LACKS_ID = """(action IN ('INSERT', 'UPDATE') AND new_student_id IS NULL
        OR action IN ('UPDATE', 'DELETE') AND old_student_id IS NULL)"""

LOG_GAPS = f"""
WITH halves AS (
    SELECT *, lag(half, 1, 0) OVER own AS held, lag(id) OVER own AS previous_id FROM {LOG_KEY_EVENTS}
    WINDOW own AS (PARTITION BY student_id ORDER BY action_date, id, half)
)
SELECT id AS log_id, 'missing_id' AS problem, action, action_date
FROM students_log WHERE {_LACKS_ID}
UNION SELECT id, 'absent_row', action, action_date FROM halves WHERE half = 0 AND held = 0
UNION SELECT id, 'occupied_id', action, action_date FROM halves WHERE half = 1 AND held = 1
UNION SELECT id, 'out_of_order', action, action_date FROM halves WHERE previous_id > id
"""

INCONSISTENT_CHANGES = f"""
WITH halves AS (
    SELECT *, lag(half, 1, 0) OVER own AS held, lag(new_name) OVER own AS found_name,
           lag(new_group_id) OVER own AS found_group_id
    FROM (FROM {FEED_KEY_EVENTS} UNION ALL BY NAME
          SELECT id AS student_id, 1 AS half, name AS new_name, group_id AS new_group_id
          FROM students)
    WINDOW own AS (PARTITION BY student_id ORDER BY changed_at NULLS FIRST, change_no, half)
), problems AS (
    SELECT change_no, 1 AS priority, 'absent_row' AS problem,
           NULL::VARCHAR AS found_name, NULL::BIGINT AS found_group_id
    FROM student_changes WHERE action IN ('UPDATE', 'DELETE')
        AND change_no NOT IN (SELECT change_no FROM halves WHERE half = 0 AND held = 1)
    UNION ALL
    SELECT change_no, 2, 'stale_image', found_name, found_group_id FROM halves
    WHERE half = 0 AND held = 1
      AND (old_name IS DISTINCT FROM found_name OR old_group_id IS DISTINCT FROM found_group_id)
    UNION ALL
    SELECT change_no, 3, 'occupied_id', found_name, found_group_id FROM halves
    WHERE half = 1 AND held = 1
)
SELECT * EXCLUDE (priority) FROM problems
QUALIFY row_number() OVER (PARTITION BY change_no ORDER BY priority) = 1
"""

TABLE_LOG_MISMATCHES = f"""
SELECT coalesce(s.id, l.id) AS id,
       CASE WHEN s.id IS NULL THEN 'missing_in_table' WHEN l.id IS NOT NULL THEN 'different'
            WHEN s.id IN (SELECT student_id FROM {LOG_KEY_EVENTS} WHERE half = 1)
            THEN 'cleared_in_log' ELSE 'never_logged' END AS problem,
       s.name AS stored_name, s.group_id AS stored_group_id,
       l.name AS logged_name, l.group_id AS logged_group_id
FROM students s FULL JOIN {replay_sql()} l ON l.id = s.id
WHERE s.name IS DISTINCT FROM l.name OR s.group_id IS DISTINCT FROM l.group_id
"""

_NO_GROUP = "group_id NOT IN (SELECT id FROM study_groups)"
_DUPLICATE_NAMES = (
    "(SELECT lower(name) FROM study_groups GROUP BY 1 HAVING count(*) > 1)"
)
_MISCOUNTED_GROUP_IDS = f"(SELECT id FROM {GROUPS_WITH_SIZES} WHERE c_val <> members)"

INTEGRITY_REPORT = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, '{rule}' AS rule, count(*) AS checked,
       count(*) FILTER (WHERE {violation_predicate}) AS violations FROM {table}"""
    for table, rule, violation_predicate in (
        ("students", "name_length", "name = '' OR strlen(name) > 20"),
        ("students", "missing_group", _NO_GROUP),
        ("study_groups", "name_length", "name = '' OR strlen(name) > 20"),
        ("study_groups", "duplicate_name", f"lower(name) IN {_DUPLICATE_NAMES}"),
        ("study_groups", "wrong_counter", f"id IN {_MISCOUNTED_GROUP_IDS}"),
        (
            "students_log",
            "name_length",
            "student_name = '' OR strlen(student_name) > 20",
        ),
        ("students_log", "missing_group", _NO_GROUP),
        ("students_log", "bad_action", "action NOT IN ('INSERT', 'UPDATE', 'DELETE')"),
        ("students_log", "missing_id", _LACKS_ID),
    )
)

DIVERGING_ID_RANGES = f"""
SELECT coalesce(s.id, l.id) & -256 AS first_id, first_id + 255 AS last_id,
       count(s.id) AS stored, count(l.id) AS logged
FROM students s FULL JOIN {replay_sql()} l ON l.id = s.id
GROUP BY first_id
HAVING bool_or(s.name IS DISTINCT FROM l.name OR s.group_id IS DISTINCT FROM l.group_id)
"""
