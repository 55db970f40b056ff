"""DuckDB reference queries for the student jobs that can be expressed in SQL."""

from rollbook.plans.shared_sql import (
    FEED_KEY_EVENTS,
    inserts_with_ids_sql,
    quote_literal_sql,
    requests_sql,
)

VALIDATION_FAULT = """CASE WHEN name IS NULL OR name = '' OR group_id IS NULL THEN 'null_value'
                WHEN strlen(name) > 20 THEN 'too_long'
                WHEN group_id NOT IN (SELECT id FROM study_groups) THEN 'missing_group' END"""

LOAD_OUTCOMES = f"""
SELECT *, CASE WHEN status IN ('missing_group', 'duplicate_id') THEN -20001 END AS code,
       CASE status WHEN 'missing_group' THEN 'Exception: group_id does not exist'
                   WHEN 'duplicate_id' THEN 'Student ID must be unique ' || id END AS message
FROM (SELECT request_no, id, name, group_id, CASE
          WHEN fault IS NOT NULL THEN fault
          WHEN id IN (SELECT id FROM students)
            OR request_no > min(request_no) OVER (PARTITION BY id, fault) THEN 'duplicate_id'
          ELSE 'accepted' END AS status
      FROM (SELECT *, {VALIDATION_FAULT} AS fault
            FROM {inserts_with_ids_sql("student_requests", "next_student_id")}))
"""

UPDATE_OUTCOMES = f"""
SELECT r.request_no, r.id, r.name, r.group_id, r.status,
       CASE WHEN s.id IS NOT NULL THEN coalesce(lag(r.name) OVER updates, s.name) END AS old_name,
       CASE WHEN s.id IS NOT NULL THEN coalesce(lag(r.group_id) OVER updates, s.group_id)
       END AS old_group_id
FROM (SELECT *, CASE WHEN id IN (SELECT id FROM students) THEN coalesce({VALIDATION_FAULT}, 'updated')
                     ELSE 'not_found' END AS status
      FROM {requests_sql("student_requests", "UPDATE")} WHERE new_id IS NULL) r
LEFT JOIN students s ON s.id = r.id AND r.status = 'updated'
WINDOW updates AS (PARTITION BY s.id ORDER BY r.request_no)
"""

STUDENTS_AFTER_MOVES = """
SELECT s.id, s.name, coalesce(m.group_id, s.group_id) AS group_id, m.request_no AS moved_by
FROM students s LEFT JOIN (
    SELECT * FROM student_requests
    WHERE action = 'MOVE' AND name <> '' AND group_id IN (SELECT id FROM study_groups)
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY request_no DESC) = 1
) m ON m.name = s.name
"""

GROUPS_AFTER_DELETES = """
SELECT g.id, g.name, count(s.id) - count(d.id) AS c_val, count(d.id) AS removed
FROM study_groups g
LEFT JOIN students s ON s.group_id = g.id
LEFT JOIN (SELECT DISTINCT id FROM student_requests WHERE action = 'DELETE') d ON d.id = s.id
GROUP BY g.id, g.name
"""

RENUMBERED_STUDENTS = """
SELECT *, count(*) OVER (PARTITION BY id) > 1 AS conflict
FROM (SELECT s.id AS old_id, coalesce(r.new_id, s.id) AS id,
             CASE WHEN r.id IS NULL THEN s.name ELSE r.name END AS name,
             CASE WHEN r.id IS NULL THEN s.group_id ELSE r.group_id END AS group_id
      FROM students s LEFT JOIN (
          SELECT * FROM student_requests WHERE action = 'UPDATE' AND new_id IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY id ORDER BY request_no DESC) = 1
      ) r ON r.id = s.id)
"""

MERGED_STUDENTS = f"""
WITH latest AS (
    SELECT * FROM {FEED_KEY_EVENTS}
    QUALIFY row_number() OVER (
        PARTITION BY student_id ORDER BY changed_at DESC, change_no DESC, half DESC) = 1
)
SELECT student_id AS id, new_name AS name, new_group_id AS group_id, change_no
FROM latest WHERE half = 1
UNION ALL
SELECT id, name, group_id, NULL FROM students WHERE id NOT IN (SELECT student_id FROM latest)
"""

ORPHAN_REASSIGNMENTS = """
WITH entries AS (
    SELECT *, count(*) FILTER (
               WHERE action = 'INSERT' OR old_student_id IS DISTINCT FROM new_student_id
           ) OVER (PARTITION BY new_student_id ORDER BY action_date, id
                   ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS later_arrivals
    FROM students_log WHERE action IN ('INSERT', 'UPDATE')
), homes AS (
    SELECT * FROM entries WHERE later_arrivals = 0 AND group_id IN (SELECT id FROM study_groups)
    QUALIFY row_number() OVER (PARTITION BY new_student_id ORDER BY action_date DESC, id DESC) = 1
)
SELECT s.id, s.group_id AS old_group_id, h.group_id AS new_group_id, h.id AS log_id
FROM students s LEFT JOIN homes h ON h.new_student_id = s.id
WHERE s.group_id NOT IN (SELECT id FROM study_groups)
"""

LOOKUP_RESULTS = f"""
SELECT r.request_no, r.id, s.id IS NOT NULL AS found, s.name, s.group_id, g.name AS group_name
FROM {requests_sql("student_requests", "LOOKUP")} r
LEFT JOIN students s ON s.id = r.id LEFT JOIN study_groups g ON g.id = s.group_id
"""

INSERT_STATEMENTS = f"""
SELECT id, concat('INSERT INTO students (id, name, group_id) VALUES (',
                  id, ', ', {quote_literal_sql("name")}, ', ', group_id, ');') AS statement
FROM students
"""
