"""DuckDB reference queries for the change log jobs."""

from rollbook.plans.shared_sql import (
    LAST_LOG_ID,
    LATER_RESTORE_POINT,
    LOG_KEY_EVENTS,
    RESTORE_POINT,
    table_diff_sql,
    log_entries_sql,
    quote_literal_sql,
    replay_sql,
)

_STORED_AT = "TIMESTAMP '2025-05-01'"

VALID_CHANGES = """
SELECT DISTINCT change_no, action,
       CASE WHEN action <> 'DELETE' THEN new_id END AS new_student_id,
       CASE WHEN action <> 'INSERT' THEN old_id END AS old_student_id,
       CASE WHEN action = 'DELETE' THEN old_name ELSE new_name END AS student_name,
       CASE WHEN action = 'DELETE' THEN old_group_id ELSE new_group_id END AS group_id,
       changed_at AS action_date
FROM student_changes
WHERE action IN ('INSERT', 'UPDATE', 'DELETE')
  AND (action = 'DELETE' OR new_id IS NOT NULL) AND (action = 'INSERT' OR old_id IS NOT NULL)
  AND strlen(student_name) BETWEEN 1 AND 20 AND group_id IS NOT NULL
"""

ENTRIES_FOR_CHANGES = f"""
SELECT {LAST_LOG_ID} + row_number() OVER (ORDER BY action_date, change_no) AS id,
       * EXCLUDE (change_no)
FROM ({VALID_CHANGES})
"""

_NUMBER = "(-?[0-9]{1,18})?"
_DATE = (
    "([0-9]{2}/[0-9]{2}/[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9][.][0-9]{9})?"
)
_LINE = "[|]".join([_NUMBER, "[^|]*", _NUMBER, _NUMBER, "[^|]*", _NUMBER, _DATE])

IMPORT_OUTCOMES = f"""
WITH split AS (
    SELECT line_no, CASE WHEN regexp_full_match(line, '{_LINE}')
                         THEN string_split(line, '|') END AS f
    FROM log_lines
), dated AS (
    SELECT *, try_cast('20' || f[7][7:8] || '-' || f[7][4:5] || '-' || f[7][1:2] || f[7][9:24]
                       AS TIMESTAMP) AS action_date
    FROM split
), parsed AS (
    SELECT line_no, try_cast(f[1] AS BIGINT) AS id, nullif(f[2], '') AS action,
           try_cast(f[3] AS BIGINT) AS new_student_id, try_cast(f[4] AS BIGINT) AS old_student_id,
           nullif(f[5], '') AS student_name, try_cast(f[6] AS BIGINT) AS group_id, action_date
    FROM dated WHERE f[7] = '' OR action_date IS NOT NULL
), checked AS (
    SELECT l.line_no, p.* EXCLUDE (line_no), CASE
        WHEN p.line_no IS NULL THEN 'malformed'
        WHEN id IS NULL OR action IS NULL OR student_name IS NULL OR group_id IS NULL
          OR action_date IS NULL THEN 'null_value'
        WHEN strlen(student_name) > 20 THEN 'too_long'
        WHEN action NOT IN ('INSERT', 'UPDATE', 'DELETE') THEN 'bad_action' END AS fault
    FROM log_lines l LEFT JOIN parsed p ON p.line_no = l.line_no
)
SELECT line_no, CASE
           WHEN fault IS NOT NULL THEN fault
           WHEN id IN (SELECT id FROM students_log)
             OR line_no > min(line_no) OVER (PARTITION BY id, fault) THEN 'duplicate_id'
           ELSE 'accepted' END AS status,
       * EXCLUDE (line_no, fault)
FROM checked
"""

LOG_WITH_DAYS = "SELECT *, CAST(action_date AS DATE) AS log_day FROM students_log"

TRIMMED_LOG = f"SELECT * FROM students_log WHERE action_date < {LATER_RESTORE_POINT}"

COMPACTED_LOG = f"""
SELECT * FROM students_log WHERE action_date > {RESTORE_POINT}
UNION ALL
SELECT log_id, 'INSERT', id, NULL, name, group_id, action_date FROM {replay_sql(RESTORE_POINT)}
"""

CATCH_UP_ENTRIES = log_entries_sql(
    table_diff_sql(replay_sql(), "students"),
    f"(SELECT greatest(max(action_date), {_STORED_AT}) FROM students_log)",
)

CORRECTION_ENTRIES = log_entries_sql(
    table_diff_sql("students", replay_sql(RESTORE_POINT)), _STORED_AT
)

_NEW = "coalesce(new_student_id::VARCHAR, 'NULL')"
_OLD = "coalesce(old_student_id::VARCHAR, 'NULL')"
CHANGE_STATEMENT = f"""CASE action
    WHEN 'INSERT' THEN concat('INSERT INTO students (id, name, group_id) VALUES (',
                              {_NEW}, ', ', {quote_literal_sql("student_name")}, ', ', group_id, ');')
    WHEN 'UPDATE' THEN concat('UPDATE students SET name = ', {quote_literal_sql("student_name")},
                              ', group_id = ', group_id, ', id = ', {_NEW},
                              ' WHERE id = ', {_OLD}, ';')
    ELSE concat('DELETE FROM students WHERE id = ', {_OLD}, ';') END"""

REDO_SCRIPT = f"""
SELECT row_number() OVER (ORDER BY action_date, id) AS step, id AS log_id,
       {CHANGE_STATEMENT} AS statement
FROM students_log WHERE action IN ('INSERT', 'UPDATE', 'DELETE')
"""

ID_REMOVAL_ENTRIES = f"""
SELECT id, action, old_student_id, new_student_id, action_date FROM students_log
WHERE action_date > {RESTORE_POINT} AND action_date <= {LATER_RESTORE_POINT}
  AND (action = 'DELETE' OR action = 'UPDATE' AND new_student_id <> old_student_id)
"""

REPAIRED_LOG = f"""
WITH halves AS (
    SELECT id, half, lag(if(half = 1, {{'name': student_name, 'group_id': group_id}}, NULL)) OVER (
        PARTITION BY student_id ORDER BY action_date, id, half) AS found
    FROM {LOG_KEY_EVENTS}
), effects AS (
    SELECT l.*, c.found AS cleared, s.found AS overwritten, s.id IS NOT NULL AS sets
    FROM students_log l
    LEFT JOIN (FROM halves WHERE half = 0) c USING (id)
    LEFT JOIN (FROM halves WHERE half = 1) s USING (id)
), steps AS (
    SELECT id AS source_log_id, 0 AS step, 'DELETE' AS action, NULL::BIGINT AS new_student_id,
           e.new_student_id AS old_student_id, overwritten.name AS student_name,
           overwritten.group_id, action_date
    FROM effects e WHERE overwritten IS NOT NULL
    UNION ALL
    SELECT id, 1, if(cleared IS NULL, 'INSERT', if(sets, 'UPDATE', 'DELETE')),
           if(sets, new_student_id, NULL), if(cleared IS NULL, NULL, old_student_id),
           if(sets, student_name, cleared.name), if(sets, group_id, cleared.group_id), action_date
    FROM effects WHERE sets OR cleared IS NOT NULL
)
SELECT source_log_id, row_number() OVER (ORDER BY source_log_id, step) AS id,
       * EXCLUDE (source_log_id, step)
FROM steps
"""
