"""DuckDB reference queries for the history jobs."""

from rollbook.plans.shared_sql import (
    LATER_RESTORE_POINT,
    LOG_KEY_EVENTS,
    RESTORE_POINT,
    replay_sql,
    requests_sql,
)

GROUP_SIZES_AS_OF = f"""
SELECT g.id, g.name, count(s.id) AS members
FROM study_groups g LEFT JOIN {replay_sql(RESTORE_POINT)} s ON s.group_id = g.id
GROUP BY g.id, g.name
"""

STUDENT_VERSIONS = f"""
SELECT id AS log_id, student_id, student_name AS name, group_id, action_date AS valid_from,
       lead(action_date) OVER own AS valid_to, lead(id) OVER own AS ended_by
FROM {LOG_KEY_EVENTS}
WINDOW own AS (PARTITION BY student_id ORDER BY action_date, id, half)
QUALIFY half = 1
"""

DAILY_GROUP_SIZES = f"""
WITH versions AS ({STUDENT_VERSIONS}), days AS (
    SELECT group_id, CAST(moment AS DATE) AS log_day, sum(step)::BIGINT AS net_change
    FROM (SELECT group_id, valid_from AS moment, 1 AS step FROM versions
          UNION ALL SELECT group_id, valid_to, -1 FROM versions WHERE valid_to IS NOT NULL)
    GROUP BY 1, 2 HAVING sum(step) <> 0
)
SELECT group_id, log_day,
       (sum(net_change) OVER (PARTITION BY group_id ORDER BY log_day))::BIGINT AS members,
       net_change
FROM days
"""

AS_OF_LOOKUP_RESULTS = f"""
SELECT r.request_no, r.id, r.as_of, v.log_id IS NOT NULL AS found, v.name, v.group_id, v.log_id
FROM {requests_sql("student_requests", "LOOKUP")} r LEFT JOIN ({STUDENT_VERSIONS}) v
    ON v.student_id = r.id AND v.valid_from <= r.as_of
    AND coalesce(v.valid_to, 'infinity') > r.as_of
"""

NET_CHANGES = f"""
SELECT coalesce(o.id, n.id) AS id,
       CASE WHEN o.id IS NULL THEN 'INSERT' WHEN n.id IS NULL THEN 'DELETE'
            ELSE 'UPDATE' END AS action,
       o.name AS old_name, o.group_id AS old_group_id,
       n.name AS new_name, n.group_id AS new_group_id
FROM {replay_sql(RESTORE_POINT)} o FULL JOIN {replay_sql(LATER_RESTORE_POINT)} n ON n.id = o.id
WHERE o.name IS DISTINCT FROM n.name OR o.group_id IS DISTINCT FROM n.group_id
"""

# Each row version superseded by an UPDATE, joined to that UPDATE's log entry.
_VERSION_TRANSITIONS = f"""(
    SELECT v.log_id AS earlier_id, v.group_id AS earlier_group_id, l.*
    FROM ({STUDENT_VERSIONS}) v JOIN students_log l
        ON l.id = v.ended_by AND l.old_student_id = v.student_id
    WHERE l.action = 'UPDATE' AND l.new_student_id IS NOT NULL
)"""

TRANSFER_FLOWS = f"""
SELECT earlier_group_id AS from_group_id, group_id AS to_group_id, count(*) AS moves,
       min(action_date) AS first_at, max(action_date) AS last_at
FROM {_VERSION_TRANSITIONS} WHERE earlier_group_id <> group_id GROUP BY 1, 2
"""

LINEAGES = f"""
WITH RECURSIVE successions AS MATERIALIZED {_VERSION_TRANSITIONS}, traced AS (
    SELECT id AS log_id, student_id, id AS first_log_id, student_id AS first_student_id,
           0::BIGINT AS id_changes
    FROM {LOG_KEY_EVENTS} WHERE half = 1 AND id NOT IN (SELECT id FROM successions)
    UNION ALL
    SELECT s.id, s.new_student_id, t.first_log_id, t.first_student_id,
           t.id_changes + (s.new_student_id <> s.old_student_id)::BIGINT
    FROM traced t JOIN successions s ON s.earlier_id = t.log_id
)
SELECT * FROM traced
"""

ID_CLUSTERS = """
WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT unnest([old_student_id, new_student_id]) AS a,
                    unnest([new_student_id, old_student_id]) AS b
    FROM students_log WHERE action = 'UPDATE' AND old_student_id <> new_student_id
), reached AS (
    SELECT a AS student_id, a AS origin FROM links GROUP BY a HAVING a < min(b)
    UNION
    SELECT links.b, reached.origin FROM reached JOIN links ON links.a = reached.student_id
    WHERE links.b > reached.origin
)
SELECT student_id, min(origin) AS cluster_id,
       count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached GROUP BY student_id
"""
