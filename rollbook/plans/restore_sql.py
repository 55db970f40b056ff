"""DuckDB SQL equivalents of the restore jobs that skip log validation."""

from rollbook.plans.history_sql import STUDENT_VERSIONS
from rollbook.plans.shared_sql import LATER_RESTORE_POINT, RESTORE_POINT, replay_sql

STUDENTS_AS_OF = f"SELECT id, name, group_id FROM {replay_sql(RESTORE_POINT)}"

ROLLED_FORWARD_STUDENTS = f"""
SELECT id, name, group_id, action_date <= {RESTORE_POINT} AS from_snapshot
FROM {replay_sql(LATER_RESTORE_POINT)}
"""

MONTHLY_SNAPSHOTS = f"""
SELECT CAST(moment AS DATE) AS snapshot_day, student_id AS id, name, group_id
FROM generate_series(TIMESTAMP '2024-10-01', TIMESTAMP '2025-05-01', INTERVAL 1 MONTH) t(moment)
JOIN ({STUDENT_VERSIONS}) ON valid_from <= moment AND coalesce(valid_to, 'infinity') > moment
"""
