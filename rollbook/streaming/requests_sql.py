"""DuckDB SQL queries for the final results of the ordered streams, where expressible in SQL."""

from rollbook.plans.changelog_sql import IMPORT_OUTCOMES
from rollbook.plans.students_sql import LOAD_OUTCOMES
from rollbook.plans.values_sql import (
    PARITY_COUNTS,
    VALUES_AFTER_REQUESTS,
    PARITY_VERDICT,
)

ACCEPTED_STUDENTS = f"""
SELECT request_no, id, name, group_id FROM ({LOAD_OUTCOMES}) WHERE status = 'accepted'
"""

IMPORTED_ENTRIES = f"""
SELECT * EXCLUDE (line_no, status) FROM ({IMPORT_OUTCOMES}) WHERE status = 'accepted'
"""

FINAL_PARITY = f"""
SELECT *, {PARITY_VERDICT} AS verdict
FROM (SELECT count(*) AS row_count, {PARITY_COUNTS} FROM ({VALUES_AFTER_REQUESTS}))
"""
