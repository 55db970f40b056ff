"""DuckDB reference queries for the SQL function calls, with the function logic inlined."""

from rollbook.plans.pay_sql import ANNUAL_COMPENSATION
from rollbook.plans.shared_sql import LATER_RESTORE_POINT, replay_sql
from rollbook.plans.values_sql import PARITY_BALANCE, value_insert_sql

FUNCTION_RESULTS = f"""
SELECT 'parity' AS routine, NULL::BIGINT AS id, verdict AS result, NULL::DECIMAL(30, 6) AS amount
FROM ({PARITY_BALANCE})
UNION ALL SELECT 'statement', id, {value_insert_sql("id", "val")}, NULL FROM mytable
UNION ALL SELECT 'compensation', employee_id, NULL, compensation FROM ({ANNUAL_COMPENSATION})
"""

STUDENTS_WITH_GROUPS_AS_OF = f"""
SELECT s.id, s.name, s.group_id, g.name AS group_name
FROM {replay_sql(LATER_RESTORE_POINT)} s LEFT JOIN study_groups g ON g.id = s.group_id
"""
