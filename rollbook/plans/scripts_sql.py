"""DuckDB reference query for the INSERT statements exported from the keyed tables."""

from rollbook.plans.shared_sql import quote_literal_sql
from rollbook.plans.students_sql import INSERT_STATEMENTS
from rollbook.plans.values_sql import value_insert_sql

DUMPED_STATEMENTS = f"""
SELECT 'students' AS table_name, id, statement FROM ({INSERT_STATEMENTS})
UNION ALL SELECT 'mytable', id, {value_insert_sql("id", "val")} FROM mytable
UNION ALL
SELECT 'study_groups', id,
       concat('INSERT INTO groups (id, name', if(c_val = 0, '', ', C_VAL'), ') VALUES (', id, ', ',
              {quote_literal_sql("name")}, ', ' || nullif(c_val, 0), ');')
FROM study_groups
"""
