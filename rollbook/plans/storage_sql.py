"""DuckDB reference query for the rows returned by the storage layout jobs."""

KEYED_ROWS = """
SELECT 'students' AS table_name, id, name, group_id, NULL::BIGINT AS c_val,
       NULL::DECIMAL(18, 2) AS val
FROM students
UNION ALL SELECT 'study_groups', id, name, NULL, c_val, NULL FROM study_groups
UNION ALL SELECT 'mytable', id, NULL, NULL, NULL, val FROM mytable
"""
