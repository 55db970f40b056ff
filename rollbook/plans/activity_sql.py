"""DuckDB reference query for the activity job that returns exact results."""

MASS_CHANGES = """
SELECT bulk.*, (SELECT max(action_date) FROM students_log earlier
                WHERE earlier.action_date < bulk.action_date) AS restore_to
FROM (SELECT action_date, action, count(*) AS entries, count(DISTINCT group_id) AS group_count
      FROM students_log GROUP BY 1, 2
      HAVING count(*) >= 10 AND count(*) * 1000 >= (SELECT count(*) FROM students_log)) bulk
"""
