"""DuckDB reference queries for the sequence jobs."""

SEQUENCE_COLLISIONS = """
WITH sequences AS (
    SELECT coalesce(max(next_student_id), 1) AS s, coalesce(max(next_group_id), 1) AS g,
           coalesce(max(next_mytable_id), 1) AS v
    FROM id_sequences
), ahead AS (
    SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY id) - 1 AS used_before
    FROM (SELECT 'students' AS table_name, id, (SELECT s FROM sequences) AS next_id FROM students
          UNION ALL SELECT 'study_groups', id, (SELECT g FROM sequences) FROM study_groups
          UNION ALL SELECT 'mytable', id, (SELECT v FROM sequences) FROM mytable)
    WHERE id >= next_id
)
SELECT table_name, min(id) AS first_id, max(id) AS last_id,
       min(id) - min(next_id) - min(used_before) AS free_before
FROM ahead GROUP BY table_name, id - used_before
"""

ADVANCED_SEQUENCES = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, coalesce(max({sequence}), 1) AS old_next,
       greatest(old_next, (SELECT max(id) + 1 FROM {table}),
                (SELECT max({logged_id_expr}) + 1 FROM students_log)) AS new_next
FROM id_sequences"""
    for table, sequence, logged_id_expr in (
        ("students", "next_student_id", "greatest(old_student_id, new_student_id)"),
        ("study_groups", "next_group_id", "group_id"),
        ("mytable", "next_mytable_id", "NULL::BIGINT"),
    )
)
