"""DuckDB SQL equivalents of the value table jobs."""

from rollbook.plans.shared_sql import (
    inserts_with_ids_sql,
    format_number_sql,
    requests_sql,
)

PARITY_VERDICT = """CASE WHEN even_count > odd_count THEN 'TRUE' WHEN even_count < odd_count THEN 'FALSE'
            ELSE 'EQUAL' END"""
PARITY_COUNTS = """count(*) FILTER (WHERE val % 2 = 0) AS even_count,
       count(*) FILTER (WHERE val % 2 <> 0) AS odd_count"""

_INSERTS = inserts_with_ids_sql("value_requests", "next_mytable_id")


def value_insert_sql(key_expr: str, value_expr: str) -> str:
    """Return a SQL expression that renders the INSERT statement for one value table row."""
    return f"""concat('INSERT INTO MyTable (id, val) VALUES (', {key_expr}, ', ',
                     coalesce({format_number_sql(value_expr)}, 'NULL'), ');')"""


RANDOM_VALUES = """
SELECT id, 1 + ('0x' || substr(md5('42:' || id), 1, 8))::BIGINT % 9999 AS val
FROM (SELECT unnest(generate_series(1, greatest(count(*), 10000))) AS id FROM mytable)
"""

PARITY_BALANCE = (
    f"SELECT *, {PARITY_VERDICT} AS verdict FROM (SELECT {PARITY_COUNTS} FROM mytable)"
)

REQUESTED_INSERT_STATEMENTS = f"""
SELECT r.request_no, r.id, t.id IS NOT NULL AS found,
       CASE WHEN t.id IS NULL THEN concat('Error: ID ', r.id, ' not found in MyTable.')
            ELSE {value_insert_sql("t.id", "t.val")} END AS statement
FROM {requests_sql("value_requests", "EXPORT")} r LEFT JOIN mytable t ON t.id = r.id
"""

INSERT_OUTCOMES = f"""
SELECT request_no, id, val, CASE WHEN fresh THEN 'inserted' ELSE 'duplicate_id' END AS status,
       CASE WHEN fresh THEN concat('Inserted: val = ', {format_number_sql("val")}) END AS message
FROM (SELECT *, id NOT IN (SELECT id FROM mytable)
                AND request_no = min(request_no) OVER (PARTITION BY id) AS fresh
      FROM {_INSERTS})
"""

UPDATE_OUTCOMES = f"""
SELECT r.request_no, r.id, CASE WHEN t.id IS NULL THEN 'not_found' ELSE 'updated' END AS status,
       CASE WHEN t.id IS NULL THEN concat('Error: ID ', r.id, ' not found.')
            ELSE concat('Updated: ID = ', r.id, ', new val = ', {format_number_sql("r.val")})
       END AS message,
       CASE WHEN t.id IS NOT NULL
            THEN first_value(r.val) OVER (PARTITION BY r.id ORDER BY r.request_no DESC)
       END AS final_val
FROM {requests_sql("value_requests", "UPDATE")} r LEFT JOIN mytable t ON t.id = r.id
"""

DELETE_OUTCOMES = f"""
SELECT r.request_no, r.id, CASE WHEN t.id IS NULL THEN 'not_found' ELSE 'deleted' END AS status,
       CASE WHEN t.id IS NULL THEN concat('Error: ID ', r.id, ' not found.')
            ELSE concat('Deleted: ID = ', r.id) END AS message,
       t.val AS deleted_val
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY request_no) AS attempt
      FROM {requests_sql("value_requests", "DELETE")}) r
LEFT JOIN mytable t ON t.id = r.id AND r.attempt = 1
"""

# Existing rows and requests, each with a success flag and the resulting row state for its id.
_SESSION = f"""
WITH calls AS (
    SELECT NULL::BIGINT AS request_no, 'INSERT' AS action, id, val FROM mytable
    UNION ALL SELECT request_no, action, id, val FROM {_INSERTS}
    UNION ALL SELECT DISTINCT request_no, action, id, val FROM value_requests
    WHERE action IN ('UPDATE', 'DELETE', 'EXPORT')
), judged AS (
    SELECT *, (action = 'INSERT') <> coalesce(last_value(
        CASE action WHEN 'INSERT' THEN true WHEN 'DELETE' THEN false END IGNORE NULLS) OVER (
            PARTITION BY id ORDER BY request_no NULLS FIRST
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS ok
    FROM calls
), answered AS (
    SELECT *, last_value(
        CASE WHEN ok AND action <> 'EXPORT' THEN {{'present': action <> 'DELETE', 'val': val}} END
        IGNORE NULLS) OVER (PARTITION BY id ORDER BY request_no NULLS FIRST) AS held
    FROM judged
)"""

VALUES_AFTER_REQUESTS = f"""{_SESSION}
SELECT id, held.val AS val FROM answered
QUALIFY row_number() OVER (PARTITION BY id ORDER BY request_no DESC NULLS LAST) = 1 AND held.present
"""

SESSION_TRANSCRIPT = f"""{_SESSION}
SELECT request_no, id, ok, CASE
    WHEN ok AND action = 'INSERT' THEN concat('Inserted: val = ', {format_number_sql("val")})
    WHEN ok AND action = 'UPDATE'
        THEN concat('Updated: ID = ', id, ', new val = ', {format_number_sql("val")})
    WHEN ok AND action = 'DELETE' THEN concat('Deleted: ID = ', id)
    WHEN ok THEN {value_insert_sql("id", "held.val")}
    WHEN action = 'EXPORT' THEN concat('Error: ID ', id, ' not found in MyTable.')
    WHEN action <> 'INSERT' THEN concat('Error: ID ', id, ' not found.') END AS message
FROM answered WHERE request_no IS NOT NULL
"""

TRUNCATED_VALUES = """
SELECT id, CAST(trunc(val) AS DECIMAL(18, 2)) AS val, coalesce(val <> trunc(val), false) AS updated
FROM mytable
"""

EVEN_OR_NULL_VALUES = "SELECT id, val FROM mytable WHERE val IS NULL OR val % 2 = 0"
