"""DuckDB equivalents of the corpus reports that can be expressed in SQL."""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON c.vec_id <> q.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 5
"""

TEXTS_WITHOUT_BOILERPLATE = """
WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM documents),
lines AS (
    SELECT row_no, source, line_no, line,
        trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS trimmed
    FROM numbered, unnest(string_split(text, chr(10))) WITH ORDINALITY AS parts(line, line_no)
), boilerplate AS (
    SELECT trimmed FROM lines WHERE trimmed <> '' GROUP BY 1 HAVING count(DISTINCT source) >= 5
), cleaned AS (
    SELECT row_no, count(b.trimmed) AS n_removed_lines,
        coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (b.trimmed IS NULL), '') AS text
    FROM lines l LEFT JOIN boilerplate b ON b.trimmed = l.trimmed
    GROUP BY row_no
)
SELECT doc_id, coalesce(n_removed_lines, 0) AS n_removed_lines, cleaned.text
FROM numbered LEFT JOIN cleaned USING (row_no)
"""
