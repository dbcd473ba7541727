WITH {staff_csv},
header AS (
    SELECT DISTINCT unnest(cells) AS column_name, generate_subscripts(cells, 1) AS position
    FROM staff_cells WHERE is_header
),
data AS (
    SELECT generate_subscripts(cells, 1) AS position, trim(unnest(cells)) AS cell FROM staff_raw
),
stats AS (
    SELECT position,
           count(cell) AS n,
           bool_and(cell IS NULL OR (regexp_full_match(cell, '[+-]?[0-9]+') AND TRY_CAST(cell AS BIGINT) IS NOT NULL)) AS all_int,
           bool_and(cell IS NULL OR regexp_full_match(cell,
               '[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity))')) AS all_dec,
           bool_and(cell IS NULL OR cell IN ('True', 'TRUE', 'true', 'False', 'FALSE', 'false')) AS all_bool
    FROM data GROUP BY position
)
SELECT h.column_name, CAST(h.position AS INTEGER) AS position,
       CASE WHEN coalesce(s.n, 0) = 0 THEN 'double'
            WHEN s.all_int THEN 'bigint'
            WHEN s.all_dec THEN 'double'
            WHEN s.all_bool THEN 'boolean'
            ELSE 'string' END AS inferred_type
FROM header h LEFT JOIN stats s USING (position)
