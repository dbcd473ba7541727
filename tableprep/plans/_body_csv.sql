body_text AS (
    SELECT file_name, line_no, line,
           line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header
    FROM (SELECT DISTINCT file_name, line_no, line FROM body_lines)
    WHERE line <> ''
),
body_cells AS (
    SELECT file_name, line_no, len(string_split(line, ',')) AS n_cells,
           [trim(CASE WHEN regexp_full_match(c, '(?s)".*"') THEN replace(c[2:length(c) - 1], '""', '"') ELSE c END)
            FOR c IN string_split(line, ',')] AS cells
    FROM body_text
    WHERE NOT is_header
),
body_csv AS (
    SELECT file_name, line_no, n_cells,
           CASE WHEN regexp_full_match(cells[1], '[+-]?[0-9]+') THEN TRY_CAST(cells[1] AS BIGINT) END AS "Index",
           CASE WHEN regexp_full_match(cells[2], '[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?')
                THEN TRY_CAST(cells[2] AS DOUBLE) END AS Height_Inches,
           CASE WHEN regexp_full_match(cells[3], '[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?')
                THEN TRY_CAST(cells[3] AS DOUBLE) END AS Weight_Pounds
    FROM body_cells
)
