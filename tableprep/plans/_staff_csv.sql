staff_quotes AS (
    SELECT file_name, line_no, line,
           (length(line) - length(replace(line, '"', ''))) % 2 AS q
    FROM (SELECT DISTINCT file_name, line_no, line FROM staff_lines)
),
staff_state AS (
    SELECT *,
           coalesce(sum(q) OVER (PARTITION BY file_name ORDER BY line_no
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) % 2 AS s_in
    FROM staff_quotes
),
staff_marked AS (
    SELECT *,
           max(CASE WHEN s_in = 0 AND line <> '' THEN line_no END)
               OVER (PARTITION BY file_name ORDER BY line_no
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS record_start
    FROM staff_state
    WHERE NOT (s_in = 0 AND line = '')
),
staff_records AS (
    SELECT file_name, record_start AS line_no, string_agg(line, chr(10) ORDER BY line_no) AS record
    FROM staff_marked
    GROUP BY file_name, record_start
),
staff_cells AS (
    SELECT file_name, line_no,
           line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
           list_transform(
               string_split(
                   array_to_string(
                       list_transform(string_split(record, '"'),
                                      lambda s, i: CASE WHEN i % 2 = 1 THEN replace(s, ',', chr(31)) ELSE s END),
                       '"'),
                   chr(31)),
               lambda c: CASE WHEN regexp_full_match(c, '(?s)".*"')
                              THEN replace(c[2:length(c) - 1], '""', '"') ELSE c END) AS cells
    FROM staff_records
),
staff_raw AS (
    SELECT file_name, line_no, len(cells) AS n_cells,
           [CASE WHEN c IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan',
                            '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a',
                            'nan', 'null') THEN NULL ELSE c END
            FOR c IN cells] AS cells
    FROM staff_cells
    WHERE NOT is_header
),
staff_csv AS (
    SELECT file_name AS source_file, line_no, n_cells,
           CASE WHEN regexp_full_match(trim(cells[1]), '[+-]?[0-9]+')
                THEN TRY_CAST(trim(cells[1]) AS BIGINT) END AS EmployeeID,
           cells[2] AS FirstName,
           cells[3] AS LastName,
           cells[4] AS Department,
           CASE WHEN regexp_full_match(trim(cells[5]),
                     '[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity))')
                THEN TRY_CAST(trim(cells[5]) AS DOUBLE) END AS Salary
    FROM staff_raw
)
