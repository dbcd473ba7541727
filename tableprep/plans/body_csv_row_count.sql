SELECT CAST(count(*) FILTER (WHERE line <> '')
            - count(DISTINCT file_name) FILTER (WHERE line <> '') AS BIGINT) AS row_count
FROM body_lines
