WITH files AS (
    SELECT file_name, min(file_time) AS arrived, CAST(count(*) AS BIGINT) AS lines
    FROM staff_lines GROUP BY file_name
),
described AS (
    SELECT file_name,
           CAST(regexp_extract(file_name, 'dt=(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS folder_date,
           lines,
           arrived,
           suffix(file_name, '_resend.csv') AS is_resend,
           CASE WHEN suffix(file_name, '_resend.csv')
                THEN regexp_replace(file_name, '_resend\.csv$', '.csv') END AS original_file
    FROM files
),
differing AS (
    SELECT regexp_replace(r.file_name, '_resend\.csv$', '.csv') AS original_file, count(*) AS differing
    FROM staff_lines r
    WHERE suffix(r.file_name, '_resend.csv')
      AND NOT EXISTS (SELECT 1 FROM staff_lines o
                      WHERE o.file_name = regexp_replace(r.file_name, '_resend\.csv$', '.csv')
                        AND o.line_no = r.line_no AND o.line = r.line)
    GROUP BY 1
)
SELECT d.file_name, d.folder_date,
       CAST(floor(epoch(d.arrived) / 86400) - date_diff('day', DATE '1970-01-01', d.folder_date) AS BIGINT) AS days_late,
       d.lines, d.is_resend, d.original_file,
       CASE WHEN d.is_resend AND o.lines IS NOT NULL
            THEN coalesce(x.differing, 0) = 0 AND d.lines = o.lines END AS same_as_original
FROM described d
LEFT JOIN differing x ON x.original_file = d.original_file
LEFT JOIN files o ON o.file_name = d.original_file
