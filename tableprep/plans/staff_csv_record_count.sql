WITH {staff_csv}
SELECT CAST(count(*) AS BIGINT) AS record_count FROM staff_csv
