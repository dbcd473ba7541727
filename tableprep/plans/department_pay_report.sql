WITH {staff_csv},
delivered AS (SELECT file_name, max(file_time) AS file_time FROM staff_lines GROUP BY file_name),
current_records AS (
    SELECT Department, nullif(CASE WHEN isnan(Salary) THEN 0 ELSE Salary END, 0) AS Salary
    FROM staff_csv JOIN delivered ON file_name = source_file
    WHERE n_cells <= 5 AND EmployeeID IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY EmployeeID ORDER BY file_time DESC, source_file DESC, line_no DESC) = 1
)
SELECT Department, count(*) AS employees, count(Salary) AS salaries, sum(Salary) AS total_salary,
       avg(Salary) AS mean_salary, median(Salary) AS median_salary
FROM current_records GROUP BY Department
