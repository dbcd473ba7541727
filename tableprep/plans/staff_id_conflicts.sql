WITH combos AS (
    SELECT EmployeeID, Department, Salary, CAST(count(*) AS BIGINT) AS records
    FROM staff WHERE EmployeeID IS NOT NULL
    GROUP BY EmployeeID, Department, Salary
),
conflicted AS (
    SELECT EmployeeID, CAST(count(*) AS BIGINT) AS variants FROM combos GROUP BY EmployeeID HAVING count(*) > 1
)
SELECT c.EmployeeID, c.Department, c.Salary, c.records, k.variants
FROM combos c JOIN conflicted k USING (EmployeeID)
