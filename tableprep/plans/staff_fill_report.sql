WITH {staff_csv}, accepted AS (SELECT * FROM staff_csv WHERE n_cells <= 5)
SELECT 'EmployeeID' AS column_name, count(*) AS records, count(*) - count(EmployeeID) AS missing,
       count(*) FILTER (EmployeeID = 0) AS already_zero, count(DISTINCT EmployeeID) AS distinct_values FROM accepted
UNION ALL SELECT 'FirstName', count(*), count(*) - count(FirstName), count(*) FILTER (FirstName = '0'), count(DISTINCT FirstName) FROM accepted
UNION ALL SELECT 'LastName', count(*), count(*) - count(LastName), count(*) FILTER (LastName = '0'), count(DISTINCT LastName) FROM accepted
UNION ALL SELECT 'Department', count(*), count(*) - count(Department), count(*) FILTER (Department = '0'), count(DISTINCT Department) FROM accepted
UNION ALL SELECT 'Salary', count(*), count(*) - count(Salary), count(*) FILTER (Salary = 0), count(DISTINCT Salary) FROM accepted
