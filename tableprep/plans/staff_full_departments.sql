SELECT EmployeeID, FirstName, LastName, coalesce(full_name, Department) AS Department, Salary
FROM staff LEFT JOIN (
    SELECT abbreviation, arg_max(full_name, entry_id) AS full_name FROM department_names
    WHERE abbreviation IS NOT NULL AND full_name IS NOT NULL GROUP BY abbreviation
) ON Department = abbreviation
