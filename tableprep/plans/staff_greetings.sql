SELECT EmployeeID, 'Hello, ' || FirstName || '!' AS message FROM staff
