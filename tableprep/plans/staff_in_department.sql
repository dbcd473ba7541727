SELECT * FROM staff WHERE Department = 'Engineering'
