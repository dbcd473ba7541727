WITH {staff_csv}
SELECT source_file AS file_name, line_no, CAST(n_cells AS INTEGER) AS cell_count
FROM staff_csv WHERE n_cells > 5
