SELECT * FROM body_metrics ORDER BY "Index" OFFSET 10
