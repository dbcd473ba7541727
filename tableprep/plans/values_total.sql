SELECT CAST(coalesce(sum(CAST(x AS HUGEINT)), 0) AS DECIMAL(38, 0)) AS total FROM int_values
