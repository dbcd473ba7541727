SELECT seq, x, CAST(CAST(x AS HUGEINT) * 3 + 1 AS DECIMAL(38, 0)) AS mapped
FROM int_values
