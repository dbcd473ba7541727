SELECT seq, x, CAST(CAST(x AS HUGEINT) * CAST(x AS HUGEINT) AS DECIMAL(38, 0)) AS squared
FROM int_values
