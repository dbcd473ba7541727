SELECT case_id, base, power,
       CAST(CASE
            WHEN base IS NULL OR power IS NULL OR power < 0 THEN NULL
            WHEN power = 0 THEN 1
            WHEN base = 0 THEN 0
            WHEN base = 1 THEN 1
            WHEN base = -1 THEN CASE WHEN power % 2 = 0 THEN 1 ELSE -1 END
            WHEN power * log10(abs(CAST(base AS DOUBLE))) >= 38.2 THEN NULL
            WHEN abs(list_reduce(list_transform(range(power), lambda i: CAST(base AS HUGEINT)), lambda a, b: a * b))
                 >= CAST('100000000000000000000000000000000000000' AS HUGEINT) THEN NULL
            ELSE list_reduce(list_transform(range(power), lambda i: CAST(base AS HUGEINT)), lambda a, b: a * b)
       END AS DECIMAL(38, 0)) AS powered
FROM power_cases
