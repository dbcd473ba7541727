SELECT CAST(i AS BIGINT) AS x
FROM (SELECT unnest(range(CAST(count(*) AS BIGINT))) AS i FROM int_values)
WHERE i % 2 = 0
