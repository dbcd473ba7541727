SELECT CAST(i AS BIGINT) AS x, CAST(i * i AS BIGINT) AS squared
FROM (SELECT unnest(range(CAST(count(*) AS BIGINT))) AS i FROM int_values)
