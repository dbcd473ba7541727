SELECT CAST(i AS BIGINT) AS id
FROM (SELECT unnest(range(CAST(count(*) AS BIGINT))) AS i FROM int_values)
