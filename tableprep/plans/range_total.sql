SELECT CAST(coalesce(sum(i), 0) AS BIGINT) AS total
FROM (SELECT unnest(range(CAST(count(*) AS BIGINT))) AS i FROM int_values)
