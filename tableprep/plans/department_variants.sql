WITH counts AS (
    SELECT Department, CAST(count(*) AS BIGINT) AS records,
           lower(trim(regexp_replace(Department, '[\s\x{00A0}]+', ' ', 'g'))) AS variant_key
    FROM staff
    WHERE Department IS NOT NULL
    GROUP BY Department
),
keys AS (
    SELECT variant_key, CAST(count(*) AS BIGINT) AS spellings FROM counts GROUP BY variant_key HAVING count(*) > 1
)
SELECT c.variant_key, c.Department, c.records, k.spellings
FROM counts c JOIN keys k USING (variant_key)
