-- Mature-cohort retention by customer age band (reference SQL for tests).
WITH known AS (
    SELECT *, quantity * netprice / exchangerate AS rev
    FROM order_lines WHERE customerkey IS NOT NULL AND orderdate IS NOT NULL
),
anchor AS (SELECT max(orderdate) AS a FROM known),
firsts AS (SELECT customerkey, min(orderdate) AS f FROM known GROUP BY customerkey),
cohort AS (
    SELECT customerkey, f FROM firsts, anchor
    WHERE f BETWEEN CAST(a - INTERVAL 24 MONTH AS DATE) AND CAST(a - INTERVAL 12 MONTH AS DATE)
),
per_customer AS (
    SELECT c.customerkey, c.f, count(DISTINCT k.orderdate) AS n, coalesce(sum(k.rev), 0) AS rev
    FROM cohort c JOIN known k ON k.customerkey = c.customerkey AND k.orderdate <= c.f + 365
    GROUP BY c.customerkey, c.f
),
latest AS (
    SELECT customerkey, age FROM (
        SELECT *, row_number() OVER (PARTITION BY customerkey ORDER BY updated_at DESC, age ASC NULLS LAST) AS r
        FROM shoppers) WHERE r = 1
),
banded AS (
    SELECT p.*, CASE WHEN l.age IS NULL THEN 'unknown' WHEN l.age < 25 THEN 'under_25' WHEN l.age < 35 THEN '25_34'
                     WHEN l.age < 45 THEN '35_44' WHEN l.age < 55 THEN '45_54' WHEN l.age < 65 THEN '55_64'
                     ELSE '65_plus' END AS age_band
    FROM per_customer p LEFT JOIN latest l USING (customerkey)
)
SELECT age_band, CAST(count(*) AS BIGINT) AS customers,
       CAST(count(*) FILTER (WHERE n >= 2) AS BIGINT) AS retained,
       CAST((2 * count(*) FILTER (WHERE n >= 2) * 10000 + count(*)) // (2 * count(*)) AS DOUBLE) / 100
           AS retention_rate_pct,
       CAST(round(CAST(sum(rev) / count(*) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS avg_ltv,
       CASE WHEN count(*) FILTER (WHERE n >= 2) > 0 AND count(*) FILTER (WHERE n = 1) > 0
            THEN CAST(round(CAST((sum(rev) FILTER (WHERE n >= 2) / count(*) FILTER (WHERE n >= 2))
                                 / (sum(rev) FILTER (WHERE n = 1) / count(*) FILTER (WHERE n = 1))
                            AS DECIMAL(38, 10)), 2) AS DOUBLE) END AS ltv_multiplier
FROM banded
GROUP BY age_band
