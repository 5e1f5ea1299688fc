-- Mature-cohort acquisition and retention per store of the first purchase day (reference SQL for tests).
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
first_stores AS (
    SELECT DISTINCT c.customerkey, k.storekey
    FROM cohort c JOIN known k ON k.customerkey = c.customerkey AND k.orderdate = c.f
),
per_store AS (
    SELECT storekey, count(*) AS acquired, count(*) FILTER (WHERE n >= 2) AS retained
    FROM first_stores JOIN per_customer USING (customerkey) GROUP BY storekey
)
SELECT p.storekey, s.countryname, s.status, CAST(acquired AS BIGINT) AS acquired, CAST(retained AS BIGINT) AS retained,
       CAST((2 * retained * 10000 + acquired) // (2 * acquired) AS DOUBLE) / 100 AS retention_rate_pct
FROM per_store p LEFT JOIN stores s ON s.storekey = p.storekey
