-- Acquired, churned and retained customers per acquisition year (reference SQL for tests).
WITH known AS (SELECT * FROM order_lines WHERE customerkey IS NOT NULL AND orderdate IS NOT NULL),
anchor AS (SELECT max(orderdate) AS a FROM known),
firsts AS (SELECT customerkey, min(orderdate) AS f FROM known GROUP BY customerkey),
eligible AS (SELECT customerkey, f FROM firsts, anchor WHERE f <= CAST(a - INTERVAL 12 MONTH AS DATE)),
n AS (
    SELECT e.customerkey, e.f, count(DISTINCT k.orderdate) AS n
    FROM eligible e JOIN known k ON k.customerkey = e.customerkey AND k.orderdate <= e.f + 365
    GROUP BY e.customerkey, e.f
),
per_year AS (
    SELECT year(f) AS y, count(*) AS acquired, count(*) FILTER (WHERE n = 1) AS churned,
           count(*) FILTER (WHERE n >= 2) AS retained
    FROM n GROUP BY year(f)
)
SELECT CAST(y AS INTEGER) AS cohort_year, CAST(acquired AS BIGINT) AS acquired, CAST(churned AS BIGINT) AS churned,
       CAST(retained AS BIGINT) AS retained,
       CAST((2 * retained * 10000 + acquired) // (2 * acquired) AS DOUBLE) / 100 AS retention_rate_pct
FROM per_year
ORDER BY y
