-- Typical gap between purchases of repeat customers and whether they are overdue (reference SQL for tests).
WITH days AS (
    SELECT DISTINCT customerkey, orderdate FROM order_lines WHERE customerkey IS NOT NULL AND orderdate IS NOT NULL
),
anchor AS (SELECT max(orderdate) AS a FROM days),
gaps AS (
    SELECT customerkey, orderdate, orderdate - lag(orderdate) OVER (PARTITION BY customerkey ORDER BY orderdate) AS gap
    FROM days
),
per_customer AS (
    SELECT customerkey, count(*) AS n, avg(gap) AS mean_gap, median(gap) AS median_gap, max(orderdate) AS last
    FROM gaps GROUP BY customerkey
)
SELECT customerkey, CAST(n AS BIGINT) AS purchase_days, CAST(mean_gap AS DOUBLE) AS mean_gap,
       CAST(median_gap AS DOUBLE) AS median_gap, CAST(a - last AS INTEGER) AS days_since_last,
       a - last > 2 * median_gap AS overdue
FROM per_customer, anchor
WHERE n >= 2
